"""Spark SQL over any source. Statements reference tables with placeholders, as in `FROM {dim_user}`."""

import re

from pyspark.sql import DataFrame

from edumart.sources.base import Source

_TABLE_PATTERN = re.compile(r"\{([A-Za-z][\w.]*)\}")
_QUOTED_OR_TABLE_PATTERN = re.compile(
    rf"'(?:\\.|[^'\\])*'|{_TABLE_PATTERN.pattern}", re.DOTALL
)


def extract_table_names(statement: str) -> list[str]:
    """Return the referenced table names in order of first appearance, ignoring braces in single-quoted literals."""
    return list(
        dict.fromkeys(
            name for name in _QUOTED_OR_TABLE_PATTERN.findall(statement) if name
        )
    )


def run_sql(source: Source, statement: str) -> DataFrame:
    """Run a SQL statement against the current state of the tables in `source`."""
    aliases = {
        name: f"table_{index}"
        for index, name in enumerate(extract_table_names(statement))
    }
    if not aliases:
        raise ValueError("the statement names no table in braces")

    def rewrite_match(match: re.Match) -> str:
        return (
            "{" + aliases[match[1]] + "}"
            if match[1]
            else match[0].replace("{", "{{").replace("}", "}}")
        )

    tables = {alias: source.read(name) for name, alias in aliases.items()}
    return tables["table_0"].sparkSession.sql(
        _QUOTED_OR_TABLE_PATTERN.sub(rewrite_match, statement), **tables
    )
