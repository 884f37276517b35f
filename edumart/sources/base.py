"""The source interface that jobs use to read tables by name."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame


class Source(Protocol):
    """A table source, such as a Parquet folder, SQL database, extract folder or warehouse layer."""

    def read(self, name: str) -> DataFrame:
        """Read the named table. Raises immediately if it is inaccessible."""


@dataclass(frozen=True)
class AliasedSource:
    """A source wrapper that resolves table aliases, e.g. to redirect `lessons` to a newer copy."""

    source: Source
    stand_ins: Mapping[str, str]

    def read(self, name: str) -> DataFrame:
        return self.source.read(self.stand_ins.get(name, name))
