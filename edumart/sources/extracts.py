"""Lossless CSV and JSON Lines extracts.

In CSV, an empty field is null and `""` is the empty string. Quotes are doubled, and quoted values may span lines.
"""

import posixpath
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from edumart import schemas

FORMATS = ("csv", "json")

# Multiline CSV files are not splittable, so each file must be small enough for a single task.
ROWS_PER_FILE = 2_000_000

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ExtractFolder:
    """A folder with one subfolder of UTF-8 text files per table, read with declared schemas."""

    spark: SparkSession
    path: str
    file_format: str
    table_schemas: Mapping[str, StructType] = field(
        default_factory=lambda: schemas.INPUT_TABLES
    )

    def __post_init__(self):
        if self.file_format not in FORMATS:
            raise ValueError(f"the format must be one of {', '.join(FORMATS)}")

    def write(self, name: str, df: DataFrame) -> None:
        """Write a new extract. An existing extract is never overwritten."""
        options = (
            {**_TIMESTAMP_OPTIONS, **_CSV_OPTIONS}
            if self.file_format == "csv"
            else _TIMESTAMP_OPTIONS
        )
        df.write.save(
            self._path(name),
            self.file_format,
            maxRecordsPerFile=ROWS_PER_FILE,
            **options,
        )

    def read(self, name: str) -> DataFrame:
        """Read an extract. A malformed record or mismatched CSV header fails the query."""
        reader = self.spark.read.schema(self.table_schemas[name]).option(
            "mode", "FAILFAST"
        )
        if self.file_format == "csv":
            # Spark reads `""` as null unless `nullValue` is set, so use a random sentinel that no file contains.
            reader = reader.options(
                multiLine=True,
                enforceSchema=False,
                nullValue=uuid.uuid4().hex,
                **_CSV_OPTIONS,
            )
        return reader.load(self._path(name), self.file_format)

    def _path(self, name: str) -> str:
        return posixpath.join(str(self.path), name)
