"""The warehouse's three layers: `staging`, `core` (the star schema) and `mart`."""

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from edumart.storage.files import Folder
from edumart.storage.layout import Layout
from edumart.storage.scratch import create_scratch_folder
from edumart.storage.table import TableNotFoundError, Table

LAYERS = ("staging", "core", "mart")

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*")
_GLOB_CHAR_PATTERN = re.compile(r"[*?\[\]{}]")


class Layer:
    """A warehouse layer, stored as a folder of tables."""

    def __init__(self, spark: SparkSession, path: str):
        if _GLOB_CHAR_PATTERN.search(str(path)):
            raise ValueError(
                f"Spark would read {path} as a pattern, so it cannot hold tables"
            )
        self.spark = spark
        self.folder = Folder(spark, path).absolute()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Layer":
        """Create an empty layer in the cluster's shared scratch space."""
        return cls(spark, create_scratch_folder(spark).path)

    def check_reachable(self) -> None:
        """Raise `OSError` unless the layer's folder exists or can be created."""
        self.folder.create()

    def table(
        self, name: str, schema: StructType | None = None, layout: Layout | None = None
    ) -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a valid table name")
        return Table(self.folder / name, schema, layout)

    def read(self, name: str) -> DataFrame:
        """Read the named table. Raises `TableNotFoundError` if it does not exist."""
        return self.table(name).read()

    def names(self) -> list[str]:
        """List the names of the existing tables."""
        return [
            name for name in self.folder.names() if Table(self.folder / name).exists()
        ]

    def all_tables(self) -> dict[str, Table]:
        """Return all tables, including dropped ones, keyed by name."""
        return {name: Table(self.folder / name) for name in self.folder.names()}

    def retired_folders(self) -> dict[str, datetime]:
        """Return the combined `retired_folders` of all tables."""
        return dict(
            entry
            for table in self.all_tables().values()
            for entry in table.retired_folders().items()
        )


@dataclass(frozen=True)
class Warehouse:
    """The three warehouse layers, each of which may have its own storage location."""

    staging: Layer
    core: Layer
    mart: Layer

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Warehouse":
        """Return the warehouse with its layers in the `staging`, `core` and `mart` subfolders of `path`."""
        root = Folder(spark, path)
        return cls(*(Layer(spark, (root / name).path) for name in LAYERS))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls.at(spark, create_scratch_folder(spark).path)

    def layers(self) -> dict[str, Layer]:
        return {name: getattr(self, name) for name in LAYERS}

    def check_reachable(self) -> None:
        """Raise `OSError` unless every layer's folder exists or can be created."""
        for layer in self.layers().values():
            layer.check_reachable()

    def all_tables(self) -> dict[str, Table]:
        """Every table by a name such as `core.dim_user`, dropped ones included."""
        layers = self.layers().items()
        return {
            f"{layer_name}.{name}": table
            for layer_name, layer in layers
            for name, table in layer.all_tables().items()
        }

    def table(self, qualified_name: str) -> Table:
        """The table of a name such as `core.dim_user`."""
        layer_name, _, table_name = qualified_name.partition(".")
        if layer_name not in LAYERS:
            raise TableNotFoundError(
                f"{qualified_name} is in none of the layers {', '.join(LAYERS)}"
            )
        return self.layers()[layer_name].table(table_name)

    def read(self, qualified_name: str) -> DataFrame:
        """The rows of a table with a name such as `core.dim_user`."""
        return self.table(qualified_name).read()
