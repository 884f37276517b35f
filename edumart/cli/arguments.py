"""Helpers for declaring CLI commands and their shared options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from edumart.catalog import summary
from edumart.session import build_session
from edumart.sources.base import Source
from edumart.sources.database import Database
from edumart.sources.extracts import FORMATS, ExtractFolder
from edumart.sources.parquet import ParquetFolder
from edumart.storage.files import Folder
from edumart.storage.versions import Load
from edumart.storage.warehouse import LAYERS, Layer, Warehouse

Option = Callable[[argparse.ArgumentParser], object]


class Call(argparse.Namespace):
    """Parsed command arguments, with a lazily created Spark session, source and warehouse."""

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(
            f"edumart {self.command.name}", self.master, dict(self.conf)
        )

    @cached_property
    def source(self) -> Source:
        if self.source_location.startswith("jdbc:"):
            return self.database(self.source_location)
        if self.source_format == "parquet":
            return ParquetFolder(self.spark, self.source_location)
        return ExtractFolder(self.spark, self.source_location, self.source_format)

    @cached_property
    def warehouse(self) -> Warehouse:
        root = Folder(self.spark, self.root)
        return Warehouse(
            *(
                Layer(self.spark, getattr(self, name) or (root / name).path)
                for name in LAYERS
            )
        )

    @property
    def load(self) -> Load | None:
        return Load.of_run(self.run_id) if self.run_id else None

    @property
    def delivery(self) -> Load | None:
        return Load(f"delivery:{self.run_id}") if self.run_id else None

    def database(self, url: str) -> Database:
        """Return the database at `url`, configured with the JDBC options in the `--properties` file."""
        lines = (
            self.properties.read_text(encoding="utf-8").splitlines()
            if self.properties
            else []
        )
        settings = [
            line.partition("=")
            for line in map(str.strip, lines)
            if line and line[0] != "#"
        ]
        return Database(
            self.spark, url, {key.strip(): value.strip() for key, _, value in settings}
        )

    def deliver(self, df: DataFrame) -> None:
        """Write `df` to `--output` as Parquet, or print its first rows if no output path is set."""
        if self.output:
            df.write.parquet(self.output)
        else:
            df.show(self.show, truncate=60)


@dataclass(frozen=True)
class Command:
    """A subcommand's handler and options. The handler's name and docstring supply the command name and help."""

    run: Callable[[Call], None]
    options: Sequence[Option]

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")

    def add_to(self, subparsers) -> None:
        parser = subparsers.add_parser(
            self.name, help=summary(self.run), description=inspect.getdoc(self.run)
        )
        parser.set_defaults(command=self)
        for add_option in (*self.options, *_COMMON_OPTIONS):
            add_option(parser)


def command(*options: Option) -> Callable[[Callable[[Call], None]], Command]:
    """Return a decorator that turns a function into a CLI command with the given options."""
    return lambda handler: Command(handler, options)


def option(*flags: str, **kwargs) -> Option:
    """Declare a CLI option using the same arguments as `ArgumentParser.add_argument`."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def key_value_option(flag: str, metavar: str, description: str) -> Option:
    """Declare a repeatable option of the form `key=value`."""
    return option(
        flag, type=_pair, action="append", default=[], metavar=metavar, help=description
    )


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} lacks an equals sign")
    return key, value


_COMMON_OPTIONS = (
    option("--master", help="where Spark runs; by default spark-submit decides"),
    key_value_option("--conf", "KEY=VALUE", "a Spark setting"),
    option("--traceback", action="store_true", help="log where an error was raised"),
)
PROPERTIES_OPTION = option(
    "--properties",
    type=Path,
    metavar="FILE",
    help="JDBC options, such as the password, as key=value lines",
)
SOURCE_OPTIONS = (
    option(
        "--source",
        dest="source_location",
        required=True,
        metavar="URL",
        help="a folder or JDBC URL",
    ),
    option(
        "--source-format",
        choices=("parquet", *FORMATS),
        default="parquet",
        help="a folder's format",
    ),
    PROPERTIES_OPTION,
)
WAREHOUSE_OPTIONS = (
    option(
        "--warehouse",
        dest="root",
        required=True,
        metavar="PATH",
        help="the warehouse's folder",
    ),
    *(
        option(
            f"--{name}", metavar="PATH", help=f"the {name} layer, if it lies elsewhere"
        )
        for name in LAYERS
    ),
)
TABLE_ARGUMENT = option("name", metavar="LAYER.TABLE", help="such as core.dim_user")
RUN_ID_OPTION = option(
    "--run-id",
    help="names the run, so that repeating it skips the tables that it finished",
)
OUTPUT_OPTIONS = (
    option(
        "--output",
        metavar="PATH",
        help="a new folder to write the whole result to, as Parquet",
    ),
    option(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="how many rows to print without --output",
    ),
)
