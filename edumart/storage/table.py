"""Versioned Parquet tables with atomic writes.

Spark's `overwrite` mode clears a folder before writing, so a failure leaves readers with no data, and its
`append` mode is not idempotent. Each load is therefore written to a new folder and then committed with one small
JSON file. A table supports one writer at a time. Readers get snapshot isolation.
"""

import dataclasses
import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from edumart import schemas
from edumart.functions.casts import align_by_name
from edumart.storage import changes
from edumart.storage.files import Folder, NewFolder
from edumart.storage.layout import ByPeriod, Layout
from edumart.storage.sql_names import publish_to_catalog
from edumart.storage.versions import Load, Version

log = logging.getLogger(__name__)

MAX_FOLDERS = 8
MAX_CHANGE_SETS = 8
MAX_CHANGED_FRACTION = 0.25

_FOLDER_PREFIX = "rows-"
# Folders written by this process, keyed by path. The process never deletes any other folder.
_folders_written_by_process: dict[str, NewFolder] = {}


class TableNotFoundError(LookupError):
    """The table has never been written, or has been dropped."""


class Table:
    """A versioned Parquet table. With a declared `schema`, it reads as empty until its first write.

    Columns are resolved by name. The declared `schema` and `layout` apply when the table is created
    or replaced. A write with a `load` is idempotent: it is skipped if that load is already committed.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | None = None,
        layout: Layout | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self._schema = schema
        self._layout = layout
        self._versions = folder / "_versions"
        self._latest = Version()

    def version(self, version_number: int | None = None) -> Version:
        """Return the metadata of the given version, or of the latest committed version by default."""
        if version_number is not None:
            return Version.from_json(
                self._versions.read_text(_format_version_filename(version_number))
            )
        cached_number = self._latest.number
        may_be_stale = not cached_number or self._versions.contains(
            _format_version_filename(cached_number + 1)
        )
        if may_be_stale and (
            latest_filename := self._versions.last_name("[0-9]*.json")
        ):
            self._latest = Version.from_json(self._versions.read_text(latest_filename))
        return self._latest

    def exists(self) -> bool:
        """Return whether the table has been written and not dropped since."""
        return self.version().schema is not None

    def has_taken(self, load: Load | None) -> bool:
        """Return whether `load`, or a later load with the same name, has been committed."""
        return load is not None and self.version().has_taken(load)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self._current())

    def read_near(
        self, df: DataFrame, *time_columns: Column | str, onwards: bool = False
    ) -> DataFrame:
        """Like `read`, but may prune the day or month partitions that match no value of `time_columns` in `df`.

        With `onwards`, only partitions before the earliest timestamp may be pruned.
        """
        version = self._current()
        if isinstance(version.layout, ByPeriod) and version.folders:
            matching_folders = version.layout.folders_near(
                version.folders, df, time_columns, onwards
            )
            version = dataclasses.replace(version, folders=matching_folders)
        return self._rows(version)

    def written_by(self, load: Load) -> DataFrame:
        """Read the rows written by `load`, so that a downstream step sees the same rows after a restart."""
        version = self._current()
        schema = changes.build_change_set_schema(version.schema)
        return changes.drop_tombstones(
            Layout().read(self.folder, [version.folder_of(load)], schema)
        )

    def read_as_of(self, version_number: int) -> DataFrame:
        """Read the table as of `version_number`. Raises `ValueError` unless later writes only appended rows."""
        requested = self.version(version_number)
        current = self._current()
        if (
            not set(requested.folders) <= set(current.folders)
            or requested.change_sets != current.change_sets
        ):
            raise ValueError(
                f"{self.folder.path} has been rewritten since its version {version_number}"
            )
        return self._rows(requested)

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        """Append `df`. Missing columns are filled with nulls; columns not in the table schema are rejected."""
        if self._skips(load):
            return
        version = self._without_change_sets(df.schema)
        folder = self._new_folder()
        new_folders = version.layout.write(align_by_name(df, version.schema), folder)
        self._publish(
            _record_load(version, load, folder), folders=version.folders + new_folders
        )

    def replace(
        self, df: DataFrame, load: Load | None = None, properties: Mapping | None = None
    ) -> None:
        """Overwrite all rows and, if given, `properties`. Uses the schema of `df` if none was declared.

        The load history is preserved, so deliveries are not loaded again after a compaction or a repair.
        """
        if not self._skips(load):
            self._replace(self._current(df.schema), df, load, properties)

    def rebuild(
        self, df: DataFrame, load: Load | None = None, properties: Mapping | None = None
    ) -> None:
        """Like `replace`, but clear earlier deliveries from the load history so that they can be reloaded."""
        if not self._skips(load):
            self._replace(
                self._current(df.schema).without_deliveries(), df, load, properties
            )

    def replace_days(self, df: DataFrame, start_date: date, end_date: date) -> None:
        """Overwrite the day partitions from `start_date` to `end_date`, inclusive, with the matching rows of `df`."""
        version = self._without_change_sets(df.schema)
        if not (
            isinstance(version.layout, ByPeriod) and version.layout.period == "day"
        ):
            raise ValueError(f"{self.folder.path} is not stored by day")
        in_range = align_by_name(df, version.schema).filter(
            F.to_date(version.layout.time).between(start_date, end_date)
        )
        new_folders = version.layout.write(in_range, self._new_folder())
        self._publish(
            version,
            folders=version.layout.folders_outside(
                version.folders, start_date, end_date
            )
            + new_folders,
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], load: Load | None = None
    ) -> None:
        """Replace all stored rows that match `df` on `keys` (null-safe), and insert rows with new keys.

        Rows from `changes.build_tombstones` only delete their key. Upserts are merge-on-read: only the change
        set is written, and readers apply it until enough has changed to justify compacting the table.
        """
        if self._skips(load):
            return
        version = self._current(changes.drop_tombstones(df).schema)
        if not version.folders and not version.change_sets:
            self.append(changes.drop_tombstones(df), load)
            return
        version = self._make_room_for_changes(list(keys))
        folder = self._new_folder()
        new_change_sets = Layout().write(
            align_by_name(df, changes.build_change_set_schema(version.schema)), folder
        )
        pending_change_sets = version.change_sets + new_change_sets
        self._publish(
            _record_load(version, load, folder),
            change_sets=pending_change_sets,
            change_keys=list(keys),
        )

    def add_columns(self, **column_types: DataType) -> None:
        """Add any of the given columns that are missing from the schema. They are null in existing rows."""
        version = self._current()
        if missing := {
            name: data_type
            for name, data_type in column_types.items()
            if name not in version.schema.names
        }:
            self._publish(
                version, schema=schemas.extend_schema(version.schema, **missing)
            )

    def annotate(self, properties: Mapping) -> None:
        """Replace the table properties without changing the data."""
        self._publish(self._current(), properties=dict(properties))

    def show_as(self, database: str, name: str) -> None:
        """Register the table in the Spark catalog as a view that tracks its latest version."""
        version = self._current()
        if version.sql_name == [database, name]:
            publish_to_catalog(self.folder, version)
        else:
            self._publish(version, sql_name=[database, name])

    def merge_small_folders(self) -> None:
        """Compact the small folders left by appends, limiting their count per partition without a full rewrite.

        Merges the smallest folders, plus any folder no larger than the running total. A row is therefore
        rewritten only as often as the table doubles in size.
        """
        version = self._current()
        folders_by_partition = defaultdict(list)
        to_merge = []
        for name in version.folders:
            folders_by_partition[name.partition("/")[2]].append(name)
        for names in (
            names
            for names in folders_by_partition.values()
            if len(names) >= MAX_FOLDERS
        ):
            total_bytes = 0
            for rank, (size, name) in enumerate(
                sorted((self._size([name]), name) for name in names)
            ):
                if rank < MAX_FOLDERS // 2 or size <= total_bytes:
                    to_merge.append(name)
                    total_bytes += size
        if to_merge:
            new_folders = version.layout.write(
                version.layout.read(self.folder, to_merge, version.schema),
                self._new_folder(),
            )
            self._publish(
                version,
                folders=[name for name in version.folders if name not in to_merge]
                + new_folders,
            )

    def compact(self) -> None:
        """Rewrite the table into one folder, with all pending changes applied."""
        Table(self.folder).replace(self.read())

    def drop(self) -> None:
        """Drop the table if it exists. Its folders are retired, not deleted."""
        if self.exists():
            self._publish(Version(self._latest.number, sql_name=self._latest.sql_name))

    def retired_folders(self) -> dict[str, datetime]:
        """Map each path that the latest version does not reference to the time it was retired.

        That is the commit time of the version that removed it or, if it was never committed, its modification
        time. The result includes in-progress writes and paths that active readers may still use, so the
        retention period must be longer than the longest-running job.
        """
        version = self.version()
        referenced = {*version.folders, *version.change_sets}
        partition_roots = {name.partition("/")[0] for name in referenced} - referenced
        data_folders = {
            name for name in self.folder.names() if name.startswith(_FOLDER_PREFIX)
        } - partition_roots
        data_folders |= {
            f"{name}/{partition}"
            for name in partition_roots
            for partition in (self.folder / name).names()
        }

        unresolved, retired_at = data_folders - referenced, {}
        while unresolved and version.number > 1:
            superseded_at = (
                self._versions / _format_version_filename(version.number)
            ).modified()
            version = self.version(version.number - 1)
            version_folders = {
                *version.folders,
                *version.change_sets,
                *(name.partition("/")[0] for name in version.folders),
            }
            retired_at |= dict.fromkeys(unresolved & version_folders, superseded_at)
            unresolved -= version_folders
        retired_at |= {name: (self.folder / name).modified() for name in unresolved}
        return {
            (self.folder / name).path: retired_at[name] for name in sorted(retired_at)
        }

    def free(self, retired_paths: Collection[str]) -> int:
        """Delete the given paths if they are retired and were written by this process. Return the bytes freed."""
        to_delete = [
            _folders_written_by_process[path]
            for path in self.retired_folders()
            if path in retired_paths and path in _folders_written_by_process
        ]
        freed_bytes = sum(folder.size() for folder in to_delete)
        for folder in to_delete:
            folder.remove()
            del _folders_written_by_process[folder.path]
        return freed_bytes

    def _current(self, fallback_schema: StructType | None = None) -> Version:
        """Return the latest version or, for a missing table, an empty one with the declared or fallback schema."""
        version = self.version()
        schema = self._schema or fallback_schema
        if version.schema is not None:
            return version
        if schema is None:
            raise TableNotFoundError(f"there is no table at {self.folder.path}")
        return Version(
            version.number,
            schema.toNullable(),
            self._layout or Layout(),
            sql_name=version.sql_name,
        )

    def _skips(self, load: Load | None) -> bool:
        if is_committed := self.has_taken(load):
            log.info(
                "skipped %s, which %s has taken already", load.name, self.folder.path
            )
        return is_committed

    def _replace(
        self,
        base_version: Version,
        df: DataFrame,
        load: Load | None,
        properties: Mapping | None,
    ) -> None:
        schema = self._schema or df.schema.toNullable()
        layout = self._layout or base_version.layout
        folder = self._new_folder()
        self._publish(
            _record_load(base_version, load, folder),
            schema=schema,
            layout=layout,
            folders=layout.write(align_by_name(df, schema), folder),
            change_sets=[],
            properties=(
                base_version.properties if properties is None else dict(properties)
            ),
        )

    def _without_change_sets(self, fallback_schema: StructType) -> Version:
        """Return the current version after compacting any pending changes, which would mask rows added later."""
        if self.version().change_sets:
            self.compact()
        return self._current(fallback_schema)

    def _rows(self, version: Version) -> DataFrame:
        df = version.layout.read(self.folder, version.folders, version.schema)
        if version.change_sets:
            return changes.apply(
                df, self._pending_changes(version), version.change_keys
            )
        return df

    def _pending_changes(self, version: Version) -> DataFrame:
        schema = changes.build_change_set_schema(version.schema)
        change_sets = [
            Layout().read(self.folder, [name], schema) for name in version.change_sets
        ]
        return changes.merge_change_sets(change_sets, version.change_keys)

    def _make_room_for_changes(self, keys: list[str]) -> Version:
        """Merge too many change sets into one, or into the table once they are a fair share of its size."""
        version = self.version()
        if version.change_sets and version.change_keys != keys:
            self.compact()
        elif len(version.change_sets) >= MAX_CHANGE_SETS:
            if self._size(version.change_sets) > MAX_CHANGED_FRACTION * self._size(
                version.folders
            ):
                self.compact()
            else:
                self._publish(
                    version,
                    change_sets=Layout().write(
                        self._pending_changes(version), self._new_folder()
                    ),
                )
        return self.version()

    def _size(self, folders: list[str]) -> int:
        return sum((self.folder / name).size() for name in folders)

    def _new_folder(self) -> NewFolder:
        folder = self.folder.new_child(_FOLDER_PREFIX)
        _folders_written_by_process[folder.path] = folder
        return folder

    def _publish(self, base_version: Version, **fields) -> None:
        new_version = dataclasses.replace(
            base_version, number=base_version.number + 1, **fields
        )
        self._versions.publish_text(
            _format_version_filename(new_version.number), new_version.to_json()
        )
        self._latest = new_version
        if new_version.sql_name:
            publish_to_catalog(self.folder, new_version)


def _record_load(version: Version, load: Load | None, folder: NewFolder) -> Version:
    if load is None:
        return version
    return dataclasses.replace(
        version, loads={**version.loads, load.name: (load.sequence, folder.name)}
    )


def _format_version_filename(version_number: int) -> str:
    return f"{version_number:012d}.json"
