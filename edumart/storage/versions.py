"""Table version metadata: the folders that hold a table's data and the loads committed to it."""

import json
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructType

from edumart.storage.layout import Layout

_RUN_PREFIX = "run:"


@dataclass(frozen=True)
class Load:
    """An idempotency key for a write.

    Each run or delivery has a unique name. A stream's micro-batches share a name and have an increasing `sequence`.
    """

    name: str
    sequence: int = 0

    @classmethod
    def of_run(cls, run_id: str) -> "Load":
        """Return the load for a whole run. Unlike a delivery, it stays committed when a later run rebuilds a table."""
        return cls(_RUN_PREFIX + run_id)


@dataclass(frozen=True)
class Version:
    """Metadata for one committed snapshot of a table. If `schema` is None, the table does not exist."""

    number: int = 0
    schema: StructType | None = None
    layout: Layout = field(default_factory=Layout)
    folders: list[str] = field(default_factory=list)
    # Pending upserts to merge on read, oldest first, and their merge keys.
    change_sets: list[str] = field(default_factory=list)
    change_keys: list[str] = field(default_factory=list)
    # Maps each load name to its latest sequence number and output folder.
    loads: dict[str, tuple[int, str]] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)
    # The database and view name in the Spark catalog, if the table is registered.
    sql_name: list[str] | None = None

    def has_taken(self, load: Load | None) -> bool:
        return (
            load is not None
            and load.name in self.loads
            and self.loads[load.name][0] >= load.sequence
        )

    def without_deliveries(self) -> "Version":
        return replace(
            self,
            loads={
                name: load
                for name, load in self.loads.items()
                if name.startswith(_RUN_PREFIX)
            },
        )

    def folder_of(self, load: Load) -> str:
        """Return the folder written by `load`, which must be the latest load with that name."""
        sequence, folder = self.loads.get(load.name, (None, None))
        if sequence != load.sequence:
            raise LookupError(f"{load} is not the latest load of its name")
        return folder

    def to_json(self) -> str:
        schema = self.schema and self.schema.jsonValue()
        return json.dumps(
            {**vars(self), "schema": schema, "layout": self.layout.to_dict()}
        )

    @classmethod
    def from_json(cls, text: str) -> "Version":
        metadata = json.loads(text)
        schema = metadata["schema"] and StructType.fromJson(metadata["schema"])
        return cls(
            **{
                **metadata,
                "schema": schema,
                "layout": Layout.from_dict(metadata["layout"]),
            }
        )
