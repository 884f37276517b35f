"""Change sets: upserts and deletes that apply to all table rows with a matching key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edumart import schemas
from edumart.operators.frames import union_with_label
from edumart.operators.joins import null_safe_join

TOMBSTONE_COLUMN = "_removed"


def build_change_set_schema(table_schema: StructType) -> StructType:
    """Return the table schema extended with a tombstone flag that marks deletes."""
    return schemas.extend_schema(table_schema, **{TOMBSTONE_COLUMN: schemas.BOOLEAN})


def build_tombstones(keys_df: DataFrame) -> DataFrame:
    """Build tombstones that delete the given keys, unless other rows in the same change set reinsert them."""
    return keys_df.withColumn(TOMBSTONE_COLUMN, F.lit(True))


def drop_tombstones(change_set: DataFrame) -> DataFrame:
    """Remove tombstone rows and the tombstone column, leaving only the upserts."""
    if TOMBSTONE_COLUMN not in change_set.columns:
        return change_set
    return change_set.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)).drop(
        TOMBSTONE_COLUMN
    )


def merge_change_sets(
    change_sets: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Merge ordered change sets, keeping each key's rows from the latest change set that contains it."""
    if len(change_sets) == 1:
        return change_sets[0]
    all_changes = union_with_label("_turn", dict(enumerate(change_sets)))
    latest_per_key = all_changes.groupBy(*keys).agg(F.max("_turn").alias("_turn"))
    return null_safe_join(
        all_changes, latest_per_key, [*keys, "_turn"], "left_semi"
    ).drop("_turn")


def apply(
    target_df: DataFrame, change_set: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `target_df` with the change set's upserts and deletes applied."""
    unchanged_df = null_safe_join(
        target_df, change_set.select(*keys).distinct(), keys, "left_anti"
    )
    return unchanged_df.unionByName(drop_tombstones(change_set))
