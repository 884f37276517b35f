"""Apply account updates: upsert the user dimension, build its history, and join account state to views.

Each update is a full account record. Ties on timestamp are resolved in favor of a deletion, then the greatest
name, age, email and registration date, so the result does not depend on arrival order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.jobs.core import build_scratch_warehouse, get_star_table
from edumart.operators.frames import filter_not_null, union_all
from edumart.operators.joins import lookup_join
from edumart.operators.sequences import Timeline, apply_per_timeline, as_of_join
from edumart.sources.parquet import read_table, read_tables
from edumart.storage.changes import TOMBSTONE_COLUMN
from edumart.storage.table import Table
from edumart.storage.versions import Load
from edumart.storage.warehouse import Layer

TRACKED_COLUMNS = ("name", "age", "email", "registration_date")


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest update per account as a change set for the user dimension. Supports streaming input."""
    latest_change = F.max(
        F.struct("updated_at", _closes().alias(TOMBSTONE_COLUMN), *TRACKED_COLUMNS)
    )
    latest_per_user = (
        _filter_valid_updates(updates)
        .groupBy("user_id")
        .agg(latest_change.alias("winner"))
    )
    return latest_per_user.select("user_id", "winner.*").drop("updated_at")


def get_closed_accounts(updates: DataFrame) -> DataFrame:
    """Return the `user_id` of every account whose latest update is a deletion."""
    is_closed = F.max("updated_at") == F.max(F.when(_closes(), F.col("updated_at")))
    return (
        _filter_valid_updates(updates)
        .groupBy("user_id")
        .agg(is_closed.alias("closed"))
        .filter("closed")
        .select("user_id")
    )


def merge_user_updates(
    dim_user: Table, updates: DataFrame, load: Load | None = None
) -> None:
    """Atomically update, insert and delete accounts in the stored dimension.

    The dimension stores no update timestamps, so a later merge overwrites an earlier one. If updates can arrive
    out of order, merge all updates to date, or use the streaming job, which tracks each account's latest update.
    """
    dim_user.upsert(get_latest_changes(updates), ["user_id"], load)


def build_user_history(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per account version and its validity period.

    The snapshot row is the initial version and has a null `valid_from`. A no-op update creates
    no version, and a deletion ends the current one.
    """
    changes = _filter_valid_updates(updates).withColumnRenamed(
        "updated_at", "valid_from"
    )
    states = union_all([changes, filter_not_null(users, "user_id")])
    return apply_per_timeline(states, ["user_id"], "valid_from", _versions)


def with_account_state(
    views: DataFrame, users: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add the viewer's `account_state` and `age` as of each view's timestamp."""
    change = F.struct(_closes().alias("closes"), "age")
    changes = updates.select(
        "user_id", F.col("updated_at").alias("viewed_at"), change.alias("change")
    )
    user_snapshot = users.groupBy("user_id").agg(
        F.struct(F.max("age").alias("age")).alias("copied")
    )
    views_with_change = as_of_join(views, changes, ["user_id"], "viewed_at", "change")
    enriched_views = lookup_join(views_with_change, user_snapshot, "user_id", "left")
    state = (
        F.when(F.col("change.closes"), "deleted")
        .when(F.col("change").isNotNull(), "updated")
        .when(F.col("copied").isNotNull(), "original")
        .otherwise("unknown")
    )
    age = F.when(state == "updated", F.col("change.age")).when(
        state == "original", F.col("copied.age")
    )
    return enriched_views.select(
        *views.columns, state.alias("account_state"), age.alias("age")
    )


def dim_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user dimension, merge the account updates into it and return its stored rows."""
    dim_user = get_star_table(
        build_scratch_warehouse(spark, data_dir, "dim_user").core, "dim_user"
    )
    merge_user_updates(dim_user, read_table(spark, data_dir, "user_updates"))
    return dim_user.read()


def dim_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user dimension with validity periods."""
    history = Layer.scratch(spark).table("dim_user_history")
    history.replace(
        build_user_history(*read_tables(spark, data_dir, "users", "user_updates"))
    )
    return history.read()


def views_with_user_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch of views with each viewer's account state as of the view's timestamp."""
    return with_account_state(
        *read_tables(spark, data_dir, "lesson_views_next", "users", "user_updates")
    )


def _versions(changes: DataFrame, timeline: Timeline) -> DataFrame:
    """Build account versions from events that change the previous state. A deletion has a null `state`."""
    state = F.when(~F.col("winner.closes"), F.col("winner.state"))
    events = (
        changes.groupBy("user_id", "valid_from")
        .agg(
            F.max(
                F.struct(
                    _closes().alias("closes"), F.struct(*TRACKED_COLUMNS).alias("state")
                )
            ).alias("winner")
        )
        .select("user_id", "valid_from", state.alias("state"))
    )
    transitions = timeline.previous(events, "state", "before").filter(
        ~F.col("state").eqNullSafe(F.col("before"))
    )
    periods = filter_not_null(
        timeline.following(transitions.drop("before"), "valid_from", "valid_to"),
        "state",
    )
    return timeline.running_total(periods, F.lit(1), "version").select(
        "user_id",
        F.col("version").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _filter_valid_updates(updates: DataFrame) -> DataFrame:
    return filter_not_null(updates, "user_id", "updated_at")


def _closes() -> Column:
    return F.col("deleted").eqNullSafe(True)
