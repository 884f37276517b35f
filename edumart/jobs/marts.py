"""Create and refresh materialized marts.

A mart consists of a definition and a snapshot of its rows, bucketed by a key. Both are published
atomically, and the snapshot does not change until the mart is refreshed.
"""

import dataclasses
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumart.operators.frames import counted, union_with_label
from edumart.operators.sizes import get_largest_input_bytes
from edumart.plans import marts as plans
from edumart.quality.profiles import compute_table_totals
from edumart.quality.reconciliation import count_row_occurrences
from edumart.session import run_concurrently, get_shuffle_partitions
from edumart.sources.base import Source
from edumart.sources.statements import run_sql, extract_table_names
from edumart.storage.layout import ByHash, PrebucketedLayout, get_file_bucket_id
from edumart.storage.table import TableNotFoundError, Table
from edumart.storage.versions import Load
from edumart.storage.warehouse import Layer

log = logging.getLogger(__name__)

MIN_BUCKETS = 8
INPUT_BYTES_PER_BUCKET = 128 * 1024 * 1024

_POPULARITY_INPUTS = ("dim_lesson", "dim_course", "fact_lesson_views")
_COMPLETION_INPUTS = (
    "dim_user",
    "dim_course",
    "dim_lesson",
    "fact_enrollments",
    "fact_lesson_views",
)

# The plans that a stored definition can reference, each with its input star tables.
PLANS = {
    "lesson_popularity": (plans.lesson_popularity, _POPULARITY_INPUTS),
    "lesson_popularity_unpadded": (
        partial(plans.lesson_popularity, pad_unviewed=False),
        _POPULARITY_INPUTS,
    ),
    "inactive_users": (
        plans.inactive_users,
        ("dim_user", "fact_enrollments", "fact_lesson_views"),
    ),
    "course_completion": (plans.course_completion, _COMPLETION_INPUTS),
}


@dataclass(frozen=True)
class Mart:
    """A mart definition: one of the `PLANS`, or Spark `sql` that references star tables as `{dim_user}`.

    Rows are hashed on `key` into `buckets`; by default the bucket count depends on the input size at creation.
    """

    name: str
    key: str
    plan: str | None = None
    sql: str | None = None
    buckets: int | None = None

    def __post_init__(self):
        if (self.plan in PLANS) == (self.sql is not None):
            raise ValueError(
                f"a mart needs either SQL or one of the plans {', '.join(PLANS)}"
            )

    def inputs(self) -> Sequence[str]:
        """Return the names of the star tables that the mart reads."""
        return (
            PLANS[self.plan][1] if self.sql is None else extract_table_names(self.sql)
        )

    def rows(self, core: Source) -> DataFrame:
        """Compute the mart's rows from the current star tables."""
        if self.sql is not None:
            return run_sql(core, self.sql)
        plan, input_names = PLANS[self.plan]
        return plan(*map(core.read, input_names))


LESSON_POPULARITY = Mart("lesson_popularity_summary", "lesson_id", "lesson_popularity")
INACTIVE_USERS = Mart("inactive_users_summary", "user_id", "inactive_users")
COURSE_COMPLETION = Mart("course_completion_rate", "user_id", "course_completion")
STANDARD_MARTS = (LESSON_POPULARITY, INACTIVE_USERS, COURSE_COMPLETION)

# The main measure of each standard mart, whose sum the jobs report.
MEASURE_COLUMNS = {
    LESSON_POPULARITY.name: "total_views",
    INACTIVE_USERS.name: "enrollments_count",
    COURSE_COMPLETION.name: "lessons_viewed",
}


def default_buckets(rows: DataFrame) -> int:
    """Return a power of two that scales with the largest input of `rows`, capped at the shuffle partition count.

    Marts built on the same view fact get the same bucket count, so they can be joined without a shuffle.
    """
    required_buckets = get_largest_input_bytes(rows) // INPUT_BYTES_PER_BUCKET
    return min(
        max(2 ** required_buckets.bit_length(), MIN_BUCKETS),
        get_shuffle_partitions(rows.sparkSession),
    )


def publish_mart(
    marts: Layer, mart: Mart, rows: DataFrame, load: Load | None = None, **metadata
) -> Table:
    """Publish a definition with its rows and `metadata`, replacing any mart of the same name.

    Unless the definition sets a bucket count, an existing mart keeps its current one, which preserves
    shuffle-free joins with other marts.
    """
    return _publish(
        marts,
        mart,
        rows,
        ByHash([mart.key], _resolve_bucket_count(marts, mart, [rows])),
        load,
        **metadata,
    )


def _resolve_bucket_count(
    marts: Layer, mart: Mart, input_dfs: Iterable[DataFrame]
) -> int:
    existing_layout = marts.table(mart.name).version().layout
    return mart.buckets or (
        existing_layout.buckets
        if isinstance(existing_layout, ByHash)
        else max(map(default_buckets, input_dfs))
    )


def _plan_mart(core: Layer, marts: Layer, mart: Mart) -> tuple[DataFrame, ByHash]:
    """Return a mart's rows and write layout. The completion plan partitions its own output by bucket."""
    if (mart.plan, mart.key) != (COURSE_COMPLETION.plan, COURSE_COMPLETION.key):
        mart_df = mart.rows(core)
        return mart_df, ByHash(
            [mart.key], _resolve_bucket_count(marts, mart, [mart_df])
        )
    input_dfs = [core.read(name) for name in mart.inputs()]
    bucket_spec = [mart.key], _resolve_bucket_count(marts, mart, input_dfs)
    return plans.course_completion(
        *input_dfs, place=ByHash(*bucket_spec).placed
    ), PrebucketedLayout(*bucket_spec)


def _publish(
    marts: Layer,
    mart: Mart,
    rows: DataFrame,
    layout: ByHash,
    load: Load | None,
    **metadata,
) -> Table:
    table = marts.table(mart.name, layout=layout)
    table.rebuild(
        rows, load, properties={"definition": dataclasses.asdict(mart), **metadata}
    )
    log.info("stored mart %s", mart.name)
    return table


def create_marts(
    core: Layer,
    marts: Layer,
    definitions: Iterable[Mart] = STANDARD_MARTS,
    load: Load | None = None,
) -> None:
    """Create or replace marts. A mart that fails to build keeps its previous version.

    Nothing is written unless all input star tables and the mart layer are accessible.
    """
    pending_marts = [
        mart for mart in definitions if not marts.table(mart.name).has_taken(load)
    ]
    # Capture versions before reading the tables, so that a load in between leaves the mart marked as stale.
    input_versions = {mart: _get_input_versions(core, mart) for mart in pending_marts}
    mart_plans = run_concurrently(
        marts.spark, lambda mart: _plan_mart(core, marts, mart), pending_marts
    )
    marts.check_reachable()
    run_concurrently(
        marts.spark,
        lambda mart: _publish(
            marts,
            mart,
            *mart_plans[mart],
            load,
            core=core.folder.path,
            built_from=input_versions[mart],
        ),
        pending_marts,
    )


def refresh(
    core: Layer, marts: Layer, names: Iterable[str] = (), only_stale: bool = False
) -> list[str]:
    """Fully refresh the named marts (default: all) from their stored definitions; return the refreshed names.

    With `only_stale`, a mart is skipped if none of its star tables has changed since it was built.
    """
    names = list(names) or list_marts(marts)
    if not names:
        raise TableNotFoundError(f"there is no mart in {marts.folder.path}")
    definitions = [read_mart_definition(marts, name) for name in names]
    to_refresh = [
        mart
        for mart in definitions
        if not only_stale or find_changed_inputs(core, marts, mart.name)
    ]
    create_marts(core, marts, to_refresh)
    return [mart.name for mart in to_refresh]


def read_mart_definition(marts: Layer, name: str) -> Mart:
    """Return a mart's latest stored definition. Raises `TableNotFoundError` if the mart does not exist."""
    properties = marts.table(name).version().properties
    if "definition" not in properties:
        raise TableNotFoundError(f"there is no mart named {name}")
    return Mart(**properties["definition"])


def find_changed_inputs(core: Layer, marts: Layer, name: str) -> list[str]:
    """Return the input star tables that have been modified since the mart was built."""
    input_versions = marts.table(name).version().properties.get("built_from", {})

    def has_changed(table: str) -> bool:
        previous = core.table(table).version(input_versions[table])
        current = core.table(table).version()
        return (previous.schema, previous.folders, previous.change_sets) != (
            current.schema,
            current.folders,
            current.change_sets,
        )

    input_names = read_mart_definition(marts, name).inputs()
    return [
        table
        for table in input_names
        if table not in input_versions or has_changed(table)
    ]


def outdated_rows(core: Layer, marts: Layer, name: str) -> DataFrame:
    """Return the rows that a refresh would remove or add, with their `stored_copies` and `current_copies`."""
    current_df = read_mart_definition(marts, name).rows(core)
    occurrences_df = count_row_occurrences(
        {"stored_copies": marts.read(name), "current_copies": current_df}
    )
    return occurrences_df.filter(F.col("stored_copies") != F.col("current_copies"))


def list_marts(marts: Layer) -> list[str]:
    """List the marts in a layer, excluding the state tables that updaters store there."""
    return [
        name
        for name in marts.names()
        if "definition" in marts.table(name).version().properties
    ]


def read_mart_rows(marts: Layer) -> DataFrame:
    """Return the ids and main measure (as `amount`) of every row in the standard marts, labeled by `mart`."""
    mart_dfs = {
        name: marts.read(name).withColumnRenamed(measure, "amount")
        for name, measure in MEASURE_COLUMNS.items()
    }
    return union_with_label("mart", mart_dfs).select(
        "mart", "user_id", "course_id", "lesson_id", "amount"
    )


def compute_mart_totals(
    marts: Layer, measure_columns: Mapping[str, str] = MEASURE_COLUMNS
) -> DataFrame:
    """Return the row count and the sum of the main measure for each standard mart."""
    return compute_table_totals(
        {name: marts.read(name) for name in measure_columns}, measure_columns
    )


def get_key_distribution(marts: Layer, name: str) -> DataFrame:
    """Return the `row_count` and file `bucket` for each `key_value` of a stored mart."""
    key = read_mart_definition(marts, name).key
    key_buckets_df = marts.read(name).select(
        F.col(key).alias("key_value"), get_file_bucket_id().alias("bucket")
    )
    return counted(key_buckets_df, ["key_value", "bucket"], "row_count").select(
        "key_value", "row_count", "bucket"
    )


def _get_input_versions(core: Layer, mart: Mart) -> dict[str, int]:
    return {name: core.table(name).version().number for name in mart.inputs()}
