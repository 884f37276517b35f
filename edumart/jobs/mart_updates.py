"""Update marts incrementally, one batch at a time, without rereading earlier batches.

Each updater first writes the batch's changes to its state tables, then derives the mart's changes from those
stored rows. Every write is tagged with the batch's `Load`, so reapplying a batch is idempotent, whether it
succeeded or was interrupted at any point. An interrupted batch must be retried before the next one is
applied, which a streaming query does automatically. Dimensions are assumed to be static.

An updater can continue from a fully built or refreshed mart by first initializing its state from the fact
tables the mart was built from. It does not write to the fact tables, so load each batch into them as well,
with the same `Load`, or the next refresh will omit that batch.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart import schemas
from edumart.jobs.marts import (
    COURSE_COMPLETION,
    INACTIVE_USERS,
    LESSON_POPULARITY,
    Mart,
    publish_mart,
    read_mart_definition,
)
from edumart.jobs.tallies import ViewAggregateStore
from edumart.operators.bitsets import (
    build_bitsets,
    count_set_bits,
    subtract_bitsets,
    union_bitsets,
)
from edumart.operators.frames import (
    counted,
    select_distinct_not_null,
    filter_not_null,
    union_all,
)
from edumart.operators.joins import lookup_join, null_safe_join
from edumart.plans import marts as plans
from edumart.plans.basics import ENROLLMENT_KEY, build_viewed_bitsets
from edumart.plans.star import FACTS, VIEW_FACT, filter_known_lesson_views
from edumart.sources.parquet import read_table, read_tables
from edumart.storage.changes import build_tombstones
from edumart.storage.table import Table
from edumart.storage.versions import Load
from edumart.storage.warehouse import Layer

LESSON_BITMAP_SCHEMA = schemas.columns(
    user_id=schemas.ID, course_id=schemas.ID, word=schemas.ID, bits=schemas.ID
)
USER_ACTIVITY_SCHEMA = schemas.columns(
    user_id=schemas.ID, enrollments=schemas.COUNT, views=schemas.COUNT
)


class MartUpdater(ABC):
    """Base class for applying batches to a mart on top of its last full build, if any. `keys` are the upsert keys."""

    def __init__(self, marts: Layer, definition: Mart, keys: Sequence[str]):
        self.marts = marts
        self.definition = definition
        self.keys = keys
        self.mart = marts.table(definition.name)

    def read(self) -> DataFrame:
        """Return the stored mart, creating it from the current (initially empty) state if it does not exist."""
        if not self.mart.exists():
            self._publish(None)
        return self.mart.read()

    def _update(self, load: Load, update_state: Callable[[], None]) -> None:
        """Apply a batch unless the mart already includes it, through this updater or its last full build."""
        version = self.mart.version()
        fact_versions = self._facts_of_build()
        if version.has_taken(load) or any(
            table.version(number).has_taken(load)
            for table, number in fact_versions.values()
        ):
            return
        if self.mart.exists() and not version.properties.get("incremental"):
            if (
                not fact_versions
                or self._stored_definition().plan != self.definition.plan
            ):
                raise ValueError(
                    f"{self.definition.name} was not built from stored facts by the standard plan"
                )
            fact_snapshots = {
                name: table.read_as_of(number)
                for name, (table, number) in fact_versions.items()
            }
            self._restart(fact_snapshots, Load("full build", version.number))
        update_state()
        self._publish(load)

    def _facts_of_build(self) -> dict[str, tuple[Table, int]]:
        """Return the fact tables and versions used by the mart's last full build, if any."""
        properties = self.mart.version().properties
        if "core" not in properties:
            return {}
        core = Layer(self.marts.spark, properties["core"])
        return {
            name: (core.table(name), number)
            for name, number in properties["built_from"].items()
            if name in FACTS
        }

    def _stored_definition(self) -> Mart:
        return (
            read_mart_definition(self.marts, self.definition.name)
            if self.mart.exists()
            else self.definition
        )

    def _publish(self, load: Load | None) -> None:
        """Upsert the rows changed by `load`. The first publish writes the full mart using the current dimensions."""
        properties = self.mart.version().properties
        if properties.get("incremental"):
            self.mart.upsert(self._changed_rows(load), self.keys, load)
        else:
            lineage = {
                name: properties[name]
                for name in ("core", "built_from")
                if name in properties
            }
            publish_mart(
                self.marts,
                self._stored_definition(),
                self._all_rows(),
                load,
                incremental=True,
                **lineage,
            )

    @abstractmethod
    def _restart(self, facts: Mapping[str, DataFrame], load: Load) -> None:
        """Rebuild the state from the given fact tables."""

    @abstractmethod
    def _all_rows(self) -> DataFrame:
        """Compute the full mart from the stored state."""

    @abstractmethod
    def _changed_rows(self, load: Load) -> DataFrame:
        """Return the change set for the keys whose state was written by `load`."""


class PopularityUpdater(MartUpdater):
    """Incrementally updates the lesson popularity mart from per-lesson view and viewer aggregates."""

    def __init__(self, marts: Layer, lessons: DataFrame, courses: DataFrame):
        super().__init__(marts, LESSON_POPULARITY, ["lesson_id"])
        self.lessons, self.courses = lessons, courses
        view_time_aggs = {"first_view": F.min, "last_view": F.max}
        self.tally = ViewAggregateStore(
            marts,
            "lesson_totals",
            schemas.columns(lesson_id=schemas.ID),
            extremes=view_time_aggs,
        )

    def apply(self, views: DataFrame, load: Load) -> None:
        """Add a batch of views to the aggregates and upsert the affected lessons."""
        lesson_row_counts = counted(self.lessons, ["lesson_id"], "copies")
        self._update(load, lambda: self.tally.add(views, load, lesson_row_counts))

    def _restart(self, facts: Mapping[str, DataFrame], load: Load) -> None:
        self.tally.restart(facts[VIEW_FACT], load)

    def _all_rows(self) -> DataFrame:
        return plans.lesson_popularity_from_totals(
            self.lessons, self.courses, self.tally.totals.read()
        )

    def _changed_rows(self, load: Load) -> DataFrame:
        totals = self.tally.totals.written_by(load)
        viewed_lessons = lookup_join(self.lessons, totals, "lesson_id", "left_semi")
        return plans.lesson_popularity_from_totals(viewed_lessons, self.courses, totals)


class CompletionUpdater(MartUpdater):
    """Incrementally updates the course completion mart using a bitset of viewed lessons per mart row."""

    def __init__(
        self,
        marts: Layer,
        users: DataFrame,
        courses: DataFrame,
        lessons: DataFrame,
        enrollments: DataFrame,
    ):
        super().__init__(marts, COURSE_COMPLETION, ENROLLMENT_KEY)
        self.users = users
        self.courses = courses
        self.lessons = lessons
        self.enrollments = enrollments
        self.counted = marts.table("counted_lessons", LESSON_BITMAP_SCHEMA)
        self.owners = marts.table("enrollment_owners")

    def apply(self, views: DataFrame, load: Load) -> None:
        """Record a batch's newly viewed lessons and upsert the affected mart rows."""

        def update_state() -> None:
            self.counted.merge_small_folders()
            self.counted.append(self._uncounted(views), load)

        self._update(load, update_state)

    def advanced_by(self, load: Load) -> DataFrame:
        """Return the mart rows updated by `load`, with their old and new progress and a `finished` flag."""
        increments = (
            self.counted.written_by(load)
            .groupBy(ENROLLMENT_KEY)
            .agg(count_set_bits().alias("gain"))
        )
        updated_rows = null_safe_join(
            self.mart.written_by(load), increments, ENROLLMENT_KEY
        )
        return updated_rows.withColumn(
            "old_viewed", F.col("lessons_viewed") - F.col("gain")
        ).select(
            "user_id",
            "user_name",
            "course_id",
            "course_title",
            "old_viewed",
            F.col("lessons_viewed").alias("new_viewed"),
            plans.completion_rate("old_viewed").alias("old_rate"),
            F.col("completion_rate").alias("new_rate"),
            (F.col("lessons_viewed") == F.col("lessons_in_course")).alias("finished"),
        )

    def _all_rows(self) -> DataFrame:
        enrollment_keys = self._owners().select(
            F.col("owner_id").alias("user_id"), "course_id"
        )
        progress = _count_lessons_viewed(
            union_all([enrollment_keys, self.counted.read()])
        )
        progress_with_names = lookup_join(
            progress, plans.get_user_names(self.users), "user_id", "left"
        )
        return plans.build_completion_rows(
            self.courses, self.lessons, progress_with_names
        )

    def _changed_rows(self, load: Load) -> DataFrame:
        changed_keys = self.counted.written_by(load).select(ENROLLMENT_KEY).distinct()
        progress = _count_lessons_viewed(
            null_safe_join(
                self.counted.read(), changed_keys, ENROLLMENT_KEY, "left_semi"
            )
        )
        updated_rows = null_safe_join(
            self.mart.read().drop("lessons_viewed"), progress, ENROLLMENT_KEY
        )
        return updated_rows.withColumn("completion_rate", plans.completion_rate())

    def _restart(self, facts: Mapping[str, DataFrame], load: Load) -> None:
        self.owners.rebuild(self._enrollment_owners(), load)
        self.counted.rebuild(
            self._per_row(build_bitsets(facts[VIEW_FACT], ENROLLMENT_KEY, "lesson_id")),
            load,
        )

    def _uncounted(self, views: DataFrame) -> DataFrame:
        """Return, per mart row, a bitset of the lessons in `views` that have not been counted yet."""
        viewed_bitsets = self._per_row(build_viewed_bitsets(views, self.lessons))
        if not self.counted.exists():
            return viewed_bitsets
        existing_bitsets = null_safe_join(
            self.counted.read(), viewed_bitsets, [*ENROLLMENT_KEY, "word"], "left_semi"
        )
        return subtract_bitsets(viewed_bitsets, existing_bitsets, ENROLLMENT_KEY)

    def _per_row(self, viewed_bitsets: DataFrame) -> DataFrame:
        """Filter bitsets to enrolled users and merge them under the `user_id` of their mart row."""
        enrolled_bitsets = lookup_join(viewed_bitsets, self._owners(), ENROLLMENT_KEY)
        return union_bitsets(
            enrolled_bitsets.withColumn("user_id", F.col("owner_id")), ENROLLMENT_KEY
        )

    def _owners(self) -> DataFrame:
        if not self.owners.exists():
            self.owners.replace(self._enrollment_owners())
        return self.owners.read()

    def _enrollment_owners(self) -> DataFrame:
        """Map each enrolled (`user_id`, `course_id`) pair to its mart row's `owner_id` (null for unknown users)."""
        known_users = select_distinct_not_null(self.users, "user_id").withColumn(
            "owner_id", F.col("user_id")
        )
        enrollment_keys = (
            filter_not_null(self.enrollments, "course_id")
            .select(ENROLLMENT_KEY)
            .distinct()
        )
        return lookup_join(enrollment_keys, known_users, "user_id", "left")


class InactiveUsersUpdater(MartUpdater):
    """Incrementally updates the inactive users mart, adding users on enrollment and deleting them on first view."""

    def __init__(self, marts: Layer, users: DataFrame, lessons: DataFrame):
        super().__init__(marts, INACTIVE_USERS, ["user_id"])
        self.users, self.lessons = users, lessons
        self.activity = marts.table("user_activity", USER_ACTIVITY_SCHEMA)

    def apply(self, enrollments: DataFrame, views: DataFrame, load: Load) -> None:
        """Add a batch of enrollments and views to the activity counts, then upsert or delete the affected users."""

        def update_state() -> None:
            new_activity = plans.user_activity(
                enrollments, filter_known_lesson_views(views, self.lessons)
            )
            existing_activity = self.activity.read().join(
                new_activity, "user_id", "left_semi"
            )
            self.activity.upsert(
                plans.sum_user_activity(existing_activity.unionByName(new_activity)),
                ["user_id"],
                load,
            )

        self._update(load, update_state)

    def _restart(self, facts: Mapping[str, DataFrame], load: Load) -> None:
        self.activity.rebuild(
            plans.user_activity(facts["fact_enrollments"], facts[VIEW_FACT]), load
        )

    def _all_rows(self) -> DataFrame:
        return plans.inactive_users_from_activity(self.users, self.activity.read())

    def _changed_rows(self, load: Load) -> DataFrame:
        activity = self.activity.written_by(load)
        viewers = activity.filter(F.col("views") > 0)
        newly_active_users = lookup_join(
            self.mart.read().select("user_id"), viewers, "user_id", "left_semi"
        )
        return union_all(
            [
                plans.inactive_users_from_activity(self.users, activity),
                build_tombstones(newly_active_users),
            ]
        )


def lesson_popularity_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the popularity mart from the first batch of views, apply the next batch and return the mart."""
    updater = PopularityUpdater(
        Layer.scratch(spark), *read_tables(spark, data_dir, "lessons", "courses")
    )
    for batch_name in ("lesson_views", "lesson_views_next"):
        updater.apply(read_table(spark, data_dir, batch_name), Load(batch_name))
    return updater.read()


def course_completion_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the completion rows affected by the next batch of views and return their old and new progress."""
    static_tables = read_tables(
        spark, data_dir, "users", "courses", "lessons", "enrollments"
    )
    updater = CompletionUpdater(Layer.scratch(spark), *static_tables)
    for batch_name in ("lesson_views", "lesson_views_next"):
        updater.apply(read_table(spark, data_dir, batch_name), Load(batch_name))
    return updater.advanced_by(Load("lesson_views_next"))


def _count_lessons_viewed(bitsets: DataFrame) -> DataFrame:
    """Compute `lessons_viewed` per mart row. Batches append disjoint bitsets, so their bit counts can be summed."""
    return bitsets.groupBy(ENROLLMENT_KEY).agg(count_set_bits().alias("lessons_viewed"))
