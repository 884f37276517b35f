"""Running view totals with exact distinct viewer counts, updated incrementally per batch."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edumart import schemas
from edumart.functions.numbers import zero_if_null
from edumart.operators.bitsets import build_bitsets, explode_bitsets, subtract_bitsets
from edumart.operators.frames import filter_not_null, union_all
from edumart.operators.joins import lookup_join
from edumart.session import get_shuffle_partitions
from edumart.storage.layout import ByHash, ByPeriod
from edumart.storage.versions import Load
from edumart.storage.warehouse import Layer


class ViewAggregateStore:
    """Stores `totals` of `views` and `unique_users` per key, with optional min/max view times (`extremes`).

    A state table tracks who has viewed what. It holds only first visits, as bitsets, so repeat views do not
    grow it. If `time` names one of the keys, each key has a bitset of users, both tables are partitioned by
    month, and a batch reads only the months that it covers. Otherwise there must be a single key, and each
    user has a bitset of its ids, bucketed so that a batch scans the bitsets but never shuffles them.
    """

    def __init__(
        self,
        layer: Layer,
        name: str,
        key_schema: StructType,
        time: str | None = None,
        extremes: Mapping[str, Callable[[str], Column]] | None = None,
    ):
        self.keys = key_schema.names
        self.time = time
        self.extremes = extremes or {}
        counts_schema = schemas.extend_schema(
            key_schema, views=schemas.COUNT, unique_users=schemas.COUNT
        )
        totals_schema = schemas.extend_schema(
            counts_schema, **dict.fromkeys(self.extremes, schemas.TIMESTAMP)
        )
        bitset_key_schema, (self.member,) = (
            (key_schema, ["user_id"])
            if time
            else (schemas.columns(user_id=schemas.ID), self.keys)
        )
        self.owner = bitset_key_schema.names

        monthly_layout = ByPeriod(time, "month") if time else None
        bucketed_layout = ByHash(
            [*self.owner, "word"], get_shuffle_partitions(layer.spark), unique=True
        )
        self.totals = layer.table(name, totals_schema, monthly_layout)
        visits_schema = schemas.extend_schema(
            bitset_key_schema, word=schemas.ID, bits=schemas.ID
        )
        self.visits = layer.table(
            f"{name}_visits", visits_schema, monthly_layout or bucketed_layout
        )

    def add(
        self, views: DataFrame, load: Load, weights_df: DataFrame | None = None
    ) -> None:
        """Add `views` to the totals. Afterwards `totals.written_by(load)` returns the affected keys' totals.

        If `weights_df` is given, each key's new view count is multiplied by its `copies` value in that table.
        """
        views = filter_not_null(views, *self.keys)
        if not self.visits.has_taken(load):
            self.visits.merge_small_folders()
            self.visits.append(self.visits_of(views), load)

        delta_df = self._per_key(views)
        if weights_df is not None:
            delta_df = delta_df.join(weights_df, self.keys, "left").withColumn(
                "views", F.col("views") * F.col("copies")
            )
        existing_df = lookup_join(
            self.totals.read_near(views, self.time),
            self._per_key(views),
            self.keys,
            "left_semi",
        )
        self.totals.upsert(
            self._with_new_viewers(union_all([existing_df, delta_df]), load),
            self.keys,
            load,
        )

    def restart(self, views: DataFrame, load: Load) -> None:
        """Discard the existing state and rebuild the totals from `views` alone."""
        views = filter_not_null(views, *self.keys)
        self.visits.rebuild(build_bitsets(views, self.owner, self.member), load)
        self.totals.rebuild(self._with_new_viewers(self._per_key(views), load), load)

    def visits_of(self, views: DataFrame) -> DataFrame:
        """Return the visits in `views` that are not yet in the state table, as bitsets."""
        visits_df = build_bitsets(views, self.owner, self.member)
        existing_df = self.visits.read_near(views, self.time).join(
            visits_df, [*self.owner, "word"], "left_semi"
        )
        return subtract_bitsets(visits_df, existing_df, self.owner)

    def _per_key(self, views: DataFrame) -> DataFrame:
        time_aggs = (
            agg_func("viewed_at").alias(name)
            for name, agg_func in self.extremes.items()
        )
        return views.groupBy(self.keys).agg(F.count("*").alias("views"), *time_aggs)

    def _with_new_viewers(self, totals_df: DataFrame, load: Load) -> DataFrame:
        """Merge the partial totals per key, adding the first visits written by `load` to `unique_users`."""
        new_viewers_df = explode_bitsets(
            self.visits.written_by(load), self.member
        ).withColumn("unique_users", F.lit(1))
        sum_aggs = [
            zero_if_null(F.sum(name)).alias(name) for name in ("views", "unique_users")
        ]
        time_aggs = [
            agg_func(name).alias(name) for name, agg_func in self.extremes.items()
        ]
        return (
            union_all([totals_df, new_viewers_df])
            .groupBy(self.keys)
            .agg(*sum_aggs, *time_aggs)
        )
