"""Mix sources according to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled for every epoch, concatenated and split into fixed-size token blocks.
Slot i of the mix is assigned the golden-ratio point i / phi mod 1, which the cumulative weights map to a source.
The slot's rank among that source's slots selects its block. As a result, every contiguous range of the mix, not
just the mix as a whole, matches the target proportions to within a few blocks.

Only document sizes are shuffled, never texts. Sums and ranks are distributed, so sources can be of any size.
"""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.llm.corpus import (
    DOC_KEY,
    key_columns,
    read_corpus,
    text_or_empty,
    word_count,
)
from edumart.llm.offsets import hash_range_id, get_range_count, with_offsets
from edumart.llm.steps import stored
from edumart.operators.frames import counted
from edumart.operators.ordering import explode_range

Source = str | None
Weights = Mapping[Source, float]

# Weights are job configuration. One row per source is collected and broadcast, so the source count is capped.
MAX_SOURCES = 100_000
GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
MAX_STEP_CANDIDATES = 256

_MEMBER_KEYS = [*DOC_KEY, "source_no", "copy"]


@dataclass(frozen=True)
class Mix:
    """A data mixture and its training order.

    `members` has one row per input row, with its `size`, `source_size` and its source's `target`. Each row of
    `spans` maps `length` tokens of a member, beginning at token `start`, to position `offset` of the block in
    `slot`. `epoch` identifies the pass over the source that the span belongs to.
    """

    members: DataFrame
    spans: DataFrame

    def amounts(self) -> DataFrame:
        """Return `members` with the number of tokens `taken` from each, summed across epochs."""
        token_counts = self.spans.groupBy(_MEMBER_KEYS).agg(
            F.sum("length").alias("taken")
        )
        return self.members.join(token_counts, _MEMBER_KEYS, "left").fillna(0, "taken")

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs`, each repeated as many times as the mix samples it.

        Texts are never truncated: the document cut off by a source's target counts if at least half is sampled.
        """
        join_key = F.struct(*DOC_KEY, "source").alias("origin")
        repeat_count = F.sum(
            F.round(F.col("taken") / F.col("size")).cast("long")
        ).alias("readings")
        counts_df = (
            self.amounts()
            .filter(F.col("taken") > 0)
            .groupBy(join_key)
            .agg(repeat_count)
        )
        keyed_df = docs.select(
            *key_columns(), _source(), F.struct("*").alias("row")
        ).select(join_key, "row")
        sampled_df = keyed_df.dropDuplicates(["origin"]).join(counts_df, "origin")
        return explode_range(sampled_df, F.col("readings"), "reading").select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    share: float = 1.0,
    max_epochs: float = 2,
    block_tokens: int = 2048,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Mix `docs` by `source` into `share` times their total tokens, using at most `max_epochs` epochs per source.

    `weights` may be a callable, which receives the sources sorted by code point. Sources without a weight are
    excluded, and null is a regular source that sorts last. Each source's target is rounded to a whole token.
    `size` is a document's token count and defaults to its word count; documents with no tokens are never sampled.
    Duplicate rows count as separate documents, and empty input returns an empty mix. The result does not depend
    on how `docs` is partitioned.
    """
    if share < 0 or max_epochs < 0 or block_tokens < 1:
        raise ValueError(
            "share and max_epochs cannot be negative, and a block needs a token"
        )
    spark = docs.sparkSession
    size = (
        word_count(text_or_empty())
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    doc_sizes = docs.select("doc_id", *key_columns(), _source(), size.alias("size"))
    doc_sizes = stored(counted(doc_sizes, doc_sizes.columns, "copies"))

    source_sizes = _collect_source_sizes(doc_sizes)
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = compute_capped_targets(
        source_sizes, weights, Fraction(share) * sum(source_sizes.values()), max_epochs
    )
    quotas = [
        min(round(targets[source]), math.floor(max_epochs * source_sizes[source]))
        for source in source_sizes
    ]
    source_lookup = {
        "named": pa.array(source_sizes, pa.string()),
        "source_no": pa.array(range(len(source_sizes)), pa.int32()),
        "source_size": pa.array(source_sizes.values(), pa.int64()),
        "target": pa.array(
            [float(targets[source]) for source in source_sizes], pa.float64()
        ),
        "quota": pa.array(quotas, pa.int64()),
    }
    members = (
        explode_range(doc_sizes, F.col("copies"), "copy")
        .join(
            F.broadcast(spark.createDataFrame(pa.table(source_lookup))),
            F.col("source").eqNullSafe(F.col("named")),
        )
        .drop("copies", "named")
    )
    schedule = build_source_schedule(
        spark, [-(-quota // block_tokens) for quota in quotas]
    )
    spans = _compute_block_spans(members, block_tokens, seed).join(
        schedule, ["source_no", "block"]
    )
    return Mix(members.drop("quota"), spans)


def compute_capped_targets(
    source_sizes: Mapping[Source, int],
    weights: Weights,
    budget: Fraction,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate `budget` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    active_weights = {
        source: Fraction(weights[source])
        for source in source_sizes
        if weights.get(source)
    }
    targets = dict.fromkeys(source_sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: source_sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget * active_weights[source] / remaining_weight,
            Fraction(max_epochs) * source_sizes[source],
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def build_source_schedule(
    spark: SparkSession, block_counts: Sequence[int]
) -> DataFrame:
    """Assign a `source_no` and `block` to each `slot`, given the number of blocks per source.

    The points are a permutation of the slot indices, so every block is scheduled exactly once.
    """
    num_slots = sum(block_counts)
    range_ends = list(itertools.accumulate(block_counts))
    source_ranges = {
        "source_no": pa.array(range(len(block_counts)), pa.int32()),
        "first": pa.array([0, *range_ends][:-1], pa.int64()),
        "last": pa.array([end - 1 for end in range_ends], pa.int64()),
    }
    # Mapping a point to its source is a range join. Binning by the average range width turns it into an equi-join.
    bin_width = num_slots // max(len(block_counts), 1) + 1
    bins = F.explode(
        F.sequence(
            _int_div(F.col("first"), bin_width), _int_div(F.col("last"), bin_width)
        )
    )
    binned_ranges = (
        spark.createDataFrame(pa.table(source_ranges))
        .filter("first <= last")
        .withColumn("bin", bins)
    )
    point = (
        F.col("id").cast("decimal(18,0)")
        * find_golden_ratio_step(num_slots)
        % max(num_slots, 1)
    ).cast("long")
    assignments = (
        spark.range(num_slots)
        .select(
            F.col("id").alias("slot"),
            point.alias("point"),
            _int_div(point, bin_width).alias("bin"),
        )
        .join(F.broadcast(binned_ranges), "bin")
        .filter(F.col("point").between(F.col("first"), F.col("last")))
        .select("slot", "source_no")
    )
    range_id = _int_div(F.col("slot"), num_slots // get_range_count(spark) + 1)
    return with_offsets(assignments, "source_no", range_id, ["slot"], F.lit(1), "block")


def find_golden_ratio_step(num_slots: int) -> int:
    """Find the step near `num_slots` / phi that is coprime with `num_slots` and has the lowest discrepancy bound.

    A step's discrepancy is bounded by the sum of the terms of its continued fraction (Niederreiter, 1978).
    """

    def discrepancy_key(step: int) -> tuple[int, int]:
        term_sum, dividend, divisor = 0, num_slots, step
        while divisor:
            term_sum, dividend, divisor = (
                term_sum + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return term_sum, abs(step - ideal_step)

    ideal_step = round(num_slots * GOLDEN_FRACTION)
    candidates = range(
        max(1, ideal_step - MAX_STEP_CANDIDATES // 2),
        ideal_step + MAX_STEP_CANDIDATES // 2,
    )
    return min(
        (step for step in candidates if math.gcd(step, num_slots) == 1),
        key=discrepancy_key,
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix of 150% of the total word count, with source weights cycling 3, 1, 2 and at most two epochs."""
    return mix_sources(
        docs, lambda sources: dict(zip(sources, itertools.cycle((3, 1, 2)))), 1.5, 2
    )


def mixed_source_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words sampled by the standard mix."""
    amounts = build_standard_mix(read_corpus(spark, data_dir)).amounts()
    return amounts.select("doc_id", "size", "source_size", "target", "taken", "source")


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    """Collect the token count of each source, with sources sorted by code point (nulls last)."""
    totals = doc_sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")))
    rows = totals.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"a mix can weigh {MAX_SOURCES} sources; group them more coarsely"
        )
    return dict(map(tuple, rows))


def _compute_block_spans(members: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Pack each source's shuffled documents into blocks, up to its quota, and return the spans in each `block`."""
    epochs = F.sequence(F.lit(0), F.expr("(quota - 1) div source_size"))
    doc_epochs = (
        members.filter((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("lap", F.col("epoch") * MAX_SOURCES + F.col("source_no"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", *DOC_KEY, "copy"))
    )
    range_id = hash_range_id(members.sparkSession, F.col("draw"))
    doc_offsets = with_offsets(
        doc_epochs,
        "lap",
        range_id,
        ["draw", *DOC_KEY, "copy"],
        F.col("size"),
        "earlier",
    )

    doc_start = F.col("epoch") * F.col("source_size") + F.col("earlier")
    doc_end = F.least(doc_start + F.col("size"), "quota")
    blocks = F.sequence(
        _int_div(doc_start, block_tokens), _int_div(doc_end - 1, block_tokens)
    )
    block_start = F.col("block") * block_tokens
    span_start = F.greatest(doc_start, block_start)
    return (
        doc_offsets.filter(doc_start < doc_end)
        .withColumn("block", F.explode(blocks))
        .select(
            "doc_id",
            "source",
            *_MEMBER_KEYS,
            "epoch",
            "block",
            (span_start - block_start).alias("offset"),
            (span_start - doc_start).alias("start"),
            (F.least(doc_end, block_start + block_tokens) - span_start).alias("length"),
        )
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
