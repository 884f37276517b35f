"""Exact item co-occurrence counts that avoid enumerating all pairs in large baskets.

An item's `support` is its number of baskets, and a basket's `width` is its number of items. Narrow baskets (at
most `max_narrow_size` items) are expanded into pairs directly, at a bounded cost per row. Wide baskets are
indexed as one bitset per item, and yield a candidate pair only if the bitsets show that it may still qualify.

The number of rows generated therefore scales with the result size, but the number of bitset checks does not: an
item is checked against a wide basket's items unless its support or current neighbours prune that basket. In the
worst case, where items co-occur only in differing wide baskets, this is quadratic in basket width, though
distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edumart.operators.bitsets import build_bitsets, get_word_index
from edumart.operators.frames import counted, select_distinct_not_null, union_all
from edumart.operators.joins import lookup_join
from edumart.operators.ordering import add_global_row_number, get_top_k_per_key
from edumart.operators.sizes import spread
from edumart.storage.scratch import Scratch, materialize

MAX_NARROW_BASKET_SIZE = 64
ITEMS_PER_SALT_BUCKET = 1024
# Pairs per basket item assumed when sizing tasks. Narrow baskets yield at most `MAX_NARROW_BASKET_SIZE` / 2 per item.
PAIRS_PER_MEMBER = 8
# Wide baskets are searched at each of these minimum similarities in turn, until an item has enough neighbours.
SIMILARITY_THRESHOLDS = (0.8, 0.7, 0.6, 0.5, 0.35, 0.2, 0.1, 0.0)
# Skip the remaining thresholds once finishing the search takes at most this many checks per row.
FINAL_PASS_CHECKS_PER_ROW = 8

_PAIR_COLUMNS = ["item", "support", "other", "other_support"]


def find_similar_items(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    k: int,
    min_shared: int,
    max_narrow_size: int = MAX_NARROW_BASKET_SIZE,
) -> DataFrame:
    """Return the top `k` neighbours (`other`) of each `item` by Jaccard `similarity`.

    A pair must co-occur in at least `min_shared` baskets. The result includes the rank (`place`) and the
    co-occurrence count (`shared`). Ties go to the smaller id.
    """
    basket_items = materialize(
        _get_frequent_basket_items(df, basket_col, item_col, min_shared)
    )
    pairs = _count_narrow_basket_pairs(basket_items, max_narrow_size)
    if basket_items.filter(F.col("width") > max_narrow_size).isEmpty():
        return _select_top_neighbours(
            _compute_symmetric_similarity(pairs.filter(F.col("shared") >= min_shared)),
            k,
        )
    with Scratch(df.sparkSession) as scratch:
        wide_index = _WideBasketIndex(
            basket_items, max_narrow_size, min_shared, scratch
        )
        return materialize(
            wide_index.improve(
                _select_top_neighbours(
                    _compute_symmetric_similarity(wide_index.completed(pairs)), k
                ),
                k,
            )
        )


def find_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_shared: int,
    max_narrow_size: int = MAX_NARROW_BASKET_SIZE,
) -> DataFrame:
    """Return all itemsets of two or more `items`, as sorted arrays, found in at least `min_shared` `baskets`.

    Itemsets grow by one item per iteration, starting from their least frequent item. Each has a `tail` of
    candidate extensions: only higher-support items that form a frequent pair with that first item, never a whole
    basket. Baskets with the same itemset and tail are aggregated into one row with a `weight`.
    """
    with Scratch(df.sparkSession) as scratch:
        basket_items = scratch.keep(
            _get_frequent_basket_items(df, basket_col, item_col, min_shared)
        )
        pairs = _count_narrow_basket_pairs(basket_items, max_narrow_size)
        if not basket_items.filter(F.col("width") > max_narrow_size).isEmpty():
            pairs = _WideBasketIndex(
                basket_items, max_narrow_size, min_shared, scratch
            ).with_all_frequent(pairs)
        frequent_pairs = scratch.keep(
            pairs.filter(F.col("shared") >= min_shared).select("item", "other")
        )
        extendable = (
            _match_pairs_to_baskets(basket_items, frequent_pairs)
            .groupBy("basket", "item")
            .agg(F.sort_array(F.collect_list("other")).alias("tail"))
            .transform(counted, [F.array("item").alias("items"), "tail"], "weight")
        )
        levels = []
        while not levels or not extendable.isEmpty():
            levels.append(materialize(_extend_itemsets(extendable, min_shared)))
            extendable = levels[-1].filter(F.size("tail") > 0)
    return (
        union_all(levels)
        .select(F.sort_array("items").alias("items"), "baskets")
        .distinct()
    )


class _WideBasketIndex:
    """Inverted index from each item to a bitset of its wide baskets, which are numbered by ascending width.

    Each bitset row holds the `bits` of one `word` and, in `later`, the item's basket count in higher words.
    """

    def __init__(
        self,
        basket_items: DataFrame,
        max_narrow_size: int,
        min_shared: int,
        scratch: Scratch,
    ):
        self.min_shared = min_shared
        self.scratch = scratch
        wide_items = basket_items.filter(F.col("width") > max_narrow_size)
        basket_numbers = add_global_row_number(
            wide_items.select("width", "basket").distinct(),
            ["width", "basket"],
            "number",
            scratch,
        )
        numbered = lookup_join(
            wide_items, basket_numbers.drop("width"), "basket"
        ).withColumn("word", get_word_index(F.col("number")))
        suffix_count = F.sum(F.bit_count("bits")).over(
            Window.partitionBy("item").orderBy(F.desc("word"))
        )
        bitsets = build_bitsets(numbered, ["item"], "number").withColumn(
            "later", suffix_count - F.bit_count("bits")
        )
        self.sets = scratch.keep(bitsets)
        # A pair's overlap cannot exceed either item's basket count from their first common basket onwards (the
        # prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
        remaining_count = F.col("later") + F.bit_count(
            _shift_to_current_basket(F.col("bits"))
        )
        entries = lookup_join(numbered, self.sets, ["item", "word"]).withColumn(
            "onwards", remaining_count
        )
        self.entries = scratch.keep(entries.filter(F.col("onwards") >= min_shared))

    def completed(self, pairs: DataFrame) -> DataFrame:
        """Add wide-basket counts to `shared` for the distinct `pairs`, and keep those that reach `min_shared`."""
        with_item_bits = lookup_join(
            pairs.select(_PAIR_COLUMNS), self.sets.drop("later"), "item"
        )
        with_both_bits = lookup_join(
            with_item_bits,
            self.sets.drop("later").toDF("other", "word", "other_bits"),
            ["other", "word"],
        )
        wide_counts = with_both_bits.withColumn(
            "shared", F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))
        )
        return _sum_pair_counts([pairs, wide_counts]).filter(
            F.col("shared") >= self.min_shared
        )

    def with_all_frequent(self, narrow_pairs: DataFrame) -> DataFrame:
        """Return all pairs that reach `min_shared`, given the pair counts from the narrow baskets."""
        candidate_pairs = self.propose(
            self.entries.withColumn("floor", F.lit(0.0)), self.entries, one_way=True
        )
        return self.completed(
            self.scratch.keep(_sum_pair_counts([narrow_pairs, candidate_pairs]))
        )

    def improve(self, top_k: DataFrame, k: int) -> DataFrame:
        """Return each item's top `k` neighbours overall, given its `top_k` among items sharing a narrow basket.

        An item's current k-th highest similarity is a lower bound (`floor`) for the search. Since it may be 0, the
        bound is raised to each of the `SIMILARITY_THRESHOLDS` in turn, for items that still have too few
        neighbours after the previous threshold.
        """
        candidates = self.scratch.keep(self._offers(k))
        last_threshold = float("inf")
        final_pass_budget = FINAL_PASS_CHECKS_PER_ROW * self.entries.count()
        for threshold in SIMILARITY_THRESHOLDS:
            top_k = self.scratch.keep(top_k)
            lower_bounds = top_k.filter(F.col("place") == k).select(
                "item", F.col("similarity").alias("floor")
            )
            probes = lookup_join(self.entries, lower_bounds, "item", "left").fillna(
                0, "floor"
            )
            probes = _apply_prefix_filter(
                probes.filter(F.col("floor") < last_threshold)
            )
            if not (num_checks := probes.agg(F.sum("width")).first()[0]):
                break
            last_threshold = 0.0 if num_checks <= final_pass_budget else threshold
            probes = _apply_prefix_filter(
                probes.withColumn("floor", F.greatest("floor", F.lit(last_threshold)))
            )
            verified_pairs = self.completed(
                self.scratch.keep(self.propose(probes, candidates).distinct())
            )
            # Pairs that also share narrow baskets are undercounted here, but `top_k` was built from their full counts.
            by_pair = union_all(
                [top_k, _compute_symmetric_similarity(verified_pairs)]
            ).groupBy("item", "other")
            top_k = _select_top_neighbours(
                by_pair.agg(
                    *(F.max(name).alias(name) for name in ("shared", "similarity"))
                ),
                k,
            )
            if not last_threshold:
                break
        return top_k

    def propose(
        self, probes: DataFrame, candidates: DataFrame, one_way: bool = False
    ) -> DataFrame:
        """Generate candidate pairs that may reach `min_shared` and the probe's `floor`, once per shared word."""
        # Salt the probes and replicate the candidates to every salt bucket, to split a basket across many tasks.
        num_buckets = F.ceil(F.col("width") / ITEMS_PER_SALT_BUCKET)
        candidate = F.struct("support", "item", "bits", "later").alias("offer")
        replicated = candidates.select(
            "number",
            F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("lane"),
            candidate,
        )
        joined = probes.withColumn(
            "lane", F.pmod(F.xxhash64("item"), num_buckets)
        ).join(replicated, ["number", "lane"])

        common_bits = F.col("bits").bitwiseAND(F.col("offer.bits"))
        max_overlap = F.bit_count(common_bits) + F.least("later", "offer.later")
        candidate_pairs = joined.filter(
            (
                F.bit_count(_shift_to_current_basket(common_bits))
                == F.bit_count(common_bits)
            )
            & (max_overlap >= self.min_shared)
            & (
                max_overlap / (F.col("support") + F.col("offer.support") - max_overlap)
                >= F.col("floor")
            )
            & (
                F.col("item") < F.col("offer.item")
                if one_way
                else F.col("item") != F.col("offer.item")
            )
        )
        pair_items = F.struct("support", "item"), F.struct(
            "offer.support", "offer.item"
        )
        rarer = F.least(*pair_items)
        other = F.greatest(*pair_items)
        return candidate_pairs.select(
            rarer["item"], rarer["support"], other["item"], other["support"]
        ).toDF(*_PAIR_COLUMNS)

    def _offers(self, k: int) -> DataFrame:
        """Return the index entries of the `k` + 1 lowest-support items per bitset signature.

        Among items in exactly the same wide baskets, lower support always gives higher similarity, so the rest
        can be pruned.
        """
        signature = F.struct(
            *(F.bit_xor(F.xxhash64(F.lit(seed), "word", "bits")) for seed in (0, 1))
        )
        items = self.sets.groupBy("item").agg(signature.alias("signature"))
        items = items.join(self.entries.select("item", "support").distinct(), "item")
        rarest_items = get_top_k_per_key(items, "signature", ["support", "item"], k + 1)
        return lookup_join(
            self.entries, rarest_items.select("item"), "item", "left_semi"
        )


def _get_frequent_basket_items(
    df: DataFrame, basket_col: str, item_col: str, min_support: int
) -> DataFrame:
    """Return distinct (`basket`, `item`) rows for frequent items, with the basket `width` and item `support`."""
    basket_items = select_distinct_not_null(df, basket_col, item_col).toDF(
        "basket", "item"
    )
    with_width = lookup_join(
        basket_items, counted(basket_items, ["basket"], "width"), "basket"
    )
    return lookup_join(
        with_width,
        counted(basket_items, ["item"], "support").filter(
            F.col("support") >= min_support
        ),
        "item",
    )


def _count_narrow_basket_pairs(
    basket_items: DataFrame, max_narrow_size: int
) -> DataFrame:
    """Count each pair's co-occurrences in narrow baskets as `shared`, with the lower-support item first."""
    return (
        basket_items.filter(F.col("width").between(2, max_narrow_size))
        .transform(spread, ["basket"], PAIRS_PER_MEMBER)
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list(F.struct("support", "item"))).alias("items"))
        .select("items", F.posexplode("items"))
        .select(
            "col.*",
            F.inline(_slice_after_position("items")).alias("other_support", "other"),
        )
        .transform(spread, ["item", "other"], PAIRS_PER_MEMBER)
        .transform(counted, _PAIR_COLUMNS, "shared")
    )


def _sum_pair_counts(pair_dfs: list[DataFrame]) -> DataFrame:
    all_pairs = spread(union_all(pair_dfs), ["item", "other"], PAIRS_PER_MEMBER)
    return all_pairs.groupBy(_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))


def _compute_symmetric_similarity(pairs: DataFrame) -> DataFrame:
    similarity = F.col("shared") / (
        F.col("support") + F.col("other_support") - F.col("shared")
    )
    reversed_pair = F.struct(F.col("other").alias("item"), F.col("item").alias("other"))
    return pairs.select(
        F.inline(F.array(F.struct("item", "other"), reversed_pair)),
        "shared",
        similarity.alias("similarity"),
    )


def _select_top_neighbours(neighbours: DataFrame, k: int) -> DataFrame:
    return get_top_k_per_key(neighbours, "item", [F.desc("similarity"), "other"], k)


def _apply_prefix_filter(probes: DataFrame) -> DataFrame:
    """Keep entries whose item has enough baskets, from the current one onwards, to reach its similarity `floor`."""
    return probes.filter(F.col("onwards") / F.col("support") >= F.col("floor"))


def _shift_to_current_basket(bits: Column) -> Column:
    return F.call_function(
        "shiftrightunsigned", bits, F.col("number").bitwiseAND(63).cast("int")
    )


def _match_pairs_to_baskets(basket_items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per pair and `basket` that contains both its `item` and its `other`."""
    memberships = basket_items.select("basket", "item")
    probes = lookup_join(memberships, pairs, "item")
    return lookup_join(
        probes,
        memberships.withColumnRenamed("item", "other"),
        ["basket", "other"],
        "left_semi",
    )


def _extend_itemsets(itemsets: DataFrame, min_shared: int) -> DataFrame:
    """Extend every itemset by each item in its tail, and keep the frequent results."""
    extended = (
        itemsets.select("items", "tail", "weight", F.posexplode("tail"))
        .groupBy(
            F.array_append("items", F.col("col")).alias("items"),
            _slice_after_position("tail").alias("tail"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
    support_counts = extended.groupBy("items").agg(F.sum("weight").alias("baskets"))
    return lookup_join(
        extended, support_counts.filter(F.col("baskets") >= min_shared), "items"
    )


def _slice_after_position(array_col: str) -> Column:
    """Return the array elements after the index `pos` produced by `posexplode`."""
    return F.slice(array_col, F.col("pos") + 2, F.size(array_col))
