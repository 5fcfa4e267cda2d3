"""Exact top-k item co-occurrence, based on shared users.

Counting shared users is a sparse matrix product whose cost is quadratic in the number of items per user. Two
optimizations limit that cost without changing the result:

* Items are partitioned into blocks of equal work. Each block receives its users' baskets (item lists), counts pairs in
  memory and emits only top-k candidates. Items too popular for one block get their counts from the blocks of the items
  they co-occur with; only pairs of two popular items are partitioned by user and summed afterwards. A basket is
  replicated to every block that holds one of its items. To keep that shuffle small, items are encoded as integers,
  users and items that cannot form a pair are filtered out first, and identical baskets are deduplicated with a count.
* The heaviest users are never expanded into pairs. Each is assigned one bit in a per-item bitmask, so the number of
  heavy users two items share is the popcount of the AND of their masks. For pairs linked only by heavy users, items
  with equal masks are interchangeable, so only the top few per mask are compared. Mask width is chosen by cost.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    nvl,
    pmod,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from scorepath.functions.scores import SCORE_DECIMALS, score_sort_key
from scorepath.operators.joins import lookup_join
from scorepath.operators.pair_counting import count_block_pairs
from scorepath.operators.ranking import top_k_per_group, with_position
from scorepath.plans.lineage import materialize, materialize_with_metrics
from scorepath.plans.sizing import estimate_num_partitions, get_shuffle_partitions
from scorepath.plans.tasks import limit_task_size

WORD_BITS = 64
MAX_BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class WorkLimits:
    """Limits on the work per row and per task. Neither affects the result."""

    items_per_basket: int = 1024
    pairs_per_block: int = 4_000_000


def top_cooccurring_items(
    memberships: DataFrame,
    k: int,
    *,
    min_shared: int = 1,
    cosine: bool = False,
    budget: WorkLimits = WorkLimits(),
) -> DataFrame:
    """For each ``item``, rank the top ``k`` other items that share at least ``min_shared`` users with it.

    ``memberships`` must have non-null ``user`` and ``item`` columns; duplicates are ignored. ``score`` is the number of
    ``shared`` users, divided by the geometric mean of the two items' user counts if ``cosine`` is set. Ties are broken
    by ascending ``other``. Returns ``item``, ``position``, ``other``, ``shared`` and ``score``.
    """
    with limit_task_size(memberships):
        pairs, metrics = materialize_with_metrics(
            memberships.select("user", "item").distinct()
        )
        return _top_cooccurring_items(
            pairs, metrics["rows"], k, min_shared, cosine, budget
        )


def _top_cooccurring_items(
    pairs: DataFrame,
    num_rows: int,
    k: int,
    min_shared: int,
    cosine: bool,
    budget: WorkLimits,
) -> DataFrame:
    item_weights = (
        pairs.groupBy("item")
        .agg(count("*").alias("weight"))
        .filter(col("weight") >= min_shared)
    )
    item_weights, metrics = materialize_with_metrics(
        item_weights, largest=F.max("weight"), total=F.sum("weight")
    )
    if _should_prefilter(num_eligible := metrics["total"] or 0, num_rows):
        pairs = lookup_join(pairs, item_weights, "item", "left_semi")
        num_rows = num_eligible
    all_users = _Users.of(pairs, min_size=2)
    if _should_prefilter(all_users.entries, num_rows):
        all_users = replace(
            all_users,
            pairs=materialize(lookup_join(pairs, all_users.sizes, "user", "left_semi")),
        )
    # Scores within this tolerance, before normalizing by the item's own weight, may tie after rounding.
    tolerance = 2 * 10**-SCORE_DECIMALS * math.sqrt(metrics["largest"] or 0)
    search = _CandidatePairSearch(k + 1, min_shared, tolerance, budget)

    def prepare_items(items: DataFrame) -> DataFrame:
        how = "inner" if cosine else "left_semi"
        return materialize(
            items.join(item_weights, "item", how) if cosine or min_shared > 1 else items
        )

    if num_heavy_users := all_users.worth_a_bit(above=budget.items_per_basket):
        pairs_with_bits = all_users.with_bits(
            num_heavy_users, above=budget.items_per_basket
        )
        items = prepare_items(
            _build_item_bitmasks(
                pairs_with_bits, math.ceil(num_heavy_users / WORD_BITS)
            )
        )
        light_users = _Users.of(
            pairs_with_bits.filter(col("bit").isNull()).drop("bit"), min_size=2
        )
        pair_counts = search.with_heavy_users(light_users, items)
    else:
        items = prepare_items(
            all_users.pairs.groupBy("item").agg(count("*").alias("listed"))
        )
        pair_counts = search.strongest_pairs(all_users, items)

    pair_counts = pair_counts.filter(
        (col("item") != col("other")) & (col("shared") >= min_shared)
    )
    score = col("shared").cast("double")
    if cosine:
        if "weight" not in pair_counts.columns:
            pair_counts = _join_item_details(
                materialize(pair_counts), items.select("item", "weight")
            )
        score = score / sqrt(col("weight").cast("double") * col("other_weight"))
    ranked = top_k_per_group(
        pair_counts.withColumn("score", score),
        ["item"],
        [score_sort_key(score).desc(), "other"],
        k,
    )
    return ranked.select("item", "position", "other", "shared", "score")


def _should_prefilter(num_eligible: int, num_rows: int) -> bool:
    """Return whether to filter out ineligible rows early instead of while building baskets.

    The filtering join shuffles every row once and saves two shuffles for each ineligible row.
    """
    return 2 * num_eligible < num_rows


@dataclass(frozen=True)
class _Users:
    """Distinct user-item ``pairs``, item counts per user (``sizes``) and summary statistics of those counts.

    Counts cover only users with at least ``min_size`` items, though ``pairs`` may contain others.
    """

    pairs: DataFrame
    sizes: DataFrame
    min_size: int
    largest: int
    entries: int
    work: float

    @classmethod
    def of(cls, pairs: DataFrame, min_size: int = 1) -> "_Users":
        size = col("size")
        sizes = (
            pairs.groupBy("user").agg(count("*").alias("size")).filter(size >= min_size)
        )
        sizes, metrics = materialize_with_metrics(
            sizes, largest=F.max(size), entries=F.sum(size), work=F.sum(size**2)
        )
        return cls(
            pairs,
            sizes,
            min_size,
            *(metrics[name] or 0 for name in ("largest", "entries", "work")),
        )

    def worth_a_bit(self, above: int) -> int:
        """Return how many of the heaviest users, each with more than ``above`` items, are cheaper to encode as bits.

        Each one saves work quadratic in their item count, but every extra mask word is compared for all other pairs.
        """
        if self.largest <= above:
            return 0
        histogram = (
            self.sizes.filter(col("size") > above)
            .groupBy("size")
            .count()
            .orderBy(desc("size"))
            .toArrow()
        )
        sizes, user_counts = (
            column.to_numpy().astype(float) for column in histogram.columns
        )
        cumulative_users = np.cumsum([0, *user_counts])
        remaining_work = self.work - np.cumsum([0, *(user_counts * sizes**2)])
        return int(
            cumulative_users[
                np.argmin(
                    (remaining_work + self.entries)
                    * (1 + np.ceil(cumulative_users / WORD_BITS))
                )
            ]
        )

    def with_bits(self, num_users: int, above: int) -> DataFrame:
        """Return the pairs with a unique ``bit`` index for each of the ``num_users`` heaviest users, otherwise null."""
        ranked = with_position(
            self.sizes.filter(col("size") > above), [desc("size"), "user"]
        )
        bits = ranked.filter(col("position") <= num_users).select(
            "user", (col("position") - 1).cast("int").alias("bit")
        )
        return lookup_join(self.pairs, materialize(bits), "user", "left")


def _build_item_bitmasks(pairs_with_bits: DataFrame, num_words: int) -> DataFrame:
    """Return each ``item`` with its light-user count (``listed``) and heavy-user bitmask (``mask``)."""
    per_word = pairs_with_bits.groupBy(
        "item", expr(f"int(bit DIV {WORD_BITS})").alias("word")
    ).agg(
        count_if(col("bit").isNull()).alias("listed"),
        expr(f"bit_or(shiftleft(1L, bit % {WORD_BITS})) AS bits"),
    )
    word_map = map_from_entries(
        collect_list(when(col("word").isNotNull(), struct("word", "bits")))
    )
    items = per_word.groupBy("item").agg(
        F.sum("listed").alias("listed"), word_map.alias("mask")
    )
    word_indices = sequence(lit(0), lit(num_words - 1))
    return items.withColumn(
        "mask",
        transform(word_indices, lambda i: nvl(try_element_at("mask", i), lit(0))),
    )


def _count_set_bits(words: Column) -> Column:
    return aggregate(words, lit(0), lambda acc, word: acc + bit_count(word))


@dataclass(frozen=True)
class _CandidatePairSearch:
    """Finds candidate pairs for each item's top ``keep``, including its self-pair.

    The ``items`` argument holds each item's user count in ``listed``, with optional ``weight`` and ``mask`` columns.
    """

    keep: int
    min_shared: int
    slack: float
    budget: WorkLimits

    def strongest_pairs(self, users: _Users, items: DataFrame) -> DataFrame:
        """Return candidate pairs with their weights and number of shared ``users``. Masks affect only the selection."""
        k = self.keep
        min_shared = self.min_shared
        tolerance = self.slack
        spark = items.sparkSession
        max_pairs = self.budget.pairs_per_block
        num_blocks = max(
            math.ceil(users.work / max_pairs),
            estimate_num_partitions(spark, users.entries),
        )
        is_popular = (
            col("listed") * (users.work / max(1, users.entries)) > max_pairs / 2
        )

        # Number items by weight so the code determines the weight. n pairs yield fewer than sqrt(2n) distinct weights.
        weighted = (
            items if "weight" in items.columns else items.withColumn("weight", lit(1))
        )
        code = (2 * col("position") + is_popular.cast("int")).cast("int")
        encoded = materialize(
            with_position(weighted, ["weight", "item"]).withColumn("code", code)
        )
        weights = (
            encoded.groupBy("weight")
            .agg(F.min("code").alias("code"))
            .toArrow()
            .sort_by("code")
        )

        def count_pairs(key: tuple[pa.Scalar], baskets: pa.Table) -> pa.Table:
            return count_block_pairs(
                key[0].as_py(), num_blocks, baskets, weights, k, min_shared, tolerance
            )

        entries = lookup_join(
            users.pairs, encoded.drop("listed", "weight", "position"), "item"
        ).drop("item")
        num_tasks = max(
            min(num_blocks, get_shuffle_partitions(spark)),
            math.ceil(num_blocks / MAX_BLOCKS_PER_TASK),
        )
        block_baskets = self._send_baskets(entries, users, num_blocks).repartitionById(
            num_tasks, "target"
        )
        counts = block_baskets.groupBy("target").applyInArrow(
            count_pairs, "item int, other int, shared long"
        )
        counts = materialize(
            counts.groupBy("item", "other").agg(F.sum("shared").alias("shared"))
        )
        decoded = _join_item_details(
            counts, encoded.selectExpr("code AS item", "item AS name", "weight")
        )
        return decoded.selectExpr(
            "name AS item", "other_name AS other", "shared", "weight", "other_weight"
        )

    def with_heavy_users(self, light_users: _Users, items: DataFrame) -> DataFrame:
        """Return candidate pairs whose ``shared`` count includes both light users and bitmask-encoded heavy users."""
        light_counts = materialize(
            self.strongest_pairs(light_users, items).select("item", "other", "shared")
        )
        heavy_count = _count_set_bits(
            zip_with("mask", "other_mask", lambda left, right: left.bitwiseAND(right))
        )
        total_counts = _join_item_details(light_counts, items.select("item", "mask"))
        total_counts = total_counts.select(
            "item", "other", (col("shared") + heavy_count).alias("shared")
        )
        # If both searches find a pair, take the larger count: the mask-only search omits light users.
        candidates = total_counts.unionByName(self._partners_by_mask(items))
        return candidates.groupBy("item", "other").agg(F.max("shared").alias("shared"))

    def _partners_by_mask(self, items: DataFrame) -> DataFrame:
        """Return each item's top candidates counting only heavy users. Light users can only raise their scores."""
        masked = items.withColumn("listed", _count_set_bits(col("mask"))).filter(
            col("listed") >= self.min_shared
        )
        top_items = materialize(self._leaders(masked))
        bit_indices = f"sequence(0, size(mask) * {WORD_BITS} - 1)"
        set_bits = expr(
            f"filter({bit_indices}, bit -> getbit(mask[bit DIV {WORD_BITS}], bit % {WORD_BITS}) = 1)"
        )
        heavy_users = _Users.of(
            top_items.select(explode(set_bits).alias("user"), "item")
        )
        candidates = self.strongest_pairs(heavy_users, top_items.drop("mask")).select(
            "item", "other", "shared"
        )
        per_mask = candidates.join(
            top_items.groupBy("mask").agg(F.min("item").alias("item")), "item"
        ).drop("item")
        return lookup_join(masked, materialize(per_mask), "mask").select(
            "item", "other", "shared"
        )

    def _leaders(self, masked: DataFrame) -> DataFrame:
        """Return the top candidate items per mask, preferring the lowest weight and then the smallest id."""
        if "weight" not in masked.columns:
            return top_k_per_group(masked, ["mask"], ["item"], self.keep).drop(
                "position"
            )
        score = 1 / sqrt("weight")
        top_items = top_k_per_group(masked, ["mask"], ["weight", "item"], self.keep)
        thresholds = top_items.groupBy("mask").agg(
            (F.min(score) - self.slack).alias("bar")
        )
        candidates = lookup_join(masked, thresholds, "mask").filter(score >= col("bar"))
        return top_k_per_group(
            candidates, ["mask", "weight"], ["item"], self.keep
        ).select(*masked.columns)

    def _send_baskets(
        self, entries: DataFrame, users: _Users, num_blocks: int
    ) -> DataFrame:
        """Collect each user's entries into bounded baskets, replicated to each ``target`` block with one of the items.

        Unsplit baskets are deduplicated and counted in ``copies``. Only the chunks of an oversized basket keep their
        ``user``, so they can be reassembled. Blocks with a negative id receive only popular items.
        """
        columns = [name for name in entries.columns if name != "user"]
        max_items = self.budget.items_per_basket
        # A struct takes six times the space of a plain code, so use one only to keep a mask with its code.
        code_only = columns == ["code"]
        sorted_entries = sort_array(
            collect_list("code" if code_only else struct(*columns))
        ).alias("entries")
        all_entries = col("entries")
        popular = F.filter(
            "entries", lambda entry: (entry if code_only else entry.code) % 2 == 1
        )
        array_cols = {
            name: all_entries if code_only else all_entries[name] for name in columns
        }
        array_cols |= {
            f"popular_{name}": popular if code_only else popular[name]
            for name in columns
        }

        def get_block_id(code: Column) -> Column:
            user_block = -1 - pmod(F.hash("user"), lit(num_blocks))
            return when(code % 2 == 1, user_block).otherwise(
                shiftright(code, 1) % num_blocks
            )

        def build_unsplit_baskets(df: DataFrame) -> DataFrame:
            baskets = (
                df.groupBy("user")
                .agg(sorted_entries)
                .filter(F.size("entries") >= users.min_size)
            )
            deduplicated = baskets.groupBy("entries").agg(
                F.min("user").alias("user"), count("*").alias("copies")
            )
            targets = array_distinct(transform("code", get_block_id))
            replicated = (
                deduplicated.withColumns(array_cols)
                .drop("entries")
                .withColumn("target", explode(targets))
            )
            return replicated.withColumn(
                "user", lit(None).cast(df.schema["user"].dataType)
            )

        if users.largest <= max_items:
            block_baskets = build_unsplit_baskets(entries)
        else:
            sizes = materialize(users.sizes.filter(col("size") > max_items))
            entries = materialize(
                lookup_join(entries, sizes, "user", "left", keys_like=users.pairs)
            )
            oversized = entries.filter(col("size").isNotNull())
            chunk_id = pmod(xxhash64("code"), ceil(col("size") / max_items)).alias(
                "basket"
            )
            chunks = (
                oversized.groupBy("user", chunk_id)
                .agg(lit(1).alias("copies"), sorted_entries)
                .withColumns(array_cols)
            )
            targets = oversized.select(
                "user", get_block_id(col("code")).alias("target")
            ).distinct()
            block_baskets = lookup_join(
                targets, chunks.drop("basket", "entries"), "user"
            )
            block_baskets = block_baskets.unionByName(
                build_unsplit_baskets(entries.filter(col("size").isNull()))
            )
        entry_exprs = (
            f"IF(target < 0, popular_{name}, {name}) AS {name}" for name in columns
        )
        return block_baskets.selectExpr("target", "user", "copies", *entry_exprs)


def _join_item_details(pair_counts: DataFrame, details: DataFrame) -> DataFrame:
    """Join ``details`` on both ``item`` and ``other``, prefixing the latter's columns with ``other_``."""
    renames = {
        name: "other" if name == "item" else f"other_{name}" for name in details.columns
    }
    return lookup_join(
        lookup_join(pair_counts, details, "item"),
        details.withColumnsRenamed(renames),
        "other",
        keys_like=pair_counts,
    )
