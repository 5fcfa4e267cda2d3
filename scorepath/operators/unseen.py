"""Top-k unseen entries per user from ranked lists (charts) that many users share."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    floor,
    getbit,
    least,
    lit,
    sequence,
    when,
)

from scorepath.operators.joins import Key, HotKeyProfile, lookup_join
from scorepath.operators.ranking import top_k_per_group
from scorepath.plans.lineage import materialize, materialize_with_metrics
from scorepath.plans.sizing import get_shuffle_partitions

PAGE_SIZE = 64  # Each page of ranks is stored as a bitmask in one long
MAX_BROADCAST_ROWS = 250_000


@dataclass(frozen=True)
class ChartHeads:
    """The top entries of each ranked list. When ``few`` is true, joins broadcast them to avoid a shuffle."""

    entries: DataFrame
    few: bool

    @classmethod
    def of(cls, ranked_lists: DataFrame, depth: int) -> "ChartHeads":
        """Materialize the entries whose ``rank`` is at most ``depth``."""
        entries, metrics = materialize_with_metrics(
            ranked_lists.filter(col("rank") <= depth)
        )
        return cls(entries, metrics["rows"] <= MAX_BROADCAST_ROWS)

    def select(self, *columns: Column | str) -> "ChartHeads":
        """Return a copy with the entries projected to ``columns``."""
        return replace(self, entries=self.entries.select(*columns))

    def describe(
        self,
        df: DataFrame,
        on: Key,
        how: str = "inner",
        keys_like: DataFrame | HotKeyProfile | None = None,
    ) -> DataFrame:
        """Join ``df`` to the entries, using a broadcast join if they are small and :func:`lookup_join` otherwise."""
        if self.few:
            return df.join(broadcast(self.entries), on, how)
        return lookup_join(df, self.entries, on, how, keys_like)


def top_k_unseen(
    user_lists: DataFrame,
    history: DataFrame,
    ranked_lists: DataFrame,
    user_col: str,
    list_col: str,
    k: int,
    profile: HotKeyProfile | None = None,
) -> DataFrame:
    """Join each user to the first ``k`` unseen entries of their ranked list, with a 1-based ``position``.

    * ``history``: ``user_col`` and the id of an entry the user has seen. Duplicates are ignored.
    * ``ranked_lists``: ``list_col``, the entry id, and a contiguous 1-based ``rank``.
    * ``user_lists``: distinct ``user_col`` and ``list_col`` pairs, with ``seen_at_most``, an upper bound on the number
      of entries the user has seen in that list.
    * ``profile``: an existing hot key profile of the users and entries in ``history``, if available.

    The result lies within the first ``k + seen_at_most`` ranks, so cost scales with history size, not list length.
    Seen ranks are tracked in one bitmask per page, which spreads a very long history over many tasks. Only history
    rows within the largest of those rank limits are shuffled.
    """
    entry_cols = [name for name in history.columns if name != user_col]
    profile = profile or HotKeyProfile(history, user_col, entry_cols)
    top_entries = ChartHeads.of(
        ranked_lists, k + (user_lists.agg(F.max("seen_at_most")).first()[0] or 0)
    )
    rank_lookup = top_entries.select(
        col(list_col).alias("listed_in"), *entry_cols, "rank"
    )
    ranked_history = rank_lookup.describe(
        history, entry_cols, keys_like=profile
    ).select(user_col, "rank", "listed_in")
    seen = lookup_join(ranked_history, user_lists, user_col, keys_like=profile)
    seen = seen.filter(
        (col("listed_in") == col(list_col)) & (col("rank") <= col("seen_at_most") + k)
    )

    # The first unseen ranks are either at the start of the list or shortly after a seen rank.
    offset = col("rank") - 1
    lookahead_pages = math.ceil(k / PAGE_SIZE)
    initial_masks = user_lists.select(
        "*",
        explode(lit(list(range(lookahead_pages)))).alias("page"),
        lit(0).alias("ticks"),
    )
    seen_bit = call_function(
        "shiftleft", lit(1).cast("long"), (offset % PAGE_SIZE).cast("int")
    )
    seen_masks = seen.withColumn(
        "ahead", explode(lit(list(range(lookahead_pages + 1))))
    ).select(
        *user_lists.columns,
        (floor(offset / PAGE_SIZE) + col("ahead")).alias("page"),
        when(col("ahead") == 0, seen_bit).otherwise(0).alias("ticks"),
    )
    masks = initial_masks.unionByName(
        seen_masks.filter(col("page") * PAGE_SIZE < col("seen_at_most") + k)
    )
    pages = masks.groupBy(*user_lists.columns, "page").agg(
        bit_or("ticks").alias("ticks")
    )

    unseen_count = PAGE_SIZE - bit_count("ticks")
    pages = materialize(pages.filter(unseen_count > 0)).repartition(
        get_shuffle_partitions(user_lists.sparkSession), user_col
    )
    pages = top_k_per_group(pages, [user_col, list_col], ["page"], k)
    pages = pages.withColumn(
        "before",
        F.sum(unseen_count).over(Window.partitionBy(user_col, list_col).orderBy("page"))
        - unseen_count,
    )
    last_slot = least(bit_count("ticks") + k, lit(PAGE_SIZE)) - 1
    unseen_slots = pages.withColumn(
        "slot", explode(sequence(lit(0), last_slot))
    ).filter(getbit("ticks", "slot") == 0)
    running_unseen_count = bit_count(
        call_function("shiftleft", bitwise_not("ticks"), PAGE_SIZE - 1 - col("slot"))
    )
    unseen_ranks = unseen_slots.select(
        *user_lists.columns,
        (col("page") * PAGE_SIZE + col("slot") + 1).alias("rank"),
        (col("before") + running_unseen_count).cast("int").alias("position"),
    )
    expected_keys = user_lists.select(
        list_col, explode(sequence(lit(1).cast("long"), lit(k))).alias("rank")
    )
    return top_entries.describe(
        unseen_ranks.filter(col("position") <= k),
        [list_col, "rank"],
        keys_like=expected_keys,
    ).drop("seen_at_most")
