"""Top-k recommendations of unseen items, scored by co-occurrence with each user's liked items.

An item's score is a weighted sum over ranked lists, keyed by the ``chart`` column. Every liked item has a list of its
co-occurring items. When it is cheaper, a user with very many likes is not expanded into item pairs and instead gets a
list of their own, weighted by the number of items shared with that user.

The top k are found with Fagin's threshold algorithm. Only a prefix of each list is scanned, and the depth grows only
while an unscanned item could still reach the top k. This avoids copying a popular item's long list to each of its
users. The prefixes also give lower and upper score bounds, so only viable candidates are looked up in the list tails.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    nth_value,
    when,
)

from scorepath.operators.joins import lookup_join
from scorepath.operators.ranking import top_k_per_group, with_position
from scorepath.plans.lineage import materialize, materialize_with_metrics
from scorepath.plans.sizing import shuffle_sized_for_rows

DEPTH_GROWTH_FACTOR = 16
# Entries per page. Paging spreads a long ranked list over many tasks.
PAGE_SIZE = 64
# Cost of a row with two string keys relative to a plain row, used to size shuffles.
ROW_COST_FACTOR = 4


def recommend_items(
    likes: DataFrame, seen: DataFrame, k: int, items_per_basket: int = 256
) -> DataFrame:
    """Return the top ``k`` unseen ``item`` values for each ``user`` in ``likes``, with ``score`` and ``position``.

    Both inputs must have non-null ``user`` and ``item`` columns, and ``seen`` must include ``likes``. Duplicates are
    ignored. An item's score is the sum of its co-occurrence counts (users who like both items) with each of the user's
    likes. Scores are exact for any ``items_per_basket``, and ties go to the smaller item.
    """
    spark = likes.sparkSession
    depth = 2 * k
    results = []
    ranked_lists, user_lists = _build_ranked_lists(
        materialize(likes.select("user", "item").distinct()), items_per_basket
    )
    user_lists, pending_metrics = materialize_with_metrics(
        user_lists, work=_count_entries_to_depth(depth)
    )
    seen = materialize(seen.select("user", "item").distinct())
    while not results or pending_metrics["rows"]:
        with shuffle_sized_for_rows(
            spark,
            ROW_COST_FACTOR * max(pending_metrics["work"] or 0, ranked_lists.count()),
        ):
            top_items, resolved_users = _top_k_at_depth(
                user_lists, ranked_lists, seen, k, depth
            )
            results.append(
                materialize(top_items.join(resolved_users, "user", "left_semi"))
            )
        depth *= DEPTH_GROWTH_FACTOR
        pending_lists = lookup_join(user_lists, resolved_users, "user", "left_anti")
        user_lists, pending_metrics = materialize_with_metrics(
            pending_lists, work=_count_entries_to_depth(depth)
        )
    return reduce(DataFrame.unionByName, results).select(
        "user", "position", "item", "score"
    )


def _build_ranked_lists(
    likes: DataFrame, items_per_basket: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ranked lists (``chart``, ``item``, ``points``, ``rank``) and each ``user``'s ``weight`` per list."""
    item_list_key, user_list_key = (
        expr(f"'{name} ' || string({name}) AS chart") for name in ("item", "user")
    )
    one, size = lit(1).cast("long"), col("count")
    basket_sizes = materialize(likes.groupBy("user").count())
    large_basket_likes = materialize(
        lookup_join(
            likes,
            materialize(basket_sizes.filter(size > items_per_basket)),
            "user",
            "left_semi",
        )
    )
    # A per-user list fans out to every user who shares an item with its owner: nearly all users for popular items.
    fan_out_by_user = lookup_join(
        large_basket_likes, likes.groupBy("item").count(), "item"
    ).groupBy("user")
    heavy_users = materialize(
        fan_out_by_user.agg((F.sum(size) < count("*") ** 2).alias("cheaper")).filter(
            "cheaper"
        )
    )
    row_estimate = basket_sizes.join(heavy_users, "user", "left").agg(
        F.sum(when(col("cheaper"), size).otherwise(size * size))
    )

    baskets = (
        lookup_join(likes, heavy_users, "user", "left_anti")
        .groupBy("user")
        .agg(collect_list("item").alias("items"))
    )
    pairs = baskets.select(explode("items").alias("item"), "items").select(
        "item", explode("items").alias("other")
    )
    cooccurrences = (
        pairs.filter(col("item") != col("other"))
        .groupBy(item_list_key, col("other").alias("item"))
        .count()
    )
    heavy_user_items = lookup_join(
        large_basket_likes, heavy_users, "user", "left_semi"
    ).select(user_list_key, "item")
    entries = cooccurrences.union(heavy_user_items.withColumn("count", one)).toDF(
        "chart", "item", "points"
    )
    with shuffle_sized_for_rows(
        likes.sparkSession, ROW_COST_FACTOR * (row_estimate.first()[0] or 0)
    ):
        ranked_lists = materialize(
            with_position(
                materialize(entries), [desc("points"), "item"], ["chart"], "rank"
            )
        )

    overlap_counts = (
        lookup_join(likes, heavy_user_items, "item").groupBy("user", "chart").count()
    )
    user_lists = (
        likes.select("user", item_list_key, one)
        .union(overlap_counts)
        .toDF("user", "chart", "weight")
    )
    return ranked_lists, lookup_join(
        user_lists,
        materialize(ranked_lists.groupBy("chart").agg(count("*").alias("length"))),
        "chart",
    )


def _top_k_at_depth(
    user_lists: DataFrame, ranked_lists: DataFrame, seen: DataFrame, k: int, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return each user's top ``k`` among the first ``depth`` entries per list, and the users whose result is final."""
    next_entries = ranked_lists.filter(col("rank") == depth + 1).selectExpr(
        "chart", "item AS rival", "points AS next_points"
    )
    user_lists = materialize(
        lookup_join(user_lists, next_entries, "chart", "left").fillna(
            0, ["next_points"]
        )
    )
    has_tail = col("length") > depth
    # The weighted sum of each list's next entry is an upper bound on the score of any unscanned item.
    user_bounds = user_lists.groupBy("user").agg(
        _weighted_sum("next_points").alias("bound"),
        F.max("rival").alias("rival"),
        count_if(has_tail).alias("tails"),
        _count_entries_to_depth(depth * DEPTH_GROWTH_FACTOR).alias("deeper"),
    )
    user_bounds = materialize(user_bounds)
    partial_scores = _compute_partial_scores(user_lists, ranked_lists, depth).join(
        seen, ["user", "item"], "left_anti"
    )
    candidates, metrics = materialize_with_metrics(
        _select_candidates(partial_scores.join(user_bounds, "user"), k),
        lookups=F.sum("lookups"),
    )

    with shuffle_sized_for_rows(
        user_lists.sparkSession,
        ROW_COST_FACTOR
        * max(metrics["lookups"] or 0, metrics["rows"], ranked_lists.count()),
    ):
        tail_lookups = lookup_join(
            user_lists.filter(has_tail), candidates.filter("lookups > 0"), "user"
        )
        tail_lookups = materialize(
            tail_lookups.select("user", "chart", "weight", "item")
        )
        tail_matches = lookup_join(
            tail_lookups, ranked_lists.filter(col("rank") > depth), ["chart", "item"]
        ).groupBy("user", "item")
        score_parts = candidates.drop("lookups").unionByName(
            tail_matches.agg(_weighted_sum("points").alias("score"))
        )
        scores = (
            score_parts.repartition("user")
            .groupBy("user", "item")
            .agg(F.sum("score").alias("score"))
        )
        top_items = materialize(
            top_k_per_group(scores, ["user"], [desc("score"), "item"], k)
        )

    kth_items = top_items.filter(col("position") == k)
    beats_bound = (col("score") > col("bound")) | (col("score") == col("bound")) & (
        col("item") < col("rival")
    )
    return top_items, materialize(
        user_bounds.join(kth_items, "user", "left")
        .filter((col("tails") == 0) | beats_bound)
        .select("user")
    )


def _compute_partial_scores(
    user_lists: DataFrame, ranked_lists: DataFrame, depth: int
) -> DataFrame:
    """Return each item's ``score`` over a user's list prefixes, and the part of the bound ``covered`` by its lists."""
    pages = expr(f"sequence(0L, (least(length, {depth}) - 1) DIV {PAGE_SIZE})")
    prefixes = ranked_lists.filter(col("rank") <= depth).withColumn(
        "page", expr(f"(rank - 1) DIV {PAGE_SIZE}")
    )
    user_pages = user_lists.select(
        "user", "chart", "weight", "next_points", explode(pages).alias("page")
    )
    prefix_matches = lookup_join(user_pages, prefixes, ["chart", "page"]).groupBy(
        "user", "item"
    )
    return prefix_matches.agg(
        _weighted_sum("points").alias("score"),
        _weighted_sum("next_points").alias("covered"),
    )


def _select_candidates(partial_scores: DataFrame, k: int) -> DataFrame:
    """Return items that can still reach a user's top ``k``, with the ``lookups`` needed to complete their ``score``.

    Users whose lookups would cost more than a deeper scan get no rows, which defers them to the next depth.
    """
    user_window = Window.partitionBy("user")
    score_window = user_window.orderBy(desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    max_tail_score = col("bound") - col("covered")
    with_threshold = partial_scores.withColumn(
        "bar", coalesce(nth_value("score", max(1, k)).over(score_window), lit(0))
    )
    candidates = with_threshold.filter(col("score") + max_tail_score >= col("bar"))
    candidates = candidates.withColumn(
        "lookups", when(max_tail_score > 0, col("tails")).otherwise(0)
    )
    within_budget = candidates.withColumn(
        "cost", F.sum("lookups").over(user_window)
    ).filter(col("cost") <= col("deeper"))
    return within_budget.select("user", "item", "score", "lookups")


def _weighted_sum(value_col: str) -> Column:
    return F.sum(col("weight") * col(value_col))


def _count_entries_to_depth(depth: int) -> Column:
    return F.sum(least("length", lit(depth)))
