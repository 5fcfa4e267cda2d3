"""Heavy-hitter detection that avoids shuffling every distinct key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from scorepath.functions.keys import key_hash, key_hash_in
from scorepath.plans.lineage import materialize_with_metrics


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return keys found in at least ``min_share`` of the rows, with their count (``rows``) and ``total_rows``.

    A Misra-Gries summary yields at most ``2 / min_share`` candidates, with no false negatives. A second pass counts
    them exactly and aggregates all other keys into a single group. ``min_share`` must be at least 0.0002.
    """
    candidates = (
        df.select(key_hash(columns).alias("key"))
        .freqItems(["key"], min_share / 2)
        .first()[0]
    )
    candidate_key = when(
        key_hash_in(dict(df.select(*columns).dtypes), candidates), struct(*columns)
    )
    counts = df.groupBy(candidate_key.alias("key")).agg(count("*").alias("rows"))
    counts, metrics = materialize_with_metrics(counts, total=F.sum("rows"))
    counts = counts.withColumn("total_rows", lit(metrics["total"]).cast("long"))
    heavy_hitters = counts.filter(
        col("key").isNotNull() & (col("rows") / col("total_rows") >= min_share)
    )
    return heavy_hitters.select("key.*", "rows", "total_rows")
