"""Betweenness centrality in a weighted undirected graph, estimated from shortest paths between sampled pairs.

Sources are searched in batches, each identified by its ``lane`` index. Paths are then backtracked from a sample of
targets per source and counted from both ends, so that tied shortest paths split their contribution exactly.

Two unbiased estimators are computed. The ``even`` estimator weights all vertices on a path equally and suits graphs
with one dominant hub. The ``scaled`` estimator (Geisberger, Sanders and Schultes) increases the weight along the path
to avoid overestimating a source's neighbours. The estimator with the lower variance across sources is used.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from scorepath.graph.edges import symmetrize_edges, relabel, reverse_edges
from scorepath.graph.lanes import is_next_hop_for_lane, find_next_hops_to_sources
from scorepath.graph.propagation import (
    STEPS_PER_CHECKPOINT,
    PartitionedEdges,
    partitioned,
)
from scorepath.graph.regions import assign_regions
from scorepath.operators.ranking import with_position
from scorepath.plans.lineage import (
    checkpoint_with_metrics,
    materialize,
    materialize_with_metrics,
)

LANES = 112
STANDARD_ERRORS = 4


def estimate_betweenness(
    vertices: DataFrame, edges: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Estimate, for each ``id``, the fraction of shortest paths between other vertices that pass through it.

    ``edges`` lists each undirected edge once, with a positive integer ``cost``. Sources are added until four standard
    errors are within ``tolerance`` for every vertex. Each source gets enough targets to keep the target sampling error
    within half the tolerance, so it is also met when all sources are exhausted. Results are exact for graphs of up to
    112 vertices.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive.")
    # Order vertices pseudorandomly so that any contiguous range of labels is an unbiased sample.
    labels = with_position(vertices.select("id"), [xxhash64("id"), "id"], name="label")
    labels, metrics = materialize_with_metrics(
        labels.withColumn("label", col("label") - 1)
    )
    count = metrics["rows"]
    if count < 3:
        return labels.select("id", lit(0.0).alias("betweenness"))
    links = assign_regions(
        symmetrize_edges(relabel(edges.select("src", "dst", "cost"), labels)), count
    )

    # A path's contribution has a standard deviation of at most about 0.5.
    num_samples = (STANDARD_ERRORS / tolerance) ** 2
    num_targets = min(count, max(LANES, math.ceil(num_samples / LANES)))
    batches = []
    for batch_start in range(0, count, LANES):
        sources = range(batch_start, min(count, batch_start + LANES))
        batches.append(
            materialize(_estimates_per_source(links, sources, num_targets, count))
        )
        means, variance = _select_lower_variance_means(
            reduce(DataFrame.unionByName, batches), sources.stop
        )
        if variance / sources.stop <= (tolerance / STANDARD_ERRORS) ** 2:
            break
    estimate = least(coalesce("mean", lit(0.0)), lit(1.0))
    return labels.join(means, "label", "left").select(
        "id", estimate.alias("betweenness")
    )


def _select_lower_variance_means(
    estimates: DataFrame, num_sources: int
) -> tuple[DataFrame, float]:
    """Select the estimator with the lower maximum variance. Return its ``mean`` per ``label`` and that variance."""
    mean, mean_square = (
        F.sum(col("estimate") ** power) / num_sources for power in (1, 2)
    )
    moments = estimates.groupBy("method", col("id").alias("label"))
    moments = moments.agg(
        mean.alias("mean"), (mean_square - mean * mean).alias("variance")
    )
    max_variances = moments.groupBy("method").agg(F.max("variance").alias("variance"))
    method, variance = max_variances.orderBy("variance", "method").first() or (
        None,
        0.0,
    )
    return moments.filter(col("method") == method), variance


def _estimates_per_source(
    links: DataFrame, sources: range, num_targets: int, count: int
) -> DataFrame:
    """Compute a betweenness ``estimate`` per source, ``id`` and ``method``, omitting zeros."""
    spark = links.sparkSession
    lanes = spark.range(len(sources), numPartitions=1).toDF("lane")
    source = col("lane") + sources.start
    samples = lanes.withColumn(
        "draw", explode(sequence(source * num_targets, (source + 1) * num_targets - 1))
    )
    sampled_targets = samples.withColumns(
        dict.fromkeys(["target", "id"], col("draw") % count)
    )

    with partitioned(find_next_hops_to_sources(links, sources)) as graph:
        target_paths = _count_paths(
            graph, sampled_targets, ["lane", "target"], is_next_hop_for_lane()
        )
        traversed_edges = graph.leaving(
            target_paths.select("lane", "id").distinct()
        ).filter(is_next_hop_for_lane())
        traversed_edges = materialize(
            traversed_edges.select("lane", "src", "dst", "cost")
        )
    with partitioned(reverse_edges(traversed_edges), ["lane", "src"]) as graph:
        source_paths = _count_paths(
            graph, lanes.withColumn("id", source), ["lane"], lit(True)
        )

    path_totals = source_paths.select(
        "lane", col("id").alias("target"), col("paths").alias("all_paths")
    )
    prefixes = source_paths.select(
        "lane", "id", col("paths").alias("paths_before"), col("total").alias("before")
    )
    interior_vertices = (
        target_paths.join(path_totals, ["lane", "target"])
        .join(prefixes, ["lane", "id"])
        .filter("before > 0 AND total > 0")
    )
    sample_weight = count**2 / (num_targets * (count - 1) * (count - 2))
    contribution = col("paths_before") * col("paths") / col("all_paths") * sample_weight
    distance_ratio = col("before") / (col("before") + col("total"))
    estimates = interior_vertices.groupBy("lane", "id").agg(
        F.sum(contribution).alias("even"),
        F.sum(2 * distance_ratio * contribution).alias("scaled"),
    )
    return estimates.unpivot("id", ["even", "scaled"], "method", "estimate")


def _count_paths(
    graph: PartitionedEdges, seeds: DataFrame, keys: Sequence[str], edge_filter: Column
) -> DataFrame:
    """Count the ``paths`` from each seed to every ``id``, with their ``total`` cost. Filtered edges must be acyclic."""
    aggs = [F.sum("paths").alias("paths"), F.min("total").alias("total")]
    next_hop_cols = [
        *keys,
        col("dst").alias("id"),
        "paths",
        (col("total") + col("cost")).alias("total"),
    ]
    frontier = seeds.select(
        *keys, "id", lit(1.0).alias("paths"), lit(0).cast("long").alias("total")
    )
    partial_counts = [frontier]
    while True:
        frontiers = []
        for steps_left in reversed(range(STEPS_PER_CHECKPOINT)):
            frontier = (
                graph.leaving(frontier)
                .filter(edge_filter)
                .select(*next_hop_cols)
                .groupBy(*keys, "id")
                .agg(*aggs)
            )
            frontiers.append(frontier.withColumn("latest", lit(steps_left == 0)))
        checkpoint, metrics = checkpoint_with_metrics(
            reduce(DataFrame.unionByName, frontiers), moving=count_if("latest")
        )
        partial_counts.append(checkpoint.drop("latest"))
        if not metrics["moving"]:
            return materialize(
                reduce(DataFrame.unionByName, partial_counts)
                .groupBy(*keys, "id")
                .agg(*aggs)
            )
        frontier = checkpoint.filter("latest").drop("latest")
