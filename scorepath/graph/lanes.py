"""Batched shortest paths from multiple sources.

Each source has its own cost column, called a *lane*. Lanes are batched into *bands* to keep rows narrow enough for
code generation. Each superstep traverses a whole region of the graph within one task, so only the costs of border
vertices are shuffled or stored, and only those that improved are propagated.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from scorepath.graph.region_search import (
    LANES_PER_BAND,
    LANE_COLUMNS,
    border_costs,
    find_next_hops,
)
from scorepath.plans.lineage import IterationCheckpointer, cached, materialize
from scorepath.plans.sizing import get_shuffle_partitions, shuffle_sized_for_rows

_COSTS_SCHEMA = ", ".join(f"{name} long" for name in ("id", "band", *LANE_COLUMNS))
_NEXT_HOPS_SCHEMA = "src long, dst long, cost long, lanes array<int>"


def find_next_hops_to_sources(links: DataFrame, sources: range) -> DataFrame:
    """Return the links that start a shortest path from ``src`` to a source, with bitmasks of those sources in ``lanes``.

    ``links`` must have a positive integer ``cost`` and come from :func:`scorepath.graph.regions.assign_regions`. The
    result does not depend on how regions are assigned.
    """
    spark = links.sparkSession
    num_bands = math.ceil(len(sources) / LANES_PER_BAND)
    entry_vertices = links.filter(
        col("border") | col("src").between(sources[0], sources[-1])
    )
    entry_vertices = materialize(
        entry_vertices.select("region", col("src").alias("id")).distinct()
    )
    initial_costs = spark.range(len(sources), numPartitions=1).selectExpr(
        f"id + {sources.start} AS id",
        f"id DIV {LANES_PER_BAND} AS band",
        *(
            f"IF(id % {LANES_PER_BAND} = {index}, 0L, NULL) AS {lane}"
            for index, lane in enumerate(LANE_COLUMNS)
        ),
    )
    with (
        shuffle_sized_for_rows(spark, links.count() * LANES_PER_BAND),
        cached(
            links.repartition(
                get_shuffle_partitions(spark), "region"
            ).sortWithinPartitions("region")
        ) as partitioned_links,
    ):

        def cogroup_by_region(costs: DataFrame):
            return partitioned_links.groupBy("region").cogroup(
                entry_vertices.join(costs, "id").groupBy("region")
            )

        min_costs = _compute_border_costs(
            initial_costs,
            lambda updates: cogroup_by_region(updates).applyInArrow(
                border_costs, _COSTS_SCHEMA
            ),
        )
        return materialize(
            cogroup_by_region(min_costs).applyInArrow(
                lambda region_links, entries: find_next_hops(
                    region_links, entries, num_bands
                ),
                _NEXT_HOPS_SCHEMA,
            )
        )


def is_next_hop_for_lane() -> Column:
    """Check whether a link from :func:`find_next_hops_to_sources` is a next hop to the source at index ``lane``."""
    return expr(
        f"getbit(lanes[lane DIV {LANES_PER_BAND}], int(lane % {LANES_PER_BAND})) = 1"
    )


def _compute_border_costs(
    initial_costs: DataFrame, search_regions: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Iterate to convergence and return the minimum costs of all source and border vertices."""
    lanes = list(enumerate(LANE_COLUMNS))
    improved_mask = " + ".join(
        f"IF(min({lane}) <=> min(IF(held, {lane}, NULL)), 0, {1 << bit})"
        for bit, lane in lanes
    )
    agg_exprs = [
        expr(f"{improved_mask} AS improved"),
        *(F.min(lane).alias(lane) for lane in LANE_COLUMNS),
    ]
    update_exprs = [
        f"IF(getbit(improved, {bit}) = 1, {lane}, NULL) AS {lane}"
        for bit, lane in lanes
    ]
    costs = initial_costs
    updates = initial_costs
    checkpointer = IterationCheckpointer()
    while True:
        candidates = (
            search_regions(updates)
            .withColumn("held", lit(False))
            .union(costs.withColumn("held", lit(True)))
        )
        state, metrics = checkpointer.materialize(
            candidates.groupBy("id", "band").agg(*agg_exprs), improved=F.max("improved")
        )
        costs = state.drop("improved")
        updates = state.filter("improved > 0").selectExpr("id", "band", *update_exprs)
        if not metrics["improved"]:
            return costs
