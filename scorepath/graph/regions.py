"""Partition a graph's links into compact regions of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    least,
    lit,
    struct,
    try_add,
    try_multiply,
)

from scorepath.graph.edges import join_vertex_attributes
from scorepath.graph.propagation import propagate_minimum
from scorepath.operators.joins import lookup_join
from scorepath.plans.lineage import materialize

VERTICES_PER_REGION = 4096
MIN_REGIONS = 8
MAX_LINKS_PER_REGION = 200_000


def assign_regions(links: DataFrame, count: int) -> DataFrame:
    """Assign each link a ``region`` and a ``border`` flag that is true if its ``src`` belongs to multiple regions.

    ``links`` must be symmetric, with ``count`` vertices numbered from 0 in random order. Regions are Voronoi cells
    around the lowest-numbered vertices, and oversized cells are split. Both directions of a link are assigned to its
    lower-degree endpoint, so a hub is shared among its neighbours' regions.
    """
    num_centres = max(MIN_REGIONS, math.ceil(count / VERTICES_PER_REGION))
    links = materialize(links.select("src", "dst", col("cost").cast("long")).distinct())
    seeds = links.sparkSession.range(num_centres, numPartitions=1).withColumn(
        "value", col("id")
    )
    # Pack the distance and its centre into one value: distance * num_centres + centre id.
    nearest_centres, _ = propagate_minimum(
        links, seeds, try_add("value", try_multiply("cost", lit(num_centres)))
    )
    degrees = links.groupBy(col("src").alias("id")).agg(F.count("*").alias("degree"))
    ownership_key = struct(
        "degree",
        "id",
        coalesce(col("value") % num_centres, lit(num_centres)).alias("cell"),
    )
    vertex_keys = materialize(
        degrees.join(nearest_centres, "id", "left").select(
            "id", ownership_key.alias("claim")
        )
    )

    owner = least("src_claim", "dst_claim").alias("owner")
    links_with_owner = materialize(
        join_vertex_attributes(links, vertex_keys)
        .select(*links.columns, owner)
        .select(*links.columns, "owner.*")
    )
    cell_splits = materialize(
        links_with_owner.groupBy("cell").agg(
            ceil(F.count("*") / MAX_LINKS_PER_REGION).alias("parts")
        )
    )
    region = col("cell") + (num_centres + 1) * (col("id") % col("parts"))
    links_with_region = materialize(
        lookup_join(links_with_owner, cell_splits, "cell").select(
            *links.columns, region.alias("region")
        )
    )
    border_vertices = (
        links_with_region.groupBy("src")
        .agg((F.min("region") < F.max("region")).alias("border"))
        .filter("border")
    )
    return materialize(
        lookup_join(
            links_with_region, materialize(border_vertices), "src", "left"
        ).fillna(False, ["border"])
    )
