"""Partition a graph by community, co-locating connected vertices to reduce cross-partition edges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from scorepath.graph.edges import symmetrize_edges, join_vertex_attributes
from scorepath.graph.propagation import partitioned, add_state_self_loops
from scorepath.operators.joins import lookup_join
from scorepath.plans.lineage import materialize, materialize_with_metrics

# Additional rounds shuffle about as much data as the slightly better communities would save.
LABEL_PROPAGATION_ROUNDS = 10
# Vertices above this multiple of the mean degree are excluded as hubs, as their labels would dominate every community.
HUB_FACTOR = 10
_KEY_SPACE_SIZE = 1 << 32


def partition_vertices(
    vertices: DataFrame, edges: DataFrame, num_partitions: int, max_edges: int
) -> DataFrame:
    """Assign each ``id`` a partition key, ``part``, and set ``fans_out`` if its out-degree exceeds ``max_edges``.

    Densely connected communities share a partition unless they have more than ``max_edges`` edges. Repartitioning by
    ``part`` into ``num_partitions`` partitions puts each ``part`` value in its own partition.
    """
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "id"))
    endpoints = endpoints.unionByName(
        vertices.select("id"), allowMissingColumns=True
    ).groupBy("id")
    degrees = endpoints.agg(
        count("*").alias("degree"),
        (count_if(col("end") == 0) > max_edges).alias("fans_out"),
    )
    degrees, metrics = materialize_with_metrics(
        degrees.withColumn("key", _vertex_hash("id")), mean=avg("degree")
    )

    is_hub = col("degree") > HUB_FACTOR * metrics["mean"]
    hashed_id = col("key").alias("id")
    hashed_edges = edges.select(
        _vertex_hash("src").alias("src"), _vertex_hash("dst").alias("dst")
    )
    hashed_edges = join_vertex_attributes(
        hashed_edges, materialize(degrees.filter(is_hub).select(hashed_id)), "left_anti"
    )
    labels = _propagate_labels(
        degrees.filter(~is_hub).select(hashed_id), symmetrize_edges(hashed_edges)
    ).withColumnRenamed("id", "key")
    members = materialize(
        degrees.join(labels, "key", "left").withColumn(
            "label", coalesce("label", "key")
        )
    )

    split_counts = members.groupBy("label").agg(
        ceil(F.sum("degree") / max_edges).alias("pieces")
    )
    members = lookup_join(
        members, materialize(split_counts.filter("pieces > 1")), "label", "left"
    )
    community_key = xxhash64("label", col("key") % col("pieces"))
    partition_key = F.min(community_key).over(
        Window.partitionBy(pmod(F.hash(community_key), lit(num_partitions)))
    )
    return materialize(members.select("id", partition_key.alias("part"), "fans_out"))


def _vertex_hash(column: str) -> Column:
    """Hash a vertex id to a 32-bit key. A collision only places both vertices in the same community."""
    return pmod(xxhash64(column), lit(_KEY_SPACE_SIZE))


def _propagate_labels(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Iteratively assign each ``id`` the most frequent ``label`` among itself and its neighbours."""
    most_frequent_label = (
        F.max(col("count") * _KEY_SPACE_SIZE + col("label")) % _KEY_SPACE_SIZE
    ).alias("label")
    state = vertices.withColumn("label", col("id"))
    with partitioned(add_state_self_loops(edges, vertices).drop("stay")) as graph:
        for _ in range(LABEL_PROPAGATION_ROUNDS):
            messages = (
                graph.leaving(state)
                .select(col("dst").alias("id"), "label")
                .repartition("id")
            )
            state = (
                messages.groupBy("id", "label")
                .count()
                .groupBy("id")
                .agg(most_frequent_label)
            )
        return materialize(state)
