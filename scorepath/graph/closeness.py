"""Approximate harmonic closeness using HyperLogLog sketches (Boldi and Vigna's HyperBall)."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    octet_length,
    substring,
    when,
    xxhash64,
)

from scorepath.graph.circles import partition_vertices
from scorepath.graph.edges import join_vertex_attributes
from scorepath.graph.propagation import (
    STEPS_PER_CHECKPOINT,
    fixed_shuffle_config,
    previous_value,
    partitioned,
    add_state_self_loops,
)
from scorepath.plans.lineage import IterationCheckpointer, cached, materialize
from scorepath.plans.parcels import repartition_compressed
from scorepath.plans.settings import scoped_settings
from scorepath.plans.sizing import (
    MAX_ROWS_PER_TASK,
    PLAIN_ROW_BYTES,
    estimate_num_partitions,
)

# Communities (circles) are hash-partitioned across tasks, so many small ones balance better than a few large ones.
CIRCLES_PER_TASK = 4

# Maps the vertex state to one superstep's messages, grouped by recipient ``id``.
MessageRouter = Callable[[DataFrame], GroupedData]


def harmonic_closeness(
    vertices: DataFrame, edges: DataFrame, precision_bits: int = 10
) -> DataFrame:
    """Estimate for each ``id`` the sum of ``1 / distance`` over all other vertices that can reach it.

    After ``d`` supersteps, a vertex's sketch covers all vertices within ``d`` hops, so the increase in estimated
    cardinality is the number of vertices at that distance. Iteration stops when no sketch changes. The default
    precision has a standard error of about 3%, and small neighbourhoods are counted exactly.

    If the sketches do not fit in one task, the graph is first partitioned by community so that most are never shuffled.
    """
    agg_exprs = [
        hll_union_agg("sketch").alias("sketch"),
        previous_value("reached").alias("before"),
        previous_value("content").alias("content"),
        previous_value("closeness").alias("closeness"),
        (previous_value("distance") + 1).alias("distance"),
    ]
    reached_count = greatest(hll_sketch_estimate("sketch"), "before")
    newly_reached = col("reached") - col("before")
    signature = _sketch_signature(col("sketch"), 2**precision_bits)
    closeness = col("closeness") + newly_reached / col("distance")
    state_updates = {
        "closeness": closeness,
        "grew": signature != col("content"),
        "content": signature,
    }

    state = vertices.groupBy("id").agg(
        hll_sketch_agg(xxhash64("id"), precision_bits).alias("sketch")
    )
    state = state.withColumns(
        {
            "reached": lit(1),
            "closeness": lit(0.0),
            "distance": lit(0),
            "grew": lit(True),
        }
    )
    state = state.withColumn("content", signature)
    checkpointer = IterationCheckpointer()
    # A sketch is as large as many plain rows. Size tasks accordingly to avoid falling back to sort-based aggregation.
    load = max(1, 2**precision_bits // PLAIN_ROW_BYTES)
    hash_agg_config = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": MAX_ROWS_PER_TASK
        // load
    }
    edges = edges.select("src", "dst")
    routing, steps = (
        (_route_by_community, 1)
        if edges.count() * load > MAX_ROWS_PER_TASK
        else (_route_by_sender, STEPS_PER_CHECKPOINT)
    )
    with (
        routing(state, vertices, edges, load) as (state, route_messages),
        scoped_settings(edges.sparkSession, hash_agg_config),
    ):
        while True:
            for _ in range(steps):
                state = (
                    route_messages(state)
                    .agg(*agg_exprs)
                    .withColumn("reached", reached_count)
                    .withColumns(state_updates)
                )
            state, metrics = checkpointer.checkpoint(state, growing=count_if("grew"))
            if not metrics["growing"]:
                return state.select("id", "closeness")


@contextmanager
def _route_by_sender(
    start: DataFrame, vertices: DataFrame, edges: DataFrame, load: int
) -> Iterator[tuple[DataFrame, MessageRouter]]:
    """Yield the initial state and a message router that shuffles all sketches."""
    with partitioned(add_state_self_loops(edges, vertices), load=load) as graph:
        yield start, lambda state: graph.leaving(state).filter("stay OR grew").groupBy(
            col("dst").alias("id")
        )


@contextmanager
def _route_by_community(
    start: DataFrame, vertices: DataFrame, edges: DataFrame, load: int
) -> Iterator[tuple[DataFrame, MessageRouter]]:
    """Yield the initial state and a message router that keeps each vertex in its partition (``part``).

    The router reads the state several times. Cross-partition sketches are pre-aggregated per recipient and compressed.
    The edges of a high fan-out vertex would skew its partition, so they are spread across separate tasks.
    """
    spark = edges.sparkSession
    links = add_state_self_loops(edges, vertices)
    num_partitions = estimate_num_partitions(spark, links.count() * load)
    assignments = partition_vertices(
        vertices,
        edges,
        num_partitions,
        max(1, MAX_ROWS_PER_TASK // load // CIRCLES_PER_TASK),
    )
    links = materialize(
        join_vertex_attributes(links, assignments)
        .drop("dst_fans_out")
        .withColumnRenamed("src_part", "part")
    )
    is_hub_edge = col("src_fans_out") & ~col("stay")
    is_local = col("part") == col("dst_part")
    hub_edges = links.filter(is_hub_edge).drop("part")
    recipient_cols = [col("dst_part").alias("part"), "dst"]
    settings = fixed_shuffle_config(num_partitions) | {
        "spark.sql.requireAllClusterKeysForCoPartition": False
    }

    with (
        (
            nullcontext() if hub_edges.isEmpty() else partitioned(hub_edges, load=load)
        ) as hub_graph,
        scoped_settings(spark, settings),
        cached(links.filter(~is_hub_edge).repartition("part")) as non_hub_edges,
    ):

        def route_messages(state: DataFrame) -> GroupedData:
            senders = state.withColumnRenamed("id", "src").hint("shuffle_hash")
            outgoing = non_hub_edges.join(senders, ["part", "src"])
            remote = outgoing.filter(~is_local & col("grew")).groupBy(
                "part", "dst_part", "dst"
            )
            remote = remote.agg(hll_union_agg("sketch").alias("sketch")).select(
                *recipient_cols, "sketch"
            )
            incoming = repartition_compressed(remote, "part")
            if hub_graph:
                hubs = (
                    assignments.filter("fans_out")
                    .repartition("part")
                    .hint("shuffle_hash")
                )
                hub_messages = hub_graph.leaving(
                    state.filter("grew").join(hubs, ["part", "id"], "left_semi")
                )
                incoming = incoming.union(
                    repartition_compressed(
                        hub_messages.select(*recipient_cols, "sketch"), "part"
                    )
                )
            messages = (
                outgoing.filter(is_local)
                .filter("stay OR grew")
                .unionByName(incoming, allowMissingColumns=True)
            )
            return messages.groupBy("part", col("dst").alias("id"))

        yield start.join(assignments.select("id", "part"), "id").repartition(
            "part"
        ), route_messages


def _sketch_signature(sketch: Column, num_registers: int) -> Column:
    """Return a signature that changes with the sketch's contents but does not depend on merge order.

    A sparse sketch lists its members, so each new one raises the estimate. A dense one ends with a byte per register.
    """
    digest = xxhash64(substring(sketch, -num_registers, num_registers))
    return when(octet_length(sketch) > num_registers, digest).otherwise(
        hll_sketch_estimate(sketch)
    )
