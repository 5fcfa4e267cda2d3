"""Pregel-style iterative message passing along graph edges."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from scorepath.graph.edges import endpoints
from scorepath.operators.joins import HotKeys
from scorepath.plans.lineage import (
    IterationCheckpointer,
    cached,
    materialize,
    materialize_with_metrics,
)
from scorepath.plans.settings import scoped_settings
from scorepath.plans.sizing import estimate_num_partitions

STEPS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class PartitionedEdges:
    """Edges that stay partitioned by ``src`` between supersteps, with each hub's edges split over several partitions."""

    table: DataFrame
    hubs: HotKeys

    def leaving(self, state: DataFrame) -> DataFrame:
        """Return the outgoing edges of each ``id`` in ``state``, joined with that vertex's state."""
        senders = self.hubs.replicate(state.withColumnRenamed("id", "src"))
        return self.table.join(senders.hint("shuffle_hash"), self.hubs.join_columns)


@contextmanager
def partitioned(
    edges: DataFrame, keys: Sequence[str] = ("src",), load: int = 1
) -> Iterator[PartitionedEdges]:
    """Partition and cache ``edges`` for repeated joins on ``keys``. Dependent results must be computed inside the block.

    The shuffle partition count is fixed within the block, sized for ``load`` rows per edge. Each superstep's output is
    therefore already partitioned for the next join, and the edges are never reshuffled.
    """
    spark = edges.sparkSession
    materialized_edges, metrics = materialize_with_metrics(edges)
    with scoped_settings(
        spark,
        fixed_shuffle_config(estimate_num_partitions(spark, metrics["rows"] * load)),
    ):
        hubs = HotKeys.find(materialized_edges, keys)
        with cached(
            hubs.scatter(materialized_edges).repartition(*hubs.join_columns)
        ) as table:
            yield PartitionedEdges(table, hubs)


def fixed_shuffle_config(num_partitions: int) -> dict[str, int | bool]:
    """Return Spark settings that make every shuffle in a loop use ``num_partitions`` partitions."""
    return {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.enabled": False,
        # Let all supersteps reuse the same generated class.
        "spark.sql.codegen.useIdInClassName": False,
    }


def add_state_self_loops(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add a self-loop, flagged ``stay``, that carries each vertex's state into the next superstep.

    A superstep then needs only one join and one aggregation, and reads the state only once.
    """
    self_loops = vertices.select(
        col("id").alias("src"), col("id").alias("dst"), lit(True).alias("stay")
    )
    return edges.withColumn("stay", lit(False)).unionByName(
        self_loops, allowMissingColumns=True
    )


def previous_value(col_name: str) -> Column:
    """Return a message aggregate for the recipient's previous value of a column, or null if it had no state."""
    return F.max(when(col("stay"), col(col_name)))


def propagate_minimum(
    edges: DataFrame, seeds: DataFrame, message: Column, max_steps: int | None = None
) -> tuple[DataFrame, bool]:
    """Propagate the minimum ``value`` from ``seeds`` (``id``, ``value``) to every reachable vertex.

    ``message`` is the value sent along an edge, computed from the edge's columns and the sender's ``value``; null sends
    nothing. Only vertices that improved in the previous superstep send messages. Returns the vertices reached, with
    their ``value`` and the fewest ``steps`` that achieve it, and a convergence flag that is false only if ``max_steps``
    stopped the iteration.
    """
    is_state_loop = col("stay")
    vertices = endpoints(edges).unionByName(seeds.select("id")).distinct()
    agg_exprs = [
        F.min(when(is_state_loop, col("value")).otherwise(message)).alias("value"),
        previous_value("value").alias("held"),
        previous_value("steps").alias("held_steps"),
        F.max(when(~is_state_loop, col("steps") + 1)).alias("offered_steps"),
    ]
    improved = col("held").isNull() | (col("value") < col("held"))
    steps = when(improved, col("offered_steps")).otherwise(col("held_steps"))
    state_cols = [
        col("dst").alias("id"),
        "value",
        steps.alias("steps"),
        improved.alias("improved"),
    ]
    should_send = is_state_loop | (col("improved") & message.isNotNull())

    state = seeds.select(
        "id", "value", lit(0).alias("steps"), lit(True).alias("improved")
    )
    step_count = 0
    converged = False
    checkpointer = IterationCheckpointer()
    with partitioned(add_state_self_loops(edges, vertices)) as graph:
        while not converged and (max_steps is None or step_count < max_steps):
            for _ in range(STEPS_PER_CHECKPOINT):
                state = (
                    graph.leaving(state)
                    .filter(should_send)
                    .groupBy("dst")
                    .agg(*agg_exprs)
                    .select(*state_cols)
                )
            state, metrics = checkpointer.checkpoint(
                state, improved=count_if("improved")
            )
            step_count, converged = (
                step_count + STEPS_PER_CHECKPOINT,
                metrics["improved"] == 0,
            )
    return materialize(state.drop("improved")), converged
