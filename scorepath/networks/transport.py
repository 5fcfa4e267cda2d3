"""Transport network analytics. A road is an undirected, positive-cost edge between two different, known places."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last

from scorepath.graph.betweenness import estimate_betweenness
from scorepath.graph.edges import (
    symmetrize_edges,
    join_vertex_attributes,
    canonicalize_edges,
    drop_self_loops,
)
from scorepath.graph.paths import shortest_path_tree
from scorepath.plans.lineage import materialize


@dataclass(frozen=True)
class TransportNetwork:
    """Undirected graph of unique ``places``, where ``roads`` holds the lowest-cost edge per connected pair."""

    places: DataFrame
    roads: DataFrame

    @classmethod
    def from_tables(cls, nodes: DataFrame, edges: DataFrame) -> "TransportNetwork":
        """Build the network, materializing the lowest-cost valid edge for each pair of places."""
        valid_edges = join_vertex_attributes(
            drop_self_loops(edges).filter(col("cost") > 0),
            nodes.select("id"),
            "left_semi",
        )
        return cls(
            nodes,
            materialize(
                canonicalize_edges(valid_edges)
                .groupBy("src", "dst")
                .agg(F.min("cost").alias("cost"))
            ),
        )

    def routes_from_largest_place(self) -> DataFrame:
        """Return shortest paths (``total_cost``, ``previous_id``) from the most populous place; null if unreachable."""
        source = self.places.orderBy(desc_nulls_last("population"), "id").limit(1)
        tree = shortest_path_tree(symmetrize_edges(self.roads), source)
        return self.places.select("id").join(tree.drop("steps"), "id", "left")

    def betweenness(self, tolerance: float = 0.05) -> DataFrame:
        """Return each place's degree (``neighbours``) and estimated normalized betweenness centrality."""
        degrees = (
            symmetrize_edges(self.roads)
            .groupBy(col("src").alias("id"))
            .agg(count("*").alias("neighbours"))
        )
        estimates = estimate_betweenness(self.places, self.roads, tolerance)
        with_degrees = estimates.join(degrees, "id", "left").fillna(0, ["neighbours"])
        return with_degrees.select("id", "neighbours", "betweenness")
