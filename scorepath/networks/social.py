"""Follower graph analytics. A link is a distinct (follower, followed) edge between two different, known accounts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
)

from scorepath.graph.closeness import harmonic_closeness
from scorepath.graph.edges import join_vertex_attributes, reverse_edges, drop_self_loops
from scorepath.graph.pagerank import pagerank
from scorepath.graph.paths import shortest_path_tree
from scorepath.plans.lineage import materialize


@dataclass(frozen=True)
class FollowerGraph:
    """Directed graph with unique ``accounts`` as vertices and ``links`` as edges."""

    accounts: DataFrame
    links: DataFrame

    @classmethod
    def from_tables(cls, nodes: DataFrame, edges: DataFrame) -> "FollowerGraph":
        """Build the graph, materializing its edges without self-loops, unknown endpoints or duplicates."""
        accounts = nodes.select("id")
        valid_edges = join_vertex_attributes(
            drop_self_loops(edges.select("src", "dst")), accounts, "left_semi"
        )
        return cls(accounts, materialize(valid_edges.select("src", "dst").distinct()))

    def followers(self) -> DataFrame:
        """Return each account's number of ``followers`` (in-degree)."""
        counts = self.links.groupBy(col("dst").alias("id")).agg(
            count("*").alias("followers")
        )
        return self.accounts.join(counts, "id", "left").fillna(0, ["followers"])

    def degrees(self) -> DataFrame:
        """Return each account's in-degree (``followers``), out-degree (``following``) and ``mutual`` follow count."""

        def endpoint(id_col: str, other_col: str, followed: bool) -> Column:
            return struct(
                col(id_col).alias("id"),
                col(other_col).alias("other"),
                lit(followed).alias("followed"),
            )

        endpoints = self.links.select(
            inline(array(endpoint("src", "dst", False), endpoint("dst", "src", True)))
        )
        neighbours = endpoints.groupBy("id", "other").agg(
            bool_or("followed").alias("followed"),
            bool_or(~col("followed")).alias("follows"),
        )
        counts = neighbours.groupBy("id").agg(
            count_if("followed").alias("followers"),
            count_if("follows").alias("following"),
            count_if(col("followed") & col("follows")).alias("mutual"),
        )
        return self.accounts.join(counts, "id", "left").fillna(
            0, ["followers", "following", "mutual"]
        )

    def influence(self) -> DataFrame:
        """Compute each account's PageRank."""
        return pagerank(self.accounts, self.links.withColumn("weight", lit(1)))

    def closeness(self) -> DataFrame:
        """Return each account's follower count and estimated harmonic closeness over incoming paths."""
        return self.followers().join(
            harmonic_closeness(self.accounts, self.links), "id"
        )

    def hops_to_most_followed(self) -> DataFrame:
        """Return each account's minimum ``hops`` to the most followed account and the smallest ``next_id``, if any."""
        target = materialize(self.followers().orderBy(desc("followers"), "id").limit(1))
        tree = shortest_path_tree(
            reverse_edges(self.links).withColumn("cost", lit(1)), target
        )
        hops = tree.select(
            "id", col("steps").alias("hops"), col("previous_id").alias("next_id")
        )
        return self.accounts.join(hops, "id", "left")
