"""Load the node and edge CSV files for the social and transport networks."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from scorepath.graph.edges import join_vertex_attributes, endpoints
from scorepath.operators.joins import lookup_join
from scorepath.plans.lineage import materialize
from scorepath.sources.delimited import read_csv
from scorepath.sources.schemas import TABLE_SCHEMAS
from scorepath.sources.tables import store_table

IS_DIRECTED = {"social": True, "transport": False}
FIELDS = [
    "id",
    "latitude",
    "longitude",
    "population",
    "src",
    "dst",
    "relationship",
    "cost",
]

_union_by_name = partial(
    reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
)


@dataclass(frozen=True)
class LoadedNetworks:
    """The stored ``tables`` keyed by name, and the ``rejected`` rows from all inputs."""

    tables: dict[str, DataFrame]
    rejected: DataFrame

    def outcomes(self) -> DataFrame:
        """Return every input row with its ``source`` table and validation ``status``."""
        valid_dfs = [
            df.withColumn("source", lit(name)) for name, df in self.tables.items()
        ]
        return (
            _union_by_name([self.rejected, *valid_dfs])
            .fillna("ok", ["status"])
            .select("source", "status", *FIELDS)
        )


def load_network_files(
    spark: SparkSession, input_dir: str, output_dir: str, *, multiline: bool = False
) -> LoadedNetworks:
    """Validate ``social_nodes.csv``, ``social_edges.csv`` and their ``transport`` equivalents, and write both graphs.

    The output can be used as the data directory for any network query. It contains the nodes with a non-null id, with
    ``status`` set to ``ok`` or ``isolated``, and the edges that :func:`validate_edges` marks ``ok``. All other rows are
    written to ``rejected``.
    """
    tables, rejected_dfs = {}, []

    def read_input(name: str) -> DataFrame:
        return read_csv(
            spark,
            f"{input_dir}/{name}.csv",
            multiline=multiline,
            schema=TABLE_SCHEMAS[name],
        )

    def write_output(
        name: str, valid_df: DataFrame, rejected_df: DataFrame
    ) -> DataFrame:
        tables[name] = store_table(valid_df, f"{output_dir}/{name}.parquet")
        rejected_dfs.append(rejected_df.withColumn("source", lit(name)))
        return tables[name]

    for network, directed in IS_DIRECTED.items():
        nodes = materialize(read_input(f"{network}_nodes"))
        edges = materialize(
            validate_edges(read_input(f"{network}_edges"), nodes, directed)
        )
        is_valid = col("status") == "ok"
        valid_edges = write_output(
            f"{network}_edges",
            edges.filter(is_valid).drop("status"),
            edges.filter(~is_valid),
        )
        connected_nodes = endpoints(valid_edges).withColumn("status", lit("ok"))
        valid_nodes = (
            nodes.dropna(subset=["id"])
            .join(connected_nodes, "id", "left")
            .fillna("isolated", ["status"])
        )
        write_output(
            f"{network}_nodes",
            valid_nodes,
            nodes.filter(col("id").isNull()).withColumn("status", lit("missing_id")),
        )
    return LoadedNetworks(
        tables, store_table(_union_by_name(rejected_dfs), f"{output_dir}/rejected")
    )


def validate_edges(edges: DataFrame, nodes: DataFrame, directed: bool) -> DataFrame:
    """Add each edge's first applicable ``status``: missing_id, unknown_node, self_loop, bad_cost, parallel or ok.

    Among valid edges with the same endpoints, only the lowest-cost one is marked ok. Ties are broken by ``src``, then
    by ``relationship``.
    """
    src, dst = col("src"), col("dst")
    cost = coalesce("cost", lit(0)) if "cost" in edges.columns else lit(1)
    rejection_reason = (
        when(src.isNull() | dst.isNull(), "missing_id")
        .when(col("src_known").isNull() | col("dst_known").isNull(), "unknown_node")
        .when(src == dst, "self_loop")
        .when(cost <= 0, "bad_cost")
    )
    edge_key = (
        {"first": src, "second": dst}
        if directed
        else {"first": least(src, dst), "second": greatest(src, dst)}
    )
    known_nodes = nodes.select("id").distinct().withColumn("known", lit(True))
    checked_edges = join_vertex_attributes(edges, known_nodes, "left").withColumns(
        {**edge_key, "fault": rejection_reason}
    )
    # The row id distinguishes exact duplicates. Materialize it so it cannot change on recomputation.
    checked_edges = materialize(
        checked_edges.withColumn("number", monotonically_increasing_id())
    )

    sort_key = struct(
        cost, "src", col("relationship").isNull(), "relationship", "number"
    )
    best_edges = (
        checked_edges.filter(col("fault").isNull())
        .groupBy(*edge_key)
        .agg(F.min(sort_key)["number"].alias("winner"))
    )
    status = coalesce(
        "fault", when(col("number") == col("winner"), "ok").otherwise("parallel")
    )
    return lookup_join(checked_edges, best_edges, list(edge_key), "left").select(
        *edges.columns, status.alias("status")
    )
