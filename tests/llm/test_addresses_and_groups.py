"""Tests for shuffle-free row lookup by address and for connected components."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, lit, pmod

from scorepath.llm.addresses import StoredRows
from scorepath.llm.groups import LINKS_SCHEMA, UnionFind, find_component_roots
from scorepath.llm.html_text import extract_main_text
from tests.llm.corpus import components
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def numbers(spark, tmp_path):
    spark.range(0, 9000, numPartitions=4).write.parquet(f"{tmp_path}/odd name é")
    return spark.read.parquet(f"{tmp_path}/odd name é")


@pytest.mark.parametrize("wave_bytes", [200, 1 << 20])
def test_row_lookup_is_independent_of_batch_size(numbers, wave_bytes):
    stored = StoredRows(numbers.filter("id % 2 = 0"), wave_bytes)
    selected_df = stored.pick(stored.select("id").filter("id % 3 = 0")).select(
        "record.id"
    )
    assert_same_rows(selected_df, [(number,) for number in range(0, 9000, 6)])


def test_file_scan_is_read_in_place_without_shuffle(numbers, without_broadcasts):
    stored = StoredRows.of(numbers.filter("id > 5").select("id"))
    assert sorted(stored.table.inputFiles()) == sorted(numbers.inputFiles())
    assert "Exchange hash" not in get_physical_plan(stored.pick(stored.select()))


def test_batch_filter_prunes_input_files(spark, numbers, tmp_path):
    spark.catalog.createTable("numbers_in_place", f"{tmp_path}/odd name é", "parquet")
    stored = StoredRows.of(spark.table("numbers_in_place"))
    assert sorted(stored.table.inputFiles()) == sorted(numbers.inputFiles())
    single_file_df = stored.records().filter(
        pmod("file", lit(1000)) == stored.select().first().file % 1000
    )
    assert (
        single_file_df.rdd.getNumPartitions() < stored.records().rdd.getNumPartitions()
    )


def test_exploded_rows_get_unique_addresses(numbers):
    exploded_df = numbers.select(explode(array("id", "id")).alias("id"))
    assert StoredRows.of(exploded_df).select().distinct().count() == 18_000


def test_python_udf_output_is_materialized(numbers):
    extracted = StoredRows.of(
        numbers.select(extract_main_text(col("id").cast("string")).alias("text"))
    )
    assert "EvalPython" not in get_physical_plan(extracted.records())


def test_union_find_merges_edges_across_batches():
    edges = np.random.default_rng(0).integers(400, size=(300, 2))
    union_find = UnionFind(400)
    for batch in np.array_split(edges, 7):
        union_find.link(*batch.T)
    assert union_find.roots(np.arange(400)).tolist() == components(400, edges.tolist())


def test_finds_component_roots_in_path_and_star_graphs(spark):
    shuffled_nodes = random.Random(0).sample(range(300, 600), 300)
    edges = [*zip(range(299), range(1, 300)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(999, leaf) for leaf in range(700, 999)]
    roots_df = find_component_roots(
        spark.createDataFrame([*edges, (650, 650), edges[0]], LINKS_SCHEMA)
    )
    assert_same_rows(
        roots_df,
        [
            (node, root)
            for node, root in enumerate(components(1000, edges))
            if node != root
        ],
    )
