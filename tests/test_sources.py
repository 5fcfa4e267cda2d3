"""Test readers, writers, versioned tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from scorepath.plans.lineage import (
    IterationCheckpointer,
    checkpoint_with_metrics,
    materialize,
    new_scratch_path,
    get_shared_folder,
    temporary_scratch,
)
from scorepath.plans.settings import scoped_settings
from scorepath.sources import filesystem, schemas
from scorepath.sources.delimited import read_csv, read_delimited, write_csv
from scorepath.sources.tables import store_table, stream_table
from scorepath.sources.text import (
    read_json_lines,
    read_lines,
    read_numbered_lines,
    write_lines,
)
from scorepath.sources.versioned import KEY_BUCKETS, AppendTable, KeyedTable
from tests.support import assert_same_rows, collect_rows

CELLS = [
    " padded ",
    '"quoted"',
    "comma, inside",
    "back\\slash\\",
    "#hash",
    "狼 🙂",
    "two\nlines",
    "\ttab",
    "null",
    '"',
]
KEYED_SCHEMA = "key string, value int"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    df = spark.createDataFrame(
        [(cell, cell) for cell in [*CELLS, "", None]], "a string, b string"
    )
    write_csv(df, f"{tmp_path}/csv")
    result_df = read_csv(spark, f"{tmp_path}/csv", multiline=True)
    assert_same_rows(result_df, [(cell, cell) for cell in [*CELLS, None, None]])


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "first.csv").write_text("a,b\n1,2\n")
    (tmp_path / "second.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_read_delimited_preserves_quotes_and_leading_zeros_or_infers_schema(
    spark, tmp_path
):
    (tmp_path / "users.dat").write_text(
        '1::"F::25::x::00501\n2::É::::4::98101\n', encoding="latin-1"
    )
    explicit_schema_df = read_delimited(
        spark, str(tmp_path), schemas.USERS_SCHEMA, encoding="ISO-8859-1"
    )
    assert_same_rows(
        explicit_schema_df, [(1, '"F', 25, None, "00501"), (2, "É", None, 4, "98101")]
    )
    assert (
        dict(read_delimited(spark, str(tmp_path), schemas.USERS_SCHEMA.names).dtypes)[
            "zip_code"
        ]
        == "int"
    )


def test_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number} é" * (number % 4) for number in range(900)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:202]), encoding="latin-1")
    (tmp_path / "b.txt").write_text(
        "\r\n".join(lines[202:]) + "\r\n", encoding="latin-1"
    )
    with scoped_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2500,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        assert_same_rows(
            read_numbered_lines(spark, str(tmp_path), encoding="ISO-8859-1"),
            enumerate(lines, start=1),
        )


def test_labelled_lines_round_trip_preserves_ids(spark, tmp_path):
    rows = [(-3, ""), (10**15, "a\tb\rc\r"), (7, " 🙂 ")]
    write_lines(
        spark.createDataFrame(rows, "line_id long, line string"),
        f"{tmp_path}/text",
        labelled=True,
    )
    assert_same_rows(
        read_numbered_lines(spark, f"{tmp_path}/text", labelled=True), rows
    )


def test_readers_tolerate_invalid_bytes_and_malformed_json(spark, tmp_path):
    # Synthetic test data: the second line is truncated in the middle of a multibyte character.
    (tmp_path / "records.json").write_bytes(b'{"user_id": "a"}\n{"user_id": "\xc3\n')
    assert_same_rows(
        read_lines(spark, str(tmp_path)), [('{"user_id": "a"}',), ('{"user_id": "�',)]
    )
    records_df = read_json_lines(
        spark, str(tmp_path), schemas.REVIEW_RECORD_SCHEMA
    ).select("record.user_id", "bad_line")
    assert_same_rows(records_df, [("a", None), (None, '{"user_id": "�')])


def test_stream_table_fails_fast_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "trips")


def test_store_table_does_not_overwrite_existing_files(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "keep"


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table, expected = (
        KeyedTable(
            spark,
            f"{tmp_path}/odd [name]",
            KEYED_SCHEMA,
            ["key"],
            lit(0),
            max_folders=3,
        ),
        {},
    )
    steps = [
        ({"a": 1, None: 1}, []),
        ({None: 2, "b": 2}, []),
        ({"b": None}, ["a"]),
        ({"c": 4}, [None]),
        ({"a": 5}, []),
    ]
    assert collect_rows(table.read()) == []
    for version, (upserts, deleted_keys) in enumerate(steps):
        deletes_df = spark.createDataFrame(
            [(key,) for key in deleted_keys], "key string"
        )
        table.upsert(
            spark.createDataFrame(list(upserts.items()), KEYED_SCHEMA),
            version,
            deletes_df,
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(
            table.read(with_version=True)
            .filter(f"version = {version}")
            .drop("version"),
            upserts.items(),
        )
    assert len(table.read().inputFiles()) == 2

    table.upsert(spark.createDataFrame([("a", 99)], KEYED_SCHEMA), 4)
    assert_same_rows(
        table.rows_for(spark.createDataFrame([("a",)], "key string")), [("a", 5)]
    )
    with pytest.raises(ValueError, match="expects version 5, not 0"):
        table.upsert(spark.createDataFrame([("a", 99)], KEYED_SCHEMA), 0)


def test_small_upsert_reads_lists_and_compacts_only_affected_partition(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"], max_folders=2)
    table.upsert(spark.range(10_000), 0)
    files_before = set(table.read().inputFiles())
    single_row_df = spark.range(7, 8)
    listings, original_find = [], filesystem.find
    monkeypatch.setattr(
        filesystem,
        "find",
        lambda *args: listings.append(original_find(*args)) or listings[-1],
    )
    for version in range(1, 5):
        assert 1 <= len(table.rows_for(single_row_df).inputFiles()) <= 2
        table.upsert(single_row_df, version)
    assert (
        len(files_before) == KEY_BUCKETS
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert {len(paths) for paths in listings} == {1}
    assert (table.next_version(), table.read().count()) == (5, 10_000)


def test_uncommitted_write_is_invisible_and_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    spark.range(5).write.parquet(f"{tmp_path}/data/000000000-interrupted")
    assert (table.next_version(), collect_rows(table.read())) == (0, [])
    for _ in range(2):
        table.append(spark.range(2), 0)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_temporary_scratch_cleans_up_only_its_own_files(spark):
    def list_files() -> set[Path]:
        return {
            path for path in Path(get_shared_folder(spark)).rglob("*") if path.is_file()
        }

    outer_df = materialize(spark.range(3))
    files_before = list_files()
    with temporary_scratch(spark):
        inner_path = Path(new_scratch_path(spark, "inner"))
        store_table(spark.range(1), str(inner_path))
        live_checkpoint = checkpoint_with_metrics(spark.range(2))
    assert inner_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (
        live_checkpoint
        and not inner_path.parent.exists()
        and not list_files() - files_before
    )
    assert outer_df.count() == 3


def test_iteration_checkpointer_retains_only_latest_state(spark):
    with temporary_scratch(spark):
        checkpointer, state_df = IterationCheckpointer(), spark.range(3)
        for save in (
            checkpointer.materialize,
            checkpointer.checkpoint,
            checkpointer.materialize,
            checkpointer.materialize,
        ):
            state_df, _ = save(state_df.withColumn("id", col("id") + 1))
        assert len(list(Path(new_scratch_path(spark, "probe")).parent.iterdir())) == 1
        assert_same_rows(state_df, [(4,), (5,), (6,)])


def test_local_mode_creates_checkpoint_dir_when_unset(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == str(next(tmp_path.iterdir()))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
