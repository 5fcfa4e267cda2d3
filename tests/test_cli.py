"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from scorepath import cli
from tests.support import assert_same_rows
from tests.test_matches import MATCH_CSV


@pytest.fixture(scope="module")
def run(spark):
    parser = cli.build_parser()
    return lambda *args: cli.run(spark, parser.parse_args([str(arg) for arg in args]))


def test_query_accepts_parameters_as_options_and_saves_result(
    spark, run, odd_data, tmp_path
):
    run(
        "query",
        "top-movies-by-genre",
        odd_data,
        "--genre",
        "Lonely",
        "--k",
        1,
        "--save",
        tmp_path / "result",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        [(1, 900004, "Only null ratings", 1, None, None)],
    )


def test_report_graph_reads_build_graph_output(spark, run, odd_data, tmp_path, capsys):
    spark.read.parquet(f"{odd_data}/trips.parquet").write.csv(
        f"{tmp_path}/csv", header=True, escape='"'
    )
    run("build-graph", tmp_path / "csv", tmp_path / "graph", "--multiline")
    run(
        "report-graph",
        tmp_path / "graph",
        "--station",
        "JC013",
        "--start",
        "05-12-2021",
        "--end",
        "25-12-2021",
    )
    assert "nearest_distance" in capsys.readouterr().out


def test_invalid_time_bound_is_rejected_before_execution(run, capsys):
    with pytest.raises(SystemExit):
        run(
            "export-map", "graph", "map", "--start", "2021-12-05", "--end", "25-12-2021"
        )
    assert "neither a date" in capsys.readouterr().err


def test_ask_matches_reads_raw_csv(spark, run, tmp_path):
    (tmp_path / "matches.csv").write_text(MATCH_CSV)
    run(
        "ask-matches",
        tmp_path / "matches.csv",
        "frequent",
        "--save",
        tmp_path / "frequent",
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/frequent"), [("p1", 4)])
    run(
        "ask-matches",
        tmp_path / "matches.csv",
        "active",
        "--kept-rows",
        "--save",
        tmp_path / "active",
    )
    assert spark.read.parquet(f"{tmp_path}/active").count() == 6


def test_merged_files_are_queryable(run, tmp_path, capsys):
    (tmp_path / "delivery").mkdir()
    for name, line in {
        "movies": "1::Old::Drama",
        "users": "1::F::1::1::1",
        "ratings": "1::1::5::0",
    }.items():
        (tmp_path / f"delivery/{name}.dat").write_text(line)
    (tmp_path / "titles.txt").write_text("1::Misérables::Drama", encoding="latin-1")
    run("merge-delivery", tmp_path / "delivery", tmp_path / "store")
    run(
        "merge-movies",
        tmp_path / "titles.txt",
        tmp_path / "store",
        "--encoding",
        "iso-8859-1",
    )
    run("ask-ratings", tmp_path / "store", "best_in_genre", "--genre", "Drama")
    assert "Misérables" in capsys.readouterr().out
