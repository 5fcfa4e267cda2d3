"""Test the review conversions. All input lines are synthetic, and the malformed ones are intentional."""

import ast
import csv
import json
import random
from contextlib import suppress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from scorepath.reviews import queries
from scorepath.reviews.jobs import (
    export_files_to_csv,
    repair_files,
    write_flattened_reviews,
)
from scorepath.reviews.literals import (
    is_simple_line,
    parse_literal_reviews,
    parse_literal_record,
)
from scorepath.reviews.records import parse_reviews
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

TEXTS = ['a "fine", long game ', "it's dull", "a\nb 🙂", 'x"} y']
LINES = [
    repr({"user_id": " u ", "reviews": [{"recommend": True, "review": text}]})
    for text in TEXTS
] + [""]
REPAIRED_TEXTS = ["a 'fine', long game ", "it's dull", "a\\nb 🙂"]


@pytest.fixture
def review_file(tmp_path):
    (tmp_path / "reviews.txt").write_text(
        "".join(f"{line}\n" for line in LINES), encoding="utf-8"
    )
    return f"{tmp_path}/reviews.txt"


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "line_id long, line string")


def test_repair_writes_one_output_line_per_input_line(spark, review_file, tmp_path):
    repair_files(spark, review_file, f"{tmp_path}/out")
    output_lines = [
        line
        for part in (tmp_path / "out").glob("part-*")
        for line in part.read_text("utf-8").splitlines()
    ]
    assert len(output_lines) == len(LINES)
    assert (
        output_lines[1]
        == '{"user_id": " u ", "reviews": [{"recommend":"True", "review": "it\'s dull"}]}'
    )


def test_csv_export_is_readable_by_stdlib_and_stores_rejected_lines(
    spark, review_file, tmp_path
):
    report_df = export_files_to_csv(spark, review_file, f"{tmp_path}/out")
    rows = []
    for part in (tmp_path / "out/csv").glob("part-*"):
        header, *records = csv.reader(part.read_text("utf-8").splitlines())
        assert header == ["user_id", "user_url", "reviews"]
        rows += [
            (user_id, url, json.loads(reviews)[0]["review"])
            for user_id, url, reviews in records
        ]
    assert_same_rows(rows, [(" u ", "", text) for text in REPAIRED_TEXTS])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/rejected"), [(4, LINES[3]), (5, "")]
    )
    expected_lengths = [*map(len, REPAIRED_TEXTS), None, None]
    assert_same_rows(
        report_df.select("line_id", "review_chars"),
        enumerate(expected_lengths, start=1),
    )


def test_flattening_writes_reviews_and_rejected_lines(spark, lines, tmp_path):
    write_flattened_reviews(lines, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/reviews").select("line_id", "review"),
        enumerate(REPAIRED_TEXTS),
    )
    assert spark.read.parquet(f"{tmp_path}/rejected").count() == 2


def test_filters_do_not_reevaluate_repair_expressions(lines):
    plan = (
        parse_reviews(lines)
        .filter("item_id = '1' AND user_id = 'u'")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert not [
        node
        for node in plan.splitlines()
        if "Filter" in node and ("from_json" in node or "regexp" in node)
    ]


def test_literal_parser_preserves_text_lost_by_repair(lines):
    result_df = parse_literal_reviews(lines).select("line_id", "recommend", "review")
    assert_same_rows(
        result_df, [(index, True, text) for index, text in enumerate(TEXTS)]
    )


@settings(database=None, deadline=None)
@given(text=st.text(), printer=st.sampled_from([repr, ascii]))
def test_literal_parser_round_trips_arbitrary_text(text, printer):
    record = parse_literal_record(
        f" {printer({'score': -1.5, 'reviews': [{'review': text}], 'user_id': text})}\t"
    )
    assert (record["user_id"], record["reviews"][0]["review"]) == (text, text)


def test_escaped_surrogates_decode_to_valid_unicode():
    high, low = chr(0xD83D), chr(0xDE42)
    assert (
        parse_literal_record(ascii({"user_id": f"{high}{low} {high}"}))["user_id"]
        == "🙂 \N{REPLACEMENT CHARACTER}"
    )


@pytest.mark.parametrize(
    "line",
    [
        "",
        "[]",
        "{'user_id': 5}",
        "{'reviews': [None]}",
        "{'reviews': ''}",
        "{'a': (1,)}",
        "{'a': b''}",
        "{**{}}",
    ]
    + ["{'user_id': 'a'} # junk", "# junk\r{}"]
    + [
        "{'a': print(1)}",
        "{'a': f'{1}'}",
        "{[]: 1}",
        "{} {}",
        "{'a': '\0'}",
        "{'a': " + "[" * 500 + "]" * 500 + "}",
    ],
    ids=lambda line: line[:24].replace("\0", ""),
)
def test_literal_parser_returns_none_for_invalid_records(line):
    assert parse_literal_record(line) is None


def test_spark_and_python_parse_simple_lines_identically(spark):
    rng = random.Random(4)
    fragments = [
        *"a'\"\\\n\t\r\x7f\u2028é🙂{}[],: ",
        "'recommend': True",
        "\\n",
        "\\u00e9",
    ]

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    lines = [
        repr(
            {
                "user_id": make_text(),
                "reviews": [
                    {
                        "review": make_text(),
                        "recommend": rng.choice([True, False, make_text()]),
                    }
                ],
            }
        )
        for _ in range(3000)
    ]
    lines += [
        line[:index] + line[index + 1 :]
        for line in lines
        for index in [rng.randrange(len(line))]
    ]
    lines += [
        "{'user_id': 'a', 'user_id': 'b', 'reviews': [{'review': 'c', 'review': '"
        + "d\\n" * 50_000
        + "'}]}"
    ]
    df = spark.createDataFrame(
        list(enumerate(lines)), "line_id long, line string"
    ).filter(is_simple_line(col("line")))
    records = {line_id: parse_literal_record(line) for line_id, line in df.collect()}
    assert len(records) > 1000 and len(lines) - 1 in records
    expected = [
        (
            line_id,
            record["user_id"],
            {"True": True, "False": False}.get(review["recommend"]),
            review["review"],
        )
        for line_id, record in records.items()
        for review in record["reviews"]
    ]
    assert_same_rows(
        parse_literal_reviews(df).select("line_id", "user_id", "recommend", "review"),
        expected,
    )


def test_full_export_report_matches_csv_contents(spark, odd_data, tmp_path):
    spark.read.parquet(f"{odd_data}/review_lines.parquet").select("line").write.text(
        f"{tmp_path}/text"
    )
    report_df = export_files_to_csv(
        spark, f"{tmp_path}/text", f"{tmp_path}/out"
    ).filter("good")
    csv_query = f"FROM read_csv('{tmp_path}/out/csv/*.csv', header = true, all_varchar = true, escape = '\"')"
    assert_same_rows(
        report_df.select("user_id", "user_url", "reviews_json"),
        fetch_sql_rows(tmp_path, csv_query),
    )


def test_lossless_query_matches_literal_eval(spark, small_data):
    expected = []
    bool_by_text = {"True": True, "False": False}
    for line_id, line in fetch_sql_rows(small_data, "FROM review_lines"):
        with suppress(SyntaxError):
            record = ast.literal_eval(line.strip())
            for position, review in enumerate(record["reviews"], start=1):
                fields = (
                    review.get("item_id"),
                    bool_by_text.get(str(review.get("recommend"))),
                    review.get("review"),
                )
                expected.append((line_id, position, record.get("user_id"), *fields))
    assert_same_rows(
        collect_rows(queries.review_literals_lossless(spark, small_data)), expected
    )
