"""Test column expressions against known values and plain Python reference implementations on random text."""

import json
import math
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from scorepath.functions import repair, times
from scorepath.functions.geo import haversine_km
from scorepath.functions.numbers import (
    parse_decimal,
    parse_exact_integer,
    parse_truncated_int,
)
from scorepath.functions.scores import MatchPoints, Prior, bayesian_average, match_score
from scorepath.plans.settings import scoped_settings
from scorepath.sources.schemas import REVIEW_RECORD_SCHEMA

TEXT_SCHEMA = "text string"
VALID_TIMESTAMPS = [
    "2021-03-14 02:30:09",
    "2020-2-29 1:2:3",
    "05-12-2021",
    "0001-01-01 00:00:00",
]


def evaluate(spark, rows, schema, column):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def generate_random_texts(tokens, count, max_tokens):
    """Generate random strings from ``tokens``, using a fixed seed for reproducibility."""
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_number_parsing_matches_python_for_decimal_strings(spark, ansi):
    texts = generate_random_texts(
        [*"0019.+-eE ,xXpdf", "NaN", "Infinity", "0x1p", "2147483647", "٣"], 6000, 5
    )
    is_decimal = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    ).fullmatch
    decimals = [
        float(text) if is_decimal(text) and math.isfinite(float(text)) else None
        for text in texts
    ]
    integers = [
        int(value) if value is not None and -(2**31) <= int(value) < 2**31 else None
        for value in decimals
    ]
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, texts, TEXT_SCHEMA, parse_decimal("text")) == decimals
        assert (
            evaluate(spark, texts, TEXT_SCHEMA, parse_truncated_int("text")) == integers
        )


def test_parse_exact_integer_rejects_whitespace_fractions_and_overflow(spark):
    texts = [
        "7",
        "+007",
        "-2147483648",
        "2147483648",
        " 7",
        "7\n",
        "7.0",
        "",
        "٣",
        None,
    ]
    assert (
        evaluate(spark, texts, TEXT_SCHEMA, parse_exact_integer(col("text"), "int"))
        == [7, 7, -(2**31)] + [None] * 7
    )


def test_parse_time_accepts_only_supported_formats(spark):
    rng, texts = random.Random(3), []
    for _ in range(8000):
        characters = list(rng.choice(VALID_TIMESTAMPS))
        for _ in range(rng.randint(0, 2)):
            characters[rng.randrange(len(characters))] = rng.choice(
                [*"00126-+: .TZ\t", ""]
            )
        texts.append("".join(characters))

    def parse_in_python(text):
        timestamp_match = re.fullmatch(
            r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)", text
        )
        date_match = re.fullmatch(r"(\d\d?)-(\d\d?)-(\d{4})", text)
        try:
            parts = (
                timestamp_match.groups()
                if timestamp_match
                else date_match and date_match.groups()[::-1]
            )
            return parts and datetime(*map(int, parts))
        except ValueError:
            return None

    actual = evaluate(spark, texts, TEXT_SCHEMA, times.parse_time("text"))
    assert [
        (text, timestamp)
        for text, timestamp in zip(texts, actual)
        if timestamp != parse_in_python(text)
    ] == []


def test_time_arithmetic_ignores_session_timezone_dst(spark):
    timestamp = times.parse_time("text")
    parts = struct(
        times.epoch_millis(timestamp),
        times.format_time(times.hour_start(timestamp)),
        times.week_start(timestamp),
    )
    assert evaluate(
        spark, ["2021-03-14 02:30:00", "1969-12-31 23:59:59"], TEXT_SCHEMA, parts
    ) == [
        (1615689000000, "2021-03-14 02:00:00", date(2021, 3, 8)),
        (-1000, "1969-12-31 23:00:00", date(1969, 12, 29)),
    ]


def test_parse_bound_raises_on_unsupported_format():
    assert (
        times.parse_bound("5-1-2024")
        == times.parse_bound("2024-01-05 00:00:00")
        == datetime(2024, 1, 5)
    )
    with pytest.raises(ValueError, match="neither a date"):
        times.parse_bound("2024-01-05")


def test_great_circle_distances(spark):
    rows = [
        (0.0, 0.0, 0.0, 1.0),
        (0.0, 179.5, 0.0, -179.5),
        (8.0, 0.0, -8.0, 180.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    rows += [(None, 0.0, 0.0, 0.0)]
    schema = "a double, b double, c double, d double"
    coordinates = [col(name) for name in "abcd"]
    forward_km = evaluate(spark, rows, schema, haversine_km(*coordinates))
    assert forward_km == pytest.approx(
        [111.194927, 111.194927, math.pi * 6371, 0, None]
    )
    reverse_km = evaluate(
        spark, rows[:-1], schema, haversine_km(*coordinates[2:], *coordinates[:2])
    )
    assert reverse_km == pytest.approx(forward_km[:-1], rel=1e-15)


def test_bayesian_averages(spark):
    rows = [(2227, 10143), (120, 176), (190, 356), (1, 5), (3, None)]
    count = col("count")
    actual = evaluate(
        spark,
        rows,
        "count long, total long",
        bayesian_average(count, col("total") / count),
    )
    assert actual == pytest.approx([4.547608, 1.584615, 1.93, 35 / 11, None], abs=1e-6)
    assert evaluate(
        spark,
        [2],
        "count long",
        bayesian_average(count, lit(1.0), Prior(mean=0.0, weight=2)),
    ) == [0.5]


def test_match_score_allows_negative_scores_and_custom_points(spark):
    rows = [(1, 1, 3, 250), (102, 0, 0, 0), (1, 0, 2**31 - 1, 0), (1, None, 0, 0)]
    schema = "a int, b int, c int, d int"
    measures = [col(name) for name in "abcd"]
    assert evaluate(spark, rows, schema, match_score(*measures)) == [
        1600,
        -10,
        214748365700,
        None,
    ]
    assert evaluate(
        spark,
        rows[:1],
        schema,
        match_score(*measures, MatchPoints(first_place=0, per_damage=2)),
    ) == [850]


def test_requote_text_field_matches_left_to_right_regex_substitution(spark):
    texts = generate_random_texts(
        ['"review": "', '"}', '"', "}", "a", "\n", "\\", "$1", 'review": "', "🙂"],
        5000,
        9,
    )
    pattern = re.compile(r'("review": ")(.*?)("\})', re.DOTALL)
    expected = [
        pattern.sub(
            lambda match: match[1] + match[2].replace('"', "'") + match[3], text
        )
        for text in texts
    ]
    assert (
        evaluate(
            spark, texts, TEXT_SCHEMA, repair.requote_text_field(col("text"), "review")
        )
        == expected
    )


def test_repair_line_handles_long_text_without_truncation(spark):
    line = "{'liked': True, 'note.text': '" + 'a "b" ' * 100_000 + "'}"
    (repaired,) = evaluate(
        spark,
        [line],
        TEXT_SCHEMA,
        repair.repair_line(col("text"), "note.text", "liked"),
    )
    assert json.loads(repaired) == {"liked": "True", "note.text": "a 'b' " * 100_000}


def test_parse_strict_json_requires_single_object_matching_schema(spark):
    valid = [
        "{}",
        ' {"user_id": null} ',
        '{"extra": {"user_id": 5}, "reviews": [{"item_id": "1", "n": 1e5}]}',
    ]
    valid += [
        '{"user_id": "a", "_end": "x", "reviews": []}',
        '{"_end": [1], "lists": 2, "corrupt": 3}',
    ]
    # Synthetic inputs, each with a single defect.
    invalid = ["", "null", "[{}]", "{} x", "{}{}", "{},{}", '{},"x":1', "{}]}"]
    invalid += ['{"a":NaN}', '{"a":1,}', "{'a':1}", '{"a":"\t"}', '{"user_id": 5}']
    invalid += [
        '{"reviews": "x"}',
        '{"reviews": {}}',
        '{"reviews": [1]}',
        '{"reviews": [{"review": []}]}',
    ]
    invalid += [
        '{"reviews": [{}, null]}',
        '{"user_id": "a", "reviews": []},{"_end":true}]} junk',
    ]
    invalid += [
        '{},{"_end":"0"}]}} junk',
        '{}],"other":[{}',
        '{}]},"lists":{"other":[{}',
        "{},{}]}}",
    ]
    parsed = evaluate(
        spark,
        valid + invalid,
        TEXT_SCHEMA,
        repair.parse_strict_json(col("text"), REVIEW_RECORD_SCHEMA),
    )
    assert [
        text for text, record in zip(valid + invalid, parsed) if record is not None
    ] == valid
