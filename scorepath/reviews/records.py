"""From raw lines to nested records to single reviews, without a shuffle.

The repair is a heuristic. Quotes inside a review become apostrophes, escapes stay as literal text, and some lines stay
broken. :mod:`scorepath.reviews.literals` loses nothing, at the price of running Python on the awkward lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when

from scorepath.functions.repair import (
    escape_backslashes,
    parse_strict_json,
    repair_line,
)
from scorepath.plans.evaluation import with_columns_once
from scorepath.plans.sizing import repartition_small_scan
from scorepath.sources.schemas import REVIEW_RECORD_SCHEMA

# The two keys that need repair: the free text, and the verdict that is printed without quotes.
TEXT_FIELD = "review"
RECOMMEND_FIELD = "recommend"


def repaired_line() -> Column:
    """The column ``line`` with its quotes repaired."""
    return repair_line(col("line"), TEXT_FIELD, RECOMMEND_FIELD)


def parse_records(lines: DataFrame) -> DataFrame:
    """Add the ``record`` of every ``line``, or null if the repair does not make it one JSON object of that shape."""
    repaired = repartition_small_scan(lines).withColumn(
        "record", escape_backslashes(repaired_line())
    )
    return with_columns_once(
        repaired, {"record": parse_strict_json(col("record"), REVIEW_RECORD_SCHEMA)}
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """``line_id``, ``user_id``, ``user_url`` and ``reviews`` of the lines that parsed."""
    return parsed.filter(col("record").isNotNull()).select("line_id", "record.*")


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """``line_id`` and the original ``line`` of the lines that did not parse."""
    return parsed.filter(col("record").isNull()).select("line_id", "line")


def explode_reviews(records: DataFrame) -> DataFrame:
    """One row per review, with its record's ``line_id`` and ``user_id`` and its ``position`` in the list from 1."""
    listed = records.select(
        "line_id", "user_id", posexplode("reviews").alias("index", "entry")
    )
    return listed.select(
        "line_id", (col("index") + 1).alias("position"), "user_id", "entry.*"
    )


def parse_reviews(lines: DataFrame) -> DataFrame:
    """The single reviews of all lines that the repair can read."""
    return explode_reviews(get_valid_records(parse_records(lines)))


def parse_recommend_flag() -> Column:
    """True or false where ``recommend`` is exactly ``True`` or ``False``, else null."""
    return when(col(RECOMMEND_FIELD) == "True", True).when(
        col(RECOMMEND_FIELD) == "False", False
    )
