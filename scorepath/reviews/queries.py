"""Predefined review queries over the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from scorepath.functions import repair
from scorepath.plans.lineage import new_scratch_path
from scorepath.reviews import items, jobs
from scorepath.reviews.literals import parse_literal_reviews
from scorepath.reviews.records import (
    TEXT_FIELD,
    RECOMMEND_FIELD,
    repaired_line,
    parse_reviews,
)
from scorepath.sources.tables import read_table


def lines_with_double_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines after the first repair step, which replaces single quotes with double quotes."""
    return _read_transformed_lines(spark, data_dir, _double_quoted_line())


def lines_with_requoted_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the double-quoted lines with quotes inside review text replaced by apostrophes."""
    return _read_transformed_lines(
        spark, data_dir, repair.requote_text_field(_double_quoted_line(), TEXT_FIELD)
    )


def lines_with_quoted_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the double-quoted lines with quotes added around unquoted ``recommend`` values."""
    return _read_transformed_lines(
        spark, data_dir, repair.quote_bare_value(_double_quoted_line(), RECOMMEND_FIELD)
    )


def lines_with_escaped_backslashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines with backslashes escaped."""
    return _read_transformed_lines(
        spark, data_dir, repair.escape_backslashes(col("line"))
    )


def repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines with every quote repair applied."""
    return _read_transformed_lines(spark, data_dir, repaired_line())


def review_records_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per review and quarantine lines that cannot be repaired."""
    return jobs.write_flattened_reviews(
        _read_review_lines(spark, data_dir),
        output_dir or new_scratch_path(spark, "reviews"),
    )


def review_literals_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review, preserving the original text exactly."""
    reviews = parse_literal_reviews(_read_review_lines(spark, data_dir))
    return reviews.select(
        "line_id", "position", "user_id", "item_id", "recommend", "review"
    )


def reviewed_item_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all games by smoothed recommendation rate."""
    return items.rank_items(parse_reviews(_read_review_lines(spark, data_dir)))


def review_overlap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of games per user and users per game, with overlap counts."""
    return items.compute_overlap_profile(
        parse_reviews(_read_review_lines(spark, data_dir))
    )


def co_recommended_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each game, return the ``k`` other games most often recommended by the same users."""
    return items.find_co_recommended_games(
        parse_reviews(_read_review_lines(spark, data_dir)), k
    )


def user_game_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Suggest games each user has not reviewed, based on recommendations from users with similar preferences."""
    return items.recommend_games(parse_reviews(_read_review_lines(spark, data_dir)), k)


def most_helpful_reviews(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each game's top ``k`` reviews by useful votes."""
    return items.get_most_helpful_reviews(
        parse_reviews(_read_review_lines(spark, data_dir)), k
    )


def _read_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lines")


def _double_quoted_line() -> Column:
    return repair.normalize_quotes(col("line"))


def _read_transformed_lines(
    spark: SparkSession, data_dir: str, line_expr: Column
) -> DataFrame:
    return _read_review_lines(spark, data_dir).withColumn("line", line_expr)
