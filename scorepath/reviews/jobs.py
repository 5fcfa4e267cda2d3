"""End-to-end conversion jobs. Malformed lines are quarantined in the ``rejected`` table and never fail a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    lit,
    nullif,
    to_json,
    when,
)

from scorepath.functions.lists import list_length
from scorepath.plans.lineage import materialize
from scorepath.reviews.records import (
    get_invalid_lines,
    get_valid_records,
    parse_records,
    repaired_line,
    explode_reviews,
)
from scorepath.sources.delimited import write_csv
from scorepath.sources.tables import store_table
from scorepath.sources.text import read_lines, read_numbered_lines, write_lines

FLAT_COLUMNS = [
    "user_id",
    "item_id",
    "recommend",
    "posted",
    "last_edited",
    "helpful",
    "funny",
    "review",
]


def repair_files(
    spark: SparkSession, input_dir: str, output_dir: str, *, labelled: bool = False
) -> None:
    """Repair and write every line of the UTF-8 input files, even if it is still invalid JSON. Labels are preserved."""
    lines = (
        read_numbered_lines(spark, input_dir, labelled=True)
        if labelled
        else read_lines(spark, input_dir)
    )
    write_lines(
        lines.withColumn("line", repaired_line()), output_dir, labelled=labelled
    )


def export_files_to_csv(
    spark: SparkSession, input_dir: str, output_dir: str, *, labelled: bool = False
) -> DataFrame:
    """Convert UTF-8 text files to CSV, with one row per record and its reviews serialized to a single JSON column.

    Returns one row per input line, with a ``good`` flag and, for valid lines, the exported fields and review sizes.
    """
    parsed = _parse_and_quarantine(
        read_numbered_lines(spark, input_dir, labelled=labelled), output_dir
    )
    write_csv(get_valid_records(parsed).drop("line_id"), f"{output_dir}/csv")

    is_valid = col("record").isNotNull()
    reviews = col("record.reviews")
    char_count = coalesce(length(array_join(reviews["review"], "")), lit(0)).cast(
        "long"
    )
    return parsed.select(
        "line_id",
        is_valid.alias("good"),
        *(
            nullif(col("record")[name], lit("")).alias(name)
            for name in ("user_id", "user_url")
        ),
        to_json(reviews).alias("reviews_json"),
        when(is_valid, list_length(reviews)).alias("review_count"),
        when(is_valid, char_count).alias("review_chars"),
    )


def write_flattened_reviews(lines: DataFrame, output_dir: str) -> DataFrame:
    """Flatten ``(line_id, line)`` rows to one row per review, then write and return the ``reviews`` table."""
    reviews = explode_reviews(
        get_valid_records(_parse_and_quarantine(lines, output_dir))
    )
    return store_table(
        reviews.select("line_id", "position", *FLAT_COLUMNS), f"{output_dir}/reviews"
    )


def parse_and_materialize(lines: DataFrame) -> DataFrame:
    """Parse and materialize lines for reuse across multiple outputs. Only invalid lines retain their raw text."""
    return materialize(
        parse_records(lines).withColumn(
            "line", when(col("record").isNull(), col("line"))
        )
    )


def _parse_and_quarantine(lines: DataFrame, output_dir: str) -> DataFrame:
    parsed = parse_and_materialize(lines)
    get_invalid_lines(parsed).write.parquet(f"{output_dir}/rejected")
    return parsed
