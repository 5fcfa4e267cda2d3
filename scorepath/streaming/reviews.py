"""Streaming job that parses raw review lines into records and recommendation counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from scorepath.reviews.jobs import parse_and_materialize
from scorepath.reviews.records import (
    get_invalid_lines,
    get_valid_records,
    explode_reviews,
    parse_recommend_flag,
)
from scorepath.sources.schemas import REVIEW_RECORD_SCHEMA
from scorepath.sources.versioned import AppendTable, KeyedTable
from scorepath.streaming.job import StreamJob, add_stored_counts

_ITEMS_SCHEMA = (
    "item_id string, reviews bigint, recommended bigint, not_recommended bigint"
)


def build_review_tables_job(lines: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that writes repaired lines to ``records``, the rest to ``rejected`` and per-game counts to ``items``."""
    spark = lines.sparkSession
    records_table = AppendTable(
        spark,
        f"{output_dir}/records",
        f"line_id bigint, {REVIEW_RECORD_SCHEMA.toDDL()}",
    )
    rejected_table = AppendTable(
        spark, f"{output_dir}/rejected", "line_id bigint, line string"
    )
    items_table = KeyedTable(spark, f"{output_dir}/items", _ITEMS_SCHEMA, ["item_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed_df = parse_and_materialize(batch)
        records_table.append(get_valid_records(parsed_df), batch_id)
        rejected_table.append(get_invalid_lines(parsed_df), batch_id)
        counts = (
            explode_reviews(get_valid_records(parsed_df))
            .groupBy("item_id")
            .agg(
                count("*").alias("reviews"),
                count_if(parse_recommend_flag()).alias("recommended"),
                count_if(~parse_recommend_flag()).alias("not_recommended"),
            )
        )
        items_table.upsert(add_stored_counts(items_table, counts), batch_id)

    return StreamJob(lines, output_dir, write_batch, items_table.read)
