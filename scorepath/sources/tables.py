"""Parquet table I/O. Each input table is a file or directory named ``NAME.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from scorepath.sources.filesystem import escape_glob
from scorepath.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it. A glob can also
    # match nothing, so open the table with the batch reader first to fail fast if it is missing.
    schema = read_table(spark, data_dir, table_name).schema
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{escape_glob(data_dir)}/{{{table_name}}}.parquet")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
