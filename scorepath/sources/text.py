"""Readers and writers for text files with one record per line.

Lines end in LF or CRLF. In *labelled* files, each line is prefixed with its id and a tab, as written by ``nl -ba -w1``,
and the rest of the line is kept verbatim. This format preserves externally assigned ids through a job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    is_valid_utf8,
    left,
    length,
    lit,
    make_valid_utf8,
    split,
    when,
)
from pyspark.sql.types import StructType

from scorepath.functions.repair import parse_strict_json
from scorepath.operators.ranking import with_position_by_block


def read_lines(spark: SparkSession, path: str, *, encoding: str = "UTF-8") -> DataFrame:
    """Read text files as one ``line`` per row, including blank lines. ``encoding`` is UTF-8 or ISO-8859-1."""
    return spark.read.text(path, lineSep="\n").select(
        _strip_carriage_return(_decode_line(encoding)).alias("line")
    )


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    *,
    labelled: bool = False,
    encoding: str = "UTF-8",
    checked: bool = False
) -> DataFrame:
    """Read text files as ``line_id`` and ``line``. Unless ``labelled``, ids run from 1 across files in name order.

    Invalid bytes are replaced with U+FFFD. If ``checked``, an ``undecodable`` column flags the affected lines.
    """
    raw_df = spark.read.text(path, lineSep="\n")
    flag_columns = (
        [
            (lit(encoding.upper() == "UTF-8") & ~is_valid_utf8("value")).alias(
                "undecodable"
            )
        ]
        if checked
        else []
    )
    if labelled:
        parts = split(_decode_line(encoding), "\t", 2)
        return raw_df.select(
            parts[0].cast("long").alias("line_id"),
            parts[1].alias("line"),
            *flag_columns
        )
    line = _strip_carriage_return(_decode_line(encoding)).alias("line")
    lines = raw_df.select(
        "_metadata.file_path", "_metadata.file_block_start", line, *flag_columns
    )
    return with_position_by_block(lines, lines.columns[:2], "line_id").select(
        "line_id", *lines.columns[2:]
    )


def write_lines(lines: DataFrame, path: str, *, labelled: bool = False) -> None:
    """Write the ``line`` column as UTF-8 text files, prefixed with ``line_id`` and a tab if ``labelled``."""
    text = (
        concat(col("line_id").cast("string"), lit("\t"), "line")
        if labelled
        else col("line")
    )
    lines.select(text.alias("line")).write.text(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse each line into ``record``. Lines that are not one JSON object matching ``schema`` go to ``bad_line``."""
    parsed_df = read_lines(spark, path).withColumn(
        "record", parse_strict_json(col("line"), schema)
    )
    return parsed_df.select(
        "record", when(col("record").isNull(), col("line")).alias("bad_line")
    )


def _decode_line(encoding: str) -> Column:
    """Decode the ``value`` column, since Spark's text reader returns each line's bytes unchanged."""
    if encoding.upper() == "UTF-8":
        return make_valid_utf8("value")
    return decode(col("value").cast("binary"), encoding)


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
