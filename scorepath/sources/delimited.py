"""Readers and writers for CSV files with a header, and a reader for headerless delimited files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructType

# Follow RFC 4180: escape quotes by doubling them and preserve whitespace in fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    multiline: bool = False,
    encoding: str = "UTF-8",
    schema: StructType | None = None,
) -> DataFrame:
    """Read CSV files with a header. Columns are strings unless ``schema`` is given, and empty fields are null.

    Column names come from the header, and mismatched headers across files raise an error. ``multiline`` allows line
    breaks inside quoted fields, but limits parallelism to one task per file.
    """
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, encoding=encoding, enforceSchema=False
    ).csv(path, schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header that round-trip through :func:`read_csv`. Nested columns are serialized as JSON."""
    nested_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    df.withColumns({name: to_json(name) for name in nested_columns}).write.options(
        **_CSV_OPTIONS
    ).csv(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: StructType | Sequence[str],
    *,
    separator: str = "::",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read headerless, unquoted files in permissive mode: fields that fail to parse become null.

    ``columns`` is either a schema or an ordered list of column names. Names alone cost an extra pass to infer types.
    """
    reader = spark.read.options(sep=separator, encoding=encoding, quote="")
    if isinstance(columns, StructType):
        return reader.schema(columns).csv(path)
    return reader.csv(path, inferSchema=True).toDF(*columns)
