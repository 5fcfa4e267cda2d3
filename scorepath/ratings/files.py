"""Parse and load the headerless, ``::``-delimited ratings input files."""

from collections.abc import Iterable
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, get, lit, nullif, when
from pyspark.sql.types import StringType

from scorepath.functions.lists import split_exact
from scorepath.functions.numbers import parse_exact_integer
from scorepath.functions.times import from_epoch_seconds
from scorepath.plans.evaluation import with_columns_once
from scorepath.plans.lineage import materialize
from scorepath.ratings.model import GENRE_SEPARATOR, RatingTables, genre_list
from scorepath.sources import filesystem, schemas
from scorepath.sources.tables import store_table
from scorepath.sources.text import read_lines, read_numbered_lines

# Input format: field delimiter, file names and required id fields.
FIELD_SEPARATOR = "::"
MOVIES_FILE = "movies.dat"
USERS_FILE = "users.dat"
RATINGS_FILE = "ratings.dat"
FILE_SCHEMAS = {
    MOVIES_FILE: schemas.MOVIES_SCHEMA,
    USERS_FILE: schemas.USERS_SCHEMA,
    RATINGS_FILE: schemas.RATINGS_SCHEMA,
}
ID_FIELDS = ("movie_id", "user_id")
REJECTED_SCHEMA = "line_id bigint, file_name string, status string, line string"


def parse_lines(lines: DataFrame, file_name: str) -> DataFrame:
    """Parse a file's ``line`` column into typed fields and add a validation ``status``.

    The status is the first failed check (``unknown_file``, ``undecodable``, ``field_count``, ``bad_integer`` or
    ``missing_id``), or ``ok`` if all pass. Fields are neither unquoted nor trimmed, and empty fields become null.
    """
    if file_name not in FILE_SCHEMAS:
        return lines.withColumn("status", lit("unknown_file"))
    schema = FILE_SCHEMAS[file_name]
    tokens = col("_pieces")
    raw_fields = {
        field.name: nullif(get(tokens, index), lit(""))
        for index, field in enumerate(schema)
    }
    int_fields = {
        field.name: parse_exact_integer(
            raw_fields[field.name], field.dataType.simpleString()
        )
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    tokenized = with_columns_once(
        lines, {"_pieces": split_exact(col("line"), FIELD_SEPARATOR)}
    )
    status = (
        when(
            col("undecodable") if "undecodable" in lines.columns else lit(False),
            "undecodable",
        )
        .when(array_size(tokens) != len(schema), "field_count")
        .when(
            _any_of(
                raw_fields[name].isNotNull() & col(name).isNull() for name in int_fields
            ),
            "bad_integer",
        )
        .when(
            _any_of(col(name).isNull() for name in ID_FIELDS if name in raw_fields),
            "missing_id",
        )
        .otherwise("ok")
    )
    return (
        with_columns_once(tokenized, raw_fields | int_fields)
        .withColumn("status", status)
        .drop("_pieces", "undecodable")
    )


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null on valid rows from :func:`parse_lines`, so raw text is stored only for rejected rows."""
    return parsed.withColumn("line", when(col("status") != "ok", col("line")))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`parse_lines`, without their raw text."""
    return parsed.filter(col("status") == "ok").drop("status", "line", "file_name")


def rejected_lines(parsed: DataFrame, file_name: str) -> DataFrame:
    """Return the invalid lines from :func:`parse_lines`, with the rejection reason in ``status``."""
    rejected = parsed.filter(col("status") != "ok")
    return rejected.select(
        "line_id", lit(file_name).alias("file_name"), "status", "line"
    )


def list_input_files(spark: SparkSession, input_dir: str) -> list[str]:
    """List the file names in ``input_dir``, raising ``ValueError`` if there are none."""
    if not (paths := filesystem.find(spark, input_dir, "[!._]*")):
        raise ValueError(f"There are no files in {input_dir}.")
    return [path.rpartition("/")[2] for path in paths]


def read_input_lines(
    spark: SparkSession, path: str, *, encoding: str, labelled: bool
) -> DataFrame:
    """Read a file as numbered lines, flagging decoding failures in ``undecodable``."""
    return read_numbered_lines(
        spark,
        filesystem.escape_glob(path),
        labelled=labelled,
        encoding=encoding,
        checked=True,
    )


def read_rating_files(
    spark: SparkSession, input_dir: str, encoding: str = "UTF-8"
) -> RatingTables:
    """Read the valid rows of the three input files, materializing them to avoid reparsing."""

    def read_valid_rows(file_name: str) -> DataFrame:
        lines = read_lines(spark, f"{input_dir}/{file_name}", encoding=encoding)
        return materialize(accepted_rows(parse_lines(lines, file_name)))

    return RatingTables(
        read_valid_rows(MOVIES_FILE),
        read_valid_rows(USERS_FILE),
        read_valid_rows(RATINGS_FILE),
        unique_ids=False,
    )


@dataclass(frozen=True)
class LoadedFiles:
    """The tables written by :func:`load_rating_files`. Each row retains its source ``line_id``."""

    movies: DataFrame
    users: DataFrame
    ratings: DataFrame
    rejected: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "LoadedFiles":
        """Read the tables stored in ``data_dir``."""
        return cls(
            *(spark.read.parquet(f"{data_dir}/{table.name}") for table in fields(cls))
        )

    def tables(self) -> RatingTables:
        """Return the loaded tables with their fields converted back to the source format."""
        movies = self.movies.withColumn("genres", array_join("genres", GENRE_SEPARATOR))
        ratings = self.ratings.drop("rated_at").withColumnRenamed(
            "rated_at_seconds", "rated_at"
        )
        return RatingTables(movies, self.users, ratings, unique_ids=False)

    def outcomes(self) -> DataFrame:
        """Return one row per input line with its ``status`` and, if it was loaded, its fields in the source format."""
        tables = self.tables()
        outcomes = self.rejected.drop("line")
        for file_name, table in zip(
            FILE_SCHEMAS, (tables.movies, tables.users, tables.ratings)
        ):
            loaded = table.withColumns(
                {"file_name": lit(file_name), "status": lit("ok")}
            )
            outcomes = outcomes.unionByName(loaded, allowMissingColumns=True)
        return outcomes


def load_rating_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    encoding: str = "UTF-8",
    labelled: bool = False,
) -> LoadedFiles:
    """Load input files into typed ``movies``, ``users`` and ``ratings`` tables, and invalid lines into ``rejected``.

    Genres are stored as arrays and rating times as timestamps. The raw epoch seconds are also retained, because not
    every integer is a valid timestamp. Lines from any other file in the directory are rejected as ``unknown_file``.
    """
    parsed = {}
    for file_name in dict.fromkeys(
        [*FILE_SCHEMAS, *list_input_files(spark, input_dir)]
    ):
        lines = read_input_lines(
            spark, f"{input_dir}/{file_name}", encoding=encoding, labelled=labelled
        )
        parsed[file_name] = materialize(
            clear_valid_line_text(parse_lines(lines, file_name))
        )

    time_columns = {
        "rated_at": from_epoch_seconds(col("rated_at")),
        "rated_at_seconds": col("rated_at"),
    }
    tables = {
        "movies": accepted_rows(parsed[MOVIES_FILE]).withColumn("genres", genre_list()),
        "users": accepted_rows(parsed[USERS_FILE]),
        "ratings": accepted_rows(parsed[RATINGS_FILE]).withColumns(time_columns),
        "rejected": reduce(
            DataFrame.unionByName,
            (rejected_lines(df, name) for name, df in parsed.items()),
        ),
    }
    return LoadedFiles(
        **{
            name: store_table(table, f"{output_dir}/{name}")
            for name, table in tables.items()
        }
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda acc, condition: acc | condition, conditions)
