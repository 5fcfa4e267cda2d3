"""Upsert batches of input lines into the stored movies, users or ratings.

Merges are atomic and write only new or changed rows. They are also idempotent: a batch is identified by a hash of its
lines, so replaying it after a success or a crash changes neither the table nor the quarantine.
Each stored row records the ``action`` that last wrote it.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from scorepath.plans.lineage import materialize, materialize_with_metrics
from scorepath.plans.tasks import limit_task_size
from scorepath.ratings.files import (
    FILE_SCHEMAS,
    MOVIES_FILE,
    RATINGS_FILE,
    REJECTED_SCHEMA,
    USERS_FILE,
    accepted_rows,
    parse_lines,
    rejected_lines,
    clear_valid_line_text,
)
from scorepath.sources import filesystem
from scorepath.sources.versioned import KeyedTable


class Quarantine:
    """A directory's table of rejected lines, with the batch id in ``delivery`` and the reason in ``status``."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"delivery string, {REJECTED_SCHEMA}"
        keys = ["delivery", "line_id"]
        self._table = KeyedTable(
            spark,
            f"{folder}/quarantine",
            schema,
            keys,
            col("delivery"),
            insert_only=True,
        )

    def read(self) -> DataFrame:
        """Read all rejected lines."""
        return self._table.read()

    def sift(self, lines: DataFrame, file_name: str) -> tuple[str, DataFrame]:
        """Quarantine a batch's invalid lines unless already stored, and return the batch id and the valid rows."""
        parsed = parse_lines(lines, file_name).withColumn(
            "digest", xxhash64(lit(file_name), "line_id", "line")
        )
        rejected_count = count_if(col("status") != "ok")
        parsed, metrics = materialize_with_metrics(
            clear_valid_line_text(parsed),
            digest=bit_xor("digest"),
            faults=rejected_count,
        )
        batch_id = f"{metrics['rows']}-{(metrics['digest'] or 0) % 2**64:016x}"
        if metrics["faults"] and batch_id not in self._table.parts():
            rejected = rejected_lines(parsed, file_name).withColumn(
                "delivery", lit(batch_id)
            )
            self._table.upsert(rejected, self._table.next_version())
        return batch_id, accepted_rows(parsed).drop("digest")


class _UpsertTarget(ABC):
    """Base class for upserts into a ``current`` table, with invalid lines sent to the directory's ``quarantine``."""

    file_name: str
    keys: list[str]

    def __init__(self, spark: SparkSession, folder: str):
        path = f"{folder}/current_{self.file_name.partition('.')[0]}"
        schema = FILE_SCHEMAS[self.file_name]
        self.current = KeyedTable(
            spark, path, f"{schema.toDDL()}, action string", self.keys
        )
        self.quarantine = Quarantine(spark, folder)
        self._details = [name for name in schema.names if name not in self.keys]

    def initialize(self, df: DataFrame) -> None:
        """Run the initial load from ``df`` using the table's deduplication rule. Do nothing if the table exists."""
        if not self.current.has_version(0):
            with limit_task_size(df):
                self.current.upsert(
                    self._one_per_key(df).withColumn("action", lit("inserted")),
                    version=0,
                )

    def take(self, lines: DataFrame) -> DataFrame:
        """Upsert a batch of ``line_id`` and ``line`` rows unless already committed, and return its valid rows."""
        batch_id, accepted = self.quarantine.sift(lines, self.file_name)
        commit_marker = f"{self.current.path}/deliveries/{batch_id}"
        if not filesystem.exists(lines.sparkSession, commit_marker):
            with limit_task_size(accepted, self.current.read()):
                incoming = materialize(self._one_per_key(accepted))
                changes = self._changes(incoming, self.current.rows_for(incoming))
                self.current.upsert(changes, self.current.next_version())
            filesystem.publish(lines.sparkSession, commit_marker, b"")
        return accepted

    def merge(self, lines: DataFrame) -> DataFrame:
        """Upsert the lines with :meth:`take` and return the full table with this merge's ``action`` for each row."""
        version = self.current.next_version()
        accepted = self.take(lines)
        action = when(col("version") == version, col("action"))
        merged = (
            self.current.read(with_version=True)
            .withColumn("action", action)
            .drop("version")
        )
        return self._explained(merged, accepted)

    @abstractmethod
    def _explained(self, merged: DataFrame, accepted: DataFrame) -> DataFrame:
        """Fill in the ``action`` of the rows that a merge did not write."""

    @abstractmethod
    def _one_per_key(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows by key."""

    @abstractmethod
    def _changes(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the incoming rows to insert or update, with their ``action``."""


class CurrentRatings(_UpsertTarget):
    """Each user's latest rating of each movie. Rows are ``inserted``, ``updated`` or ``kept``.

    An incoming rating replaces an existing one only if it is strictly newer, so late-arriving batches are safe. Within
    a batch, the higher rating breaks timestamp ties. A null timestamp is treated as the oldest.
    """

    file_name = RATINGS_FILE
    keys = ["user_id", "movie_id"]

    def _explained(self, merged: DataFrame, accepted: DataFrame) -> DataFrame:
        return merged.fillna("kept", ["action"])

    def _changes(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        existing_times = existing.select(*self.keys, struct("rated_at").alias("stored"))
        action = when(col("stored").isNull(), "inserted").when(
            struct("rated_at") > col("stored"), "updated"
        )
        joined = incoming.join(existing_times, self.keys, "left").withColumn(
            "action", action
        )
        return joined.dropna(subset=["action"]).drop("stored")

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        latest_rating = F.max(struct("rated_at", "rating")).alias("winner")
        latest = df.dropna(subset=self.keys).groupBy(*self.keys).agg(latest_rating)
        return latest.select(*self.keys, "winner.rating", "winner.rated_at")


class _DimensionTable(_UpsertTarget):
    """An SCD Type 1 dimension. Rows are ``inserted``, ``updated``, ``unchanged`` or ``untouched`` (not in the batch).

    The last valid line for an id overwrites all its attributes, even with nulls. Rows are never deleted.
    """

    def _explained(self, merged: DataFrame, accepted: DataFrame) -> DataFrame:
        incoming_keys = (
            accepted.select(*self.keys).distinct().withColumn("offer", lit("unchanged"))
        )
        action = coalesce("action", "offer", lit("untouched"))
        return (
            merged.join(incoming_keys, self.keys, "left")
            .withColumn("action", action)
            .drop("offer")
        )

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        if "line_id" not in df.columns:
            return df
        latest = df.groupBy(*self.keys).agg(
            max_by(struct(*self._details), "line_id").alias("last")
        )
        return latest.select(*self.keys, "last.*")

    def _changes(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        attributes = struct(*self._details)
        joined = incoming.join(
            existing.select(*self.keys, attributes.alias("stored")), self.keys, "left"
        )
        action = when(col("stored").isNull(), "inserted").when(
            attributes != col("stored"), "updated"
        )
        return (
            joined.withColumn("action", action).dropna(subset=["action"]).drop("stored")
        )


class MovieDimension(_DimensionTable):
    """The movie dimension table, keyed by ``movie_id``."""

    file_name = MOVIES_FILE
    keys = ["movie_id"]


class UserDimension(_DimensionTable):
    """The user dimension table, keyed by ``user_id``."""

    file_name = USERS_FILE
    keys = ["user_id"]
