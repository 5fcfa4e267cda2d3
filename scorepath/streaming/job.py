"""Streaming job runner and helpers for exactly-once aggregation across micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorepath.plans.lineage import materialize, temporary_scratch
from scorepath.plans.settings import scoped_settings
from scorepath.plans.tasks import limit_task_size, get_partition_size_limits
from scorepath.sources.versioned import KeyedTable

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """A stream with a ``store`` callback that writes each micro-batch and a ``result`` callback that reads the output.

    The checkpoint is kept in ``folder`` alongside the tables. After a failure, Spark replays the last batch with the
    same batch id, which the tables use to skip writes that are already committed.
    """

    stream: DataFrame
    folder: str
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    @classmethod
    def of_aggregate(
        cls, aggregated_df: DataFrame, output_dir: str, table: KeyedTable
    ) -> "StreamJob":
        """Create a job that upserts the updated rows of a streaming aggregation into ``table``."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if table.has_version(batch_id):
                # The table will skip this batch, but Spark only advances its state if the batch is computed.
                batch.write.format("noop").mode("append").save()
            table.upsert(batch, batch_id)

        return cls(aggregated_df, output_dir, write_batch, table.read)

    def start(self, **trigger_options) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="1 minute"``."""
        spark = self.stream.sparkSession

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_scratch(spark):
                self.store(batch, batch_id)

        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger_options)
        )
        with scoped_settings(
            spark,
            {
                _STATE_PROVIDER_KEY: spark.conf.get(
                    _STATE_PROVIDER_KEY, _ROCKSDB_STATE_PROVIDER
                )
            },
        ):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        spark = self.stream.sparkSession
        # The backlog may be large, and input splits are sized by the config of the session that created the stream.
        with scoped_settings(spark, get_partition_size_limits(spark)):
            query = self.start(availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return self.result()


@contextmanager
def sized_for(batch: DataFrame, *tables: KeyedTable) -> Iterator[list[KeyedTable]]:
    """Limit task size for ``batch`` and yield copies of ``tables`` bound to its session, where the limits apply."""
    with limit_task_size(batch):
        yield [replace(table, spark=batch.sparkSession) for table in tables]


def add_stored_counts(table: KeyedTable, counts: DataFrame) -> DataFrame:
    """Return running totals by adding a batch's ``counts`` to those in ``table``, matched by key and column name."""
    if not table.has_version(0):
        return counts
    counts = materialize(counts)
    sum_exprs = [
        F.sum(name).alias(name) for name in counts.columns if name not in table.keys
    ]
    return (
        table.rows_for(counts)
        .select(*counts.columns)
        .unionByName(counts)
        .groupBy(*table.keys)
        .agg(*sum_exprs)
    )
