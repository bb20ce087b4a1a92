"""Shared streaming utilities: file source, checkpointing and idempotent sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from featureworks.functions.columns import quote_all
from featureworks.session import using_settings
from featureworks.sources.files import write_parquet_if_absent
from featureworks.sources.scratch import new_scratch_path
from featureworks.sources.warehouse import BATCH_COLUMN, Warehouse

BatchWriter = Callable[[DataFrame, int], object]

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Arrivals:
    """A streaming source that reads new Parquet files from a directory.

    With a trigger ``interval``, such as '5 minutes', the query runs until it is stopped. Without one it processes the
    available files and terminates, which suits scheduled jobs.
    """

    folder: str
    files_per_batch: int = 10_000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame with the given schema."""
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.folder)
        )


def start_foreach_batch_query(
    warehouse: Warehouse,
    table: str,
    source: Arrivals,
    stream: DataFrame,
    mode: str,
    write_batch: BatchWriter,
) -> StreamingQuery:
    """Start or resume a ``foreachBatch`` query that updates ``table``.

    Spark replays the uncommitted micro-batch after a restart, so ``write_batch`` must be idempotent.
    """
    return _start(
        warehouse,
        table,
        source,
        stream.writeStream.outputMode(mode).foreachBatch(write_batch),
    )


def start_append_query(
    warehouse: Warehouse, table: str, source: Arrivals, stream: DataFrame
) -> StreamingQuery:
    """Start or resume a query that appends ``stream`` to ``table`` exactly once, using Spark's Parquet sink."""
    output_path = warehouse.stream_folder(table, stream.schema)
    return _start(
        warehouse,
        table,
        source,
        stream.writeStream.format("parquet").option("path", output_path),
    )


def _start(
    warehouse: Warehouse, table: str, source: Arrivals, writer: DataStreamWriter
) -> StreamingQuery:
    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    with using_settings(warehouse.spark, STATE_STORE_SETTINGS):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{warehouse.root}/_streams/{table}")
            .start()
        )


def with_materialized_batch(
    spark: SparkSession, write_batch: BatchWriter
) -> BatchWriter:
    """Materialize each micro-batch so ``write_batch`` can reuse it without recomputing stateful operators.

    The job creates a single staging directory and overwrites it for every batch.
    """
    staging_path = new_scratch_path(spark, "batch")

    def write_staged(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(staging_path)
        write_batch(spark.read.schema(batch_df.schema).parquet(staging_path), batch_id)

    return write_staged


def write_batch_if_absent(
    warehouse: Warehouse, table: str, df: DataFrame, batch_id: int
) -> None:
    """Write a micro-batch to its own Parquet partition, unless an earlier attempt already wrote it."""
    write_parquet_if_absent(
        df, f"{warehouse.stream_folder(table, df.schema)}/{BATCH_COLUMN}={batch_id}"
    )


@dataclass(frozen=True)
class ChangelogTable:
    """A table that a stream updates by appending changed rows, with their ``batch_id``, to ``<name>_changes``."""

    name: str
    keys: Sequence[str]

    @property
    def table(self) -> str:
        """The name of the changelog table, which holds the rows of all batches."""
        return f"{self.name}_changes"

    def add(self, warehouse: Warehouse, df: DataFrame, batch_id: int) -> None:
        """Append a batch of upserts idempotently. With a catalog schema, expose the latest rows as the view ``name``."""
        write_batch_if_absent(
            warehouse,
            self.table,
            df.withColumn("batch_id", F.lit(batch_id).cast("long")),
            batch_id,
        )
        if warehouse.schema:
            latest_sql = self._newest(warehouse.catalog_name(self.table))
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {warehouse.catalog_name(self.name)} AS {latest_sql}"
            )

    def current(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row for each key."""
        return warehouse.sql(self._newest(f"{{{self.table}}}"))

    def _newest(self, changelog: str) -> str:
        row_number = f"row_number() OVER (PARTITION BY {', '.join(quote_all(self.keys))} ORDER BY batch_id DESC)"
        return f"SELECT * EXCEPT (batch_id, _age) FROM (SELECT *, {row_number} AS _age FROM {changelog}) WHERE _age = 1"
