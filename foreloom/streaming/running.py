"""Helpers for reading Parquet files as streams and running checkpointed streaming queries.

No stream sets a watermark, so late data is never dropped.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foreloom.functions.frames import with_columns
from foreloom.session import is_local
from foreloom.sources.folders import Folder, get_sibling_path
from foreloom.sources.keyed_table import KeyedTable
from foreloom.sources.scratch import scratch_scope

# State never expires, so use RocksDB to keep it on executor disks instead of the JVM heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_DEDUP_SALT_BUCKETS = 256


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch, or None for no limit.
        interval: Processing-time trigger interval, such as ``"1 minute"``. The query runs until stopped.
            If None, the query processes the available files and terminates.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, path: str, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Read a Parquet folder or single file as a stream, inferring the schema from the existing files."""
    # By default, the file source ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option(
        "maxFileAge", "36500d"
    )
    if trigger.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    if Folder(spark, path).is_file():
        # The file source accepts only folders and globs, so use a glob that matches just this file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.parquet(path)


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on the key columns, regardless of how late duplicates arrive.

    A salted first pass prevents millions of duplicates of one key from reaching a single task.
    The salt assignment does not affect the result.
    """
    salted = with_columns(
        stream, {"_salt": f"spark_partition_id() % {_DEDUP_SALT_BUCKETS}"}
    )
    return salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates([*keys])


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch, then deletes its intermediate tables."""

    def process_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    return stream.writeStream.foreachBatch(process_in_scratch_scope)


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, table_path: str, trigger: Pace
) -> None:
    """Run a streaming query until it terminates, resuming from the checkpoint stored next to its output table."""
    trigger_options = (
        {"availableNow": True}
        if trigger.interval is None
        else {"processingTime": trigger.interval}
    )
    with _state_store_defaults(spark):
        query = writer.trigger(**trigger_options).start(
            checkpointLocation=get_sibling_path(table_path, "_checkpoints")
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(stream: DataFrame, table_path: str, trigger: Pace) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics, and return the table."""
    spark = stream.sparkSession
    run_stream(
        spark,
        stream.writeStream.format("parquet").option("path", table_path),
        table_path,
        trigger,
    )
    return spark.read.schema(stream.schema).parquet(table_path)


def merge_stream(
    stream: DataFrame,
    table: KeyedTable,
    trigger: Pace,
    output_mode: str = "update",
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    """Upsert a streaming aggregate into a table, applying ``transform`` to each micro-batch, and return the table."""
    writer = for_each_batch(
        stream, lambda batch, batch_id: table.merge(transform(batch), batch_id)
    )
    run_stream(stream.sparkSession, writer.outputMode(output_mode), table.path, trigger)
    return table.read()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in this context, without overriding session settings."""
    defaults = dict(_STATE_STORE_SETTINGS)
    if is_local(spark):
        # Spark never coalesces state partitions, and the default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in missing_settings:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)
