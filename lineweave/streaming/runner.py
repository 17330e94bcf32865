"""Read a landing folder as a stream and apply each micro-batch to a store exactly once."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lineweave.runtime.checkpoints import new_scratch_folder
from lineweave.runtime.parallel import get_task_count
from lineweave.runtime.store import Commit, Store
from lineweave.sources.tables import Tables

# Streaming state never expires, so store it in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(tables: Tables, table_name: str, num_batches: int = 3) -> DataFrame:
    """Stream an existing table in multiple micro-batches, e.g. for a backfill.

    A table with enough files is read in place; otherwise it is repartitioned by its first column
    and staged in a scratch folder.
    """
    spark = tables.spark
    table_df = tables[table_name]
    folder = tables.path(table_name)
    file_count = len(table_df.inputFiles())
    if file_count < num_batches:
        folder = new_scratch_folder(spark, "landing")
        table_df.repartition(
            num_batches * max(get_task_count(spark) // 2, 1), table_df.columns[0]
        ).write.parquet(folder)
        file_count = len(
            spark.read.schema(table_df.schema).parquet(folder).inputFiles()
        )
    return read_landing_stream(
        spark, folder, table_df.schema, max(math.ceil(file_count / num_batches), 1)
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply ``STATE_SETTINGS`` to streams started in this block, without overriding existing session config."""
    with _settings_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_stream(
    stream: DataFrame,
    output_path: str,
    process_batch: Callable[[Commit, DataFrame], None],
    trigger_interval: str | None = None,
) -> Store:
    """Call ``process_batch`` with one commit per micro-batch.

    Runs until the available input is consumed, or indefinitely if ``trigger_interval`` is set.

    The batch ID is committed with the data, so a batch that Spark replays after a restart is detected.
    It is only written to the no-op sink, so that the stream's own state catches up.
    """
    store = Store(stream.sparkSession, output_path)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.mark("last_batch", -1):
            batch_df.write.save(format="noop", mode="append")
            return
        with store.commit() as commit:
            process_batch(commit, batch_df)
            commit.mark("last_batch", batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/_stream"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(store.spark):
        query = writer.foreachBatch(process_batch_once).start()
    query.awaitTermination()
    return store
