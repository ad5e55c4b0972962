"""Stream Parquet files from a landing directory and apply each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import table_ddl
from shelfcast.sources.folders import HadoopPath
from shelfcast.sources.scratch import ScratchFolder
from shelfcast.sources.tables import create_small_dataframe

# Late data is never dropped, so there are no watermarks and state is unbounded: keep it off-heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory for Parquet files, with its batch size and trigger interval.

    Without an ``interval`` (such as ``"1 minute"``) a job processes the available files and
    returns; rerun with the same output, it resumes from its checkpoint. With one it keeps running.
    """

    path: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the files as a stream, oldest first, using the declared schema of ``table``."""
        # By default Spark would skip files more than a week older than the newest one.
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        return (
            spark.readStream.schema(table_ddl(table))
            .options(**options)
            .parquet(str(self.path))
        )

    def run(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, str], None],
        output_dir: str,
    ) -> None:
        """Call ``batch_fn`` with each micro-batch's new and updated rows and the batch's label.

        A batch that is replayed after a failure has the same label, so ``batch_fn`` is idempotent
        as long as it passes the label to every commit.
        """
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with ScratchFolder(spark) as scratch:
                # Staging evaluates the batch exactly once, so its state is saved even if
                # downstream writes are skipped.
                batch_fn(
                    scratch.stage(batch_df), f"{query_id.replace('-', '')}_{batch_id}"
                )

        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger_options)
            .foreachBatch(process_batch)
        )
        with _temporary_conf_defaults(spark, _STATE_STORE_CONF):
            query = writer.option(
                "checkpointLocation", f"{output_dir}/checkpoint"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not HadoopPath(spark, f"{output_dir}/checkpoint/commits").names():
            # No data has ever arrived: process an empty batch to create the job's tables.
            batch_fn(
                create_small_dataframe(spark, [], stream_df.schema.toDDL()), "opening"
            )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
