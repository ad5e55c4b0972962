"""Storage for intermediate results in the shared folder set by ``spark.checkpoint.dir``.

All data materialised to truncate lineage is written there, so it survives executor loss.
"""

from __future__ import annotations

import logging
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.folders import HadoopPath

logger = logging.getLogger(__name__)


def ensure_shared_root(spark: SparkSession) -> str:
    """Return the shared storage root and ensure Spark's checkpoint directory is set.

    ``spark.checkpoint.dir`` is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor reaches"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfcast-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage, preserving partitions and row order."""
    ensure_shared_root(df.sparkSession)
    return df.checkpoint()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, defaulting to a new path under the shared root."""
    if output is None:
        output = f"{ensure_shared_root(spark)}/shelfcast-output-{uuid4().hex}"
        logger.info("no output folder given, writing to %s", output)
    return str(output).rstrip("/")


class ScratchFolder(HadoopPath):
    """A unique temporary folder, deleted when its ``with`` block exits or the application ends.

    ``max_files`` caps the file count for tables known to be small, to avoid many small files.
    """

    def __init__(self, spark: SparkSession, max_files: int | None = None) -> None:
        super().__init__(
            spark, f"{ensure_shared_root(spark)}/shelfcast-scratch-{uuid4().hex}"
        )
        self._max_files = max_files
        self._files.mkdirs(self._handle)
        self._files.deleteOnExit(self._handle)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        self._files.cancelDeleteOnExit(self._handle)
        self._files.delete(self._handle, True)

    def new_path(self) -> str:
        return f"{self.path}/{uuid4().hex}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet for reuse, accurate size statistics and column pruning."""
        path = self.new_path()
        (df.coalesce(self._max_files) if self._max_files else df).write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
