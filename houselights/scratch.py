"""Scratch storage under ``spark.checkpoint.dir``, a folder shared by all executors."""

from __future__ import annotations

import tempfile
import threading
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from houselights.session import run_concurrently

_CHECKPOINT_DIR_LOCK = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, fall back to a temporary folder in local mode only."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _CHECKPOINT_DIR_LOCK:
        if not context.getCheckpointDir():
            if not configured_dir and context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="houselights-")
            )
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a new scratch folder."""
    return f"{get_checkpoint_folder(spark)}/houselights/{purpose}-{uuid.uuid4().hex}"


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str = "step") -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, new_scratch_folder(rows.sparkSession, purpose))


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )


class ScratchWorkspace:
    """Context manager that provides a scratch folder for intermediate results and deletes it on exit.

    Results needed after the ``with`` block must be written elsewhere first, for example with :func:`materialize`.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_folder(spark, purpose)

    def __enter__(self) -> ScratchWorkspace:
        return self

    def __exit__(self, *exc_info) -> None:
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        hadoop_path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the result is only valid inside the ``with`` block."""
        return _write_and_read(rows, f"{self._folder}/{uuid.uuid4().hex}")

    def store_together(self, *dfs: DataFrame) -> list[DataFrame]:
        """:meth:`store` several DataFrames concurrently."""
        return run_concurrently(self._spark, (partial(self.store, df) for df in dfs))
