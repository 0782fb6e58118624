"""Scratch space that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from ledgermend.storage.files import StoragePath
from ledgermend.storage.sinks import write_table


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _create_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _create_temp_folder() -> str:
    """Create a local temp folder, deleted at process exit because it may hold decrypted addresses."""
    temp_folder = tempfile.mkdtemp(prefix="ledgermend-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return StoragePath(spark, get_checkpoint_folder(spark)).new_child(prefix)


def scratch_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager for a folder of intermediate tables that is deleted on exit."""
    return StoragePath(spark, get_checkpoint_folder(spark)).temporary_child(prefix)


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Persist `df` as Parquet in the checkpoint folder so that later steps can prune columns."""
    return write_table(df, new_folder_path(df.sparkSession, prefix))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it is never recomputed."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()
