"""Scratch storage for intermediate tables in the cluster's shared checkpoint folder.

A table read by multiple steps is materialised once as Parquet. It then survives executor loss,
readers benefit from column pruning, and Spark has accurate size statistics for join planning.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from scoreloom.errors import InputError
from scoreloom.runtime import folders
from scoreloom.runtime.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Write options for large or wide tables. Not used for lookup tables, because Spark decides whether
# to broadcast them based on their file size.
ZSTD_OPTIONS = {"compression": "zstd"}

_application_folders: dict[str, str] = {}
_application_folders_lock = threading.Lock()
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise InputError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_shared_temp_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the Spark application exits."""
    folder = folders.join(get_shared_folder(spark), f"scoreloom-{uuid.uuid4().hex}")
    folders.create_temp_folder(spark, folder)
    return folder


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path scoped to the Spark application or the active ``temporary_scratch``."""
    app_id = spark.sparkContext.applicationId
    with _application_folders_lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = create_shared_temp_folder(spark)
        parent = _temporary_folder.get() or _application_folders[app_id]
    return folders.join(parent, f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch data this thread wrote in the block. Use for recurring steps."""
    folder = create_shared_temp_folder(spark)
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        folders.remove_temp_folder(spark, folder)


def store(
    df: DataFrame, name: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Eagerly materialise ``df`` to truncate its lineage. ``options`` go to the Parquet writer."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, name)
    df.write.options(**(options or {})).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def discard_scratch(spark: SparkSession) -> None:
    """Delete a long-running application's intermediate tables, invalidating existing DataFrames."""
    with _application_folders_lock:
        folder = _application_folders.pop(spark.sparkContext.applicationId, None)
    if folder is not None:
        folders.remove_temp_folder(spark, folder)
