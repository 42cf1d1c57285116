"""Helpers for running the library's Python code on executors."""

import io
import re
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom.runtime import folders
from scoreloom.runtime.scratch import create_shared_temp_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_app_ids: set[str] = set()
_shipped_app_ids_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors once per application, so they need not install it."""
    sc = spark.sparkContext
    with _shipped_app_ids_lock:
        # A package imported from an archive has already been distributed via --py-files.
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_path = folders.join(
            create_shared_temp_folder(spark), f"scoreloom-{uuid.uuid4().hex}.zip"
        )
        folders.write_bytes(spark, zip_path, _build_package_archive())
        sc.addPyFile(folders.qualified_uri(spark, zip_path))
        _shipped_app_ids.add(sc.applicationId)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()


def map_batches(
    df: DataFrame, step: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``step`` to each partition as an iterator of Arrow record batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)


def open_filesystem(uri: str) -> fs.FileSystem:
    """Open a PyArrow file system rooted at a ``folders.qualified_uri`` result, for use in tasks."""
    file_system, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return fs.SubTreeFileSystem(path, file_system)
