"""Copy and move files on the executors. Only file paths pass through the driver."""

import posixpath
import shutil
import uuid
from collections.abc import Callable, Collection
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from scoreloom.runtime import folders
from scoreloom.runtime.workers import Batches, map_batches, open_filesystem

_COPY_BUFFER_BYTES = 8 << 20

# On these file systems, writes are already atomic and a rename would copy the file again.
_OBJECT_STORES = ("s3", "gcs")

_TransferFn = Callable[[fs.SubTreeFileSystem, fs.SubTreeFileSystem, str], None]


def list_recursive(spark: SparkSession, folder: str) -> list[fs.FileInfo]:
    """List all files and directories under ``folder`` by relative path; empty if it is missing."""
    selector = fs.FileSelector("", allow_not_found=True, recursive=True)
    return open_filesystem(folders.qualified_uri(spark, folder)).get_file_info(selector)


def list_file_paths(spark: SparkSession, folder: str) -> set[str]:
    return {entry.path for entry in list_recursive(spark, folder) if entry.is_file}


def copy_files(
    spark: SparkSession, paths: Collection[str], source: str, target: str
) -> None:
    """Copy files to the same relative paths under ``target``. Each file is copied atomically."""
    _transfer_on_executors(spark, _copy_file, paths, source, target)


def move_files(
    spark: SparkSession, paths: Collection[str], source: str, target: str
) -> None:
    """Move files to the same relative paths under ``target``, on the same file system."""
    _transfer_on_executors(spark, _move_file, paths, source, target)


def _transfer_on_executors(
    spark: SparkSession,
    transfer: _TransferFn,
    paths: Collection[str],
    source: str,
    target: str,
) -> None:
    if not paths:
        return
    n_tasks = min(len(paths), int(spark.conf.get("spark.sql.shuffle.partitions")))
    paths_df = spark.createDataFrame(pa.table(dict(path=sorted(paths)))).repartition(
        n_tasks
    )
    uris = dict(
        source=folders.qualified_uri(spark, source),
        target=folders.qualified_uri(spark, target),
    )
    map_batches(
        paths_df, partial(_transfer_all, transfer=transfer, **uris), "files long"
    ).collect()


def _transfer_all(
    batches: Batches, transfer: _TransferFn, source: str, target: str
) -> Batches:
    filesystems = open_filesystem(source), open_filesystem(target)
    for batch in batches:
        for path in batch["path"].to_pylist():
            filesystems[1].base_fs.create_dir(
                posixpath.dirname(filesystems[1].base_path + path)
            )
            transfer(*filesystems, path)
        yield pa.record_batch(dict(files=[len(batch)]))


def _copy_file(
    source: fs.SubTreeFileSystem, target: fs.SubTreeFileSystem, path: str
) -> None:
    write_path = path
    if target.base_fs.type_name not in _OBJECT_STORES:
        # Two attempts of a task may run concurrently, so each writes its own hidden temp file.
        write_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4()}")
    with (
        source.open_input_stream(path, compression=None) as input_stream,
        target.open_output_stream(write_path, compression=None) as output_stream,
    ):
        shutil.copyfileobj(input_stream, output_stream, _COPY_BUFFER_BYTES)
    if write_path != path:
        target.move(write_path, path)


def _move_file(
    source: fs.SubTreeFileSystem, target: fs.SubTreeFileSystem, path: str
) -> None:
    # An earlier attempt of this task may have already moved the file.
    with suppress(FileNotFoundError):
        source.base_fs.move(source.base_path + path, target.base_path + path)
