"""List and read directory trees of small files on the executors.

Spark's built-in file sources hold the full listing on the driver, hide names that start with '_'
or '.', skip empty files and fail on names containing a colon. This module includes every file and
keeps the listing in a DataFrame.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, try_validate_utf8

from scoreloom.operators.relational import create_label_table, project, union_by_name
from scoreloom.runtime import folders
from scoreloom.runtime.scratch import store
from scoreloom.runtime.workers import (
    Batches,
    map_batches,
    open_filesystem,
    ship_package,
)
from scoreloom.sources.files import empty_table

LISTING_SCHEMA = "file_path string, modified_at timestamp"

# Maximum number of folders a task lists beyond its input before deferring the rest to the next pass.
_MAX_FOLDERS_PER_PASS = 256
_FILES_PER_TASK = 5000
_BYTES_PER_BATCH = 4 << 20


def list_tree(spark: SparkSession, root: str, entries: Sequence[str]) -> DataFrame:
    """Recursively list the files in the given entries of ``root``, with paths relative to it."""
    existing_entries = [
        entry for entry in entries if folders.exists(spark, folders.join(root, entry))
    ]
    if not existing_entries:
        return empty_table(spark, LISTING_SCHEMA)
    walk_fn = partial(_walk_folders, root=folders.qualified_uri(spark, root))
    pending_df = create_label_table(spark, "path", existing_entries)
    pass_listings = []
    while not pending_df.isEmpty():
        listing = map_batches(
            pending_df, walk_fn, "path string, is_file boolean, modified long"
        )
        pass_listings.append(store(listing, "listing"))
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        pending_df = (
            pass_listings[-1].where("NOT is_file").repartition(num_partitions, "path")
        )
    files = union_by_name(*pass_listings).where("is_file")
    return project(
        files, file_path="path", modified_at="timestamp_micros(modified DIV 1000)"
    )


def read_tree(spark: SparkSession, root: str, entries: Sequence[str]) -> DataFrame:
    """Read the files listed by ``list_tree`` into a DataFrame with one row per file."""
    listing = list_tree(spark, root, entries)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, listing.count() // _FILES_PER_TASK
    )
    return with_content(listing.repartition(num_partitions, "file_path"), root)


def with_content(listing: DataFrame, root: str) -> DataFrame:
    """Add each file's text as ``content``: null if it is missing, access is denied or it is not UTF-8.

    Files are opened lazily, only if the query uses ``content`` and after any filter on the path.
    """
    root_uri = folders.qualified_uri(listing.sparkSession, root)

    def read_contents(path_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem = open_filesystem(root_uri)
        for paths in path_batches:
            yield from _read_files(filesystem, paths.to_pylist())

    ship_package(listing.sparkSession)
    content = try_validate_utf8(
        arrow_udf(read_contents, "binary")("file_path").cast("string")
    )
    return listing.select("file_path", content.alias("content"), "modified_at")


def _walk_folders(batches: Batches, root: str) -> Batches:
    """Yield the files under the input paths, plus any folders deferred to the next pass."""
    filesystem = open_filesystem(root)
    for batch in batches:
        input_entries = filesystem.get_file_info(batch["path"].to_pylist())
        file_entries = [entry for entry in input_entries if entry.is_file]
        pending_folders = deque(
            entry for entry in input_entries if entry.type == fs.FileType.Directory
        )
        folder_budget = len(pending_folders) + _MAX_FOLDERS_PER_PASS
        while pending_folders and folder_budget:
            children = filesystem.get_file_info(
                fs.FileSelector(pending_folders.popleft().path, True)
            )
            file_entries += (entry for entry in children if entry.is_file)
            pending_folders += (
                entry for entry in children if entry.type == fs.FileType.Directory
            )
            folder_budget -= 1
            if len(file_entries) >= _FILES_PER_TASK:
                yield _to_listing_batch(file_entries)
                file_entries = []
        yield _to_listing_batch([*file_entries, *pending_folders])


def _to_listing_batch(entries: Sequence[fs.FileInfo]) -> pa.RecordBatch:
    columns = dict(
        path=pa.array([entry.path for entry in entries], pa.string()),
        is_file=pa.array([entry.is_file for entry in entries], pa.bool_()),
        modified=pa.array([entry.mtime_ns for entry in entries], pa.int64()),
    )
    return pa.record_batch(columns)


def _read_files(filesystem: fs.FileSystem, paths: Sequence[str]) -> Iterator[pa.Array]:
    contents, batch_bytes = [], 0
    for file_number, path in enumerate(paths, 1):
        # Errors not caught here may be transient, so let them fail the task and have Spark retry.
        try:
            with filesystem.open_input_stream(path, compression=None) as stream:
                contents.append(stream.read())
        except (FileNotFoundError, PermissionError):
            contents.append(None)
        batch_bytes += len(contents[-1] or b"")
        if batch_bytes >= _BYTES_PER_BATCH or file_number == len(paths):
            yield pa.array(contents, pa.binary())
            contents, batch_bytes = [], 0
