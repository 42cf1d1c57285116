"""Safely overwrite an existing output.

Spark's overwrite mode deletes first, so a failed rerun would leave nothing to read. Here the old
output stays readable until the new one is complete, and is then archived under a sibling
``_superseded`` directory.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Set
from contextlib import suppress
from datetime import UTC, datetime
from itertools import groupby
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from scoreloom.runtime import commits, folders
from scoreloom.sinks import transfers

INCOMING_DIR = "_incoming"
SUPERSEDED_DIR = "_superseded"
_TEMPORARY_DIR = "_temporary"

WriteFn = Callable[[str], None]


def write_or_replace(spark: SparkSession, location: str, append_fn: WriteFn) -> None:
    """Create or replace ``location`` so that it holds only the files ``append_fn`` writes."""
    if not folders.exists(spark, location):
        append_fn(location)
    elif folders.is_file(spark, location):
        write_and_rename(spark, location, append_fn)
    else:
        replace_in_place(spark, location, append_fn)


def replace_in_place(
    spark: SparkSession,
    location: str,
    append_fn: WriteFn,
    incoming: Iterable[str] | None = None,
) -> None:
    """Write new files next to the old ones, commit them with one marker, and archive the old ones.

    No data directory is renamed, and the old files are moved on the executors. If a run fails at
    any point, ``commits.read_committed`` sees either all old files or all new files, and the next
    run cleans up. If the ``incoming`` file paths are given, any that already exist stay in place.
    Concurrent writers are not supported.
    """
    expected_ids = _parse_write_ids(incoming or ())
    old_ids = commits.get_committed_write_ids(spark, location)
    existing_paths = transfers.list_file_paths(spark, location)
    if old_ids is None:
        is_failed_write = "_SUCCESS" not in existing_paths and any(
            p.startswith(_TEMPORARY_DIR) for p in existing_paths
        )
        old_ids = _parse_write_ids(
            [] if is_failed_write else filter(is_finished, existing_paths)
        )
        commits.pin(spark, location, old_ids)
    if _parse_write_ids(existing_paths) - old_ids - expected_ids:
        _archive_stale_files(spark, location, old_ids | expected_ids)
    try:
        append_fn(location)
    except Exception:
        # Best-effort rollback: tasks may still be running. The pin keeps reads correct regardless.
        with suppress(Exception):
            _finalize_commit(spark, location, old_ids)
        raise
    new_ids = (
        expected_ids
        or _parse_write_ids(
            filter(is_finished, transfers.list_file_paths(spark, location))
        )
        - old_ids
    )
    commits.pin(spark, location, new_ids)
    _finalize_commit(spark, location, new_ids)


def write_and_rename(spark: SparkSession, location: str, write_fn: WriteFn) -> None:
    """Run ``write_fn`` on a staging directory, then rename that directory to ``location``.

    Intended for the small parts of streaming tables, whose readers do not check commit markers.
    """
    staging_path = _sibling_path(location, INCOMING_DIR)
    write_fn(staging_path)
    if folders.exists(spark, location):
        folders.rename(spark, location, _sibling_path(location, SUPERSEDED_DIR))
    folders.rename(spark, staging_path, location)


def list_superseded_outputs(
    spark: SparkSession, folder: str, keep: int = 0
) -> Iterator[str]:
    """Recursively list superseded outputs, excluding the latest ``keep`` versions of each.

    Nothing reads these outputs. They are only listed, because the library never deletes data
    written by an earlier run.
    """
    for name in folders.list_subfolders(spark, folder):
        subfolder = folders.join(folder, name)
        if name == SUPERSEDED_DIR:
            versions = folders.list_subfolders(spark, subfolder)
            for _, output_versions in groupby(
                versions, key=lambda version: version.rpartition("@")[0]
            ):
                newest_first = sorted(output_versions, reverse=True)
                yield from (
                    folders.join(subfolder, version) for version in newest_first[keep:]
                )
        elif not name.startswith("_"):
            yield from list_superseded_outputs(spark, subfolder, keep)


def is_finished(path: str) -> bool:
    """Return whether a file is output rather than a commit marker, checksum or temporary file."""
    segments = path.split("/")
    return not any(
        segment in (_TEMPORARY_DIR, commits.COMMITS_DIR) or segment[0] == "."
        for segment in segments
    )


def _parse_write_ids(paths: Iterable[str]) -> frozenset[str]:
    write_ids = (
        commits.parse_write_id(path)
        for path in paths
        if commits.COMMITS_DIR not in path.split("/")
    )
    return frozenset(filter(None, write_ids))


def _finalize_commit(spark: SparkSession, location: str, write_ids: Set[str]) -> None:
    """Archive stale files and finish the commit. With no complete write, the empty pin remains."""
    _archive_stale_files(spark, location, write_ids)
    if write_ids:
        commits.settle(spark, location)


def _archive_stale_files(
    spark: SparkSession, location: str, write_ids: Set[str]
) -> None:
    """Archive files that do not belong to ``write_ids``, and directories left without data."""
    entries = transfers.list_recursive(spark, location)
    entries = [
        entry
        for entry in entries
        if entry.path.partition("/")[0] != commits.COMMITS_DIR
    ]
    write_id_by_path = {
        entry.path: commits.parse_write_id(entry.path)
        for entry in entries
        if entry.is_file
    }
    active_files = [
        PurePosixPath(path)
        for path, write_id in write_id_by_path.items()
        if write_id in write_ids
    ]
    active_dirs = {
        "",
        *(str(folder) for path in active_files for folder in path.parents),
    }

    def should_keep(path: str) -> bool:
        return (
            write_id_by_path[path] in write_ids
            if write_id_by_path[path]
            else posixpath.dirname(path) in active_dirs
        )

    archive_path = _sibling_path(location, SUPERSEDED_DIR)
    transfers.move_files(
        spark,
        [path for path in write_id_by_path if not should_keep(path)],
        location,
        archive_path,
    )
    for path in {entry.path for entry in entries if not entry.is_file} - active_dirs:
        empty_dir = folders.join(location, path)
        if posixpath.dirname(path) in active_dirs and folders.exists(spark, empty_dir):
            folders.rename(
                spark, empty_dir, folders.join(archive_path, "_emptied", path)
            )


def _sibling_path(location: str, sibling_dir: str) -> str:
    parent, _, name = location.rpartition("/")
    unique_name = f"{name}@{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"
    return folders.join(parent, sibling_dir, unique_name)
