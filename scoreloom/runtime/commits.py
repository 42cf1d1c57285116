"""Commit markers that control which files are visible while a folder is being overwritten.

Spark includes a write ID in the name of every output file. While a folder may contain files from
multiple writes, its latest marker pins the committed IDs. Once only those files remain, a final
"settled" marker makes it an ordinary folder again. Markers are created atomically.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from scoreloom.runtime import folders

COMMITS_DIR = "_commits"

_PINNED, _SETTLED = "pinned", "settled"
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def parse_write_id(path: str) -> str | None:
    """Extract a file's write ID. If it has none, return its name, or None for a hidden file."""
    name = posixpath.basename(path)
    if match := _WRITE_ID_PATTERN.search(name):
        return match[0]
    return None if name.startswith(("_", ".")) else name


def get_committed_write_ids(
    spark: SparkSession, location: str
) -> frozenset[str] | None:
    """Return a folder's committed write IDs, or None if all of its files are visible."""
    return _read_marker_write_ids(spark, location, _get_latest_marker(spark, location))


def pin(spark: SparkSession, location: str, writes: Iterable[str]) -> None:
    _write_marker(spark, location, _PINNED, "\n".join(sorted(writes)))


def settle(spark: SparkSession, location: str) -> None:
    _write_marker(spark, location, _SETTLED, "")


def read_committed(
    spark: SparkSession,
    scopes: Sequence[str],
    read: Callable[[DataFrameReader], DataFrame],
) -> DataFrame:
    """Load a folder by calling ``read`` with a reader restricted to committed files.

    ``scopes`` lists that folder and any parent folders that are replaced as a unit. The file
    listing is retried if a new marker is written concurrently.
    """
    while True:
        markers = [_get_latest_marker(spark, scope) for scope in scopes]
        pinned_ids = (
            _read_marker_write_ids(spark, scope, marker)
            for scope, marker in zip(scopes, markers)
        )
        write_ids = next((ids for ids in pinned_ids if ids is not None), None)
        reader = spark.read
        if write_ids is not None:
            id_glob = ",".join(map(folders.escape_glob, write_ids))
            reader = reader.option(
                "pathGlobFilter", f"*{{{id_glob}}}*" if write_ids else COMMITS_DIR
            )
        df = read(reader)
        if markers == [_get_latest_marker(spark, scope) for scope in scopes]:
            return df


def _get_latest_marker(spark: SparkSession, location: str) -> str:
    names = folders.files(spark, folders.join(location, COMMITS_DIR))
    return max((name for name in names if name[0].isdigit()), default=f"0-{_SETTLED}")


def _read_marker_write_ids(
    spark: SparkSession, location: str, marker: str
) -> frozenset[str] | None:
    if marker.endswith(_SETTLED):
        return None
    content = folders.read_bytes(spark, folders.join(location, COMMITS_DIR, marker))
    return frozenset(content.decode().splitlines())


def _write_marker(spark: SparkSession, location: str, state: str, content: str) -> None:
    version = int(_get_latest_marker(spark, location).partition("-")[0]) + 1
    temp_path = folders.join(location, COMMITS_DIR, f"draft-{uuid.uuid4().hex}")
    folders.write_bytes(spark, temp_path, content.encode())
    folders.rename(
        spark, temp_path, folders.join(location, COMMITS_DIR, f"{version:08d}-{state}")
    )
