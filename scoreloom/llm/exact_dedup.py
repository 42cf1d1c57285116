"""Exact deduplication: documents are grouped by a 128-bit hash and compared byte for byte.

Implemented entirely in Spark SQL. Map-side aggregation reduces each duplicate group to one row per
task before its text is shuffled, and skewed groups are salted when joined back to their rows. When
there are too many groups to broadcast, a filter on their hashes keeps unique texts out of the
shuffles.
"""

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from scoreloom.functions.sql import Sql
from scoreloom.llm.frames import (
    TEXT_BYTES,
    checkpoint,
    unnest_input_columns,
    nest_input_columns,
)
from scoreloom.llm.key_filter import KeyFilter
from scoreloom.operators.relational import (
    aggregate,
    extend,
    lookup,
    project,
    with_group_aggregates,
)
from scoreloom.operators.skew import HotKeys
from scoreloom.runtime.sizing import fits_broadcast

KeepPolicy = Literal["smallest", "largest"]

# MD5 collisions can be crafted deliberately, which is one reason the bytes are also compared.
MD5 = "unhex(md5(content))"

# Sort keys that order the id to keep first and null ids last.
_KEEP_ORDER = {
    "smallest": "struct(doc_id IS NULL, doc_id)",
    "largest": "struct(doc_id IS NULL, ~doc_id)",
}


def mark_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", content_hash: Sql = MD5
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every document.

    Texts are compared byte for byte regardless of length, and null is treated as the empty string.
    Exactly one row per group is kept: the one with the smallest or largest ``doc_id``, with nulls
    ordered last. If several rows in the group share that id, a hash of their other columns breaks
    the tie. Empty input yields empty output.

    ``content_hash`` is an expression over the binary column ``content``. It never affects the
    result.
    """
    return unnest_input_columns(
        _mark_duplicates(docs, keep, content_hash), "keep_id", "group_size", "kept"
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Return the documents that ``mark_exact_duplicates`` keeps, with their original columns."""
    return unnest_input_columns(_mark_duplicates(docs, keep, MD5).where("kept"))


def _mark_duplicates(docs: DataFrame, keep: KeepPolicy, content_hash: Sql) -> DataFrame:
    if keep not in _KEEP_ORDER:
        raise ValueError(f"keep must be one of {sorted(_KEEP_ORDER)}, not {keep!r}")
    hashed_df = extend(
        nest_input_columns(docs, doc_id="doc_id", content=TEXT_BYTES), hash=content_hash
    )
    keys = ["hash"]
    groups_df = _find_duplicate_groups(hashed_df, keys, keep)
    duplicate_filter = (
        KeyFilter(keys) if fits_broadcast(groups_df) else KeyFilter.of(groups_df, keys)
    )
    collisions_df = _find_hash_collisions(
        duplicate_filter.candidates(hashed_df), groups_df
    )
    if not collisions_df.isEmpty():
        # Add the text itself to the key, but only for hashes that collide.
        hashed_df = extend(
            lookup(hashed_df, collisions_df, keys), witness="IF(collides, content, X'')"
        )
        keys = ["hash", "witness"]
        groups_df = _find_duplicate_groups(hashed_df, keys, keep)

    hot_keys = HotKeys.of_lookup(groups_df, keys, matches="group_size")
    join_groups = partial(hot_keys.lookup, table=groups_df, row_key=["doc_id"])
    marked_df = extend(
        duplicate_filter.on_candidates(hashed_df.drop("content"), join_groups),
        keep_id="IF(group_size IS NULL, doc_id, keep_id)",
        group_size="coalesce(group_size, 1L)",
        kept="group_size IS NULL OR doc_id <=> keep_id",
    )
    return (
        marked_df
        if groups_df.where("is_tied").isEmpty()
        else _break_ties(marked_df, keys)
    )


def _find_duplicate_groups(
    hashed_df: DataFrame, keys: Sequence[str], keep: KeepPolicy
) -> DataFrame:
    """Return groups with more than one row, setting ``is_tied`` if several share ``keep_id``."""
    groups_df = aggregate(
        aggregate(hashed_df, [*keys, "doc_id"], copies="count(*)"),
        keys,
        keep_id=f"min_by(doc_id, {_KEEP_ORDER[keep]})",
        is_tied=f"min_by(copies, {_KEEP_ORDER[keep]}) > 1",
        group_size="sum(copies)",
    )
    return checkpoint(groups_df.where("group_size > 1"), "groups_of_copies")


def _find_hash_collisions(hashed_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return the hashes shared by more than one distinct text."""
    if fits_broadcast(groups_df):
        hashed_df = hashed_df.join(
            broadcast(groups_df.select("hash")), "hash", "left_semi"
        )
    texts_df = project(hashed_df, "hash", "content").distinct()
    hashes_df = aggregate(texts_df, ["hash"], collides="count(*) > 1")
    return checkpoint(hashes_df.where("collides"), "hash_collisions")


def _break_ties(marked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per tied text and id. Checkpointed row ids distinguish identical rows."""
    tie_condition = "kept AND is_tied IS TRUE"
    tied_df = extend(
        marked_df.where(tie_condition),
        place="struct(xxhash64(string(input)), monotonically_increasing_id())",
    )
    with_best_df = with_group_aggregates(
        checkpoint(tied_df, "tied_copies"), keys, best="min(place)"
    )
    resolved_df = extend(with_best_df, kept="place = best").select(*marked_df.columns)
    return marked_df.where(f"NOT ({tie_condition})").unionByName(resolved_df)
