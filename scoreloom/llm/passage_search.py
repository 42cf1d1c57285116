"""Task-local search for windows that occur in an earlier document, using merged BWTs.

Each input string is a row with ``pack_id``, ``content``, ``first_doc`` (its document), ``starts``
(its offsets in the pack) and ``route`` (its routing key). Only strings with the same routing key
are expected to share a window.
"""

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scoreloom.llm import bwt
from scoreloom.llm.arrays import (
    chunks,
    value_lengths,
    list_array,
    lengths_to_offsets,
    is_run_start,
    run_starts,
    expand_ranges,
)
from scoreloom.llm.text_packs import Fragments, TextPack

# Result rows are either duplicate ranges to remove (``lengths`` is set) or unresolved strings.
RESULT_SCHEMA = pa.schema(
    dict(
        pack_id=pa.int64(),
        starts=pa.list_(pa.int32()),
        lengths=pa.list_(pa.int32()),
        route=pa.int64(),
        content=pa.binary(),
        first_doc=pa.int64(),
    )
)

# Merging is fastest when the arrays fit in the CPU cache.
_BYTES_PER_CHUNK = 128 << 10


class SearchResult(NamedTuple):
    """Searched strings, their concatenated bytes, and a mask of where duplicate windows start."""

    strings: pa.Table
    texts: TextPack
    is_repeat: np.ndarray
    window: int

    def ranges(self) -> pa.Table:
        """Return the ``starts`` and ``lengths`` of the duplicate byte ranges in each pack."""
        run_begins, run_ends = (
            np.flatnonzero(np.diff(self.is_repeat, prepend=False)).reshape(-1, 2).T
        )
        run_bytes = run_ends - run_begins + self.window - 1
        pack_ids = self.strings["pack_id"].to_numpy()[self.texts.rows_at(run_begins)]
        order = np.argsort(pack_ids)
        starts = self._starts_in_packs(run_begins[order])
        group_starts = run_starts(pack_ids[order])
        lengths = np.repeat(run_bytes[order], value_lengths(starts)).astype(np.int32)
        offsets = starts.offsets.to_numpy()[np.append(group_starts, len(run_begins))]
        columns = dict(
            pack_id=pack_ids[order][group_starts],
            starts=list_array(starts.values, offsets),
            lengths=list_array(lengths, offsets),
        )
        return pa.table(columns)

    def open_fragments(self) -> pa.Table:
        """Return the fragments that may still be duplicates, with their anchors as routing keys.

        Requires ``copies`` (each string's occurrences in its pack) and ``totals`` (the corpus-wide
        counts of its anchors).
        """
        fragments = self.texts.fragments(self.window)
        repeat_cumsum = lengths_to_offsets(self.is_repeat)
        n_repeats = (
            repeat_cumsum[fragments.starts + fragments.n_windows]
            - repeat_cumsum[fragments.starts]
        )
        fragments = fragments.where(
            (n_repeats < fragments.n_windows) & ~self._met_all(fragments)
        )
        rows = self.texts.rows_at(fragments.starts)
        columns = dict(
            pack_id=self.strings["pack_id"].take(rows),
            starts=self._starts_in_packs(fragments.starts),
            route=fragments.anchors,
            content=self.texts.bytes_of(fragments, self.window),
            first_doc=self.strings["first_doc"].take(rows),
        )
        return pa.table(columns)

    def open_windows(self) -> pa.Table:
        """Return the strings not known to be duplicates. Each string must be a single window."""
        return self.strings.filter(~self.is_repeat[self.texts.offsets[:-1]])

    def _met_all(self, fragments: Fragments) -> np.ndarray:
        """Flag fragments whose anchor has all its corpus occurrences here under one routing key."""
        rows = self.texts.rows_at(fragments.starts)
        routes, copies = (
            self.strings[name].to_numpy()[rows] for name in ("route", "copies")
        )
        order = np.argsort(fragments.anchors)
        is_group_start = is_run_start(fragments.anchors[order]) | is_run_start(
            routes[order]
        )
        n_seen = np.empty(len(order), np.int64)
        n_seen[order] = np.add.reduceat(copies[order], np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        return n_seen == self.strings["totals"].combine_chunks().flatten().to_numpy()

    def _starts_in_packs(self, positions: np.ndarray) -> pa.ListArray:
        rows = self.texts.rows_at(positions)
        string_starts = self.strings["starts"].combine_chunks().take(rows)
        shifts = np.repeat(
            positions - self.texts.offsets[rows], value_lengths(string_starts)
        )
        starts = (string_starts.flatten().to_numpy() + shifts).astype(np.int32)
        return list_array(starts, lengths_to_offsets(value_lengths(string_starts)))


def search_bucket(
    bucket: pa.Table,
    window: int,
    still_open: Callable[[SearchResult], pa.Table] | None = None,
    max_bytes: int = sys.maxsize,
) -> pa.Table:
    """Return a bucket's duplicate ranges and the unresolved strings selected by ``still_open``.

    A routing key with more than ``max_bytes`` of content is searched in chunks, which leaves more
    of its strings unresolved.
    """
    bucket = bucket.sort_by("route")
    tables = [RESULT_SCHEMA.empty_table()]
    for result in (
        _search(bucket[chunk], window) for chunk in _chunk_by_route(bucket, max_bytes)
    ):
        tables += [result.ranges(), *([still_open(result)] if still_open else [])]
    return pa.concat_tables(tables, promote_options="default")


def _chunk_by_route(sorted_strings: pa.Table, max_bytes: int) -> list[slice]:
    offsets = lengths_to_offsets(value_lengths(sorted_strings["content"]))
    is_route_start = is_run_start(sorted_strings["route"].to_numpy())
    offset_in_route = offsets[:-1] - np.maximum.accumulate(
        offsets[:-1] * is_route_start
    )
    bounds = np.append(
        np.flatnonzero(is_route_start | is_run_start(offset_in_route // max_bytes)),
        len(is_route_start),
    )
    groups = chunks(np.diff(offsets[bounds]), _BYTES_PER_CHUNK)
    return [slice(bounds[group.start], bounds[group.stop]) for group in groups]


def _search(strings: pa.Table, window: int) -> SearchResult:
    """Mark the windows that also occur in an earlier document.

    Strings are deduplicated within each shard (a run of documents) before indexing. A string that
    is then the only one with its routing key has nothing to merge with and is not indexed.
    """
    strings = strings.sort_by("first_doc")
    content = strings["content"].combine_chunks()
    doc_ids = strings["first_doc"].to_numpy()
    lengths = value_lengths(content)
    offsets = lengths_to_offsets(lengths)
    data = np.frombuffer(content.buffers()[2], np.uint8, offsets[-1])

    shards = offsets[:-1] // bwt.SHARD_SYMBOLS
    dedup_keys = shards * len(content) + content.dictionary_encode().indices.to_numpy()
    _, unique_rows, inverse = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    routes = strings["route"].to_numpy()[unique_rows]
    _, route_indices, route_sizes = np.unique(
        routes, return_inverse=True, return_counts=True
    )
    merge_rows = np.sort(unique_rows[route_sizes[route_indices] > 1])
    owners = np.repeat(doc_ids, lengths)
    if len(merge_rows):
        positions = expand_ranges(offsets[merge_rows], lengths[merge_rows])
        lengths_and_ids = (lengths[merge_rows], doc_ids[merge_rows])
        owners[positions] = bwt.min_owner_per_window(
            data[positions], *lengths_and_ids, window
        )
    is_repeat = owners[
        expand_ranges(offsets[unique_rows[inverse]], lengths)
    ] < np.repeat(doc_ids, lengths)
    is_repeat[offsets[1:, None] - np.arange(1, window)] = False
    return SearchResult(
        strings, TextPack(0, pa.array(doc_ids), offsets, data), is_repeat, window
    )
