"""Exact substring deduplication: use a suffix index to remove passages seen in earlier documents.

A single corpus-wide index would shuffle every byte at each refinement step. Instead, the problem
is partitioned into independent subproblems of bounded size, without missing any match:

1. Assign each window an anchor that depends only on its bytes (``text_packs``).
2. Skip fragments whose anchor occurs in no other document, since they cannot be duplicates
   (``shared_anchors``).
3. Merge the remaining fragments into segments and bucket them by minimum anchor. Each bucket merges
   the Burrows-Wheeler transforms of its shards, and intervals of suffixes that share a window
   identify the later occurrences (``passage_search``, ``bwt``). This resolves long duplicates.
4. A fragment is unresolved unless it is a known duplicate or has been compared with every other
   fragment that has its anchor. Re-bucket unresolved fragments by their own anchor, which colocates
   each copy with the first occurrence, and merge again.
5. Join the later occurrences back to their documents as byte ranges, and remove them.

Identical strings within a pack or shard are deduplicated first. The index finds all other matches.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from scoreloom.llm.arrays import (
    binary_array,
    chunks,
    list_array,
    lengths_to_offsets,
    is_run_start,
)
from scoreloom.llm.frames import checkpoint
from scoreloom.llm.passage_search import RESULT_SCHEMA, SearchResult, search_bucket
from scoreloom.llm.shared_anchors import find_shared_anchors
from scoreloom.llm.text_packs import (
    WORD_BYTES,
    Fragments,
    TextPack,
    write_packs,
    read_packs,
)
from scoreloom.operators.relational import aggregate, extend, project, union_by_name
from scoreloom.runtime.workers import Batches, map_batches

_MAX_DOC_ID = np.iinfo(np.int64).max
_TEXT_BYTES_PER_TASK = 32 << 20
_BUCKETS_PER_TASK = 4

_STRING_COLUMNS = ("pack_id", "starts", "route", "content", "first_doc")
_STRING_SCHEMA = (
    "pack_id long, route long, content binary, first_doc long, "
    "starts array<int>, later_starts array<int>, totals array<long>"
)
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept binary"
)


@dataclass(frozen=True)
class PartitionConfig:
    """Partition sizing options. These do not affect the result.

    An anchor with more than ``hot_fragments`` fragments is treated as a hot key, and its windows
    are shuffled individually.
    """

    pack_bytes: int = 2 << 20
    text_bytes_per_anchor_bucket: int = 4 << 20
    bucket_bytes: int = 1 << 20
    hot_fragments: int = 20_000


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, config: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` byte ranges, and the
    ``kept`` bytes, which may start or end mid-character. Windows are matched against the original
    input and never cross document boundaries.

    Texts of any length are processed as UTF-8, with null treated as empty. Rows with the same id
    are not deduplicated against each other, and null ids sort last. Empty input gives empty output.
    """
    if window < WORD_BYTES:
        raise ValueError(f"a window has at least {WORD_BYTES} bytes")
    packs = write_packs(docs, config.pack_bytes)
    n_buckets = _compute_bucket_count(
        packs, "n_bytes", config.text_bytes_per_anchor_bucket
    )
    n_tasks = _compute_bucket_count(packs, "n_bytes", _TEXT_BYTES_PER_TASK)
    anchors = find_shared_anchors(
        packs.repartition(n_tasks), window, n_buckets, config.hot_fragments
    )
    with_anchors = packs.join(anchors, "pack_id").repartition(n_tasks)
    strings = map_batches(
        with_anchors, partial(_extract_candidate_strings, window=window), _STRING_SCHEMA
    )
    ranges = _find_duplicate_ranges(
        checkpoint(strings, "shared_strings"), window, config
    )
    with_ranges = packs.join(ranges, "pack_id", "left").repartition(n_tasks)
    return map_batches(with_ranges, _remove_ranges, _RESULT_SCHEMA)


def _compute_bucket_count(df: DataFrame, size_expr: str, bucket_size: int) -> int:
    total = aggregate(df, [], total=f"coalesce(sum({size_expr}), 0)").first().total
    return max(
        df.sparkSession.sparkContext.defaultParallelism, math.ceil(total / bucket_size)
    )


def _extract_candidate_strings(batches: Batches, window: int) -> Batches:
    """Yield duplicate candidates: segments with anchor totals, and single windows of hot anchors."""
    for pack, (shared_anchors, totals, hot_anchors) in read_packs(
        batches, "shared", "totals", "hot"
    ):
        fragments = pack.fragments(window)
        anchor_indices = (
            pc.index_in(fragments.anchors, pa.array(shared_anchors))
            .fill_null(-1)
            .to_numpy()
        )
        is_hot = np.append(np.isin(shared_anchors, hot_anchors), False)[anchor_indices]
        is_regular = (anchor_indices >= 0) & ~is_hot
        segments, n_fragments = fragments.where(is_regular).stretches()
        segment_totals = list_array(
            totals[anchor_indices[is_regular]], lengths_to_offsets(n_fragments)
        )
        for chunk in chunks(segments.n_windows + window - 1, limit=4 << 20):
            yield _deduplicate_strings(
                pack, segments.where(chunk), segment_totals[chunk], window
            )
        hot_windows = fragments.where(is_hot).cut(1)
        null_totals = pa.nulls(len(hot_windows.starts), segment_totals.type)
        for chunk in chunks(hot_windows.n_windows + window - 1, limit=4 << 20):
            yield _deduplicate_strings(
                pack, hot_windows.where(chunk), null_totals[chunk], window
            )


def _deduplicate_strings(
    pack: TextPack, strings: Fragments, totals: pa.ListArray, window: int
) -> pa.RecordBatch:
    """Return one row per distinct string, with its start offsets in the first and later documents."""
    encoded = pack.bytes_of(strings, window).dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_distinct = len(encoded.dictionary)
    doc_ids = pack.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()[
        pack.rows_at(strings.starts)
    ]
    first_doc_ids, representative_indices = np.full((2, n_distinct), _MAX_DOC_ID)
    np.minimum.at(first_doc_ids, codes, doc_ids)
    representative_indices[codes] = np.arange(len(codes))

    def collect_starts(mask: np.ndarray) -> pa.ListArray:
        starts = strings.starts[mask][np.argsort(codes[mask], kind="stable")]
        counts = np.bincount(codes[mask], minlength=n_distinct)
        return list_array(starts.astype(np.int32), lengths_to_offsets(counts))

    columns = dict(
        pack_id=np.full(n_distinct, pack.pack_id),
        route=strings.anchors[representative_indices],
        content=encoded.dictionary,
        first_doc=first_doc_ids,
        starts=collect_starts(doc_ids == first_doc_ids[codes]),
        later_starts=collect_starts(doc_ids > first_doc_ids[codes]),
        totals=totals.take(representative_indices),
    )
    return pa.record_batch(columns)


def _find_duplicate_ranges(
    strings: DataFrame, window: int, config: PartitionConfig
) -> DataFrame:
    """Return the ``starts`` and ``lengths`` of the byte ranges to remove, per affected pack."""
    # Within a pack, a string is indexed only for its first document. Later ones are known duplicates.
    range_dfs = [
        project(
            strings.where("size(later_starts) > 0"),
            "pack_id",
            starts="later_starts",
            lengths="array_repeat(length(content), size(later_starts))",
        )
    ]

    def run_search_pass(df: DataFrame, **options) -> DataFrame:
        """Append the duplicate ranges found to ``range_dfs`` and return the unresolved strings."""
        results = _search_buckets(
            df, config, partial(search_bucket, window=window, **options)
        )
        range_dfs.append(
            results.where("route IS NULL").select("pack_id", "starts", "lengths")
        )
        return results.where("route IS NOT NULL").select(*_STRING_COLUMNS)

    segments = strings.where("array_size(totals) > 1")
    fragments = run_search_pass(
        project(
            segments,
            *_STRING_COLUMNS,
            "totals",
            copies="size(starts) + size(later_starts)",
        ),
        still_open=SearchResult.open_fragments,
        max_bytes=config.bucket_bytes,
    )

    # If a window has more copies than fit in a bucket, salt the key and reduce over several rounds.
    windows = extend(
        strings.where("totals IS NULL").select(*_STRING_COLUMNS),
        route="xxhash64(content)",
    )
    copy_counts = aggregate(windows, ["route"], n="count(*)")
    n_salts = aggregate(copy_counts, [], n="coalesce(max(n), 0)").first().n
    while (n_salts := math.ceil(n_salts / max(2, config.bucket_bytes // window))) > 1:
        salted = extend(
            windows, route=f"xxhash64(route, pmod(xxhash64(pack_id), {n_salts}))"
        )
        windows = extend(
            run_search_pass(salted, still_open=SearchResult.open_windows),
            route="xxhash64(content)",
        )

    run_search_pass(
        union_by_name(
            strings.where("array_size(totals) = 1").select(*_STRING_COLUMNS),
            fragments,
            windows,
        )
    )
    pack_ranges = aggregate(
        union_by_name(*range_dfs),
        ["pack_id"],
        parts="collect_list(struct(starts, lengths))",
    )
    flatten_exprs = {name: f"flatten(parts.{name})" for name in ("starts", "lengths")}
    return project(pack_ranges, "pack_id", **flatten_exprs)


def _search_buckets(
    strings: DataFrame,
    config: PartitionConfig,
    search_fn: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    def process_bucket(bucket: pa.Table) -> pa.Table:
        return search_fn(bucket.drop_columns("bucket"))

    n_buckets = _compute_bucket_count(strings, "length(content)", config.bucket_bytes)
    bucketed = extend(strings, bucket=f"int(pmod(xxhash64(route), {n_buckets}))")
    parallelism = strings.sparkSession.sparkContext.defaultParallelism
    partitioned = bucketed.repartitionById(
        max(parallelism, n_buckets // _BUCKETS_PER_TASK), "bucket"
    )
    results = partitioned.groupBy("bucket").applyInArrow(
        process_bucket, from_arrow_schema(RESULT_SCHEMA)
    )
    return checkpoint(results, "searched_strings")


def _remove_ranges(batches: Batches) -> Batches:
    for pack, (starts, lengths) in read_packs(batches, "starts", "lengths"):
        # Merge intervals. Sorting starts and ends separately preserves coverage and exposes the gaps.
        starts, ends = np.sort(starts).astype(np.int64), np.sort(
            starts + lengths
        ).astype(np.int64)
        rows = pack.rows_at(starts)
        is_range_start = is_run_start(rows) | (starts > np.roll(ends, 1))
        starts = starts[is_range_start]
        ends = ends[np.roll(is_range_start, -1)]
        rows = rows[is_range_start]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(pack.content)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(rows, np.arange(len(pack.offsets)))
        cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
        spans = [starts - pack.offsets[rows], ends - pack.offsets[rows]]
        columns = dict(
            doc_id=pack.doc_ids,
            n_bytes=np.diff(pack.offsets),
            n_removed=np.diff(cumulative_removed),
            removed=list_array(
                pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
            ),
            kept=binary_array(
                pack.content[keep_mask], pack.offsets - cumulative_removed
            ),
        )
        yield pa.record_batch(columns)
