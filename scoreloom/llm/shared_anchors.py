"""Find anchors that occur in more than one document. Duplicate text can only occur around these.

There is roughly one anchor per 10 bytes, too many to shuffle as individual rows. Instead, anchor
counts are pre-aggregated per pack and shuffled as binary blobs by hash bucket. Each bucket is then
reduced to per-pack results.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    is_run_start,
    run_starts,
)
from scoreloom.llm.frames import checkpoint
from scoreloom.llm.text_packs import TextPack, read_packs
from scoreloom.operators.relational import aggregate, project
from scoreloom.runtime.workers import Batches, map_batches

_COUNT_DTYPE = np.dtype(
    [("anchor", "<i8"), ("pack_id", "<i8"), ("fragments", "<i4"), ("docs", "<i4")]
)

# Sentinel pack ID for placeholder counts that only keep an anchor marked as hot.
_NO_PACK_ID = -1

_MAX_BUFFERED_COUNTS = 1 << 20
_BUCKETS_PER_TASK = 6
_SHARED_ANCHORS_SCHEMA = (
    "pack_id long, shared array<long>, totals array<long>, hot array<long>"
)


def find_shared_anchors(
    packs: DataFrame, window: int, n_buckets: int, hot_threshold: int
) -> DataFrame:
    """Return each pack's ``shared`` anchors, their ``totals``, and the ``hot`` subset.

    An anchor's total is its corpus-wide fragment count. A shared anchor is hot if its total exceeds
    ``hot_threshold``. Packs with no shared anchors are omitted.
    """

    def reduce_bucket(batches: Batches) -> Batches:
        return reduce_anchor_bucket(batches, hot_threshold)

    count_anchors = partial(_count_anchors, window=window, n_buckets=n_buckets)
    bucket_results = (
        map_batches(packs, count_anchors, "bucket long, counts binary")
        .selectExpr("int(bucket) AS bucket", "counts")
        .repartitionById(math.ceil(n_buckets / _BUCKETS_PER_TASK), "bucket")
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, _SHARED_ANCHORS_SCHEMA)
    )
    pack_results = aggregate(
        bucket_results, ["pack_id"], parts="collect_list(struct(shared, totals, hot))"
    )
    array_columns = {
        name: f"flatten(parts.{name})" for name in ("shared", "totals", "hot")
    }
    return checkpoint(
        project(pack_results, "pack_id", **array_columns), "shared_anchors"
    )


def _count_anchors(batches: Batches, window: int, n_buckets: int) -> Batches:
    buffer = []
    for pack, _ in read_packs(batches):
        buffer.append(count_pack_anchors(pack, window))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield bucket_anchor_counts(np.concatenate(buffer), n_buckets)
            buffer = []
    if buffer:
        yield bucket_anchor_counts(np.concatenate(buffer), n_buckets)


def count_pack_anchors(pack: TextPack, window: int) -> np.ndarray:
    """Count the fragments and documents of each distinct anchor in a pack."""
    fragments = pack.fragments(window)
    order = np.argsort(fragments.anchors, kind="stable")
    anchors = fragments.anchors[order]
    rows = pack.rows_at(fragments.starts)[order]
    starts = run_starts(anchors)
    counts = np.empty(len(starts), _COUNT_DTYPE)
    counts["anchor"], counts["pack_id"] = anchors[starts], pack.pack_id
    counts["fragments"] = np.diff(starts, append=len(anchors))
    counts["docs"] = np.add.reduceat(is_run_start(anchors) | is_run_start(rows), starts)
    return counts


def bucket_anchor_counts(counts: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Serialize the counts into one row per hash bucket.

    Anchors are minimum hashes, so their high bits are not uniformly distributed.
    """
    buckets = (counts["anchor"] >> 16) % n_buckets
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    starts = run_starts(buckets[order])
    offsets = np.append(starts, len(counts)) * _COUNT_DTYPE.itemsize
    serialized = binary_array(counts.take(order).view(np.uint8), offsets)
    return pa.record_batch(dict(bucket=buckets[order[starts]], counts=serialized))


def reduce_anchor_bucket(
    batches: Batches, hot_threshold: int, max_buffered: int = _MAX_BUFFERED_COUNTS
) -> Batches:
    """Aggregate one bucket. Hot anchors are flushed early so their counts do not accumulate."""
    buffer = np.empty(0, _COUNT_DTYPE)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, np.frombuffer(b"".join(batch["counts"].to_pylist()), _COUNT_DTYPE)]
        )
        if len(buffer) > max_buffered:
            buffer, totals, _, is_hot = _classify_anchors(buffer, hot_threshold)
            yield _build_result_batch(buffer[is_hot], totals[is_hot], is_hot[is_hot])
            hot_anchors = np.unique(buffer["anchor"][is_hot]).tolist()
            placeholders = [
                (anchor, _NO_PACK_ID, hot_threshold + 1, 2) for anchor in hot_anchors
            ]
            buffer = np.concatenate(
                [buffer[~is_hot], np.array(placeholders, _COUNT_DTYPE)]
            )
    buffer, totals, is_shared, is_hot = _classify_anchors(buffer, hot_threshold)
    yield _build_result_batch(buffer[is_shared], totals[is_shared], is_hot[is_shared])


def _classify_anchors(counts: np.ndarray, hot_threshold: int) -> tuple[np.ndarray, ...]:
    """Return the counts sorted by anchor, with aligned anchor totals and shared and hot masks."""
    counts = counts.take(np.argsort(counts["anchor"]))
    starts = run_starts(counts["anchor"])
    group_sizes = np.diff(starts, append=len(counts))
    is_shared = np.add.reduceat(counts["docs"], starts) > 1
    totals = np.add.reduceat(counts["fragments"], starts, dtype=np.int64)
    is_hot = is_shared & (totals > hot_threshold)
    return counts, *(
        np.repeat(column, group_sizes) for column in (totals, is_shared, is_hot)
    )


def _build_result_batch(
    counts: np.ndarray, totals: np.ndarray, is_hot: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(counts["pack_id"])[
        np.count_nonzero(counts["pack_id"] == _NO_PACK_ID) :
    ]
    pack_ids = counts["pack_id"][order]
    anchors = counts["anchor"][order]
    is_hot = is_hot[order]
    offsets = np.append(run_starts(pack_ids), len(pack_ids))
    columns = dict(
        pack_id=pack_ids[offsets[:-1]],
        shared=list_array(anchors, offsets),
        totals=list_array(totals[order], offsets),
        hot=list_array(anchors[is_hot], lengths_to_offsets(is_hot)[offsets]),
    )
    return pa.record_batch(columns)
