"""SimHash near-duplicate detection: cluster documents by Hamming distance between fingerprints."""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_digest

from scoreloom.llm.arrays import with_mapped_column
from scoreloom.llm.components import connected_components
from scoreloom.llm.frames import (
    TEXT_BYTES,
    checkpoint,
    unnest_input_columns,
    nest_input_columns,
)
from scoreloom.llm.hamming_balls import build_hamming_edges
from scoreloom.llm.key_filter import KeyFilter
from scoreloom.operators.relational import (
    aggregate,
    extend,
    first_row_per_group,
    lookup,
    project,
    with_group_aggregates,
)
from scoreloom.operators.skew import HotKeys

_SHINGLES_PER_CHUNK = (1 << 16) - 1

# Distinguishes rows that share a doc_id. Sorts by doc_id ascending, nulls last.
_ROW_KEY = "struct(doc_id IS NULL AS lacks_id, doc_id, xxhash64(text) AS text_hash)"


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words, maximum Hamming distance for a match, and XXH64 seed."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42


def group_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each document.

    ``component_id`` is the smallest id in the connected component, and is null only if all of its
    ids are null. Texts are never truncated. A null text or one without words has fingerprint 0,
    which is matched like any other. Duplicate rows are preserved; empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, settings)
    clusters = checkpoint(
        _cluster_fingerprints(fingerprints, settings), "near_duplicate_groups"
    )
    hot_keys = HotKeys.of_lookup(clusters, ["fingerprint"], matches="copies")
    clustered = hot_keys.lookup(fingerprints, clusters, row_key=["row_key"])
    return project(
        clustered, "row_key.doc_id", "fingerprint", component_id="leader.doc_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` cluster, preserving the input columns.

    The row with the smallest id is kept. Ties are broken by hashes of the text and of the row.
    Shuffled text is mostly limited to the rows being dropped.
    """
    duplicate_keys = _find_duplicate_keys(
        _compute_fingerprints(docs, settings), settings
    )
    keys_to_drop = duplicate_keys.where("NOT leads").select("name")

    def deduplicate(candidates: DataFrame) -> DataFrame:
        # Using a string key lets the window and the join share one shuffle.
        distinct = first_row_per_group(
            candidates, ["name"], ["xxhash64(string(input))"]
        )
        return distinct.join(keys_to_drop, "name", "left_anti")

    keyed = nest_input_columns(docs, name=f"string({_ROW_KEY})")
    return unnest_input_columns(
        KeyFilter.of(duplicate_keys, ["name"]).on_candidates(keyed, deduplicate)
    )


def fingerprint(text: bytes, settings: SimHashConfig = SimHashConfig()) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if more than half of the shingle hashes have it set. Words are split on ASCII
    whitespace, and only A-Z are lowercased. A text shorter than one shingle forms a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(settings.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_digest, shingles, repeat(settings.seed))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _fingerprint_batch(texts: pa.BinaryArray, settings: SimHashConfig) -> pa.Array:
    return pa.array(
        [fingerprint(text, settings) for text in texts.to_pylist()], pa.int64()
    )


def _compute_fingerprints(docs: DataFrame, settings: SimHashConfig) -> DataFrame:
    texts = project(docs, row_key=_ROW_KEY, content=TEXT_BYTES)
    fingerprint_fn = partial(_fingerprint_batch, settings=settings)
    fingerprints = with_mapped_column(
        texts, "fingerprint", "content", fingerprint_fn, "long"
    )
    return checkpoint(fingerprints.drop("content"), "fingerprints")


def _cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Return each distinct fingerprint with ``leader``, the smallest row key in its cluster."""
    distinct = aggregate(
        fingerprints, ["fingerprint"], first_key="min(row_key)", copies="count(*)"
    )
    distinct = checkpoint(distinct, "distinct_fingerprints")
    components = connected_components(
        build_hamming_edges(distinct, settings.max_distance)
    )
    with_roots = lookup(
        distinct, project(components, "root", fingerprint="node"), ["fingerprint"]
    )
    with_roots = extend(with_roots, root="coalesce(root, fingerprint)")
    return with_group_aggregates(with_roots, ["root"], leader="min(first_key)").drop(
        "root"
    )


def _find_duplicate_keys(fingerprints: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return the keys that have rows to drop. If ``leads`` is true, one row of the key is kept."""
    duplicates = _cluster_fingerprints(fingerprints, settings).where(
        "copies > 1 OR first_key != leader"
    )
    duplicates = checkpoint(duplicates.drop("first_key"), "shared_fingerprints")
    hot_keys = HotKeys.of_lookup(duplicates, ["fingerprint"], matches="copies")
    members = hot_keys.lookup(fingerprints, duplicates, row_key=["row_key"]).where(
        "leader IS NOT NULL"
    )
    keyed = project(members, name="string(row_key)", leads="row_key = leader")
    key_counts = aggregate(keyed, ["name", "leads"], n="count(*)")
    return checkpoint(
        key_counts.where("n > 1 OR NOT leads").drop("n"), "contested_rows"
    )
