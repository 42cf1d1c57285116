"""Text packs (batches of a few megabytes of documents) and their anchored fragments.

The *anchor* of a byte window is its minimizer: the minimum hash over its k-grams, as in winnowing
(Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor regardless of
position. A *fragment* is a run of consecutive windows in one document that share an anchor.

Packs are written once, as Arrow files in the shared folder. Tasks load a pack from the file named
in its metadata row, so joining packs with search results does not shuffle any text.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.llm.arrays import (
    binary_array,
    chunks,
    value_lengths,
    lengths_to_offsets,
    run_starts,
    expand_ranges,
)
from scoreloom.llm.frames import TEXT_BYTES, checkpoint
from scoreloom.operators.relational import extend, project
from scoreloom.runtime import folders
from scoreloom.runtime.scratch import new_scratch_path
from scoreloom.runtime.workers import Batches, map_batches, open_filesystem

WORD_BYTES = 8

_WINDOWS_PER_CHUNK = 1 << 15
_FRAGMENTS_PER_SEGMENT = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's anchor, start offset in its pack, and window count."""

    anchors: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray

    def where(self, selection: np.ndarray) -> "Fragments":
        return Fragments(*(column[selection] for column in self))

    def cut(self, max_windows: np.ndarray | int) -> "Fragments":
        """Split the fragments so that each has at most ``max_windows`` windows."""
        max_windows = np.broadcast_to(max_windows, self.starts.shape)
        n_parts = -(-self.n_windows // max_windows)
        parent_indices = np.repeat(np.arange(len(n_parts)), n_parts)
        offsets = expand_ranges(0, n_parts) * max_windows[parent_indices]
        n_windows = np.minimum(
            self.n_windows[parent_indices] - offsets, max_windows[parent_indices]
        )
        return Fragments(
            self.anchors[parent_indices],
            self.starts[parent_indices] + offsets,
            n_windows,
        )

    def stretches(self) -> tuple["Fragments", np.ndarray]:
        """Merge adjacent fragments into segments, and return them with their fragment counts.

        Each segment is keyed by its minimum anchor. Long runs are split at content-defined
        boundaries based on the anchors, so copies of a passage are usually split the same way.
        """
        is_boundary = self.starts != np.roll(self.starts + self.n_windows, 1)
        is_boundary |= (self.anchors >> 24) % _FRAGMENTS_PER_SEGMENT == 0
        run_positions = expand_ranges(
            0, np.diff(np.flatnonzero(is_boundary), append=len(is_boundary))
        )
        first_indices = np.flatnonzero(
            run_positions % (4 * _FRAGMENTS_PER_SEGMENT) == 0
        )
        anchors = np.minimum.reduceat(self.anchors, first_indices)
        segments = Fragments(
            anchors,
            self.starts[first_indices],
            np.add.reduceat(self.n_windows, first_indices),
        )
        return segments, np.diff(first_indices, append=len(is_boundary))


@dataclass(frozen=True)
class TextPack:
    """The concatenated texts of a batch of documents, with their boundary offsets."""

    pack_id: int
    doc_ids: pa.Array
    offsets: np.ndarray
    content: np.ndarray

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the document containing each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def bytes_of(self, fragments: Fragments, window: int) -> pa.BinaryArray:
        lengths = fragments.n_windows + window - 1
        return binary_array(
            self.content[expand_ranges(fragments.starts, lengths)],
            lengths_to_offsets(lengths),
        )

    def fragments(self, window: int) -> Fragments:
        """Return fragments that cover every window of every document exactly once."""
        anchor_bytes = WORD_BYTES * max(1, 2 * window // (3 * WORD_BYTES))
        change_points = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.int64)]
        for chunk_start in range(0, len(self.content) - window + 1, _WINDOWS_PER_CHUNK):
            chunk = self.content[
                chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1
            ]
            min_hashes = _sliding_minimum(
                _hash_windows(chunk, anchor_bytes), window - anchor_bytes + 1
            )
            runs = run_starts(min_hashes)
            change_points.append(chunk_start + runs)
            anchors.append(min_hashes[runs])
        change_points = np.concatenate(change_points)
        anchors = np.concatenate(anchors)
        runs = run_starts(anchors)
        change_points = change_points[runs]
        anchors = anchors[runs]

        starts = np.sort(
            np.concatenate(
                [change_points, self.offsets[:-1][np.diff(self.offsets) > 0]]
            )
        )
        last_starts = self.offsets[self.rows_at(starts) + 1] - window
        n_windows = np.minimum(
            np.diff(starts, append=len(self.content)), last_starts + 1 - starts
        )
        starts = starts[n_windows > 0]
        n_windows = n_windows[n_windows > 0]
        anchors = anchors[np.searchsorted(change_points, starts, side="right") - 1]
        # An anchor only spans more windows than this in periodic text.
        return Fragments(anchors, starts, n_windows).cut(window - anchor_bytes + 1)


def write_packs(docs: DataFrame, pack_bytes: int) -> DataFrame:
    """Write documents as packs and return pack metadata. Each task attempt writes its own file."""
    folder = folders.qualified_uri(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "packs")
    )

    def write_partition(batches: Batches) -> Batches:
        fs = open_filesystem(folder)
        file_name = uuid.uuid4().hex
        pack_sizes = []
        fs.base_fs.create_dir(fs.base_path)
        schema = pa.schema(dict(doc_id=pa.int64(), content=pa.binary()))
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with (
            fs.open_output_stream(file_name) as stream,
            pa.ipc.new_file(stream, schema, options=options) as writer,
        ):
            for batch in batches:
                lengths = value_lengths(batch["content"])
                for chunk in chunks(lengths, pack_bytes):
                    writer.write_batch(batch[chunk].cast(schema))
                    pack_sizes.append(int(lengths[chunk].sum()))
        for batch_index, size in enumerate(pack_sizes):
            yield pa.record_batch(
                dict(
                    file=[f"{folder}/{file_name}"], number=[batch_index], n_bytes=[size]
                )
            )

    texts = project(docs, doc_id="bigint(doc_id)", content=TEXT_BYTES)
    packs = map_batches(
        texts, write_partition, "file string, number long, n_bytes long"
    )
    return checkpoint(
        extend(packs, pack_id="monotonically_increasing_id()"), "text_packs"
    )


def read_packs(
    batches: Batches, *list_columns: str
) -> Iterator[tuple[TextPack, list[np.ndarray]]]:
    """Load the pack for each metadata row and yield it with that row's ``list_columns`` values."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        [metadata] = row.select(["pack_id", "file", "number"]).to_pylist()
        folder, _, file_name = metadata["file"].rpartition("/")
        with open_filesystem(folder).open_input_file(file_name) as file:
            reader = pa.ipc.open_file(
                file, options=pa.ipc.IpcReadOptions(use_threads=False)
            )
            doc_ids, texts = reader.get_batch(metadata["number"]).columns
        offsets = lengths_to_offsets(value_lengths(texts))
        content = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
        pack = TextPack(metadata["pack_id"], doc_ids, offsets, content)
        yield pack, [row[column].flatten().to_numpy() for column in list_columns]


def _hash_windows(content: np.ndarray, n_bytes: int) -> np.ndarray:
    """Hash the ``n_bytes`` starting at each position, using overlapping 64-bit word reads."""
    words = np.ndarray(len(content) - WORD_BYTES + 1, "<u8", content, strides=1).copy()
    hashes = np.zeros(len(content) - n_bytes + 1, np.uint64)
    for shift in range(0, n_bytes, WORD_BYTES):
        hashes ^= hashes >> 32
        hashes += words[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while shift := min(current_width, width - current_width):
        values = np.minimum(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values
