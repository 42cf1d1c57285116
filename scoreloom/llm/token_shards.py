"""Reader and writer for the token file format. Every field is a little-endian 64-bit integer.

    magic
    words        Simple-8b blocks of all token ids, in document order
    block ends   two word offsets per block
    documents    per document: id, null flag (1 if the id is null), token count
    footer       word count, block count, document count, token ids per block, magic

Reads and writes are streamed: only the index and one chunk of token ids are in memory at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from scoreloom.errors import InputError
from scoreloom.llm import simple8b
from scoreloom.llm.arrays import chunks, value_lengths, list_array, lengths_to_offsets

_FIELD_DTYPE = np.dtype("<i8")
_MAGIC = int.from_bytes(b"S8BTOK01", "little")
_FOOTER_FIELDS = 5
_IDS_PER_CHUNK = 1 << 18


class ShardWriter:
    """Appends documents to a token file."""

    def __init__(self, stream: pa.NativeFile, block_size: int = simple8b.BLOCK_VALUES):
        self._stream = stream
        self._block_ids = block_size
        self._pending = np.empty(0, np.int64)
        self._n_words = 0
        self._block_ends: list[np.ndarray] = []
        self._documents = [np.empty((0, 3), np.int64)]
        self._write([_MAGIC])

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        columns = [doc_ids.fill_null(0).to_numpy(), is_null, value_lengths(token_ids)]
        self._documents.append(np.column_stack(columns))
        self._pending = np.concatenate([self._pending, token_ids.flatten().to_numpy()])
        self._write_blocks(len(self._pending) // self._block_ids * self._block_ids)

    def finish(self) -> tuple[int, int]:
        """Write the last block, index and footer, and return the document and token counts."""
        self._write_blocks(len(self._pending))
        block_ends = np.concatenate(self._block_ends)
        documents = np.concatenate(self._documents)
        self._write(block_ends)
        self._write(documents)
        self._write(
            [self._n_words, len(block_ends), len(documents), self._block_ids, _MAGIC]
        )
        return len(documents), int(documents[:, 2].sum())

    def _write_blocks(self, n_ids: int) -> None:
        words, block_ends = simple8b.encode(self._pending[:n_ids], self._block_ids)
        self._write(words.view(np.int64))
        self._block_ends.append(block_ends + self._n_words)
        self._n_words += len(words)
        self._pending = self._pending[n_ids:]

    def _write(self, fields: np.ndarray | list[int]) -> None:
        self._stream.write(np.asarray(fields, _FIELD_DTYPE).tobytes())


class ShardReader:
    """Reads a range of token ids, or all documents, from a token file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        n_fields = file.size() // _FIELD_DTYPE.itemsize
        if n_fields <= _FOOTER_FIELDS or self._read(n_fields - 1, 1)[0] != _MAGIC:
            raise InputError("not a complete token file")
        footer = self._read(n_fields - _FOOTER_FIELDS, _FOOTER_FIELDS).tolist()
        n_words, n_blocks, n_documents, self._block_ids, _ = footer
        self._block_ends = self._read(1 + n_words, 2 * n_blocks).reshape(-1, 2)
        documents = self._read(1 + n_words + 2 * n_blocks, 3 * n_documents).reshape(
            -1, 3
        )
        self._doc_ids = pa.array(documents[:, 0], mask=documents[:, 1] > 0)
        self._offsets = lengths_to_offsets(documents[:, 2])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        start_block = start // self._block_ids
        end_block = -(-end // self._block_ids)
        word_offset = int(self._block_ends[start_block - 1, 1]) if start_block else 0
        block_ends = self._block_ends[start_block:end_block] - word_offset
        words = self._read(1 + word_offset, int(block_ends.max(initial=0))).view(
            np.uint64
        )
        token_offset = start_block * self._block_ids
        return simple8b.decode(simple8b.EncodedBlocks(words, block_ends))[
            start - token_offset : end - token_offset
        ]

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, pa.ListArray]]:
        """Yield chunks of (document ids, token start offsets within this file, token ids)."""
        for chunk in chunks(np.diff(self._offsets), _IDS_PER_CHUNK):
            offsets = self._offsets[chunk.start : chunk.stop + 1]
            token_ids = self.ids(int(offsets[0]), int(offsets[-1]))
            yield self._doc_ids[chunk], offsets[:-1], list_array(
                token_ids, offsets - offsets[0]
            )

    def _read(self, field_offset: int, count: int) -> np.ndarray:
        content = self._file.read_at(
            count * _FIELD_DTYPE.itemsize, field_offset * _FIELD_DTYPE.itemsize
        )
        return np.frombuffer(content, _FIELD_DTYPE)
