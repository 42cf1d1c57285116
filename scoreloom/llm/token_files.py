"""Read and write a tokenized corpus as binary training files (see ``token_shards`` for the format).

    FOLDER/shard-00000-<uuid>.s8b   one file per doc_id range partition
    FOLDER/manifest/                Parquet: shard, file, n_documents, n_tokens, start

Each task attempt writes to a unique file name, and only files listed in the manifest are committed.
A lost executor leaves at worst an orphaned file, and a folder without a manifest is incomplete.
"""

import math
import uuid
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from scoreloom.errors import InputError
from scoreloom.llm.arrays import (
    chunks,
    value_lengths,
    list_array,
    lengths_to_offsets,
    uint32_bytes,
)
from scoreloom.llm.frames import TEXT_BYTES, checkpoint
from scoreloom.llm.token_shards import ShardReader, ShardWriter
from scoreloom.operators.relational import aggregate, extend, project
from scoreloom.runtime import folders
from scoreloom.runtime.workers import Batches, map_batches, open_filesystem
from scoreloom.sources.files import read_parquet

EncodeFn = Callable[[pa.BinaryArray], pa.ListArray]

SHARD_BYTES = 256 << 20

_MANIFEST_NAME = "manifest"
_MIN_SHARD_BYTES = 256 << 10
_TEXT_BYTES_PER_BATCH = 16 << 20
_IDS_PER_BATCH = 1 << 20
_SHARD_SCHEMA = "shard long, file string, n_documents long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    encode: EncodeFn,
    end_id: int | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each full text and write the token ids to a new folder, sorted by ``doc_id``.

    ``encode`` is the method of a ``LibraryEncoder`` or a ``ByteLevelBpe``. If given, ``end_id`` is
    appended to each document as its EOS token. Null texts are treated as empty, and null ids sort
    first. Rows with the same id are all written, ordered by text hash. Empty input produces an
    empty manifest.

    The shard count is chosen so that shards average at most ``shard_bytes`` of input text.
    """
    spark = docs.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    texts = project(docs, doc_id="bigint(doc_id)", content=TEXT_BYTES)
    sort_keys = ["doc_id", "tie_break"]
    sorted_texts = (
        extend(texts, tie_break="xxhash64(content)")
        .repartitionByRange(_compute_shard_count(texts, shard_bytes), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_fn = partial(
        _write_shard,
        folder=folders.qualified_uri(spark, folder),
        encode=encode,
        end_id=end_id,
    )
    shards = checkpoint(
        map_batches(sorted_texts, write_fn, _SHARD_SCHEMA), "token_shards"
    )
    # The unpartitioned window is cheap because there is only one row per shard.
    manifest = extend(shards, start="sum(n_tokens) OVER (ORDER BY shard) - n_tokens")
    manifest.write.parquet(folders.join(folder, _MANIFEST_NAME))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed folder. ``start`` is each file's global token offset."""
    manifest_path = folders.join(folder, _MANIFEST_NAME)
    if not folders.is_complete(spark, manifest_path):
        raise InputError(f"{folder} holds no finished token files")
    return read_parquet(spark, manifest_path, f"{_SHARD_SCHEMA}, start long")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset) and ``token_ids`` for each document.

    With ``as_bytes``, ``token_ids`` is a binary column of little-endian uint32s instead of an array.
    """
    manifest = read_manifest(spark, folder)
    return map_batches(
        manifest.repartition(max(1, manifest.count())),
        partial(
            _read_shards, folder=folders.qualified_uri(spark, folder), as_bytes=as_bytes
        ),
        f"doc_id long, start long, token_ids {'binary' if as_bytes else 'array<long>'}",
    )


def _compute_shard_count(texts: DataFrame, shard_bytes: int) -> int:
    """Compute the shard count from the text size. Small corpora get extra shards for parallelism."""
    n_bytes = aggregate(texts, [], n="nvl(sum(length(content)), 0)").first().n
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    min_shards = min(shuffle_partitions, math.ceil(n_bytes / _MIN_SHARD_BYTES))
    return max(1, min_shards, math.ceil(n_bytes / shard_bytes))


def _write_shard(
    batches: Batches, folder: str, encode: EncodeFn, end_id: int | None
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:05d}-{uuid.uuid4().hex[:12]}.s8b"
    fs = open_filesystem(folder)
    fs.base_fs.create_dir(fs.base_path)
    with fs.open_output_stream(file_name) as stream:
        writer = ShardWriter(stream)
        for batch in _coalesce_batches(chain([first_batch], batches)):
            token_ids = encode(batch["content"])
            for chunk in chunks(value_lengths(token_ids), _IDS_PER_BATCH):
                writer.add(
                    batch["doc_id"][chunk], _append_eos_token(token_ids[chunk], end_id)
                )
        n_documents, n_tokens = writer.finish()
    entry = dict(
        shard=shard_id, file=file_name, n_documents=n_documents, n_tokens=n_tokens
    )
    yield pa.RecordBatch.from_pylist([entry])


def _coalesce_batches(batches: Batches) -> Batches:
    """Combine small batches, since larger ones give the encoder more repeated words to reuse."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= _TEXT_BYTES_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _append_eos_token(token_ids: pa.ListArray, end_id: int | None) -> pa.ListArray:
    if end_id is None:
        return token_ids
    lengths = value_lengths(token_ids)
    flat_ids = token_ids.flatten().to_numpy().astype(np.int64)
    return list_array(
        np.insert(flat_ids, np.cumsum(lengths), end_id), lengths_to_offsets(lengths + 1)
    )


def _read_shards(batches: Batches, folder: str, as_bytes: bool) -> Batches:
    fs = open_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(entry["file"]) as file:
            for doc_ids, starts, token_ids in ShardReader(file).documents():
                token_ids = uint32_bytes(token_ids) if as_bytes else token_ids
                columns = dict(
                    doc_id=doc_ids, start=starts + entry["start"], token_ids=token_ids
                )
                yield pa.record_batch(columns)
