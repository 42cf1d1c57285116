"""Repartition rows by shuffling them as compressed Arrow batches.

A regular shuffle compresses only a few rows at a time, so wide rows take many times their size on
disk. Columnar compression keeps the shuffle close to that size.

Each packed batch costs a few milliseconds regardless of its row count. Each task therefore emits a
limited number of batches, and very high partition counts use a two-stage shuffle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.functions.sql import Sql
from scoreloom.operators.relational import project
from scoreloom.runtime.workers import Batches, map_batches

# Bytes a task buffers before it emits one packed batch per target partition.
_CHUNK_BYTES = 16 << 20
_MOST_DIRECT_TARGETS = 256


def repartition_packed(rows: DataFrame, count: int, partition_expr: Sql) -> DataFrame:
    """Repartition into ``count`` partitions, using ``partition_expr`` as the partition ID."""
    if count > _MOST_DIRECT_TARGETS:
        # Group partitions into blocks. Each task routes through one partition of each block.
        block_size = math.isqrt(count)
        intermediate_expr = f"({partition_expr}) DIV {block_size} * {block_size} + spark_partition_id() % {block_size}"
        rows = _shuffle_packed(
            rows, math.ceil(count / block_size) * block_size, intermediate_expr
        )
    return _shuffle_packed(rows, count, partition_expr)


def _shuffle_packed(rows: DataFrame, count: int, partition_expr: Sql) -> DataFrame:
    tagged_df = project(rows, "*", _partition=f"int({partition_expr})")
    packed_df = map_batches(tagged_df, _pack, "target int, content binary")
    return map_batches(packed_df.repartitionById(count, "target"), _unpack, rows.schema)


def _chunk_batches(batches: Batches) -> Iterator[pa.Table]:
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.get_total_buffer_size()
        if n_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _pack(batches: Batches) -> Batches:
    for chunk in _chunk_batches(batches):
        sorted_chunk = chunk.sort_by("_partition")
        partition_ids, offsets, sizes = np.unique(
            sorted_chunk["_partition"].to_numpy(), return_index=True, return_counts=True
        )
        rows = sorted_chunk.drop_columns("_partition")
        payloads = [
            _serialize_batch(rows.slice(offset, size))
            for offset, size in zip(offsets, sizes)
        ]
        yield pa.record_batch(
            {"target": partition_ids, "content": pa.array(payloads, pa.binary())}
        )


def _serialize_batch(rows: pa.Table) -> bytes:
    # Dictionary-encode strings: their increasing offsets compress poorly, unlike dictionary indices.
    arrays = (column.combine_chunks() for column in rows.columns)
    encoded = [
        a.dictionary_encode() if pa.types.is_string(a.type) else a for a in arrays
    ]
    fields = [field.with_type(array.type) for field, array in zip(rows.schema, encoded)]
    batch = pa.record_batch(encoded, schema=pa.schema(fields))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return pa.compress(sink.getvalue(), "zstd", asbytes=True)


def _deserialize_batch(content: pa.BinaryScalar) -> pa.RecordBatch:
    [batch] = pa.ipc.open_stream(
        pa.input_stream(content.as_buffer(), compression="zstd")
    )
    decoded = [
        a.dictionary_decode() if pa.types.is_dictionary(a.type) else a
        for a in batch.columns
    ]
    fields = [
        field.with_type(array.type) for field, array in zip(batch.schema, decoded)
    ]
    return pa.record_batch(decoded, schema=pa.schema(fields))


def _unpack(batches: Batches) -> Batches:
    for batch in batches:
        yield from map(_deserialize_batch, batch["content"])
