"""A streaming upsert sink for tables that keep the latest row per key."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from scoreloom.sinks.latest import UpsertTable


def merge_into(stream_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch into the table.

    The write is idempotent because a replayed batch contains no newer versions.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        replace(table, spark=batch_df.sparkSession).merge(batch_df)

    return stream_df.writeStream.outputMode("update").foreachBatch(merge_batch)
