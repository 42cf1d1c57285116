"""Streaming ingestion that validates and loads record files as they arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scoreloom.operators.relational import aggregate, project, union_by_name
from scoreloom.runtime import folders
from scoreloom.sinks.replacing import write_and_rename
from scoreloom.sinks.tables import table_writer
from scoreloom.sources import records
from scoreloom.sources.files import read_or_empty
from scoreloom.sources.records import SourceFilter
from scoreloom.sources.schema import RECORD_SCHEMA
from scoreloom.streaming.sources import TriggerConfig


@dataclass(frozen=True)
class IngestSink:
    """A sink that writes a table of accepted records and a quarantine table of rejected files.

    Both tables are partitioned by micro-batch, which makes writes idempotent: a batch replayed
    after a crash overwrites its own partition, so no file is counted twice.
    """

    spark: SparkSession
    folder: str

    def start(
        self,
        files: DataFrame,
        pace: TriggerConfig = TriggerConfig(),
        choice: SourceFilter = SourceFilter(),
    ) -> StreamingQuery:
        """Start the ingest query. Oversized files are quarantined, or they would fail every restart."""
        loaded_df = records.load_files(files, choice, stop_if_oversized=False)
        writer = loaded_df.writeStream.foreachBatch(self.write_batch)
        return pace.start(writer, folders.join(self.folder, "checkpoint"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            outputs = {
                "accepted": records.select_accepted_records(batch_df, "modified_at"),
                "quarantine": records.rejected_files(batch_df, "modified_at"),
            }
            for table_name, df in outputs.items():
                partition_path = folders.join(
                    self.folder, table_name, f"batch={batch_id}"
                )
                if folders.exists(self.spark, partition_path):
                    write_and_rename(
                        self.spark, partition_path, table_writer(df).parquet
                    )
                else:
                    table_writer(df).parquet(partition_path)
        finally:
            batch_df.unpersist()

    def accepted(self) -> DataFrame:
        schema = StructType(list(RECORD_SCHEMA)).add("modified_at", "timestamp")
        return read_or_empty(self.spark, folders.join(self.folder, "accepted"), schema)

    def quarantine(self) -> DataFrame:
        schema = f"{records.REJECTED_SCHEMA}, modified_at timestamp"
        return read_or_empty(
            self.spark, folders.join(self.folder, "quarantine"), schema
        )

    def totals(self) -> DataFrame:
        """Summarize the files ingested so far by source and status."""
        accepted_df = project(
            self.accepted(),
            "source_config",
            "modified_at",
            file_path="record_path",
            status="'accepted'",
            results="size(evaluation_results.evaluation_name)",
        )
        return aggregate(
            union_by_name(accepted_df, self.quarantine()),
            ["source_config", "status"],
            file_count="count(*)",
            result_count="coalesce(sum(results), 0)",
            first_path="min(file_path)",
            last_modified="max(modified_at)",
        )
