"""Streaming aggregation of incoming records by source and retrieval date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions import times
from scoreloom.operators.relational import aggregate, extend, project
from scoreloom.runtime import folders
from scoreloom.sinks.latest import UpsertTable
from scoreloom.sources.records import SourceFilter, validate_files
from scoreloom.streaming.merging import merge_into
from scoreloom.streaming.sources import TriggerConfig

LATE_AFTER_HOURS = 24


def aggregate_daily_counts(
    files: DataFrame, choice: SourceFilter = SourceFilter()
) -> DataFrame:
    """Count accepted files, their results and late files per source and UTC retrieval date."""
    accepted_df = project(
        validate_files(files, choice, stop_if_oversized=False).where("reason IS NULL"),
        "source_config",
        "modified_at",
        retrieved_at=times.instant("record.retrieved_timestamp"),
        results="size(record.evaluation_results)",
    )
    delay_micros = "unix_micros(modified_at) - unix_micros(retrieved_at)"
    return aggregate(
        extend(accepted_df, retrieval_day=times.to_utc_date("retrieved_at")),
        ["source_config", "retrieval_day"],
        record_count="count(*)",
        result_count="sum(results)",
        late_count=f"count_if({delay_micros} > {LATE_AFTER_HOURS * 3_600_000_000})",
    )


def daily_activity_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table that stores the output of ``aggregate_daily_counts``.

    A day's counts only increase, so ``record_count`` serves as the version column.
    """
    return UpsertTable(
        spark,
        folders.join(folder, "daily_activity"),
        schema="source_config string, retrieval_day date,"
        " record_count bigint, result_count bigint, late_count bigint",
        keys=("source_config", "retrieval_day"),
        version=("record_count",),
    )


def monitor(
    files: DataFrame,
    folder: str,
    pace: TriggerConfig = TriggerConfig(),
    choice: SourceFilter = SourceFilter(),
) -> StreamingQuery:
    """Start a query that upserts daily counts from a stream of files into ``daily_activity_table``.

    Files can arrive months late and must still be counted, so there is no watermark. The state
    holds one row per source and day.
    """
    writer = merge_into(
        aggregate_daily_counts(files, choice),
        daily_activity_table(files.sparkSession, folder),
    )
    return pace.start(writer, folders.join(folder, "checkpoint"))
