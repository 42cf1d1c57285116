"""Maintain the latest report of each result, even when records arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scoreloom.operators.results import result_rows
from scoreloom.runtime import folders
from scoreloom.sinks.latest import UpsertTable
from scoreloom.streaming.merging import merge_into
from scoreloom.streaming.sources import TriggerConfig

REPORT_KEY = ("evaluation_id", "result_idx")

_REPORT_COLUMNS = {
    "evaluation_id": "string",
    "result_idx": "int",
    "record_path": "string",
    "retrieved_timestamp": "string",
    "model_raw": "string",
    "evaluation_name": "string",
    "score": "double",
}


def extract_reports(records: DataFrame) -> DataFrame:
    """Return the results eligible for upsert: those with an evaluation id and a score."""
    return result_rows(records, _REPORT_COLUMNS).where(
        "evaluation_id <> '' AND score IS NOT NULL"
    )


def latest_results(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table that stores the most recently retrieved report of each result."""
    return UpsertTable(
        spark,
        folders.join(folder, "latest_results"),
        schema=", ".join(
            f"{name} {data_type}" for name, data_type in _REPORT_COLUMNS.items()
        ),
        keys=REPORT_KEY,
        version=("retrieved_timestamp", "record_path"),
    )


def start_latest_results_stream(
    records: DataFrame, folder: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a query that upserts a stream of records into ``latest_results``.

    The target table is the only state, so no watermark is needed and late data is never dropped.
    """
    table = latest_results(records.sparkSession, folder)
    return pace.start(
        merge_into(extract_reports(records), table), folders.join(folder, "checkpoint")
    )
