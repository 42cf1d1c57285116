"""Incremental batch and streaming jobs.

The streaming jobs process all available data and then stop. Rerunning with the same ``output_dir``
resumes from the checkpoint. Use ``scoreloom.streaming`` to run them continuously.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs.common import resolve_output_dir, select_columns
from scoreloom.operators import leaderboards
from scoreloom.operators.relational import extend, lookup
from scoreloom.plans.delivery import IngestBatch
from scoreloom.plans.details import CELLS
from scoreloom.plans.serving import Serving
from scoreloom.runtime.scratch import store
from scoreloom.runtime.threads import run_concurrently
from scoreloom.sources import records
from scoreloom.streaming import activity, latest_results
from scoreloom.streaming.ingest import IngestSink
from scoreloom.streaming.sources import (
    TriggerConfig,
    run_record_file_stream,
    stream_records,
)


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate and ingest new record files exactly once, and count them by source and status."""
    sink = IngestSink(spark, resolve_output_dir(spark, output_dir))
    run_record_file_stream(
        spark, data_dir, sink.folder, pace, partial(sink.start, pace=pace)
    )
    return sink.totals()


def stream_latest_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the latest report for each result from a stream of out-of-order records."""
    output_path = resolve_output_dir(spark, output_dir)
    latest_results.start_latest_results_stream(
        stream_records(spark, data_dir, pace), output_path, pace
    ).awaitTermination()
    return latest_results.latest_results(spark, output_path).read()


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count streamed records by source and retrieval date (event time), including late arrivals."""
    output_path = resolve_output_dir(spark, output_dir)
    monitor = partial(activity.monitor, folder=output_path, pace=pace)
    run_record_file_stream(spark, data_dir, output_path, pace, monitor)
    return activity.daily_activity_table(spark, output_path).read()


def upsert_new_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of record files into the latest-results table without a full rebuild.

    If the table does not exist, it is first initialised from the record table. Returns the merged
    table with an ``action`` column describing how the batch affected each row.
    """
    table = latest_results.latest_results(spark, resolve_output_dir(spark, output_dir))
    new_records = records.select_accepted_records(
        records.load_files(IngestBatch(spark, data_dir).files)
    )

    def create_table_if_missing() -> None:
        if not table.exists():
            table.merge(
                latest_results.extract_reports(records.read_records(spark, data_dir))
            )

    _, reports = run_concurrently(
        spark,
        create_table_if_missing,
        lambda: store(latest_results.extract_reports(new_records), "delivered_reports"),
    )
    merge_actions = store(table.compare(reports), "merge_actions")
    table.merge(merge_actions.where("action <> 'stale'").drop("action"))
    merged = lookup(
        table.read(), merge_actions.select(*table.keys, "action"), table.keys
    )
    return select_columns(
        extend(merged, action="coalesce(action, 'untouched')"),
        "evaluation_id result_idx record_path retrieved_timestamp score action",
    )


def leaderboard_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the leaderboards before and after a batch: additions, removals, scores and positions."""
    before = Serving.open(spark, data_dir, CELLS)
    after = Serving(before.corpus.after(IngestBatch(spark, data_dir)))
    old_ranks, new_ranks = run_concurrently(
        spark, lambda: before.ranked_cells, lambda: after.ranked_cells
    )
    return leaderboards.diff_rankings(old_ranks, new_ranks)
