"""Shared helpers for jobs."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.plans.snapshots import Snapshot, SnapshotId
from scoreloom.runtime.scratch import new_scratch_path

# The default snapshot ID is fixed so that reruns are reproducible.
DEFAULT_SNAPSHOT_ID = "2026-07-01T00:00:00Z"


def select_columns(df: DataFrame, columns: str) -> DataFrame:
    """Select the columns listed in a whitespace-separated string."""
    return df.selectExpr(*columns.split())


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "output")


def output_snapshot(
    spark: SparkSession, output_dir: str | None, snapshot_id: str
) -> Snapshot:
    return Snapshot(
        spark, resolve_output_dir(spark, output_dir), SnapshotId.parse(snapshot_id)
    )
