"""Jobs that each write a single dimension table to a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs.common import DEFAULT_SNAPSHOT_ID, output_snapshot, select_columns
from scoreloom.plans.corpus import Corpus
from scoreloom.plans.details import DOCUMENTATION, MODEL_NAMES, SOURCE


def benchmarks_dim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write one row per composite and benchmark, with its family, category and card fields."""
    dim_df = Corpus.open(spark, data_dir, DOCUMENTATION).benchmarks_dim
    return select_columns(
        output_snapshot(spark, output_dir, snapshot_id).write("benchmarks_dim", dim_df),
        """composite_slug benchmark_key has_facts display_name parent_id is_slice family_id category
        has_card domains languages tasks flagged_count card_missing_count""",
    )


def composites_dim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write one row per active composite, with its sources and leaderboard count."""
    dim_df = Corpus.open(spark, data_dir, SOURCE).composites_dim
    written = output_snapshot(spark, output_dir, snapshot_id).write(
        "composites_dim", dim_df
    )
    return written.drop("snapshot_id")


def families_dim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write one row per benchmark family, listing the members that have facts."""
    dim_df = Corpus.open(spark, data_dir, ["benchmark_id"]).families_dim
    written = output_snapshot(spark, output_dir, snapshot_id).write(
        "families_dim", dim_df
    )
    return written.drop("snapshot_id")


def models_dim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
) -> DataFrame:
    """Write one row per root model, with its raw IDs, variants, registry entry and organisation."""
    dim_df = Corpus.open(spark, data_dir, MODEL_NAMES).models_dim
    return select_columns(
        output_snapshot(spark, output_dir, snapshot_id).write("models_dim", dim_df),
        """model_key model_id display_name raw_model_ids leaf_model_ids variant_keys family
        params_billions open_weights input_modalities review_status developer org_kind
        org_parent_id""",
    )
