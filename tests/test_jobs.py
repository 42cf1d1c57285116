"""Check each job with exact output against its brute-force reference and any SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import duckdb
import pytest
from pyspark.sql.types import StructType

from scoreloom.jobs import sql
from scoreloom.jobs.catalogue import all_jobs
from scoreloom.runtime.session import HOT_GROUP_ROWS
from tests.brute_force.basics import index_by
from tests.building import NO_BROADCAST_CONF
from tests.comparing import collect_dicts
from tests.job_keys import JOB_COLUMNS

# Together, these jobs cover every input table and pipeline stage.
SAMPLE_DATA_JOBS = (
    "ingest_record_files",
    "resolve_entities",
    "model_roots",
    "card_fields",
    "fact_table",
    "results_view",
    "hierarchy_families",
    "families_dim",
    "suggest_aliases",
    "score_frontier",
    "benchmark_agreement",
    "backfill_score_history",
    "rank_uncertainty",
    "load_index_documents",
)

# Jobs that rank rows, compute medians or salt a join, and so have a separate path for skewed keys.
HOT_GROUP_JOBS = (
    "provenance_signals",
    "fact_table",
    "leaderboard_cells",
    "organisation_scores",
    "differing_setup_values",
    "comparison_index",
    "benchmark_agreement",
    "backfill_score_history",
    "rank_uncertainty",
)


@pytest.fixture(scope="module")
def outputs(request, spark, session_with, odd_dir, sample_dir):
    """Run the jobs for all selected tests concurrently, as a single job leaves most cores idle."""
    default_inputs = (
        session_with({"spark.sql.session.timeZone": "Asia/Kolkata"}),
        odd_dir,
    )
    inputs_by_test = {
        "test_sample_corpus": (spark, sample_dir),
        "test_hot_groups_without_broadcasts": (
            session_with({HOT_GROUP_ROWS: "2", **NO_BROADCAST_CONF}),
            odd_dir,
        ),
    }
    pool = ThreadPoolExecutor(6)

    def run_job(job, session, input_dir):
        result_df = all_jobs()[job](session, input_dir)
        return result_df.dtypes, collect_dicts(result_df)

    @cache
    def submit_job(job, session, input_dir):
        return pool.submit(run_job, job, session, input_dir)

    yield {
        item.name: submit_job(
            item.callspec.params["job"],
            *inputs_by_test.get(item.originalname, default_inputs)
        )
        for item in request.session.items
        if item.module is request.module
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(request, job, outputs):
    """Return a job's rows after checking that its columns match the declared schema exactly."""
    actual_dtypes, actual_rows = outputs[request.node.name].result()
    expected_schema = StructType.fromDDL(JOB_COLUMNS[job])
    assert actual_dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    return actual_rows


@pytest.mark.parametrize("job", ["setup_variants"])
def test_variant_keys_map_one_to_one_to_setups(job, rows, odd_expected):
    results_by_key = index_by(odd_expected.results, "record_path", "result_idx")
    pairs = {
        (
            row["variant_key"],
            results_by_key[row["record_path"], row["result_idx"]]["setup"],
        )
        for row in rows
    }
    keys, setups = map(set, zip(*pairs))
    assert len(pairs) == len(keys) == len(setups)


@pytest.mark.parametrize("job", ["nested_serving_views"])
def test_nested_views_have_expected_cell_counts(job, rows, odd_expected):
    assert {row["view_name"]: row["cell_count"] for row in rows} == {
        "nested/results_view": len(odd_expected.leaderboard_cells),
        "nested/models_view": len(odd_expected.leaderboard_cells),
        "nested/evals_view": sum(len(row["cells"]) for row in odd_expected.evals_view),
        "nested/organisation_scores": 0,
    }
