import pytest

from scoreloom.llm.key_filter import KEY_FILTER_BYTES_CONF, KeyFilter
from scoreloom.operators.relational import extend
from tests.llm.corpora import collect_multiset, get_physical_plan, uses_python_udf


def make_keys_df(spark, n):
    return spark.range(n).selectExpr("nullif(id, 0) AS key")


@pytest.mark.parametrize("most_bytes, most_false", [(1 << 20, 0.01), (2048, 0.2)])
def test_no_false_negatives_and_bounded_false_positive_rate(
    session_with, most_bytes, most_false
):
    spark = session_with({KEY_FILTER_BYTES_CONF: most_bytes})
    key_filter = KeyFilter.of(make_keys_df(spark, 4000), ["key"])
    candidates_df = key_filter.candidates(make_keys_df(spark, 44_000))
    matched_keys = {row.key for row in candidates_df.collect()}
    assert (
        matched_keys >= {None, *range(1, 4000)}
        and len(matched_keys) - 4000 < most_false * 40_000
    )
    assert (
        8 * sum(len(page._words) for page in key_filter.pages.collect()) <= most_bytes
    )
    assert "hashpartitioning" not in get_physical_plan(
        candidates_df
    ) and not uses_python_udf(candidates_df)


@pytest.mark.parametrize(
    "n_keys, most_bytes, n_seen", [(0, 512, 0), (9, 512, 18), (9, 0, 200)]
)
def test_on_candidates_returns_each_row_exactly_once(
    session_with, n_keys, most_bytes, n_seen
):
    spark = session_with({KEY_FILTER_BYTES_CONF: most_bytes})
    df = make_keys_df(spark, 100).union(make_keys_df(spark, 100))
    key_filter = KeyFilter.of(make_keys_df(spark, n_keys), ["key"])
    marked_df = key_filter.on_candidates(
        df, lambda candidates_df: extend(candidates_df, seen="true")
    )
    assert collect_multiset(marked_df, "key") == collect_multiset(df)
    assert marked_df.where("seen").count() == n_seen


def test_skips_building_filter_that_would_saturate(session_with):
    spark = session_with({KEY_FILTER_BYTES_CONF: 512})
    assert KeyFilter.of(make_keys_df(spark, 5000), ["key"]).pages is None
