"""All URLs in this file are synthetic test data."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm import jobs, sql
from scoreloom.llm.markov import MarkovConfig, train_markov_model
from scoreloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from tests.llm.corpora import (
    query_duckdb_multiset,
    has_clashing_columns,
    get_physical_plan,
    table,
)

WORDS_BY_VERDICT = {
    ALLOW: "library museum science garden history journal college weather recipes".split(),
    BLOCK: "casino jackpot pills winner bonus xxx cheap4u free777 crypto".split(),
}
BOUNDARY_SYMBOL = -1


def make_urls_df(spark, rows):
    return table(spark, {"url": pa.string(), "verdict": pa.string()}, list(rows))


def generate_labelled_urls(seed, urls_per_verdict, own_share=1.0):
    """Generate (url, verdict) pairs.

    Each word comes from the URL's own verdict vocabulary with probability `own_share`, and
    otherwise from a randomly chosen vocabulary.
    """
    rng = random.Random(seed)

    def pick_word(verdict):
        return rng.choice(
            WORDS_BY_VERDICT[
                verdict if rng.random() < own_share else rng.choice([*WORDS_BY_VERDICT])
            ]
        )

    return [
        (
            f"https://{pick_word(v)}-{pick_word(v)}.example/{pick_word(v)}/{rng.randrange(10**4)}",
            v,
        )
        for v in [*WORDS_BY_VERDICT] * urls_per_verdict
    ]


def reference_log_likelihood(text, corpus, config):
    def iter_transitions(content):
        symbols = [BOUNDARY_SYMBOL] * config.highest + [*content, BOUNDARY_SYMBOL]
        for i in range(config.highest, len(symbols)):
            yield [
                tuple(symbols[i - n : i]) for n in range(config.highest + 1)
            ], symbols[i]

    counts_by_context = defaultdict(Counter)
    for contexts, symbol in (
        transition for content in corpus for transition in iter_transitions(content)
    ):
        for context in contexts:
            counts_by_context[context][symbol] += 1
    min_count = config.min_share * counts_by_context[()].total()
    log_likelihood = 0
    for contexts, symbol in iter_transitions(text):
        probability = 1 / 257
        for counts in filter(None, map(counts_by_context.get, contexts)):
            backoff_mass = len(counts) + sum(
                n for n in counts.values() if n < min_count
            )
            symbol_count = counts[symbol] if counts[symbol] >= min_count else 0
            probability = (symbol_count + backoff_mass * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(make_urls_df(spark, generate_labelled_urls(0, 400)))


@pytest.mark.parametrize(
    "orders", [MarkovConfig(), MarkovConfig(0), MarkovConfig(6, min_share=0.005)]
)
def test_log_likelihoods_match_reference_implementation(spark, orders):
    corpus = [url.encode() for url, _ in generate_labelled_urls(1, 30)] + [
        b"",
        b"\x00\xff",
        "é漢".encode(),
    ]
    markov_model = train_markov_model(
        table(spark, {"content": pa.binary()}, [*zip(corpus)]), orders
    )
    texts = [*corpus[-5:], b"https://unseen.example/?q=1", b"casino/" * 40_000]
    expected = [reference_log_likelihood(text, corpus, orders) for text in texts]
    assert markov_model.log_likelihoods(pa.array(texts)) == pytest.approx(expected)
    assert len(markov_model.shares.keys) <= (orders.highest + 1) / orders.min_share + 1


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "x://com/de/\n1": ("com", "/de/\n1", "com/de/", BLOCK),
        "http://example.org?to=/es/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "http://É.net/a#http://b.com/de/": ("É.net", "/a", None, None),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = apply_rules(
        make_urls_df(spark, ((url, "?") for url in expected)), jobs.URL_RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert all(map(has_clashing_columns, rows))


def test_rule_ties_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule(BLOCK, "b", "/xy"),
        UrlRule(ALLOW, "A.b", "/"),
        UrlRule(ALLOW, "c"),
        UrlRule(BLOCK, "c"),
    ]
    rows = apply_rules(
        make_urls_df(spark, [("x://a.b/xy", None), ("x://c", None)]), rules
    ).collect()
    assert {row.host: row.verdict for row in rows} == {"a.b": ALLOW, "c": BLOCK}


def test_classifies_unseen_urls_accurately(spark, model):
    labels = dict(generate_labelled_urls(2, 300))
    rows = classify_urls(make_urls_df(spark, labels.items()), [], model).collect()
    assert np.mean([row.verdict == labels[row.url] for row in rows]) > 0.99


def test_probabilities_are_calibrated_when_classes_overlap(spark):
    noisy_model = train_url_model(
        make_urls_df(spark, generate_labelled_urls(3, 4000, own_share=0.5))
    )
    holdout_df = make_urls_df(
        spark, generate_labelled_urls(4, 3000, own_share=0.5)
    ).selectExpr("url", "verdict AS truth")
    predictions = classify_urls(holdout_df, [], noisy_model).toPandas()
    bins = predictions.assign(blocked=predictions.truth == BLOCK).groupby(
        predictions.block_probability // 0.25
    )
    assert len(bins) == 4
    assert np.allclose(bins.blocked.mean(), bins.block_probability.mean(), atol=0.06)
    assert (
        predictions.truth[predictions.verdict == BLOCK] == BLOCK
    ).mean() > noisy_model.threshold


def test_classifies_edge_case_urls_and_rules_override_model(spark, model):
    spam_prefix = "https://casino-pills.example/"
    expected = {
        None: ALLOW,
        "": ALLOW,
        spam_prefix + "bonus/1": BLOCK,
        spam_prefix + "jackpot/1": ALLOW,
        "https://library-museum.example/" + "casino-jackpot.example/" * 20_000: BLOCK,
    }
    pages_df = make_urls_df(spark, [(url, None) for url in expected] * 2)
    rows = classify_urls(
        pages_df, [UrlRule(ALLOW, "example", "/jackpot")], model
    ).collect()
    assert Counter((row.url, row.verdict) for row in rows) == Counter(
        [*expected.items()] * 2
    )
    assert all((row.block_probability is None) == (not row.url) for row in rows)
    assert all(map(has_clashing_columns, rows))
    assert classify_urls(make_urls_df(spark, []), [], model).collect() == []

    neutral_model = replace(model, slope=0.0, intercept=0.0, threshold=0.5)
    assert {
        row.verdict for row in classify_urls(pages_df, [], neutral_model).collect()
    } == {ALLOW}


def test_training_ignores_duplicate_and_unlabelled_rows(spark, model):
    rows = generate_labelled_urls(0, 400)
    rows += [rows[0]] * 3000 + [
        (None, BLOCK),
        ("", ALLOW),
        ("x://y", None),
        ("x://z", "maybe"),
    ]
    retrained_model = train_url_model(make_urls_df(spark, rows[::-1]))
    assert (retrained_model.slope, retrained_model.intercept) == (
        model.slope,
        model.intercept,
    )


@pytest.mark.parametrize("verdicts", [(), (BLOCK,)])
def test_blocks_nothing_when_training_data_lacks_a_class(spark, verdicts):
    rows = generate_labelled_urls(5, 40)
    degenerate_model = train_url_model(
        make_urls_df(spark, (row for row in rows if row[1] in verdicts))
    )
    predictions = classify_urls(
        make_urls_df(spark, rows), [], degenerate_model
    ).collect()
    assert {row.verdict for row in predictions} == {ALLOW}


def test_job_applies_rules_and_classifies_unmatched_urls(spark, sample_dir):
    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    rows = verdicts_df.collect()
    rule_verdicts = Counter((*row[:4], row.rule and row.verdict) for row in rows)
    assert rule_verdicts == query_duckdb_multiset(
        sql.URL_RULE_VERDICTS, sample_dir, "pages"
    )
    assert {row.verdict for row in rows} == {ALLOW, BLOCK}
    assert "Exchange" not in get_physical_plan(
        verdicts_df
    ) and "html" not in get_physical_plan(verdicts_df)
