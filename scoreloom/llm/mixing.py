"""Mix data sources according to target weights.

Each source gets a word budget, filled with as many full epochs as fit and then with documents in
hash order, truncated at the exact word where the budget ends. A source's hash range is partitioned
across tasks, so a single source can be as large as the corpus. Only keys and sizes are sorted;
documents are selected by comparing their key with their source's cutoff key.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, when

from scoreloom.functions.sql import Sql, matches, quote
from scoreloom.llm.frames import (
    checkpoint,
    complex_literal,
    unnest_input_columns,
    nest_input_columns,
)
from scoreloom.llm.prefix_sums import (
    window_prefix_sum,
    with_global_index,
    with_prefix_sum,
)
from scoreloom.operators.relational import aggregate, extend, lookup, project
from scoreloom.operators.skew import HotKeys
from scoreloom.runtime.session import hot_group_rows

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_END = f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])"

WORD_COUNT = f"bigint(regexp_count(coalesce(string(text), ''), {quote(f'[^{_WHITESPACE_CHARS}]+')}))"

_RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class MixConfig:
    """``scale`` is the mix size relative to the corpus; ``max_epochs`` caps document repetition."""

    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.scale < math.inf and 0 <= self.max_epochs < math.inf):
            raise ValueError("scale and max_epochs must be finite and not negative")


def assign_cyclic_weights(docs_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources in code-point order, with the null source last."""
    sources_df = extend(docs_df.select("source").distinct(), is_null="source IS NULL")
    weight = f"{complex_literal(list(weights), 'array<double>')}[int(position % {len(weights)})]"
    return project(
        with_global_index(sources_df, ["is_null", "source"]), "source", weight=weight
    )


def plan_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    config: MixConfig = MixConfig(),
    size_expr: Sql = WORD_COUNT,
) -> DataFrame:
    """Compute how much of each document the mix includes, without shuffling any text.

    Returns ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, and
    ``taken``, which includes repeats. Each source contributes its target rounded to an integer.

    ``weights_df`` has the columns ``source`` and ``weight``. A source without a positive weight
    contributes nothing, and null is treated as a regular source. Targets are capped at
    ``max_epochs`` times the source size and the excess is redistributed, so the mix is smaller than
    requested only if every source is capped. ``size_expr`` may count units other than words, such
    as tokens. Null or empty text has size 0 and is never included. Duplicate rows are counted
    separately. Empty input gives empty output.
    """
    partial_epoch_size = "least(size, greatest(0L, rest - sum_before))"
    plan_df = extend(
        _build_plan(docs_df, weights_df, config, size_expr),
        taken=f"size * epochs + {partial_epoch_size}",
    )
    return plan_df.select(
        "doc_id", "origin.source", "size", "source_size", "target", "taken"
    )


def build_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    config: MixConfig = MixConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, repeating each document once per epoch.

    The copy at a source's budget cutoff is truncated after the last word that fits, and its
    ``length_column``, if given, is set to the remaining character count. As long as the source
    table is small enough to broadcast, only the documents at the cutoffs are shuffled.
    """
    cutoffs_df = checkpoint(
        _find_budget_cutoffs(_build_plan(docs_df, weights_df, config, WORD_COUNT)),
        "source_cuts",
    )
    keyed_df = nest_input_columns(
        docs_df.where(matches("string(text)", f"[^{_WHITESPACE_CHARS}]")),
        **_ordering_columns(config),
    )
    hot_keys = HotKeys.of_lookup(cutoffs_df, ["origin"], matches="n_documents")
    joined_df = hot_keys.lookup(keyed_df, cutoffs_df, row_key=["key"])
    n_full_copies = "int(epochs) + IF(key < cut_key, 1, 0)"
    full_copies_df = project(
        joined_df, "input", epoch=f"explode(array_repeat(0, {n_full_copies}))"
    )
    # A plain equality would become a join key, preventing the two branches from sharing a shuffle.
    cutoff_copies_df = _build_cutoff_copies(
        joined_df.where("(key ^ cut_key) = 0"), length_column
    )
    return unnest_input_columns(
        full_copies_df.select("input").unionByName(cutoff_copies_df)
    )


def _ordering_columns(config: MixConfig) -> dict[str, Sql]:
    # Wrapping the source in a struct makes equality null-safe, so joins and windows share a shuffle.
    return dict(origin="struct(source)", key=f"xxhash64({config.seed}L, doc_id, text)")


def _find_budget_cutoffs(plan_df: DataFrame) -> DataFrame:
    """Return each source's cutoff key and the word budget remaining for rows with that key."""
    cutoffs_df = aggregate(
        plan_df,
        ["origin", "epochs"],
        n_documents="count(*)",
        cut="max(IF(sum_before <= rest, struct(key, rest - sum_before AS words), NULL))",
    )
    return extend(cutoffs_df, cut_key="cut.key", cut_words="cut.words").drop("cut")


def _build_cutoff_copies(
    cutoff_docs_df: DataFrame, length_column: str | None
) -> DataFrame:
    """Fit each source's cutoff document and its duplicates into the last epoch's remaining budget."""
    sized_df = extend(extend(cutoff_docs_df, text="input.text"), size=WORD_COUNT).drop(
        "text"
    )
    words_used = window_prefix_sum(
        "size", ["origin"], ["input.doc_id", "size", "xxhash64(string(input))"]
    )
    selected_df = extend(
        sized_df, words=f"least(size, cut_words - {words_used})"
    ).where("words > 0")
    truncated_text = expr(
        f"array_join(slice(split(input.text, {quote(_WORD_END)}), 1, int(words)), '')"
    )
    truncated_row = col("input").withField("text", truncated_text)
    if length_column is not None:
        truncated_row = truncated_row.withField(length_column, length(truncated_text))
    return selected_df.select(
        when(expr("words < size"), truncated_row)
        .otherwise(selected_df.input)
        .alias("input")
    )


def _build_plan(
    docs_df: DataFrame, weights_df: DataFrame, config: MixConfig, size_expr: Sql
) -> DataFrame:
    """Return each document's key, size, source budget and prefix sum ``sum_before`` in key order."""
    spark = docs_df.sparkSession
    projected_df = project(
        docs_df,
        "doc_id",
        **_ordering_columns(config),
        size=f"coalesce(bigint({size_expr}), 0L)",
    )
    doc_sizes_df = checkpoint(projected_df, "document_sizes")
    n_ranges = max(
        _RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(doc_sizes_df.count() / hot_group_rows(spark)),
    )
    bucketed_df = extend(
        doc_sizes_df, key_range=f"shiftright(key, {64 - n_ranges.bit_length()})"
    )
    range_sizes_df = aggregate(
        bucketed_df, ["origin", "key_range"], range_size="sum(size)"
    )
    range_budgets_df = lookup(
        range_sizes_df,
        _allocate_source_budgets(doc_sizes_df, weights_df, config),
        ["origin"],
    )
    return with_prefix_sum(
        bucketed_df,
        range_budgets_df,
        "size",
        ["origin"],
        order=["key", "doc_id", "size"],
    )


def _allocate_source_budgets(
    doc_sizes_df: DataFrame, weights_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the mix size across sources by water-filling: proportional to weight, up to a cap.

    Each budget is split into full ``epochs`` and a remainder, ``rest``, smaller than one epoch.
    """
    source_weights_df = aggregate(
        project(weights_df, "weight", origin="struct(source)"),
        ["origin"],
        weight="sum(weight)",
    )
    source_sizes_df = aggregate(doc_sizes_df, ["origin"], source_size="sum(size)")
    sources_df = extend(
        lookup(source_sizes_df, source_weights_df, ["origin"]),
        weight="greatest(double(weight), 0D)",
        cap=f"source_size * {config.max_epochs}D",
    )
    sources_df = checkpoint(sources_df, "sources")

    size_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = f"cap <= {size_per_weight}D * weight"
        stats = aggregate(
            sources_df,
            [],
            n_full=f"count_if({is_capped})",
            open_weight=f"sum(IF({is_capped}, 0, weight))",
            open_size=f"{config.scale}D * sum(source_size) - sum(IF({is_capped}, cap, 0))",
        ).first()
        if stats.n_full == n_capped or not stats.open_weight:
            break
        size_per_weight = max(size_per_weight, stats.open_size / stats.open_weight)
        n_capped = stats.n_full
    targets_df = extend(sources_df, target=f"least(cap, {size_per_weight}D * weight)")
    budget = "least(bigint(round(target)), floor(cap))"
    epoch_size = "greatest(source_size, 1L)"
    budget_columns = dict(
        epochs=f"{budget} DIV {epoch_size}", rest=f"{budget} % {epoch_size}"
    )
    return project(targets_df, "origin", "source_size", "target", **budget_columns)
