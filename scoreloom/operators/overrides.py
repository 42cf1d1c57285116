"""Look up curated overrides and build the display names that depend on them."""

from pyspark.sql import DataFrame

from scoreloom.functions import labels
from scoreloom.functions.sql import Sql, quote
from scoreloom.operators.relational import aggregate, extend, lookup, project


def get_overrides_by_kind(overrides: DataFrame, kind: str) -> DataFrame:
    """Return overrides of one ``kind``, deduplicated by subject using the minimum replacement."""
    filtered = overrides.where(f"kind = {quote(kind)}")
    return aggregate(filtered, ["subject"], replacement="min(replacement)")


def with_acronyms(df: DataFrame, words: Sql, acronyms: DataFrame) -> DataFrame:
    """Add ``acronyms``, the ``words`` that match an acronym ``subject``. Rows must be distinct."""
    acronym_lookup = project(acronyms, word="subject", acronym="subject").distinct()
    joined = lookup(
        extend(df, word=f"explode_outer({words})"), acronym_lookup, ["word"]
    )
    return aggregate(joined, df.columns, acronyms="collect_set(acronym)")


def with_pretty_name(df: DataFrame, label_col: str, overrides: DataFrame) -> DataFrame:
    """Add ``pretty_name``, the display name for ``label_col``. Rows must be distinct."""
    acronyms = project(overrides.where("kind = 'acronym'"), subject="lower(subject)")
    enriched = with_acronyms(df, labels.title_tokens(label_col), acronyms)
    return extend(
        enriched, pretty_name=labels.format_display_name(label_col, "acronyms")
    ).drop("acronyms")
