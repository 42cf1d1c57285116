"""Map sources to composites, which are leaderboards made up of one or more sources."""

from pyspark.sql import DataFrame

from scoreloom.functions import jsons, text
from scoreloom.functions.sql import null_if_empty
from scoreloom.operators.relational import aggregate, extend, lookup, project
from scoreloom.operators.results import flatten_records


def source_claims(composites: DataFrame) -> DataFrame:
    """Assign each curated source to the composite with the lowest ID among those that list it.

    ``claims`` counts the composites that list the source. A composite with no listed sources
    defaults to the source matching its ID, with hyphens replaced by underscores.
    """
    parsed = extend(composites, sources=jsons.array_at(jsons.parse("source_configs")))
    sources_expr = f"IF(size(sources) > 0, {jsons.filter_strings('sources')}, array(replace(id, '-', '_')))"
    composite_sources = project(
        parsed,
        "id",
        name=f"coalesce({null_if_empty('display_name')}, id)",
        source_config=f"explode(array_distinct({sources_expr}))",
    )
    return aggregate(
        composite_sources,
        ["source_config"],
        curated_slug="min(id)",
        curated_name="min_by(name, id)",
        claims="int(count(*))",
    )


_COMPOSITE_SLUG = f"coalesce(curated_slug, {text.slugify('source_config')})"


def with_composite(df: DataFrame, curated_sources: DataFrame) -> DataFrame:
    """Add ``composite_slug``, falling back to the slugified source for uncurated sources."""
    joined = lookup(
        df, curated_sources.select("source_config", "curated_slug"), ["source_config"]
    )
    return extend(joined, composite_slug=_COMPOSITE_SLUG).drop("curated_slug")


def count_records_by_source(records: DataFrame) -> DataFrame:
    """Return the record count and reported name of each source."""
    flattened = flatten_records(records, ["source_config", "source_name"])
    return aggregate(
        flattened, ["source_config"], records="count(*)", source_name="min(source_name)"
    )


def map_sources_to_composites(
    sources: DataFrame, curated_sources: DataFrame
) -> DataFrame:
    """Return the composite for every source that has records or is curated."""
    return project(
        sources.join(curated_sources, "source_config", "full"),
        "source_config",
        composite_slug=_COMPOSITE_SLUG,
        composite_name="coalesce(curated_name, source_name, source_config)",
        claims="coalesce(claims, 0)",
    )
