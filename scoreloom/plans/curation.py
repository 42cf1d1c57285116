"""Reference tables derived from the registry and the cards, independent of any records."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators import cards, composites, lineage, taxonomy
from scoreloom.operators.relational import cross_join_single_rows
from scoreloom.plans.tables import Shelf, Tables, reused_table, table
from scoreloom.runtime.threads import run_concurrently
from scoreloom.sources.cards import cards_modified_at, load_cards, read_card_files
from scoreloom.sources.files import to_input_metadata, get_latest_modified_at
from scoreloom.sources.registry import SCHEMAS, read_registry_table, require_aliases


def _registry_table(name: str):
    def read(curation: "Curation") -> DataFrame:
        return read_registry_table(curation.spark, curation.registry_dir, name)

    read.__name__ = name
    return table(read)


class Curation(Tables):
    """The registry tables, the benchmark taxonomy and the cards."""

    def __init__(
        self,
        spark: SparkSession,
        registry_dir: str | None,
        cards_dir: str | None = None,
        shelf: Shelf | None = None,
    ):
        super().__init__(spark, shelf)
        self.registry_dir = registry_dir
        self.cards_dir = cards_dir or registry_dir

    entity_aliases = _registry_table("entity_aliases")
    canonical_models = _registry_table("canonical_models")
    canonical_benchmarks = _registry_table("canonical_benchmarks")
    canonical_metrics = _registry_table("canonical_metrics")
    canonical_orgs = _registry_table("canonical_orgs")
    eval_harnesses = _registry_table("eval_harnesses")
    canonical_families = _registry_table("canonical_families")
    canonical_composites = _registry_table("canonical_composites")
    registry_overrides = _registry_table("registry_overrides")

    def require_usable(self) -> None:
        """Raise if the registry has no aliases or contains conflicting assignments."""
        run_concurrently(
            self.spark,
            lambda: require_aliases(self.entity_aliases),
            lambda: taxonomy.require_unique_assignments(
                self.source_claims, "source_config"
            ),
            lambda: taxonomy.require_unique_assignments(
                taxonomy.resolve_family_assignments(self.canonical_families),
                "benchmark_id",
            ),
        )

    @table
    def origins(self) -> DataFrame:
        """Return one row with the location and last-modified time of the cards and registry."""
        registry_modified_at = get_latest_modified_at(
            self.spark, self.registry_dir, SCHEMAS
        )
        return cross_join_single_rows(
            to_input_metadata(
                cards_modified_at(self.spark, self.cards_dir), "cards", self.cards_dir
            ),
            to_input_metadata(registry_modified_at, "registry", self.registry_dir),
        )

    @table
    def model_roots(self) -> DataFrame:
        return lineage.find_roots(self.canonical_models)

    @table
    def source_claims(self) -> DataFrame:
        return composites.source_claims(self.canonical_composites)

    @table
    def stemmed_benchmarks(self) -> DataFrame:
        return taxonomy.with_stems(
            *self.fetch("canonical_benchmarks", "registry_overrides")
        )

    @reused_table
    def parented_benchmarks(self) -> DataFrame:
        return taxonomy.with_parents(self.stemmed_benchmarks, self.registry_overrides)

    @table
    def phantom_benchmarks(self) -> DataFrame:
        return taxonomy.build_placeholder_parents(
            self.parented_benchmarks, self.registry_overrides
        )

    @reused_table
    def known_benchmarks(self) -> DataFrame:
        return taxonomy.union_with_placeholders(
            self.parented_benchmarks, self.phantom_benchmarks
        )

    @table
    def benchmarks_with_families(self) -> DataFrame:
        return taxonomy.with_families(
            *self.fetch("known_benchmarks", "canonical_families")
        )

    @table
    def card_files(self) -> DataFrame:
        return read_card_files(self.spark, self.cards_dir)

    @reused_table
    def cards(self) -> DataFrame:
        return load_cards(self.card_files)

    @table
    def resolved_cards(self) -> DataFrame:
        return cards.resolve_card_keys(*self.fetch("cards", "entity_aliases"))

    @table
    def matched_cards(self) -> DataFrame:
        return cards.with_card_status(self.resolved_cards)

    @reused_table
    def card_profiles(self) -> DataFrame:
        return cards.build_card_profiles(self.cards, self.resolved_cards)

    @table
    def categories(self) -> DataFrame:
        return cards.categorise(*self.fetch("known_benchmarks", "card_profiles"))
