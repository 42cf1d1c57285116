"""Read benchmark cards from a bundle file and from individual card files."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions import json_syntax, jsons
from scoreloom.functions.sql import Sql, matches, coalesce_array, quote
from scoreloom.functions.text import normalize_name
from scoreloom.operators.relational import (
    aggregate,
    extend,
    first_row_per_group,
    project,
)
from scoreloom.runtime import folders
from scoreloom.runtime.session import json_range_bytes, apply_runtime_defaults
from scoreloom.sources.files import find_table, get_latest_modified_at, read_parquet
from scoreloom.sources.json_ranges import split_file, split_text
from scoreloom.sources.trees import list_tree, read_tree

CARD_FILE_TABLE = "card_files"
BUNDLE_FILE = "benchmark-metadata.json"
CARD_FOLDER = "cards"

_IS_BUNDLE = f"file_path = {quote(BUNDLE_FILE)}"
_SINGLE_CARD_PATTERN = rf"^{CARD_FOLDER}/([^/]*)\.json\z"


def read_card_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read card files from the folder's file table, falling back to its directory tree.

    Returns ``file_path``, ``content`` and ``section``, with no rows if there are no card files. A
    large bundle is split into standalone JSON sections so that it can be parsed in parallel.
    """
    location = find_table(apply_runtime_defaults(spark), folder, CARD_FILE_TABLE)
    if location is not None:
        return _split_into_sections(
            read_parquet(spark, location, "file_path string, content string")
        )
    bundle_path = folders.join(folder, BUNDLE_FILE)
    n_bytes = (
        folders.size(spark, bundle_path) if folders.is_file(spark, bundle_path) else 0
    )
    if n_bytes <= json_range_bytes(spark):
        return _as_single_section(read_tree(spark, folder, [BUNDLE_FILE, CARD_FOLDER]))
    sections_df = split_file(spark, folder, BUNDLE_FILE, n_bytes)
    return _union_bundle_sections(read_tree(spark, folder, [CARD_FOLDER]), sections_df)


def cards_modified_at(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the latest ``modified_at`` of the files ``read_card_files`` reads."""
    if find_table(spark, folder, CARD_FILE_TABLE) is not None:
        return get_latest_modified_at(spark, folder, [CARD_FILE_TABLE])
    listing_df = list_tree(spark, folder, [BUNDLE_FILE, CARD_FOLDER])
    return aggregate(listing_df, [], modified_at="max(modified_at)")


def load_cards(files_df: DataFrame) -> DataFrame:
    """Parse cards and deduplicate them by normalized name.

    The last bundle entry takes precedence, then the first file by path. Malformed files and
    non-card content are skipped. A card that exceeds Spark's limits fails the job.
    """
    files_df = (
        files_df if "section" in files_df.columns else _split_into_sections(files_df)
    )
    candidates_df = extend(
        _parse_bundled_cards(files_df).unionByName(
            _parse_single_cards(files_df), allowMissingColumns=True
        ),
        card_key=normalize_name("name"),
    )
    deduplicated_df = first_row_per_group(
        candidates_df.where("card_key <> ''"),
        ["card_key"],
        ["section DESC NULLS LAST", "entry_number DESC", "file_path"],
    )
    card_name = jsons.get(
        jsons.parse_valid("card"), "$.benchmark_details.name", "string"
    )
    card_or_error = f"coalesce(card, {jsons.raise_oversize_error('concat_ws(": ", file_path, name)')})"
    return project(
        extend(deduplicated_df, card=card_or_error),
        "card_key",
        "file_path",
        card_name=card_name,
        card="card",
    )


def _split_into_sections(files_df: DataFrame) -> DataFrame:
    bundle_df = files_df.where(_IS_BUNDLE)
    sizes = bundle_df.selectExpr("nvl(octet_length(content), 0)").collect()
    n_bytes = max((size for size, in sizes), default=0)
    if n_bytes <= json_range_bytes(files_df.sparkSession):
        return _as_single_section(files_df)
    return _union_bundle_sections(
        files_df.where(f"NOT {_IS_BUNDLE}"), split_text(bundle_df, n_bytes)
    )


def _as_single_section(files_df: DataFrame) -> DataFrame:
    return project(files_df, "file_path", "content", section="0L")


def _union_bundle_sections(
    other_files_df: DataFrame, sections_df: DataFrame
) -> DataFrame:
    return _as_single_section(other_files_df).unionByName(
        extend(sections_df, file_path=quote(BUNDLE_FILE))
    )


def _parse_content(df: DataFrame) -> DataFrame:
    """Parse ``content`` with ``jsons.parse_document`` and flag possible unwrapped cards."""
    has_details = jsons.is_object("document", "$.benchmark_details")
    return extend(
        df.selectExpr("*", f"inline(array({jsons.parse_document('content')}))"),
        is_bare=f"{has_details} OR (is_abridged AND document IS NULL)",
        content="IF(is_abridged, to_json(document), content)",
    )


def _content_unless_truncated(is_truncated: Sql) -> Sql:
    """Build SQL that returns ``content``, or null if it or its ``name`` was truncated."""
    return f"IF(({is_truncated}) AND {json_syntax.has_truncation_marker('name || content')}, NULL, content)"


def _parse_bundled_cards(files_df: DataFrame) -> DataFrame:
    """Explode each bundle section into entries, then repartition to parse the cards in parallel."""
    bundle_df = files_df.where(_IS_BUNDLE).selectExpr(
        "file_path",
        "section",
        f"inline(array({jsons.parse_object_entries('content')}))",
    )
    entries_df = extend(
        bundle_df, are_objects=coalesce_array("are_objects")
    ).selectExpr(
        "* EXCEPT (texts, are_objects)",
        "posexplode(arrays_zip(texts, are_objects)) AS (entry_number, entry)",
    )
    position_cols = ("file_path", "section", "entry_number")
    entries_df = project(
        entries_df.repartition("section", "entry_number").where(
            "entry.are_objects IS NOT FALSE"
        ),
        *position_cols,
        in_abridged_section="is_abridged",
        name="entry.texts.key",
        content="entry.texts.value",
    )
    card_expr = _content_unless_truncated("is_abridged OR in_abridged_section")
    return project(
        _parse_content(entries_df).where("is_bare"),
        *position_cols,
        "name",
        card=card_expr,
    )


def _parse_single_cards(files_df: DataFrame) -> DataFrame:
    parsed_df = extend(
        _parse_content(files_df.where(matches("file_path", _SINGLE_CARD_PATTERN))),
        name=f"regexp_extract(file_path, {quote(_SINGLE_CARD_PATTERN)}, 1)",
        is_wrapped=jsons.is_object("document", "$.benchmark_card"),
    )
    nested_card_expr = f"{json_syntax.from_json_strict('content', 'benchmark_card string')}.benchmark_card"
    cards_df = extend(
        parsed_df.where("is_wrapped OR is_bare"),
        name="IF(is_wrapped, replace(name, 'benchmark_card_', ''), name)",
        content=f"IF(is_wrapped, {nested_card_expr}, content)",
    )
    return project(
        cards_df, "file_path", "name", card=_content_unless_truncated("is_abridged")
    )
