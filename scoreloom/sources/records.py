"""Read previously loaded evaluation records, and load and validate raw JSON record files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scoreloom.errors import InputError
from scoreloom.functions import json_syntax, jsons
from scoreloom.functions.sql import Sql, case_when, is_in, quote
from scoreloom.operators.relational import aggregate, evaluate_once, extend
from scoreloom.runtime.scratch import store
from scoreloom.runtime.session import apply_runtime_defaults
from scoreloom.runtime.sizing import repartition_small_scan
from scoreloom.sources.files import FILE_SCHEMA, find_table, read_parquet
from scoreloom.sources.schema import LOADED_DOCUMENT_SCHEMA, RECORD_SCHEMA
from scoreloom.sources.trees import read_tree
from scoreloom.sources.validation import first_validation_error

RECORD_TABLE = "eval_records"
RECORD_FILE_TABLE = "record_files"
RECORD_TREE = "data"

# Sources whose files are too unreliable to load.
IGNORED_SOURCES = ("paper-scrape",)

REJECTION_STATUSES = ("read_error", "not_a_dict", "validation_error")
# Status of a record that exceeds Spark's limits when ``stop_if_oversized`` is false.
OVERSIZED = "oversized"
REJECTED_SCHEMA = "file_path string, source_config string, status string, reason string"


@dataclass(frozen=True)
class SourceFilter:
    """Selects the sources to load: the first ``limit``, by name, that are wanted and not ignored."""

    wanted: Sequence[str] | None = None
    ignored: Sequence[str] = IGNORED_SOURCES
    limit: int | None = None

    def is_ignored(self) -> Sql:
        return is_in("source_config", self.ignored) if self.ignored else "false"

    def is_chosen(self, df: DataFrame) -> Sql:
        """Return a predicate for the selected sources of ``df`` that can be pushed down to a scan."""
        is_eligible = f"NOT {self.is_ignored()}"
        if self.wanted is not None:
            is_eligible += f" AND {is_in('source_config', self.wanted) if self.wanted else 'false'}"
        if self.limit is None:
            return is_eligible
        eligible_sources = df.where(is_eligible).select("source_config").distinct()
        selected_sources = eligible_sources.orderBy("source_config").limit(self.limit)
        max_source = (
            aggregate(selected_sources, [], name="max(source_config)").first().name
        )
        return (
            "false"
            if max_source is None
            else f"{is_eligible} AND source_config <= {quote(max_source)}"
        )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table of previously loaded, typed records."""
    location = find_table(apply_runtime_defaults(spark), folder, RECORD_TABLE)
    if location is None:
        raise InputError(f"{folder} has no table {RECORD_TABLE}")
    return read_parquet(spark, location, RECORD_SCHEMA)


def read_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw files from the folder's file table, falling back to its ``data`` directory."""
    location = find_table(apply_runtime_defaults(spark), folder, RECORD_FILE_TABLE)
    if location is None:
        return read_tree(spark, folder, [RECORD_TREE])
    return repartition_small_scan(read_parquet(spark, location, FILE_SCHEMA))


def with_source(files: DataFrame) -> DataFrame:
    """Keep the files under ``data/SOURCE/`` and add ``SOURCE`` as the ``source_config`` column."""
    source_expr = f"regexp_extract(file_path, '^{RECORD_TREE}/([^/]+)/', 1)"
    return extend(files, source_config=source_expr).where("source_config <> ''")


def list_sources(files: DataFrame, choice: SourceFilter) -> DataFrame:
    """Return one row per source with its JSON file count and selection status."""
    sources = aggregate(
        with_source(files),
        ["source_config"],
        json_files="count_if(endswith(file_path, '.json'))",
    )
    status = case_when(
        [(choice.is_ignored(), "'ignored'"), (choice.is_chosen(sources), "'chosen'")],
        otherwise="'skipped'",
    )
    return extend(sources, status=status)


def validate_files(
    files: DataFrame,
    choice: SourceFilter = SourceFilter(),
    stop_if_oversized: bool = True,
) -> DataFrame:
    """Parse and validate the JSON files of the selected sources, without a shuffle.

    Adds the parsed ``document``, the typed ``record``, a ``status`` and a rejection ``reason``,
    which is null when the status is 'accepted'.

    Validation handles any key length and nesting depth. However, a valid record may exceed those
    Spark limits in a free-form field, and an object may be too large to validate at all. Either
    case fails the job with an error naming the file or, if ``stop_if_oversized`` is false, gets
    the status 'oversized'.
    """
    files = with_source(files)
    files = files.where(f"{choice.is_chosen(files)} AND endswith(file_path, '.json')")
    parsed_df = files.selectExpr(
        "* EXCEPT (content)", f"inline(array({jsons.parse_document('content')}))"
    )
    record_expr = jsons.get("document", "$", LOADED_DOCUMENT_SCHEMA.simpleString())

    oversized_reason = quote(f"the document {jsons.OVERSIZE_MESSAGE}")
    on_oversized = (
        jsons.raise_oversize_error("file_path")
        if stop_if_oversized
        else oversized_reason
    )
    unreadable_reason = "'the file is unreadable or not exactly one JSON value'"
    truncation_error = f"IF(is_abridged AND {json_syntax.has_truncation_marker('to_json(record)')}, {on_oversized}, NULL)"
    reason = case_when(
        [
            (
                "document IS NULL",
                f"IF(is_abridged, {on_oversized}, {unreadable_reason})",
            ),
            ("record IS NULL", "'the document is not a JSON object'"),
        ],
        otherwise=f"coalesce({first_validation_error('document', 'record', 'NOT is_abridged')}, {truncation_error})",
    )
    status = case_when(
        [
            ("reason IS NULL", "'accepted'"),
            (f"reason = {oversized_reason}", quote(OVERSIZED)),
            ("document IS NULL", "'read_error'"),
            ("record IS NULL", "'not_a_dict'"),
        ],
        otherwise="'validation_error'",
    )
    validated_df = evaluate_once(
        evaluate_once(parsed_df, "record", record_expr), "reason", reason
    )
    return extend(validated_df, status=status).drop("is_abridged")


def load_files(
    files: DataFrame,
    choice: SourceFilter = SourceFilter(),
    stop_if_oversized: bool = True,
) -> DataFrame:
    """Run ``validate_files`` and drop the ``document`` column, which only audits need."""
    return validate_files(files, choice, stop_if_oversized).drop("document")


def select_accepted_records(loaded_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the records of the accepted files in the record table's schema."""
    accepted_df = loaded_df.where("reason IS NULL")
    return accepted_df.selectExpr(
        "file_path AS record_path", "source_config", "record.*", *extra_columns
    )


def rejected_files(loaded_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected files with their status and rejection reason."""
    rejected_df = loaded_df.where("reason IS NOT NULL")
    return rejected_df.selectExpr(
        "file_path", "source_config", "status", "reason", *extra_columns
    )


def reject_counts(rejected_df: DataFrame) -> DataFrame:
    return aggregate(rejected_df, ["source_config", "status"], file_count="count(*)")


def upsert_records(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming records into the existing records, keyed on ``record_path``.

    The keys are joined separately and materialized once, so inserts never cause a shuffle of the
    full existing records.
    """
    # Force a sort-merge join: Spark greatly underestimates the size of a single column selected
    # from a wide table and would broadcast it.
    existing_paths = existing_df.select("record_path").hint("merge")
    replaced_paths = incoming_df.select("record_path").join(
        existing_paths, "record_path", "left_semi"
    )
    unchanged_df = existing_df.join(
        store(replaced_paths, "replaced_paths"), "record_path", "left_anti"
    )
    return unchanged_df.unionByName(incoming_df)


def require_sources(records: DataFrame) -> None:
    """Raise ``InputError`` if a record has no source, since it would belong to no composite."""
    missing_source_df = records.where("source_config IS NULL").select("record_path")
    sample_paths = [
        row.record_path for row in missing_source_df.orderBy("record_path").take(3)
    ]
    if sample_paths:
        raise InputError(
            f"{missing_source_df.count()} records have no source, such as {sample_paths}"
        )
