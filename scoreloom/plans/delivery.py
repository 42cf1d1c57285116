"""Ingest records from an input directory and track the rejected files."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.errors import InputError
from scoreloom.functions.sql import collect_sorted_set, string_array
from scoreloom.operators.relational import aggregate, project, cross_join_single_rows
from scoreloom.plans.tables import Shelf, Tables, reused_table, table
from scoreloom.sources import records
from scoreloom.sources.files import (
    to_input_metadata,
    empty_table,
    get_latest_modified_at,
)
from scoreloom.sources.records import SourceFilter


class IngestBatch(Tables):
    """Records of the selected sources, from raw files if ``from_files``, else the record table."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        choice: SourceFilter = SourceFilter(),
        from_files: bool = True,
        shelf: Shelf | None = None,
    ):
        super().__init__(spark, shelf)
        self.input_dir = input_dir
        self.choice = choice
        self.from_files = from_files

    def require_usable(self) -> None:
        """Stop if there are no record files, or if a record has no source."""
        if not self.from_files:
            records.require_sources(records.read_records(self.spark, self.input_dir))
            return
        paths = records.with_source(self.files.select("file_path"))
        if paths.where("endswith(file_path, '.json')").isEmpty():
            raise InputError(f"{self.input_dir} holds no record files")

    @table
    def files(self) -> DataFrame:
        return records.read_record_files(self.spark, self.input_dir)

    @reused_table
    def loaded_files(self) -> DataFrame:
        return records.load_files(self.files, self.choice)

    @table
    def records(self) -> DataFrame:
        if self.from_files:
            return records.select_accepted_records(self.loaded_files)
        stored_records = records.read_records(self.spark, self.input_dir)
        return stored_records.where(self.choice.is_chosen(stored_records))

    @table
    def rejected_files(self) -> DataFrame:
        if self.from_files:
            return records.rejected_files(self.loaded_files)
        return empty_table(self.spark, records.REJECTED_SCHEMA)

    @table
    def reject_counts(self) -> DataFrame:
        return records.reject_counts(self.rejected_files)

    @table
    def ignored_sources(self) -> DataFrame:
        """Return one row listing the explicitly ignored sources."""
        return project(
            self.spark.range(1),
            ignored_sources=string_array(sorted(self.choice.ignored)),
        )

    @table
    def receipt(self) -> DataFrame:
        """Return one metadata row: available and ignored sources, input path and modified time."""
        if self.from_files:
            available = records.with_source(self.files)
            latest_modified_at = aggregate(
                self.files, [], modified_at="max(modified_at)"
            )
        else:
            available = records.read_records(self.spark, self.input_dir)
            latest_modified_at = get_latest_modified_at(
                self.spark, self.input_dir, [records.RECORD_TABLE]
            )
        included = available.where(f"NOT {self.choice.is_ignored()}")
        return cross_join_single_rows(
            aggregate(included, [], sources=collect_sorted_set("source_config")),
            self.ignored_sources,
            to_input_metadata(latest_modified_at, "records", self.input_dir),
        )
