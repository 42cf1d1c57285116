"""Streaming sources for records and record files. New files are picked up regardless of age."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from scoreloom.errors import InputError
from scoreloom.functions.sql import quote
from scoreloom.operators.relational import aggregate, extend
from scoreloom.runtime import folders
from scoreloom.runtime.scratch import store, temporary_scratch
from scoreloom.runtime.session import apply_runtime_defaults
from scoreloom.sinks.replacing import write_and_rename
from scoreloom.sinks.tables import table_writer
from scoreloom.sources.files import FILE_SCHEMA, empty_table, find_table
from scoreloom.sources.records import RECORD_FILE_TABLE, RECORD_TABLE, RECORD_TREE
from scoreloom.sources.schema import RECORD_SCHEMA
from scoreloom.sources.trees import LISTING_SCHEMA, list_tree, with_content

# By default, Spark skips files more than a week older than the newest one. The cost of lifting
# that limit is that Spark must track the name of every Parquet file it has read.
_MAX_FILE_AGE = "365000d"

QueryStarter = Callable[[DataFrame], StreamingQuery]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    With an ``interval`` such as '5 minutes', the query runs until it is stopped. Without one, it
    processes all available data and terminates. ``files_per_batch`` limits the micro-batch size.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def seconds(self, spark: SparkSession) -> int | None:
        """Return the interval in whole seconds (at least 1), or None if it is not set."""
        if self.interval is None:
            return None
        seconds_expr = (
            f"unix_seconds(timestamp_seconds(0) + INTERVAL {quote(self.interval)})"
        )
        return max(1, spark.sql(f"SELECT {seconds_expr}").first()[0])


def stream_records(spark: SparkSession, folder: str, pace: TriggerConfig) -> DataFrame:
    """Read the typed record table as a stream."""
    location = find_table(spark, folder, RECORD_TABLE)
    if location is None:
        raise InputError(f"{folder} has no table {RECORD_TABLE}")
    return _stream_table(
        _stream_reader(spark, RECORD_SCHEMA, pace.files_per_batch), location
    )


def run_record_file_stream(
    spark: SparkSession,
    folder: str,
    state_dir: str,
    pace: TriggerConfig,
    start_query: QueryStarter,
) -> None:
    """Run a streaming query over a folder's raw files and block until it terminates.

    Files are read from the folder's file table, falling back to its ``data`` directory.
    ``state_dir`` tracks the files discovered in that directory and must be kept together with the
    query's checkpoint.
    """
    location = find_table(spark, folder, RECORD_FILE_TABLE)
    if location is None:
        ArrivalLog(
            apply_runtime_defaults(spark),
            folder,
            folders.join(state_dir, "arrivals"),
            pace,
        ).feed(start_query)
        return
    files = _stream_table(
        _stream_reader(spark, FILE_SCHEMA, pace.files_per_batch), location
    )
    if folders.is_file(spark, location):
        # A single file may have only one row group, which would leave all validation to one task.
        files = files.repartition(spark.sparkContext.defaultParallelism)
    start_query(files).awaitTermination()


@dataclass(frozen=True)
class ArrivalLog:
    """An append-only Parquet log that lists each record file once and acts as a streaming source.

    New files are found by anti-joining the directory listing with the log, so no single node holds
    all the paths. The join is restricted to folders that have changed.
    """

    spark: SparkSession
    root: str
    log_dir: str
    pace: TriggerConfig

    def feed(self, start_query: QueryStarter) -> None:
        """Start a query over the logged files and poll for new files each interval while it runs."""
        if not folders.exists(self.spark, folders.join(self.root, RECORD_TREE)):
            raise InputError(f"{self.root} holds no record files")
        self.record_new()
        # Each part file of the log lists up to ``files_per_batch`` files, so read one per trigger.
        reader = _stream_reader(
            self.spark, LISTING_SCHEMA, self.pace.files_per_batch and 1
        )
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        listing = reader.parquet(self._parts).repartition(num_partitions, "file_path")
        query = start_query(with_content(listing, self.root))
        poll_seconds = self.pace.seconds(self.spark)
        try:
            while query.awaitTermination(poll_seconds) is False:
                self.record_new()
        finally:
            query.stop()

    def record_new(self) -> None:
        """Atomically append the newly discovered files to the log."""
        num_entries = sum(
            name.isdigit() for name in folders.list_subfolders(self.spark, self.log_dir)
        )
        logged_files = empty_table(self.spark, LISTING_SCHEMA)
        if num_entries:
            logged_files = self.spark.read.schema(LISTING_SCHEMA).parquet(self._parts)
        with temporary_scratch(self.spark):
            listing = list_tree(self.spark, self.root, [RECORD_TREE])
            new_files = store(_find_new_files(listing, logged_files), "new_files")
            if not num_entries or not new_files.isEmpty():
                max_records_per_file = self.pace.files_per_batch or 0
                writer = table_writer(new_files).option(
                    "maxRecordsPerFile", max_records_per_file
                )
                write_and_rename(
                    self.spark,
                    folders.join(self.log_dir, f"{num_entries:010d}"),
                    writer.parquet,
                )

    @property
    def _parts(self) -> str:
        return folders.join(folders.escape_glob(self.log_dir), "[0-9]*")


def _find_new_files(listing: DataFrame, logged_files: DataFrame) -> DataFrame:
    """Return the listed files that are not yet in the log.

    Only folders whose checksums differ are anti-joined. A folder's path hashes have the same sum
    in the listing and the log unless a file was added or removed.
    """
    parent_folder = "left(file_path, length(file_path) - length(substring_index(file_path, '/', -1)))"
    path_hash = "CAST(xxhash64(file_path) AS decimal(20))"
    listing = extend(listing, folder=f"xxhash64({parent_folder})", weight=path_hash)
    logged_files = extend(
        logged_files, folder=f"xxhash64({parent_folder})", weight=f"-{path_hash}"
    )
    checksum_diffs = aggregate(
        listing.unionByName(logged_files), ["folder"], balance="sum(weight)"
    )
    changed_folders = store(
        checksum_diffs.where("balance <> 0").select("folder"), "changed_folders"
    )
    listing, logged_files = (
        df.join(changed_folders, "folder", "left_semi")
        for df in (listing, logged_files)
    )
    return listing.join(logged_files, "file_path", "left_anti").select(
        "file_path", "modified_at"
    )


def _stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    reader = (
        apply_runtime_defaults(spark)
        .readStream.schema(schema)
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _stream_table(reader: DataStreamReader, location: str) -> DataFrame:
    # The file source requires a directory or a glob, so use a glob to support single-file tables.
    parent, _, name = folders.escape_glob(location).rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")
