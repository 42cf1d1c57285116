"""Read and write named outputs: ``NAME.parquet`` for tables and ``NAME.json`` for documents.

Each output is a directory of part files written by the executors. Writing to an existing name
replaces only that output and leaves the rest of the folder untouched.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, from_json, inline
from pyspark.sql.types import StructType

from scoreloom.runtime import folders
from scoreloom.runtime.commits import read_committed
from scoreloom.runtime.threads import run_concurrently
from scoreloom.sinks.replacing import write_or_replace
from scoreloom.sinks.sorting import sort_single_pass
from scoreloom.sources.files import read_parquet

TABLE_SUFFIX = ".parquet"
DOCUMENT_SUFFIX = ".json"

# Spark's default format would truncate timestamps to milliseconds.
_JSON_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}


def table_path(folder: str, name: str) -> str:
    return folders.join(folder, name + TABLE_SUFFIX)


def document_path(folder: str, name: str) -> str:
    return folders.join(folder, name + DOCUMENT_SUFFIX)


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that emits a ``_SUCCESS`` marker, even if the cluster disables it."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def table_writer(rows: DataFrame) -> DataFrameWriter:
    return writer_with_success_marker(rows).option("compression", "zstd")


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    sort_by: Sequence[str] = (),
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Write ZSTD Parquet, sorted by ``sort_by`` with nulls last, and return the written table.

    Rows with equal sort keys go to the same task, so use high-cardinality keys to avoid skew. For
    ``keys_from``, see ``sort_single_pass``.
    """
    spark = rows.sparkSession
    path = table_path(folder, name)
    writer = table_writer(sort_single_pass(rows, sort_by, keys_from)).mode("append")
    write_or_replace(spark, path, writer.parquet)
    return read_parquet(spark, path, rows.schema)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    write_fns = (partial(write_table, df, folder, name) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *write_fns)))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, name), within=folder)


def write_document(
    entries: DataFrame, folder: str, name: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Write JSON Lines and return the written entries.

    Null fields are written out, because null often means that a check does not apply.
    """
    spark = entries.sparkSession
    path = document_path(folder, name)
    writer = writer_with_success_marker(sort_single_pass(entries, sort_by)).mode(
        "append"
    )
    write_or_replace(
        spark,
        path,
        writer.options(ignoreNullFields=False, **_JSON_TIMESTAMP_OPTIONS).json,
    )
    return read_document(spark, folder, name, entries.schema)


def read_document(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read the entries of a document written by ``write_document``."""
    return parse_entries(read_lines(spark, folder, name), schema)


def read_lines(
    spark: SparkSession, folder: str, name: str, *subfolders: str
) -> DataFrame:
    """Read the committed lines of a document, or of a subfolder in it, into a ``text`` column."""
    path = document_path(folder, name)

    def read(reader: DataFrameReader) -> DataFrame:
        return reader.text(folders.escape_glob(folders.join(path, *subfolders))).toDF(
            "text"
        )

    return read_committed(spark, [path, folder], read)


def parse_entries(
    lines_df: DataFrame, schema: StructType | str, *passthrough_cols: str
) -> DataFrame:
    """Parse the ``text`` column as JSON. A schema mismatch raises instead of producing nulls."""
    options = {
        **_JSON_TIMESTAMP_OPTIONS,
        "mode": "FAILFAST",
        "maxStringLen": str(2**31 - 1),
    }
    return lines_df.select(
        *passthrough_cols, inline(array(from_json("text", schema, options)))
    )
