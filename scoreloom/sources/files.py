"""Find and read the Parquet tables in an input folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from scoreloom.functions.sql import quote, struct
from scoreloom.operators.relational import aggregate, project
from scoreloom.runtime import folders
from scoreloom.runtime.commits import read_committed

# One row per file. ``content`` is null if the file cannot be read as text.
FILE_SCHEMA = "file_path string, content string, modified_at timestamp"


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of a table stored as ``NAME.parquet`` or ``NAME``, or None if missing."""
    candidates = (folders.join(folder, f"{name}.parquet"), folders.join(folder, name))
    return next(
        (location for location in candidates if folders.exists(spark, location)), None
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()})" for field in fields
    }
    return project(spark.range(0), **null_columns)


def read_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType | str | None = None,
    within: str | None = None,
) -> DataFrame:
    """Read a Parquet file, or the committed files in a directory.

    Without a schema, Spark runs a job to infer it. ``within`` is an enclosing directory that may
    be replaced as a whole.
    """

    def read(reader: DataFrameReader) -> DataFrame:
        configured_reader = reader if schema is None else reader.schema(schema)
        return configured_reader.parquet(folders.escape_glob(location))

    return read_committed(spark, [location, within] if within else [location], read)


def read_or_empty(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not folders.exists(spark, location):
        return empty_table(spark, schema)
    return read_parquet(spark, location, schema)


def get_latest_modified_at(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> DataFrame:
    """Return one row with the latest ``modified_at`` of the tables' files; null if none exist."""
    table_paths = (find_table(spark, folder, table) for table in tables)
    locations = [folders.escape_glob(location) for location in table_paths if location]
    files_df = empty_table(spark, "modificationTime timestamp")
    if locations:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(locations)
        )
    return aggregate(files_df, [], modified_at="max(modificationTime)")


def to_input_metadata(modified_at_df: DataFrame, name: str, folder: str) -> DataFrame:
    """Combine ``modified_at`` and the folder's location into a ``NAME_input`` struct column."""
    location = quote(folders.qualified_uri(modified_at_df.sparkSession, folder))
    return project(
        modified_at_df,
        **{f"{name}_input": struct(location=location, modified_at="modified_at")},
    )
