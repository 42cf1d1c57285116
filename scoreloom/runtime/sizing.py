"""Table size estimates and size-based optimisations. None of them affects query results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from scoreloom.runtime import folders

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20
# Above this many files, counting rows with a Spark job is faster than reading footers on the driver.
_MAX_FOOTER_READS = 32


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate: file size for a scan, greatly inflated after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def row_count_upper_bound(df: DataFrame) -> int:
    """Return an upper bound on the row count. Simple scans of a few Parquet files need no job."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    files = df._jdf.inputFiles() if plan.nodeName() == "LogicalRelation" else ()
    if 0 < len(files) <= _MAX_FOOTER_READS and all(
        file.endswith(".parquet") for file in files
    ):
        return sum(folders.count_parquet_rows(df.sparkSession, file) for file in files)
    return df.count()


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold``, which is negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(materialised_df: DataFrame) -> bool:
    """Whether a stored table's files are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(materialised_df) <= broadcast_threshold_bytes(
        materialised_df.sparkSession
    )


def broadcast_if_small(table: DataFrame, materialised_df: DataFrame) -> DataFrame:
    """Broadcast ``table`` if ``materialised_df``, which it matches row for row, is small enough.

    Spark overestimates join output and would shuffle the other side before learning the real size.
    """
    return broadcast(table) if fits_broadcast(materialised_df) else table


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input files are too small to give each core a split.

    Records compress so well that even a few megabytes take many seconds to process.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < num_cores * _MIN_SPLIT_BYTES
    return df.repartition(num_cores) if is_small else df
