"""Spark session setup and accessors for the library's configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Runtime settings that the operators rely on.
_RUNTIME_DEFAULTS = {
    # Duplicate keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress so well that partition size understates processing cost.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Python workers run outside the executor heap and need several times the batch size in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Settings for sessions that the library starts itself.
_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A single build compiles far more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

HOT_GROUP_ROWS = "spark.scoreloom.hotGroupRows"
MERGE_BUCKETS = "spark.scoreloom.mergeBuckets"
MAX_ROW_BYTES = "spark.scoreloom.maxRowBytes"
JSON_RANGE_BYTES = "spark.scoreloom.jsonRangeBytes"
DOCUMENT_PART_BYTES = "spark.scoreloom.documentPartBytes"


def start_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. ``conf`` overrides the library's defaults."""
    settings = {**_STARTUP_DEFAULTS, **(conf or {})}
    return apply_runtime_defaults(
        SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that the library relies on, unless they were set explicitly."""

    def is_unset(key: str) -> bool:
        return spark.conf.get(key, None) is None

    defaults = dict(_RUNTIME_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            2 * spark.sparkContext.defaultParallelism
        )
    for key in filter(is_unset, defaults):
        spark.conf.set(key, defaults[key])
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def hot_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that a single task may sort; larger groups are split."""
    return int(spark.conf.get(HOT_GROUP_ROWS, "100000"))


def merge_buckets(spark: SparkSession) -> int:
    """Return the bucket count for new merged tables. Existing tables keep their original count."""
    return int(
        spark.conf.get(MERGE_BUCKETS, spark.conf.get("spark.sql.shuffle.partitions"))
    )


def max_row_bytes(spark: SparkSession) -> int:
    """Return the nested view row size above which the run fails. Spark's own limit is 2 GB."""
    return int(spark.conf.get(MAX_ROW_BYTES, str(512 << 20)))


def json_range_bytes(spark: SparkSession) -> int:
    """Return the bytes each task scans in a large JSON file, rounded up to an even number."""
    n_bytes = int(spark.conf.get(JSON_RANGE_BYTES, str(4 << 20)))
    return n_bytes + n_bytes % 2


def document_part_bytes(spark: SparkSession) -> int:
    """Return the target size of JSON document parts. Only larger entries span multiple parts."""
    return int(spark.conf.get(DOCUMENT_PART_BYTES, str(32 << 20)))
