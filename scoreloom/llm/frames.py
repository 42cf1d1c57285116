"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoreloom.functions.sql import Sql, quote
from scoreloom.operators.relational import project
from scoreloom.runtime.scratch import store

# A document's text as UTF-8 bytes, with null treated as the empty string.
TEXT_BYTES = "coalesce(CAST(CAST(text AS string) AS binary), X'')"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row may hold megabytes of text, so the Parquet writer must check its buffer size early.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def checkpoint(rows: DataFrame, name: str) -> DataFrame:
    """Materialise rows to shared scratch storage and eagerly clean up upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return store(rows, name, _PARQUET_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def nest_input_columns(rows: DataFrame, **computed: Sql) -> DataFrame:
    """Nest the input columns in an ``input`` struct to avoid clashes with intermediate columns."""
    return project(rows, input="struct(*)", **computed)


def unnest_input_columns(nested_df: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the input columns and append ``added_cols``, replacing any with the same name."""
    names = nested_df.schema["input"].dataType.names
    input_cols = [
        col("input").getField(name).alias(name)
        for name in names
        if name.lower() not in added_cols
    ]
    return nested_df.select(*input_cols, *added_cols)


def complex_literal(value: Any, data_type: str) -> Sql:
    """Encode nested lists and dicts as a single literal that Spark parses once during planning."""
    return f"from_json({quote(json.dumps(value, separators=(',', ':')))}, {quote(data_type)})"


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small constant DataFrame. Unlike ``createDataFrame``, this needs no Python workers."""
    return spark.range(1, numPartitions=1).selectExpr(
        f"inline({complex_literal(list(rows), f'array<struct<{schema}>>')})"
    )
