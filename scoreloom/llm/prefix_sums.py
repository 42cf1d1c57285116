"""Distributed prefix sums over ordered rows, without sending an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions.sql import Sql
from scoreloom.llm.frames import checkpoint
from scoreloom.operators.relational import aggregate, extend


def with_prefix_sum(
    df: DataFrame,
    range_totals: DataFrame,
    value: Sql,
    groups: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``sum_before``, the exclusive prefix sum of ``value`` within each group.

    The ``key_range`` column numbers contiguous ranges of the sort order. ``range_totals`` has one
    row per group and range, with the range's sum in ``range_size``; any other columns are joined
    onto the output. Each task sorts only the rows of one range or the ranges of one group.
    """
    keys = [*groups, "key_range"]
    range_starts = extend(
        range_totals, range_start=window_prefix_sum("range_size", groups, ["key_range"])
    )
    joined = df.join(checkpoint(range_starts.drop("range_size"), "range_starts"), keys)
    summed = extend(
        joined, sum_before=f"range_start + {window_prefix_sum(value, keys, order)}"
    )
    return summed.drop("key_range", "range_start")


def with_global_index(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, a zero-based global row index in ascending order of the given columns."""
    partitioned = extend(
        df.repartitionByRange(*order), key_range="spark_partition_id()"
    )
    partitioned = checkpoint(partitioned, "key_ranges")
    range_totals = aggregate(partitioned, ["key_range"], range_size="count(*)")
    indexed = with_prefix_sum(
        partitioned, range_totals, value="1", groups=[], order=order
    )
    return indexed.withColumnRenamed("sum_before", "position")


def window_prefix_sum(
    value: Sql, partition: Sequence[str], order: Sequence[str]
) -> Sql:
    """Build an exclusive prefix sum expression. Each window partition must fit in one task."""
    partition_clause = f"PARTITION BY {', '.join(partition)}" if partition else ""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    return f"(sum({value}) OVER ({partition_clause} ORDER BY {', '.join(order)} {frame}) - {value})"
