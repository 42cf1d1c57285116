"""Exact, skew-tolerant row numbers, running sums and medians within groups of any size.

A window function or median processes a whole group in one task. That is fastest for ordinary
groups, but fails for a skewed one that holds a third of the table. Group sizes are therefore
counted first, and groups above ``spark.scoreloom.hotGroupRows`` are range-partitioned and sorted
across many tasks instead.

The input is read more than once; pass a materialised table or something cheaply derived from one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scoreloom.functions.sql import Sql
from scoreloom.operators.relational import (
    aggregate,
    extend,
    lookup,
    project,
    union_by_name,
    with_group_aggregates,
)
from scoreloom.operators.skew import HotKeys
from scoreloom.runtime.scratch import store


def with_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Sql],
    position: str = "position",
    total: str | None = None,
    rank: str | None = None,
    mean_rank: str | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Number the rows of each group from 1 in ascending ``order``, which must have no ties.

    ``position`` names the row number column. ``total``, ``rank`` and ``mean_rank`` name optional
    columns for the group size and ranks. Rows that tie on the first order expression share a
    ``rank`` (1, 1, 3) and a ``mean_rank`` (1.5, 1.5, 3). Pass ``hot_keys`` to skip skew detection.
    """
    normal_rows, hot_rows = (hot_keys or HotKeys.find(rows, keys)).split(rows)
    partition_by = f"PARTITION BY {', '.join(keys)}"
    window = f"{partition_by} ORDER BY {', '.join(order)}"
    rank_window = f"{partition_by} ORDER BY {order[0]}"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    result = extend(
        normal_rows,
        _position=f"bigint(row_number() OVER ({window}))",
        _total=f"count(*) OVER ({window} {unbounded_frame})",
        _rank=f"bigint(rank() OVER ({rank_window}))",
        _mean_rank=f"(rank() OVER ({rank_window}) + count(*) OVER ({rank_window})) / 2",
    )
    if hot_rows is not None:
        hot_rows = _number_across_partitions(hot_rows, keys, order)
        if rank or mean_rank:
            rank_aggs = {
                "_rank": "min(_position)",
                "_mean_rank": "(min(_position) + max(_position)) / 2",
            }
            hot_rows = with_group_aggregates(
                extend(hot_rows, _tie=order[0]), [*keys, "_tie"], **rank_aggs
            )
        result = union_by_name(result, hot_rows)
    output_cols = {
        position: "_position",
        total: "_total",
        rank: "_rank",
        mean_rank: "_mean_rank",
    }
    return project(
        result,
        *rows.columns,
        **{name: sql for name, sql in output_cols.items() if name},
    )


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Sql], **values: Sql
) -> DataFrame:
    """Add the inclusive running sum of each value within its group, in ascending ``order``.

    The order must have no ties. Without ``keys``, all rows form one group.
    """
    if not keys:
        return with_running_sums(
            extend(rows, _all="0"), ["_all"], order, **values
        ).drop("_all")

    def running_sum(
        value: Sql, partition_by: Sequence[str], order_by: Sequence[Sql]
    ) -> Sql:
        window = (
            f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
        )
        return f"sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)"

    normal_rows, hot_rows = HotKeys.find(rows, keys).split(rows)
    result = extend(
        normal_rows,
        **{name: running_sum(sql, keys, order) for name, sql in values.items()},
    )
    if hot_rows is None:
        return result
    partitioned = _range_partition(hot_rows, keys, order)
    range_keys = [*keys, "_range"]
    offsets = project(
        aggregate(
            partitioned,
            range_keys,
            **{name: f"sum({sql})" for name, sql in values.items()},
        ),
        *range_keys,
        **{
            f"_{name}": f"{running_sum(name, keys, ['_range'])} - {name}"
            for name in values
        },
    )
    with_offsets = lookup(partitioned, store(offsets, "range_offsets"), range_keys)
    sums = {
        name: f"_{name} + {running_sum(sql, range_keys, ['_serial'])}"
        for name, sql in values.items()
    }
    return result.unionByName(project(with_offsets, *rows.columns, **sums))


def with_median_candidates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Sql]
) -> DataFrame:
    """Flag, as ``median_candidate``, a bounded subset of each group that has the same median.

    The subset is all rows of an ordinary group, or the middle one or two of a hot group. Collect the
    flagged rows into a sorted array and pass it to ``array_median`` or ``array_lower_median``. Rows
    that tie on ``order`` stay in one partition, so it should end in a unique key.
    """
    normal_rows, hot_rows = HotKeys.find(rows, keys).split(rows)
    result = extend(normal_rows, median_candidate="true")
    if hot_rows is None:
        return result
    hot_rows = _number_across_partitions(hot_rows, keys, order)
    hot_rows = extend(hot_rows, median_candidate="abs(2 * _position - _total - 1) <= 1")
    return result.unionByName(hot_rows.drop("_position", "_total"))


def array_lower_median(sorted_array: Sql) -> Sql:
    return f"get({sorted_array}, int((size({sorted_array}) - 1) div 2))"


def array_median(sorted_array: Sql) -> Sql:
    """Return an expression for the median of a sorted numeric array; null if it is empty."""
    lower = array_lower_median(sorted_array)
    upper = f"get({sorted_array}, int(size({sorted_array}) div 2))"
    return f"IF({lower} = {upper}, {lower}, ({lower} + {upper}) / 2)"


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Sql]
) -> DataFrame:
    """Range-partition and sort rows, adding partition id ``_range`` and increasing ``_serial``."""
    sort_keys = [expr(sql) for sql in (*keys, *order)]
    partitioned = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range boundaries vary between executions, so materialise one copy for all consumers.
    return store(
        extend(
            partitioned,
            _range="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        ),
        "ranges",
    )


def _number_across_partitions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Sql]
) -> DataFrame:
    """Number each group's rows per range partition, offset by its counts in earlier partitions."""
    partitioned = _range_partition(rows, keys, order)
    range_keys = [*keys, "_range"]
    partition_by = f"PARTITION BY {', '.join(keys)}"
    offsets = project(
        aggregate(partitioned, range_keys, _last="max(_serial)", _rows="count(*)"),
        *range_keys,
        _offset=f"sum(_rows) OVER ({partition_by} ORDER BY _range) - _last",
        _total=f"sum(_rows) OVER ({partition_by})",
    )
    with_offsets = lookup(partitioned, store(offsets, "range_offsets"), range_keys)
    return extend(with_offsets, _position="_serial + _offset").drop(
        "_range", "_serial", "_offset"
    )
