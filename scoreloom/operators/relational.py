"""General-purpose DataFrame transformations that tolerate key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from scoreloom.functions.sql import Sql, quote, struct


def project(rows: DataFrame, *columns: str, **expressions: Sql) -> DataFrame:
    """Select columns, followed by named expressions."""
    return rows.selectExpr(
        *columns, *(f"{sql} AS {name}" for name, sql in expressions.items())
    )


def extend(rows: DataFrame, **expressions: Sql) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate(rows: DataFrame, keys: Sequence[str], **aggregations: Sql) -> DataFrame:
    """Aggregate to one row per distinct key, or to exactly one row if there are no keys."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def evaluate_once(rows: DataFrame, name: str, expression: Sql) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of re-evaluating it.

    Spark pushes a filter through a projection by inlining the expression at every reference to
    the column. It does not push a filter through a generator.
    """
    return rows.selectExpr("*", f"explode(array({expression})) AS {name}")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    within: Sequence[str] = (),
) -> DataFrame:
    """Join rows to a lookup table with at most one row per key, using null-safe equality.

    Spark decides whether to broadcast the table based on its size. If it is not broadcast, the
    null-safe condition forces a new shuffle on both sides, even if the table was just grouped by
    the same keys. Adaptive execution needs those shuffles to split a hot key across tasks.

    ``within`` lists additional join keys that are never null. If both sides were partitioned on
    one of them with ``repartitionById``, they are joined without another shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in (*keys, *within)}
    condition = " AND ".join(
        f"{key} {'=' if key in within else '<=>'} {alias}"
        for key, alias in key_aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregations: Sql
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this never forces a group into one task."""
    return lookup(rows, aggregate(rows, keys, **aggregations), keys)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[Sql], order: Sequence[Sql], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in ``position``.

    Spark applies a row number limit in every task before the shuffle as well as after it, so a
    hot group shuffles only ``limit`` rows per task.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    return extend(rows, position=f"row_number() OVER ({window})").where(
        f"position <= {limit}"
    )


def first_row_per_group(
    rows: DataFrame, keys: Sequence[Sql], order: Sequence[Sql]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order, 1).drop("position")


def unpivot(
    rows: DataFrame, id_columns: Sequence[str], projections: Iterable[dict[str, Sql]]
) -> DataFrame:
    """Expand each row into one row per projection. All projections must define the same columns."""
    structs = ", ".join(struct(**projection) for projection in projections)
    return rows.selectExpr(*id_columns, f"inline(array({structs}))")


def collect_distinct_elements(
    rows: DataFrame, keys: Sequence[str], array_columns: Sequence[str]
) -> DataFrame:
    """Collect each array column's sorted distinct elements per key, deduplicating map-side."""
    unpivoted = unpivot(
        rows, keys, ({"_list": quote(name), "_entries": name} for name in array_columns)
    )
    elements = project(unpivoted, *keys, "_list", _entry="explode_outer(_entries)")
    aggregations = {
        name: f"sort_array(collect_set(IF(_list = {quote(name)}, _entry, NULL)))"
        for name in array_columns
    }
    return aggregate(elements, keys, **aggregations)


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def cross_join_single_rows(*single_rows: DataFrame) -> DataFrame:
    """Combine single-row tables into one row with all their columns."""
    unioned = union_by_name(*single_rows)
    return aggregate(
        unioned, [], **{name: f"first({name}, true)" for name in unioned.columns}
    )


def with_scalar_columns(rows: DataFrame, single_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row table to every row."""
    return rows.withColumns(
        {name: single_row.select(name).scalar() for name in single_row.columns}
    )


def create_label_table(
    spark: SparkSession, name: str, values: Iterable[str]
) -> DataFrame:
    """Create a table of fixed labels, so that reports can include labels with no matching rows."""
    values_sql = ", ".join(f"({quote(value)})" for value in values)
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS labels({name})")


def fill_null_counts(rows: DataFrame, count_columns: Iterable[str]) -> DataFrame:
    """Replace null counts from an outer join with 0."""
    return extend(rows, **{name: f"coalesce({name}, 0)" for name in count_columns})


def fill_null_arrays(rows: DataFrame, array_columns: Iterable[str]) -> DataFrame:
    """Replace null arrays from an outer join with empty arrays."""
    return extend(
        rows, **{name: f"coalesce({name}, array())" for name in array_columns}
    )
