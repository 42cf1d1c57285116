"""Sort an expensive DataFrame without computing it twice.

To sample range partition bounds, Spark's built-in sort runs the whole plan a second time, including
every join and wide column. Here the bounds come from a materialized table that only needs the keys.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from scoreloom.functions.sql import Sql, let, quote, struct
from scoreloom.operators.relational import aggregate, project
from scoreloom.runtime.scratch import ZSTD_OPTIONS, store
from scoreloom.runtime.session import hot_group_rows
from scoreloom.runtime.sizing import estimate_size_bytes, row_count_upper_bound
from scoreloom.sinks.packing import repartition_packed

_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 1_000_000

# Below these sizes, the overhead of an extra task and file outweighs the benefit.
_MIN_ROWS_PER_RANGE = 4096
_MIN_BYTES_TO_SPLIT = 256 << 10


@dataclass(frozen=True)
class KeyRanges:
    """A range partitioning on sort keys, nulls last. ``of_row`` computes a row's partition ID.

    Bounds sampled from any table give a correct sort; a different key distribution only causes
    skew. For large tables, ``packed`` shuffles the rows as compressed Arrow batches.
    """

    keys: Sequence[str]
    count: int = 1
    of_row: Sql = "0"
    packed: bool = False

    @classmethod
    def measure(cls, materialized_df: DataFrame, keys: Sequence[str]) -> "KeyRanges":
        """Compute ranges with roughly equal row counts, reading only the key columns."""
        conf = materialized_df.sparkSession.conf
        coalesce_enabled = (
            conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
        )
        if (
            coalesce_enabled
            and estimate_size_bytes(materialized_df) < _MIN_BYTES_TO_SPLIT
        ):
            return cls(keys)
        n_rows = row_count_upper_bound(materialized_df)
        max_ranges = (
            math.ceil(n_rows / _MIN_ROWS_PER_RANGE) if coalesce_enabled else n_rows
        )
        min_tasks = math.ceil(n_rows / hot_group_rows(materialized_df.sparkSession))
        if coalesce_enabled and min_tasks > 1:
            # Each task emits a packed batch per range, so use as few as will keep all cores busy.
            max_ranges = min(
                max_ranges,
                max(
                    min_tasks,
                    materialized_df.sparkSession.sparkContext.defaultParallelism,
                ),
            )
        n_ranges = min(max_ranges, int(conf.get("spark.sql.shuffle.partitions")))
        if n_ranges <= 1:
            return cls(keys)

        key_parts = (part for key in keys for part in (f"{key} IS NULL", key))
        sort_key = struct(
            **{f"part{index}": part for index, part in enumerate(key_parts)}
        )
        fraction = min(n_rows, n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES) / n_rows
        sample_df = project(
            materialized_df.select(*keys).sample(fraction, seed=0), place=sort_key
        )
        partition_expr = binary_search_sql(
            sort_key, _compute_range_bounds(sample_df, n_ranges), n_ranges
        )
        return cls(keys, n_ranges, partition_expr, packed=min_tasks > 1)

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort rows by key, with one partition per range."""
        if self.packed:
            partitioned_df = repartition_packed(df, self.count, self.of_row)
        else:
            partitioned_df = df.repartitionById(self.count, expr(self.of_row))
        return partitioned_df.sortWithinPartitions(*map(asc_nulls_last, self.keys))


def sort_single_pass(
    df: DataFrame, keys: Sequence[str], keys_from: DataFrame | None = None
) -> DataFrame:
    """Sort ``df`` so that its plan is executed only once.

    ``keys_from`` should be cheap to read and have a similar key distribution. If it is omitted,
    ``df`` is materialized first.
    """
    if not keys:
        return df
    if keys_from is None:
        df = keys_from = store(df, "unsorted", ZSTD_OPTIONS)
    return KeyRanges.measure(keys_from, keys).sort(df)


def _compute_range_bounds(sample_df: DataFrame, n_ranges: int) -> Sql:
    """Return an array literal with the lower bound of every range except the first."""
    quantile = f"get(places, int(n * bigint(size(places)) DIV {n_ranges}))"
    sorted_keys_df = aggregate(sample_df, [], places="sort_array(collect_list(place))")
    quantiles = f"transform(sequence(1, {n_ranges - 1}), n -> {quantile})"
    return collect_array_literal(project(sorted_keys_df, borders=quantiles))


def collect_array_literal(array_df: DataFrame) -> Sql:
    """Collect the small array in a one-row, one-column DataFrame as a constant SQL expression."""
    [field] = array_df.schema
    json_text = project(array_df, text=f"to_json({field.name})").first().text
    return f"from_json({quote(json_text)}, {quote(field.dataType.simpleString())})"


def binary_search_sql(sort_key: Sql, bounds: Sql, n_ranges: int) -> Sql:
    """Build SQL that counts the ``bounds`` at or below ``sort_key`` in logarithmic time."""
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range((n_ranges - 1).bit_length()))
    )
    advance_expr = (
        f"IF(own_place >= get({bounds}, passed + step - 1), passed + step, passed)"
    )
    return let(
        "own_place",
        sort_key,
        f"aggregate(array({steps}), 0, (passed, step) -> {advance_expr})",
    )
