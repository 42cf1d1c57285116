"""Split one large JSON object or array into smaller ones, scanning byte ranges in parallel.

The meaning of a comma depends on the parser state at that offset: whether it is inside a string,
and the nesting depth. Each range is therefore first summarized by its effect on that state, for
every possible starting state. Prefix sums over these summaries, one row per range, give each range
its actual starting state. Each range is then split at its first top-level comma, if it has one.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions import json_syntax
from scoreloom.functions.sql import let, matches
from scoreloom.operators.relational import aggregate, extend, project, unpivot
from scoreloom.runtime import folders
from scoreloom.runtime.scratch import store
from scoreloom.runtime.session import json_range_bytes
from scoreloom.runtime.workers import Batches, map_batches, open_filesystem

_QUOTE, _BACKSLASH, _COMMA = b'"\\,'
_DEPTH_STEPS = np.zeros(256, np.int8)
_DEPTH_STEPS[list(b"[{")], _DEPTH_STEPS[list(b"]}")] = 1, -1

_SUMMARY_SCHEMA = "number long, first_byte binary, leaves_escape int, quotes array<long>, rises array<long>"
_PRECEDING_RANGES_WINDOW = (
    "ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def split_text(file_df: DataFrame, n_bytes: int) -> DataFrame:
    """Split the ``content`` of a single-row DataFrame into sections. See ``split_file``."""
    step = json_range_bytes(file_df.sparkSession)
    slices_expr = (
        f"transform(sequence(1, {n_bytes}, {step}), at -> substring(bytes, at, {step}))"
    )
    slices_df = file_df.selectExpr(
        f"posexplode({let('bytes', 'binary(content)', slices_expr)}) AS (at, content)"
    )
    ranges_df = store(project(slices_df, "content", number="bigint(at)"), "byte_ranges")
    n_ranges = -(-n_bytes // step)
    return _split_sections(
        ranges_df.repartition(
            _get_task_count(file_df.sparkSession, n_ranges), "number"
        ),
        n_ranges,
    )


def split_file(spark: SparkSession, folder: str, name: str, n_bytes: int) -> DataFrame:
    """Split a JSON file into rows of ``section`` and ``content``. No task reads the whole file.

    Each section is an object or array holding consecutive members of the original. If the file is
    not exactly one UTF-8 JSON value, the result is a single section with null content.
    """
    step = json_range_bytes(spark)
    n_ranges = -(-n_bytes // step)
    read_fn = partial(
        _read_ranges, folder=folders.qualified_uri(spark, folder), name=name, step=step
    )
    range_ids_df = spark.range(n_ranges, numPartitions=_get_task_count(spark, n_ranges))
    return _split_sections(
        map_batches(range_ids_df, read_fn, "number long, content binary"), n_ranges
    )


def _get_task_count(spark: SparkSession, n_ranges: int) -> int:
    return min(n_ranges, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _split_sections(ranges_df: DataFrame, n_ranges: int) -> DataFrame:
    spark = ranges_df.sparkSession
    malformed_df = project(spark.range(1), section="id", content="string(NULL)")
    states_df = store(
        _compute_parser_states(
            map_batches(ranges_df, _summarise_ranges, _SUMMARY_SCHEMA)
        ),
        "range_states",
    )
    file_summary = aggregate(
        states_df,
        [],
        is_balanced="sum(n_quotes) % 2 = 0 AND sum(rise) = 0",
        is_list="min_by(first_byte, IF(length(first_byte) > 0, number, NULL)) = binary('[')",
    ).first()
    if not file_summary.is_balanced:
        return malformed_df

    splits_df = map_batches(
        ranges_df.join(states_df, "number"), _find_split_points, "number long, cut int"
    )
    splits_df = store(
        extend(splits_df, section=f"count(cut) OVER ({_PRECEDING_RANGES_WINDOW})"),
        "range_cuts",
    )
    opening, closing = "[]" if file_summary.is_list else "{}"
    head = f"IF(cut IS NULL, content, concat(substring(content, 1, cut), binary('{closing}')))"
    tail = f"concat(binary('{opening}'), substring(content, cut + 2))"
    fragments_df = unpivot(
        ranges_df.join(splits_df, "number"),
        ["number"],
        [dict(section="section", piece=head), dict(section="section + 1", piece=tail)],
    )
    partitioned_df = fragments_df.where("piece IS NOT NULL").repartition(
        _get_task_count(spark, n_ranges), "section"
    )
    content_expr = (
        "try_validate_utf8(string(listagg(piece) WITHIN GROUP (ORDER BY number)))"
    )
    validated_df = extend(
        aggregate(partitioned_df, ["section"], content=content_expr),
        is_valid=json_syntax.is_valid("content"),
        is_empty=matches("content", r"^\s*+[\[{]\s*+[\]}]"),
    )
    sections_df = store(validated_df, "json_sections")
    # With multiple sections, an empty one indicates an extra comma in the input.
    is_well_formed = "bool_and(is_valid) AND (count(*) = 1 OR NOT bool_or(is_empty))"
    if not aggregate(sections_df, [], is_sound=is_well_formed).first().is_sound:
        return malformed_df
    return sections_df.select("section", "content")


def _compute_parser_states(summaries_df: DataFrame) -> DataFrame:
    """Compute each range's starting parser state: ``escaped``, ``in_string`` and ``depth``."""
    previous_escape = f"last(leaves_escape, true) OVER ({_PRECEDING_RANGES_WINDOW})"
    states_df = extend(summaries_df, escaped=f"nvl({previous_escape}, 0)")
    states_df = extend(states_df, n_quotes="quotes[escaped]")
    states_df = extend(
        states_df,
        in_string=f"int(nvl(sum(n_quotes) OVER ({_PRECEDING_RANGES_WINDOW}), 0) % 2)",
    )
    states_df = extend(states_df, rise="rises[2 * escaped + in_string]")
    return extend(
        states_df, depth=f"nvl(sum(rise) OVER ({_PRECEDING_RANGES_WINDOW}), 0)"
    )


class _RangeScanner:
    """Scan a byte range for quotes and brackets, given whether its first byte is escaped."""

    def __init__(self, content: bytes, escaped: int):
        # Mask escaped backslashes first, so that every remaining one escapes the next byte.
        masked = (
            (b"\\" * escaped + content).replace(b"\\\\", b"__").replace(b'\\"', b"__")
        )
        self._bytes = np.frombuffer(masked, np.uint8)[escaped:]
        self._has_odd_quotes = np.logical_xor.accumulate(self._bytes == _QUOTE)
        self.odd_quotes = int(self._has_odd_quotes[-1])
        self.leaves_escape = int(self._bytes[-1] == _BACKSLASH)

    def rise(self, in_string: int) -> int:
        return int(self._steps(in_string).sum())

    def first_top_comma(self, in_string: int, depth: int) -> int | None:
        is_comma = (self._bytes == _COMMA) & (self._has_odd_quotes == in_string)
        comma_offsets = np.flatnonzero(
            is_comma & (depth + np.cumsum(self._steps(in_string)) == 1)
        )
        return int(comma_offsets[0]) if len(comma_offsets) else None

    def _steps(self, in_string: int) -> np.ndarray:
        return _DEPTH_STEPS[self._bytes] * (self._has_odd_quotes == in_string)


def _summarise_ranges(batches: Batches) -> Batches:
    for row in (row for batch in batches for row in batch.to_pylist()):
        scanners = [_RangeScanner(row["content"], escaped) for escaped in (0, 1)]
        # Ranges have even length, so an all-backslash range preserves the incoming escape state.
        leaves_escape = (
            scanners[0].leaves_escape if row["content"].strip(b"\\") else None
        )
        summary = dict(
            number=[row["number"]],
            first_byte=[row["content"].lstrip()[:1]],
            leaves_escape=pa.array([leaves_escape], pa.int32()),
            quotes=[[scanner.odd_quotes for scanner in scanners]],
            rises=[
                [
                    scanner.rise(in_string)
                    for scanner in scanners
                    for in_string in (0, 1)
                ]
            ],
        )
        yield pa.record_batch(summary)


def _find_split_points(batches: Batches) -> Batches:
    for batch in batches:
        split_points = [
            _RangeScanner(row["content"], row["escaped"]).first_top_comma(
                row["in_string"], row["depth"]
            )
            for row in batch.to_pylist()
        ]
        yield pa.record_batch(
            dict(number=batch["number"], cut=pa.array(split_points, pa.int32()))
        )


def _read_ranges(batches: Batches, folder: str, name: str, step: int) -> Batches:
    with open_filesystem(folder).open_input_file(name) as file:
        for range_id in (
            range_id for batch in batches for range_id in batch["id"].to_pylist()
        ):
            content = file.read_at(step, range_id * step)
            yield pa.record_batch(dict(number=[range_id], content=[content]))
