"""Tests for sorted table writes, multi-part documents, and crash-safe overwrites."""

import random
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf
from scoreloom.plans import publishing
from scoreloom.plans.corpus import Corpus
from scoreloom.plans.snapshots import Snapshot, SnapshotId
from scoreloom.runtime import commits, folders
from scoreloom.sinks import transfers
from scoreloom.sinks.sorting import KeyRanges
from scoreloom.sinks.tables import read_table, write_table
from tests.building import NO_BROADCAST_CONF, make_df
from tests.comparing import read_json_entries

ENTRY_SCHEMA = "key string, items array<struct<text string>>"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class SimulatedCrash(BaseException):
    """Simulates a machine failure that aborts the run without any cleanup."""


def read_part_files(table):
    return [pq.read_table(part).to_pylist() for part in sorted(table.glob("part-*"))]


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("has_narrow_keys", [True, False])
def test_sorted_write_evaluates_plan_once_and_balances_partitions(
    spark, tmp_path, has_narrow_keys
):
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: udf_calls.add(1) or str(value))
    skewed_key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN md5(string(id)) END AS key"
    )
    keys_df = spark.range(40_000).selectExpr(skewed_key_expr, "id")
    payload_df = keys_df.withColumn("payload", counting_udf("id"))
    write_table(
        payload_df,
        str(tmp_path),
        "t",
        ["key", "id"],
        keys_df if has_narrow_keys else None,
    )

    parts = read_part_files(tmp_path / "t.parquet")
    sort_keys = [
        (row["key"] is None, row["key"], row["id"]) for part in parts for row in part
    ]
    assert udf_calls.value == len(sort_keys) == 40_000 and sort_keys == sorted(
        sort_keys
    )
    assert len(parts) == 8 and max(map(len, parts)) < 1.5 * 40_000 / 8


def test_payload_is_joined_to_facts_once(session_with, odd_dir, tmp_path):
    spark = session_with(NO_COALESCE_CONF | NO_BROADCAST_CONF)
    corpus = Corpus.open(spark, odd_dir)
    udf_calls = spark.sparkContext.accumulator(0)
    counted_prompt = udf(lambda prompt, score: udf_calls.add(1) or prompt)(
        "prompt_template", "score"
    )
    fact_df = corpus.fact_table.withColumn("prompt_template", counted_prompt)
    snapshot = Snapshot(spark, str(tmp_path), SnapshotId.now())
    written_df = snapshot.write("fact_table", fact_df, keys_from=corpus.facts)
    assert udf_calls.value == written_df.count() and len(written_df.inputFiles()) == 8


def test_sorts_correctly_with_range_bounds_from_unrelated_keys(session_with):
    spark = session_with(NO_COALESCE_CONF)
    ranges = KeyRanges.measure(
        make_df(spark, key=["it's", '"\\', "é", "${x}", None]), ["key"]
    )
    df = make_df(spark, key=["😀", None, "", "￿", "j", "é", "it's"])
    actual = [row.key for row in ranges.sort(df).collect()]
    assert ranges.count == 5 and actual == ["", "it's", "j", "é", "￿", "😀", None]


@pytest.fixture
def until_killed(monkeypatch):
    """Return a function that runs an action, injects a crash at step n and reports whether it crashed.

    If that step is a file transfer, half of the files are transferred before the crash.
    """

    def run_with_crash(action, crash_step):
        step_counter = count()

        def inject_crash(patch, module, name):
            original = getattr(module, name)

            def wrapper(spark, operand, *args):
                if next(step_counter) != crash_step:
                    return original(spark, operand, *args)
                if module is transfers:
                    original(spark, sorted(operand)[::2], *args)
                raise SimulatedCrash

            patch.setattr(module, name, wrapper)

        with monkeypatch.context() as patch:
            for name in ("pin", "settle"):
                inject_crash(patch, commits, name)
            for name in ("copy_files", "move_files"):
                inject_crash(patch, transfers, name)
            try:
                action()
            except SimulatedCrash:
                return True
        return False

    return run_with_crash


@pytest.fixture
def no_renamed_data(monkeypatch, spark):
    original_rename = folders.rename

    def checked_rename(session, source, destination):
        assert folders.is_file(spark, source) or not transfers.list_file_paths(
            spark, source
        )
        assert "part-" not in source
        original_rename(session, source, destination)

    monkeypatch.setattr(folders, "rename", checked_rename)


def test_table_overwrite_is_atomic_at_every_crash_point(
    spark, tmp_path, until_killed, no_renamed_data
):
    def write_ids(output_dir, start):
        return write_table(
            spark.range(start, start + 4, numPartitions=4), str(output_dir), "t"
        )

    observed_ids = []
    for step in count():
        output_dir = tmp_path / str(step)
        write_ids(output_dir, 0)
        crashed = until_killed(lambda: write_ids(output_dir, 10), step)
        observed_ids.append(collect_sorted_ids(read_table(spark, str(output_dir), "t")))
        write_ids(output_dir, 20)
        assert collect_sorted_ids(
            spark.read.parquet(str(output_dir / "t.parquet"))
        ) == [20, 21, 22, 23]
        if not crashed:
            break
    assert observed_ids == [[0, 1, 2, 3]] * 2 + [[10, 11, 12, 13]] * 3


def test_ignores_orphaned_files_from_failed_write(spark, tmp_path):
    write_table(spark.range(2), str(tmp_path), "t")
    orphaned_task_dir = (
        tmp_path / "t.parquet/_temporary/0/task_202607010000_0001_m_000000"
    )
    spark.range(100, 102).coalesce(1).write.parquet(str(orphaned_task_dir))
    assert collect_sorted_ids(write_table(spark.range(5, 7), str(tmp_path), "t")) == [
        5,
        6,
    ]


def test_overwrites_table_written_by_external_tool(spark, tmp_path):
    (tmp_path / "folder.parquet").mkdir()
    for path in ("folder.parquet/data.parquet", "file.parquet"):
        pq.write_table(spark.range(3).toArrow(), tmp_path / path)
        assert collect_sorted_ids(
            write_table(spark.range(7, 8), str(tmp_path), path.split(".")[0])
        ) == [7]


def test_publish_updates_latest_atomically_at_every_crash_point(
    spark, tmp_path, until_killed, no_renamed_data
):
    def create_warehouse(day, start):
        snapshot = Snapshot(spark, str(tmp_path / day), SnapshotId.parse(day))
        for name in ("a", "nested/b", f"only/{start}"):
            write_table(
                spark.range(start, start + 2, numPartitions=2), snapshot.folder, name
            )
        snapshot.seal()
        return snapshot.root

    old_root = create_warehouse("2026-06-30", 0)
    new_root = create_warehouse("2026-07-01", 10)
    observed_ids = []
    for step in count(1):
        target_dir = tmp_path / f"public-{step}"
        latest_dir = target_dir / publishing.LATEST
        publishing.publish(spark, old_root, str(target_dir))
        crashed = until_killed(
            lambda: publishing.publish(spark, new_root, str(target_dir)), step
        )
        observed_ids.append(
            [
                collect_sorted_ids(read_table(spark, str(latest_dir), name))
                for name in ("a", "nested/b")
            ]
        )
        assert Snapshot.find(spark, str(target_dir)).id.time.month == (
            7 if step > 2 else 6
        )

        published = publishing.publish(spark, new_root, str(target_dir))
        for snapshot_dir in (latest_dir, target_dir / published.id.folder_name):
            tables = {part.parent for part in snapshot_dir.rglob("part-*")}
            assert [read_part_files(table) for table in tables] == [
                [[{"id": 10}], [{"id": 11}]]
            ] * 3
        assert not (latest_dir / "only/0.parquet").exists()
        if not crashed:
            break
    assert observed_ids == [[[0, 1]] * 2] * 7 + [[[10, 11]] * 2] * 3


def test_republish_copies_only_changed_files(spark, tmp_path):
    snapshot = Snapshot(
        spark, str(tmp_path / "warehouse"), SnapshotId.parse("2026-07-01")
    )
    write_table(spark.range(3), snapshot.folder, "kept")

    def publish_note(note):
        snapshot.write_document("note", make_df(spark, note=[note]))
        snapshot.seal()
        publishing.publish(spark, snapshot.root, str(tmp_path))
        [entry] = read_json_entries(tmp_path / "latest/note.json")
        parts = (tmp_path / "latest/kept.parquet").glob("part-*")
        return entry["note"], {part: part.stat().st_mtime_ns for part in parts}

    (first_note, first_mtimes), (second_note, second_mtimes) = publish_note(
        "first"
    ), publish_note("second")
    assert (first_note, second_note) == (
        "first",
        "second",
    ) and first_mtimes == second_mtimes
