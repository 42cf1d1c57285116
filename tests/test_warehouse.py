"""End-to-end CLI build tests: output files, resuming, quality gates and publishing."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from scoreloom import cli
from scoreloom.errors import SnapshotError
from scoreloom.jobs import indexes, views
from scoreloom.plans import publishing
from scoreloom.plans.snapshots import Snapshot, SnapshotId
from scoreloom.runtime.session import DOCUMENT_PART_BYTES
from scoreloom.sinks.tables import write_table
from tests import odd_corpus
from tests.brute_force.basics import column, distinct, instant
from tests.building import (
    alias,
    make_document,
    make_file_row,
    make_df,
    make_record_row,
    result,
    write_inputs,
)
from tests.comparing import assert_rows_match, read_json_entries

SNAPSHOT_ID = "2026-07-01T00:00:00Z"
FOLDER = "2026-07-01T00-00-00Z"
FACT_TABLE_NAME = "fact_results.parquet"

# Split every sorted output into multiple part files, as happens at scale.
MANY_PARTS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    DOCUMENT_PART_BYTES: "4000",
}


def get_modification_times(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def read_rows(table):
    part_files = sorted(Path(table).glob("part-*"))
    return [
        row
        for path in part_files
        for row in pq.read_table(path).to_pylist(maps_as_pydicts="strict")
    ]


def run(*args):
    return cli.main([str(arg) for arg in args])


def drop_written_at(entries):
    return [
        {name: entry[name] for name in entry if name != "written_at"}
        for entry in entries
    ]


def test_large_leaderboard_is_written_as_one_entry_across_part_files(
    session_with, tmp_path
):
    records = [
        make_record_row(
            f"data/s/{i}.json", make_document(str(i), [result(score=i)], f"m{i}")
        )
        for i in range(12_000)
    ]
    input_dir = write_inputs(tmp_path / "in", eval_records=records)
    indexes.comparison_index(
        session_with({DOCUMENT_PART_BYTES: 400_000}), input_dir, str(tmp_path)
    )
    output_path = tmp_path / FOLDER / "comparison_index/evals.json"
    [entry] = read_json_entries(output_path)
    assert column(entry["metrics"][0]["scores"], "score") == list(range(11_999, -1, -1))
    assert len(list(output_path.glob("part-*"))) == 3


def declared_type(fact):
    return "unspecified" if fact["declared"] == "other" else fact["declared"]


def expected_nested_fields(run, variant_check, cross_party_check):
    """Return the expected nested fields of a cell, given its representative run."""

    def select_fields(*names, **aliases):
        return {
            name: run[source]
            for name, source in (dict(zip(names, names)) | aliases).items()
        }

    def build_divergence(check):
        shared = {name: variant_check[name] for name in ("threshold", "basis")}
        return shared | {
            name: check.get(name) for name in ("magnitude", "differing_fields")
        }

    generation_args = select_fields(
        "temperature", "top_p", "top_k", "max_tokens", "reasoning"
    )
    return {
        "generation_config": select_fields(
            "prompt_template", "inference_platform", "inference_engine"
        )
        | {"generation_args": generation_args, "additional_details": None},
        "score_details": select_fields(
            "score", standard_error="score_se", sample_size="n_samples"
        )
        | {
            "confidence_interval": select_fields(
                lower="ci_lower", upper="ci_upper", level="ci_level"
            )
        },
        "source_metadata": select_fields("source_name", "source_type", "party")
        | {"source_organization_name": run["org_raw"], "source_organization_url": None},
        "eval_library": dict(zip(("name", "version"), run["library"])),
        "instance_file": select_fields(
            path="instance_file_path",
            format="instance_file_format",
            rows="instance_rows",
        ),
        "annotations": {
            "reproducibility_gap": select_fields(
                "required_count", "populated_count", "missing_fields"
            ),
            "completeness": select_fields(
                score="completeness_score", missing_fields="undocumented"
            ),
            "provenance": select_fields(
                "party", "reporting_orgs", organization_name="org_raw"
            )
            | {"declared_type": declared_type(run)},
            "variant_divergence": build_divergence(variant_check),
            "cross_party_divergence": build_divergence(cross_party_check)
            | select_fields(organization_count="org_count"),
        },
    }


def test_oversized_nested_row_error_reports_key(session_with, odd_dir):
    with pytest.raises(SnapshotError, match="nested row of .*_key"):
        views.nested_serving_views(
            session_with({"spark.scoreloom.maxRowBytes": "500"}), odd_dir
        )


def test_snapshot_id_parsing():
    raw_ids = (SNAPSHOT_ID, FOLDER, "2026-07-01", "2026-07-01T02:00:00.5+02:00")
    assert {SnapshotId.parse(raw_id) for raw_id in raw_ids} == {
        SnapshotId(instant("2026-07-01"))
    }
    with pytest.raises(SnapshotError):
        SnapshotId.parse("../latest")


def test_resume_rejects_empty_composite_map(spark, tmp_path, capsys):
    write_table(spark.range(0), str(tmp_path / FOLDER), "source_composites")
    assert (
        run(
            "build",
            "--warehouse",
            tmp_path,
            "--checkpoints",
            tmp_path,
            "--from-stage",
            "clean",
        )
        == 2
    )
    assert "maps no source" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("tables", "message"),
    [
        ({"record_files": []}, "no record files"),
        ({"entity_aliases": []}, "entity_aliases"),
        (
            {"canonical_composites": [{"id": "a-b"}, {"id": "a_b"}]},
            "source_config more than once",
        ),
        (
            {
                "canonical_families": [
                    {"id": name, "benchmark_ids": '["quiz"]'} for name in "ab"
                ]
            },
            "benchmark_id more than once",
        ),
    ],
)
def test_invalid_inputs_fail_before_any_write(spark, tmp_path, capsys, tables, message):
    valid_tables = odd_corpus.REGISTRY | {
        "record_files": [make_file_row("data/s/1.json", make_document())]
    }
    input_dir = write_inputs(tmp_path / "in", **valid_tables | tables)
    output_dir = tmp_path / "out"
    assert (
        run(
            "build",
            "--input",
            input_dir,
            "--warehouse",
            output_dir,
            "--checkpoints",
            output_dir,
        )
        == 2
    )
    assert message in capsys.readouterr().err and not output_dir.exists()


def test_missing_cards_only_warn(spark, odd_dir, tmp_path, caplog):
    path_args = (
        "--input",
        odd_dir,
        "--cards",
        tmp_path,
        "--checkpoints",
        tmp_path / "stages",
    )
    assert run("build", *path_args, "--warehouse", tmp_path, "--to-stage", "load") == 0
    assert "no benchmark cards" in caplog.text


def test_apply_aliases_updates_snapshot_without_source_records(spark, tmp_path, capsys):
    records = [
        make_record_row(f"data/s/{name}.json", make_document(name, model=name))
        for name in ("owl", "Bird")
    ]
    initial_aliases = [alias("model", "owl", "acme/owl")]
    input_dir = write_inputs(
        tmp_path / "in", eval_records=records, entity_aliases=initial_aliases
    )
    path_args = (
        "--warehouse",
        tmp_path / "warehouse",
        "--checkpoints",
        tmp_path / "stages",
    )
    build_args = (
        "--input",
        input_dir,
        "--record-table",
        "--snapshot-id",
        FOLDER,
        "--to-stage",
        "tables",
    )
    assert run("build", *path_args, *build_args) == 0

    write_inputs(
        tmp_path / "in",
        entity_aliases=[*initial_aliases, alias("model", "bird", "acme/owl")],
    )
    assert run("apply-aliases", *path_args, "--registry", input_dir) == 0
    assert capsys.readouterr().out.split()[-4:] == ["rekeyed", "1", "unchanged", "1"]
    models = read_rows(tmp_path / "warehouse" / FOLDER / "models.parquet")
    assert column(models, "raw_model_ids") == [["Bird", "owl"]]


def write_facts(spark, warehouse_dir, snapshot_date, fact_ids, sealed=True):
    prefixes = "model benchmark metric org harness group".split()
    constant_columns = [
        f"'x' AS {prefix}_{suffix}" for prefix in prefixes for suffix in ("id", "key")
    ]
    facts_df = make_df(spark, fact_id=fact_ids).selectExpr("*", *constant_columns)
    snapshot = Snapshot(spark, str(warehouse_dir), SnapshotId.parse(snapshot_date))
    write_table(facts_df, snapshot.folder, "fact_results", ["fact_id"])
    if sealed:
        snapshot.seal()
    return snapshot


def test_gate_exit_status(spark, tmp_path):
    assert run("gate", tmp_path) == 2
    valid_snapshot = write_facts(spark, tmp_path, "2026-06-30", ["a", "b"])
    assert run("gate", tmp_path) == 0
    write_facts(spark, tmp_path, "2026-07-01", ["a", "a"])
    assert run("gate", tmp_path) == 1
    assert run("gate", valid_snapshot.folder) == 0


def test_table_is_overwritten_only_on_successful_write(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(PySparkException, match="lost"):
        write_table(
            spark.range(3).selectExpr("int(raise_error('lost')) id"),
            str(tmp_path),
            "numbers",
        )
    assert len(read_rows(tmp_path / "numbers.parquet")) == 3
    assert write_table(spark.range(2), str(tmp_path), "numbers").count() == 2


def test_publishing(spark, tmp_path, capsys):
    source = tmp_path / "warehouse"
    target = tmp_path / "public"
    publish_args = ("publish", "--warehouse", source, "--target", target)
    assert run(*publish_args) == 2

    old_snapshot = write_facts(spark, source, "2026-06-30", ["old"])
    old_snapshot.write_document("notes/retired", spark.range(40), "id")
    old_snapshot.seal()
    assert run(*publish_args) == 0
    assert column(
        read_json_entries(target / "latest/notes/retired.json"), "id"
    ) == list(range(40))
    old_snapshot_mtimes = get_modification_times(target / old_snapshot.id.folder_name)

    write_facts(spark, source, "2026-07-01", ["new"])
    assert run(*publish_args) == 0
    assert (
        get_modification_times(target / old_snapshot.id.folder_name)
        == old_snapshot_mtimes
    )
    assert not (target / "latest/notes").exists()
    for name in ("latest", FOLDER):
        assert column(read_rows(target / name / FACT_TABLE_NAME), "fact_id") == ["new"]

    published_mtimes = get_modification_times(target)
    assert (
        run(*publish_args) == 0 and get_modification_times(target) == published_mtimes
    )

    write_facts(spark, source, "2026-07-01", ["corrected"])
    assert run(*publish_args) == 0
    assert [
        path.name for path in (target / "latest").iterdir() if path.name[0] != "_"
    ] == [FACT_TABLE_NAME]
    assert column(read_rows(target / FOLDER / FACT_TABLE_NAME), "fact_id") == [
        "corrected"
    ]

    (source / FOLDER / "headline" / "signals.json").mkdir(parents=True)
    assert run(*publish_args) == 2, "a half-written snapshot must not become 'latest'"

    capsys.readouterr()
    assert run("superseded", target, "--keep", 1) == 0
    [superseded_path] = capsys.readouterr().out.split()
    assert column(read_rows(Path(superseded_path, FACT_TABLE_NAME)), "fact_id") == [
        "old"
    ]


def test_cli_lists_and_runs_jobs(spark, odd_dir, odd_expected, tmp_path, capsys):
    assert run("jobs") == 0 and "benchmark_stems" in capsys.readouterr().out
    assert run("run", "benchmark_stems", "--input", odd_dir, "--output", tmp_path) == 0
    rows = read_rows(tmp_path / "benchmark_stems.parquet")
    assert_rows_match(rows, odd_expected.benchmark_stems, ["benchmark_id"])
