"""Tests for reading and validating inputs. All malformed records are synthetic."""

import copy
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from scoreloom.errors import InputError
from scoreloom.jobs import loading
from scoreloom.sinks.tables import read_table
from scoreloom.sources import cards, records, registry
from scoreloom.sources.records import SourceFilter
from scoreloom.sources.schema import RECORD_SCHEMA
from scoreloom.sources.trees import list_tree
from tests import odd_corpus
from tests.brute_force import inputs
from tests.building import (
    make_document,
    make_file_row,
    make_df,
    result,
    write_inputs,
    write_file_tree,
)
from tests.comparing import assert_rows_match, read_json_entries, collect_dicts
from tests.odd_corpus import EDGE_CASE_FILES, DEEP, LONG_KEY, OVERSIZED_FILES

ABSENT = object()


def make_example_value(schema):
    """Build an example value that populates every field in the schema."""
    if isinstance(schema, dict):
        return {
            name.rstrip("!"): make_example_value(subschema)
            for name, subschema in schema.items()
            if name != "*"
        }
    if isinstance(schema, list):
        return [make_example_value(schema[0]), make_example_value(schema[0])]
    if isinstance(schema, set):
        return "continuous" if "continuous" in schema else min(schema)
    return {str: "a", bool: True, inputs.MAP: {"key": "a"}}.get(schema, 1)


def iter_field_paths(value, path=()):
    keys = (
        value if isinstance(value, dict) else range(1 if isinstance(value, list) else 0)
    )
    if isinstance(value, dict):
        yield (*path, "undeclared")
    for key in keys:
        yield (*path, key)
        yield from iter_field_paths(value[key], (*path, key))


def replace_at_path(original, path, value):
    root = parent = copy.deepcopy(original)
    for key in path[:-1]:
        parent = parent[key]
    parent[path[-1]] = value
    if value is ABSENT:
        del parent[path[-1]]
    return root


def collect_validation_results(spark, documents):
    files_df = make_df(
        spark,
        file_path=[f"data/s/{i:05d}.json" for i in range(len(documents))],
        content=[json.dumps(document) for document in documents],
    )
    validated_df = records.validate_files(files_df.repartition(8))
    return sorted(validated_df.select("file_path", "status", "reason").collect())


def test_validation_matches_reference_for_every_field_and_value_type(spark):
    full_record = make_example_value(inputs.RECORD_SHAPE)
    values = [
        ABSENT,
        None,
        "",
        "levels",
        "1",
        0,
        2.0,
        0.5,
        True,
        [],
        [None],
        {},
        {"a: b": {}},
    ]
    cases = [
        (path, value) for path in iter_field_paths(full_record) for value in values
    ]
    documents = [replace_at_path(full_record, *case) for case in cases]
    mismatches = [
        (case, row.reason)
        for case, document, row in zip(
            cases, documents, collect_validation_results(spark, documents)
        )
        if row.status != inputs.get_validation_status(document)
    ]
    assert inputs.get_validation_status(full_record) == "accepted" and len(cases) > 1000
    assert not mismatches[:5]


def test_rejection_reason_includes_field_path(spark):
    invalid_docs = {
        "record has the unknown key extra": make_document() | {"extra": 1},
        "record.model_info.id is missing": make_document(model=None),
        "record.evaluation_results[].score_details.score has the wrong type": make_document(
            results=[result(), result(score="0.5")]
        ),
    }
    assert [
        row.reason
        for row in collect_validation_results(spark, list(invalid_docs.values()))
    ] == list(invalid_docs)


def test_ingest_writes_typed_records_and_rejects(spark, tmp_path):
    full_record = replace_at_path(
        make_example_value(inputs.RECORD_SHAPE),
        ("evaluation_results", 0, "score_details", "score"),
        0.1 + 0.2,
    )
    files = [
        make_file_row("data/s/good.json", full_record),
        make_file_row("data/s/a.json", "{"),
        make_file_row("data/s/b.json", ""),
    ]
    input_dir = write_inputs(tmp_path / "in", record_files=files)
    output_dir = str(tmp_path / "out")
    loading.ingest_record_files(spark, input_dir, output_dir)

    written_df = read_table(spark, output_dir, "eval_records")
    assert written_df.schema == RECORD_SCHEMA
    [loaded_record] = collect_dicts(written_df)
    for entry in loaded_record["evaluation_results"]:
        entry["source_data"] = json.loads(entry["source_data"])
        metric = entry["metric_config"]
        metric["metric_parameters"] = json.loads(metric["metric_parameters"])
    assert loaded_record == full_record | {
        "record_path": "data/s/good.json",
        "source_config": "s",
    }
    assert read_table(spark, output_dir, "reject_counts").collect() == [
        ("s", "read_error", 2)
    ]
    [reason] = loading.rejection_reasons(spark, input_dir).collect()
    assert (reason.file_count, reason.first_path) == (2, "data/s/a.json")


def test_audit_samples_first_three_failures(spark, tmp_path):
    files = [make_file_row(f"data/s/{i}.json", "[]") for i in range(5)]
    input_dir = write_inputs(tmp_path / "in", record_files=files)
    loading.audit_record_files(spark, input_dir, str(tmp_path / "out"))
    [entry] = read_json_entries(tmp_path / "out" / "example_failures.json")
    assert [example["file_path"][-6] for example in entry["examples"]] == [
        "0",
        "1",
        "2",
    ]


def test_reads_record_files_from_directory_tree(spark, tmp_path):
    files = [
        make_file_row("data/a b+c%20 (é)/d/m/1.json", make_document()),
        make_file_row("data/s/bytes.json", None),
    ]
    files += [
        make_file_row("data/s/no bytes é+.json", ""),
        make_file_row("data/s/plain.gz", "{}"),
        *EDGE_CASE_FILES,
    ]
    input_dir = write_file_tree(
        tmp_path / "in [1] é", [*files, make_file_row("elsewhere/1.json", "{}")]
    )
    actual = collect_dicts(records.read_record_files(spark, input_dir))
    assert_rows_match(actual, files, ["file_path"])


def test_lists_wide_directory_tree_in_multiple_passes(spark, tmp_path):
    files = [
        make_file_row(f"data/s{n % 3}/d{n % 300}/m{n}/1.json", "{}") for n in range(900)
    ]
    listing_df = list_tree(spark, write_file_tree(tmp_path, files), ["data", "absent"])
    assert sorted(row.file_path for row in listing_df.collect()) == sorted(
        f["file_path"] for f in files
    )


def test_directory_tree_and_file_table_give_same_validation_results(spark, tmp_path):
    tree_dir = write_file_tree(tmp_path / "tree", EDGE_CASE_FILES)
    table_dir = write_inputs(tmp_path / "table", record_files=EDGE_CASE_FILES)
    tree_rows, table_rows = (
        sorted(loading.ingest_record_files(spark, input_dir).collect())
        for input_dir in (tree_dir, table_dir)
    )
    assert tree_rows == table_rows and len(tree_rows) == len(EDGE_CASE_FILES)


def test_extreme_values_are_validated_by_content(spark):
    args_by_status = {
        "accepted": {"prompt_template": "long " * 4_200_000, "max_tokens": 10**20},
        "validation_error": {"max_tokens": -(10**20)},
    }
    documents = [
        make_document(results=[result(args=args)]) for args in args_by_status.values()
    ]
    assert [row.status for row in collect_validation_results(spark, documents)] == list(
        args_by_status
    )


def test_long_malformed_files_are_read_errors(spark):
    valid = json.dumps(make_document(run="r" * 2000))
    malformed = [
        valid[:-1],
        valid * 2,
        f"{valid},{valid}",
        f"{valid}]",
        valid.replace('"', "'"),
    ]
    malformed += [valid.replace("0.5", "NaN"), "[" * 3000]
    files_df = make_df(
        spark, file_path=["data/s/1.json"] * len(malformed), content=malformed
    )
    assert {row.status for row in records.validate_files(files_df).collect()} == {
        "read_error"
    }


def collect_statuses(spark, contents, **options):
    paths = [f"data/s/{i:03d}.json" for i in range(len(contents))]
    validated_df = records.validate_files(
        make_df(spark, file_path=paths, content=contents), **options
    )
    return [
        status
        for _, status in sorted(validated_df.select("file_path", "status").collect())
    ]


def test_validation_handles_long_keys_and_deep_nesting(spark):
    template = json.dumps(
        replace_at_path(make_document(), ("model_info", "note"), "HERE")
    )
    near_depth_limit = '{"a":' * 890 + "0" + "}" * 890
    cases = [
        (f'{{"{LONG_KEY}": [1, 2', "read_error"),
        (f'{{"{LONG_KEY}": 01}}', "read_error"),
        (DEEP.replace("[]", "[}"), "read_error"),
        (DEEP + DEEP, "read_error"),
        *(
            ("[" * depth + "]" * depth, "not_a_dict")
            for depth in (63, 64, 65, 1001, 10**6)
        ),
        ('{"a":' * 70 + "0" + "}" * 70, "validation_error"),
        (f'[{{"{LONG_KEY}": 1}}]', "not_a_dict"),
        (f'{{"evaluation_id": {DEEP}}}', "validation_error"),
        (json.dumps(make_document() | {LONG_KEY: 1}), "validation_error"),
        (template.replace('"a model"', DEEP), "validation_error"),
        (template.replace('"HERE"', DEEP), "accepted"),
        (template.replace('"HERE"', near_depth_limit), "accepted"),
        (template.replace('"a model"', near_depth_limit), "validation_error"),
        (
            template.replace('"dataset', f'"a": {near_depth_limit}, "dataset'),
            "accepted",
        ),
        (template.replace("note", LONG_KEY), "accepted"),
    ]
    contents, expected_statuses = map(list, zip(*cases))
    assert collect_statuses(spark, contents) == expected_statuses


def test_truncation_does_not_change_loaded_record(spark):
    prompt = f'"{LONG_KEY}": [[{{ \\'
    document = make_document(results=[result(args={"prompt_template": prompt})])
    nested_json = json.dumps(
        replace_at_path(document, ("model_info", "note"), "HERE")
    ).replace('"HERE"', DEEP)
    files_df = make_df(
        spark,
        file_path=["data/s/1.json"] * 2,
        content=[json.dumps(document), nested_json],
    )
    first, second = records.select_accepted_records(
        records.load_files(files_df)
    ).collect()
    assert first == second


@pytest.mark.parametrize("file", OVERSIZED_FILES, ids=["deep", "long key"])
def test_valid_oversized_record_is_flagged_or_raises(spark, file):
    assert collect_statuses(spark, [file["content"]], stop_if_oversized=False) == [
        "oversized"
    ]
    with pytest.raises(PySparkException, match="data/s/000.json is valid"):
        collect_statuses(spark, [file["content"]])


def test_loads_all_cards_from_large_bundle(spark):
    card_expr = """concat('"c', n, '":{"benchmark_details":{"name":"', repeat('x', 1000000), '"}}')"""
    content_expr = f"concat('{{', array_join(transform(sequence(id, 149), n -> {card_expr}), ','), '}}')"
    bundle_df = spark.range(1).selectExpr(
        f"'{cards.BUNDLE_FILE}' AS file_path", f"{content_expr} AS content"
    )
    assert (
        cards.load_cards(bundle_df).where("length(card_name) = 1000000").count() == 150
    )


def test_loads_cards_from_directory_tree(spark, tmp_path, odd_expected):
    files_df = cards.read_card_files(
        spark, write_file_tree(tmp_path, odd_corpus.CARD_FILES)
    )
    assert_rows_match(
        collect_dicts(cards.load_cards(files_df)), odd_expected.load_cards, ["card_key"]
    )


def test_missing_card_source_returns_empty_df(spark, tmp_path):
    assert loading.load_cards(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("choice", "chosen"),
    [
        (SourceFilter(), ["B", "a", "z"]),
        (SourceFilter(wanted=["z", "paper-scrape", "b"]), ["z"]),
        (SourceFilter(ignored=["B"], limit=2), ["a", "paper-scrape"]),
        (SourceFilter(limit=0), []),
        (SourceFilter(wanted=[]), []),
    ],
)
def test_source_filter_selects_expected_sources(spark, choice, chosen):
    files_df = make_df(
        spark,
        file_path=[f"data/{name}/1.json" for name in ("z", "a", "B", "paper-scrape")],
    )
    selected_rows = (
        records.list_sources(files_df, choice).where("status = 'chosen'").collect()
    )
    assert sorted(row.source_config for row in selected_rows) == chosen


def test_records_without_source_raise_input_error(spark):
    with pytest.raises(InputError, match=r"1 records have no source, such as \['q'\]"):
        records.require_sources(
            make_df(spark, record_path=["p", "q"], source_config=["s", None])
        )


def test_registry_tables_are_conformed_to_schema(spark, tmp_path):
    (tmp_path / "canonical_models").mkdir()
    source_table = pa.table(
        {"id": ["m"], "params_billions": [7], "tags": [["x"]], "undeclared": [1]}
    )
    pq.write_table(source_table, tmp_path / "canonical_models" / "part-0.parquet")

    models_df = registry.read_registry_table(spark, str(tmp_path), "canonical_models")
    assert dict(models_df.dtypes) == registry.SCHEMAS["canonical_models"]
    assert models_df.select("params_billions", "tags", "family").collect() == [
        (7.0, '["x"]', None)
    ]
    assert registry.read_registry_table(
        spark, str(tmp_path), "canonical_orgs"
    ).isEmpty()
    with pytest.raises(InputError, match="entity_aliases"):
        loading.load_registry(spark, str(tmp_path))
