"""Tests for JSON text validation, truncation and splitting. All malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.errors import PySparkException

from scoreloom.functions import json_syntax
from scoreloom.runtime.session import JSON_RANGE_BYTES
from scoreloom.runtime.threads import run_concurrently
from scoreloom.sources import cards
from scoreloom.sources.json_ranges import split_text
from tests import odd_corpus
from tests.brute_force.basics import UNREADABLE, parse
from tests.building import make_file_row, make_df, write_inputs, write_file_tree
from tests.comparing import assert_rows_match, collect_dicts
from tests.odd_corpus import DEEP, LONG_KEY

CARD_JSON = '{"benchmark_details": {"name": "Quiz"}}'


def random_text(rng):
    tokens = [*'"\\,:[]{} é😀\n', "\\" * 9]
    return "".join(rng.choices(tokens, k=rng.randrange(6)))


def random_value(rng, depth=3):
    kind = rng.randrange(4 if depth else 2)
    indices = range(rng.randrange(4))
    if kind == 0:
        return rng.choice([None, True, False, 0, -12345, 1000.0625, 1e-100])
    if kind == 1:
        return random_text(rng)
    if kind == 2:
        return [random_value(rng, depth - 1) for _ in indices]
    return {random_text(rng): random_value(rng, depth - 1) for _ in indices}


def corrupt_text(text, rng):
    offset = rng.randrange(len(text) + 1)
    insertion = rng.choice(
        [*'"\\,:[]{}0-+.eu \t\x01﻿', "", "", '"reached":true}', "NaN"]
    )
    return text[:offset] + insertion + text[offset + rng.choice([0, 1, 1, 1000]) :]


def collect_sections(spark, text):
    sections_df = split_text(make_df(spark, content=[text]), len(text.encode()))
    return [content for _, content in sorted(sections_df.collect())]


def test_syntax_validation_matches_reference_parser(spark):
    rng = random.Random(0)
    texts = [json.dumps(random_value(rng), ensure_ascii=n % 2) for n in range(4000)]
    texts += [corrupt_text(text, rng) for text in texts * 4]
    texts += [
        None,
        "",
        " ",
        "1 2",
        "1,2",
        '1,"":2',
        '[],"":[]',
        "001",
        "1.e5",
        '"\\u12"',
        "[}{]",
    ]
    df = (
        make_df(spark, text=texts)
        .repartition(8)
        .selectExpr("text", json_syntax.is_valid("text"))
    )
    assert not [
        text for text, valid in df.collect() if valid == (parse(text) is UNREADABLE)
    ]


def test_truncation_replaces_only_long_keys_and_deeply_nested_values(spark):
    rng = random.Random(1)
    marker = json.dumps(json_syntax.TRUNCATION_MARKER)
    unchanged = [
        json.dumps({"a": random_value(rng)}, indent=n % 2 or None) for n in range(200)
    ]
    expected = dict(zip(unchanged, unchanged)) | {
        f'{{"a":"{LONG_KEY}","{LONG_KEY}\\"" :[1],"{LONG_KEY}":2}}': f'{{"a":"{LONG_KEY}",{marker} :[1],{marker}:2}}',
        f'{{"a":{DEEP},"b":[{{}}]}}': f'{{"a":{"[" * 899}{marker}{"]" * 899},"b":[{{}}]}}',
    }
    df = make_df(spark, text=list(expected)).selectExpr(
        "text", json_syntax.truncate_json("text")
    )
    assert dict(df.collect()) == expected


@pytest.mark.parametrize("range_bytes", [2, 5, 64])
def test_split_emits_each_member_once_for_any_range_size(session_with, range_bytes):
    spark = session_with({JSON_RANGE_BYTES: range_bytes})
    rng = random.Random(range_bytes)
    members = {f"{n}{random_text(rng)}": random_value(rng) for n in range(60)}
    sections = collect_sections(spark, "    " + json.dumps(members, ensure_ascii=False))
    assert [entry for text in sections for entry in json.loads(text).items()] == [
        *members.items()
    ]
    assert len(sections) > 20


def test_split_rejects_entire_text_if_any_section_is_malformed(session_with):
    spark = session_with({JSON_RANGE_BYTES: 4})
    expected = {
        '     [1, [2, 3], "4,"]': ["     [1]", "[ [2, 3]]", '[ "4,"]'],
        "{        }": ["{        }"],
        '"a, long, string"': ['"a, long, string"'],
        '{"a": 1, "b": 2,}': [None],
        '{"a": 1,    , "b": 2}': [None],
        '{"a": 1, "b": [2, 3': [None],
        '{"a": 1, "b": tru, "c": 3}': [None],
        '{"a": 1}{"b": 2, "c": 3}': [None],
        '{"a": 1, "b": 2]': [None],
    }
    actual = run_concurrently(
        spark, *(lambda text=text: collect_sections(spark, text) for text in expected)
    )
    assert dict(zip(expected, actual)) == expected


@pytest.mark.parametrize("as_tree", [False, True])
def test_split_bundle_loads_same_cards(session_with, tmp_path, odd_expected, as_tree):
    rows = odd_corpus.CARD_FILES
    input_dir = (
        write_file_tree(tmp_path, rows)
        if as_tree
        else write_inputs(tmp_path, card_files=rows)
    )
    files_df = cards.read_card_files(session_with({JSON_RANGE_BYTES: 30}), input_dir)
    assert files_df.where(f"file_path = '{cards.BUNDLE_FILE}'").count() > 3
    assert_rows_match(
        collect_dicts(cards.load_cards(files_df)), odd_expected.load_cards, ["card_key"]
    )


def load_cards_from_contents(spark, tmp_path, contents):
    input_dir = write_inputs(
        tmp_path, card_files=[make_file_row(*entry) for entry in contents.items()]
    )
    card_rows = cards.load_cards(cards.read_card_files(spark, input_dir)).collect()
    return {row.card_key: json.loads(row.card) for row in card_rows}


@pytest.mark.parametrize("range_bytes", [1000, 1 << 20])
def test_json_exceeding_parser_limits_is_skipped_unless_it_is_a_card(
    session_with, tmp_path, range_bytes
):
    contents = {
        cards.BUNDLE_FILE: f'{{"a": {CARD_JSON}, "deep": {DEEP}, "{LONG_KEY}": 1, "b": {CARD_JSON}}}',
        "cards/cut.json": f'{{"benchmark_details": {{"{LONG_KEY}": 1',
        "cards/list.json": DEEP,
        "cards/other.json": f'{{"{LONG_KEY}": {DEEP}}}',
        "cards/c.json": f'{{"log": {DEEP}, "benchmark_card": {CARD_JSON}}}',
        "cards/a.json": f'{{"benchmark_details": {{"unused": {DEEP}}}}}',
    }
    actual = load_cards_from_contents(
        session_with({JSON_RANGE_BYTES: range_bytes}), tmp_path, contents
    )
    assert actual == dict.fromkeys("abc", json.loads(CARD_JSON))


@pytest.mark.parametrize(
    ("path", "frame_text"),
    [("cards/deep.json", "{}"), (cards.BUNDLE_FILE, '{{"deep": {}}}')],
)
def test_oversized_card_raises_error_with_path_and_key(
    spark, tmp_path, path, frame_text
):
    card = f'{{"benchmark_details": {{"notes": {DEEP}}}}}'
    with pytest.raises(PySparkException, match=f"{path}: deep is valid"):
        load_cards_from_contents(spark, tmp_path, {path: frame_text.format(card)})
