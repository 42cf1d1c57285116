"""A synthetic corpus of edge cases, including deliberately malformed JSON.

Records are sampled from small pools of edge-case values, so ties, duplicates and conflicts
are frequent.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.building import (
    alias,
    make_document,
    make_file_row,
    make_record_row,
    result,
    write_inputs,
)

NAN, INFINITY = float("nan"), float("inf")

SOURCES = ["score-hub"] * 4 + [
    "north_a",
    "north-b",
    "east",
    "Wild__Cup (v2)",
    "wild--cup-v2",
    "ü",
]
MODELS = ["acme/owl"] * 5 + [
    *(
        "ACME Owl",
        "acme/owl-chat",
        "owl chat q4",
        "acme/owl-chta",
        "lark",
        "ying",
        "yang",
    ),
    *(
        "ghost",
        "homemade",
        "Homemade",
        "модель *~",
        "\U0001d4dc",
        "Ｍ",
        "???",
        " ",
        "",
        None,
    ),
]
BENCHMARKS = ["quiz"] * 6 + [
    *(
        "Quiz ",
        "Anatomy",
        "ANATOMY",
        "quiz-lite",
        "web-qa-l1",
        "web-qa-l2",
        "maze-level-1",
        "deep",
    ),
    *(
        "shop-agent",
        "Overall",
        "overall-part",
        "unknown_qa v1.2",
        "Café Mean  Score",
        "",
        None,
    ),
]
METRICS = ["Accuracy"] * 6 + [
    "acc",
    "Cost",
    "Overall",
    "Pass @1",
    "tokens/per sec",
    "odd",
    "",
    None,
]
ORGS = ["Acme"] * 3 + [" acme\t", "Big  Lab", "big lab", "Études", "Zed", " ", "", None]
SCORES = [
    0.0,
    0.25,
    0.5,
    0.5,
    0.55,
    0.8,
    1.0,
    42.0,
    -1.0,
    -1.0,
    -3.0,
    None,
    NAN,
    INFINITY,
]
TIMESTAMPS = [
    *(
        "2026-05-01",
        "2026-05-01T23:30:00-08:00",
        "2026-05-01 10:00:00.1234567Z",
        " 1777000000.5 ",
    ),
    *(
        "2026",
        "2026-02-30",
        "2026-05-01T24:00:00",
        "99999999999999",
        "spring",
        "",
        "1969-12-31",
    ),
]
AGENTIC_CONFIGS = [
    None,
    None,
    {"available_tools": None, "additional_details": None},
    {"available_tools": [], "additional_details": {"a": "1", "b": "2"}},
    {"available_tools": [], "additional_details": {"b": "2", "a": "1"}},
]


def _make_parents_json(*edges):
    return json.dumps([{"id": parent, "relationship": kind} for parent, kind in edges])


REGISTRY = {
    "entity_aliases": [
        *(
            alias("model", name, name)
            for name in ("acme/owl", "acme/owl-chat", "ying", "yang")
        ),
        alias("model", "Owl-Chat-Q4", "acme/owl-q4"),
        alias("model", "lark", "zed/lark"),
        alias("model", "lark", "acme/lark"),
        alias("model", "LARK", "east/lark", source="east"),
        alias("model", "ghost", "nobody/ghost"),
        alias("model", "homemade", "acme/owl", status="rejected"),
        alias("model", "homemade", None),
        alias("model", "???", "ying", source="score-hub"),
        alias("model", " ", "acme/owl"),
        alias("model", None, "acme/owl"),
        *(
            alias("benchmark", name, name)
            for name in "quiz quiz-lite web-qa-l1 web-qa-l2 deep shop-agent overall-part".split()
        ),
        alias("benchmark", "anatomy", "quiz"),
        alias("benchmark", "anatomy", "deep", source="north_a"),
        alias("benchmark", "maze-level-1", "maze-level-1", source="score-hub"),
        alias("benchmark", "labyrinth", "maze-level-1"),
        alias("metric", "Accuracy", "accuracy"),
        alias("metric", "acc", "accuracy-2"),
        alias("metric", "cost", "cost"),
        alias("metric", "overall", "overall"),
        alias("org", "Acme", "acme"),
        alias("org", "big-lab", "big"),
        alias("harness", "rig 1", "rig"),
        alias(None, "rig", "rig"),
    ],
    "canonical_models": [
        {
            "id": "acme/owl",
            "display_name": "Owl",
            "org_id": "acme",
            "input_modalities": '["b","a"]',
            "family": "Owls",
            "params_billions": 7.5,
            "release_date": "2025-03",
        },
        {
            "id": "acme/owl-chat",
            "parents": _make_parents_json(("x", "merge"), ("acme/owl", "variant")),
        },
        {"id": "acme/owl-q4", "root_model_id": "acme/owl-chat", "parents": '[{"id": "'},
        {
            "id": "acme/lark",
            "root_model_id": "",
            "developer": "Garage",
            "org_id": "gone",
        },
        {
            "id": "east/lark",
            "root_model_id": "east/lark",
            "parents": _make_parents_json(("lost", "variant")),
        },
        {
            "id": "ying",
            "root_model_id": "yang",
            "input_modalities": '["a"] 1',
            "org_id": "big",
        },
        {
            "id": "yang",
            "parents": _make_parents_json(("ying", "variant")),
            "review_status": "draft",
        },
    ],
    "canonical_benchmarks": [
        {"id": "quiz", "display_name": "The Quiz", "tags": '["trivia", 3]'},
        {"id": "quiz-lite", "display_name": "", "tags": "null"},
        {"id": "quiz-hard-v2", "parent_benchmark_id": "elsewhere"},
        {"id": "web-qa-l1", "display_name": "Web QA - L 1", "tags": '["web", "a"]'},
        {"id": "web-qa-l2", "display_name": "Web QA - L 2", "tags": '["web", '},
        {"id": "maze-level-1", "display_name": "maze-level-1", "tags": '["LOGIC"]'},
        {"id": "old_maze_3", "display_name": "mazes"},
        {"id": "deep", "parent_benchmark_id": "web-qa-l1"},
        {"id": "overall-part", "parent_benchmark_id": "Overall"},
        {"id": "a-vs-lite", "parent_benchmark_id": "big--qa-SET"},
        {"id": "-vs-a-vs-b"},
    ],
    "canonical_metrics": [
        {
            "id": "accuracy",
            "display_name": "Accuracy",
            "min_score": 0.0,
            "max_score": 1.0,
        },
        {"id": "accuracy-2", "display_name": " accuracy", "metric_unit": "PERCENTAGE"},
        {
            "id": "cost",
            "display_name": "Latency p95",
            "metric_kind": "odd",
            "lower_is_better": True,
        },
        {"id": "overall", "display_name": "", "min_score": -1.0, "max_score": -1.0},
    ],
    "canonical_orgs": [
        {
            "id": "acme",
            "display_name": "Acme Inc",
            "kind": "company",
            "parent_org_id": "big",
        },
        {"id": "big"},
    ],
    "eval_harnesses": [{"id": "rig"}],
    "canonical_families": [
        {
            "id": "quizzes",
            "benchmark_ids": '["quiz", "quiz", "planned"]',
            "tags": '["fun"]',
        },
        {
            "id": "deep",
            "display_name": "Depths",
            "category": "agentic",
            "benchmark_ids": '["',
        },
    ],
    "canonical_composites": [
        {
            "id": "north-a",
            "display_name": "",
            "source_configs": "[]",
            "family_id": "quizzes",
        },
        {
            "id": "north",
            "source_configs": '["north-b", "north-b", "unseen"]',
            "family_id": "quizzes",
        },
        {
            "id": "orient",
            "display_name": "Orient",
            "source_configs": '["east"]',
            "family_id": "quiz",
        },
        {"id": "totals", "source_configs": '["only_totals"]', "family_id": "quiz"},
        {"id": "hub", "source_configs": '["score-hub"]', "family_id": ""},
    ],
    "registry_overrides": [
        {"kind": "promote", "subject": "quiz-hard-v2"},
        {"kind": "promote", "subject": "quiz-hard-v2"},
        {"kind": "stem", "subject": "old_maze_*", "replacement": "_MAZE "},
        {"kind": "stem", "subject": "deep", "replacement": None},
        {"kind": "acronym", "subject": "qa"},
        {"kind": "acronym", "subject": "DEEP"},
        {"kind": "primary", "subject": "quizzes", "replacement": "shop-agent"},
        {"kind": "primary", "subject": "hub", "replacement": "absent"},
    ],
}

_RELEASE_DATES = {
    "acme/lark": "2024-12-31",
    "ying": "2025-03-01",
    "yang": "2025-06-15",
    "homemade": "2025-02-30",
    "Homemade": "2025-7",
    "nobody/ghost": "2026-01",
}
_MODELS_BY_ID = {model["id"]: model for model in REGISTRY["canonical_models"]}
for _model, _date in _RELEASE_DATES.items():
    _MODELS_BY_ID.setdefault(_model, {"id": _model})["release_date"] = _date
REGISTRY["canonical_models"] = list(_MODELS_BY_ID.values())

_CURATED_AT = {
    "anatomy": "2026-04-01",
    "lark": "2026-05-02T10:00:00Z",
    "acc": "x",
    "cost": "",
}
for _alias in REGISTRY["entity_aliases"]:
    _alias["created_at"] = _CURATED_AT.get(_alias["raw_value"], None)

_FULL_CARD = {
    "benchmark_details": {
        "name": "Quiz",
        "overview": "",
        "domains": ["Maths", None],
        "languages": [],
    },
    "purpose_and_intended_users": {"goal": 2.5, "tasks": "tool_use"},
    "data": {"source": "s", "size": 100, "format": [], "annotation": {}},
    "possible_risks": [{"category": "c", "description": ["d"]}],
    "flagged_fields": {"a": None, "b": "why"},
    "_generated_by": "hand",
}
_AGENTIC_CARD = {
    "benchmark_details": {"languages": ["fr", "en"]},
    "purpose_and_intended_users": {"tasks": [" Tool_Use "]},
    "data": {"size": None, "format": "csv"},
    "methodology": "none",
}
CARD_FILES = [
    make_file_row(
        "benchmark-metadata.json",
        {
            "quiz": {"benchmark_details": {"name": "earlier"}},
            "QUIZ!": _FULL_CARD,
            "???": _FULL_CARD,
            "as text": json.dumps(_FULL_CARD),
            "version": 3,
        },
    ),
    make_file_row("cards/quiz.json", _AGENTIC_CARD),
    make_file_row("cards/anatomy!.json", {"benchmark_card": "no object"} | _FULL_CARD),
    make_file_row("cards/benchmark_card_deep.json", {"benchmark_card": _AGENTIC_CARD}),
    make_file_row("cards/deep.json", _FULL_CARD),
    make_file_row(
        "cards/labyrinth.json",
        {"benchmark_card": {"purpose_and_intended_users": ["x"]}},
    ),
    make_file_row(
        "cards/benchmark_card_x.json",
        {"benchmark_details": {}, "purpose_and_intended_users": 1},
    ),
    make_file_row("cards/nested/quiz-lite.json", _FULL_CARD),
    make_file_row("cards/quiz-lite.json", json.dumps(_FULL_CARD) * 2),
    make_file_row("cards/web-qa-l1.json", None),
    make_file_row("cards/README.md", "# Cards"),
]

# Files that Spark's built-in file sources would treat as hidden, skip or fail to read.
EDGE_CASE_FILES = [
    *(
        make_file_row(f"data/{path}.json", make_document(path))
        for path in (
            "s/_x",
            "s/_dev/1",
            "s/.m/1",
            "_s/1",
            "s/2026-05-01T10:00:00",
            "s/a=b/1",
        )
    ),
    make_file_row("data/s/empty.json", ""),
    make_file_row(
        "data/s/old.json", make_document("old"), datetime(2025, 1, 1, tzinfo=UTC)
    ),
]


def _random_generation_args(choice):
    return {
        "temperature": choice([None, 0.0, 0.7, 0.70000000001, 0.7000001]),
        "top_p": choice([None, None, 0.123456789]),
        "max_tokens": choice([None, 256, 256]),
        "prompt_template": choice(
            [None, "", "Q:\nA:", " Q:\r\nA:\n", "Q:\rA:", 'say "é"']
        ),
        "reasoning": choice([None, None, False]),
        "agentic_eval_config": choice(AGENTIC_CONFIGS),
        "eval_plan": choice([None, {"name": None, "steps": None, "config": None}]),
    }


def _random_result(choice):
    eval_result = result(
        choice(BENCHMARKS),
        choice(SCORES),
        choice(METRICS),
        choice([None, _random_generation_args(choice)]),
        evaluation_description=choice(
            [None] * 5 + ["Accuracy on quiz on Monday", " Cost On quiz"]
        ),
        metric_unit=choice([None] * 5 + ["proportion", "percent", "Percentage", ""]),
        metric_kind=choice([None] * 4 + [" Time", "zeta"]),
        score_type=choice([None, None, "continuous", "binary"]),
        min_score=choice([None, None, 0.0, -5.0]),
        max_score=choice([None, 1.0, 1.0, 50.0]),
        lower_is_better=choice([False] * 6 + [True, None]),
        additional_details=choice(
            [None, *({"raw_verified": v} for v in ("false", "False", "true"))]
        ),
    )
    eval_result["evaluation_result_id"] = choice([None] * 4 + ["run-3#0", "given"])
    eval_result["evaluation_timestamp"] = choice([None, choice(TIMESTAMPS)])
    if eval_result["evaluation_timestamp"]:
        eval_result["score_details"]["uncertainty"] = {
            "standard_error": {"value": 0.02},
            "confidence_interval": {
                "lower": 0.1,
                "upper": 0.9,
                "confidence_level": 0.95,
            },
            "num_samples": len(eval_result["evaluation_timestamp"]),
        }
    return eval_result


def _random_document(choice, results):
    document = make_document(
        choice(["", *(f"run-{n}" for n in range(60))]),
        results,
        choice(MODELS),
        choice(ORGS),
        choice(TIMESTAMPS),
    )
    document["evaluation_timestamp"] = choice([None, *TIMESTAMPS])
    document["eval_library"] = {
        "name": choice(["rig"] * 4 + [None]),
        "version": choice(["1", " Unknown", ""]),
    }
    document["source_metadata"] |= {
        "source_name": choice([None, "Cup", "A Cup"]),
        "evaluator_relationship": choice(["first_party", "third_party", "other"]),
        "additional_details": choice([None, {"benchmark_updated": choice(TIMESTAMPS)}]),
    }
    document["detailed_evaluation_results"] = choice(
        [None, {"file_path": f"samples/{choice(range(30))}"}]
    )
    if samples := document["detailed_evaluation_results"]:
        samples |= {"format": "jsonl", "total_rows": len(results)}
        engine = {"name": f"engine {len(results)}"}
        document["model_info"] |= {
            "inference_platform": "cloud",
            "inference_engine": engine,
        }
    return document


def records():
    choice = random.Random(7).choice
    random_records = (
        make_record_row(
            f"data/{choice(SOURCES)}/d/m/{index}.json",
            _random_document(
                choice,
                [_random_result(choice) for _ in range(choice([0, 2, 4, 8, 12]))],
            ),
        )
        for index in range(130)
    )
    spelling_variants = (
        make_record_row(
            f"data/east/d/m/spelt{sep}.json", make_document(sep, model=f"acme{sep}owl")
        )
        for sep in "-_.:"
    )
    return [
        *random_records,
        *spelling_variants,
        make_record_row(
            "data/east/d/m/replaced.json",
            make_document("replaced", model="only before"),
        ),
        make_record_row("data/no_results/d/m/1.json", make_document("none", [])),
        make_record_row(
            "data/no_names/d/m/1.json",
            make_document("unnamed", [result(None), None], "no cells"),
        ),
        make_record_row(
            "data/only_totals/d/m/1.json",
            make_document("total", [result("Mean Win Rate")]),
        ),
        make_record_row(
            "data/single/d/m/1.json",
            make_document("single", [result("lonely", -1.0, "margin")]),
        ),
    ]


def record_files():
    choice = random.Random(11).choice
    valid_json = json.dumps(make_document("delivered"))
    malformed = [
        None,
        "",
        " ",
        valid_json[:50],
        valid_json * 2,
        f"{valid_json}]",
        f"{valid_json}, 1",
        f"[{valid_json}]",
        "null",
    ]
    random_files = (
        make_file_row(
            f"data/{choice(SOURCES)}/d/m/new-{index}.json",
            _random_document(
                choice, [_random_result(choice) for _ in range(choice([0, 1, 1, 2]))]
            ),
            datetime(2026, 5, 2, tzinfo=UTC) + timedelta(microseconds=choice([0, 1])),
        )
        for index in range(120)
    )
    return [
        *random_files,
        *(
            make_file_row(f"data/east/d/m/broken-{n}.json", content)
            for n, content in enumerate(malformed)
        ),
        make_file_row("data/east/d/m/replaced.json", f"\n {valid_json}\r\n"),
        make_file_row("data/paper-scrape/d/m/1.json", valid_json),
        make_file_row("data/Aardvark/notes.jsonl", valid_json),
        make_file_row("data/loose.json", valid_json),
        make_file_row("drafts/data/east/1.json", valid_json),
    ]


# These exceed the key length and nesting depth limits of Spark's JSON parsers.
LONG_KEY = "k" * 50_001
DEEP = "[" * 1500 + "]" * 1500

# Valid records with an oversized key or deeply nested value in a free-form field.
_JSON_WITH_PARAMETERS = json.dumps(
    make_document(results=[result(metric_parameters={"KEY": "VALUE"})])
)
OVERSIZED_FILES = [
    make_file_row(
        "data/s/deep parameters.json", _JSON_WITH_PARAMETERS.replace('"VALUE"', DEEP)
    ),
    make_file_row(
        "data/s/long parameter.json", _JSON_WITH_PARAMETERS.replace("KEY", LONG_KEY)
    ),
]


def write(folder):
    return write_inputs(
        folder,
        eval_records=records(),
        record_files=record_files(),
        card_files=CARD_FILES,
        **REGISTRY,
    )
