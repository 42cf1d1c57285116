import json
import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from scoreloom.jobs.curation import model_roots
from tests.brute_force.curation import find_root
from tests.building import write_inputs


def make_chain_graph(length):
    return {f"c{i}": (f"c{i + 1}", None) for i in range(length)}


def make_lasso_graph(length):
    """A long tail into a long cycle, with a variant link that leads out of the cycle."""
    edges = {f"l{i}": (f"l{i + 1}", None) for i in range(length)}
    return edges | {f"l{length}": (f"l{length // 2}", "c280")} | make_chain_graph(300)


def make_random_graph(size):
    choose = random.Random(3).choice
    nodes = [f"t{i}" for i in range(size)]
    return {
        node: (choose([*nodes, "", None]), choose([*nodes, "gone"])) for node in nodes
    }


def make_chains_with_jumps(size):
    """Build long chains with a few random edges that form cycles, tails, exits and re-entries."""
    rng = random.Random(size)

    def maybe_random_node(probability):
        return f"k{rng.randrange(size)}" if rng.random() < probability else None

    return {
        f"k{i}": (maybe_random_node(0.06) or f"k{i + 1}", maybe_random_node(0.15))
        for i in range(size)
    }


def make_cycle_with_tail(length):
    return {f"r{i}": (f"r{i + 1}", None) for i in range(length)} | {
        f"r{length}": ("r25", None)
    }


def make_small_graphs(count):
    """Build small random graphs that combine cycles with tails, chords, detours and exits."""
    rng, edges = random.Random(count), {}
    for graph_id in range(count):
        nodes = [f"g{graph_id}-{i}" for i in range(rng.randrange(2, 25))]
        for node, next_node in zip(nodes, [*nodes[1:], rng.choice(nodes)]):
            primary_parent = rng.choice(nodes) if rng.random() < 0.12 else next_node
            edges[node] = (
                primary_parent,
                rng.choice([*nodes, "gone"]) if rng.random() < 0.2 else None,
            )
    return edges


def collect_roots(spark, folder, edges):
    models = [
        {
            "id": model_id,
            "root_model_id": quantised_parent,
            "parents": json.dumps([{"id": variant_parent, "relationship": "variant"}]),
        }
        for model_id, (quantised_parent, variant_parent) in edges.items()
    ]
    rows = model_roots(spark, write_inputs(folder, canonical_models=models)).collect()
    assert len(rows) == len(edges)
    return {row.model_id: (row.root_id, row.hops) for row in rows}


def with_expected_roots(edges):
    return edges, {node: find_root(edges, node) for node in edges}


def make_tail_into_cycle_case(cycle_length):
    """Build a tail and cycle so long that storing each model's path would take over a billion entries."""
    last_index = 50_000
    cycle_start = last_index + 1 - cycle_length
    expected = {
        f"c{i}": (f"c{last_index}", last_index - i) for i in range(cycle_start + 1)
    }
    expected |= {
        f"c{i}": (f"c{i - 1}", cycle_length - 1)
        for i in range(cycle_start + 1, last_index + 1)
    }
    return (
        make_chain_graph(last_index) | {f"c{last_index}": (f"c{cycle_start}", None)},
        expected,
    )


def long_cycles_with_forks():
    """Build one cycle with a chord and a detour, and another with an exit edge at every node."""
    size = 20_000
    edges = {
        f"a{i}": (f"a{(i + 1) % size}", {5: "d0", 9: "a700"}.get(i))
        for i in range(size)
    }
    edges |= {f"d{i}": (f"d{i + 1}" if i < 99 else "a12000", None) for i in range(100)}
    edges |= {f"b{i}": (f"b{(i + 1) % size}", f"out{i}") for i in range(size)}
    expected = {f"a{i}": (f"a{(i - 1) % size}", size - 1) for i in range(size)}
    expected |= {f"b{i}": (f"out{(i - 1) % size}", size) for i in range(size)}
    expected |= {f"d{i}": ("a11999", size + 99 - i) for i in range(100)}
    return edges, expected | {"a6": ("d99", size + 99)}


# Each factory returns the graph's edges and the expected (root, hops) for each model.
GRAPH_CASES = {
    "chain": lambda: with_expected_roots(make_chain_graph(9)),
    "lasso": lambda: with_expected_roots(make_lasso_graph(90)),
    "tangle": lambda: with_expected_roots(make_random_graph(60)),
    "knots": lambda: with_expected_roots(
        make_chains_with_jumps(300)
        | make_cycle_with_tail(70)
        | {"in": ("out", None), "out": ("in", "r3")}
    ),
    "small graphs": lambda: with_expected_roots(make_small_graphs(150)),
    "long tail into a pair": lambda: make_tail_into_cycle_case(2),
    "long tail into a long cycle": lambda: make_tail_into_cycle_case(20_000),
    "long cycles with forks": long_cycles_with_forks,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run all selected cases concurrently, since each is many small jobs that leave most cores idle."""

    def run_case(case, folder):
        edges, expected = GRAPH_CASES[case]()
        return collect_roots(spark, folder, edges), expected

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params["case"] for item in module_items]
    with ThreadPoolExecutor(len(cases)) as pool:
        yield {
            case: pool.submit(run_case, case, tmp_path_factory.mktemp("models"))
            for case in cases
        }


@pytest.mark.parametrize("case", GRAPH_CASES)
def test_resolves_model_roots_across_long_paths_and_cycles(outcomes, case):
    actual, expected = outcomes[case].result()
    assert actual == expected
