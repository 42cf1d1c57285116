"""Resolve each model's root by traversing quantisation and variant edges.

A walk prefers the quantisation edge, falls back on the variant edge and never visits a model
twice. Real lineages are a few edges deep and resolve in one pass of chained joins. Deeper ones are
resolved by pointer jumping, in a number of passes that is logarithmic in their depth.

A walk only takes a second edge on a cycle of first edges, so chains, non-branching cycles and paths
leading into a cycle need no path tracking. Paths are tracked only in the *cyclic subgraph*: the
cycles that have a second edge, plus the nodes that a walk from them can reach and return from.
Within it, each chain without branches or merges is contracted to one weighted node, so the size of
a stored path depends on the number of branches rather than the number of hops.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions import jsons
from scoreloom.functions.sql import case_when
from scoreloom.operators.relational import (
    aggregate,
    extend,
    lookup,
    project,
    union_by_name,
    unpivot,
    with_group_aggregates,
)
from scoreloom.runtime.scratch import store

_FIRST_PASS_STEPS = 8


def with_variant_parent(models: DataFrame) -> DataFrame:
    """Add the id of each model's first parent whose relationship is 'variant'."""
    is_variant = f"{jsons.get('parent', '$.relationship', 'string')} = 'variant'"
    variants = (
        f"filter({jsons.array_at(jsons.parse('parents'))}, parent -> {is_variant})"
    )
    return extend(
        models, variant_parent=jsons.get(f"get({variants}, 0)", "$.id", "string")
    )


def find_roots(models: DataFrame) -> DataFrame:
    """Return ``model_id``, ``root_id`` and ``hops`` for models that are not their own root."""
    edges = _build_edges(models)
    walks = _init_walks(edges)
    for _ in range(_FIRST_PASS_STEPS):
        walks = _advance_walks(walks, edges)
    walks = store(walks, "walks")
    if walks.where("moved").isEmpty():
        return _walks_to_roots(walks)
    # A finished walk that never met a branch can be reused by every walk that merges into it.
    shallow_roots = _walks_to_roots(walks.where("NOT moved AND NOT forked"))
    return _propagate_roots(
        _find_deep_roots(store(_exclude_edges_from(edges, shallow_roots), "links")),
        shallow_roots,
    )


def with_root(models: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``root_id`` and ``hops`` by joining the output of ``find_roots`` on ``model_id``."""
    joined = lookup(models, roots, ["model_id"])
    return extend(
        joined, root_id="coalesce(root_id, model_id)", hops="coalesce(hops, 0)"
    )


def _build_edges(models: DataFrame) -> DataFrame:
    """Return each model's one or two outgoing edges, in traversal priority order."""
    targets = (
        "filter(array(root_model_id, variant_parent), target -> target NOT IN ('', id))"
    )
    distinct_targets = f"explode(array(array_distinct({targets})))"
    adjacency = project(with_variant_parent(models), at="id", targets=distinct_targets)
    return project(
        adjacency.where("size(targets) > 0"),
        "at",
        first_link="get(targets, 0)",
        second_link="get(targets, 1)",
    )


def _exclude_edges_from(edges: DataFrame, models: DataFrame) -> DataFrame:
    return edges.join(project(models, at="model_id"), "at", "left_anti")


def _extend_walks(roots: DataFrame, continuations: DataFrame) -> DataFrame:
    """Extend each walk that stopped at a model in ``continuations`` with that model's own walk."""
    next_roots = project(
        continuations, root_id="model_id", next_id="root_id", next_hops="hops"
    )
    return project(
        lookup(roots, next_roots, ["root_id"]),
        "model_id",
        root_id="coalesce(next_id, root_id)",
        hops="int(hops + coalesce(next_hops, 0))",
    )


def _propagate_roots(partial_roots: DataFrame, known_roots: DataFrame) -> DataFrame:
    """Resolve walks that stopped at a model with a known root, and union in the known roots."""
    return union_by_name(_extend_walks(partial_roots, known_roots), known_roots)


def _find_deep_roots(edges: DataFrame) -> DataFrame:
    jump_tables = _build_jump_tables(edges)
    unfinished = jump_tables[-1].where("NOT ended")
    if unfinished.isEmpty():
        return jump_tables[-1]

    # A long enough jump always ends on a cycle, and covers the whole cycle if it starts on one.
    cycle_nodes = project(unfinished, model_id="root_id").distinct()
    cycle_ids = project(
        unfinished.join(cycle_nodes, "model_id"), at="model_id", cycle="least_passed"
    )
    cycles = with_group_aggregates(
        store(cycle_ids.join(edges, "at"), "cycles"),
        ["cycle"],
        length="count(*)",
        forks="count(second_link)",
    )
    unbranched_cycles = cycles.where("forks = 0")
    cycle_roots = project(
        unbranched_cycles, model_id="first_link", root_id="at", hops="int(length - 1)"
    )
    if cycles.where("forks > 0").isEmpty():
        acyclic_walks = _build_jump_tables(
            store(_exclude_edges_from(edges, cycle_roots), "links")
        )[-1]
        return _propagate_roots(acyclic_walks, store(cycle_roots, "cyclic_roots"))
    subgraph = _expand_cyclic_subgraph(
        project(cycles.where("forks > 0"), model_id="at"), edges, jump_tables
    )

    acyclic_walks = _build_jump_tables(
        store(
            _exclude_edges_from(_exclude_edges_from(edges, cycle_roots), subgraph),
            "links",
        )
    )[-1]
    subgraph_edges = store(edges.join(project(subgraph, at="model_id"), "at"), "links")
    exits = _find_cyclic_subgraph_exits(
        subgraph_edges, anchors=project(cycles.where("at = cycle"), model_id="at")
    )
    subgraph_roots = _extend_walks(exits, _propagate_roots(acyclic_walks, cycle_roots))
    return _propagate_roots(
        acyclic_walks, store(union_by_name(cycle_roots, subgraph_roots), "cyclic_roots")
    )


def _build_jump_tables(edges: DataFrame) -> list[DataFrame]:
    """Build jump tables for 1, 2, 4, ... first edges, until every walk ends or is on a cycle."""
    columns = dict(model_id="at", root_id="first_link", hops="1L", least_passed="at")
    levels = [project(edges, **columns, ended="false")]
    n_unfinished, is_shrinking = edges.count(), True
    # While any chain is unfinished, each pass resolves some of its nodes.
    while n_unfinished and (is_shrinking or 2 ** (len(levels) - 1) < n_unfinished):
        next_jumps = project(levels[-1], root_id="model_id", next="struct(*)")
        next_level = project(
            lookup(levels[-1], next_jumps, ["root_id"]),
            "model_id",
            root_id="coalesce(next.root_id, root_id)",
            hops="hops + coalesce(next.hops, 0)",
            least_passed="least(least_passed, next.least_passed)",
            ended="coalesce(next.ended, true)",
        )
        levels.append(store(next_level, "jumps"))
        n_remaining = levels[-1].where("NOT ended").count()
        n_unfinished, is_shrinking = n_remaining, n_remaining < n_unfinished
    return levels


def _expand_cyclic_subgraph(
    subgraph: DataFrame, edges: DataFrame, jump_tables: Sequence[DataFrame]
) -> DataFrame:
    """Expand the branching cycles with the paths from their second edges back to any of them."""
    returning_nodes = (
        jump_tables[-1]
        .join(project(subgraph, root_id="model_id"), "root_id")
        .select("model_id")
    )
    while True:
        targets = project(
            edges.join(project(subgraph, at="model_id"), "at"), model_id="second_link"
        )
        frontier = targets.join(returning_nodes, "model_id").join(
            subgraph, "model_id", "left_anti"
        )
        if frontier.isEmpty():
            return subgraph
        for level in jump_tables:
            reachable = project(
                level.join(frontier, "model_id", "left_semi"), model_id="root_id"
            )
            frontier = store(union_by_name(frontier, reachable).distinct(), "reached")
        subgraph = store(union_by_name(subgraph, frontier).distinct(), "tangle")


def _init_walks(edges: DataFrame) -> DataFrame:
    return project(
        edges,
        model_id="at",
        path="array(at, first_link)",
        at="first_link",
        forked="second_link IS NOT NULL",
        moved="true",
    )


def _advance_walks(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each walk by one edge where possible. Finished walks keep their path."""
    target = case_when(
        (f"NOT array_contains(path, {edge_col})", edge_col)
        for edge_col in ("first_link", "second_link")
    )
    return project(
        walks.join(edges, "at", "left"),
        "model_id",
        path=f"IF({target} IS NULL, path, concat(path, array({target})))",
        at=f"coalesce({target}, at)",
        forked="forked OR second_link IS NOT NULL",
        moved=f"{target} IS NOT NULL",
    )


def _walks_to_roots(walks: DataFrame) -> DataFrame:
    return project(walks, "model_id", root_id="at", hops="size(path) - 1")


def _find_cyclic_subgraph_exits(edges: DataFrame, anchors: DataFrame) -> DataFrame:
    """Find where each walk in the cyclic subgraph ends or permanently exits it.

    ``anchors`` holds one node per cycle. First edges never leave the subgraph. A second edge that
    does is not treated as a branch, as it is taken only where the walk would otherwise end.
    """
    flagged_edges = lookup(
        edges, project(edges, second_link="at", stays="true"), ["second_link"]
    )
    exit_edges = flagged_edges.where("second_link IS NOT NULL AND stays IS NULL")
    internal_edges = project(
        flagged_edges, "at", "first_link", second_link="IF(stays, second_link, NULL)"
    )
    endpoints = _walk_contracted_graph(store(internal_edges, "links"), anchors)
    return _extend_walks(
        endpoints, project(exit_edges, model_id="at", root_id="second_link", hops="1")
    )


def _find_chain_members(edges: DataFrame, anchors: DataFrame) -> DataFrame:
    """Find non-anchor nodes with in-degree and out-degree 1 whose predecessor does not branch.

    ``previous`` is the predecessor, ``root_id`` the chain's last node and ``hops`` its distance.
    """
    is_branch = "second_link IS NOT NULL"
    targets = [
        dict(model_id=edge_col, by_choice=is_branch)
        for edge_col in ("first_link", "second_link")
    ]
    in_edge_stats = aggregate(
        unpivot(edges, ["at"], targets),
        ["model_id"],
        previous="min(at)",
        is_plain="count(*) = 1 AND NOT bool_or(by_choice)",
    )
    candidates = project(in_edge_stats.where("is_plain"), "previous", at="model_id")
    members = store(
        _exclude_edges_from(edges.where(f"NOT {is_branch}"), anchors).join(
            candidates, "at"
        ),
        "links",
    )
    chain_edges = members.join(
        project(members, first_link="at"), "first_link", "left_semi"
    )
    chain_ends = _build_jump_tables(store(chain_edges, "links"))[-1].select(
        "model_id", "root_id", "hops"
    )
    return store(
        with_root(project(members, "previous", model_id="at"), chain_ends), "stretches"
    )


def _walk_contracted_graph(edges: DataFrame, anchors: DataFrame) -> DataFrame:
    """Find each walk's endpoint, contracting every chain to its last node for the traversal."""
    members = _find_chain_members(edges, anchors)
    chains = aggregate(
        members.withColumnRenamed("root_id", "last"),
        ["last"],
        length="count(*)",
        entry="max_by(model_id, hops)",
        before="max_by(previous, hops)",
    )
    chain_entries = project(chains, "last", first_link="entry")
    retained_edges = lookup(
        _exclude_edges_from(edges, members.where("hops > 0")),
        chain_entries,
        ["first_link"],
    )
    contracted_edges = project(
        retained_edges, "at", "second_link", first_link="coalesce(last, first_link)"
    )
    walks = _walk_by_splicing(store(contracted_edges, "links"))
    visited_nodes = project(walks, "model_id", root_id="at", last="explode(path)")
    weighted_nodes = lookup(visited_nodes, chains.select("last", "length"), ["last"])
    endpoints = aggregate(
        weighted_nodes, ["model_id", "root_id"], hops="sum(coalesce(length, 1)) - 1"
    )
    endpoints = store(endpoints, "walk_ends")

    # A walk that re-enters its own chain continues to the predecessor of its starting node.
    chain_endpoints = chains.join(
        project(endpoints, last="model_id", goal="root_id", way="hops"), "last"
    )
    member_endpoints = project(
        lookup(members.withColumnRenamed("root_id", "last"), chain_endpoints, ["last"]),
        "model_id",
        root_id="IF(goal = before, previous, goal)",
        hops="IF(goal = before, way, way - (length - 1 - hops))",
    )
    return union_by_name(
        endpoints.join(members, "model_id", "left_anti"), member_endpoints
    )


def _walk_by_splicing(edges: DataFrame) -> DataFrame:
    """Run every walk to completion, tracking its full path.

    From its current node, a walk follows that node's own path up to the first node it has already
    visited. Each iteration therefore appends that whole prefix, then advances one more step.
    """
    first_revisit_pos = "array_position(ahead, get(array_intersect(ahead, path), 0))"
    unvisited_prefix = (
        f"slice(ahead, 1, coalesce(int({first_revisit_pos}) - 1, size(ahead)))"
    )
    walks = _init_walks(edges)
    while not walks.where("moved").isEmpty():
        continuations = project(
            walks, at="model_id", ahead="slice(path, 2, size(path))"
        )
        spliced = extend(
            lookup(walks.where("moved"), continuations, ["at"]),
            path=f"IF(ahead IS NULL, path, concat(path, {unvisited_prefix}))",
        )
        advanced = _advance_walks(extend(spliced, at="element_at(path, -1)"), edges)
        walks = store(union_by_name(walks.where("NOT moved"), advanced), "walks")
    return walks
