import random
from itertools import combinations

from pyspark.sql import functions as F

from forgelens.operators.graph import communities as propagation
from forgelens.operators.graph import cores as peeling
from forgelens.operators.graph.ancestry import find_roots
from forgelens.operators.graph.communities import detect_communities
from forgelens.operators.graph.components import connected_components
from forgelens.operators.graph.cores import core_numbers
from forgelens.operators.graph.distances import shortest_distances_from
from forgelens.operators.graph.triangles import count_triangles
from tests.support import graphs
from tests.support.frames import assert_rows, make_df, collect_tuples

MEMBERSHIP_SCHEMA = "member int, group int"


def make_chain_memberships(members: range) -> list[tuple[int, int]]:
    return [(member, member + offset) for member in members for offset in (0, 1)]


def partition(labels_df) -> set[frozenset]:
    return set(
        map(
            frozenset,
            graphs.group_pairs_by_key(
                collect_tuples(labels_df, "label", "member")
            ).values(),
        )
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    components = [range(1000), range(2000, 2500), range(3000, 3001)]
    rows = (
        make_chain_memberships(components[0])
        + [(member, -1) for member in components[1]]
        + [(3000, -2)] * 2
    )
    labels_df = connected_components(make_df(spark, MEMBERSHIP_SCHEMA, rows))
    assert partition(labels_df) == set(map(frozenset, components))


def test_shortest_distances_reach_both_ends_of_chain(spark):
    memberships_df = make_df(
        spark, MEMBERSHIP_SCHEMA, [*make_chain_memberships(range(9)), (50, 50)]
    )
    expected = [
        (0, 1, 1),
        *((member, member - 1, member - 1) for member in range(2, 9)),
    ]
    assert_rows(shortest_distances_from(memberships_df, 1), expected)
    assert shortest_distances_from(memberships_df, 404).isEmpty()


def test_find_roots_handles_deep_chain_and_cycles(spark):
    chain_edges = [(node, node - 1) for node in range(1, 70)]
    cyclic_edges = [
        (100, 101),
        (101, 102),
        (102, 100),
        (103, 100),
        (104, 105),
        (105, 104),
    ]
    expected = [(*row, 0, row[0]) for row in chain_edges] + [
        (*row, None, None) for row in cyclic_edges
    ]
    assert_rows(
        find_roots(make_df(spark, "node int, parent int", chain_edges + cyclic_edges)),
        expected,
    )


def test_core_numbers_and_triangle_counts_of_sparse_graph_with_hub_and_clique(spark):
    rng = random.Random(1)
    edges = {edge for edge in combinations(range(60), 2) if rng.random() < 0.05}
    edges |= {(0, node) for node in range(1, 40)} | set(combinations(range(50, 57), 2))
    graph = graphs.group_pairs_by_key([*edges, *(edge[::-1] for edge in edges)])
    edges_df = make_df(spark, "a int, b int", edges)
    cores = graphs.compute_core_numbers(graph)
    assert_rows(
        core_numbers(edges_df),
        [(node, len(graph[node]), cores[node]) for node in graph],
    )
    expected = [
        (node, len(graph[node]), graphs.triangles(graph, node)) for node in graph
    ]
    assert_rows(count_triangles(edges_df), expected)


def test_detects_communities_connected_by_bot_and_hub(spark):
    rng, bot, hub = random.Random(1), -1, -1
    teams = [range(start, start + 8) for start in range(0, 160, 8)]
    rows = {
        (member, group)
        for team in teams
        for member in team
        for group in rng.sample(team[:4], 3)
    }
    rows |= {(bot, group) for _, group in rows} | {(member, hub) for member, _ in rows}
    labels_df = detect_communities(make_df(spark, MEMBERSHIP_SCHEMA, rows), 10, 20)
    assert partition(labels_df.filter(f"member != {bot}")) == set(map(frozenset, teams))


def test_label_propagation_runs_until_convergence(spark, monkeypatch):
    calls, original_elect = [], propagation._elect
    monkeypatch.setattr(
        propagation,
        "_elect",
        lambda *args, **kwargs: calls.append(1) or original_elect(*args, **kwargs),
    )
    # Sort members in tie-break order so the first label must propagate along the entire chain.
    members = [
        member
        for (member,) in collect_tuples(spark.range(24).orderBy(F.xxhash64("id")))
    ]
    rows = [
        (member, index + offset)
        for index, member in enumerate(members)
        for offset in (0, 1)
    ]
    labels_df = detect_communities(
        make_df(spark, "member bigint, group int", rows), 10, 20
    )
    assert partition(labels_df) == {frozenset(members)} and len(calls) > 2 * 20


def test_k_core_peeling_of_tail_does_not_reprocess_rest_of_graph(spark, monkeypatch):
    arc_counts, original_fn = [], peeling._fallen
    monkeypatch.setattr(
        peeling,
        "_fallen",
        lambda arcs, estimates: arc_counts.append(arcs.count())
        or original_fn(arcs, estimates),
    )
    ring = [(node, (node + 1) % 500) for node in range(500)]
    tail = [(node - 1, node) for node in range(500, 511)]
    cores_df = core_numbers(make_df(spark, "a int, b int", ring + tail))
    assert_rows(cores_df.groupBy("core").count(), [(2, 500), (1, 11)])
    # The first pass lowers the core estimates at both ends of the tail, so the second
    # processes the nine edges of their five neighbours.
    assert len(arc_counts) > 10 and arc_counts[1] == 9 and max(arc_counts[2:]) <= 5
