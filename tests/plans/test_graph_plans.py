"""Check the iterative graph plans against reference implementations of standard algorithms."""

from collections import Counter
from math import comb

import pytest

from forgelens.plans.sql import statement
from forgelens.tables import CONTRIBUTIONS
from tests.support import graphs
from tests.support.frames import assert_rows, load_table, collect_dicts, collect_tuples


@pytest.fixture
def repos_of(location):
    edges = load_table(location, CONTRIBUTIONS)
    return graphs.group_pairs_by_key(collect_tuples(edges, "actor_login", "repo_id"))


@pytest.fixture
def ties(repos_of):
    return {
        login: neighbors
        for login, neighbors in graphs.build_adjacency(repos_of, 3).items()
        if neighbors
    }


def test_connected_components(result_of, repos_of):
    graph = graphs.build_adjacency(repos_of)
    expected = []
    for login in graph:
        component = graphs.distances(graph, login)
        repos = set().union(*(repos_of[member] for member in component))
        expected.append((login, min(component), len(component), len(repos)))
    assert_rows(result_of("collaboration_components"), expected)


def test_shortest_path_distances(result_of, repos_of, database):
    graph = graphs.build_adjacency(repos_of)
    expected = []
    for (seed,) in database.sql(statement("shared/seed")).fetchall():
        hops = graphs.distances(graph, seed)
        for login in hops.keys() - {seed}:
            predecessors = (
                neighbor for neighbor in graph[login] if hops[neighbor] < hops[login]
            )
            expected.append((login, hops[login], min(predecessors)))
    assert_rows(result_of("collaboration_distances"), expected)


def test_core_numbers(result_of, ties):
    expected = [
        (login, len(ties[login]), k)
        for login, k in graphs.compute_core_numbers(ties).items()
    ]
    assert_rows(result_of("collaboration_core"), expected)


def test_triangle_counts_and_clustering_coefficients(result_of, ties):
    expected = []
    for login, neighbors in ties.items():
        triangles = graphs.triangles(ties, login)
        max_triangles = comb(len(neighbors), 2)
        expected.append(
            (
                login,
                len(neighbors),
                triangles,
                triangles / max_triangles if max_triangles else None,
            )
        )
    assert_rows(result_of("collaboration_triangles"), expected)


def test_developer_pagerank(result_of, database):
    edge_weights = Counter(database.sql(statement("loose/endorsements")).fetchall())
    scores = graphs.compute_pagerank(edge_weights) if edge_weights else {}
    in_degrees = Counter(author for _, author in edge_weights)
    result = result_of("developer_influence")
    assert dict(collect_tuples(result, "login", "score")) == pytest.approx(
        scores, rel=1e-8
    )
    assert_rows(
        result, [(login, in_degrees[login]) for login in scores], "login", "endorsers"
    )


def test_communities_partition_logins_within_components(result_of, repos_of):
    result = result_of("developer_communities")
    graph = graphs.build_adjacency(repos_of)
    assert_rows(result, [(login,) for login in repos_of], "actor_login")
    communities = graphs.group_pairs_by_key(
        collect_tuples(result, "community", "actor_login")
    )
    for label, members in communities.items():
        assert label == min(members)
        assert members <= graphs.distances(graph, label).keys()
    assert all(
        row["developers"] == len(communities[row["community"]])
        for row in collect_dicts(result)
    )


def test_network_reach_estimates_are_within_tolerance(result_of, repos_of):
    graph = graphs.build_adjacency(repos_of)
    rows = collect_dicts(result_of("approx_network_reach"))
    repo_counts = [(login, len(repos)) for login, repos in repos_of.items()]
    assert_rows(rows, repo_counts, "actor_login", "repos")
    for row in rows:
        hop_counts = Counter(graphs.distances(graph, row["actor_login"]).values())
        assert row["within_one_hop"] == pytest.approx(hop_counts[1], rel=0.1, abs=2)
        assert row["within_two_hops"] == pytest.approx(
            hop_counts[1] + hop_counts[2], rel=0.1, abs=2
        )
        assert 0 <= row["within_one_hop"] <= row["within_two_hops"]
