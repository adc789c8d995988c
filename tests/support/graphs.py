"""Reference graph algorithms on adjacency sets, used to verify the distributed implementations."""

from collections import Counter, defaultdict
from itertools import combinations


def group_pairs_by_key(pairs) -> dict:
    values_by_key = defaultdict(set)
    for key, value in pairs:
        values_by_key[key].add(value)
    return dict(values_by_key)


def build_adjacency(groups_by_node: dict, min_shared: int = 1) -> dict:
    return {
        u: {
            v
            for v, v_groups in groups_by_node.items()
            if v != u and len(u_groups & v_groups) >= min_shared
        }
        for u, u_groups in groups_by_node.items()
    }


def distances(graph: dict, source) -> dict:
    distance_by_node, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in graph[node] - distance_by_node.keys():
            distance_by_node[neighbor] = distance_by_node[node] + 1
            queue.append(neighbor)
    return distance_by_node


def compute_core_numbers(graph: dict) -> dict:
    remaining, cores, k = set(graph), {}, 0
    while remaining:
        degree, min_degree_node = min(
            (len(graph[node] & remaining), node) for node in remaining
        )
        cores[min_degree_node] = k = max(k, degree)
        remaining.remove(min_degree_node)
    return cores


def triangles(graph: dict, node) -> int:
    return sum(v in graph[u] for u, v in combinations(graph[node], 2))


def compute_pagerank(
    weights: Counter, iterations: int = 20, damping: float = 0.85
) -> dict:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes - out_weights.keys())
        incoming = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            incoming[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * incoming[node]
            for node in nodes
        }
    return scores
