"""Plain Python reference implementations of the graph algorithms, operating on sets of ``(src, dst)`` pairs."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np


def successors(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def reverse_edges(edges):
    return {(dst, src) for src, dst in edges}


def neighbours(edges):
    return dict(
        successors((a, b) for a, b in set(edges) | reverse_edges(edges) if a != b)
    )


def closed_edges(edges):
    adjacency = successors(edges)
    return {
        (a, c) for a, c in edges if any(c in adjacency.get(b, ()) for b in adjacency[a])
    }


def distances(adjacency, start, limit=None):
    hops_by_node, frontier, hops = {start: 0}, {start}, 0
    while frontier and hops != limit:
        hops += 1
        frontier = {
            neighbour for node in frontier for neighbour in adjacency.get(node, ())
        } - hops_by_node.keys()
        hops_by_node |= dict.fromkeys(frontier, hops)
    return hops_by_node


def components(edges, papers):
    adjacency, component_by_node = neighbours(edges), {}
    for node in {*adjacency, *papers}:
        if node not in component_by_node:
            members = distances(adjacency, node)
            component_by_node |= dict.fromkeys(members, (min(members), len(members)))
    return [(node, *component) for node, component in component_by_node.items()]


def pagerank(adjacency, nodes, restart_nodes, damping=0.85):
    """Solve directly for the stationary distribution of a random walk that teleports to ``restart_nodes``."""
    index = {node: n for n, node in enumerate(nodes)}
    teleport = np.array([node in restart_nodes for node in index]) / len(restart_nodes)
    transitions = np.tile(teleport, (len(index), 1))
    for node, targets in adjacency.items():
        transitions[index[node]] = 0
        transitions[index[node], [index[target] for target in targets]] = 1 / len(
            targets
        )
    scores = np.linalg.solve(
        np.eye(len(index)) - damping * transitions.T, (1 - damping) * teleport
    )
    return dict(zip(index, scores))


def hits_scores(edges, iterations):
    def propagate(scores, pairs):
        sums = dict.fromkeys(scores, 0.0)
        for src, dst in pairs:
            sums[dst] += scores[src]
        total = sum(sums.values())
        return {node: value / total for node, value in sums.items()}

    hubs = {node: 1.0 for edge in edges for node in edge}
    for _ in range(iterations):
        authorities = propagate(hubs, edges)
        hubs = propagate(authorities, reverse_edges(edges))
    return [(node, hubs[node], authorities[node]) for node in hubs]


def search_path_counts(edges):
    def make_path_counter(adjacency):
        @cache
        def count_paths(node):
            return sum(map(count_paths, adjacency.get(node, ()))) or 1

        return count_paths

    count_forward = make_path_counter(successors(edges))
    count_backward = make_path_counter(successors(reverse_edges(edges)))
    total_paths = sum(
        map(count_forward, {src for src, _ in edges} - {dst for _, dst in edges})
    )
    return [
        (
            a,
            b,
            float(count_backward(a) * count_forward(b)),
            count_backward(a) * count_forward(b) / total_paths,
        )
        for a, b in edges
    ]


def core_numbers(edges):
    adjacency, cores, k = neighbours(edges), {}, 1
    remaining = set(adjacency)
    while remaining:
        if low_degree_nodes := {
            node for node in remaining if len(adjacency[node] & remaining) <= k
        }:
            cores |= dict.fromkeys(low_degree_nodes, k)
            remaining -= low_degree_nodes
        else:
            k += 1
    return list(cores.items())


def k_truss(edges, min_triangles):
    remaining = {(min(edge), max(edge)) for edge in edges if edge[0] != edge[1]}
    while True:
        adjacency = neighbours(remaining)
        support = {(a, b): len(adjacency[a] & adjacency[b]) for a, b in remaining}
        remaining = {edge for edge, count in support.items() if count >= min_triangles}
        if len(remaining) == len(support):
            return [(*edge, count) for edge, count in support.items()]


def modularity(edges, community):
    adjacency = neighbours(edges)
    degree_sums = Counter(
        community[node] for node, adjacent in adjacency.items() for _ in adjacent
    )
    internal_degree = sum(
        community[node] == community[neighbour]
        for node, adjacent in adjacency.items()
        for neighbour in adjacent
    )
    return internal_degree / degree_sums.total() - sum(
        (count / degree_sums.total()) ** 2 for count in degree_sums.values()
    )
