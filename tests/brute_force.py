"""Brute-force graph algorithms used as references for the distributed implementations."""

import numpy as np


def distances(ids: list, edges: list[tuple]) -> np.ndarray:
    """Compute all-pairs shortest distances from directed ``(src, dst, cost)`` edges (Floyd-Warshall)."""
    index = {vertex: position for position, vertex in enumerate(ids)}
    matrix = np.full((len(ids), len(ids)), np.inf)
    np.fill_diagonal(matrix, 0)
    for src, dst, cost in edges:
        matrix[index[src], index[dst]] = min(cost, matrix[index[src], index[dst]])
    for via in range(len(ids)):
        np.minimum(matrix, matrix[:, [via]] + matrix[[via], :], out=matrix)
    return matrix


def to_undirected(edges: list[tuple]) -> list[tuple]:
    return edges + [(dst, src, *rest) for src, dst, *rest in edges]


def shortest_path_tree(ids: list, edges: list[tuple], source) -> list[tuple]:
    """Return each vertex with its distance from ``source`` and its smallest shortest-path predecessor."""
    dist = {
        vertex: int(value)
        for vertex, value in zip(ids, distances(ids, edges)[ids.index(source)])
        if value < np.inf
    }
    predecessors = {}
    for src, dst, cost in sorted(edges):
        if src in dist and dist[src] + cost == dist[dst]:
            predecessors.setdefault(dst, src)
    return [(vertex, dist.get(vertex), predecessors.get(vertex)) for vertex in ids]


def pagerank(ids: list, edges: list[tuple], damping: float = 0.85) -> dict:
    """Solve the PageRank linear system for ``(src, dst)`` edges, which may include duplicates."""
    index = {vertex: position for position, vertex in enumerate(ids)}
    num_vertices = len(ids)
    transitions = np.zeros((num_vertices, num_vertices))
    for src, dst in edges:
        transitions[index[dst], index[src]] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    system = np.eye(num_vertices) - damping * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            ids,
            np.linalg.solve(
                system, np.full(num_vertices, (1 - damping) / num_vertices)
            ),
        )
    )


def betweenness(ids: list, edges: list[tuple]) -> dict:
    """Compute the normalized betweenness centrality of each vertex in a weighted, undirected graph."""
    index = {vertex: position for position, vertex in enumerate(ids)}
    num_vertices = len(ids)
    indexed_edges = [
        (index[src], index[dst], cost) for src, dst, cost in to_undirected(edges)
    ]
    dist = distances(list(range(num_vertices)), indexed_edges)
    path_counts = np.eye(num_vertices)
    frontier = np.eye(num_vertices)
    while frontier.any():
        prev_frontier = frontier
        frontier = np.zeros((num_vertices, num_vertices))
        for src, dst, cost in indexed_edges:
            frontier[:, dst] += prev_frontier[:, src] * (
                dist[:, src] + cost == dist[:, dst]
            )
        path_counts += frontier
    centrality = {}
    for vertex, via in index.items():
        paths_via = np.outer(path_counts[:, via], path_counts[via]) * (
            dist[:, [via]] + dist[[via], :] == dist
        )
        paths_via[via, :] = paths_via[:, via] = 0
        centrality[vertex] = (paths_via / np.maximum(path_counts, 1)).sum() / (
            (num_vertices - 1) * (num_vertices - 2)
        )
    return centrality


def spanning_forest(edges: list[tuple]) -> list[tuple]:
    """Compute the minimum spanning forest of ``(id_a, id_b, cost)`` edges with Kruskal's algorithm."""
    tree_by_vertex, forest_edges = {}, []
    for a, b, cost in sorted(edges, key=lambda edge: (edge[2], edge[0], edge[1])):
        tree_a = tree_by_vertex.get(a, {a})
        tree_b = tree_by_vertex.get(b, {b})
        if tree_a != tree_b:
            tree_by_vertex.update(dict.fromkeys(tree_a | tree_b, tree_a | tree_b))
            forest_edges.append((a, b, cost))
    return forest_edges


def components(ids: list, edges: list[tuple]) -> list[tuple]:
    """Return each vertex with the minimum id and the size of its strongly connected component."""
    reachable = distances(ids, [(src, dst, 1) for src, dst in edges]) < np.inf
    vertex_components = [
        [ids[position] for position in np.flatnonzero(row)]
        for row in reachable & reachable.T
    ]
    return [
        (vertex, min(component), len(component))
        for vertex, component in zip(ids, vertex_components)
    ]
