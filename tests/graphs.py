"""Brute-force reference implementations for testing the distributed graph algorithms."""

from collections import Counter, defaultdict

from gaugeline.plans.standard_sql import WEB
from tests.support import fetch_sql_rows

Edges = set[tuple[int, int]]


def web_edges(data_dir: str) -> Edges:
    return set(fetch_sql_rows(data_dir, f"WITH {WEB} SELECT * FROM edges"))


def citation_edges(data_dir: str) -> Edges:
    pairs = fetch_sql_rows(data_dir, "SELECT citing_id, cited_id FROM patent_citations")
    return {pair for pair in pairs if None not in pair}


def vertices_of(edges: Edges) -> set[int]:
    return {vertex for edge in edges for vertex in edge}


def reverse(edges: Edges) -> Edges:
    return {(dst, src) for src, dst in edges}


def successors(edges: Edges) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def bfs_distances(adjacency: dict[int, set[int]], start: int) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for vertex in queue:
        for neighbor in adjacency[vertex]:
            if neighbor not in distances:
                distances[neighbor] = distances[vertex] + 1
                queue.append(neighbor)
    return distances


def count_pairs_within_hops(edges: Edges, max_hops: int) -> dict[int, int]:
    """Count the ordered pairs reachable within each hop limit. Vertex sets are bitmasks."""
    reachable = {vertex: 1 << i for i, vertex in enumerate(vertices_of(edges))}
    pair_counts = {}
    for hops in range(1, max_hops + 1):
        previous = dict(reachable)
        for src, dst in edges:
            reachable[src] |= previous[dst]
        pair_counts[hops] = sum(mask.bit_count() for mask in reachable.values())
    return pair_counts


def bow_tie(edges: Edges) -> list[tuple]:
    """Return each vertex, its strongly connected component's min id and size, and its region."""
    forward, backward, component = successors(edges), successors(reverse(edges)), {}
    for vertex in vertices_of(edges):
        if vertex not in component:
            members = (
                bfs_distances(forward, vertex).keys()
                & bfs_distances(backward, vertex).keys()
            )
            component |= dict.fromkeys(members, (min(members), len(members)))
    core, _ = min(component.values(), key=lambda scc: (-scc[1], scc[0]))
    descendants = bfs_distances(forward, core)
    ancestors = bfs_distances(backward, core)
    regions = {(True, True): "core", (True, False): "in", (False, True): "out"}
    return [
        (v, *component[v], regions.get((v in ancestors, v in descendants), "other"))
        for v in component
    ]


def exact_pagerank(edges: Edges) -> dict[int, float]:
    pages = vertices_of(edges)
    adjacency = successors(edges)
    scores = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(120):
        dangling_mass = sum(
            score for page, score in scores.items() if not adjacency[page]
        )
        contributions = dict.fromkeys(pages, dangling_mass / len(pages))
        for src, dst in edges:
            contributions[dst] += scores[src] / len(adjacency[src])
        scores = {
            page: 0.15 / len(pages) + 0.85 * contributions[page] for page in pages
        }
    return scores


def modularity(edges: Edges, community: dict[int, int]) -> float:
    undirected_edges = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    num_internal_edges = sum(community[a] == community[b] for a, b in undirected_edges)
    degree_sums = Counter(
        community[vertex] for edge in undirected_edges for vertex in edge
    )
    return num_internal_edges / len(undirected_edges) - sum(
        (n / 2 / len(undirected_edges)) ** 2 for n in degree_sums.values()
    )
