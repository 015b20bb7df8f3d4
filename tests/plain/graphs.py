"""Reference graph algorithms over a weighted adjacency map."""

from collections import Counter, defaultdict

Adjacency = dict[str, dict[str, int]]


def build_adjacency(edges) -> Adjacency:
    graph = defaultdict(Counter)
    for src, dst, weight in edges:
        graph[src][dst] += weight
        graph[dst][src] += weight
    return dict(graph)


def bfs_distances(graph: Adjacency, sources) -> dict[str, int]:
    distances = {source: 0 for source in sources if source in graph}
    queue = list(distances)
    for node in queue:
        for neighbour in graph[node].keys() - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def hop_rows(graph: Adjacency, sources):
    distances = bfs_distances(graph, sources)
    for node, neighbours in graph.items():
        predecessors = [
            other
            for other in neighbours
            if node in distances and distances[other] < distances[node]
        ]
        yield node, distances.get(node), min(predecessors, default=None)


def component_rows(graph: Adjacency):
    visited = set()
    for root in sorted(graph):
        if root not in visited:
            members = bfs_distances(graph, [root])
            visited.update(members)
            yield from ((node, root, len(members)) for node in members)


def page_rank_rows(graph: Adjacency, iterations: int = 20):
    weighted_degrees = {
        node: sum(neighbours.values()) for node, neighbours in graph.items()
    }
    scores = {node: 1 / len(graph) for node in graph}
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(graph)
            + 0.85
            * sum(
                scores[other] * weight / weighted_degrees[other]
                for other, weight in neighbours.items()
            )
            for node, neighbours in graph.items()
        }
    return [(node, len(graph[node]), score) for node, score in scores.items()]


def modularity(graph: Adjacency, labels: dict[str, str]) -> float:
    community_degrees, internal_weight = Counter(), 0
    for node, neighbours in graph.items():
        community_degrees[labels[node]] += sum(neighbours.values())
        internal_weight += sum(
            weight
            for other, weight in neighbours.items()
            if labels[other] == labels[node]
        )
    total_degree = community_degrees.total()
    return internal_weight / total_degree - sum(
        (degree / total_degree) ** 2 for degree in community_degrees.values()
    )
