"""Brute-force reference graph algorithms. Reachability uses one search per node.

Edges are passed as sets of (source, target) tuples.
"""

from collections import Counter

from tests.brute_force.inference import group_by


def nodes(edges):
    return {node for edge in edges for node in edge}


def compute_shortest_distances(edges):
    """Return the shortest distance from each node to every node reachable in one or more hops."""
    adjacency = group_by(edges, lambda edge: edge[0], lambda edge: edge[1])
    distances = {}
    for start in nodes(edges):
        visited, frontier, hops = {}, {start}, 0
        while (
            frontier := {target for node in frontier for target in adjacency[node]}
            - visited.keys()
        ):
            hops += 1
            visited |= dict.fromkeys(frontier, hops)
        distances[start] = visited
    return distances


def impact(edges):
    for node, reachable in compute_shortest_distances(edges).items():
        hops = [distance for other, distance in reachable.items() if other != node]
        yield node, hops.count(1), len(hops), max(hops, default=0)


def root_sources(edges):
    targets = {target for _, target in edges}
    return [
        (node, root, hops)
        for root, reachable in compute_shortest_distances(edges).items()
        if root not in targets
        for node, hops in reachable.items()
    ]


def components(edges):
    component_by_node = {node: {node} for node in nodes(edges)}
    for source, target in edges:
        smaller, larger = sorted(
            (component_by_node[source], component_by_node[target]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    component_ids = {
        id(members): min(members)
        for members in {
            id(members): members for members in component_by_node.values()
        }.values()
    }
    return [
        (node, component_ids[id(members)], len(members))
        for node, members in component_by_node.items()
    ]


def cycles(edges):
    distances = compute_shortest_distances(edges)
    cycle_members = {
        node: [other for other in reachable if node in distances[other]]
        for node, reachable in distances.items()
        if node in reachable
    }
    return [
        (node, min(members), len(members)) for node, members in cycle_members.items()
    ]


def load_levels(edges):
    levels, pending, level = {}, nodes(edges), 0
    while ready := pending - {target for source, target in edges if source in pending}:
        levels |= dict.fromkeys(ready, level)
        pending, level = pending - ready, level + 1
    return [(node, levels.get(node), node in pending) for node in nodes(edges)]


def criticality(edges, iterations=20):
    all_nodes = nodes(edges)
    in_degree = Counter(target for _, target in edges)
    ranks = {node: 1 / len(all_nodes) for node in all_nodes}
    for _ in range(iterations if all_nodes else 0):
        dangling_mass = sum(rank for node, rank in ranks.items() if not in_degree[node])
        contributions = dict.fromkeys(all_nodes, dangling_mass / len(all_nodes))
        for source, target in edges:
            contributions[source] += ranks[target] / in_degree[target]
        ranks = {
            node: 0.15 / len(all_nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return list(ranks.items())


def strongest_paths(scores):
    """Yield (source, target, widest-path score, shortest distance) for each reachable pair of distinct nodes.

    ``scores`` maps each edge to its score.
    """
    adjacency = group_by(scores, lambda edge: edge[0], lambda edge: edge[1])
    for start, reachable in compute_shortest_distances(set(scores)).items():
        best_scores, pending = {start: 2.0}, [start]
        while pending:
            node = pending.pop()
            for target in adjacency[node]:
                if (
                    path_score := min(best_scores[node], scores[node, target])
                ) > best_scores.get(target, -1):
                    best_scores[target] = path_score
                    pending.append(target)
        yield from (
            (start, node, best_scores[node], hops)
            for node, hops in reachable.items()
            if node != start
        )
