"""Brute-force reference algorithms for small graphs."""

from collections import Counter, defaultdict

from tests.model import values


def components(groups):
    """Map each node to its connected component, treating the nodes in each group as mutually connected."""
    neighbours = defaultdict(set)
    component_by_node = {}
    for group in groups:
        for node in group:
            neighbours[node].update(group)
    for start in neighbours:
        visited, frontier = set(), set() if start in component_by_node else {start}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - visited
        component_by_node.update(dict.fromkeys(visited, frozenset(visited)))
    return component_by_node


def site(movement, side):
    farm_id = movement.get(f"{side}_farm_id")
    return movement.get(f"{side}_enterprise_id") if farm_id is None else farm_id


def dated_links(movements):
    edges = (
        (site(row, "origin"), site(row, "dest"), row["move_date"]) for row in movements
    )
    return {edge for edge in edges if None not in edge}


def flows(movements):
    head_counts = Counter()
    for row in movements:
        head_counts[site(row, "origin"), site(row, "dest")] += values.heads(row)
    return {
        edge: total
        for edge, total in head_counts.items()
        if total > 0 and None not in edge and edge[0] != edge[1]
    }


def modularity(weights, community_by_node):
    total_weight = sum(weights.values())
    degree_fractions = Counter()
    for edge, weight in weights.items():
        for node in edge:
            degree_fractions[community_by_node[node]] += weight / (2 * total_weight)
    internal_weight = sum(
        weight
        for (a, b), weight in weights.items()
        if community_by_node[a] == community_by_node[b]
    )
    return internal_weight / total_weight - sum(
        fraction**2 for fraction in degree_fractions.values()
    )
