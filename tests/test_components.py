import random
from collections import defaultdict

from tallyworks.operators.components import connected_components
from tallyworks.sources.literal import create_literal_df
from tests.support import collect_tuples


def collect_components(spark, edges):
    components = defaultdict(list)
    for node, label in collect_tuples(
        connected_components(create_literal_df(spark, edges, "a int, b int"))
    ):
        components[label].append(node)
    assert all(label in nodes for label, nodes in components.items())
    return sorted(sorted(nodes) for nodes in components.values())


def brute_force_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(sorted(component) for component in components if len(component) > 1)


def test_matches_brute_force_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = chain_edges + star_edges + random_edges + [(1, 0), (5000, 5000)]
    assert collect_components(spark, edges) == brute_force_components(edges)


def test_ignores_self_loops_and_null_endpoints(spark):
    assert collect_components(spark, [(1, 1), (2, None)]) == []
