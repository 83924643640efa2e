"""Connected components against a plain search."""

import random

from martforge.functions.components import connected_components


def components_of(edges):
    """Smallest node of each node's component, by following links."""
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [start] if start not in found else []
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


def test_random_graph_with_loops_and_repeats(spark):
    draw = random.Random(7)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)]
    edges += edges[:20] + [(n, n) for n in range(290, 310)]
    rows = connected_components(spark.createDataFrame(edges + [(None, 1)], "src long, dst long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component_id for r in rows} == components_of(edges)


def test_path_of_many_nodes(spark):
    order = list(range(3000))
    random.Random(3).shuffle(order)
    rows = connected_components(spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")).collect()
    assert len(rows) == 3000 and {r.component_id for r in rows} == {0}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
