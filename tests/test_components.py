"""Connected components against a search of the graph, with hubs, chains and stars."""

from __future__ import annotations

import random

from recordflow.operators.components import connected_components


def by_search(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        if start not in found:
            todo = [start]
            while todo:
                node = todo.pop()
                if node not in found:
                    found[node] = start
                    todo += near[node]
    return found


def test_components_equal_a_search(spark):
    numbers = random.Random(5)
    hub = [(500, i) for i in range(600, 1100)] + [(1050, i) for i in range(1200, 1500)]
    chain = [(i, i + 1) for i in range(2000, 2060)]
    loose = [(numbers.randrange(3000, 4000), numbers.randrange(3000, 4000)) for _ in range(400)]
    edges = hub + chain + loose + hub[:3] + [(7, 7)]
    table = spark.createDataFrame(edges, "src long, dst long")
    nodes = spark.createDataFrame([(9,), (7,)], "node long")
    got = {r["node"]: r["component"] for r in connected_components(nodes, table).collect()}
    expected = by_search([edge for edge in edges if edge[0] != edge[1]])
    own = {a for a, b in edges if a == b}
    assert {node: part for node, part in got.items() if node in expected} == expected
    assert got[9] == 9 and got[7] == 7 and set(got) <= set(expected) | own | {9}


def test_no_edges(spark):
    none = spark.createDataFrame([], "src long, dst long")
    assert [tuple(r) for r in connected_components(spark.createDataFrame([(3,)], "node long"), none).collect()] == [(3, 3)]
