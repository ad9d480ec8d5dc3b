"""Attaching rolled-up children to a parent: the join-and-anti-join plan equals
a chain of full outer joins that keep only the parent key."""

from __future__ import annotations

from recordflow.operators.attach import attach, full_join_keep_left_key


def _data(spark):
    parent = spark.createDataFrame([("A", 1), ("B", 2), ("B", 3)], "k string, p int")
    c1 = spark.createDataFrame([("A", "x"), ("Z", "z1"), (None, "n1")], "k string, c1 string")
    c2 = spark.createDataFrame([("B", "y"), ("Z", "z2")], "k string, c2 string")
    return parent, [c1, c2]


def _rows(df):
    cols = sorted(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_null_key_equals_chain_of_full_joins(spark):
    parent, children = _data(spark)
    chain = parent
    for child in children:
        chain = full_join_keep_left_key(chain, child, "k")
    assert _rows(attach(parent, children, "k")) == _rows(chain)


def test_keep_key_and_drop(spark):
    parent, children = _data(spark)
    keyed = _rows(attach(parent, children, "k", orphans="keep_key"))
    assert ("z1", "z2", "Z", None) in keyed  # both orphan children merged on Z
    assert ("n1", None, None, None) in keyed  # NULL-key child rows stay keyless
    assert len(attach(parent, children, "k", orphans="drop").collect()) == 3


def test_components_follow_long_chains(spark):
    """A chain of 300 nodes in shuffled order, plus a separate triangle and a
    lone node, against a brute-force closure."""
    import random

    from recordflow.operators.components import connected_components

    names = [f"n{i:04d}" for i in range(300)]
    rng = random.Random(7)
    order = names[:]
    rng.shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(len(order) - 1)]
    edges += [("t1", "t2"), ("t2", "t3"), ("t3", "t1"), ("t1", "t1")]
    nodes = spark.createDataFrame([(n,) for n in names + ["t1", "t2", "t3", "solo"]], "node string")
    got = {r.node: r.component for r in connected_components(
        nodes, spark.createDataFrame(edges, "src string, dst string")
    ).collect()}
    assert {got[n] for n in names} == {min(names)}
    assert got["t2"] == "t1" and got["t3"] == "t1" and got["solo"] == "solo"
    assert len(got) == 304
