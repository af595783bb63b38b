"""Class-graph walks on a graph with a diamond, a cycle and a root that has no row."""

from __future__ import annotations

import collections
import random

from heedline.operators import graph
from heedline.sources import schemas


def _entities(spark, sub, inst, ids):
    rows = []
    for n in sorted(ids):
        rows.append((f"Q{n}", n, "item", [(p,) for p in inst.get(n, [])], [(p,) for p in sub.get(n, [])], None,
                     *([None] * 10)))
    rows.append(("P10", 10, "property", [], [(99,)], None, *([None] * 10)))
    return spark.createDataFrame(rows, schemas.ENTITIES)


SUB = {11: [10], 12: [10], 13: [11, 12], 14: [13], 21: [20]}
SUB_CYCLE = {**SUB, 13: [11, 12, 14]}
INST = {1: [20], 2: [20, 14], 3: [2]}
IDS = {1, 2, 3, 10, 11, 12, 13, 14, 20, 21}


def _roots(spark, ids=(10, 99)):
    return spark.createDataFrame([(i, f"root {i}") for i in ids], schemas.STRUCTURAL_ROOTS)


def test_closure_depth_and_structural_set(spark):
    ents = _entities(spark, SUB_CYCLE, INST, IDS)
    levels = graph.class_levels(spark, graph.subclass_edges(ents), _roots(spark))
    got = {r["numeric_id"]: (r["depth"], r["nearest_root"]) for r in levels.collect()}
    assert got == {10: (0, 10), 99: (0, 99), 11: (1, 10), 12: (1, 10), 13: (2, 10), 14: (3, 10)}
    closure = levels.select("numeric_id")
    structural = sorted(r[0] for r in graph.structural_entities(ents, closure).collect())
    assert structural == [2, 10, 11, 12, 13, 14, 99]


def test_cycles_grouped_by_component(spark):
    ents = _entities(spark, {**SUB_CYCLE, 30: [30], 40: [41], 41: [42], 42: [40], 43: [42]}, INST,
                     IDS | {30, 40, 41, 42, 43})
    got = sorted(tuple(r) for r in graph.strongly_connected_cycles(spark, graph.subclass_edges(ents)).collect())
    assert got == [(13, 13, 2), (14, 13, 2), (30, 30, 1), (40, 40, 3), (41, 40, 3), (42, 40, 3)]


def _bfs(edges, roots):
    rev = collections.defaultdict(set)
    for c, p in edges:
        rev[p].add(c)
    depth = {r: 0 for r in roots}
    frontier = list(roots)
    d = 0
    while frontier:
        d += 1
        nxt = []
        for x in frontier:
            for c in rev[x]:
                if c not in depth:
                    depth[c] = d
                    nxt.append(c)
        frontier = nxt
    return depth


def test_closure_equals_plain_search_on_random_graphs(spark):
    rnd = random.Random(7)
    for _ in range(3):
        ids = list(range(1, 60))
        sub = {n: rnd.sample(ids, rnd.randint(0, 3)) for n in ids}
        roots = rnd.sample(ids, 2)
        ents = _entities(spark, sub, {}, set(ids))
        levels = graph.class_levels(spark, graph.subclass_edges(ents), _roots(spark, roots))
        got = {r["numeric_id"]: r["depth"] for r in levels.collect()}
        assert got == _bfs([(c, p) for c, ps in sub.items() for p in ps], roots)
