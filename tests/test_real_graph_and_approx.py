"""Class-graph queries and approximate aggregates on the sf0.01 tables, against brute force."""

from __future__ import annotations

import collections
import math

import pyarrow.parquet as pq

from heedline.plans import catalog


def _edges(root):
    t = pq.read_table(f"{root}/entities.parquet", columns=["numeric_id", "type", "subclass_of"]).to_pylist()
    return [(r["numeric_id"], p["numeric_id"]) for r in t if r["type"] == "item" and r["subclass_of"]
            for p in r["subclass_of"] if p and p["numeric_id"] is not None]


def _sccs(edges):
    """Strongly connected components by Kosaraju's algorithm (iterative)."""
    out, inc = collections.defaultdict(list), collections.defaultdict(list)
    nodes = set()
    for a, b in edges:
        out[a].append(b)
        inc[b].append(a)
        nodes |= {a, b}
    order, seen = [], set()
    for s in nodes:
        if s in seen:
            continue
        seen.add(s)
        stack = [(s, iter(out[s]))]
        while stack:
            v, it = stack[-1]
            nxt = next(it, None)
            if nxt is None:
                order.append(v)
                stack.pop()
            elif nxt not in seen:
                seen.add(nxt)
                stack.append((nxt, iter(out[nxt])))
    comp = {}
    for s in reversed(order):
        if s in comp:
            continue
        comp[s] = s
        todo = [s]
        while todo:
            v = todo.pop()
            for u in inc[v]:
                if u not in comp:
                    comp[u] = s
                    todo.append(u)
    groups = collections.defaultdict(set)
    for v, c in comp.items():
        groups[c].add(v)
    self_loops = {a for a, b in edges if a == b}
    result = {}
    for members in groups.values():
        if len(members) > 1 or members & self_loops:
            for v in members:
                result[v] = (min(members), len(members))
    return result


def test_class_cycles_match_brute_force(spark, sf001):
    got = {r["numeric_id"]: (r["component_id"], r["component_size"])
           for r in catalog.class_cycles(spark, sf001).collect()}
    assert got == _sccs(_edges(sf001))


def test_class_depth_matches_brute_force(spark, sf001):
    roots = [r["numeric_id"] for r in pq.read_table(f"{sf001}/structural_roots.parquet").to_pylist()]
    rev = collections.defaultdict(set)
    for c, p in _edges(sf001):
        rev[p].add(c)
    best = {r: (0, r) for r in roots}
    frontier, d = set(roots), 0
    while frontier:
        d += 1
        cand = {}
        for x in frontier:
            for c in rev[x]:
                if c not in best:
                    cand[c] = min(cand.get(c, best[x][1]), best[x][1])
        for c, r in cand.items():
            best[c] = (d, r)
        frontier = set(cand)
    got = {r["numeric_id"]: (r["depth"], r["nearest_root"]) for r in catalog.class_depth(spark, sf001).collect()}
    assert got == best


def test_quantiles_within_rank_bounds(spark, sf001):
    est = {(r["date"], r["language_name"]): r for r in catalog.approx_daily_view_quantiles(spark, sf001).collect()}
    clean = catalog.clean_pageviews(spark, sf001)
    from heedline.operators.resolve import attach_language
    from heedline.sources.tables import read_table
    rows = attach_language(clean, read_table(spark, sf001, "wiki_languages")).where("views IS NOT NULL") \
        .selectExpr("to_date(datehour) AS d", "language_name", "views").collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r["d"], r["language_name"])].append(r["views"])
    assert set(groups) == set(est)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert est[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est[key][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_heavy_titles_are_exact_top_k(spark, sf001):
    got = [(r["wiki"], r["title"], r["est_views"]) for r in catalog.approx_heavy_titles(spark, sf001).collect()]
    clean = catalog.clean_pageviews(spark, sf001)
    exact = {(r["wiki"], r["title"]): r["v"] for r in
             clean.groupBy("wiki", "title").agg({"views": "sum"}).withColumnRenamed("sum(views)", "v").collect()}
    assert len(got) == 100
    for w, t, v in got:
        assert exact[(w, t)] == v
    kth = sorted((v for v in exact.values() if v is not None), reverse=True)[99]
    must = {k for k, v in exact.items() if v is not None and v > kth}
    assert must <= {(w, t) for w, t, _ in got}
