"""Distributed ordered scans against brute force, and approximate aggregates against exact ones."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from heedline.functions.scan import average_ranks, previous_running_max
from heedline.operators import approx


def test_average_ranks_match_pandas(spark):
    rnd = random.Random(3)
    vals = [float(rnd.randint(0, 40)) for _ in range(500)] + [None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id BIGINT, v DOUBLE")
    got = {r["id"]: r["r"] for r in average_ranks(df, "v", "r").collect()}
    want = pd.Series(vals).rank(method="average")
    for i, v in enumerate(vals):
        assert (got[i] is None) if v is None else got[i] == want[i]


def test_previous_running_max_matches_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 4, 1)
    hours = [base + dt.timedelta(hours=rnd.randint(0, 300)) for _ in range(2000)]
    df = spark.createDataFrame([(0, i, h) for i, h in enumerate(hours)], "f INT, i BIGINT, t TIMESTAMP")
    got = {r["i"]: r["m"] for r in previous_running_max(df, ["f", "i"], "t", "m").collect()}
    best = None
    for i, h in enumerate(hours):
        assert got[i] == best
        best = h if best is None or h > best else best


def test_approx_distinct_within_bounds(spark):
    rnd = random.Random(9)
    rows = [("en", f"T{rnd.randint(0, n)}", 1, dt.datetime(2026, 4, d, 3))
            for d, n in ((1, 50), (2, 5000), (3, 20000)) for _ in range(n * 2)]
    df = spark.createDataFrame(rows, "wiki STRING, title STRING, views BIGINT, datehour TIMESTAMP")
    est = {r["date"].day: r["approx_pages"] for r in approx.approx_distinct_pages(df).collect()}
    exact = {r[0]: r[1] for r in pd.DataFrame(rows).assign(d=lambda x: x[3].dt.day).groupby("d")[1].nunique().items()}
    assert abs(est[1] - exact[1]) <= 1
    for d in (2, 3):
        assert abs(est[d] - exact[d]) <= 0.05 * exact[d]


def test_small_distinct_counts_are_exact(spark):
    pages = spark.sql("""select concat('w', n) as wiki, if(t = 0, '', concat('Page ', t)) as title, 1L as views,
                         timestamp'2026-04-01 03:00:00' as datehour
                         from (select explode(sequence(1, 100)) as n) lateral view explode(sequence(0, n - 1)) as t""")
    rows = approx.approx_distinct_pages(pages.union(pages)).collect()
    assert len(rows) == 100 and all(row["approx_pages"] == int(row["wiki"][1:]) for row in rows)


def test_file_order_running_max_over_many_splits(spark):
    import os
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    from heedline.functions.scan import previous_max_in_file_order
    from heedline.operators.audit import with_file_position
    from heedline.sources import schemas

    rnd = random.Random(11)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/t")
    expected = {}
    best = None
    for f in range(3):
        hours = [dt.datetime(2026, 4, 1) + dt.timedelta(hours=rnd.randint(0, 500)) for _ in range(3000)]
        table = pa.table({"wiki": ["en"] * 3000, "title": [f"p{i}" for i in range(3000)],
                          "views": list(range(3000)), "datehour": pa.array(hours, pa.timestamp("us", tz="UTC"))})
        pq.write_table(table, f"{root}/t/part-{f}.parquet", row_group_size=200)
        for i, h in enumerate(hours):
            expected[(f, i)] = best
            best = h if best is None or h > best else best
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        df = with_file_position(spark.read.schema(schemas.PAGEVIEWS).parquet(f"{root}/t"))
        out = previous_max_in_file_order(df.select("_file", "_row", "datehour"), "datehour", "m")
        got = {(int(r["_file"].rsplit("-", 1)[1].split(".")[0]), r["_row"]): r["m"] for r in out.collect()}
        splits = df.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert splits > 3
    assert got == expected
