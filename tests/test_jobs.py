"""Scheduled jobs: idempotent reruns, backfills equal to the base, lookups from payloads,
and the job-metric stream equal to the batch points."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from heedline.operators import joblog
from heedline.plans import catalog, jobs
from heedline.sources.builds import built_table
from heedline.sources.tables import read_table
from heedline.streaming import jobs as streams


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_build_rerun_is_identical_and_equals_base(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _rows(jobs.daily_attention_build(spark, root, out))
    again = _rows(jobs.daily_attention_build(spark, root, out))
    assert first == again
    assert first == _rows(catalog.attention_base(spark, root))
    trends = built_table(spark, f"{out}/daily_attention", "semantic_trends")
    assert _rows(trends) == _rows(catalog.semantic_trends(spark, root))


def test_backfill_days_equal_base_days(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    back = jobs.attention_backfill(spark, root, out, "2026-04-21", "2026-05-01")
    jobs.attention_backfill(spark, root, out, "2026-04-25", "2026-04-27")
    assert _rows(back) == _rows(jobs.backfilled_base(spark, out)) == _rows(catalog.attention_base(spark, root))


def test_backfill_empties_days_that_lost_their_rows(spark, data_dir):
    source, out = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    before = _rows(jobs.attention_backfill(spark, source, out, "2026-04-25", "2026-04-28"))
    kept = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("entities", "wiki_languages", "wiki_namespaces", "project_rules", "structural_roots"):
        os.symlink(f"{source}/{name}.parquet", f"{kept}/{name}.parquet")
    (read_table(spark, source, "pageviews_hourly").where("to_date(datehour) <> date'2026-04-26'")
     .write.parquet(f"{kept}/pageviews_hourly.parquet"))
    assert _rows(jobs.attention_backfill(spark, kept, out, "2026-04-26", "2026-04-27")) == []
    lost = dt.date(2026, 4, 26)
    assert any(row[0] == lost for row in before)
    assert _rows(jobs.backfilled_base(spark, out)) == [row for row in before if row[0] != lost]


def test_job_stream_equals_batch_points(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = _rows(streams.job_stream_metrics(spark, root, out))
    again = _rows(streams.job_stream_metrics(spark, root, out))
    attributed = joblog.attribute_jobs(joblog.normalise_jobs(read_table(spark, root, "query_jobs")))
    want = _rows(joblog.job_metrics(attributed, "stream"))
    assert got == want and again == want


def test_telemetry_collect_lookback(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    points = jobs.job_telemetry_collect(spark, root, out)
    run_ids = {r[0] for r in points.select("run_id").distinct().collect()}
    assert run_ids == {"run-20260415-030000"}
    history = joblog.normalise_jobs(read_table(spark, root, "query_jobs"))
    lo, hi = dt.datetime(2026, 4, 15, 1), dt.datetime(2026, 4, 15, 3)
    in_window = history.where((F.col("creation_time") >= F.lit(lo)) & (F.col("creation_time") <= F.lit(hi)))
    n_attr = joblog.attribute_jobs(in_window).count()
    assert points.where(F.col("metric_name") == "QueryCount").count() == n_attr
    assert points.where(F.col("job_id").isNull()).count() == (3 if in_window.count() else 0)
    events = spark.read.json(f"{out}/job_log_events")
    assert events.count() == in_window.count()
