"""Streams and incremental loads: results equal a batch build and survive restarts."""

from __future__ import annotations

import os
import re
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from heedline.operators import incremental, joblog, pageviews, resolve, rollup
from heedline.plans import jobs
from heedline.plans.pipeline import AttentionPipeline
from heedline.sources.tables import read_table
from heedline.streaming import jobs as streams


def _split_copy(src_root: str) -> str:
    """A copy of the small tables with the hourly views split into two files (arrival order kept)."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("project_rules", "wiki_namespaces", "wiki_languages", "query_jobs", "entities", "structural_roots"):
        pq.write_table(pq.read_table(f"{src_root}/{name}.parquet"), f"{root}/{name}.parquet")
    pv = pq.read_table(f"{src_root}/pageviews_hourly.parquet")
    half = pv.num_rows // 2
    os.makedirs(f"{root}/pageviews_hourly.parquet")
    pq.write_table(pv.slice(0, half), f"{root}/pageviews_hourly.parquet/part-0.parquet")
    pq.write_table(pv.slice(half), f"{root}/pageviews_hourly.parquet/part-1.parquet")
    return root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_daily_equals_batch_and_restarts(spark, data_dir):
    root = _split_copy(f"{data_dir}/sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _rows(streams.pageview_stream_daily(spark, root, out, max_files_per_trigger=1))
    again = _rows(streams.pageview_stream_daily(spark, root, out, max_files_per_trigger=1))
    clean = pageviews.clean_pageviews(read_table(spark, root, "pageviews_hourly"))
    batch = _rows(clean.groupBy(F.to_date("datehour").alias("date"), "wiki", "title").agg(F.sum("views").alias("views")))
    assert first == batch
    assert again == batch
    # the next file to arrive is added to the stored table, late or not
    more = pq.read_table(f"{root}/pageviews_hourly.parquet/part-0.parquet").slice(0, 100)
    pq.write_table(more, f"{root}/pageviews_hourly.parquet/part-2.parquet")
    grown = streams.pageview_stream_daily(spark, root, out, max_files_per_trigger=1)
    clean = pageviews.clean_pageviews(read_table(spark, root, "pageviews_hourly"))
    assert _rows(grown) == _rows(clean.groupBy(F.to_date("datehour").alias("date"), "wiki", "title")
                                 .agg(F.sum("views").alias("views")))
    assert _rows(streams.merged(spark, out, streams.DAILY_SCHEMA)) == _rows(grown)


def test_stream_fact_merge_equals_batch(spark, data_dir):
    root = _split_copy(f"{data_dir}/sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = _rows(streams.pageview_stream_fact_merge(spark, root, out, max_files_per_trigger=1))
    fact = pageviews.build_fact(read_table(spark, root, "pageviews_hourly"), read_table(spark, root, "project_rules"),
                                read_table(spark, root, "wiki_namespaces"))
    assert got == _rows(incremental.summed_fact(fact))
    for stored in (f"{out}/log", f"{out}/table/rows"):  # the text id follows from the other columns
        assert "pageview_id" not in spark.read.parquet(stored).columns


def test_live_day_totals_reuse_the_shuffle_of_the_sums(spark):
    log = spark.createDataFrame([(None, "E:1", "English", False, "article", "one", "t", True, False, v)
                                 for v in (600, 500)],
                                rollup.BASE_SCHEMA).withColumn("date_id", F.lit("2026-04-25").cast("date"))
    base = rollup.bucket_long_tail(streams.summed_log(log), 1000)
    assert [(r["analysis_key"], r["daily_views"]) for r in base.collect()] == [("E:1", 1100)]
    plan = base._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(date_id#\d+, analysis_key#\d+, \d+\)", plan)


def test_live_base_moves_keys_out_of_their_bucket(spark, data_dir):
    root = _split_copy(f"{data_dir}/sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    p = AttentionPipeline(spark, root)

    def whole():
        fact = pageviews.build_fact(read_table(spark, root, "pageviews_hourly"), p.rules, p.namespaces)
        return _rows(rollup.bucket_long_tail(resolve.daily_attention(fact, p.languages, p.entity_side()), 50))

    live = lambda: streams.attention_live(spark, root, out, threshold=50, max_files_per_trigger=1)
    before = live()
    assert _rows(before) == whole()
    # late rows for days that are already stored; a stopped batch left rows that were never listed
    late = pq.read_table(f"{root}/pageviews_hourly.parquet/part-0.parquet").slice(0, 2000)
    pq.write_table(late, f"{root}/pageviews_hourly.parquet/part-2.parquet")
    before.withColumn("day", F.col("date_id")).write.partitionBy("day").parquet(f"{out}/table/rows/load=stopped")
    assert _rows(live()) == whole() == _rows(streams.merged(spark, out, rollup.BASE_SCHEMA))
    first_day = spark.read.parquet(f"{out}/table/loads").orderBy(F.desc("upto")).first()["days"]
    assert 0 < len(first_day) < 20  # only the days with new rows were stored again


def test_job_stream_takes_each_job_once_across_batches(spark, data_dir):
    root, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    jobs_table = pq.read_table(f"{data_dir}/sf0.001/query_jobs.parquet")
    half = jobs_table.num_rows // 2
    os.makedirs(f"{root}/query_jobs.parquet")
    pq.write_table(jobs_table.slice(0, half + 50), f"{root}/query_jobs.parquet/part-0.parquet")
    pq.write_table(jobs_table.slice(half - 50), f"{root}/query_jobs.parquet/part-1.parquet")  # an overlapping export
    want = _rows(joblog.job_metrics(joblog.attribute_jobs(joblog.normalise_jobs(
        read_table(spark, root, "query_jobs"))), "stream").select(*joblog.METRIC_COLUMNS))
    assert _rows(streams.job_stream_metrics(spark, root, out, max_files_per_trigger=1)) == want
    pq.write_table(jobs_table, f"{root}/query_jobs.parquet/part-2.parquet")  # nothing but repeats
    assert _rows(streams.job_stream_metrics(spark, root, out, max_files_per_trigger=1)) == want


def test_incremental_loads_equal_full_build_and_rerun_is_stable(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _rows(jobs.pageview_fact_incremental(spark, root, out, "2026-04-24", "2026-04-27"))
    again = _rows(jobs.pageview_fact_incremental(spark, root, out, "2026-04-26", "2026-04-27"))
    raw = read_table(spark, root, "pageviews_hourly").where(
        (F.col("datehour") >= F.lit("2026-04-23 00:00:00").cast("timestamp"))
        & (F.col("datehour") < F.lit("2026-04-27 00:00:00").cast("timestamp")))
    full = incremental.summed_fact(pageviews.build_fact(raw, read_table(spark, root, "project_rules"),
                                                        read_table(spark, root, "wiki_namespaces")))
    assert first == _rows(full)
    assert again == first


def test_a_load_stopped_halfway_is_done_again(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.pageview_fact_incremental(spark, root, out, "2026-04-24", "2026-04-25")
    # rows of a load that never finished: half of the next day's groups are there, but not on the list of loads
    whole = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    want = _rows(jobs.pageview_fact_incremental(spark, root, whole, "2026-04-24", "2026-04-26"))
    half = incremental.read_fact(spark, f"{whole}/fact_pageviews").where("day(datehour) = 25 and hour(datehour) % 2 = 1")
    assert half.count() > 0
    half.withColumn("day", F.to_date("datehour")).write.partitionBy("day").parquet(
        f"{out}/fact_pageviews/rows/load=stopped")
    assert _rows(jobs.pageview_fact_incremental(spark, root, out, "2026-04-26", "2026-04-26")) == want


def test_incremental_slice_opens_only_the_days_it_needs(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw"
    days = spark.sql("select timestamp'2026-04-01 12:00:00' + make_interval(0, 0, 0, cast(id as int)) as datehour from range(9)")
    days.withColumn("day", F.to_date("datehour")).write.partitionBy("day").parquet(path)
    part = incremental.incremental_slice(spark.read.parquet(path), "2026-04-07T00:00:00+00:00", None)
    assert part.count() == 3
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
