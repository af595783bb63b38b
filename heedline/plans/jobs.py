"""Scheduled jobs: entity snapshot preparation, the daily build, backfills,
lookup refresh, incremental fact loads and telemetry collection.

Each job writes its tables under an output folder and replaces them on a
rerun, so a job stopped midway is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedline.operators import incremental, joblog, pageviews, resolve, rollup, series
from heedline.operators import entities as ent
from heedline.plans.pipeline import DEFAULT_LOADED_AT, entity_tables, prepare_entity_tables, write_table
from heedline.session import ensure_utc
from heedline.sources.builds import Build
from heedline.sources.loads import add_load, finished_loads, read_loads
from heedline.sources.payloads import language_dimension, namespace_dimension, payload_problems
from heedline.sources.tables import DEFAULT_AS_OF, as_utc, read_table, scan_pageviews


def entity_snapshot_prepare(spark: SparkSession, root: str, out: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Store the bridge, class levels, structural set and entity dimension of a snapshot.

    They replace those of the snapshot before.  Returns the stored entity dimension.
    """
    paths = prepare_entity_tables(spark, root, loaded_at, out)
    return spark.read.parquet(paths["dimension"])


def _base_for_window(spark, root, paths, start, end, threshold) -> DataFrame:
    days = (as_utc(end) - as_utc(start)).days
    fact = pageviews.build_fact(scan_pageviews(spark, root, end, days),
                                read_table(spark, root, "project_rules"), read_table(spark, root, "wiki_namespaces"))
    links, labels = ent.page_links(spark.read.parquet(paths["bridge"])), spark.read.parquet(paths["entity_labels"])
    daily = resolve.daily_attention(fact, read_table(spark, root, "wiki_languages"), links, labels)
    return rollup.bucket_long_tail(daily, threshold)


def daily_attention_build(spark: SparkSession, root: str, out: str, as_of=DEFAULT_AS_OF, days: int = 10,
                          threshold: int = rollup.DEFAULT_THRESHOLD, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Build and store the attention base and the trends, cross-language and unmatched marts.

    The base is written first and the marts are computed from the stored
    base.  All four replace those of the run before at once; read them with
    ``sources.builds.built_table(spark, f"{out}/daily_attention", name)``.
    Returns the stored base.
    """
    ensure_utc(spark)
    as_of = as_utc(as_of)
    paths = entity_tables(spark, root, loaded_at, out)
    build = Build(spark, f"{out}/daily_attention")
    stored = build.write("attention_base", _base_for_window(spark, root, paths, as_of - dt.timedelta(days=days), as_of,
                                                            threshold))
    growth = series.attention_growth(stored)
    build.write("semantic_trends", series.semantic_trends(series.trend_signals(growth)))
    build.write("cross_language_propagation", series.cross_language_propagation(stored))
    build.write("unmatched_attention", series.unmatched_attention(growth))
    build.finish()
    return stored.select(*rollup.BASE_COLUMNS)


def attention_backfill(spark: SparkSession, root: str, out: str, start="2026-04-01", end="2026-05-01",
                       threshold: int = rollup.DEFAULT_THRESHOLD, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Rebuild the base for days in [start, end), replacing only those days.

    A base day depends only on raw rows of that day, so days are independent.
    Each run is stored as a load that stands for all days of its range, also for
    those that have no rows any more.  Returns the stored rows of the range.
    """
    ensure_utc(spark)
    paths = entity_tables(spark, root, loaded_at, out)
    base = _base_for_window(spark, root, paths, start, end, threshold).select(*rollup.BASE_COLUMNS)
    s, e = as_utc(start).date(), as_utc(end).date()
    add_load(base, f"{out}/attention_base_by_day", F.lit(s).alias("first_day"), F.lit(e).alias("end_day"),
             F.current_timestamp().alias("finished_at"), partition_by=("date_id",))
    stored = backfilled_base(spark, out)
    return stored.where((F.col("date_id") >= F.lit(s)) & (F.col("date_id") < F.lit(e)))


def backfilled_base(spark: SparkSession, out: str) -> DataFrame:
    """The base as the backfills under ``out`` left it: each day as the latest run that covers it found it."""
    path = f"{out}/attention_base_by_day"
    days = F.explode(F.sequence("first_day", F.date_sub("end_day", 1))).alias("date_id")
    latest = (finished_loads(spark, path).where("first_day < end_day").select("load", "finished_at", days)
              .groupBy("date_id").agg(F.max_by("load", "finished_at").alias("load")))
    return read_loads(spark, path, rollup.BASE_SCHEMA, latest).select(*rollup.BASE_COLUMNS)


def lookup_seed_refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Rebuild the language and namespace lookups from stored API payloads.

    Unparseable and error payloads are skipped and written to
    ``skipped_payloads``.  Returns the namespace lookup.
    """
    payloads = read_table(spark, root, "site_payloads")
    write_table(language_dimension(payloads), f"{out}/wiki_languages")
    write_table(namespace_dimension(payloads), f"{out}/wiki_namespaces")
    write_table(payload_problems(payloads), f"{out}/skipped_payloads")
    return spark.read.parquet(f"{out}/wiki_namespaces")


def pageview_fact_incremental(spark: SparkSession, root: str, out: str, first="2026-04-02",
                              last="2026-05-01") -> DataFrame:
    """Run the daily incremental fact load once per ``as_of`` from ``first`` through ``last``.

    Each run looks up the stored newest hour, takes the raw rows from one hour
    before it up to ``as_of`` and stores strictly newer key groups.
    Returns the stored fact after the last run.
    """
    ensure_utc(spark)
    path = f"{out}/fact_pageviews"
    rules, namespaces = read_table(spark, root, "project_rules"), read_table(spark, root, "wiki_namespaces")
    raw = read_table(spark, root, "pageviews_hourly")
    day = as_utc(first)
    while day <= as_utc(last):
        newest = incremental.stored_max_hour(spark, path)
        rows = incremental.incremental_slice(raw, newest, day, before=day)
        incremental.upsert_fact(spark, path, incremental.summed_fact(pageviews.build_fact(rows, rules, namespaces)))
        day += dt.timedelta(days=1)
    return incremental.read_fact(spark, path)


def job_telemetry_collect(spark: SparkSession, root: str, out: str, run_at="2026-04-15T03:00:00+00:00",
                          principal: str = joblog.DEFAULT_PRINCIPAL, lookback_hours: int = 2) -> DataFrame:
    """Metric points and log events for one scheduled run's lookback of warehouse jobs."""
    ensure_utc(spark)
    run_at = as_utc(run_at)
    history = joblog.normalise_jobs(read_table(spark, root, "query_jobs"), principal)
    run = spark.range(1).select(F.lit(run_at).cast("timestamp").alias("run_at"),
                                F.lit(run_at.strftime("run-%Y%m%d-%H%M%S")).alias("run_id"))
    jobs = joblog.jobs_in_lookback(run, history, lookback_hours).drop("run_at").checkpoint()
    attributed = joblog.attribute_jobs(jobs)
    run_id = "run-" + run_at.strftime("%Y%m%d-%H%M%S")
    per_job = joblog.job_metrics(attributed, run_id).select(*joblog.METRIC_COLUMNS)
    per_run = joblog.run_points(jobs.withColumn("run_at", F.lit(run_at).cast("timestamp")), attributed)
    per_run = per_run.select("metric_name", "ts", "value", "unit", "run_id",
                             *[F.lit(None).cast("string").alias(c) for c in ("asset", "node_type", "status",
                                                                             "job_id")])
    points = per_job.unionByName(per_run)
    write_table(points, f"{out}/metric_points")
    events = joblog.job_log_events(jobs.select(*joblog.HISTORY_COLUMNS), run_at)
    events.write.mode("overwrite").json(f"{out}/job_log_events")
    return spark.read.parquet(f"{out}/metric_points")
