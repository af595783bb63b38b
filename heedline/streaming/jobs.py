"""Streaming jobs with exactly-once results across restarts.

Stateful merges are written as a log of per-batch aggregates: micro-batch
``N`` always writes its own folder ``batch_id=N`` (overwriting it), so a
batch replayed after a failure rewrites the same rows and nothing is counted
twice.  At the end of a run the log's new batches are added to the merged
table: the days that got rows are stored anew, all others stay as they are, and
a version that was not finished is ignored.  No watermark is used: rows are never
dropped for lateness, however late, and no per-key state is kept in the stream.

The live attention base works batch by batch instead: each one stores the days
that it touches anew while the stream runs.

The job-metric stream looks for repeated jobs among the stored points of the
days on which a batch's jobs were created, so it keeps no job ids in streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedline.operators import joblog, pageviews, resolve, rollup
from heedline.operators.sizing import broadcast_if_bounded
from heedline.plans.pipeline import AttentionPipeline
from heedline.sources.loads import add_load, finished_loads, read_loads
from heedline.sources.tables import read_table
from heedline.streaming.sources import read_stream


def _log_writer(out: str, aggregate):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        aggregate(batch).write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/log/batch_id={batch_id}")
    return write_batch


def run_to_end(stream: DataFrame, checkpoint: str, write_batch) -> None:
    """Run a foreachBatch stream over everything available, then stop."""
    q = (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _store_days(rows: DataFrame, path: str, upto) -> None:
    """Store all rows of some days, by their column ``day``, as the state after batch ``upto``."""
    add_load(rows.hint("rebalance", "day"), path, F.lit(upto).cast("bigint").alias("upto"), F.collect_set("day").alias("days"),
             partition_by=("day",))


def merged(spark: SparkSession, out: str, schema: str, days: DataFrame | None = None) -> DataFrame:
    """The merged table under ``out``, each day as last stored; with ``days``, only those."""
    latest = (finished_loads(spark, f"{out}/table").select("load", "upto", F.explode("days").alias("day"))
              .groupBy("day").agg(F.max_by("load", "upto").alias("load")))
    if days is not None:
        latest = latest.join(days, "day", "left_semi")
    return read_loads(spark, f"{out}/table", f"{schema}, day DATE", latest).drop("day")


def merge_log(spark: SparkSession, out: str, schema: str, hour: str) -> DataFrame:
    """Add the batches that the merged table lacks to it, and return it as stored.

    Call it while no stream writes to the log.  Rows are summed over equal values
    of all columns but ``views``.  Only days, by the column ``hour``, that the new
    batches have rows of are read and written; rows without one share a day of their own.
    """
    log = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(f"{out}/log")
    upto = log.agg(F.max("batch_id")).first()[0]
    versions = finished_loads(spark, f"{out}/table")
    stored_upto = None if versions is None else versions.agg(F.max("upto")).first()[0]
    if stored_upto is None or (upto is not None and upto > stored_upto):
        day = F.coalesce(F.to_date(hour), F.lit("1970-01-01").cast("date")).alias("day")
        rows = log.drop("batch_id")
        if stored_upto is not None:
            rows = log.where(F.col("batch_id") > stored_upto).drop("batch_id")
            rows = rows.unionByName(merged(spark, out, schema, rows.select(day).distinct()))
        keys = [c for c in rows.columns if c != "views"]
        _store_days(rows.groupBy(*keys).agg(F.sum("views").alias("views")).select("*", day), f"{out}/table",
                    -1 if upto is None else upto)
    return merged(spark, out, schema)


DAILY_SCHEMA = "date DATE, wiki STRING, title STRING, views BIGINT"


def pageview_stream_daily(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None):
    """Stream hourly views and keep running daily totals per page (late rows included).

    Returns the stored daily table after the stream has consumed everything
    available.
    """
    stream = pageviews.clean_pageviews(read_stream(spark, root, "pageviews_hourly", max_files_per_trigger))

    def aggregate(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(F.to_date("datehour").alias("date"), "wiki", "title")
                .agg(F.sum("views").alias("views")))

    run_to_end(stream, f"{out}/_checkpoint", _log_writer(out, aggregate))
    return merge_log(spark, out, DAILY_SCHEMA, "date")


#: The stored fact: its text id follows from wiki, title and hour and is added when the table is read.
FACT_SCHEMA = "page_type STRING, wiki STRING, title STRING, datehour TIMESTAMP, views BIGINT"


def pageview_stream_fact_merge(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None):
    """Stream hourly views into the fact table keyed by (pageview_id, page_type).

    Each row is cleaned, classified (stream-static joins against the broadcast
    lookups) and canonicalised; every batch's rows are added to the stored
    rows of the same key.  Hourly views hold few rows of one key, so a batch is
    logged as it is and summed only once, when the log is merged.
    """
    rules = read_table(spark, root, "project_rules")
    namespaces = read_table(spark, root, "wiki_namespaces")
    stream = pageviews.build_fact(read_stream(spark, root, "pageviews_hourly", max_files_per_trigger),
                                  rules, namespaces)

    run_to_end(stream, f"{out}/_checkpoint", _log_writer(out, lambda batch: batch.drop("pageview_id")))
    return merge_log(spark, out, FACT_SCHEMA, "datehour").select(pageviews.pageview_id().alias("pageview_id"), "*")


def summed_log(log: DataFrame) -> DataFrame:
    """Logged daily rows summed over their batches, dealt by analysis key: totals per key and day need no further shuffle."""
    return (log.repartition("analysis_key").groupBy("date_id", *resolve.GROUP_COLUMNS)
            .agg(F.sum("daily_views").alias("daily_views")))


def attention_live(spark: SparkSession, root: str, out: str, threshold: int = rollup.DEFAULT_THRESHOLD,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the attention base current while hourly views arrive, the running day included.

    Every batch is resolved and summed to daily rows, which go to a log by day.  The
    days that it has rows of are then bucketed again from all of their logged rows: a key
    that reaches the threshold late takes its earlier views out of the bucket.  A batch
    costs as much as those days, however long the stream has run; a batch done again
    after a failure writes the same rows.  Read the base with ``merged(spark, out,
    rollup.BASE_SCHEMA)`` at any time.
    """
    p = AttentionPipeline(spark, root)
    languages, (links, labels) = p.languages, p.links_and_labels()
    stream = pageviews.build_fact(read_stream(spark, root, "pageviews_hourly", max_files_per_trigger), p.rules, p.namespaces)

    def update(batch: DataFrame, batch_id: int) -> None:
        (resolve.daily_attention(batch, languages, links, labels).withColumn("day", F.col("date_id")).hint("rebalance", "day")
         .write.partitionBy("day").mode("overwrite").option("compression", "zstd").parquet(f"{out}/log/batch_id={batch_id}"))
        log = (spark.read.schema(f"{rollup.BASE_SCHEMA}, batch_id BIGINT, day DATE").parquet(f"{out}/log")
               .where(F.col("batch_id") <= batch_id))
        days = log.where(F.col("batch_id") == batch_id).select("day").distinct()
        daily = summed_log(log.join(broadcast_if_bounded(days), "day", "left_semi"))
        _store_days(rollup.bucket_long_tail(daily, threshold).withColumn("day", F.col("date_id")), f"{out}/table", batch_id)

    run_to_end(stream, f"{out}/_checkpoint", update)
    return merged(spark, out, rollup.BASE_SCHEMA)


POINTS_SCHEMA = ("metric_name STRING, ts TIMESTAMP, value DOUBLE, unit STRING, run_id STRING, asset STRING, node_type STRING, "
                 "status STRING, job_id STRING, day DATE")


def stored_points(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """Metric points of the job stream under ``out``, of all batches or those ``before`` one; None without any.

    A batch that was done again after a failure is listed twice with equal rows, of which one load counts.
    """
    loads = finished_loads(spark, f"{out}/points")
    if loads is None:
        return None
    if before is not None:
        loads = loads.where(F.col("batch_id") < before)
    return read_loads(spark, f"{out}/points", POINTS_SCHEMA, loads.groupBy("batch_id").agg(F.min("load").alias("load")).select("load"))


def job_stream_metrics(spark: SparkSession, root: str, out: str, principal: str = joblog.DEFAULT_PRINCIPAL,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream warehouse job records into per-job metric points, each job id once.

    Copies of a job have the same creation time, so only the stored days of a batch's own jobs are searched for them.
    """
    def add_points(batch: DataFrame, batch_id: int) -> None:
        history = joblog.normalise_jobs(batch, principal)
        points = (joblog.job_metrics(joblog.attribute_jobs(history), "stream").select(*joblog.METRIC_COLUMNS)
                  .withColumn("day", F.to_date("ts")))
        seen = stored_points(spark, out, batch_id)
        if seen is not None:
            days = broadcast_if_bounded(batch.select(F.to_date("creation_time").alias("day")).distinct())
            points = points.join(seen.join(days, "day", "left_semi").select("day", "job_id"), ["day", "job_id"], "left_anti")
        add_load(points, f"{out}/points", F.lit(batch_id).cast("bigint").alias("batch_id"), partition_by=("day",))

    run_to_end(read_stream(spark, root, "query_jobs", max_files_per_trigger), f"{out}/_checkpoint", add_points)
    return stored_points(spark, out).select(*joblog.METRIC_COLUMNS)
