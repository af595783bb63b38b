"""Warehouse job telemetry: normalise the job history, attribute jobs to
pipeline models, emit metric points and log events, and derive usage, cost,
success rates and alarms from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heedline.functions.columns import safe_div
from heedline.sources.tables import as_utc, ts_lit

DEFAULT_PRINCIPAL = "attention-runner@metrics-proj-4417.iam.example.com"
RUN_STREAM_PREFIX = "runner/attention/"
USD_PER_TB = 6.25
FREE_TB = 1.0
MAX_ASSET_CHARS = 255
ALARM_START = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
ALARM_END = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
BUDGET_LEVELS = [50, 100, 150]
# A runner's line about one built model, such as '3 of 12 OK created table model attention.fct_hits in 4s'.
BUILD_LINE_REGEX = r"^[0-9]+ of [0-9]+ (OK|ERROR) "
BUILT_ASSET_REGEX = r" model attention\.([^ ]*)"

# The first '/*' that is followed (after optional white space) by '{' begins the
# comment; its JSON runs to the first '}' followed by optional white space and '*/'.
COMMENT_START_REGEX = r"/\*\s*(?=\{)"
COMMENT_JSON_REGEX = r"(?s)^(\{.*?\})\s*\*/"

HISTORY_COLUMNS = ["creation_time", "job_id", "duration_seconds", "status", "error_message", "gb_billed", "query"]


def normalise_jobs(jobs: DataFrame, principal: str = DEFAULT_PRINCIPAL) -> DataFrame:
    """One row per job of ``principal`` with duration, status, error and billed GB.

    Copies of a job (same job_id) are exact repeats, so one is kept.  The
    error reason is kept too for failure breakdowns.
    """
    mine = jobs.where(F.col("user_email") == F.lit(principal)).dropDuplicates(["job_id"])
    micros = F.unix_micros("end_time") - F.unix_micros("start_time")
    gb = F.round(F.col("total_bytes_billed") / F.lit(float(1024 ** 3)), 2)
    return mine.select(
        "creation_time", "job_id",
        (micros / F.lit(1_000_000)).cast("bigint").alias("duration_seconds"),
        F.when(F.col("error_result.reason").isNull(), "SUCCESS").otherwise("FAILURE").alias("status"),
        F.col("error_result.message").alias("error_message"),
        F.when(F.col("total_bytes_billed").isNull() | (F.col("total_bytes_billed") == 0), F.lit(0.0))
         .otherwise(gb).alias("gb_billed"),
        "query",
        F.col("error_result.reason").alias("error_reason"))


def job_history(jobs: DataFrame, principal: str = DEFAULT_PRINCIPAL) -> DataFrame:
    """Normalised jobs, newest first (ties by job id)."""
    return normalise_jobs(jobs, principal).select(*HISTORY_COLUMNS).orderBy(F.desc("creation_time"), "job_id")


def _python_iso(ts):
    """``YYYY-MM-DD hh:mm:ss+00:00``, with ``.ffffff`` when microseconds are non-zero."""
    us = F.unix_micros(ts) % F.lit(1_000_000)
    frac = F.when(us != 0, F.concat(F.lit("."), F.lpad(us.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), frac, F.lit("+00:00")))


def job_log_events(history: DataFrame, emitted_at) -> DataFrame:
    """One log event per job: emission time in epoch milliseconds and a JSON message."""
    body = F.struct(_python_iso(F.col("creation_time")).alias("creation_time"), "job_id", "duration_seconds",
                    "status", "error_message", "gb_billed", "query")
    return history.select("job_id", F.lit(int(as_utc(emitted_at).timestamp() * 1000)).alias("timestamp_ms"),
                          F.to_json(body, {"ignoreNullFields": "false"}).alias("message"))


def attribute_jobs(history: DataFrame) -> DataFrame:
    """Attribute jobs to pipeline models from the node id in the query's leading JSON comment.

    The comment is parsed as strict JSON (``try_parse_json``); rows with no
    candidate, text that is not a JSON object, no string ``node_id``, fewer
    than three dotted parts or an empty last part are dropped.
    """
    text = F.regexp_extract(F.coalesce(F.get(F.split("query", COMMENT_START_REGEX, 2), F.lit(1)), F.lit("")),
                            COMMENT_JSON_REGEX, 1)
    parsed = history.withColumn("_json", F.when(text != "", F.try_parse_json(text)))
    is_obj = F.schema_of_variant("_json").startswith("OBJECT")
    node_var = F.try_variant_get("_json", "$.node_id", "variant")
    with_node = (parsed.where(F.col("_json").isNotNull() & is_obj)
                 .withColumn("_node_var", node_var)
                 .where(F.col("_node_var").isNotNull() & (F.schema_of_variant("_node_var") == "STRING"))
                 .withColumn("node_id", F.try_variant_get("_json", "$.node_id", "string"))
                 .withColumn("_parts", F.split("node_id", r"\.", -1)))
    last = F.element_at("_parts", -1)
    return (with_node.where((F.size("_parts") >= 3) & (last != ""))
            .select("job_id", "creation_time", "node_id",
                    F.element_at("_parts", 1).alias("node_type"),
                    F.substring(last, 1, MAX_ASSET_CHARS).alias("asset"),
                    "duration_seconds", "status", "gb_billed"))


METRIC_COLUMNS = ["metric_name", "ts", "value", "unit", "run_id", "asset", "node_type", "status", "job_id"]


def job_metrics(attributed: DataFrame, run_id: str) -> DataFrame:
    """Per attributed job: GBScanned, DurationSeconds (when known), QueryCount and FailedQueries (on failure)."""
    rid = F.lit(run_id)
    def point(name, value, unit, keep):
        return F.struct(F.lit(name).alias("m"), value.cast("double").alias("v"), F.lit(unit).alias("u"),
                        keep.alias("keep"))

    points = F.array(
        point("GBScanned", F.col("gb_billed"), "Gigabytes", F.lit(True)),
        point("DurationSeconds", F.col("duration_seconds"), "Seconds", F.col("duration_seconds").isNotNull()),
        point("QueryCount", F.lit(1.0), "Count", F.lit(True)),
        point("FailedQueries", F.lit(1.0), "Count", F.col("status") == "FAILURE"),
    )
    exploded = attributed.select("*", rid.alias("run_id"), F.explode(points).alias("p")).where("p.keep")
    return exploded.select(F.col("p.m").alias("metric_name"), F.col("creation_time").alias("ts"),
                           F.col("p.v").alias("value"), F.col("p.u").alias("unit"),
                           "run_id", "asset", "node_type", "status", "job_id")


def run_id_of(ts):
    return F.concat(F.lit("run-"), F.date_format(ts, "yyyyMMdd-HHmmss"))


def scheduled_runs(logs: DataFrame) -> DataFrame:
    """One row per run stream: run_at = its latest log line, and its run id."""
    return (logs.where(F.col("log_stream").startswith(RUN_STREAM_PREFIX))
            .groupBy("log_stream").agg(F.max("ts").alias("run_at"))
            .withColumn("run_id", run_id_of(F.col("run_at"))))


def jobs_in_lookback(runs: DataFrame, history: DataFrame, hours: int = 2) -> DataFrame:
    """Jobs created in ``[run_at - hours, run_at]`` of each run.

    A range join expressed as an equi-join on hour buckets: each run lists
    the hour buckets its lookback touches (hours + 1 of them), each job its
    own bucket, and the exact bounds are applied after the join.
    """
    hour_us = 3_600_000_000
    run_b = runs.select("*", F.explode(F.sequence(
        F.floor((F.unix_micros("run_at") - F.lit(hours * hour_us)) / F.lit(hour_us)),
        F.floor(F.unix_micros("run_at") / F.lit(hour_us)))).alias("_bucket"))
    job_b = history.withColumn("_bucket", F.floor(F.unix_micros("creation_time") / F.lit(hour_us)))
    joined = run_b.join(job_b, "_bucket")
    lo = F.col("run_at") - F.make_dt_interval(hours=F.lit(hours))
    return joined.where((F.col("creation_time") >= lo) & (F.col("creation_time") <= F.col("run_at"))).drop("_bucket")


def run_points(run_jobs: DataFrame, attributed: DataFrame) -> DataFrame:
    """RunDurationSeconds, RunSuccess and RunTotal per run that has any job."""
    attr = attributed.select("job_id", F.lit(True).alias("_attr"))
    j = run_jobs.join(attr, "job_id", "left")
    is_attr = F.col("_attr").isNotNull()
    per = j.groupBy("run_id", "run_at").agg(
        F.coalesce(F.sum(F.when(is_attr, F.col("duration_seconds"))), F.lit(0)).alias("_dur"),
        F.max(F.when(is_attr & (F.col("status") == "FAILURE"), 1).otherwise(0)).alias("_fail"))
    def point(name, value, unit):
        return F.struct(F.lit(name).alias("m"), value.cast("double").alias("v"), F.lit(unit).alias("u"))

    pts = F.array(point("RunDurationSeconds", F.col("_dur"), "Seconds"),
                  point("RunSuccess", F.lit(1) - F.col("_fail"), "Count"),
                  point("RunTotal", F.lit(1.0), "Count"))
    return per.select("run_id", F.explode(pts).alias("p"), "run_at").select(
        "run_id", F.col("p.m").alias("metric_name"), F.col("run_at").alias("ts"),
        F.col("p.v").alias("value"), F.col("p.u").alias("unit"))


def run_metrics(history: DataFrame, logs: DataFrame, attributed: DataFrame, hours: int = 2) -> DataFrame:
    """Run points for every scheduled run found in the container logs."""
    return run_points(jobs_in_lookback(scheduled_runs(logs), history, hours), attributed)


def usage_rollup(attributed: DataFrame) -> DataFrame:
    """Daily usage per asset plus a NULL-asset row per day for all assets."""
    out = attributed.rollup(F.to_date("creation_time").alias("day"), "asset").agg(
        F.sum("gb_billed").alias("gb_scanned"), F.sum("duration_seconds").alias("duration_seconds"),
        F.count("*").alias("queries"), F.count_if(F.col("status") == "FAILURE").alias("failed_queries"),
        F.grouping_id().alias("_g"))
    return out.where(F.col("_g") < 2).select("day", "asset", "gb_scanned", "duration_seconds", "queries",
                                             F.col("failed_queries").cast("bigint").alias("failed_queries"))


def headline_cost(gb, usd_per_tb: float = USD_PER_TB, free_tb: float = FREE_TB):
    return F.greatest(F.lit(0.0), gb / F.lit(1024.0) - F.lit(free_tb)) * F.lit(usd_per_tb)


def scan_cost(usage: DataFrame, usd_per_tb: float = USD_PER_TB, free_tb: float = FREE_TB) -> DataFrame:
    """Cost per day and asset; the NULL-asset row holds the day's cost after the free tier."""
    gb = F.col("gb_scanned")
    cost = F.when(F.col("asset").isNull(), headline_cost(gb, usd_per_tb, free_tb)) \
        .otherwise(gb / F.lit(1024.0) * F.lit(usd_per_tb))
    return usage.select("day", "asset", "gb_scanned", F.round(cost, 4).alias("cost_usd"))


def overall_samples(costs: DataFrame) -> DataFrame:
    return costs.where(F.col("service").isNull() & F.col("estimated_usd").isNotNull())


def total_cost(costs: DataFrame, attributed: DataFrame, usd_per_tb: float = USD_PER_TB,
               free_tb: float = FREE_TB) -> DataFrame:
    """Daily spend: highest overall charge plus the headline scan cost of successful jobs.

    A day appears when it has an overall sample or any attributed job (a day
    whose jobs all failed has a scan cost of 0).
    """
    charges = overall_samples(costs).groupBy(F.to_date("ts").alias("day")).agg(
        F.max("estimated_usd").alias("max_charge_usd"))
    scans = (attributed.groupBy(F.to_date("creation_time").alias("day"))
             .agg(F.sum(F.when(F.col("status") == "SUCCESS", F.col("gb_billed"))).alias("_gb")))
    days = charges.join(scans, "day", "full")
    sc = F.coalesce(headline_cost(F.col("_gb"), usd_per_tb, free_tb), F.lit(0.0))
    return days.select("day", F.round("max_charge_usd", 4).alias("max_charge_usd"),
                       F.round(sc, 4).alias("scan_cost_usd"),
                       F.round(F.coalesce("max_charge_usd", F.lit(0.0)) + sc, 4).alias("total_usd"))


def run_success_rate(points: DataFrame) -> DataFrame:
    """Percentage of runs per day whose attributed jobs all succeeded."""
    day = points.groupBy(F.to_date("ts").alias("day")).agg(
        F.sum(F.when(F.col("metric_name") == "RunTotal", F.col("value"))).cast("bigint").alias("runs"),
        F.sum(F.when(F.col("metric_name") == "RunSuccess", F.col("value"))).cast("bigint").alias("successes"))
    return day.where(F.col("runs") > 0).withColumn(
        "rate_pct", F.round(safe_div(F.col("successes") * 100, "runs"), 2))


def asset_success_rate(attributed: DataFrame) -> DataFrame:
    """Per UTC day and model asset: attributed jobs, successful ones and the success percentage."""
    per = attributed.groupBy(F.to_date("creation_time").alias("day"), "asset").agg(
        F.count("*").alias("jobs"), F.count_if(F.col("status") == "SUCCESS").alias("successes"))
    return per.select("day", "asset", "jobs", F.col("successes").cast("bigint").alias("successes"),
                      F.round(safe_div(F.col("successes") * 100, "jobs"), 2).alias("rate_pct"))


def _period_spine(spark: SparkSession, start, end, unit_hours: int) -> DataFrame:
    s, e = as_utc(start), as_utc(end)
    n = int((e - s).total_seconds() // (unit_hours * 3600))
    return spark.range(0, n).select(
        (ts_lit(s) + F.make_dt_interval(hours=(F.col("id") * unit_hours).cast("int"))).alias("period_start"))


def evaluate_alarms(spark: SparkSession, runs: DataFrame, jobs: DataFrame, start=ALARM_START,
                    end=ALARM_END) -> DataFrame:
    """The four operational alarms, one row per breaching period.

    run_failure: hourly min RunSuccess <= 0 (hours without points never breach);
    no_run: daily sum of RunTotal < 1 on two consecutive days (no points count as 0),
    reported on the second day; scan_volume: daily GBScanned > 1000;
    long_run: hourly max RunDurationSeconds > 1800.
    """
    s, e = ts_lit(start), ts_lit(end)
    hour = F.date_trunc("hour", "ts").alias("period_start")
    day = F.date_trunc("day", "ts").alias("period_start")

    def metric(df, name):
        return df.where(F.col("metric_name") == name)

    failure = (metric(runs, "RunSuccess").groupBy(hour).agg(F.min("value").alias("value"))
               .where(F.col("value") <= 0).withColumn("alarm_name", F.lit("run_failure")))
    long_run = (metric(runs, "RunDurationSeconds").groupBy(hour).agg(F.max("value").alias("value"))
                .where(F.col("value") > 1800).withColumn("alarm_name", F.lit("long_run")))
    scan = (metric(jobs, "GBScanned").groupBy(day).agg(F.sum("value").alias("value"))
            .where(F.col("value") > 1000).withColumn("alarm_name", F.lit("scan_volume")))
    totals = metric(runs, "RunTotal").groupBy(day).agg(F.sum("value").alias("_t"))
    spine = _period_spine(spark, start, end, 24)
    daily = spine.join(totals, "period_start", "left").withColumn("value", F.coalesce("_t", F.lit(0.0)))
    prev = F.lag("value").over(Window.orderBy("period_start"))
    no_run = (daily.withColumn("_prev", prev).where((F.col("value") < 1) & (F.col("_prev") < 1))
              .withColumn("alarm_name", F.lit("no_run")))
    cols = ["alarm_name", "period_start", F.col("value").cast("double").alias("value"), F.lit("ALARM").alias("state")]
    out = failure.select(*cols).unionByName(no_run.select(*cols)).unionByName(scan.select(*cols)) \
        .unionByName(long_run.select(*cols))
    return out.where((F.col("period_start") >= s) & (F.col("period_start") < e))


def successful_run_lines(logs: DataFrame) -> DataFrame:
    """Log lines reporting zero errors (case-sensitive ``ERROR=0``), newest first."""
    return (logs.where(F.col("message").contains("ERROR=0"))
            .select("ts", "log_stream", "message", F.lit("SUCCESS").alias("result"))
            .orderBy(F.desc("ts")))


def budget_breaches(costs: DataFrame, limit_usd: float = 10.0, levels=None) -> DataFrame:
    """Months whose month-to-date spend exceeds each budget level."""
    levels = levels or BUDGET_LEVELS
    monthly = overall_samples(costs).groupBy(F.trunc(F.to_date("ts"), "month").alias("month")) \
        .agg(F.max("estimated_usd").alias("spend_usd"))
    lv = monthly.select("*", F.explode(F.array(*[F.lit(int(x)) for x in levels])).alias("level_pct"))
    lv = lv.withColumn("threshold_usd", F.col("level_pct") / F.lit(100.0) * F.lit(float(limit_usd)))
    return lv.where(F.col("spend_usd") > F.col("threshold_usd")).select(
        "month", F.col("level_pct").cast("int").alias("level_pct"), "threshold_usd", "spend_usd")


def failure_breakdown(attributed: DataFrame, normalised: DataFrame) -> DataFrame:
    """Failed jobs per asset and error reason, with the latest failure and its message."""
    reasons = normalised.select("job_id", F.col("error_reason").alias("reason"), "error_message")
    failed = attributed.where(F.col("status") == "FAILURE").join(reasons, "job_id", "left")
    return failed.groupBy("asset", "reason").agg(
        F.count("*").alias("failures"), F.max("creation_time").alias("last_failure"),
        F.max_by("error_message", F.struct("creation_time", "job_id")).alias("last_message"))


def asset_cost_ranking(attributed: DataFrame, usd_per_tb: float = USD_PER_TB) -> DataFrame:
    """Assets ranked by scan volume over the whole history, with cost and share of the total."""
    per = attributed.groupBy("asset").agg(F.count("*").alias("jobs"), F.sum("gb_billed").alias("gb_scanned"))
    total = F.broadcast(per.agg(F.sum("gb_scanned").alias("_total")).withColumn("_one", F.lit(1)))
    per = per.withColumn("_one", F.lit(1)).join(total, "_one")
    # One row per model asset: the ranking window orders a table the size of the model list.
    w = Window.orderBy(F.desc("gb_scanned"), F.asc("asset"))
    return per.select(F.row_number().over(w).cast("int").alias("rank"), "asset", "jobs", "gb_scanned",
                      F.round(F.col("gb_scanned") / F.lit(1024.0) * F.lit(usd_per_tb), 4).alias("cost_usd"),
                      F.round(safe_div("gb_scanned", "_total"), 5).alias("cost_share"))


def service_charge_windows(costs: DataFrame, hours: int = 6) -> DataFrame:
    """Highest estimated charge per service in each UTC six-hour window."""
    w = F.window("ts", f"{hours} hours")
    return costs.groupBy("service", w.alias("w")).agg(
        F.max("estimated_usd").alias("max_usd"), F.count("*").alias("samples")) \
        .select("service", F.col("w.start").alias("window_start"), "max_usd", "samples")


def run_duration_trend(attributed: DataFrame, days: int = 7) -> DataFrame:
    """Per model asset and day, the jobs' summed duration against the median of the ``days`` calendar days before.

    Days without jobs are skipped, not counted as 0.  The median is exact: a frame
    holds at most ``days`` values.
    """
    daily = (attributed.where(F.col("duration_seconds").isNotNull())
             .groupBy(F.to_date("creation_time").alias("day"), "asset").agg(F.sum("duration_seconds").alias("duration_seconds")))
    before = Window.partitionBy("asset").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    earlier = daily.withColumn("_earlier", F.sort_array(F.collect_list("duration_seconds").over(before)))
    n = F.size("_earlier")
    middle = (F.get("_earlier", F.floor((n - 1) / 2).cast("int")) + F.get("_earlier", F.floor(n / 2).cast("int"))) / 2
    return (earlier.withColumn("median_7d", F.when(n > 0, middle).cast("double"))
            .select("day", "asset", "duration_seconds", "median_7d", safe_div("duration_seconds", "median_7d").alias("ratio")))


def run_log_reconciliation(logs: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per day and model asset, the builds that the runner's log reports next to those that telemetry has.

    A log line repeated in all columns counts once.  Both sides are put below each
    other and counted together, so what only one of them has shows up with zeros.
    """
    lines = (logs.where(F.col("log_stream").startswith(RUN_STREAM_PREFIX) & F.col("message").rlike(BUILD_LINE_REGEX)
                        & F.col("message").rlike(BUILT_ASSET_REGEX)).distinct())
    logged = lines.select(F.to_date("ts").alias("day"),
                          F.substring(F.regexp_extract("message", BUILT_ASSET_REGEX, 1), 1, MAX_ASSET_CHARS).alias("asset"),
                          F.concat(F.lit("logged_"), F.regexp_extract("message", BUILD_LINE_REGEX, 1)).alias("outcome"))
    jobs = attributed.where(F.col("node_type") == "model").select(F.to_date("creation_time").alias("day"), "asset",
                                                                  F.col("status").alias("outcome"))
    count = lambda outcome, name: F.count_if(F.col("outcome") == outcome).alias(name)
    return (logged.unionByName(jobs).groupBy("day", "asset")
            .agg(count("logged_OK", "logged_ok"), count("logged_ERROR", "logged_errors"),
                 count("SUCCESS", "jobs_ok"), count("FAILURE", "jobs_failed"))
            .withColumn("agrees", (F.col("logged_ok") == F.col("jobs_ok")) & (F.col("logged_errors") == F.col("jobs_failed"))))
