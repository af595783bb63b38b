"""Job attribution and metric points on hand-built job records (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from heedline.operators import joblog
from heedline.sources import schemas

P = joblog.DEFAULT_PRINCIPAL
T0 = dt.datetime(2026, 4, 15, 2, 0, tzinfo=dt.timezone.utc)


def _job(spark_rows_id, query, secs=42, bytes_=int(1.5 * 1024 ** 3), reason=None, who=P, minute=0):
    start = T0 + dt.timedelta(minutes=minute)
    err = (reason, "boom") if reason else None
    return (spark_rows_id, start, start, start + dt.timedelta(seconds=secs), who, err, bytes_, query)


def _jobs(spark, rows):
    return spark.createDataFrame(rows, schemas.QUERY_JOBS)


GOOD = '/* {"node_id":"model.demo.base"} */ select 1'
MULTI = '/*\n  {"app": "x",\n   "node_id": "model.demo.wide"}\n*/\nselect 1'


def test_attribution_cases(spark):
    rows = [
        _job("a", GOOD), _job("b", MULTI), _job("c", None), _job("d", ""), _job("e", "select 1"),
        _job("f", "/* not json */ select 1"), _job("g", '/* {"other": 1} */'), _job("h", '/* {"node_id": 5} */'),
        _job("i", '/* {"node_id":"model.base"} */'), _job("j", '/* {"node_id":"model.demo."} */'),
        _job("k", '/* {"node_id":"model.demo.' + "x" * 300 + '"} */'),
        _job("l", 'select 1 /* {"node_id":"model.demo.late"} */'),
        _job("m", "/* {'node_id': 'model.demo.single'} */"),
        _job("n", '/* {"node_id":"model.demo.first"} */ /* {"node_id":"model.demo.second"} */'),
        _job("a", GOOD),
    ]
    out = joblog.attribute_jobs(joblog.normalise_jobs(_jobs(spark, rows)))
    got = {r["job_id"]: (r["node_type"], r["asset"]) for r in out.collect()}
    assert got == {"a": ("model", "base"), "b": ("model", "wide"), "k": ("model", "x" * 255),
                   "l": ("model", "late"), "n": ("model", "first")}


def test_job_and_run_points(spark):
    jobs = _jobs(spark, [_job("a", GOOD, secs=42), _job("b", GOOD.replace("base", "other"), secs=20, minute=5,
                                                            reason="stopped"),
                         _job("c", "select 1", secs=7, minute=6), _job("z", GOOD, who="someone@else")])
    history = joblog.normalise_jobs(jobs)
    attributed = joblog.attribute_jobs(history)
    points = {(r["job_id"], r["metric_name"]): (r["value"], r["unit"])
              for r in joblog.job_metrics(attributed, "run-1").collect()}
    assert points == {("a", "GBScanned"): (1.5, "Gigabytes"), ("a", "DurationSeconds"): (42.0, "Seconds"),
                      ("a", "QueryCount"): (1.0, "Count"), ("b", "GBScanned"): (1.5, "Gigabytes"),
                      ("b", "DurationSeconds"): (20.0, "Seconds"), ("b", "QueryCount"): (1.0, "Count"),
                      ("b", "FailedQueries"): (1.0, "Count")}
    logs = spark.createDataFrame([(T0 + dt.timedelta(minutes=30), "runner/attention/1", "Done. PASS=2 ERROR=1"),
                                  (T0 + dt.timedelta(days=3), "runner/attention/2", "start"),
                                  (T0, "runner/sidecar/0", "x")], schemas.CONTAINER_LOGS)
    runs = {(r["run_id"], r["metric_name"]): r["value"] for r in joblog.run_metrics(history, logs, attributed).collect()}
    assert runs == {("run-20260415-023000", "RunDurationSeconds"): 62.0,
                    ("run-20260415-023000", "RunSuccess"): 0.0,
                    ("run-20260415-023000", "RunTotal"): 1.0}


def test_only_unattributed_jobs_give_a_successful_empty_run(spark):
    history = joblog.normalise_jobs(_jobs(spark, [_job("c", "select 1")]))
    logs = spark.createDataFrame([(T0 + dt.timedelta(minutes=10), "runner/attention/1", "ok")], schemas.CONTAINER_LOGS)
    runs = {r["metric_name"]: r["value"] for r in
            joblog.run_metrics(history, logs, joblog.attribute_jobs(history)).collect()}
    assert runs == {"RunDurationSeconds": 0.0, "RunSuccess": 1.0, "RunTotal": 1.0}


def test_log_events_json(spark):
    history = joblog.normalise_jobs(_jobs(spark, [_job("a", GOOD)])).select(*joblog.HISTORY_COLUMNS)
    (row,) = joblog.job_log_events(history, dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)).collect()
    assert row["timestamp_ms"] == 1777593600000
    msg = json.loads(row["message"])
    assert msg == {"creation_time": "2026-04-15 02:00:00+00:00", "job_id": "a", "duration_seconds": 42,
                   "status": "SUCCESS", "error_message": None, "gb_billed": 1.5, "query": GOOD}


def test_budget_levels(spark):
    costs = spark.createDataFrame([(T0, None, 6.0), (T0 + dt.timedelta(hours=1), None, 11.0), (T0, "x", 99.0),
                                   (T0 + dt.timedelta(days=30), None, 4.0)], schemas.COST_SAMPLES)
    got = sorted((r["month"].month, r["level_pct"], r["spend_usd"]) for r in joblog.budget_breaches(costs).collect())
    assert got == [(4, 50, 11.0), (4, 100, 11.0)]
