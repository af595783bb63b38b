"""Results follow their source files, earlier results stay readable, and odd inputs are handled."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from heedline.operators import joblog, pageviews
from heedline.operators.resolve import attach_calendar
from heedline.plans import catalog
from heedline.sources.tables import window_filter


def _copy(source, target, leave_out=()):
    """Copy table files one by one: the source may be read-only, and its folders' modes must not come along."""
    for path in Path(source).rglob("*"):
        to = Path(target, path.relative_to(source))
        if path.is_file() and to.relative_to(target).parts[0] not in leave_out:
            to.parent.mkdir(parents=True, exist_ok=True)
            shutil.copyfile(path, to)


def test_base_follows_its_source_and_old_results_stay(spark, data_dir, tmp_path):
    root = f"{tmp_path}/tables"
    _copy(f"{data_dir}/sf0.001", root)
    total = lambda df: df.agg(F.sum("daily_views")).first()[0]
    first = catalog.attention_base(spark, root)
    before = total(first)
    rows = spark.read.parquet(f"{root}/pageviews_hourly.parquet")
    rows.unionAll(rows).write.parquet(f"{tmp_path}/doubled")
    changed = f"{tmp_path}/changed"
    _copy(root, changed, leave_out=["pageviews_hourly.parquet"])
    _copy(f"{tmp_path}/doubled", f"{changed}/pageviews_hourly.parquet")
    assert total(catalog.attention_base(spark, changed)) == 2 * before
    extra = [f for f in (tmp_path / "doubled").iterdir() if f.suffix == ".parquet"]
    shutil.copyfile(extra[0], f"{changed}/pageviews_hourly.parquet/more.parquet")
    assert total(catalog.attention_base(spark, changed)) > 2 * before
    catalog.entity_snapshot_prepare(spark, root)
    assert total(first) == before


def test_more_rules_than_are_inlined(spark):
    rules = spark.range(pageviews.INLINE_RULES + 5).selectExpr("concat('%.x', id) pattern", "'other' page_type")
    rules = rules.union(spark.createDataFrame([("%.d", "dictionary"), ("%n.d", "longer")], rules.schema))
    pv = spark.createDataFrame([("en.d", "a"), ("en", "b"), ("fr.x3", "c")], "wiki string, title string")
    every = {tuple(r) for r in pageviews.classify_projects(pv, rules).select("wiki", "page_type").collect()}
    assert every == {("en.d", "dictionary"), ("en.d", "longer"), ("en", "article"), ("fr.x3", "other")}
    longest = pageviews.classify_projects(pv, rules, "longest").where("wiki = 'en.d'").collect()
    assert [r["page_type"] for r in longest] == ["longer"]


def test_long_query_text_is_attributed(spark):
    query = '/* {"node_id": "model.shop.orders"} */ select ' + "a\U0001F600" * 100_000
    late = "a\U0001F600" * 100_000 + ' /* {"node_id": "model.shop.late"} */'
    columns = "job_id string, creation_time timestamp, duration_seconds long, status string, gb_billed double, query string"
    now = dt.datetime(2026, 4, 1)
    jobs = spark.createDataFrame([(str(i), now, 1, "SUCCESS", 0.0, q) for i, q in enumerate((query, late, None, ""))], columns)
    assert {r["asset"] for r in joblog.attribute_jobs(jobs).collect()} == {"orders", "late"}


def test_calendar_off_the_hour(spark):
    fact = spark.createDataFrame([(dt.datetime(2026, 4, 3, 10, 30),)], "datehour timestamp")
    assert attach_calendar(fact).first()["hour"] == 10


def test_window_ends_before_the_next_partition(spark):
    days = spark.createDataFrame([(dt.datetime(2026, 4, 30, 23), dt.date(2026, 4, 30))], "datehour timestamp, day date")
    plan = window_filter(days, "2026-04-21", "2026-05-01")
    assert plan.count() == 1
    assert "2026-05-01" not in str(plan.select("day")._jdf.queryExecution().optimizedPlan()).split("day")[-1]
