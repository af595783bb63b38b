"""Resolution, long-tail buckets, shares and series metrics on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heedline.operators import checks, resolve, rollup, series
from heedline.operators import entities as ent
from heedline.sources import schemas

H = dt.datetime(2026, 4, 25, 10, tzinfo=dt.timezone.utc)
LOADED = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _entity(id_, n, type_="item", sitelinks=None, fr_label=None, en_label=None, inst=()):
    labels = [en_label, None, fr_label, None, None, None, None, None, None, None]
    return (id_, n, type_, [(i,) for i in inst], [], sitelinks, *labels)


def _side(spark):
    ents = spark.createDataFrame([
        _entity("Q1", 1, sitelinks=[("enwiki", "Lake", "Lake"), ("frwiki", "Lac", "Lac")], fr_label="Lac", inst=[7]),
        _entity("P1", 1, type_="property", sitelinks=[("enwiki", "Prop", "Prop")]),
        _entity("Q4", 4, sitelinks=[("enwiki", "Twin", "Twin")], en_label="Four"),
        _entity("Q5", 5, sitelinks=[("enwiki", "Twin", "Twin"), ("dewiki", "Nope", None)], en_label="Five"),
        _entity("Q7", 7, en_label="body of water"),
    ], schemas.ENTITIES)
    items = ent.entity_items(ents, LOADED)
    structural = spark.createDataFrame([(4,)], "numeric_id BIGINT")
    return ent.entity_side(ent.sitelink_bridge(ents), ent.entity_dimension(items, structural))


def _languages(spark):
    return spark.createDataFrame([("en", "English", False), ("en.m", "English", True), ("fr", "French", False),
                                  ("fr.m", "French", True)], schemas.WIKI_LANGUAGES)


def _fact(spark, rows):
    return spark.createDataFrame([(w, t, v, H, "article", f"{w}|{t}") for w, t, v in rows],
                                 "wiki STRING, title STRING, views BIGINT, datehour TIMESTAMP, page_type STRING, "
                                 "pageview_id STRING")


def test_resolution_cases(spark):
    fact = _fact(spark, [("en", "Lake", 1), ("fr.m", "Lac", 2), ("en.m.d", "Lake", 3), ("en.m", "lake", 4),
                         ("en", "Twin", 5)])
    out = resolve.enrich_pageviews(fact, _languages(spark), _side(spark))
    got = sorted((r["wiki"], r["title"], r["analysis_key"], r["entity_label"], r["entity_type_label"],
                  r["language_name"], r["is_mobile"], r["is_structural_entity"], r["date_id"]) for r in out.collect())
    assert got == sorted([
        ("en", "Lake", "E:1", "Lac", "body of water", "English", False, False, "2026042510"),
        ("fr.m", "Lac", "E:1", "Lac", "body of water", "French", True, False, "2026042510"),
        ("en.m.d", "Lake", "E:1", "Lac", "body of water", "other", False, False, "2026042510"),
        ("en.m", "lake", "T:en.m:lake", None, "unclassified", "English", True, False, "2026042510"),
        ("en", "Twin", "E:4", "Four", "unclassified", "English", False, True, "2026042510"),
        ("en", "Twin", "E:5", "Five", "unclassified", "English", False, False, "2026042510"),
    ])
    assert checks.resolution_conservation(fact, out).count() == 1  # the page that two items link counts twice
    assert checks.resolution_conservation(fact, out.where("analysis_key <> 'E:5'")).count() == 0


def test_daily_equals_enriched_summed(spark):
    fact = _fact(spark, [("en", "Lake", 1), ("en", "Lake", None), ("en", "Twin", 5), ("en.m", "x", None)])
    side = _side(spark)
    daily = resolve.daily_attention(fact, _languages(spark), side)
    enriched = resolve.enrich_pageviews(fact, _languages(spark), side)
    summed = enriched.groupBy(F.to_date("datehour").alias("date_id"), *resolve.GROUP_COLUMNS) \
        .agg(F.sum("views").alias("daily_views"))
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, summed.select(*daily.columns).collect()))


def _daily(spark, rows):
    day = dt.date(2026, 4, 25)
    return spark.createDataFrame(
        [(day, k, lang, False, "article", lab, "t" if m else "unclassified", m, s, v) for k, lang, v, m, s, lab in rows],
        "date_id DATE, analysis_key STRING, language_name STRING, is_mobile BOOLEAN, page_type STRING, "
        "entity_label STRING, entity_type_label STRING, is_matched BOOLEAN, is_structural_entity BOOLEAN, "
        "daily_views BIGINT")


def test_buckets_shares_and_coverage(spark):
    daily = _daily(spark, [("E:1", "English", 600, True, False, "one"), ("E:1", "French", 400, True, False, "one"),
                           ("E:2", "English", 999, True, True, "two"),
                           ("T:en:Special:Search", "English", 1000, False, False, None),
                           ("T:en:Rare", "English", 10, False, False, None)])
    base = rollup.bucket_long_tail(daily, 1000)
    got = {(r["analysis_key"], r["language_name"]): (r["daily_views"], r["entity_label"], r["is_structural_entity"])
           for r in base.collect()}
    assert got == {("E:1", "English"): (600, "one", False), ("E:1", "French"): (400, "one", False),
                   ("OTHER_MATCHED", "English"): (999, "other", False),
                   ("T:en:Special:Search", "English"): (1000, None, False),
                   ("OTHER_UNMATCHED", "English"): (10, None, False)}
    cross = {(r["analysis_key"], r["language_name"]): (r["attention_share"], r["concurrent_language_count"])
             for r in series.cross_language_propagation(base).collect()}
    assert cross == {("E:1", "English"): (0.37523, 2), ("E:1", "French"): (1.0, 2),
                     ("OTHER_MATCHED", "English"): (0.62477, 1)}
    unmatched = {r["analysis_key"]: r["title"] for r in
                 series.unmatched_attention(series.attention_growth(base)).collect()}
    assert unmatched == {"T:en:Special:Search": "Special", "OTHER_UNMATCHED": None}
    enriched = daily.withColumnRenamed("daily_views", "views")
    assert checks.rollup_conservation(enriched, base).count() == 0
    assert checks.rollup_conservation(enriched, base.where("analysis_key <> 'E:1'")).count() == 1


def test_series_with_gap(spark):
    days = [(1, 1000), (2, 1000), (3, 4000), (4, 8000), (8, 2000)]
    base = spark.createDataFrame(
        [(dt.date(2026, 4, d), "E:1", "English", False, "article", "one", "t", True, False, v) for d, v in days],
        "date_id DATE, analysis_key STRING, language_name STRING, is_mobile BOOLEAN, page_type STRING, "
        "entity_label STRING, entity_type_label STRING, is_matched BOOLEAN, is_structural_entity BOOLEAN, "
        "daily_views BIGINT")
    g = {r["date_id"].day: r for r in series.attention_growth(base).collect()}
    assert [g[d]["growth_rate"] for d in (1, 2, 3, 4, 8)] == [None, 0.0, 3.0, 1.0, -0.75]
    assert [g[d]["ma_3d_views"] for d in (1, 2, 3, 4, 8)] == [1000, 1000, 2000, 3500, 2000]
    assert [g[d]["ma_previous_3d_views"] for d in (1, 2, 3, 4, 8)] == [None, 1000, 1000, 2000, None]
    assert g[4]["std_previous_3d_views"] == pytest.approx(1732.05081, rel=1e-6)
    assert g[3]["std_previous_3d_views"] == 0.0
    assert [g[d]["peak_retention"] for d in (1, 2, 3, 4, 8)] == [0.125, 0.125, 0.5, 1.0, 0.25]
    t = {r["date_id"].day: r for r in series.trend_signals(series.attention_growth(base)).collect()}
    assert [t[d]["z_score_3d_views"] for d in (1, 2, 3, 8)] == [None, None, None, None]
    assert t[4]["z_score_3d_views"] == pytest.approx(3.4641, rel=1e-4)


def test_top_entities_per_group_and_lowest_id_bridge(spark):
    from heedline.operators import reports
    daily = _daily(spark, [("E:1", "English", 600, True, False, "one"), ("E:2", "English", 900, True, False, "two"),
                           ("E:3", "English", 50, True, False, "three"), ("E:1", "French", 400, True, False, "one"),
                           ("E:9", "French", 400, True, True, "nine")])
    got = sorted(tuple(r) for r in reports.top_entities(daily, 2, per=["language_name"]).collect())
    assert got == [("English", 1, "E:2", "two", 900), ("English", 2, "E:1", "one", 600),
                   ("French", 1, "E:1", "one", 400)]
    ents = spark.createDataFrame([_entity("Q4", 4, sitelinks=[("enwiki", "Twin", "Twin")]),
                                  _entity("Q5", 5, sitelinks=[("enwiki", "Twin", "Twin")])], schemas.ENTITIES)
    rows = ent.lowest_id_bridge(ent.sitelink_bridge(ents)).collect()
    assert [(r["numeric_id"], r["wiki_code"], r["title"]) for r in rows] == [(4, "en", "Twin")]


def test_hour_dimension_spine_and_calendar_columns(spark):
    spine = resolve.hour_dimension(spark)
    assert spine.count() == 17497
    row = spine.where(F.col("date_id") == "2026042510").first()
    assert (row["year"], row["month"], row["day"], row["hour"], row["day_of_week"], row["is_weekend"],
            row["day_name"], row["month_name"]) == (2026, 4, 25, 10, 7, True, "Saturday", "April")
    hours = spark.createDataFrame([(dt.datetime(2026, 4, 25, 10, tzinfo=dt.timezone.utc),),
                                   (dt.datetime(2024, 1, 1, 3, tzinfo=dt.timezone.utc),)], "datehour TIMESTAMP")
    computed = resolve.attach_calendar(hours)
    joined = hours.join(spine.drop("day_of_week", "is_weekend", "month_name"), "datehour", "left")
    cols = ["datehour", "year", "month", "day", "hour", "day_name", "date_id"]
    assert sorted(map(tuple, computed.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, joined.select(*cols).collect()), key=repr)
