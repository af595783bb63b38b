"""The core chain gives the same rows when no table may be broadcast by size,
as on a cluster where both sides of the resolution join are large."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from heedline.operators import  resolve, rollup
from heedline.plans.pipeline import AttentionPipeline

SIZE_BROADCAST = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]


@pytest.fixture()
def no_size_broadcast(spark):
    old = {k: spark.conf.get(k, None) for k in SIZE_BROADCAST}
    for k in SIZE_BROADCAST:
        spark.conf.set(k, "-1")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_languages_are_attached_after_the_shuffled_join(spark, no_size_broadcast):
    fact = spark.createDataFrame([("en.m", "A", 2, "article"), ("en", "B", 3, "article")],
                                 "wiki string, title string, views long, page_type string")
    fact = fact.withColumn("datehour", F.lit("2026-04-01 05:00:00").cast("timestamp"))
    side = spark.createDataFrame([("en", "A", 7, "a", "thing", False)], "_b_wiki string, _b_title string, numeric_id long, "
                                 "entity_label string, entity_type_label string, is_structural_entity boolean")
    languages = spark.createDataFrame([("en.m", "English", True)], "wiki_code string, language_name string, is_mobile boolean")
    daily = resolve.daily_attention(fact, languages, side)
    daily.createOrReplaceTempView("daily_with_languages")
    plan = spark.sql("EXPLAIN SELECT * FROM daily_with_languages").first()[0]
    assert plan.index("BroadcastHashJoin") < plan.index("SortMergeJoin")  # plans are printed from the last step to the first
    assert {(r["analysis_key"], r["language_name"], r["is_mobile"], r["daily_views"]) for r in daily.collect()} == {
        ("E:7", "English", True, 2), ("T:en:B", "other", False, 3)}


def test_day_totals_reuse_the_shuffle_of_the_daily_sums(spark, sf001, no_size_broadcast):
    p = AttentionPipeline(spark, sf001)
    plan = rollup.bucket_long_tail(p.daily())._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan
    assert not re.search(r"hashpartitioning\(date_id#\d+, analysis_key#\d+, \d+\)", plan)
    assert "Window" not in p.base()._jdf.queryExecution().executedPlan().toString()  # stored with the daily roll-up


def test_labels_apart_give_the_same_days_as_the_joined_entity_side(spark, sf001):
    p = AttentionPipeline(spark, sf001)
    joined = resolve.daily_attention(p.fact(), p.languages, p.entity_side())
    assert joined.exceptAll(p.daily()).count() == p.daily().exceptAll(joined).count() == 0


def test_rare_pages_are_summed_before_keys_are_dealt_and_leave_the_base_as_it_is(spark, no_size_broadcast):
    rows = [("en", "A", 2, "article"), ("en.m", "A", 3, "article"),  # an entity: its pages count together
            ("en", "Rare", 4, "article"), ("fr", "Rare", 1, "article"), ("fr", "Rare", None, "article"),
            ("en", "Two:types", 3, "article"), ("en", "Two:types", 2, "namespace"),  # only together as many as the threshold
            ("en", "Unknown", None, "article"), ("en", "Often", 9, "article")]
    fact = (spark.createDataFrame(rows, "wiki string, title string, views long, page_type string")
            .withColumn("datehour", F.lit("2026-04-01 05:00:00").cast("timestamp")))
    links = spark.createDataFrame([("en", "A", 7)], "_b_wiki string, _b_title string, numeric_id long")
    labels = spark.createDataFrame([(7, "a", "thing", False)], "numeric_id long, entity_label string, "
                                   "entity_type_label string, is_structural_entity boolean")
    languages = spark.createDataFrame([("en.m", "English", True)], "wiki_code string, language_name string, is_mobile boolean")
    whole = resolve.daily_attention(fact, languages, links, labels)
    summed = resolve.daily_attention(fact, languages, links, labels, rare_below=5)
    assert {r["analysis_key"] for r in summed.collect()} == {
        "E:7", "OTHER_UNMATCHED", "T:en:Two:types", "T:en:Unknown", "T:en:Often"}
    sort = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert sort(rollup.bucket_long_tail(summed, 5)) == sort(rollup.bucket_long_tail(whole, 5))


def test_base_is_made_from_a_roll_up_without_rare_pages(spark, sf001):
    p = AttentionPipeline(spark, sf001)
    rare = lambda df: df.where(F.col("analysis_key").startswith("T:") & (F.col("key_day_views") < 321)).count()
    assert rare(p._daily_with_totals("2026-04-30", 9, 321)) == 0 < rare(p._daily_with_totals("2026-04-30", 9))


def test_page_titles_are_shuffled_once_to_be_summed_and_linked(spark, no_size_broadcast):
    rows = [("en", "A", 2, "article", "2026-04-01 05:00:00"), ("en", "A", 2, "article", "2026-04-01 05:00:00"),  # a repeat counts
            ("en", "A", 4, "article", "2026-04-01 23:00:00"), ("en", "A", None, "article", "2026-04-02 00:00:00"),
            ("en.m", "A", 5, "article", "2026-04-01 05:00:00"), ("en", "A", 6, "namespace", "2026-04-01 05:00:00"),
            ("fr", "A", 7, "article", "2026-04-01 05:00:00")]
    fact = (spark.createDataFrame(rows, "wiki string, title string, views long, page_type string, datehour string")
            .withColumn("datehour", F.col("datehour").cast("timestamp")))
    assert {(str(r["date_id"]), r["wiki"], r["page_type"], r["_base"], r["views"]) for r in resolve.page_days(fact).collect()} == {
        ("2026-04-01", "en", "article", "en", 8), ("2026-04-02", "en", "article", "en", None),
        ("2026-04-01", "en.m", "article", "en", 5), ("2026-04-01", "en", "namespace", "en", 6),
        ("2026-04-01", "fr", "article", "fr", 7)}
    links = spark.createDataFrame([("en", "A", 7)], "_b_wiki string, _b_title string, numeric_id long")
    labels = spark.createDataFrame([(7, "a", "thing", False)], "numeric_id long, entity_label string, "
                                   "entity_type_label string, is_structural_entity boolean")
    languages = spark.createDataFrame([("en.m", "English", True)], "wiki_code string, language_name string, is_mobile boolean")
    for rare_below in (None, 5):
        daily = resolve.daily_attention(fact, languages, links, labels, rare_below)
        plan = daily._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert len(re.findall(r"Exchange hashpartitioning\(.*\btitle#", plan)) == 1
