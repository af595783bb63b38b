"""Published marts, the dashboard export and the reports on reach, hierarchy and causes, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from heedline.functions.scan import dense_keys
from heedline.operators import checks, hierarchy, joblog, names, reach
from heedline.operators.rollup import BASE_SCHEMA
from heedline.plans import marts
from heedline.sources import schemas
from heedline.sources.builds import Build, built_table, latest_build

AS_OF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _daily(spark, rows):
    """(day of April, entity number, language, views[, structural]) rows of the daily roll-up."""
    return spark.createDataFrame(
        [(dt.date(2026, 4, day), f"E:{n}", language, False, "article", f"label {n}", "t", True, bool(rest), views)
         for day, n, language, views, *rest in rows], BASE_SCHEMA)


def _entity(n, instance_of=(), subclass_of=(), sitelinks=None, **labels):
    columns = [c.split()[0] for c in str(schemas.ENTITIES).split(", ")] if isinstance(schemas.ENTITIES, str) else schemas.ENTITIES.names
    row = {"id": f"Q{n}", "numeric_id": n, "type": "item", "instance_of": [(i,) for i in instance_of],
           "subclass_of": [(i,) for i in subclass_of], "sitelinks": sitelinks, **labels}
    return tuple(row.get(c) for c in columns)


def test_marts_are_published_and_replaced(spark, data_dir):
    root, out = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    built = marts.build_marts(spark, root, out)
    marts.publish(spark, built)
    total = lambda: spark.sql("SELECT sum(daily_views), max(date_id) FROM attention_base").first()
    first, last_day = total()
    summary = {r["table_name"]: r for r in marts.mart_summary(built).collect()}
    assert first == summary["enriched_pageviews"]["total_views"] == summary["attention_growth"]["total_views"]
    assert last_day == summary["pageview_fact"]["last_date"] == dt.date(2026, 4, 30)
    earlier = marts.build_marts(spark, root, out, as_of="2026-04-20", days=3)
    marts.publish(spark, earlier)
    assert total()[1] == dt.date(2026, 4, 19)
    assert built_table(spark, f"{out}/marts", "attention_base").count() == earlier["attention_base"].count()
    assert built["attention_base"].agg({"daily_views": "sum"}).first()[0] == first  # what was read before still is there
    spark.sql(f"CREATE DATABASE IF NOT EXISTS dashboards LOCATION '{out}/dashboards'")
    marts.publish(spark, built, latest_build(spark, f"{out}/marts"), "dashboards")
    assert spark.sql("SELECT max(date_id) FROM dashboards.attention_base").first()[0] == dt.date(2026, 4, 19)


def test_unfinished_builds_do_not_count(spark, tmp_path):
    path = f"{tmp_path}/tables"
    assert latest_build(spark, path) is None
    first = Build(spark, path, "a")
    first.write("t", spark.range(3))
    first.finish()
    Build(spark, path, "b").write("t", spark.range(9))  # stopped before it has finished
    assert built_table(spark, path, "t").count() == 3
    assert latest_build(spark, path, "b") is None and latest_build(spark, path, "a") == first.folder


def test_declared_tests_count_rows_and_skip_null_in_accepted_values(spark):
    table = spark.createDataFrame([("a", 1), ("a", 1), ("B", None), (None, 2)], "kind string, n int")
    found = checks.count_violations({"t": table}, {"t": checks.not_null("kind", "n") + checks.accepted("kind", ["b"])})
    assert [tuple(r) for r in found.collect()] == [("t", "kind", "not_null", 1, False), ("t", "n", "not_null", 1, False),
                                                  ("t", "kind", "accepted_values", 3, False)]
    assert sum(len(tests) for tests in marts.column_tests().values()) == 33


def test_star_gives_the_base_back(spark, tmp_path):
    day = dt.date(2026, 4, 25)
    rows = [(day, key, language, mobile, "article", label, None, matched, False, views) for key, language, mobile, label, matched, views in [
        ("E:1", "é", True, "b", True, 1), ("E:1", "z", False, "b", True, 2), ("E:1", "Z", False, None, True, None),
        ("OTHER_UNMATCHED", "z", False, None, False, 5), ("E:10", "z", False, "b", True, 5)]]
    base = spark.createDataFrame(rows, BASE_SCHEMA).repartition(3)
    for _ in range(2):
        facts = marts.bi_model_export(spark, base, f"{tmp_path}/star")
        entities, languages = (built_table(spark, f"{tmp_path}/star", name) for name in ("entities", "languages"))
        assert sorted(map(tuple, languages.collect())) == [(1, "Z"), (2, "z"), (3, "é")]
        assert [(r["entity_key"], r["analysis_key"], r["entity_label"]) for r in entities.orderBy("entity_key").collect()] == [
            (1, "E:1", None), (2, "E:1", "b"), (3, "E:10", "b"), (4, "OTHER_UNMATCHED", None)]
        back = facts.join(entities, "entity_key").join(languages, "language_key").select(*base.columns)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_keys_are_dense_over_many_ranges(spark):
    found = dense_keys(spark.range(1000).selectExpr("nullif(id % 500, 7) v"), ["v"], "k").orderBy("k").collect()
    assert [tuple(r) for r in found] == list(enumerate([None, *(i for i in range(500) if i != 7)], 1))


def test_classes_above_with_cycles_and_several_ways(spark):
    entities = spark.createDataFrame([
        _entity(1, instance_of=[10, 11]), _entity(2, instance_of=[10]), _entity(3, instance_of=[99]), _entity(4),
        _entity(5, instance_of=[20]), _entity(10, subclass_of=[12, 13], en_label="ten"), _entity(11, subclass_of=[12]),
        _entity(12, subclass_of=[14]), _entity(13, subclass_of=[14]), _entity(14, subclass_of=[12]), _entity(20, subclass_of=[20]),
    ], schemas.ENTITIES)
    daily = _daily(spark, [(1, 1, "en", 5), (2, 1, "fr", 7), (1, 2, "en", None), (1, 3, "en", 1, True), (1, 4, "en", 8), (1, 5, "en", 2)])
    dimension = spark.createDataFrame([(10, "ten"), (12, "twelve")], "numeric_id long, entity_label string")
    found = {r["class_id"]: tuple(r)[1:] for r in hierarchy.class_attention_rollup(spark, daily, entities, dimension).collect()}
    assert found == {10: ("ten", 2, 12), 11: (None, 1, 12), 12: ("twelve", 2, 12), 13: (None, 2, 12), 14: (None, 2, 12),
                     99: (None, 1, 1), 20: (None, 1, 2)}


def test_causes_with_ambiguous_names(spark):
    entities = spark.createDataFrame([
        _entity(1, en_label=" Mercury\t"), _entity(2, sitelinks=[("frwiki", "Mercury", "Mercury"), ("dewiki", None, "X")]),
        _entity(3, de_label="mercury"), _entity(4, en_label="  ")], schemas.ENTITIES)
    fact = spark.createDataFrame([("en", "Mercury", 3, "article"), ("en", "Mercury", None, "article"), ("en.m", "_Mercury_", 2, "article"),
                                  ("fr", "Mercury", 5, "article"), ("en", "Mercury", 1, "namespace"), ("en", "_", 1, "article"),
                                  ("en", "Venus", None, "article")], "wiki string, title string, views long, page_type string")
    bridge = spark.createDataFrame([(2, "fr", "Mercury")], "numeric_id long, wiki_code string, title string")
    found = sorted(map(tuple, names.unmatched_causes(fact, bridge, entities).collect()))
    assert found == [("en", "Mercury", "article", 3, "unlinked_entity", [1, 2]), ("en", "Mercury", "namespace", 1, "non_article", []),
                     ("en", "Venus", "article", 0, "no_entity", []), ("en", "_", "article", 1, "no_entity", []),
                     ("en.m", "_Mercury_", "article", 2, "unlinked_entity", [1, 2])]


def test_similarity_ignores_the_size_of_a_language(spark):
    rows = [(1, 1, "a", 3), (2, 1, "a", 1), (1, 2, "a", 3), (1, 1, "b", 40), (1, 2, "b", 30), (1, 2, "c", 9), (1, 3, "c", 12),
            (1, 1, "c", 0), (1, 9, "a", 100, True), (1, 9, "c", 100, True), (1, 4, "d", 5)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in reach.language_similarity(_daily(spark, rows)).collect()}
    assert found == {("a", "b"): (2, pytest.approx(1)), ("a", "c"): (1, pytest.approx(0.6 * 0.6)),
                     ("b", "c"): (1, pytest.approx(0.6 * 0.6))}


def test_languages_keep_one_order_in_all_rows(spark):
    rows = [(1, 1, "b", 5), (1, 1, "a", 5), (1, 1, "c", 9), (2, 1, "a", 1), (2, 2, "b", 1), (2, 2, "d", 0), (2, 3, "d", None)]
    found = {(r["date_id"].day, r["analysis_key"]): (r["total_views"], [tuple(v) for v in r["views_by_language"]])
             for r in reach.entity_language_matrix(_daily(spark, rows)).collect()}
    assert found == {(1, "E:1"): (19, [(1, "c", 9), (2, "a", 5), (3, "b", 5)]), (2, "E:1"): (1, [(2, "a", 1)]),
                     (2, "E:2"): (1, [(3, "b", 1)])}


def test_half_life_with_gaps_and_ties(spark):
    rows = [(day, 1, "en", v) for day, v in [(20, 4), (21, 6), (22, 8), (23, 8), (24, 5), (25, 4)]]
    rows += [(day, 2, "en", 7) for day in range(1, 31)] + [(10, 3, "en", 6), (10, 3, "fr", 4), (12, 3, "en", None), (5, 4, "en", None)]
    rows += [(1, 5, "en", 9), (30, 6, "en", 9), (30, 6, "en", 1)]
    found = {r["analysis_key"]: tuple(r)[2:] for r in reach.attention_half_life(_daily(spark, rows), AS_OF, 30).collect()}
    day = lambda n: dt.date(2026, 4, n)
    assert found == {"E:1": (35, 8, day(22), 2, 3), "E:2": (210, 7, day(1), None, None), "E:3": (10, 10, day(10), 1, 1),
                     "E:5": (9, 9, day(1), None, 1), "E:6": (10, 10, day(30), 1, None)}


def test_duration_trend_skips_days_without_jobs(spark):
    rows = [(dt.datetime(2026, 4, day, 3), asset, seconds) for day, asset, seconds in [
        (1, "a", 10), (1, "a", 20), (3, "a", 50), (4, "a", 0), (8, "a", 40), (20, "a", 5), (4, "A", 7), (5, "a", None)]]
    jobs = spark.createDataFrame(rows, "creation_time timestamp, asset string, duration_seconds long")
    found = {(r["day"].day, r["asset"]): tuple(r)[2:] for r in joblog.run_duration_trend(jobs).collect()}
    assert found == {(1, "a"): (30, None, None), (3, "a"): (50, 30.0, pytest.approx(5 / 3)), (4, "a"): (0, 40.0, 0.0),
                     (8, "a"): (40, 30.0, pytest.approx(4 / 3)), (20, "a"): (5, None, None), (4, "A"): (7, None, None)}
