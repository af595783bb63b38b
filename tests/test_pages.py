"""Cleaning, classification and canonical titles on hand-built rows."""

from __future__ import annotations

import datetime as dt

from heedline.operators import checks, pageviews
from heedline.sources import schemas

H = dt.datetime(2026, 4, 25, 10, tzinfo=dt.timezone.utc)


def _pv(spark, rows):
    return spark.createDataFrame([(w, t, v, H) for w, t, v in rows], schemas.PAGEVIEWS)


def _rules(spark):
    return spark.createDataFrame([("%.q", "suffix", "wikiquote", "q"), ("%.v", "suffix", "wikiversity", "v"),
                                  ("beta%", "prefix", "portal", "b")], schemas.PROJECT_RULES)


def _namespaces(spark):
    return spark.createDataFrame([(6, "File", "Fichier", "fr", "French"), (102, None, "Projet", "fr", "French"),
                                  (-1, "Special", "Special", "en", "English"), (0, None, "", "en", "English")],
                                 schemas.WIKI_NAMESPACES)


def test_clean_drops_non_pages(spark):
    rows = [("", "Lake", 1), (None, "Lake", 1), ("en", "-", 1), ("en", "Index.PHP", 1), ("en", "a.cgi", 1),
            ("en", None, 1), ("en", "PHP", 1), ("en", "a.php7", 1), ("en", "b.php ", 1), ("en", "c.phtml\n", 1),
            ("en", "x.PhP5", 1), ("en", "Lake", None)]
    kept = sorted(r["title"] for r in pageviews.clean_pageviews(_pv(spark, rows)).collect())
    assert kept == ["Lake", "PHP", "a.php7", "b.php ", "c.phtml\n"]


def test_classification_rules_prefix_and_namespace(spark):
    rows = [("en", "Dune:_Part_Two", 1), ("fr.m", "fichier: A:B.jpg", 1), ("fr", "Projet:X", 1),
            ("en.q", "Lake", 1), ("en.q", "Special:Search", 1), ("beta.v", "Lake", 1), ("en", "PHP", 1)]
    out = pageviews.classify_pageviews(_pv(spark, rows), _rules(spark), _namespaces(spark))
    got = sorted((r["wiki"], r["title"], r["title_prefix"], r["canonical_namespace"], r["page_type"])
                 for r in out.collect())
    assert got == sorted([
        ("en", "Dune:_Part_Two", "Dune", None, "article"),
        ("fr.m", "fichier: A:B.jpg", "fichier", "File", "namespace"),
        ("fr", "Projet:X", "Projet", None, "namespace"),
        ("en.q", "Lake", None, None, "wikiquote"),
        ("en.q", "Special:Search", "Special", "Special", "namespace"),
        ("beta.v", "Lake", None, None, "wikiversity"),
        ("beta.v", "Lake", None, None, "portal"),
        ("en", "PHP", None, None, "article"),
    ])


def test_canonical_titles_and_fact_id(spark):
    rows = [("fr.m", "fichier: A:B.jpg", 3), ("fr", "Projet:X", 1), ("en", "Lake", 2)]
    fact = pageviews.build_fact(_pv(spark, rows), _rules(spark), _namespaces(spark))
    got = sorted((r["wiki"], r["title"], r["pageview_id"]) for r in fact.collect())
    assert got == [("en", "Lake", "en|Lake|2026-04-25 10:00:00+00"),
                   ("fr", "Projet:X", "fr|Projet:X|2026-04-25 10:00:00+00"),
                   ("fr.m", "File:A:B.jpg", "fr.m|File:A:B.jpg|2026-04-25 10:00:00+00")]


def test_double_rule_match_breaks_conservation(spark):
    clean = _pv(spark, [("beta.v", "Lake", 5), ("en", "Lake", 7)])
    classified = pageviews.classify_pageviews(clean, _rules(spark), _namespaces(spark))
    rows = checks.classification_conservation(clean, classified).collect()
    assert [(r["clean_views"], r["classified_views"], r["difference"]) for r in rows] == [(12, 17, 5)]
    ok = _pv(spark, [("en", "Lake", 7)])
    assert checks.classification_conservation(
        ok, pageviews.classify_pageviews(ok, _rules(spark), _namespaces(spark))).count() == 0


def test_longest_rule_policy_keeps_one_row(spark):
    clean = _pv(spark, [("beta.v", "Lake", 5)])
    out = pageviews.classify_pageviews(clean, _rules(spark), _namespaces(spark), policy="longest")
    assert [r["page_type"] for r in out.collect()] == ["portal"]


def test_lookup_csv_round_trip(spark):
    import tempfile
    from heedline.sources.tables import read_lookup_csv
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rules"
    _rules(spark).coalesce(1).write.option("header", True).csv(path)
    assert sorted(map(tuple, read_lookup_csv(spark, path, "project_rules").collect())) == \
        sorted(map(tuple, _rules(spark).collect()))
