"""Missing hours, reconciled run logs, refreshed lookups, change drivers and lead times, on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from heedline.operators import audit, joblog, reach, refresh
from heedline.operators.rollup import BASE_SCHEMA
from heedline.sources import schemas

AS_OF = dt.datetime(2026, 4, 3, tzinfo=dt.timezone.utc)


def _hour(day, hour, minute=0):
    return dt.datetime(2026, 4, day, hour, minute)


def test_gaps_at_edges_across_midnight_and_without_usual_views(spark):
    rows = [("full", "t", 1, _hour(day, hour)) for day in (1, 2) for hour in range(24)]
    # 'a' misses 22:00 to 01:00 across midnight, and the last hour of the window
    rows += [("a", None, None if hour == 5 else 10 * day, _hour(day, hour, 30)) for day in (1, 2) for hour in range(24)
             if (day, hour) not in ((1, 22), (1, 23), (2, 0), (2, 23))]
    rows += [("once", "t", 7, _hour(2, 3)), ("once", "t", 5, _hour(2, 3)), (None, "t", 1, _hour(1, 0)), ("", "t", 1, _hour(1, 0))]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in audit.source_gaps(spark.createDataFrame(rows, schemas.PAGEVIEWS), AS_OF, 2).collect()}
    assert found == {
        ("a", _hour(1, 22)): (3, 20.0 + 0.0 + 10.0), ("a", _hour(2, 23)): (1, 0.0),
        ("once", _hour(1, 0)): (27, 12.0), ("once", _hour(2, 4)): (20, 0.0)}


def test_builds_that_one_side_misses_or_rates_differently(spark):
    # log lines made up for this test
    line = lambda text, stream="runner/attention/1", minute=0: (_hour(1, 3, minute), stream, text)
    logs = spark.createDataFrame([
        line("1 of 3 OK created model attention.hits in 4s"), line("1 of 3 OK created model attention.hits in 4s"),
        line("1 of 3 OK created model attention.hits in 4s", minute=1), line("2 of 3 ERROR model attention.base"),
        line("3 of 3 OK model attention." + "x" * 300), line("x of 3 OK model attention.hits"), line("1 of 3 START model attention.hits"),
        line("1 of 3 OK model attention.hits", "sidecar/1"), line("1 of 3 OK test other.hits"), line(None)], schemas.CONTAINER_LOGS)
    jobs = spark.createDataFrame([
        (_hour(1, 3), "hits", "model", "SUCCESS"), (_hour(1, 4), "hits", "model", "SUCCESS"), (_hour(1, 4), "base", "model", "SUCCESS"),
        (_hour(2, 3), "hits", "model", "FAILURE"), (_hour(2, 3), "hits", "test", "SUCCESS")],
        "creation_time timestamp, asset string, node_type string, status string")
    found = {(r["day"].day, r["asset"]): tuple(r)[2:] for r in joblog.run_log_reconciliation(logs, jobs).collect()}
    assert found == {(1, "hits"): (2, 0, 2, 0, True), (1, "base"): (0, 1, 1, 0, False), (1, "x" * 255): (1, 0, 0, 0, False),
                     (2, "hits"): (0, 0, 0, 1, False)}


def test_refreshed_lookups(spark):
    views = spark.createDataFrame([(wiki, title, n, _hour(1, 0)) for wiki, title, n in [
        ("fr.m", "Fichier:A", 3), ("fr.m", "Fichier:A", None), ("fr", " fichier : B", 4), ("fr", "File:C", 5), ("fr", "Projet:D", 6),
        ("de", "Datei:E", 7), ("it", "X", 8), ("xx", "Y", 9), ("fr", "plain", 1)]], schemas.PAGEVIEWS)
    space = lambda n, canonical, name, wiki: (n, canonical, name, wiki, "any")
    today = [space(6, "File", "Fichier", "fr"), space(6, "File", "File", "fr"), space(6, "File", "Datei", "de"), space(0, None, "", "fr")]
    soon = [space(6, "Media", "Fichier", "fr"), space(6, None, "FILE", "fr"), space(102, None, "Projet", "fr")]
    tongues = [("fr", "French", False), ("fr.m", "French", True), ("it", "Italian", False), ("yy", "Y", False)]
    new_tongues = [("fr", "French", False), ("fr.m", "French", False), ("xx", "other", False)]
    of = lambda rows, schema: spark.createDataFrame(rows, schema)
    impact = lambda tongues_then, spaces_then: {tuple(r)[:2]: tuple(r)[2:] for r in refresh.lookup_refresh_impact(
        views, of(tongues, schemas.WIKI_LANGUAGES), of(today, schemas.WIKI_NAMESPACES),
        of(tongues_then, schemas.WIKI_LANGUAGES), of(spaces_then, schemas.WIKI_NAMESPACES)).collect()}
    # 'File:C' is spelled alike with and without a canonical name
    assert impact(new_tongues, soon) == {
        ("fr.m", "language"): (1, 3), ("it", "language"): (1, 8), ("fr.m", "title"): (1, 3), ("fr", "title"): (1, 4),
        ("fr", "namespace"): (1, 6), ("de", "namespace"): (1, 7)}
    assert impact(tongues, today) == {}


def _daily(spark, rows):
    return spark.createDataFrame([(dt.date(2026, 4, day), key, language, False, "article", None, "t", key[0] == "E", False, views)
                                  for day, key, language, views in rows], BASE_SCHEMA)


def test_drivers_add_up_to_the_growth_of_a_language(spark):
    rows = [(1, "E:1", "en", 10), (2, "E:1", "en", 15), (1, "E:2", "en", 10), (2, "E:3", "en", 4), (1, "E:4", "en", 5), (2, "E:4", "en", 5),
            (1, "T:a", "en", 15), (2, "T:a", "en", 5), (1, "E:5", "en", None), (2, "E:5", "en", 0), (2, "E:1", "fr", 3), (1, "E:1", "fr", None)]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reach.attention_change_drivers(_daily(spark, rows), AS_OF, 2).collect()}
    part = lambda change: pytest.approx(change / 40)
    assert found == {("en", True, "up"): (1, 10, 15, part(5)), ("en", True, "gone"): (1, 10, 0, part(-10)),
                     ("en", True, "new"): (1, 0, 4, part(4)), ("en", True, "unchanged"): (1, 5, 5, part(0)),
                     ("en", False, "down"): (1, 15, 5, part(-10)), ("fr", True, "new"): (1, 0, 3, None)}


def test_lead_times_with_ties_and_scaled_views(spark):
    def lags(factor):
        rows = [(1, 5, 1, "a", 9), (1, 7, 1, "a", 9), (2, 6, 1, "b", 4), (1, 3, 2, "a", 1), (1, 1, 2, "b", 2), (1, 9, 3, "a", 1),
                (1, 9, 3, "b", 1), (1, 9, 3, "c", 0), (1, 8, 4, "a", 3), (1, 11, 4, "b", 3), (1, 1, 5, "a", None), (1, 2, 5, "b", 1)]
        hourly = spark.createDataFrame(
            [(dt.date(2026, 4, day), hour, f"E:{n}", language, False, views and views * (factor if language == "b" else 1))
             for day, hour, n, language, views in rows],
            "date_id date, hour int, analysis_key string, language_name string, is_structural_entity boolean, hourly_views long")
        return [tuple(r) for r in reach.language_lead_lag(hourly).collect()]
    assert lags(1) == lags(1000) == [("a", "b", 4, 2, 1, 1, 1.5)]  # lags: 25, -2, 0 and 3 hours
