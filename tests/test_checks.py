"""Declared column tests and freshness grading pass on good rows and fail on bad ones."""

from __future__ import annotations

import datetime as dt

from heedline.operators import checks
from heedline.sources import schemas


def test_column_tests_report_violations(spark):
    good = spark.createDataFrame([("en", "English", False), ("en.m", "English", True)], schemas.WIKI_LANGUAGES)
    bad = spark.createDataFrame([("en", "English", False), ("en", None, True), (None, "x", False)],
                                schemas.WIKI_LANGUAGES)
    for df, expect in ((good, 0), (bad, 1)):
        assert checks.check_unique(df, "l", ["wiki_code"]).count() == expect
        assert checks.check_not_null(df, "l", ["wiki_code", "language_name"]).count() == 2 * expect
    rows = checks.check_unique(bad, "l", ["wiki_code"]).collect()
    assert [(r["test"], r["value"], r["rows"]) for r in rows] == [("unique", "en", 2)]
    combo = checks.check_unique(bad, "l", ["wiki_code", "language_name"]).count()
    assert combo == 0
    accepted = checks.check_accepted_values(bad, "l", "language_name", ["English"]).collect()
    assert [(r["value"], r["rows"]) for r in accepted] == [("x", 1)]


def test_freshness_grades(spark):
    newest = dt.datetime(2026, 5, 1, 0, tzinfo=dt.timezone.utc)
    pv = spark.createDataFrame([("en", "a", 1, newest)], schemas.PAGEVIEWS)
    for checked, status in (("2026-05-01T12:00:00+00:00", "pass"), ("2026-05-02T01:00:00+00:00", "warn"),
                            ("2026-05-03T01:00:00+00:00", "error"), ("2026-04-30T00:00:00+00:00", "pass")):
        (row,) = checks.check_freshness(pv, checked).collect()
        assert row["status"] == status
    (row,) = checks.check_freshness(pv, "2026-04-30T00:00:00+00:00").collect()
    assert row["age_hours"] == -24.0
