"""The data test suite reports exactly what each test returns on its own."""

from __future__ import annotations

from heedline.plans import catalog
from heedline.plans.pipeline import AttentionPipeline


def test_suite_counts_equal_individual_tests(spark, sf001):
    suite = {r["test_name"]: (r["violations"], r["passed"]) for r in catalog.data_test_suite(spark, sf001).collect()}
    names = ["classification_conservation", "resolution_conservation", "rollup_conservation", "share_sums",
             "structural_matched"]
    assert sorted(suite) == sorted(names)
    for name in names:
        n = getattr(catalog, name)(spark, sf001).count()
        assert suite[name] == (n, n == 0)


def test_hourly_rows_are_resolved_once_for_the_whole_suite(spark, data_dir, monkeypatch):
    calls, enriched = [], AttentionPipeline.enriched
    monkeypatch.setattr(AttentionPipeline, "enriched", lambda self, *args: calls.append(1) or enriched(self, *args))
    assert catalog.data_test_suite(spark, f"{data_dir}/sf0.001").count() == 5
    assert len(calls) == 1
