"""Approximate dashboard aggregates for very large windows.

Distinct counts use HyperLogLog sketches, which keep small sets as they are,
and quantiles use Spark's Greenwald–Khanna summaries; both are mergeable partial aggregates, so every
group is combined map-side and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_LOG_SIZE = 13  # standard error about 1%; sets below some 700 titles are kept exactly
QUANTILE_ACCURACY = 10_000


def approx_distinct_pages(clean: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Estimated distinct titles per UTC day and wiki; NULL titles don't count."""
    title = F.when(F.col("title").isNotNull(), F.xxhash64("title"))  # sketches would skip an empty string
    return (clean.groupBy(F.to_date("datehour").alias("date"), "wiki")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(title, log_size)).alias("approx_pages")))


def approx_daily_view_quantiles(clean_with_language: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate median, 90th and 99th percentile of hourly views."""
    rows = clean_with_language.where(F.col("views").isNotNull())
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy(F.to_date("datehour").alias("date"), "language_name").agg(
        F.count("*").alias("n"), q.alias("_q"))
    return out.select("date", "language_name", "n",
                      F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p90"),
                      F.col("_q")[2].cast("bigint").alias("p99"))


def approx_heavy_titles(clean: DataFrame, k: int = 100) -> DataFrame:
    """The k heaviest pages by views.

    Counts are exact, which is within any count-error bound: partial
    aggregation reduces each map task to one row per page before the
    shuffle, and the top-k is a per-partition top-k merged on the driver's
    side of the plan (k rows per partition), so even a page holding a third of
    all rows costs one row per task.
    """
    per = clean.groupBy("wiki", "title").agg(F.sum("views").alias("est_views"))
    return per.where(F.col("est_views").isNotNull()).orderBy(F.desc("est_views"), "wiki", "title").limit(k)
