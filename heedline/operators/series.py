"""Series metrics over the attention base and the published marts.

A series is (analysis_key, language_name, is_mobile, page_type) ordered by
day.  Lags count rows of the series (a gap is not filled); rolling frames
count calendar days.  All windows of one series share one partitioning: the
base is hash-partitioned by analysis_key once (needed by the per-key peak),
and every series window reuses that distribution, so the chain from growth
to trends costs a single shuffle.  After bucketing, a key holds at most one
row per day, language, medium and page type, so no key partition is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heedline.functions.columns import safe_div

SERIES = ["analysis_key", "language_name", "is_mobile", "page_type"]


def _series_window():
    return Window.partitionBy(*SERIES).orderBy(F.unix_date("date_id"))


def _day_frame(start: int, end: int):
    return Window.partitionBy(*SERIES).orderBy(F.unix_date("date_id")).rangeBetween(start, end)


GROWTH_COLUMNS = ["date_id", "analysis_key", "entity_label", "entity_type_label", "page_type", "language_name",
                  "is_mobile", "is_matched", "is_structural_entity", "daily_views", "peak_retention",
                  "growth_rate", "attention_delta", "ma_3d_views", "ma_previous_3d_views", "ma_log_3d_views",
                  "std_3d_views", "std_previous_3d_views"]


def attention_growth(base: DataFrame, days: int = 3) -> DataFrame:
    """Growth against the previous observed day, peak retention and rolling statistics.

    ``ma_3d_views``/``std_3d_views`` span days d-3..d (four days, both ends
    included); the prior baseline spans d-3..d-1.
    """
    v = F.col("daily_views")
    w = _series_window()
    current = _day_frame(-days, 0)
    prior = _day_frame(-days, -1)
    prev = F.lag(v, 1).over(w)
    keyed = base.repartition("analysis_key").withColumn(
        "_peak", F.max(v).over(Window.partitionBy("analysis_key")))
    out = keyed.select(
        "*",
        safe_div(v, "_peak").alias("peak_retention"),
        (v - prev).alias("attention_delta"),
        F.when(prev != 0, safe_div(v - prev, prev)).alias("growth_rate"),
        F.avg(v).over(current).alias("ma_3d_views"),
        F.avg(v).over(prior).alias("ma_previous_3d_views"),
        F.avg(F.log1p(v)).over(current).alias("ma_log_3d_views"),
        F.stddev_samp(v).over(current).alias("std_3d_views"),
        F.stddev_samp(v).over(prior).alias("std_previous_3d_views"),
    )
    return out.select(*GROWTH_COLUMNS)


TREND_COLUMNS = ["date_id", "analysis_key", "entity_label", "entity_type_label", "language_name", "is_mobile",
                 "page_type", "is_matched", "daily_views", "peak_retention", "growth_rate", "attention_delta",
                 "momentum_score", "cv_3d_views", "smoothed_daily_trend_score_3d", "smoothed_trend_score_3d",
                 "volatility_slope_3d", "z_score_3d_views"]


def trend_signals(growth: DataFrame, extra_columns: list[str] | tuple = ()) -> DataFrame:
    """Momentum, variation, smoothed trend scores (lags 1 and 7), volatility slope, z-score.

    Matched series only (the OTHER_MATCHED bucket included).  ``extra_columns``
    of the growth rows (such as the structural flag) are carried along.
    """
    w = _series_window()
    L = F.col("ma_log_3d_views")
    cv = safe_div("std_3d_views", "ma_3d_views")
    matched = growth.where(F.col("is_matched")).withColumn("cv_3d_views", cv)
    out = matched.select(
        "*",
        (F.col("growth_rate") * F.sqrt(F.col("daily_views").cast("double"))).alias("momentum_score"),
        ((L - F.lag(L, 1).over(w)) * L).alias("smoothed_daily_trend_score_3d"),
        ((L - F.lag(L, 7).over(w)) * L / F.lit(7.0)).alias("smoothed_trend_score_3d"),
        ((F.col("cv_3d_views") - F.lag("cv_3d_views", 7).over(w)) / F.lit(3.0)).alias("volatility_slope_3d"),
        safe_div(F.col("daily_views") - F.col("ma_previous_3d_views"), "std_previous_3d_views")
        .alias("z_score_3d_views"),
    )
    return out.select(*TREND_COLUMNS, *extra_columns)


SEMANTIC_TREND_COLUMNS = ["date_id", "analysis_key", "entity_label", "entity_type_label", "language_name",
                          "is_mobile", "page_type", "is_matched", "daily_views"]


def semantic_trends(signals: DataFrame, extra_columns: list[str] | tuple = ()) -> DataFrame:
    """The published trends mart: momentum, lag-1 trend score and z-score, rounded to 5 places."""
    return signals.select(*SEMANTIC_TREND_COLUMNS,
                          F.round("momentum_score", 5).alias("momentum_score"),
                          F.round("smoothed_daily_trend_score_3d", 5).alias("smoothed_daily_trend_score_3d"),
                          F.round("z_score_3d_views", 5).alias("z_score_3d_views"),
                          *extra_columns)




def cross_language_propagation(base: DataFrame) -> DataFrame:
    """Per matched key-day row: distinct languages of the key that day and share of its language's views.

    Unmatched rows are removed first.  The share's denominator (per day,
    language and medium) is aggregated separately and joined back: one such
    group can hold most rows of a day, so it is never a window partition.
    The totals table has one row per day, language and medium.
    """
    matched = base.where(F.col("is_matched"))
    totals = (matched.groupBy("date_id", "language_name", "is_mobile")
              .agg(F.sum("daily_views").alias("_lang_total")))
    coverage = F.size(F.collect_set("language_name").over(Window.partitionBy("date_id", "analysis_key")))
    joined = matched.join(totals, ["date_id", "language_name", "is_mobile"], "left")
    return joined.select(
        "date_id", "analysis_key", "entity_label", "page_type", "language_name", "is_mobile", "is_matched",
        "is_structural_entity", "daily_views",
        coverage.cast("bigint").alias("concurrent_language_count"),
        F.round(safe_div("daily_views", "_lang_total"), 5).alias("attention_share"))




def unmatched_attention(growth: DataFrame, full_title: bool = False) -> DataFrame:
    """Unmatched series days with the page title and a lag-3 smoothed trend score.

    The title is the third ':'-separated field of the key, so a title with a
    colon is cut (``T:en:Special:Search`` gives ``Special``) unless
    ``full_title`` is set; the bucket's title is NULL.
    """
    w = _series_window()
    L = F.col("ma_log_3d_views")
    key = F.col("analysis_key")
    if full_title:
        title = F.when(key.startswith("T:"), F.call_function("substr", key, F.instr(F.call_function(
            "substr", key, F.lit(3)), ":") + F.lit(3)))
    else:
        title = F.get(F.split(key, ":"), 2)
    return (growth.where(~F.col("is_matched"))
            .select("date_id", "analysis_key", title.alias("title"), "page_type", "language_name", "is_mobile",
                    "daily_views",
                    F.round((L - F.lag(L, 3).over(w)) * L / F.lit(3.0), 5).alias("smoothed_trend_score")))
