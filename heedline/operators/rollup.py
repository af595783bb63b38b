"""Long-tail bucketing of the daily roll-up, and the threshold sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heedline.functions.columns import safe_div
from heedline.operators.resolve import OTHER_UNMATCHED

OTHER_MATCHED = "OTHER_MATCHED"
DEFAULT_THRESHOLD = 1000
SWEEP_THRESHOLDS = [1, 2, 3, 4, 5, 10, 25, 50, 100, 250, 500, 750, 1000, 2000, 5000]
BASE_COLUMNS = ["date_id", "analysis_key", "language_name", "is_mobile", "page_type", "entity_label",
                "entity_type_label", "is_matched", "is_structural_entity", "daily_views"]
BASE_SCHEMA = ("date_id DATE, analysis_key STRING, language_name STRING, is_mobile BOOLEAN, page_type STRING, "
               "entity_label STRING, entity_type_label STRING, is_matched BOOLEAN, is_structural_entity BOOLEAN, "
               "daily_views BIGINT")


def key_day_total(daily: DataFrame) -> DataFrame:
    """Add ``key_day_views``: a key's views on a day over all languages, media and page types.

    A (day, key) group holds at most one row per language, medium and page
    type, so the window partition is small for every key.
    """
    return daily.withColumn("key_day_views",
                            F.sum("daily_views").over(Window.partitionBy("date_id", "analysis_key")))


def bucket_long_tail(daily: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Fold keys whose day total is below ``threshold`` into two buckets and re-sum.

    Matched keys go to OTHER_MATCHED (labels 'other'), unmatched ones to
    OTHER_UNMATCHED (labels NULL); buckets are never structural.  A total of
    exactly the threshold, or a NULL total, keeps its key.  Totals that
    ``daily`` brings along as ``key_day_views`` are used.  The re-sum uses
    partial aggregation, so the large bucket groups are combined map-side
    before the shuffle.
    """
    low = F.col("key_day_views") < F.lit(threshold)
    matched = F.col("is_matched")
    key = (F.when(low & matched, F.lit(OTHER_MATCHED))
            .when(low & ~matched, F.lit(OTHER_UNMATCHED))
            .otherwise(F.col("analysis_key")))
    is_m = F.col("analysis_key") == OTHER_MATCHED
    is_u = F.col("analysis_key") == OTHER_UNMATCHED
    relabelled = ((daily if "key_day_views" in daily.columns else key_day_total(daily))
                  .withColumn("analysis_key", key)
                  .withColumn("entity_label", F.when(is_m, "other").when(is_u, None).otherwise(F.col("entity_label")))
                  .withColumn("entity_type_label", F.when(is_m, "other").when(is_u, None)
                              .otherwise(F.col("entity_type_label")))
                  .withColumn("is_matched", F.when(is_m, True).when(is_u, False).otherwise(F.col("is_matched")))
                  .withColumn("is_structural_entity", F.when(is_m | is_u, False)
                              .otherwise(F.col("is_structural_entity"))))
    return (relabelled.groupBy(*BASE_COLUMNS[:-1]).agg(F.sum("daily_views").alias("daily_views"))
            .select(*BASE_COLUMNS))


def threshold_sweep(daily: DataFrame, spark: SparkSession, thresholds=None) -> DataFrame:
    """Percentage of views and of key-days below each candidate threshold.

    Key-days are summed once; then one pass computes, for every threshold, a
    conditional sum and count (one aggregate column pair per threshold), so
    there is no join between key-days and thresholds.  The wide row is
    unpivoted into one row per threshold.
    """
    thresholds = sorted(set(thresholds or SWEEP_THRESHOLDS))
    key_days = daily.groupBy("date_id", "analysis_key").agg(F.sum("daily_views").alias("v"))
    aggs = [F.sum("v").alias("all_views"), F.count(F.lit(1)).alias("all_days")]
    for i, t in enumerate(thresholds):
        below = F.col("v") < F.lit(t)
        aggs.append(F.sum(F.when(below, F.col("v"))).alias(f"v{i}"))
        aggs.append(F.count(F.when(below, F.lit(1))).alias(f"n{i}"))
    wide = key_days.agg(*aggs)
    stacked = wide.select("all_views", "all_days", F.explode(F.array(*[
        F.struct(F.lit(t).cast("bigint").alias("threshold"), F.col(f"v{i}").alias("v"), F.col(f"n{i}").alias("n"))
        for i, t in enumerate(thresholds)])).alias("s"))
    return (stacked.select(
        F.col("s.threshold").alias("threshold"),
        F.round(F.coalesce(safe_div(F.col("s.v") * 100, "all_views"), F.lit(0.0)), 2).alias("pct_views_in_other"),
        F.round(F.coalesce(safe_div(F.col("s.n") * 100, "all_days"), F.lit(0.0)), 2).alias("pct_entities_in_other"))
        .orderBy("threshold"))
