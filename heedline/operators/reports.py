"""Dashboard reports over the attention base and marts.

Rankings are deterministic: ``k`` is a parameter, ties break on the key,
buckets are left out, and structural entities are left out.  Top-k uses
``orderBy().limit(k)``, which Spark runs as a per-partition top-k followed
by a merge of k rows per partition, so no ranking funnels all keys into one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heedline.functions.columns import safe_div
from heedline.functions.scan import average_ranks
from heedline.operators.rollup import OTHER_UNMATCHED


def _ranked(df: DataFrame, k: int, order) -> DataFrame:
    """The first k rows of ``order`` with a 1-based ``rank``."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def entity_rows(df: DataFrame) -> DataFrame:
    """Rows of real entities (``E:`` keys) that are not structural."""
    return df.where(F.col("analysis_key").startswith("E:") & ~F.col("is_structural_entity"))


def attention_over_time(base: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Views per day plus a NULL-dated row with the period total."""
    if keys is not None:
        base = base.where(F.col("analysis_key").isin(list(keys)))
    return (base.rollup("date_id").agg(F.sum("daily_views").alias("views"))
            .select("date_id", "views"))


def _with_total_share(df: DataFrame, views: str = "views", places: int = 5) -> DataFrame:
    """Share of each row's views in the frame's total.

    The total is a one-row aggregate broadcast to every row, so no window
    gathers the rows into one partition.
    """
    total = F.broadcast(df.agg(F.sum(views).alias("_total")).withColumn("_one", F.lit(1)))
    return (df.withColumn("_one", F.lit(1)).join(total, "_one")
            .withColumn("share", F.round(safe_div(views, "_total"), places)).drop("_one", "_total"))


def attention_by_language(base: DataFrame, languages: list[str] | None = None) -> DataFrame:
    """Views and share of views per language community, mobile and desktop combined."""
    by = base.groupBy("language_name").agg(F.sum("daily_views").alias("views"))
    out = _with_total_share(by)
    if languages is not None:
        out = out.where(F.col("language_name").isin(list(languages)))
    return out.select("language_name", "views", "share")


def attention_by_medium(base: DataFrame) -> DataFrame:
    """Mobile against desktop views and their shares."""
    by = base.groupBy("is_mobile").agg(F.sum("daily_views").alias("views"))
    return _with_total_share(by).select("is_mobile", "views", "share")


def top_entities(base: DataFrame, k: int = 20, per: list[str] | None = None) -> DataFrame:
    """The k most viewed entities over the window, overall or within each group of ``per`` columns.

    Per-group rankings filter ``row_number() <= k``, which Spark plans as a
    window group limit: each task keeps only its k best rows per group before
    the shuffle, so a group holding most entities is not sorted in one task.
    """
    per = list(per or [])
    rows = (entity_rows(base).groupBy(*per, "analysis_key")
            .agg(F.sum("daily_views").alias("views"), F.max("entity_label").alias("entity_label")))
    order = [F.desc_nulls_last("views"), F.asc("analysis_key")]
    if not per:
        return _ranked(rows, k, order).select("rank", "analysis_key", "entity_label", "views")
    w = Window.partitionBy(*per).orderBy(*order)
    return (rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select(*per, "rank", "analysis_key", "entity_label", "views"))


def top_entity_types(base: DataFrame, k: int = 10) -> DataFrame:
    """The k entity types drawing the most views, with their entity counts."""
    per = (entity_rows(base).groupBy("entity_type_label")
           .agg(F.countDistinct("analysis_key").alias("entities"), F.sum("daily_views").alias("views")))
    return _ranked(per, k, [F.desc_nulls_last("views"), F.asc_nulls_last("entity_type_label")]) \
        .select("rank", "entity_type_label", "entities", "views")


# Rounded scores and shares are summed as exact decimals and only then turned
# into doubles, so a result never depends on the order in which a shuffle
# delivers the rows.
_EXACT = "decimal(38,10)"


def _exact_sum(c):
    return F.sum(c.cast(_EXACT)).cast("double")


def _weighted_score(df: DataFrame, score: str, out: str, label: str | None) -> DataFrame:
    aggs = [_exact_sum(F.col(score).cast(_EXACT) * F.col("daily_views")).alias("_sw"),
            F.sum("daily_views").alias("_w")]
    if label:
        aggs.append(F.max(label).alias(label))
    per = df.where(F.col(score).isNotNull()).groupBy("analysis_key").agg(*aggs)
    return (per.where(F.col("_w").isNotNull() & (F.col("_w") != 0))
            .withColumn(out, F.round(safe_div("_sw", "_w"), 5)).drop("_sw", "_w"))


def trending_movers(trends: DataFrame, k: int = 20, direction: str = "up") -> DataFrame:
    """Entities ranked by the view-weighted mean of their lag-1 smoothed trend score."""
    if direction not in ("up", "down"):
        raise ValueError("direction must be 'up' or 'down'")
    per = _weighted_score(entity_rows(trends), "smoothed_daily_trend_score_3d", "trend_score", "entity_label")
    order = F.desc("trend_score") if direction == "up" else F.asc("trend_score")
    return _ranked(per, k, [order, F.asc("analysis_key")]) \
        .select("rank", "analysis_key", "entity_label", "trend_score")


def attention_bursts(trends: DataFrame, k: int = 20) -> DataFrame:
    """Entities ranked by their highest momentum score, with the earliest day reaching it."""
    rows = entity_rows(trends).where(F.col("momentum_score").isNotNull())
    per = rows.groupBy("analysis_key").agg(
        F.max("momentum_score").alias("peak_momentum"),
        F.max("entity_label").alias("entity_label"),
        F.min_by("date_id", F.struct(-F.col("momentum_score"), F.col("date_id"))).alias("peak_date"))
    return _ranked(per, k, [F.desc("peak_momentum"), F.asc("analysis_key")]) \
        .select("rank", "analysis_key", "entity_label", "peak_momentum", "peak_date")


def attention_anomalies(trends: DataFrame, z: float = 3.0) -> DataFrame:
    """Entity series days whose views sit at least ``z`` deviations from the prior baseline."""
    zc = F.col("z_score_3d_views")
    return (trends.where(F.col("analysis_key").startswith("E:") & (F.abs(zc) >= F.lit(z)))
            .select("date_id", "analysis_key", "entity_label", "language_name", "is_mobile", "page_type",
                    "daily_views", "z_score_3d_views",
                    F.when(zc > 0, "high").otherwise("low").alias("direction")))


def _star_inputs(cross: DataFrame) -> DataFrame:
    return (entity_rows(cross).groupBy("analysis_key")
            .agg(F.max("entity_label").alias("entity_label"),
                 safe_div(_exact_sum(F.col("attention_share")), F.count("attention_share")).alias("mean_share"),
                 F.max("attention_share").alias("max_share"),
                 F.avg("concurrent_language_count").alias("mean_coverage")))


def global_stars(cross: DataFrame, k: int = 20) -> DataFrame:
    """High mean share of the language's attention combined with broad coverage."""
    per = _star_inputs(cross).withColumn("score", F.round(F.col("mean_share") * F.log1p("mean_coverage"), 6))
    per = per.where(F.col("score").isNotNull())
    return _ranked(per, k, [F.desc("score"), F.asc("analysis_key")]).select(
        "rank", "analysis_key", "entity_label", F.round("mean_share", 6).alias("mean_share"),
        F.round("mean_coverage", 6).alias("mean_coverage"), "score")


def local_stars(cross: DataFrame, k: int = 20) -> DataFrame:
    """High peak share in one language, penalised by the number of languages reached."""
    per = _star_inputs(cross).withColumn("score", F.round(safe_div("max_share", "mean_coverage"), 6))
    per = per.where(F.col("score").isNotNull())
    return _ranked(per, k, [F.desc("score"), F.asc("analysis_key")]).select(
        "rank", "analysis_key", "entity_label", F.round("max_share", 6).alias("max_share"),
        F.round("mean_coverage", 6).alias("mean_coverage"), "score")


def _pearson(x: str, y: str):
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def coverage_correlation(cross: DataFrame) -> DataFrame:
    """Pearson and Spearman correlation of per-entity mean share and mean coverage.

    Ranks (ties averaged) come from a distributed prefix count over the
    distinct values, not from a single-partition window.
    """
    per = _star_inputs(cross).where(F.col("mean_share").isNotNull()).select("analysis_key", "mean_share",
                                                                              "mean_coverage")
    ranked = average_ranks(average_ranks(per, "mean_share", "_rs"), "mean_coverage", "_rc")
    return ranked.agg(F.count("*").alias("entities"),
                      _pearson("mean_share", "mean_coverage").alias("pearson"),
                      _pearson("_rs", "_rc").alias("spearman"))


def unmatched_summary(unmatched: DataFrame) -> DataFrame:
    """Unmatched views and distinct pages per language, plus a NULL-language total."""
    is_bucket = F.col("analysis_key") == OTHER_UNMATCHED
    return (unmatched.rollup("language_name").agg(
        F.sum("daily_views").alias("views"),
        F.countDistinct(F.when(~is_bucket, F.col("analysis_key"))).alias("pages"),
        F.coalesce(F.sum(F.when(is_bucket, F.col("daily_views"))), F.lit(0)).alias("bucket_views"))
        .select("language_name", "views", "pages", "bucket_views"))


def unmatched_concentration(unmatched: DataFrame, k: int = 10) -> DataFrame:
    """Pages, the top-k pages' share of unmatched views, and the sum of squared shares."""
    per = (unmatched.where(F.col("analysis_key") != OTHER_UNMATCHED)
           .groupBy("analysis_key").agg(F.sum("daily_views").alias("v")))
    totals = per.agg(F.count("*").alias("pages"), F.sum("v").alias("_t"),
                     F.sum(F.col("v").cast("double") * F.col("v").cast("double")).alias("_sq"))
    top = per.orderBy(F.desc_nulls_last("v"), "analysis_key").limit(k).agg(F.sum("v").alias("_top"))
    one = totals.withColumn("_j", F.lit(1)).join(top.withColumn("_j", F.lit(1)), "_j")
    has = F.col("_t").isNotNull() & (F.col("_t") != 0)
    return one.select(
        "pages",
        F.when(has, F.round(safe_div("_top", "_t"), 6)).alias("top_k_share"),
        F.when(has, F.round(safe_div("_sq", F.col("_t").cast("double") * F.col("_t").cast("double")), 6))
        .alias("hhi"))


def trending_unmatched(unmatched: DataFrame, k: int = 20) -> DataFrame:
    """Rising unresolved pages by the view-weighted mean of their lag-3 trend score."""
    rows = unmatched.where(F.col("analysis_key") != OTHER_UNMATCHED)
    per = _weighted_score(rows, "smoothed_trend_score", "trend_score", "title")
    return _ranked(per, k, [F.desc("trend_score"), F.asc("analysis_key")]) \
        .select("rank", "analysis_key", "title", "trend_score")


def match_rate(fact: DataFrame, bridge: DataFrame, languages: DataFrame) -> DataFrame:
    """Share of pages and of views resolved to an entity, per language and overall.

    A page is matched when any bridge row resolves it (counted once).  The
    fact is summed per page before the join against the distinct bridge
    keys, and each page belongs to one language, so per-language page counts
    add up to the overall count.
    """
    from heedline.functions.columns import base_wiki
    from heedline.operators.resolve import attach_language
    pages = fact.groupBy("wiki", "title").agg(F.sum("views").alias("views"))
    keys = bridge.select(F.col("wiki_code").alias("_bw"), F.col("title").alias("_bt")).distinct() \
        .withColumn("_hit", F.lit(True))
    flagged = (pages.join(keys, (base_wiki("wiki") == F.col("_bw")) & (F.col("title") == F.col("_bt")), "left")
               .withColumn("matched", F.col("_hit").isNotNull()))
    with_lang = attach_language(flagged, languages)
    out = with_lang.rollup("language_name").agg(
        F.count("*").alias("pages"),
        F.count(F.when(F.col("matched"), 1)).alias("matched_pages"),
        F.sum("views").alias("views"),
        F.coalesce(F.sum(F.when(F.col("matched"), F.col("views"))), F.lit(0)).alias("matched_views"))
    return out.select("language_name", "pages", "matched_pages",
                      F.round(safe_div("matched_pages", "pages"), 5).alias("page_rate"),
                      "views", "matched_views",
                      F.round(safe_div("matched_views", "views"), 5).alias("view_rate"))


def entity_attention_leaderboard(daily: DataFrame, k: int = 50) -> DataFrame:
    """Most viewed entities across all languages before long-tail bucketing."""
    rows = daily.where(F.col("is_matched") & ~F.col("is_structural_entity"))
    per = rows.groupBy("analysis_key").agg(
        F.sum("daily_views").alias("views"),
        F.countDistinct("language_name").alias("languages"),
        F.sum(F.when(F.col("is_mobile"), F.col("daily_views")).otherwise(F.lit(0))).alias("_mv"),
        F.max("entity_label").alias("entity_label"),
        F.max("entity_type_label").alias("entity_type_label"))
    return _ranked(per, k, [F.desc_nulls_last("views"), F.asc("analysis_key")]).select(
        "rank", "analysis_key", "entity_label", "entity_type_label", "views", "languages",
        F.round(safe_div("_mv", "views"), 5).alias("mobile_share"))


def structural_traffic_share(daily: DataFrame) -> DataFrame:
    """Per day and language, matched views and the part going to structural pages."""
    rows = daily.where(F.col("is_matched"))
    out = rows.groupBy("date_id", "language_name").agg(
        F.sum("daily_views").alias("matched_views"),
        F.coalesce(F.sum(F.when(F.col("is_structural_entity"), F.col("daily_views"))), F.lit(0))
        .alias("structural_views"))
    return out.withColumn("structural_share", F.round(safe_div("structural_views", "matched_views"), 5))


def mobile_share_by_language(base: DataFrame) -> DataFrame:
    """Per language and day, the share of views from mobile sites."""
    out = base.groupBy("date_id", "language_name").agg(
        F.sum("daily_views").alias("views"),
        F.coalesce(F.sum(F.when(F.col("is_mobile"), F.col("daily_views"))), F.lit(0)).alias("mobile_views"))
    return out.withColumn("mobile_share", F.round(safe_div("mobile_views", "views"), 5))


def namespace_traffic(classified: DataFrame, languages: DataFrame) -> DataFrame:
    """Views and distinct pages of namespace pages per language and canonical namespace."""
    from heedline.operators.resolve import attach_language
    ns = classified.where(F.col("page_type") == "namespace")
    canon = F.col("canonical_namespace")
    ns = ns.withColumn("namespace", F.when(canon.isNull() | (canon == ""), F.col("title_prefix")).otherwise(canon))
    per_page = ns.groupBy("wiki", "title", "namespace").agg(F.sum("views").alias("views"))
    out = attach_language(per_page, languages).groupBy("language_name", "namespace").agg(
        F.sum("views").alias("views"), F.count("*").alias("pages"))
    return out.select("language_name", "namespace", "views", "pages")


def language_spread_timeline(daily: DataFrame) -> DataFrame:
    """First day each language showed an entity, and the lag after its first day anywhere."""
    rows = entity_rows(daily).where(F.col("daily_views") > 0)
    per = rows.groupBy("analysis_key", "language_name").agg(
        F.min("date_id").alias("first_date"), F.sum("daily_views").alias("views"))
    first_any = F.min("first_date").over(Window.partitionBy("analysis_key"))
    return per.select("analysis_key", "language_name", "first_date",
                      F.datediff("first_date", first_any).cast("int").alias("lag_days"), "views")


def hourly_profile(hourly: DataFrame) -> DataFrame:
    """Views per language by UTC hour of day, split into weekdays and weekends."""
    weekend = F.dayofweek("date_id").isin(1, 7)
    per = hourly.groupBy("language_name", F.col("hour").cast("int").alias("hour"), weekend.alias("is_weekend")) \
        .agg(F.sum("hourly_views").alias("views"))
    total = F.sum("views").over(Window.partitionBy("language_name", "is_weekend"))
    return per.select("language_name", "hour", "is_weekend", "views",
                      F.round(safe_div("views", total), 5).alias("share"))


def page_type_mix(base: DataFrame) -> DataFrame:
    """Per day and language, views by page type and their share of the day's views in that language.

    Shows wikis whose traffic is mostly sister projects or namespace pages
    rather than articles.  The totals come from an aggregate of the (small)
    grouped rows, not from a window over raw rows.
    """
    per = base.groupBy("date_id", "language_name", "page_type").agg(F.sum("daily_views").alias("views"))
    total = F.sum("views").over(Window.partitionBy("date_id", "language_name"))
    return per.select("date_id", "language_name", "page_type", "views",
                      F.round(safe_div("views", total), 5).alias("share"))


def resolution_gap_by_wiki(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per wiki code, the pages and views that no sitelink resolves, largest gaps first.

    Points at the wikis where sitelink coverage is missing.  Pages are summed
    once per (wiki, title) before the join with the distinct bridge keys.
    """
    from heedline.functions.columns import base_wiki
    pages = fact.groupBy("wiki", "title").agg(F.sum("views").alias("views"))
    keys = bridge.select(F.col("wiki_code").alias("_bw"), F.col("title").alias("_bt")).distinct() \
        .withColumn("_hit", F.lit(True))
    flagged = pages.join(keys, (base_wiki("wiki") == F.col("_bw")) & (F.col("title") == F.col("_bt")), "left")
    miss = F.col("_hit").isNull()
    per = flagged.groupBy("wiki").agg(
        F.count("*").alias("pages"), F.count(F.when(miss, 1)).alias("unresolved_pages"),
        F.sum("views").alias("views"),
        F.coalesce(F.sum(F.when(miss, F.col("views"))), F.lit(0)).alias("unresolved_views"))
    return per.select("wiki", "pages", "unresolved_pages", "views", "unresolved_views",
                      F.round(safe_div("unresolved_views", "views"), 5).alias("unresolved_share"))
