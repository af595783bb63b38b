"""How attention to entities spreads over languages and days.

The operators take the daily or hourly roll-up before long-tail bucketing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heedline.functions.columns import safe_div
from heedline.operators.sizing import broadcast_if_bounded
from heedline.sources.tables import as_utc


def _entity_rows(rollup: DataFrame) -> DataFrame:
    return rollup.where(F.col("analysis_key").startswith("E:"))


def language_similarity(daily: DataFrame) -> DataFrame:
    """Cosine similarity of every two languages' views over the entities that both look at.

    Structural entities are left out.  Views are first summed to one row per
    entity and language, so an entity meets each language once; its products are
    added up inside the tasks, and a row for each pair of languages is all that is shuffled.
    """
    views = (_entity_rows(daily).where(~F.col("is_structural_entity") & (F.col("daily_views") > 0))
             .groupBy("analysis_key", "language_name").agg(F.sum("daily_views").cast("double").alias("views")))
    norms = broadcast_if_bounded(views.groupBy("language_name").agg(F.sqrt(F.sum(F.col("views") * F.col("views"))).alias("norm")))
    seen = views.groupBy("analysis_key").agg(F.array_sort(F.collect_list(F.struct("language_name", "views"))).alias("seen"))
    later = lambda i: F.slice("seen", i + 2, F.size("seen"))
    pairs = F.flatten(F.transform("seen", lambda a, i: F.transform(later(i), lambda b: F.struct(
        a["language_name"].alias("language_a"), b["language_name"].alias("language_b"),
        (a["views"] * b["views"]).alias("product")))))
    shared = (seen.select(F.inline(pairs)).groupBy("language_a", "language_b")
              .agg(F.count("*").alias("shared_entities"), F.sum("product").alias("product")))
    of = lambda side: norms.select(F.col("language_name").alias(f"language_{side}"), F.col("norm").alias(f"norm_{side}"))
    return (shared.join(of("a"), "language_a").join(of("b"), "language_b")
            .select("language_a", "language_b", "shared_entities",
                    F.least(F.lit(1.0), F.col("product") / F.col("norm_a") / F.col("norm_b")).alias("similarity")))


def entity_language_matrix(daily: DataFrame) -> DataFrame:
    """Per day and entity, the views of every language side by side, languages in one order by their total views.

    The order is worked out from one row per language; languages without views
    of the entity have no element.
    """
    views = (_entity_rows(daily).where(F.col("daily_views") > 0)
             .groupBy("date_id", "analysis_key", "language_name")
             .agg(F.max("entity_label").alias("entity_label"), F.max("is_structural_entity").alias("is_structural_entity"),
                  F.sum("daily_views").alias("views")))
    totals = views.groupBy("language_name").agg(F.sum("views").alias("total"))
    ranks = broadcast_if_bounded(totals.select("language_name", F.row_number().over(
        Window.orderBy(F.desc("total"), "language_name")).alias("language_rank")))
    return (views.join(ranks, "language_name").groupBy("date_id", "analysis_key")
            .agg(F.max("entity_label").alias("entity_label"), F.max("is_structural_entity").alias("is_structural_entity"),
                 F.sum("views").alias("total_views"),
                 F.array_sort(F.collect_list(F.struct("language_rank", "language_name", "views"))).alias("views_by_language")))


def attention_half_life(daily: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Each entity's peak day in the window, and the days that views took to rise from and fall to half the peak.

    Structural entities are left out, and days without rows count as 0 views.  An
    entity's days are gathered in one array of ``days`` numbers at most, in which both crossings are looked up.
    """
    first = as_utc(as_of).date() - dt.timedelta(days=days)
    per_day = (_entity_rows(daily).where(~F.col("is_structural_entity"))
               .groupBy("analysis_key", F.date_diff("date_id", F.lit(first)).alias("day"))
               .agg(F.max("entity_label").alias("entity_label"), F.coalesce(F.sum("daily_views"), F.lit(0)).alias("views")))
    gathered = per_day.groupBy("analysis_key").agg(
        F.max("entity_label").alias("entity_label"), F.sum("views").alias("total_views"),
        F.map_from_entries(F.collect_list(F.struct("day", "views"))).alias("by_day")).where("total_views > 0")
    filled = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda day: F.coalesce(F.try_element_at("by_day", day), F.lit(0)))
    peaked = (gathered.withColumn("views", filled).withColumn("peak_views", F.array_max("views"))
              .withColumn("peak", F.array_position("views", F.col("peak_views")).cast("int") - 1))
    low = F.filter(F.transform("views", lambda v, day: F.when(v * 2 <= F.col("peak_views"), day)), lambda day: day.isNotNull())
    before = F.array_max(F.filter(low, lambda day: day < F.col("peak")))
    after = F.array_min(F.filter(low, lambda day: day > F.col("peak")))
    return peaked.select("analysis_key", "entity_label", "total_views", "peak_views",
                         F.date_add(F.lit(first), F.col("peak")).alias("peak_date"),
                         (F.col("peak") - before).alias("rise_days"), (after - F.col("peak")).alias("decay_days"))


def language_lead_lag(hourly: DataFrame) -> DataFrame:
    """For every two languages, how often attention to an entity peaks earlier in one, and by how many hours.

    A peak is the earliest of the hours with the most views that an entity has in a
    language; structural entities are left out.  An entity's peaks are gathered in one
    array with an element per language, and the median is exact: lags are whole
    hours, so each pair of languages only counts how often it saw each lag.
    """
    at = F.unix_date("date_id") * 24 + F.col("hour")
    views = (_entity_rows(hourly).where(~F.col("is_structural_entity"))
             .groupBy("analysis_key", "language_name", at.alias("at")).agg(F.sum("hourly_views").alias("views"))
             .where("views > 0"))
    peaks = (views.groupBy("analysis_key", "language_name")
             .agg(F.max(F.struct("views", (-F.col("at")).alias("minus_at"))).alias("top"))
             .groupBy("analysis_key")
             .agg(F.array_sort(F.collect_list(F.struct("language_name", (-F.col("top.minus_at")).alias("at")))).alias("peaks")))
    later = lambda i: F.slice("peaks", i + 2, F.size("peaks"))
    pairs = F.flatten(F.transform("peaks", lambda a, i: F.transform(later(i), lambda b: F.struct(
        a["language_name"].alias("language_a"), b["language_name"].alias("language_b"), (b["at"] - a["at"]).alias("lag")))))
    return (peaks.select(F.inline(pairs)).groupBy("language_a", "language_b")
            .agg(F.count("*").alias("entities"), F.count_if(F.col("lag") > 0).alias("a_first"),
                 F.count_if(F.col("lag") < 0).alias("b_first"), F.count_if(F.col("lag") == 0).alias("same_hour"),
                 F.median("lag").alias("median_lag_hours")))


def attention_change_drivers(daily: DataFrame, as_of, days: int = 14) -> DataFrame:
    """What made each language's views rise or fall between the two halves of the window.

    Every key is new, gone, up, down or unchanged.  ``contribution`` is a group's change
    relative to all views of the language in the first half, so a language's contributions
    add up to its growth.  The totals per language come from the few result rows.
    """
    middle = F.lit(as_utc(as_of).date() - dt.timedelta(days=days // 2))
    views_where = lambda half: F.coalesce(F.sum(F.when(half, F.col("daily_views"))), F.lit(0))
    keys = (daily.groupBy("language_name", "is_matched", "analysis_key")
            .agg(views_where(F.col("date_id") < middle).alias("before"), views_where(F.col("date_id") >= middle).alias("after"))
            .where("before <> 0 OR after <> 0"))
    driver = (F.when(F.col("before") == 0, "new").when(F.col("after") == 0, "gone")
              .when(F.col("after") > F.col("before"), "up").when(F.col("after") < F.col("before"), "down").otherwise("unchanged"))
    groups = (keys.groupBy("language_name", "is_matched", driver.alias("driver"))
              .agg(F.count("*").alias("keys"), F.sum("before").alias("views_before"), F.sum("after").alias("views_after")))
    whole = F.sum("views_before").over(Window.partitionBy("language_name"))
    return groups.withColumn("contribution", safe_div(F.col("views_after") - F.col("views_before"), whole))
