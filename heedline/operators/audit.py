"""Audits of the pipeline's known weak spots: double classification, ambiguous
sitelinks, unknown wiki codes, late rows, missing hours, sitelink coverage and near misses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedline.functions.columns import base_wiki, safe_div, wiki_code_of_site
from heedline.functions.scan import previous_max_in_file_order
from heedline.operators.entities import items_only
from heedline.operators.pageviews import with_rule_types
from heedline.sources.tables import as_utc, ts_lit


def double_classified_wikis(clean: DataFrame, rules: DataFrame) -> DataFrame:
    """Wiki codes matched by two or more project rules, with their views."""
    per_code = clean.groupBy("wiki").agg(F.sum("views").alias("views"))
    types = with_rule_types(per_code, rules).withColumnRenamed("_types", "_t")
    return (types.where(F.size("_t") >= 2)
            .select("wiki", F.size("_t").cast("bigint").alias("rule_count"),
                    F.array_sort(F.array_distinct("_t")).alias("page_types"), "views"))


def ambiguous_sitelinks(bridge: DataFrame, fact: DataFrame) -> DataFrame:
    """Pages linked by several items, with the views counted more than once."""
    groups = (bridge.groupBy("wiki_code", "title")
              .agg(F.array_sort(F.collect_set("numeric_id")).alias("numeric_ids"))
              .where(F.size("numeric_ids") >= 2)
              .withColumn("entity_count", F.size("numeric_ids").cast("bigint")))
    keys = groups.select("wiki_code", "title")
    page_views = (fact.select(base_wiki("wiki").alias("wiki_code"), "title", "views")
                  .join(keys, ["wiki_code", "title"], "left_semi")
                  .groupBy("wiki_code", "title").agg(F.sum("views").alias("_v")))
    out = groups.join(page_views, ["wiki_code", "title"], "left")
    return out.select("wiki_code", "title", "entity_count", "numeric_ids",
                      ((F.col("entity_count") - 1) * F.coalesce("_v", F.lit(0))).cast("bigint").alias("extra_views"))


def unknown_wiki_codes(clean: DataFrame, languages: DataFrame) -> DataFrame:
    """Wiki codes with traffic but no language row; they count as desktop 'other'."""
    per_code = clean.groupBy("wiki").agg(F.count("*").alias("rows"), F.sum("views").alias("views"),
                                         F.min("datehour").alias("first_seen"), F.max("datehour").alias("last_seen"))
    known = languages.select(F.col("wiki_code").alias("wiki"))
    return per_code.join(known, "wiki", "left_anti").select("wiki", "rows", "views", "first_seen", "last_seen")


def late_pageview_audit(raw_in_file_order: DataFrame, tolerance_hours: int = 1) -> DataFrame:
    """Per day, rows arriving after a row more than ``tolerance_hours`` newer had been seen.

    ``raw_in_file_order`` carries ``_file`` and ``_row`` giving each row's
    position.  The newest hour seen before each row is a running maximum in
    that order, computed on the scan without shuffling the rows.
    """
    scanned = previous_max_in_file_order(raw_in_file_order.select("_file", "_row", "datehour", "views"),
                                         "datehour", "_seen")
    lag_h = (F.unix_micros("_seen") - F.unix_micros("datehour")) / F.lit(3_600_000_000)
    late = scanned.where(F.col("_seen") > F.col("datehour") + F.expr(f"INTERVAL {tolerance_hours} HOURS"))
    return (late.groupBy(F.to_date("datehour").alias("date"))
            .agg(F.count("*").alias("late_rows"), F.sum("views").alias("late_views"),
                 F.max(F.floor(lag_h)).cast("bigint").alias("max_lag_hours")))


def source_gaps(raw: DataFrame, as_of, days: int = 10) -> DataFrame:
    """Runs of hours for which the source delivered no row of a wiki, with the views usually seen then.

    ``raw`` holds the window of ``days`` days before ``as_of``, uncleaned: an hour with
    rows counts as delivered, whatever they hold.  The log is summed to one row per wiki
    and hour before the shuffle; each wiki's delivered hours then fit in one array.
    Usual views are the mean, at that hour of day, over the days that have rows then.
    """
    start = as_utc(as_of) - dt.timedelta(days=days)
    hour = F.floor((F.unix_seconds("datehour") - F.lit(int(start.timestamp()))) / 3600).cast("int")
    delivered = (raw.where(F.col("wiki") != "").groupBy("wiki", hour.alias("hour"))
                 .agg(F.coalesce(F.sum("views"), F.lit(0)).alias("views")))
    by_hour_of_day = (delivered.groupBy("wiki", (F.col("hour") % 24).alias("hour_of_day"))
                      .agg(F.avg("views").alias("usual"), F.collect_list("hour").alias("hours")))
    wikis = by_hour_of_day.groupBy("wiki").agg(
        F.map_from_entries(F.collect_list(F.struct("hour_of_day", "usual"))).alias("usual"),
        F.array_sort(F.flatten(F.collect_list("hours"))).alias("hours"))
    # a gap lies between two delivered hours, or between one and an edge of the window
    after = F.concat(F.array(F.lit(-1)), "hours")
    before = F.concat("hours", F.array(F.lit(days * 24)))
    gaps = F.filter(F.arrays_zip(after.alias("after"), before.alias("before")), lambda g: g["before"] - g["after"] > 1)
    missing = F.sequence(F.col("gap.after") + 1, F.col("gap.before") - 1)
    usual_views = F.aggregate(missing, F.lit(0.0), lambda total, h: total + F.coalesce(F.try_element_at("usual", h % 24), F.lit(0.0)))
    return wikis.select("wiki", "usual", F.explode(gaps).alias("gap")).select(
        "wiki", (ts_lit(start) + F.make_dt_interval(hours=F.col("gap.after") + 1)).alias("gap_start"),
        F.size(missing).alias("gap_hours"), usual_views.alias("usual_views"))


def sitelink_coverage(entities: DataFrame) -> DataFrame:
    """Per site: items with a page there, their share of all items, and unusable links."""
    items = items_only(entities)
    n_items = items.agg(F.count("*").alias("_all"))
    links = items.select("id", F.explode("sitelinks").alias("s")).where(F.col("s.site").isNotNull())
    per = links.groupBy(F.col("s.site").alias("site")).agg(
        F.countDistinct("id").alias("items_linked"),
        F.count_if(F.col("s.encoded").isNull()).alias("null_encoded"))
    out = per.withColumn("_one", F.lit(1)).join(F.broadcast(n_items.withColumn("_one", F.lit(1))), "_one")
    return out.select("site", wiki_code_of_site("site").alias("wiki_code"), "items_linked",
                      F.round(safe_div("items_linked", "_all"), 5).alias("share"),
                      F.col("null_encoded").cast("bigint").alias("null_encoded"))


def normalise_title(c):
    """Spaces to underscores, white space and '_' trimmed at both ends, first letter upper-cased."""
    t = F.regexp_replace(F.replace(c, F.lit(" "), F.lit("_")), r"(?U)^[\s_]+|[\s_]+$", "")
    return F.concat(F.upper(F.substring(t, 1, 1)), F.call_function("substr", t, F.lit(2)))


def near_miss_titles(unmatched_fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Unresolved pages that a light title normalisation would resolve."""
    pages = (unmatched_fact.groupBy("wiki", "title").agg(F.sum("views").alias("views"))
             .withColumn("candidate_title", normalise_title(F.col("title")))
             .where(F.col("candidate_title") != F.col("title")))
    targets = (bridge.groupBy(F.col("wiki_code").alias("_w"), F.col("title").alias("_t"))
               .agg(F.array_sort(F.collect_set("numeric_id")).alias("numeric_ids")))
    out = pages.join(targets, (base_wiki("wiki") == F.col("_w")) & (F.col("candidate_title") == F.col("_t")))
    return out.select("wiki", "title", "candidate_title", "numeric_ids", "views")


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: the source file and the row's index in it."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))

