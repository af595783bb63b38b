"""Star join: language, calendar and entity attached to fact rows.

Resolution joins the fact to the entity side on (base wiki code, exact
title).  For daily tables the fact is first summed to (day, wiki, title,
page type), which gives the same sums (every join here only repeats rows)
and joins up to 24 times fewer rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heedline.functions.columns import base_wiki, hour_key
from heedline.operators.sizing import broadcast_if_bounded
from heedline.sources.tables import as_utc, ts_lit

# The calendar spine covers these hours (inclusive); calendar columns are NULL outside.
CALENDAR_START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
CALENDAR_END = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)
OTHER_LANGUAGE = "other"


def hour_dimension(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Inclusive hourly calendar spine with ``yyyyMMddHH`` key and calendar parts.

    ``day_of_week`` counts Sunday as 1 and Saturday as 7.
    """
    s, e = as_utc(start), as_utc(end)
    hours = int((e - s).total_seconds() // 3600)
    spine = spark.range(0, hours + 1).select(
        (ts_lit(s) + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("datehour"))
    return spine.select(hour_key("datehour").alias("date_id"), "datehour",
                        *_calendar_parts("datehour"),
                        F.dayofweek("datehour").isin(1, 7).alias("is_weekend"),
                        F.date_format("datehour", "MMMM").alias("month_name"))


def _calendar_parts(ts: str):
    return [F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
            F.dayofweek(ts).alias("day_of_week"), F.hour(ts).alias("hour"),
            F.date_format(ts, "EEEE").alias("day_name")]


def attach_calendar(fact: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Calendar columns of the hour dimension for each row's hour.

    The hour dimension is a pure function of the hour, so instead of joining
    the spine the same columns are computed in place and set to NULL outside
    the spine's range, exactly as a left join would.
    """
    ts = F.col("datehour")
    hour = F.date_trunc("hour", ts)
    inside = (hour >= ts_lit(start)) & (hour <= ts_lit(end))
    cols = {
        "year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts), "hour": F.hour(ts),
        "day_name": F.date_format(ts, "EEEE"), "date_id": hour_key(ts),
    }
    return fact.withColumns({k: F.when(inside, v) for k, v in cols.items()})


def language_lookup(languages: DataFrame) -> DataFrame:
    return broadcast_if_bounded(languages.select(F.col("wiki_code").alias("_l_code"),
                                                 F.col("language_name").alias("_l_name"),
                                                 F.col("is_mobile").alias("_l_mobile")))


def attach_language(fact: DataFrame, languages: DataFrame) -> DataFrame:
    """Language name and medium by the full wiki code; unknown codes are desktop 'other'."""
    lk = language_lookup(languages)
    return (fact.join(lk, fact["wiki"] == lk["_l_code"], "left")
            .withColumn("language_name", F.coalesce("_l_name", F.lit(OTHER_LANGUAGE)))
            .withColumn("is_mobile", F.coalesce("_l_mobile", F.lit(False)))
            .drop("_l_code", "_l_name", "_l_mobile"))


def entity_key(numeric_id="numeric_id"):
    """The analysis key of an entity."""
    return F.concat(F.lit("E:"), F.col(numeric_id).cast("string"))


def link_entities(df: DataFrame, links: DataFrame, base: str | None = None) -> DataFrame:
    """Left join on (base wiki code, exact title) to page links, with any columns that these carry.

    ``base`` names a column that holds the base wiki code already.

    Each matching link yields a row (a page linked by two items counts for
    both); no match keeps one row with NULL entity columns.  Adds
    ``is_matched`` and ``analysis_key``.
    """
    code = df[base] if base else base_wiki("wiki")
    joined = df.join(links, (code == links["_b_wiki"]) & (df["title"] == links["_b_title"]), "left")
    matched = F.col("numeric_id").isNotNull()
    return (joined.drop("_b_wiki", "_b_title")
            .withColumn("is_matched", matched)
            .withColumn("analysis_key", F.when(matched, entity_key())
                        .otherwise(F.concat(F.lit("T:"), F.col("wiki"), F.lit(":"), F.col("title")))))


def _fill_labels(df: DataFrame) -> DataFrame:
    return (df.withColumn("entity_type_label", F.coalesce("entity_type_label", F.lit("unclassified")))
            .withColumn("is_structural_entity", F.coalesce("is_structural_entity", F.lit(False))))


def resolve_entities(df: DataFrame, side: DataFrame) -> DataFrame:
    """Link pages to the pre-joined entity side; rows without an entity are 'unclassified' and not structural."""
    return _fill_labels(link_entities(df, side))


ENRICHED_COLUMNS = ["pageview_id", "datehour", "wiki", "title", "views", "page_type", "language_name",
                    "is_mobile", "year", "month", "day", "hour", "day_name", "date_id", "numeric_id",
                    "first_instance_of_id", "entity_label", "entity_type_label", "is_structural_entity",
                    "is_matched", "analysis_key"]


def enrich_pageviews(fact: DataFrame, languages: DataFrame, side: DataFrame) -> DataFrame:
    """Hourly fact rows with language, calendar, entity, type label, flags and analysis key."""
    out = resolve_entities(attach_calendar(attach_language(fact, languages)), side)
    return out.select(*ENRICHED_COLUMNS)


GROUP_COLUMNS = ["analysis_key", "language_name", "is_mobile", "page_type", "entity_label",
                 "entity_type_label", "is_matched", "is_structural_entity"]


# Stands in for the keys of unmatched pages that are summed together.
OTHER_UNMATCHED = "OTHER_UNMATCHED"


def page_days(fact: DataFrame) -> DataFrame:
    """Views per day, wiki, title and page type, with the base wiki code as ``_base``.

    A page's rows are gathered under its base wiki code and title, so its title is shuffled once for each task, not with
    every day, and the sums then lie as the join with page links needs them.  The gathered rows are one page's hours on
    its few wiki codes, however many pages there are.
    """
    hours = F.struct(F.to_date("datehour").alias("date_id"), "wiki", "page_type", "views")
    pages = fact.groupBy(base_wiki("wiki").alias("_base"), "title").agg(F.collect_list(hours).alias("_hours"))
    return (pages.select("_base", "title", F.inline("_hours"))
            .groupBy("_base", "title", "date_id", "wiki", "page_type").agg(F.sum("views").alias("views")))


def daily_attention(fact: DataFrame, languages: DataFrame, side: DataFrame, labels: DataFrame | None = None,
                    rare_below: int | None = None) -> DataFrame:
    """Daily views per analysis key, language, medium and page type (before bucketing).

    Equal to summing the enriched hourly rows per UTC day.  The fact is summed
    to (day, wiki, title, page type) first, and one shuffle serves both these sums
    and the join with page links.  What follows from the wiki code is added after
    that join, so it isn't shuffled.

    ``side`` is the entity side, or just page links if ``labels`` has the entities' labels: these
    are then joined once for each entity, not shuffled with each of its pages.  Rows are dealt by
    analysis key before that, and the sums here and per key and day later need no further shuffle.

    With ``rare_below``, pages without an entity that have fewer views on a day are summed together under
    OTHER_UNMATCHED: most pages are such, and their titles then cross the network no more once they are
    resolved.  No wiki code may hold a colon then, or two pages could share a key and its total.
    """
    days = page_days(fact)
    if rare_below is None:
        linked = link_entities(days, side, "_base")
    else:
        totals = F.sum("views").over(Window.partitionBy("_base", "title", "wiki", "date_id"))
        linked = link_entities(days.withColumn("_page_views", totals), side, "_base")
        rare = ~F.col("is_matched") & (F.col("_page_views") < F.lit(rare_below))
        linked = (linked.withColumn("analysis_key", F.when(rare, F.lit(OTHER_UNMATCHED)).otherwise(F.col("analysis_key")))
                  .groupBy("date_id", "analysis_key", "wiki", "page_type", "is_matched", "numeric_id").agg(F.sum("views").alias("views")))
    linked = linked.repartition("analysis_key")
    if labels is not None:
        labels = labels.select(entity_key().alias("analysis_key"), "entity_label", "entity_type_label", "is_structural_entity")
        linked = linked.join(labels, "analysis_key", "left")
    resolved = attach_language(_fill_labels(linked), languages)
    return (resolved.groupBy("date_id", *GROUP_COLUMNS).agg(F.sum("views").alias("daily_views"))
            .select("date_id", *GROUP_COLUMNS, "daily_views"))


def hourly_attention(fact: DataFrame, languages: DataFrame, side: DataFrame) -> DataFrame:
    """Hourly views per analysis key, language, medium and page type."""
    resolved = resolve_entities(attach_language(fact.select("wiki", "title", "views", "datehour", "page_type"),
                                                languages), side)
    return (resolved.groupBy(F.to_date("datehour").alias("date_id"), F.hour("datehour").alias("hour"),
                             *GROUP_COLUMNS)
            .agg(F.sum("views").alias("hourly_views"))
            .select("date_id", "hour", *GROUP_COLUMNS, "hourly_views"))
