"""Named queries: each takes (spark, root) and returns a DataFrame.

``root`` is a folder with one Parquet dataset per input table.  Defaults are
the pipeline's production settings: ``as_of`` 2026-05-01 00:00 UTC, a ten-day
window and a long-tail threshold of 1,000 views per key and day.
"""

from __future__ import annotations

import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedline.operators import (approx, audit, checks, graph, hierarchy, incremental, joblog, names, reach, refresh,
                                reports, resolve, rollup, series)
from heedline.operators import entities as ent
from heedline.plans import jobs as scheduled
from heedline.plans import marts
from heedline.plans.pipeline import DEFAULT_LOADED_AT, AttentionPipeline, warehouse_dir, write_table
from heedline.session import store_dir
from heedline.sources import payloads as payload_lookups
from heedline.sources.tables import DEFAULT_AS_OF, read_table, scan_pageviews
from heedline.streaming import jobs as streams


# -- scans and page-side steps ---------------------------------------------------------------
def recent_pageviews(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Hourly rows of the last whole days before ``as_of``, unchanged."""
    return scan_pageviews(spark, root, as_of, days)


def clean_pageviews(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Window rows that are page requests."""
    return AttentionPipeline(spark, root).clean(as_of, days)


def classify_pageviews(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Cleaned rows with project type, title prefix and namespace override."""
    return AttentionPipeline(spark, root).classified(as_of, days)


def canonical_titles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Classified rows with namespace titles spelled canonically."""
    return AttentionPipeline(spark, root).canonical(as_of, days)


def pageview_fact(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Canonical rows with their text id."""
    return AttentionPipeline(spark, root).fact(as_of, days)


# -- entity side ------------------------------------------------------------------------------
def entity_items(spark: SparkSession, root: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Items of the snapshot, read narrowly and stamped with the load time."""
    return ent.entity_items(ent.read_entities(spark, root), loaded_at)


def sitelink_bridge(spark: SparkSession, root: str) -> DataFrame:
    """(wiki code, title) → entity number from every item's sitelinks."""
    return ent.sitelink_bridge(ent.read_entities(spark, root, ["numeric_id", "type", "sitelinks"]))


def subclass_closure(spark: SparkSession, root: str) -> DataFrame:
    """Classes below the structural roots, roots included."""
    return AttentionPipeline(spark, root).stored("class_levels").select("numeric_id")


def class_depth(spark: SparkSession, root: str) -> DataFrame:
    """Fewest subclass steps from each class to a root, and the smallest root at that depth."""
    return (AttentionPipeline(spark, root).stored("class_levels")
            .select("numeric_id", F.col("depth").cast("int").alias("depth"), "nearest_root"))


def structural_entities(spark: SparkSession, root: str) -> DataFrame:
    """Closure classes plus items typed by or directly subclassing one."""
    return AttentionPipeline(spark, root).structural()


def entity_dimension(spark: SparkSession, root: str, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """One row per item: label, first type, its source and the structural flag."""
    return AttentionPipeline(spark, root, loaded_at).dimension()


def class_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Ids on subclass cycles with their strongly connected component."""
    edges = graph.subclass_edges(ent.read_entities(spark, root, ["numeric_id", "type", "subclass_of"]))
    return graph.strongly_connected_cycles(spark, edges)


# -- joined and rolled up -------------------------------------------------------------------
def enriched_pageviews(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Hourly fact rows with language, calendar, entity and analysis key."""
    return AttentionPipeline(spark, root).enriched(as_of, days)


def hourly_attention(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Hourly views per analysis key, language, medium and page type."""
    return AttentionPipeline(spark, root).hourly(as_of, days)


def daily_attention(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Daily views per analysis key, language, medium and page type, before bucketing."""
    return AttentionPipeline(spark, root).daily(as_of, days)


def attention_base(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10,
                   threshold: int = rollup.DEFAULT_THRESHOLD) -> DataFrame:
    """The stored attention base: daily views with the long tail folded into two buckets."""
    return AttentionPipeline(spark, root).stored_base(as_of, days, threshold)


def threshold_sweep(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10,
                    thresholds=None) -> DataFrame:
    """Share of views and key-days below each candidate long-tail threshold."""
    return rollup.threshold_sweep(AttentionPipeline(spark, root).stored_daily(as_of, days), spark, thresholds)


def attention_growth(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Growth, peak retention and rolling statistics per base series day."""
    p = AttentionPipeline(spark, root)
    return series.attention_growth(p.stored_base(as_of, days))


def trend_signals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Trend diagnostics of matched series."""
    p = AttentionPipeline(spark, root)
    return series.trend_signals(series.attention_growth(p.stored_base(as_of, days)))


def _stored_mart(spark, root, name, df) -> DataFrame:
    path = store_dir(spark, root, "marts", name, uuid.uuid4().hex)
    write_table(df, path)
    return spark.read.parquet(path)


def semantic_trends(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """The stored trends mart."""
    p = AttentionPipeline(spark, root)
    mart = series.semantic_trends(series.trend_signals(series.attention_growth(p.stored_base(as_of, days))))
    return _stored_mart(spark, root, "semantic_trends", mart)


def cross_language_propagation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """The stored cross-language mart."""
    p = AttentionPipeline(spark, root)
    return _stored_mart(spark, root, "cross_language_propagation",
                        series.cross_language_propagation(p.stored_base(as_of, days)))


def unmatched_attention(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """The stored unmatched mart."""
    p = AttentionPipeline(spark, root)
    return _stored_mart(spark, root, "unmatched_attention",
                        series.unmatched_attention(series.attention_growth(p.stored_base(as_of, days))))


# -- reports ----------------------------------------------------------------------------------
def _base(spark, root, as_of=DEFAULT_AS_OF, days=10) -> DataFrame:
    return AttentionPipeline(spark, root).stored_base(as_of, days)


def _trends_with_flag(spark, root, as_of=DEFAULT_AS_OF, days=10) -> DataFrame:
    """Semantic trend rows with the structural flag of their base rows."""
    growth = series.attention_growth(_base(spark, root, as_of, days))
    keep = ["is_structural_entity"]
    return series.semantic_trends(series.trend_signals(growth, keep), keep)


def _cross(spark, root, as_of=DEFAULT_AS_OF, days=10) -> DataFrame:
    return series.cross_language_propagation(_base(spark, root, as_of, days))


def _unmatched(spark, root, as_of=DEFAULT_AS_OF, days=10) -> DataFrame:
    return series.unmatched_attention(series.attention_growth(_base(spark, root, as_of, days)))


def attention_over_time(spark: SparkSession, root: str, keys: list[str] | None = None) -> DataFrame:
    """Views per day and for the whole window."""
    return reports.attention_over_time(_base(spark, root), keys)


def attention_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Views and share per language community."""
    return reports.attention_by_language(_base(spark, root))


def attention_by_medium(spark: SparkSession, root: str) -> DataFrame:
    """Mobile against desktop views."""
    return reports.attention_by_medium(_base(spark, root))


def top_entities(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most viewed entities."""
    return reports.top_entities(_base(spark, root), k)


def top_entity_types(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most viewed entity types."""
    return reports.top_entity_types(_base(spark, root), k)


def trending_movers(spark: SparkSession, root: str, k: int = 20, direction: str = "up") -> DataFrame:
    """Entities trending up (or down)."""
    return reports.trending_movers(_trends_with_flag(spark, root), k, direction)


def attention_bursts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Entities with the sharpest momentum bursts."""
    return reports.attention_bursts(_trends_with_flag(spark, root), k)


def attention_anomalies(spark: SparkSession, root: str, z: float = 3.0) -> DataFrame:
    """Entity series days far from their prior baseline."""
    return reports.attention_anomalies(_trends_with_flag(spark, root), z)


def global_stars(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Entities with high share and broad language coverage."""
    return reports.global_stars(_cross(spark, root), k)


def local_stars(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Entities dominating one language but reaching few others."""
    return reports.local_stars(_cross(spark, root), k)


def coverage_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of per-entity mean share and mean coverage."""
    return reports.coverage_correlation(_cross(spark, root))


def unmatched_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched views and pages per language and overall."""
    return reports.unmatched_summary(_unmatched(spark, root))


def unmatched_concentration(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Concentration of unmatched traffic."""
    return reports.unmatched_concentration(_unmatched(spark, root), k)


def trending_unmatched(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Rising unresolved pages."""
    return reports.trending_unmatched(_unmatched(spark, root), k)


def match_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Share of pages and views resolved to an entity."""
    p = AttentionPipeline(spark, root)
    return reports.match_rate(p.fact(as_of, days), p.bridge(), p.languages)


def entity_attention_leaderboard(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10,
                                 k: int = 50) -> DataFrame:
    """Entities drawing the most attention across all languages, before bucketing."""
    return reports.entity_attention_leaderboard(AttentionPipeline(spark, root).stored_daily(as_of, days), k)


def structural_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of matched traffic going to structural pages, per day and language."""
    return reports.structural_traffic_share(AttentionPipeline(spark, root).stored_daily())


def mobile_share_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Share of views from mobile sites, per day and language."""
    return reports.mobile_share_by_language(_base(spark, root))


def namespace_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Namespace page views per language and canonical namespace."""
    p = AttentionPipeline(spark, root)
    return reports.namespace_traffic(p.classified(), p.languages)


def language_spread_timeline(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """First day of each language's attention to each entity."""
    return reports.language_spread_timeline(AttentionPipeline(spark, root).stored_daily(as_of, days))


def resolution_gap_by_wiki(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Unresolved pages and views per wiki code."""
    p = AttentionPipeline(spark, root)
    return reports.resolution_gap_by_wiki(p.fact(as_of, days), p.bridge())


def page_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Views by page type per day and language, with shares."""
    return reports.page_type_mix(_base(spark, root))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Views per language by hour of day, weekdays against weekends."""
    return reports.hourly_profile(AttentionPipeline(spark, root).hourly())


def language_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Which language communities look at the same entities, whatever their size."""
    return reach.language_similarity(AttentionPipeline(spark, root).stored_daily())


def entity_language_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's views per day, language by language in one common order."""
    return reach.entity_language_matrix(AttentionPipeline(spark, root).stored_daily())


def attention_half_life(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Each entity's peak day, and how fast attention rose to it and fell again."""
    return reach.attention_half_life(AttentionPipeline(spark, root).stored_daily(as_of, days), as_of, days)


def language_lead_lag(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Which of every two languages turns to an entity first, and by how many hours."""
    return reach.language_lead_lag(AttentionPipeline(spark, root).hourly(as_of, days))


def attention_change_drivers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """New, vanished, rising and falling keys behind each language's change since the week before."""
    return reach.attention_change_drivers(AttentionPipeline(spark, root).stored_daily(as_of, days), as_of, days)


def class_attention_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Viewed entities and their views for every class, classes above included."""
    p = AttentionPipeline(spark, root)
    items = p.entities(["numeric_id", "type", "instance_of", "subclass_of"])
    return hierarchy.class_attention_rollup(spark, p.stored_daily(), items, p.dimension())


def unmatched_causes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Why each unmatched page stays unmatched, with the items of its name that lack a link to it."""
    p = AttentionPipeline(spark, root)
    items = p.entities(["numeric_id", "type", "sitelinks", *ent.LABEL_FALLBACK])
    return names.unmatched_causes(p.fact(as_of, days), p.bridge(), items)


# -- published marts --------------------------------------------------------------------------
def published_marts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10,
                    threshold: int = rollup.DEFAULT_THRESHOLD) -> DataFrame:
    """Build all marts, make them readable in SQL under their names and report what each name holds."""
    built = marts.build_marts(spark, root, warehouse_dir(spark, root), as_of, days, threshold)
    marts.publish(spark, built)
    return marts.mart_summary(built)


def mart_column_tests(spark: SparkSession, root: str) -> DataFrame:
    """The declared column tests of the fact, the enriched rows and the marts, with their violations."""
    p = AttentionPipeline(spark, root)
    base = p.stored_base()
    growth = series.attention_growth(base)
    tables = {"attention_base": base, "attention_growth": growth, "trend_signals": series.trend_signals(growth),
              "unmatched_attention": series.unmatched_attention(growth),
              "cross_language_propagation": series.cross_language_propagation(base),
              "pageview_fact": p.fact(), "enriched_pageviews": p.enriched()}
    return checks.count_violations(tables, marts.column_tests())


def bi_model_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the base as a star of whole-number keys; returns its facts."""
    return marts.bi_model_export(spark, _base(spark, root), f"{warehouse_dir(spark, root)}/bi_model")


# -- checks -----------------------------------------------------------------------------------
def classification_conservation(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned and classified view totals, reported when they differ."""
    p = AttentionPipeline(spark, root)
    return checks.classification_conservation(p.clean(), p.classified())


def resolution_conservation(spark: SparkSession, root: str) -> DataFrame:
    """Fact and resolved view totals, reported beyond the relative tolerance."""
    p = AttentionPipeline(spark, root)
    return checks.resolution_conservation(p.fact(), p.enriched())


def rollup_conservation(spark: SparkSession, root: str) -> DataFrame:
    """Resolved and base view totals, reported when they differ."""
    p = AttentionPipeline(spark, root)
    return checks.rollup_conservation(p.enriched(), _base(spark, root))


def share_sums(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose cross-language shares do not sum to one."""
    return checks.share_sums(_cross(spark, root))


def structural_matched(spark: SparkSession, root: str) -> DataFrame:
    """Structural base rows that are not matched."""
    return checks.structural_matched(_base(spark, root))


def data_test_suite(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the five data tests over one build; one failing test doesn't stop the others."""
    p = AttentionPipeline(spark, root)
    base = _base(spark, root)

    @cache
    def resolved() -> DataFrame:
        """The views of all resolved hourly rows, stored as one row: two tests compare them."""
        return _stored_mart(spark, root, "resolved_views", checks.total_views(p.enriched()))

    return checks.run_suite(spark, {
        "classification_conservation": lambda: checks.classification_conservation(p.clean(), p.classified()),
        "resolution_conservation": lambda: checks.resolution_conservation(p.fact(), resolved()),
        "rollup_conservation": lambda: checks.rollup_conservation(resolved(), base),
        "share_sums": lambda: checks.share_sums(series.cross_language_propagation(base)),
        "structural_matched": lambda: checks.structural_matched(base),
    })


def column_tests(spark: SparkSession, root: str) -> DataFrame:
    """Declared column tests on inputs and pipeline tables, as violating values."""
    p = AttentionPipeline(spark, root)
    page_types = marts.PAGE_TYPES
    frames = [
        checks.check_not_null(p.clean(), "clean_pageviews", ["wiki", "title", "datehour"]),
        checks.check_not_null(p.entities(["id", "numeric_id", "type"]), "entities", ["id", "numeric_id", "type"]),
        checks.check_unique(p.entities(["id"]), "entities", ["id"]),
        checks.check_not_null(p.languages, "wiki_languages", ["wiki_code", "language_name", "is_mobile"]),
        checks.check_unique(p.languages, "wiki_languages", ["wiki_code"]),
        checks.check_not_null(p.namespaces, "wiki_namespaces", ["namespace_id", "namespace_name", "wiki_code"]),
        checks.check_unique(p.namespaces, "wiki_namespaces", ["wiki_code", "namespace_id"]),
        checks.check_not_null(p.rules, "project_rules", ["pattern", "match_type", "page_type"]),
        checks.check_unique(p.rules, "project_rules", ["pattern"]),
        checks.check_accepted_values(p.rules, "project_rules", "match_type", ["suffix", "prefix"]),
        checks.check_accepted_values(p.rules, "project_rules", "page_type", page_types),
        checks.check_not_null(p.table("structural_roots"), "structural_roots", ["numeric_id"]),
        checks.check_unique(p.table("structural_roots"), "structural_roots", ["numeric_id"]),
        checks.check_not_null(p.bridge(), "sitelink_bridge", ["numeric_id", "wiki_code", "title"]),
        checks.check_unique(p.dimension(), "entity_dimension", ["entity_id"]),
        checks.check_accepted_values(p.dimension(), "entity_dimension", "classification_source",
                                     ["instance_of", "subclass_of", "unclassified"]),
        checks.check_accepted_values(p.classified(), "classify_pageviews", "page_type", page_types),
        checks.check_not_null(p.stored_base(), "attention_base", ["date_id", "analysis_key", "page_type", "daily_views"]),
        checks.check_unique(p.stored_base(), "attention_base",
                            ["date_id", "analysis_key", "language_name", "is_mobile", "page_type"]),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def pageview_freshness(spark: SparkSession, root: str, checked_at="2026-05-01T12:00:00+00:00",
                       warn_after: float = 24, error_after: float = 48) -> DataFrame:
    """Age of the newest hour of the source, graded against warn and error limits."""
    return checks.check_freshness(read_table(spark, root, "pageviews_hourly", ["datehour"]), checked_at,
                                  warn_after, error_after)


# -- audits -----------------------------------------------------------------------------------
def double_classified_wikis(spark: SparkSession, root: str) -> DataFrame:
    """Wiki codes matched by several project rules."""
    p = AttentionPipeline(spark, root)
    return audit.double_classified_wikis(p.clean(), p.rules)


def ambiguous_sitelinks(spark: SparkSession, root: str) -> DataFrame:
    """Pages linked by several items, with the views at stake."""
    p = AttentionPipeline(spark, root)
    return audit.ambiguous_sitelinks(sitelink_bridge(spark, root), p.fact())


def unknown_wiki_codes(spark: SparkSession, root: str) -> DataFrame:
    """Wiki codes with traffic but no language row."""
    p = AttentionPipeline(spark, root)
    return audit.unknown_wiki_codes(p.clean(), p.languages)


def late_pageview_audit(spark: SparkSession, root: str) -> DataFrame:
    """Late arrivals per day, in file order."""
    raw = audit.with_file_position(read_table(spark, root, "pageviews_hourly"))
    return audit.late_pageview_audit(raw)


def source_gaps(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Hours for which the source delivered nothing for a wiki, with the views usually seen then."""
    return audit.source_gaps(scan_pageviews(spark, root, as_of, days), as_of, days)


def sitelink_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Items linked per site and unusable links."""
    return audit.sitelink_coverage(ent.read_entities(spark, root, ["id", "type", "sitelinks"]))


def near_miss_titles(spark: SparkSession, root: str) -> DataFrame:
    """Unresolved pages that light normalisation would resolve."""
    p = AttentionPipeline(spark, root)
    fact, bridge = p.fact(), p.bridge()
    keys = bridge.select(F.col("wiki_code").alias("_w"), F.col("title").alias("_t")).distinct()
    from heedline.functions.columns import base_wiki
    unmatched = fact.join(keys, (base_wiki("wiki") == F.col("_w")) & (F.col("title") == F.col("_t")), "left_anti")
    return audit.near_miss_titles(unmatched, bridge)


# -- approximate ------------------------------------------------------------------------------
def approx_distinct_pages(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct pages per day and wiki over thirty days."""
    return approx.approx_distinct_pages(AttentionPipeline(spark, root).clean(days=30))


def approx_daily_view_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate view percentiles per language and day."""
    p = AttentionPipeline(spark, root)
    return approx.approx_daily_view_quantiles(resolve.attach_language(p.clean(), p.languages))


def approx_heavy_titles(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The heaviest pages over the window."""
    return approx.approx_heavy_titles(AttentionPipeline(spark, root).clean(), k)


# -- lookups ----------------------------------------------------------------------------------
def language_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Language lookup from the stored site-matrix payload."""
    return payload_lookups.language_dimension(read_table(spark, root, "site_payloads"))


def namespace_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Namespace lookup from the stored site-info payloads."""
    return payload_lookups.namespace_dimension(read_table(spark, root, "site_payloads"))


def lookup_refresh_impact(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Page views that rebuilt lookups would read differently; the tables in use stay as they are."""
    p = AttentionPipeline(spark, root)
    return refresh.lookup_refresh_impact(p.clean(as_of, days), p.languages, p.namespaces, language_dimension(spark, root),
                                         namespace_dimension(spark, root))


# -- job telemetry ----------------------------------------------------------------------------
def _jobs(spark, root) -> DataFrame:
    return read_table(spark, root, "query_jobs")


def _attributed(spark, root, principal=joblog.DEFAULT_PRINCIPAL) -> DataFrame:
    return joblog.attribute_jobs(joblog.normalise_jobs(_jobs(spark, root), principal))


def job_history(spark: SparkSession, root: str, principal: str = joblog.DEFAULT_PRINCIPAL) -> DataFrame:
    """Normalised jobs of one identity, newest first."""
    return joblog.job_history(_jobs(spark, root), principal)


def job_log_events(spark: SparkSession, root: str, emitted_at="2026-05-01T00:00:00+00:00") -> DataFrame:
    """One JSON log event per job, written as JSON lines."""
    history = joblog.normalise_jobs(_jobs(spark, root)).select(*joblog.HISTORY_COLUMNS)
    path = store_dir(spark, root, "job_log_events")
    joblog.job_log_events(history, emitted_at).write.mode("overwrite").json(path)
    return spark.read.schema("job_id STRING, timestamp_ms BIGINT, message STRING").json(path)


def attribute_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Jobs attributed to pipeline models."""
    return _attributed(spark, root)


def job_metrics(spark: SparkSession, root: str, run_id: str = "run-20260501-000000") -> DataFrame:
    """Metric points per attributed job."""
    return joblog.job_metrics(_attributed(spark, root), run_id)


def _history_and_attributed(spark, root):
    history = joblog.normalise_jobs(_jobs(spark, root))
    return history, joblog.attribute_jobs(history)


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Run points for every scheduled run in the container logs."""
    history, attributed = _history_and_attributed(spark, root)
    return joblog.run_metrics(history, read_table(spark, root, "container_logs"), attributed)


def usage_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily usage per asset and overall."""
    return joblog.usage_rollup(_attributed(spark, root))


def scan_cost(spark: SparkSession, root: str) -> DataFrame:
    """Scan cost per day and asset, and the daily headline."""
    return joblog.scan_cost(joblog.usage_rollup(_attributed(spark, root)))


def total_cost(spark: SparkSession, root: str) -> DataFrame:
    """Daily total spend."""
    return joblog.total_cost(read_table(spark, root, "cost_samples"), _attributed(spark, root))


def run_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of successful runs per day."""
    return joblog.run_success_rate(run_metrics(spark, root))


def asset_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of successful attributed jobs per day and model asset."""
    return joblog.asset_success_rate(_attributed(spark, root))


def alarm_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """The four operational alarms over April 2026."""
    return joblog.evaluate_alarms(spark, run_metrics(spark, root), job_metrics(spark, root))


def successful_run_lines(spark: SparkSession, root: str) -> DataFrame:
    """Log lines reporting zero errors, newest first."""
    return joblog.successful_run_lines(read_table(spark, root, "container_logs"))


def budget_breaches(spark: SparkSession, root: str, limit_usd: float = 10.0) -> DataFrame:
    """Months exceeding 50, 100 or 150 percent of the budget."""
    return joblog.budget_breaches(read_table(spark, root, "cost_samples"), limit_usd)


def failure_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Failed jobs per asset and error reason."""
    history, attributed = _history_and_attributed(spark, root)
    return joblog.failure_breakdown(attributed, history)


def run_duration_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each model asset's daily job duration against its median of the seven days before."""
    return joblog.run_duration_trend(_attributed(spark, root))


def run_log_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Builds per day and model asset by the runner's log and by job telemetry, side by side."""
    return joblog.run_log_reconciliation(read_table(spark, root, "container_logs"), _attributed(spark, root))


def asset_cost_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Assets ranked by scan cost over the whole history."""
    return joblog.asset_cost_ranking(_attributed(spark, root))


def service_charge_windows(spark: SparkSession, root: str) -> DataFrame:
    """Highest charge per service and six-hour window."""
    return joblog.service_charge_windows(read_table(spark, root, "cost_samples"))


# -- incremental ------------------------------------------------------------------------------
def incremental_slice(spark: SparkSession, root: str, target_max_hour="2026-04-25T17:00:00+00:00",
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw rows an incremental run must reprocess."""
    raw = read_table(spark, root, "pageviews_hourly")
    return incremental.incremental_slice(raw, target_max_hour, as_of).select("wiki", "title", "views", "datehour")


def fact_upsert(spark: SparkSession, root: str, split="2026-04-20T00:00:00+00:00",
                fresh_from="2026-04-19T23:00:00+00:00", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge fresh fact groups into a stored fact built up to ``split``; only newer hours are taken."""
    p = AttentionPipeline(spark, root)
    fact = p.fact(as_of, 30)
    path = store_dir(spark, root, "fact_upsert", uuid.uuid4().hex, "fact_pageviews")
    target = incremental.summed_fact(fact.where(F.col("datehour") < F.lit(split).cast("timestamp")))
    incremental.upsert_fact(spark, path, target)
    fresh = incremental.summed_fact(fact.where(F.col("datehour") >= F.lit(fresh_from).cast("timestamp")))
    incremental.upsert_fact(spark, path, fresh)
    return incremental.read_fact(spark, path)


# -- scheduled jobs ---------------------------------------------------------------------------
def _job_dir(spark, root, name):
    """A new folder for each run, so that a run never overwrites what an earlier result still reads."""
    return store_dir(spark, root, "jobs", name, uuid.uuid4().hex)


def entity_snapshot_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Store the prepared entity tables; returns the entity dimension."""
    return scheduled.entity_snapshot_prepare(spark, root, warehouse_dir(spark, root))


def daily_attention_build(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled daily build; returns the stored base."""
    return scheduled.daily_attention_build(spark, root, warehouse_dir(spark, root))


def attention_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of the base for April 2026."""
    return scheduled.attention_backfill(spark, root, warehouse_dir(spark, root))


def lookup_seed_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh of the language and namespace lookups."""
    return scheduled.lookup_seed_refresh(spark, root, _job_dir(spark, root, "lookups"))


def pageview_fact_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Thirty daily incremental fact loads into an empty table."""
    return scheduled.pageview_fact_incremental(spark, root, _job_dir(spark, root, "fact"))


def job_telemetry_collect(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry of one scheduled run."""
    return scheduled.job_telemetry_collect(spark, root, _job_dir(spark, root, "telemetry"))


def pageview_stream_daily(spark: SparkSession, root: str) -> DataFrame:
    """Running daily totals per page from a stream of hourly views."""
    return streams.pageview_stream_daily(spark, root, _job_dir(spark, root, "stream_daily"))


def pageview_stream_fact_merge(spark: SparkSession, root: str) -> DataFrame:
    """Streaming upsert of hourly views into the fact table."""
    return streams.pageview_stream_fact_merge(spark, root, _job_dir(spark, root, "stream_fact"))


def attention_live(spark: SparkSession, root: str) -> DataFrame:
    """The attention base kept current by a stream of hourly views, for every day that it holds."""
    return streams.attention_live(spark, root, _job_dir(spark, root, "attention_live"))


def job_stream_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Streaming per-job metric points."""
    return streams.job_stream_metrics(spark, root, _job_dir(spark, root, "stream_jobs"))
