"""Marts for people who query them: published under fixed names, tested column by column, exported for dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedline.functions.scan import dense_keys
from heedline.operators import pageviews, resolve, rollup, series
from heedline.operators import entities as ent
from heedline.operators.checks import accepted, not_null
from heedline.plans.pipeline import DEFAULT_LOADED_AT, entity_tables
from heedline.session import ensure_utc
from heedline.sources.builds import Build
from heedline.sources.tables import DEFAULT_AS_OF, read_table, scan_pageviews

#: The page types that classification can give a row.
PAGE_TYPES = ["article", "namespace", "wikiquote", "wiktionary", "mediawiki", "wikisource", "wikibooks", "wikiversity",
              "wikivoyage", "wikinews", "donation", "commons", "wikispecies", "portal"]


def column_tests() -> dict:
    """The column tests declared for the fact, the enriched rows and the marts.

    Rows without an entity have no ``entity_label``, so that test reports them.
    """
    keyed = not_null("analysis_key", "daily_views")
    return {
        "attention_base": not_null("date_id", "analysis_key", "language_name", "is_mobile", "page_type", "is_matched",
                                   "is_structural_entity", "daily_views"),
        "attention_growth": keyed, "trend_signals": keyed, "unmatched_attention": keyed, "cross_language_propagation": keyed,
        "pageview_fact": (not_null("wiki", "title", "views", "datehour", "page_type", "pageview_id")
                          + accepted("page_type", PAGE_TYPES)),
        "enriched_pageviews": (not_null("pageview_id", "wiki", "title", "views", "page_type", "is_matched", "entity_label",
                                        "entity_type_label")
                               + accepted("page_type", PAGE_TYPES) + accepted("is_matched", [True, False])),
    }


def build_marts(spark: SparkSession, root: str, out: str, as_of=DEFAULT_AS_OF, days: int = 10,
                threshold: int = rollup.DEFAULT_THRESHOLD, loaded_at=DEFAULT_LOADED_AT) -> dict[str, DataFrame]:
    """Build and store all marts of one window under ``out``, each from the stored one before it.

    They replace those of the build before at once.  Returns the stored tables by name.
    """
    ensure_utc(spark)
    prepared = entity_tables(spark, root, loaded_at, out)
    bridge, labels = spark.read.parquet(prepared["bridge"]), spark.read.parquet(prepared["entity_labels"])
    languages = read_table(spark, root, "wiki_languages")
    build = Build(spark, f"{out}/marts")
    fact = build.write("pageview_fact", pageviews.build_fact(
        scan_pageviews(spark, root, as_of, days), read_table(spark, root, "project_rules"), read_table(spark, root, "wiki_namespaces")))
    base = build.write("attention_base", rollup.bucket_long_tail(
        resolve.daily_attention(fact, languages, ent.page_links(bridge), labels), threshold))
    growth = build.write("attention_growth", series.attention_growth(base))
    signals = build.write("trend_signals", series.trend_signals(growth))
    marts = {
        "attention_base": base, "attention_growth": growth, "trend_signals": signals,
        "semantic_trends": build.write("semantic_trends", series.semantic_trends(signals)),
        "cross_language_propagation": build.write("cross_language_propagation", series.cross_language_propagation(base)),
        "unmatched_attention": build.write("unmatched_attention", series.unmatched_attention(growth)),
        "pageview_fact": fact,
        "enriched_pageviews": build.write("enriched_pageviews", resolve.enrich_pageviews(
            fact, languages, ent.entity_side(bridge, labels))),
        "entity_dimension": build.write("entity_dimension", spark.read.parquet(prepared["dimension"])),
    }
    build.finish()
    return marts


def publish(spark: SparkSession, marts: dict[str, DataFrame], folder: str | None = None, database: str | None = None) -> None:
    """Make stored tables readable in SQL under their names, in place of what the names held before.

    The session's own names are temporary.  With ``database`` the names are views of that database on the tables
    in ``folder``, which other sessions can read, too.
    """
    for name, table in marts.items():
        if database is None:
            table.createOrReplaceTempView(name)
        else:
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{folder}/{name}`")


def mart_summary(marts: dict[str, DataFrame]) -> DataFrame:
    """Per table its rows, the first and last day that it covers and its views; one pass over two columns of each."""
    def described(name: str, table: DataFrame) -> DataFrame:
        if "daily_views" in table.columns:
            day, views = F.col("date_id"), F.sum("daily_views")
        elif "datehour" in table.columns:
            day, views = F.to_date("datehour"), F.sum("views")
        else:
            day, views = F.lit(None).cast("date"), F.lit(None)
        return table.agg(F.count("*").alias("row_count"), F.min(day).alias("first_date"), F.max(day).alias("last_date"),
                         views.cast("bigint").alias("total_views")).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionAll, (described(name, table) for name, table in marts.items()))


ENTITY_COLUMNS = ["analysis_key", "entity_label", "entity_type_label", "is_matched", "is_structural_entity"]


def bi_model_export(spark: SparkSession, base: DataFrame, out: str) -> DataFrame:
    """Store the base as a star: ``facts`` with whole-number keys in place of text, ``entities`` and ``languages``.

    Keys count from 1 in the order of the values, NULL first, so the same base gives
    the same keys.  Joining the three tables gives the base back.  They replace
    those of the export before.  Returns the facts.
    """
    build = Build(spark, out)
    entities = build.write("entities", dense_keys(base, ENTITY_COLUMNS, "entity_key"))
    languages = build.write("languages", dense_keys(base, ["language_name"], "language_key"))
    same = lambda table, columns: reduce(lambda a, b: a & b, (base[c].eqNullSafe(table[c]) for c in columns))
    facts = build.write("facts", base.join(entities, same(entities, ENTITY_COLUMNS)).join(languages, same(languages, ["language_name"]))
                        .select("date_id", "entity_key", "language_key", "is_mobile", "page_type", "daily_views"))
    build.finish()
    return facts
