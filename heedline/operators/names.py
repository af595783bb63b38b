"""Names of entities, and why pages stay unmatched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedline.functions.columns import base_wiki, strip_ws
from heedline.operators.entities import LABEL_FALLBACK, items_only


def plain_name(text: Column) -> Column:
    """A page title or label as compared: underscores as spaces, no white space at the ends."""
    return strip_ws(F.translate(text, "_", " "))


def entity_names(entities: DataFrame) -> DataFrame:
    """(name, numeric_id), each pair once: every label and linked page title of every item."""
    titles = F.coalesce(F.transform("sitelinks", lambda link: link["title"]), F.array().cast("array<string>"))
    names = F.explode(F.concat(F.array(*LABEL_FALLBACK), titles))
    return (items_only(entities).where(F.col("numeric_id").isNotNull()).select("numeric_id", names.alias("name"))
            .select(plain_name(F.col("name")).alias("name"), "numeric_id").where("name <> ''").distinct())


def unmatched_causes(fact: DataFrame, bridge: DataFrame, entities: DataFrame) -> DataFrame:
    """Every page that no sitelink resolves, with its views and why.

    ``non_article`` pages can't be expected to match; ``unlinked_entity`` pages are
    called like the items in ``numeric_ids``, so a sitelink is missing; the rest
    is ``no_entity``.  Pages are summed before any join, and of all names only those
    that some page has are gathered.
    """
    views = F.coalesce(F.sum("views"), F.lit(0)).alias("views")
    pages = fact.groupBy("wiki", "title", "page_type").agg(views)
    linked = bridge.select(F.col("wiki_code").alias("_wiki"), F.col("title").alias("_title"))
    article = F.col("page_type") == "article"
    missed = (pages.join(linked, (base_wiki("wiki") == F.col("_wiki")) & (F.col("title") == F.col("_title")), "left_anti")
              .withColumn("name", F.when(article, plain_name(F.col("title")))).checkpoint())
    named = (entity_names(entities).join(missed.select("name"), "name", "left_semi")
             .groupBy("name").agg(F.sort_array(F.collect_set("numeric_id")).alias("found")))
    cause = F.when(~article, "non_article").when(F.col("found").isNotNull(), "unlinked_entity").otherwise("no_entity")
    return (missed.join(named, "name", "left")
            .select("wiki", "title", "page_type", "views", cause.alias("cause"),
                    F.coalesce("found", F.array().cast("array<bigint>")).alias("numeric_ids")))
