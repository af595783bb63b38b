"""What a refresh of the lookup tables would change, before it goes live."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedline.functions.columns import base_wiki, title_prefix
from heedline.operators.pageviews import namespace_lookup, title_in_namespace
from heedline.operators.resolve import OTHER_LANGUAGE
from heedline.operators.sizing import broadcast_if_bounded


def _changed(today: DataFrame, refreshed: DataFrame, keys: list[str], value, missing=None) -> DataFrame:
    """The keys to which the two tables give different sets of values, with both sets (``missing`` where there are no rows)."""
    values = lambda table, name: table.groupBy(*keys).agg(F.array_sort(F.collect_set(value)).alias(name))
    both = values(today, "today").join(values(refreshed, "refreshed"), keys, "full")
    if missing is not None:
        both = both.withColumns({name: F.coalesce(name, F.array(missing)) for name in ("today", "refreshed")})
    return both.where(~F.col("today").eqNullSafe(F.col("refreshed")))


def lookup_refresh_impact(clean: DataFrame, languages: DataFrame, namespaces: DataFrame, new_languages: DataFrame,
                          new_namespaces: DataFrame) -> DataFrame:
    """Pages and views that refreshed lookups would assign to another language, classify or title differently.

    Only lookup entries that change are joined to the views, in the tasks that read
    them; rows that no change concerns are dropped there.  A row counts once for
    ``language``, and once for ``namespace`` (only one of the readings finds one) or
    ``title`` (both do, but spell the page differently).
    """
    name, mobile = F.coalesce("language_name", F.lit(OTHER_LANGUAGE)), F.coalesce("is_mobile", F.lit(False))
    unknown = F.struct(F.lit(OTHER_LANGUAGE).alias("name"), F.lit(False).alias("mobile"))
    codes = _changed(languages, new_languages, ["wiki_code"], F.struct(name.alias("name"), mobile.alias("mobile")), unknown)
    spaces = _changed(namespace_lookup(namespaces), namespace_lookup(new_namespaces), ["_ns_wiki", "_ns_key"],
                      F.coalesce("_ns_canonical", F.lit("")))
    rows = (clean.select("wiki", "title", "views")
            .join(broadcast_if_bounded(codes.select("wiki_code")), F.col("wiki") == F.col("wiki_code"), "left")
            .join(broadcast_if_bounded(spaces), (base_wiki("wiki") == F.col("_ns_wiki"))
                  & (F.lower(title_prefix("title")) == F.col("_ns_key")), "left")
            .where(F.col("wiki_code").isNotNull() | F.col("_ns_wiki").isNotNull()))
    titles = lambda names: F.array_sort(F.array_distinct(F.transform(
        names, lambda n: F.when(n == "", F.col("title")).otherwise(title_in_namespace(n)))))
    one_sided = F.col("today").isNull() | F.col("refreshed").isNull()
    changes = F.array(F.when(F.col("wiki_code").isNotNull(), "language"),
                      F.when(F.col("_ns_wiki").isNotNull() & one_sided, "namespace")
                      .when(titles("today") != titles("refreshed"), "title"))
    return (rows.select("wiki", "title", "views", F.explode(F.array_compact(changes)).alias("change"))
            .groupBy("wiki", "change", "title").agg(F.coalesce(F.sum("views"), F.lit(0)).alias("views"))
            .groupBy("wiki", "change").agg(F.count("*").alias("pages"), F.sum("views").alias("views")))
