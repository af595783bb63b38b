"""Entity snapshot: items, the sitelink bridge and the entity dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedline.functions.columns import wiki_code_of_site
from heedline.operators.sizing import broadcast_if_bounded
from heedline.sources.schemas import ENTITY_LABEL_COLUMNS
from heedline.sources.tables import read_table, ts_lit

# The used-type label table is broadcast up to this many rows (one per class that is
# some item's first type); beyond it the join shuffles with adaptive skew splitting.
TYPE_LABELS_MAX_ROWS = 1_000_000
ITEM_COLUMNS = ["id", "numeric_id", *ENTITY_LABEL_COLUMNS, "instance_of", "subclass_of", "sitelinks", "type"]
LABEL_FALLBACK = ["en_label", "fr_label", "de_label", "es_label", "ja_label"]


def read_entities(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The entity snapshot, reading only ``columns`` (nested fields are pruned by the scan)."""
    return read_table(spark, root, "entities", columns or ITEM_COLUMNS)


def items_only(entities: DataFrame) -> DataFrame:
    """Keep ``type = 'item'``: properties reuse item numbers."""
    return entities.where(F.col("type") == "item")


def entity_items(entities: DataFrame, loaded_at) -> DataFrame:
    """Items with the five languages' labels and titles, type arrays and sitelinks, stamped."""
    return (items_only(entities)
            .select(*ITEM_COLUMNS)
            .withColumn("first_seen_in_pipeline", ts_lit(loaded_at)))


def sitelink_bridge(items: DataFrame) -> DataFrame:
    """(wiki code, page title) → entity number, one row per usable sitelink.

    ``wiki_code`` is the site with every ``wiki`` removed; the title used for
    matching is the encoded one.  No deduplication: two items linking one
    page give two rows.
    """
    return (items_only(items)
            .where(F.col("numeric_id").isNotNull())
            .select("numeric_id", F.explode("sitelinks").alias("s"))
            .where(F.col("s.encoded").isNotNull())
            .select("numeric_id",
                    wiki_code_of_site("s.site").alias("wiki_code"),
                    F.col("s.site").alias("site"),
                    F.col("s.title").alias("title_raw"),
                    F.col("s.encoded").alias("title")))



def entity_dimension(items: DataFrame, structural: DataFrame) -> DataFrame:
    """One row per item: label by language fallback, first type, its source, structural flag.

    The structural flag is a left join against the distinct structural ids
    (both sides are unique per id, so the shuffle join has no skew).
    """
    first_io = F.get("instance_of", 0).getField("numeric_id")
    first_sc = F.get("subclass_of", 0).getField("numeric_id")
    flags = structural.select(F.col("numeric_id").alias("_sid")).distinct().withColumn("_s", F.lit(True))
    base = items_only(items).where(F.col("numeric_id").isNotNull())
    return (base.join(flags, base["numeric_id"] == flags["_sid"], "left")
            .select(F.col("id").alias("entity_id"),
                    "numeric_id",
                    "en_wiki",
                    F.coalesce(*[F.col(c) for c in LABEL_FALLBACK], F.col("id")).alias("entity_label"),
                    F.col("_s").isNotNull().alias("is_structural"),
                    F.coalesce(first_io, first_sc).alias("first_instance_of_id"),
                    F.when(first_io.isNotNull(), "instance_of")
                     .when(first_sc.isNotNull(), "subclass_of")
                     .otherwise("unclassified").alias("classification_source"),
                    "instance_of",
                    "first_seen_in_pipeline"))


def type_labels(dimension: DataFrame) -> DataFrame:
    """Label of every class used as some entity's first type: (type_id, type_label).

    The distinct first-type ids are far fewer than entities, so this is a
    small table even though one class types a third of all items.
    """
    used = dimension.select(F.col("first_instance_of_id").alias("type_id")).where("type_id IS NOT NULL").distinct()
    labels = dimension.select(F.col("numeric_id").alias("type_id"), F.col("entity_label").alias("type_label"))
    return used.join(labels, "type_id")


def lowest_id_bridge(bridge: DataFrame) -> DataFrame:
    """One bridge row per (wiki code, title): the lowest entity number wins.

    An alternative to counting a page once per linked item.
    """
    return (bridge.groupBy("wiki_code", "title")
            .agg(F.min("numeric_id").alias("numeric_id"),
                 F.min_by("site", "numeric_id").alias("site"), F.min_by("title_raw", "numeric_id").alias("title_raw"))
            .select("numeric_id", "wiki_code", "site", "title_raw", "title"))


def page_links(bridge: DataFrame) -> DataFrame:
    """The bridge's columns that pages are resolved with: wiki code, title and entity number."""
    return bridge.select(F.col("wiki_code").alias("_b_wiki"), F.col("title").alias("_b_title"), "numeric_id")


def entity_labels(dimension: DataFrame) -> DataFrame:
    """Each entity's first type, label, type label and structural flag.

    The type-label join is on the hot first-type key; its right side is one row
    per used class, joined by broadcast when the measured size allows and
    otherwise by a skew-split shuffle join.
    """
    dim = dimension.select("numeric_id", "first_instance_of_id", "entity_label", "is_structural")
    labels = broadcast_if_bounded(type_labels(dimension), TYPE_LABELS_MAX_ROWS)
    return (dim.join(labels, dim["first_instance_of_id"] == labels["type_id"], "left")
            .select("numeric_id", "first_instance_of_id", "entity_label",
                    F.coalesce("type_label", F.lit("unclassified")).alias("entity_type_label"),
                    F.coalesce("is_structural", F.lit(False)).alias("is_structural_entity")))


def entity_side(bridge: DataFrame, labels: DataFrame) -> DataFrame:
    """The page links with each entity's labels and flag pre-joined, so that hourly rows are shuffled once to resolve them.

    ``labels`` are those of ``entity_labels`` or the entity dimension that they are made from.
    """
    if "entity_type_label" not in labels.columns:
        labels = entity_labels(labels)
    return page_links(bridge).join(labels, "numeric_id", "left")
