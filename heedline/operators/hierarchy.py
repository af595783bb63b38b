"""Attention rolled up along the class hierarchy, from narrow types to the broadest ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedline.operators.entities import items_only
from heedline.operators.graph import MAX_BROADCAST_FRONTIER, subclass_edges
from heedline.operators.sizing import broadcast_if_bounded
from heedline.session import checkpoint_dir


def class_ancestors(spark: SparkSession, edges: DataFrame, classes: DataFrame) -> DataFrame:
    """(class_id, ancestor_id) for each of ``classes`` (class_id): itself and every class above it, each once.

    ``edges`` are the (child, parent) links.  Each round goes one link up from the
    pairs that were new in the round before, so cycles and several ways to
    one class end by themselves.
    """
    checkpoint_dir(spark)
    edges = broadcast_if_bounded(edges.select("child", "parent").distinct().checkpoint(), MAX_BROADCAST_FRONTIER)
    new = classes.where("class_id IS NOT NULL").select("class_id", F.col("class_id").alias("ancestor_id")).distinct().checkpoint()
    found = [new]
    while not new.isEmpty():
        up = (new.join(edges, F.col("ancestor_id") == F.col("child"))
              .select("class_id", F.col("parent").alias("ancestor_id")).distinct())
        new = up.join(reduce(DataFrame.unionAll, found), ["class_id", "ancestor_id"], "left_anti").checkpoint()
        found.append(new)
    return reduce(DataFrame.unionAll, found)


def class_attention_rollup(spark: SparkSession, daily: DataFrame, entities: DataFrame, dimension: DataFrame) -> DataFrame:
    """For every class, how many viewed entities belong to it at any depth, and their views.

    Entities with the same types share all their classes, so they are summed to
    one row for each combination of types before any class above is looked up.  A
    combination counts once for a class, however many ways lead there.
    """
    viewed = (daily.where(F.col("analysis_key").startswith("E:")).groupBy("analysis_key")
              .agg(F.coalesce(F.sum("daily_views"), F.lit(0)).alias("views"))
              .select(F.expr("CAST(substr(analysis_key, 3) AS BIGINT)").alias("numeric_id"), "views"))
    ids = F.filter(F.transform("instance_of", lambda c: c["numeric_id"]), lambda c: c.isNotNull())
    types = items_only(entities).select("numeric_id", F.array_sort(F.array_distinct(ids)).alias("types")).where(F.size("types") > 0)
    combined = (viewed.join(types, "numeric_id").groupBy("types").agg(F.count("*").alias("entities"), F.sum("views").alias("views"))
                .withColumn("combination", F.monotonically_increasing_id()).checkpoint())
    members = combined.select("combination", "entities", "views", F.explode("types").alias("class_id"))
    above = class_ancestors(spark, subclass_edges(entities), members.select("class_id"))
    totals = (members.join(above, "class_id").select("combination", "ancestor_id", "entities", "views").distinct()
              .groupBy("ancestor_id").agg(F.sum("entities").alias("entities"), F.sum("views").alias("views")))
    labels = dimension.select("numeric_id", F.col("entity_label").alias("class_label"))
    return (totals.join(labels, F.col("ancestor_id") == F.col("numeric_id"), "left")
            .select(F.col("ancestor_id").alias("class_id"), "class_label", "entities", "views"))
