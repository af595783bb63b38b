"""Class-graph traversal: subclass closure, class depth, structural set and cycles.

The class graph is walked with a frontier loop: each round joins the newest
frontier to the (cached) edge list and removes ids already visited.  Every
round's frontier is checkpointed to the cluster's shared checkpoint folder,
which cuts lineage so the plan stays flat however deep the graph is, and
keeps the job restartable after an executor loss.  Cycles terminate the loop
naturally because visited ids are never revisited.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedline.operators.entities import items_only
from heedline.operators.sizing import broadcast_if_bounded
from heedline.session import checkpoint_dir

# Frontiers and visited sets up to this many ids (counted each round) are broadcast,
# so a round shuffles only the new level's aggregation.
MAX_BROADCAST_FRONTIER = 1_000_000


def subclass_edges(entities: DataFrame) -> DataFrame:
    """(child, parent) for every ``subclass_of`` link of every item."""
    return (items_only(entities)
            .where(F.col("numeric_id").isNotNull())
            .select(F.col("numeric_id").alias("child"), F.explode("subclass_of").alias("p"))
            .select("child", F.col("p.numeric_id").alias("parent"))
            .where(F.col("parent").isNotNull()))


def instance_edges(entities: DataFrame) -> DataFrame:
    """(item, class) for every ``instance_of`` link of every item."""
    return (items_only(entities)
            .where(F.col("numeric_id").isNotNull())
            .select(F.col("numeric_id").alias("child"), F.explode("instance_of").alias("p"))
            .select("child", F.col("p.numeric_id").alias("parent"))
            .where(F.col("parent").isNotNull()))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def class_levels(spark: SparkSession, edges: DataFrame, roots: DataFrame,
                 max_depth: int | None = None) -> DataFrame:
    """Breadth-first levels below the roots over reversed subclass edges.

    Returns (numeric_id, depth, nearest_root): every id from which a root is
    reachable, its fewest steps to a root and the smallest root reached at
    that depth.  Roots have depth 0 even without an entity row.
    """
    checkpoint_dir(spark)  # fail early without a shared checkpoint folder
    edges = edges.select("child", "parent").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    level = (roots.where(F.col("numeric_id").isNotNull())
             .groupBy("numeric_id").agg(F.lit(0).alias("depth"))
             .select("numeric_id", "depth", F.col("numeric_id").alias("nearest_root"))
             .checkpoint())
    levels = [level]
    frontier = level
    visited = level.count()
    depth = 0
    while True:
        depth += 1
        if max_depth is not None and depth > max_depth:
            raise RuntimeError(f"class graph deeper than {max_depth} levels")
        seen = _union([lv.select("numeric_id") for lv in levels])
        if visited <= MAX_BROADCAST_FRONTIER:
            seen = F.broadcast(seen)
        step = (edges.join(frontier.select(F.col("numeric_id").alias("parent"), "nearest_root"), "parent")
                .groupBy(F.col("child").alias("numeric_id"))
                .agg(F.min("nearest_root").alias("nearest_root"))
                .join(seen, "numeric_id", "left_anti")
                .select("numeric_id", F.lit(depth).alias("depth"), "nearest_root"))
        level = step.checkpoint()
        size = level.count()
        if size == 0:
            break
        levels.append(level)
        visited += size
        # A frontier of checked size is broadcast so the edge list is not shuffled each round.
        frontier = F.broadcast(level) if size <= MAX_BROADCAST_FRONTIER else level
    edges.unpersist()
    return _union(levels)


def subclass_closure(spark: SparkSession, entities: DataFrame, roots: DataFrame) -> DataFrame:
    """The roots plus every id reaching one through subclass links, at any depth."""
    return class_levels(spark, subclass_edges(entities), roots).select("numeric_id")


def structural_entities(entities: DataFrame, closure: DataFrame) -> DataFrame:
    """Closure ids plus items typed by, or directly subclassing, a closure class (one hop).

    The closure is broadcast when its checked size allows, so the hot class
    that types a third of all items causes no skewed shuffle partition.
    """
    classes = broadcast_if_bounded(closure.select(F.col("numeric_id").alias("parent")), MAX_BROADCAST_FRONTIER)
    members = (instance_edges(entities).unionByName(subclass_edges(entities))
               .join(classes, "parent", "left_semi")
               .select(F.col("child").alias("numeric_id")))
    return members.unionByName(closure.select("numeric_id")).distinct()


def strongly_connected_cycles(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Ids lying on a directed cycle, grouped by strongly connected component.

    Forward–backward colouring: trim ids that cannot lie on a cycle, give
    every id the smallest id that reaches it (forward min-label propagation),
    then each colour's pivot collects the ids it reaches backwards within that
    colour; those form the pivot's component.  Settled ids are removed and the
    rest is coloured again.  Every round is a join plus an aggregation, and
    each intermediate result is checkpointed to cut lineage.

    Returns (numeric_id, component_id, component_size); a component of one id
    appears only when the id links to itself.
    """
    checkpoint_dir(spark)
    e = edges.select(F.col("child").alias("src"), F.col("parent").alias("dst")).distinct().checkpoint()
    self_loops = e.where(F.col("src") == F.col("dst")).select(F.col("src").alias("numeric_id")).distinct()
    e = e.where(F.col("src") != F.col("dst"))
    e = _trim(e).checkpoint()
    found = []
    while not e.isEmpty():
        nodes = e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id"))).distinct()
        colour = _propagate_min(nodes, e).checkpoint()
        # Backward reach from each pivot (id == colour) over edges inside one colour.
        ce = (e.join(colour.select(F.col("id").alias("src"), F.col("label").alias("c_src")), "src")
               .join(colour.select(F.col("id").alias("dst"), F.col("label").alias("c_dst")), "dst")
               .where(F.col("c_src") == F.col("c_dst"))
               .select("src", "dst", F.col("c_src").alias("colour"))).checkpoint()
        reached = colour.where(F.col("id") == F.col("label")).select("id", F.col("label").alias("colour"))
        frontier = reached
        while True:
            nxt = (ce.join(frontier.select(F.col("id").alias("dst"), "colour"), ["dst", "colour"])
                     .select(F.col("src").alias("id"), "colour").distinct()
                     .join(reached.select("id"), "id", "left_anti")).checkpoint()
            if nxt.isEmpty():
                break
            reached = reached.unionByName(nxt).checkpoint()
            frontier = nxt
        comp = reached.checkpoint()
        found.append(comp)
        settled = comp.select("id")
        e = _trim(e.join(settled.select(F.col("id").alias("src")), "src", "left_anti")
                   .join(settled.select(F.col("id").alias("dst")), "dst", "left_anti")).checkpoint()
    if found:
        comps = _union(found)
        sized = (comps.groupBy("colour").agg(F.count("*").alias("component_size"),
                                             F.min("id").alias("component_id")))
        multi = (comps.join(sized, "colour").where(F.col("component_size") > 1)
                 .select(F.col("id").alias("numeric_id"), "component_id", "component_size"))
        in_multi = multi.select("numeric_id")
    else:
        multi = spark.createDataFrame([], "numeric_id BIGINT, component_id BIGINT, component_size BIGINT")
        in_multi = multi.select("numeric_id")
    singles = (self_loops.join(in_multi, "numeric_id", "left_anti")
               .select("numeric_id", F.col("numeric_id").alias("component_id"),
                       F.lit(1).cast("bigint").alias("component_size")))
    return multi.unionByName(singles)


def _trim(e: DataFrame) -> DataFrame:
    """Drop edges touching ids with no incoming or no outgoing edge, repeatedly.

    Such ids cannot lie on a cycle.  The loop stops when a round removes
    nothing.
    """
    prev = e.count()
    while prev:
        has_in = e.select(F.col("dst").alias("id")).distinct()
        has_out = e.select(F.col("src").alias("id")).distinct()
        both = has_in.join(has_out, "id")
        e = (e.join(both.select(F.col("id").alias("src")), "src", "left_semi")
              .join(both.select(F.col("id").alias("dst")), "dst", "left_semi")).checkpoint()
        n = e.count()
        if n == prev:
            break
        prev = n
    return e


def _propagate_min(nodes: DataFrame, e: DataFrame) -> DataFrame:
    """label(v) = smallest id from which v is reachable (v included)."""
    label = nodes.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        pushed = (e.join(label.select(F.col("id").alias("src"), "label"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("pushed")))
        nxt = (label.join(pushed, "id", "left")
               .select("id", F.least("label", F.coalesce("pushed", "label")).alias("label"),
                       (F.coalesce("pushed", "label") < F.col("label")).alias("changed"))).checkpoint()
        if nxt.where("changed").isEmpty():
            return nxt.select("id", "label")
        label = nxt.select("id", "label")
