"""Mix the documents of several sources so that each source takes a wanted share of the words.

Sizes are summed per source, each source's repetition rate is its target over
its size, and a document is taken floor(rate) times plus once more with the
rate's fraction as probability.  The draw is a hash of the document's id, so a
rerun, a retried task or another partitioning takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedline.llm.common import SPACES, split_words, stored, whole_text
from heedline.operators.sizing import broadcast_if_bounded

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2


def _numbered(sources: DataFrame) -> DataFrame:
    """Add ``rank``, counted from 0 in code-point order with NULL last, without sorting in one task."""
    spark = sources.sparkSession
    ordered = stored(sources.orderBy(F.col("source").asc_nulls_last())
                     .withColumn("part", F.spark_partition_id())
                     .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    before, offsets = 0, []
    for part, n in sorted(ordered.groupBy("part").count().collect()):  # a row for each sorted partition
        offsets.append((part, before))
        before += n
    first = spark.createDataFrame(offsets, "part int, before long")
    return ordered.join(F.broadcast(first), "part").withColumn("rank", F.col("place") + F.col("before"))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """From (source, size) rows: source, source_size and target, one row for each source.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share
    ``total_share`` times all words.  No target exceeds ``max_repeats`` times
    its source's size; what that cuts off goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    cap = F.col("source_size") * max_repeats
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = stored(_numbered(sources).select("source", "source_size", weight.alias("weight"), cap.alias("cap")))
    budget = total_share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:  # each turn fills at least one more source, or is the last
        above = F.col("weight") * level > F.col("cap")
        n, filled, weight_left = ranked.agg(
            F.count_if(above), F.coalesce(F.sum(F.when(above, F.col("cap"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0))).first()
        if n == full or not weight_left:
            break
        level, full = (budget - filled) / weight_left, n
    target = F.least(F.col("weight") * F.lit(level), F.col("cap").cast("double"))
    return ranked.select("source", "source_size", target.alias("target"))


def draw(doc_id: str, seed: int) -> Column:
    """A number from 0 to below 1 that depends on the id and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) / F.lit(float(1 << 53))


def mixture(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
            weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
            max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target and copies.

    One row for each input row.  A document without words has size 0; one
    without a source belongs to the source NULL.  An empty table gives no rows.
    """
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                               F.size(split_words(whole_text(text), SPACES)).cast("long").alias("size")))
    targets = source_targets(sized, weights, total_share, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(rate) + (draw("doc_id", seed) < rate - F.floor(rate)).cast("long")
    same = sized["source"].eqNullSafe(targets["source"])
    return (sized.join(broadcast_if_bounded(targets), same)
            .select("doc_id", sized["source"], "size", "source_size", "target", copies.alias("copies")))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, its columns unchanged."""
    taken = (mixture(docs, doc_id, **options).groupBy("doc_id").agg(F.max("copies").alias("copies"))
             .where(F.col("copies") > 0)
             .select(F.col("doc_id").alias("_taken_id"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")))
    return docs.join(taken, F.col(doc_id).eqNullSafe(F.col("_taken_id"))).select(docs["*"])
