"""Find the passages of benchmark items in training documents.

Every window of ``size`` consecutive words of an item is looked for.  A
document is probed at every few words only: any occurrence of a window covers
one of the document's aligned blocks of half its length, so the set of blocks
that windows contain is broadcast and joined with the document's blocks.  A hit
is then verified word by word.  No document text is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedline.llm.common import PUNCTUATION, lower_ascii, split_words, stored, whole_text
from heedline.operators.sizing import broadcast_if_bounded

WINDOW_WORDS = 10
#: So many rows of the probe table are broadcast at once; a larger one takes several scans.
MAX_BROADCAST_PROBES = 1_000_000


def plain_words(text: str) -> Column:
    """The words of a text with A-Z lower-cased and ASCII punctuation left out."""
    return split_words(lower_ascii(whole_text(text)), PUNCTUATION)


def item_windows(items: DataFrame, size: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(window, item_ids): the windows of all items; one with fewer than ``size`` words is a window itself."""
    words = items.select(F.col(item_id).cast("string").alias("item_id"), plain_words(text).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = F.transform(starts, lambda i: F.slice("words", i, size))
    return (words.where(F.size("words") > 0).select("item_id", F.explode(windows).alias("window"))
            .groupBy("window").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))


def _step(size: int) -> int:
    """How long the blocks are that are looked up for windows of ``size`` words: half as long, rounded up."""
    return (size + 1) // 2


def _probes(windows: DataFrame) -> DataFrame:
    """(key, offset, window, item_ids): each block that can lie at a document's block border when a window occurs there."""
    size = F.size("window")
    step = F.floor((size + 1) / 2).cast("int")
    offsets = F.transform(F.sequence(F.lit(0), size - step), lambda i: F.struct(
        i.alias("offset"), F.xxhash64(step, F.slice("window", i + 1, step)).alias("key")))
    return windows.select("window", "item_ids", F.inline(offsets))


def _blocks(step: int) -> Column:
    """(at, key) of every ``step`` words of a document."""
    starts = F.when(F.size("words") >= step, F.sequence(F.lit(0), F.size("words") - step, F.lit(step))) \
        .otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.struct(
        at.alias("at"), F.xxhash64(F.lit(step), F.slice("words", at + 1, step)).alias("key")))


def benchmark_hits(docs: DataFrame, items: DataFrame, text: str = "text", size: int = WINDOW_WORDS,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """The places in documents that repeat a window of an item, one scan for all lengths of windows.

    Returns ``row``, ``n_words`` and the columns ``keep`` for each document once
    without a place, and again for each hit with ``start``, ``size`` (in words) and
    ``item_ids``; a place can come up twice.  ``row`` tells rows apart within this result.
    """
    windows = stored(item_windows(items, size))
    probes = stored(_probes(windows))
    sizes = sorted({row[0] for row in windows.select(F.size("window")).distinct().collect()})  # size values at most
    parts = max(1, -(-probes.count() // MAX_BROADCAST_PROBES))
    named = [F.col(f"`{c}`") for c in keep]
    words = docs.select(F.monotonically_increasing_id().alias("row"), *named, plain_words(text).alias("words"))
    if parts > 1:  # several scans must agree about the rows
        words = stored(words)
    blocks = [F.array(F.struct(F.lit(-1).alias("at"), F.lit(None).cast("long").alias("key")))]  # for the row without a place
    blocks += [_blocks(step) for step in sorted({_step(n) for n in sizes})]
    # The words stay where they are: a generated row points to them, and only hits look at them.
    placed = words.withColumn("blocks", F.concat(*blocks)).select("row", *named, "words", F.inline_outer("blocks"))
    start, n = F.col("at") - F.col("offset"), F.size("window")
    found = []
    for part in range(parts):
        some = probes.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
        hit = F.when(start >= 0, F.slice("words", F.greatest(start, F.lit(0)) + 1, n) == F.col("window"))
        mark = (F.col("at") < 0) & F.lit(part == 0)  # taken from the first scan only
        found.append(placed.join(F.broadcast(some), "key", "left").where(F.coalesce(hit, F.lit(False)) | mark)
                     .select("row", *named, F.size("words").alias("n_words"), start.alias("start"), n.alias("size"), "item_ids"))
    return reduce(DataFrame.unionAll, found)


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  size: int = WINDOW_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside any hit) and item_ids (sorted, of the items that occur).

    NULL and empty texts have no words and no hits.  One row for each input row;
    rows without an id or with the same one are judged on their own.
    """
    hits = benchmark_hits(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), items, "text", size, ("doc_id",))
    places = F.array_distinct(F.flatten(F.collect_list(F.when(F.col("start").isNotNull(), F.sequence(
        "start", F.col("start") + F.col("size") - 1)))))
    return (hits.groupBy("row").agg(
        F.any_value("doc_id").alias("doc_id"), F.max("n_words").cast("long").alias("n_words"),
        F.size(places).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
        .select("doc_id", "n_words", "n_hit", "item_ids"))


def without_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text repeats no window of any item, whether or not they have an id.

    Only hashes of the texts that go are joined with the documents.
    """
    keyed = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("_text_key"))
    hit = stored(benchmark_hits(keyed, items, "text", size, ("_text_key",)).where(F.col("start").isNotNull())
                 .select("_text_key").distinct())
    return docs.join(broadcast_if_bounded(hit, 10_000_000), F.xxhash64(docs[text]) == hit["_text_key"], "left_anti")
