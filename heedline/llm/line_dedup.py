"""Remove boilerplate lines: those that a large part of a site's pages carry.

For each site, the number of pages that have a line is divided by the number of
its pages; lines above a ratio are dropped from all pages of that site.

Pages that have nearly the same text besides the line count once, or else a page
with many copies would lose all its lines.  Both numbers count them that way.
Such pages are told by the smallest hash of three words in a row, which a copy
with few changes is likely to keep.  Other shared lines can hold the smallest
hash, so several orders of hashes are tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedline.llm.common import bound, stored, whole_text
from heedline.operators.sizing import broadcast_if_bounded

MAX_RATIO = 0.05
#: Only tells a repeated line from a chance one; the ratio decides for sites of any size.
MIN_PAGES = 2
_ORDERS = 4
#: The shared lines of all sites are broadcast up to this number; beyond it, texts are joined with them by site.
MAX_BROADCAST_LINES = 4_000_000


def _line_key(line: Column) -> Column:
    """What identifies a line: 64 bits of its text without outer blanks, 0 for a blank one."""
    line = F.trim(line)
    return F.when(line == "", F.lit(0).cast("long")).otherwise(F.xxhash64(line))


def _marks(line: Column) -> Column:
    """The smallest hash of three words in a row (fewer at the end), in each of four orders."""
    ends = lambda runs, again: F.array(F.array_min(runs), F.bitwise_not(F.array_max(runs)),
                                       F.array_min(again), F.bitwise_not(F.array_max(again)))
    hashed = lambda words: F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    both = lambda runs: bound(F.transform(runs, lambda run: F.xxhash64(run)), lambda again: ends(runs, again))
    return bound(F.split(F.trim(line), " "), lambda words: bound(hashed(words), both))


def _distinct_pages(marked: DataFrame, *group: str) -> DataFrame:
    """From (group, page, order, mark) rows, how many distinct pages each group has: group and ``n``.

    A page counts if it is the first with its mark in nearly all orders.  One that
    shares its marks with earlier pages in more of them is a close copy.
    """
    return (marked.groupBy(*group, "order", "mark").agg(F.min("page").alias("page"))
            .groupBy(*group, "page").agg(F.count("*").alias("first_in")).where(F.col("first_in") >= _ORDERS - 1)
            .groupBy(*group).agg(F.count("*").alias("n")))


def shared_lines(docs: DataFrame, text: str = "text", site: str = "source", max_ratio: float = MAX_RATIO,
                 min_pages: int = MIN_PAGES) -> DataFrame:
    """The boilerplate of each site that has any: site and ``shared``, an array of line keys.

    A line counts once a page, however often the page repeats it or is copied,
    and blank lines never count.  NULL is a site like any other.
    """
    written = F.filter(F.split(whole_text(text), "\n"), lambda line: F.trim(line) != "")
    lines = F.array_distinct(F.transform(written, lambda line: F.struct(
        _line_key(line).alias("key"), _marks(line).alias("marks"))))
    pages = stored(docs.select(F.monotonically_increasing_id().alias("page"), F.col(site).alias("site"), lines.alias("lines")))
    # The two smallest marks that the page's lines have, for each order.
    two = F.array(*(F.slice(F.array_sort(F.array_distinct(F.transform("lines", lambda line: line["marks"][i]))), 1, 2)
                    for i in range(_ORDERS)))
    totals = stored(_distinct_pages(pages.select("site", "page", F.posexplode(two).alias("order", "mark")), "site")
                    .withColumnRenamed("n", "pages"))
    totals = broadcast_if_bounded(totals)
    # A line can't be on more distinct pages than on pages, so few lines are left to look at closely.
    often = (pages.select("site", F.explode("lines.key").alias("key"))
             .groupBy("site", "key").agg(F.count("*").alias("on")).where(F.col("on") >= min_pages))
    often = stored(often.alias("o").join(totals.alias("t"), F.col("o.site").eqNullSafe(F.col("t.site")))
                   .where(F.col("on") > max_ratio * F.col("pages"))
                   .select(F.col("o.site").alias("often_on"), F.col("key").alias("often"), "pages"))
    rest = lambda i: F.when(F.col("marks")[i] == F.get(F.col("two")[i], F.lit(0)), F.get(F.col("two")[i], F.lit(1))) \
        .otherwise(F.get(F.col("two")[i], F.lit(0)))
    beside = (pages.select("site", "page", two.alias("two"), F.inline("lines"))
              .join(broadcast_if_bounded(often), (F.col("key") == F.col("often")) & F.col("site").eqNullSafe(F.col("often_on")))
              .select("site", "key", "pages", "page", F.posexplode(F.array(*map(rest, range(_ORDERS)))).alias("order", "mark")))
    return (_distinct_pages(beside, "site", "key", "pages")
            .where((F.col("n") >= min_pages) & (F.col("n") > max_ratio * F.col("pages")))
            .groupBy("site").agg(F.collect_list("key").alias("shared")))


def without_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", max_ratio: float = MAX_RATIO,
                        min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of the text, and ``n_dropped``, their number, added.

    A line goes when more than ``max_ratio`` of its site's pages, and at least
    ``min_pages`` of them, have it, copies of a page being one page.  Every row
    stays, if need be with an empty text; a text that loses nothing, NULL
    included, stays as it is.  Rows need no id, and a column of ``docs`` that is
    named ``n_dropped`` is replaced.
    """
    shared = stored(shared_lines(docs, text, site, max_ratio, min_pages))
    n_lines = shared.agg(F.sum(F.size("shared"))).first()[0] or 0
    side = F.broadcast(shared) if n_lines <= MAX_BROADCAST_LINES else shared
    lines = F.split(docs[text], "\n")
    kept = F.when(side["shared"].isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains(side["shared"], _line_key(line))))
    others = [c for c in docs.columns if c != "n_dropped"]
    joined = docs.join(side, docs[site].eqNullSafe(side["site"]), "left")
    return joined.select(*(F.array_join(kept, "\n").alias(c) if c == text else docs[c] for c in others),
                         F.coalesce(F.size(lines) - F.size(kept), F.lit(0)).cast("long").alias("n_dropped"))
