"""Find secrets in documents: known token shapes, and strings that look random.

Known shapes are matched by patterns.  For the rest, every long run of the
characters of Base64 is a candidate, judged as hexadecimal digits if it has no
others.  A window slides over it, and the window's Shannon entropy follows from
how each step changes the counts of the one character that comes in and the one
that goes out.  Windows above the limit of the character class are joined to
spans, and those that an allow-list explains are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heedline.llm.common import stored, whole_text

#: Kind, pattern, the capture group that holds the secret, and its least length.
PATTERNS = (
    ("assign", r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
WINDOW_CHARS = 20
#: Bits per character that a window must exceed, for hexadecimal candidates and for others.
HEX_LIMIT, BASE64_LIMIT = 3.0, 3.7
#: Spans like these are placeholders, hosts of URLs, words, numbers or paths.
ALLOWED = (r"(?i:example|sample|placeholder|changeme|xxxx|abcdefgh)|^//[A-Za-z0-9_-]*$"
           r"|^[a-z/_-]+$|^[A-Z/_-]+$|^[0-9/_-]+$")
#: Folders on the way to a string; their names don't explain it.
FOLDERS = r"(?<![^/])[A-Z]?[a-z_-]+/"
ENTROPY = "entropy"


def _matched(pattern: str) -> Column:
    """The matches in the text, and the lengths of the pieces before and between them."""
    return F.struct(F.transform(F.split("text", pattern), F.length).alias("gap"),
                    F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"))


def _placed(texts: DataFrame, column: str) -> DataFrame:
    """One row for each match of a pattern: row, start, end (in code points, the end exclusive) and found."""
    matches = texts.where(F.size(f"{column}.found") > 0).select(
        "row", F.posexplode(F.arrays_zip(f"{column}.gap", f"{column}.found"))).select("row", "pos", "col.gap", "col.found")
    so_far = Window.partitionBy("row").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce(F.length("found"), F.lit(0))).over(so_far)
    return (matches.withColumn("end", end).where(F.col("found").isNotNull())
            .select("row", (F.col("end") - F.length("found")).alias("start"), "end", "found"))


def _weight(count: Column) -> Column:
    """What a character that occurs so often in a window takes from the window's entropy, times its length."""
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def random_spans(candidates: DataFrame, size: int = WINDOW_CHARS) -> DataFrame:
    """The spans of candidates (row, start, end, found) that windows of ``size`` with high entropy cover."""
    hexadecimal = F.col("found").rlike("^([0-9a-f]+|[0-9A-F]+)$")
    chars = (candidates
             .select("row", "start", F.when(hexadecimal, HEX_LIMIT).otherwise(BASE64_LIMIT).alias("limit"),
                     F.posexplode(F.split("found", "")).alias("at", "char")).where("char <> ''"))
    same = Window.partitionBy("row", "start", "char").orderBy("at")
    coming = F.count("*").over(same.rangeBetween(1 - size, 0))
    going = F.count("*").over(same.rangeBetween(0, size - 1))
    steps = chars.select("row", "start", "limit", "at", (_weight(coming) - _weight(coming - 1)).alias("gain"),
                         (_weight(going) - _weight(going - 1)).alias("loss"))
    along = Window.partitionBy("row", "start").orderBy("at")
    total = (F.sum("gain").over(along.rowsBetween(Window.unboundedPreceding, 0))
             - F.coalesce(F.sum("loss").over(along.rowsBetween(Window.unboundedPreceding, -size)), F.lit(0.0)))
    high = (steps.withColumn("entropy", F.log2(F.lit(float(size))) - total / size)
            .where((F.col("at") >= size - 1) & (F.col("entropy") > F.col("limit"))))
    apart = F.coalesce(F.col("at") - F.lag("at").over(along) >= size, F.lit(True)).cast("int")
    spans = (high.withColumn("apart", apart).withColumn("span", F.sum("apart").over(along))
             .groupBy("row", "start", "span").agg((F.min("at") - size + 1).alias("from"), (F.max("at") + 1).alias("to")))
    string = F.col("found").substr(F.col("from") + 1, F.col("to") - F.col("from"))
    return (spans.join(candidates.select("row", "start", "found"), ["row", "start"])
            .where(~F.regexp_replace(string, FOLDERS, "").rlike(ALLOWED))
            .select("row", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end")))


def secret_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets of each document: doc_id and spans, an array of (start, order, end, kind), sorted.

    Places are code points, ends exclusive.  ``order`` is the kind's place among
    assign, access, hex and entropy; spans of different kinds may overlap.  One
    row for each input row; a NULL or empty text has no spans.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    patterns = {kind: pattern for kind, pattern, _, _ in PATTERNS} | {ENTROPY: CANDIDATE}
    texts = stored(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                                *(_matched(pattern).alias(kind) for kind, pattern in patterns.items())))
    found = [_placed(texts, kind).where(F.length(F.regexp_extract("found", pattern, group)) >= least)
             for kind, pattern, group, least in PATTERNS] + [random_spans(_placed(texts, ENTROPY))]
    spans = reduce(DataFrame.unionByName, (
        part.select("row", F.struct("start", F.lit(i).alias("order"), "end", F.lit(kind).alias("kind")).alias("span"))
        for i, (kind, part) in enumerate(zip(patterns, found))))
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return texts.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))
