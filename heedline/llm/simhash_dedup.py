"""Group near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each telling whether most hashes of the document's
word shingles have it set.  Fingerprints that differ in at most ``max_bits``
bits agree in at least 8 - ``max_bits`` of their 8 bytes.  An inverted index on
byte positions finds them: every fingerprint is posted under the values of some
sets of positions, chosen so that any two fingerprints with that many equal
bytes meet in a posting.  Pairs that meet are kept if the count of equal bytes
reaches the guaranteed minimum, and then verified bit by bit.

Equal fingerprints are one class before the index is built.  A posting gives
back links that connect what belongs together, never all its pairs.  Large
postings are dealt again under one more byte: a pair that agrees in more bytes
than a set has positions meets under one of the others, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedline.llm.common import stored, whole_text
from heedline.llm.components import components
from heedline.operators.sizing import broadcast_if_bounded

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BLOCK = 1 << 16
#: Postings with more fingerprints are dealt again under a further byte.
POSTING_ROWS = 4096
#: The hashes of rows to leave out are broadcast up to this number (8 bytes each).
MAX_BROADCAST_ROWS = 5_000_000


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text, A-Z lower-cased, over its runs of ``shingle_words`` words; 0 if it has no word."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate(([0], np.cumsum([len(w) + 1 for w in words]))).tolist()
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _BLOCK):
        hashes = np.array([digest(joined[a:b - 1], 42) for a, b in
                           zip(starts[at:min(n, at + _BLOCK)], starts[at + size:])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _row_key(doc_id: Column, text: Column) -> Column:
    """What tells rows apart that have the same id or none: a hash of id and text."""
    return F.xxhash64(doc_id.isNull(), doc_id, text.isNull(), text)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4) -> DataFrame:
    """(doc_id, row_key, fingerprint), the fingerprint as a signed 64-bit number."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(found.view(np.int64))],
                                             ["doc_id", "row_key", "fingerprint"])

    narrow = docs.select(F.col(doc_id).alias("doc_id"), _row_key(F.col(doc_id), F.col(text)).alias("row_key"),
                         whole_text(text).alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(sign, f"doc_id {kind}, row_key long, fingerprint long")


def position_sets(equal_bytes: int, width: int) -> list[tuple[int, ...]]:
    """Sets of ``width`` byte positions, at least one of which lies in any ``equal_bytes`` of the 8 positions."""
    open_cases = set(combinations(range(8), equal_bytes))
    chosen = []
    while open_cases:
        best = max(combinations(range(8), width), key=lambda s: sum(set(s) <= set(case) for case in open_cases))
        chosen.append(best)
        open_cases = {case for case in open_cases if not set(best) <= set(case)}
    return chosen


def _posting_key(number: int, positions: tuple[int, ...]) -> Column:
    """The values of the bytes at ``positions``, marked with the number of their set."""
    mask = sum(0xFF << 8 * p for p in positions)
    mask -= (mask >> 63) << 64
    return F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask)))


def postings(prints: DataFrame, max_bits: int, most: int = POSTING_ROWS) -> DataFrame:
    """(key, fingerprint): any two fingerprints within ``max_bits`` bits share a key; more than ``most`` rarely do.

    Only where close fingerprints may have no further byte in common (``max_bits``
    of 5 or more) do larger postings stay as they are.
    """
    equal_bytes = 8 - max_bits
    sets = position_sets(equal_bytes, min(3, equal_bytes))
    keys = F.array(*(_posting_key(i, s) for i, s in enumerate(sets)))
    posted = prints.select("fingerprint", F.posexplode(keys).alias("set", "key"))
    if equal_bytes <= len(sets[0]):
        return posted.select("key", "fingerprint")
    large = stored(posted.groupBy("key").count().where(F.col("count") > most).select("key"))
    if large.isEmpty():
        return posted.select("key", "fingerprint")
    large = broadcast_if_bounded(large, MAX_BROADCAST_ROWS)
    finer = F.array(*(F.array(*(_posting_key(len(sets) + 8 * i + p, (*s, p)) for p in range(8) if p not in s))
                      for i, s in enumerate(sets)))
    return (posted.join(large, "key", "left_anti").select("key", "fingerprint")
            .unionAll(posted.join(large, "key", "left_semi").select(F.explode(F.get(finer, F.col("set"))).alias("key"), "fingerprint")))


def _connect(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links (i, j) that join all members of a posting which are within ``max_bits`` of each other, step by step.

    Walks from member to member and compares each only with those not reached
    yet, so a dense group takes few comparisons and gives one link a member.
    """
    rest = np.arange(len(prints))
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            here = todo.pop()
            differing = prints[rest] ^ prints[here]
            equal = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (equal >= 8 - max_bits) & (np.bitwise_count(differing) <= max_bits)
            for other in rest[near]:
                yield here, other
            todo.extend(rest[near])
            rest = rest[~near]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (node, other) that connect distinct fingerprints, one a row, that are within ``max_bits`` bits."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.empty((2, 0), np.int64)]
        for batch in chain(batches, [None]):
            if batch is not None and len(batch):
                parts.append(np.stack([column.to_numpy() for column in batch.columns]))
                if parts[0].size and parts[0][0, 0] == parts[-1][0, -1]:
                    continue  # still the same posting
            key, members = np.concatenate(parts, axis=1)
            edges = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]))
            if batch is not None:  # the last posting may go on in the next batch
                edges = edges[:-1]
            found = [(members[edges[k] + i], members[edges[k] + j]) for k in np.flatnonzero(np.diff(edges) > 1)
                     for i, j in _connect(members[edges[k]:edges[k + 1]].view(np.uint64), max_bits)]
            parts = [np.stack([key[edges[-1]:], members[edges[-1]:]])]
            if found:
                ends = np.array(found, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["node", "other"])

    return postings(prints, max_bits).repartition("key").sortWithinPartitions("key").mapInArrow(link, "node long, other long")


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of each row, and for each distinct fingerprint its component (a fingerprint) and component_id."""
    signed = stored(fingerprints(docs, doc_id, text, shingle_words))
    classes = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    reached = components(fingerprint_links(classes.select("fingerprint"), max_bits))
    classes = stored(classes.join(reached, F.col("fingerprint") == F.col("node"), "left")
                     .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return signed, stored(classes.join(first, "component").select("fingerprint", "component", "component_id"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """Group documents: doc_id, fingerprint (16 hexadecimal digits) and component_id, one row per input row.

    ``component_id`` is the smallest id that can be reached from the document
    over fingerprints differing in at most ``max_bits`` (0 to 7) bits.  Texts
    without words, NULL included, have fingerprint 0, which links like any other.
    """
    signed, classes = _grouped(docs, doc_id, text, shingle_words, max_bits)
    return (signed.join(classes, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                            max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each group: the one with the smallest id, or any one if none of them has an id.

    Of rows that repeat that id, one stays as well.  Only hashes of the rows that
    go are joined with the documents, not their fingerprints.
    """
    signed, classes = _grouped(docs, doc_id, text, shingle_words, max_bits)
    rows = stored(signed.join(classes, "fingerprint").groupBy("component", "row_key")
                  .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")))
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    first = stored(first.select("component", F.col("first.row_key").alias("stays")))  # so that a join with a large group can be split
    judged = stored(rows.join(first, "component").where("row_key <> stays or n > 1")
                    .select(F.col("row_key").alias("gone"), (F.col("row_key") == F.col("stays")).alias("repeated")))
    key = _row_key(docs[doc_id], docs[text])
    kept = docs.join(broadcast_if_bounded(judged, MAX_BROADCAST_ROWS), key == judged["gone"], "left_anti")
    repeated = judged.where("repeated")
    if repeated.isEmpty():
        return kept
    again = docs.join(repeated, key == judged["gone"], "left_semi").withColumn("_row_key", key)
    return kept.unionAll(again.dropDuplicates(["_row_key"]).drop("_row_key"))
