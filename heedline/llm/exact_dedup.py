"""Find documents whose texts are equal up to white space, with two passes over a Bloom filter.

The first pass counts, for each bit of a filter, whether one or several texts
set it.  A text that occurs twice has only bits set several times, so in the
second pass every text with another kind of bit is known to be unique and
passes straight through; only the others are shuffled by their hash and
compared.  Bits that unlike texts share merely shuffle a few rows too many.

A filter is broadcast, so its size is bounded.  Where the texts need more bits
than that, their hashes are stored in slices and each slice has its own filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedline.llm.common import SPACES, stored, whole_text

BITS_PER_TEXT = 16
MAX_FILTER_BITS = 1 << 30  # 128 MiB, the most that is broadcast at once
BLOCK_BITS = 1 << 20       # filters are merged in blocks, each in a task of its own


def _bits(digests: pa.Array, n_bits: int) -> np.ndarray:
    """Four filter positions for each SHA-256 digest: its four 64-bit words modulo the filter's size."""
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4) % np.uint64(n_bits)


def _set_bits(target: np.ndarray, positions: np.ndarray) -> None:
    """Set the bits at sorted, distinct ``positions`` in an array of bytes."""
    if len(positions):
        at, first = np.unique(positions >> np.uint64(3), return_index=True)
        target[at] |= np.bitwise_or.reduceat(np.uint8(1) << (positions & np.uint64(7)).astype(np.uint8), first)


def _are_set(source: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return source[positions >> np.uint64(3)] >> (positions & np.uint64(7)).astype(np.uint8) & 1 > 0


def _repeated_bits(hashed: DataFrame, n_bits: int) -> np.ndarray:
    """The filter of bits that were set more than once."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(n_bits // 8, np.uint8), np.zeros(n_bits // 8, np.uint8)
        for batch in batches:
            positions, count = np.unique(_bits(batch.column(0), n_bits), return_counts=True)
            _set_bits(again, positions[(count > 1) | _are_set(once, positions)])
            _set_bits(once, positions)
        for block in np.flatnonzero(once.reshape(-1, BLOCK_BITS // 8).any(axis=1)):
            part = slice(block * (BLOCK_BITS // 8), (block + 1) * (BLOCK_BITS // 8))
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "once": [once[part].tobytes()],
                                              "again": [again[part].tobytes()]})

    def merge(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, again = np.zeros(BLOCK_BITS // 8, np.uint8), np.zeros(BLOCK_BITS // 8, np.uint8)
        for part in parts:
            for one, more in zip(part["once"], part["again"]):
                one = np.frombuffer(one, np.uint8)
                again |= np.frombuffer(more, np.uint8) | (once & one)
                once |= one
        yield pd.DataFrame({"block": [key[0]], "again": [again.tobytes()]})

    blocks = (hashed.select("digest").mapInArrow(mark, "block long, once binary, again binary")
              .groupBy("block").applyInPandas(merge, "block long, again binary"))
    bits = np.zeros(n_bits // 8, np.uint8)
    for row in blocks.toLocalIterator():  # n_bits in all, which is bounded
        at = row["block"] * (BLOCK_BITS // 8)
        bits[at:at + BLOCK_BITS // 8] = np.frombuffer(row["again"], np.uint8)
    return bits


def _flagged(hashed: DataFrame, n_bits: int) -> DataFrame:
    """Add ``suspect``: whether the text may occur more than once."""
    bits = hashed.sparkSession.sparkContext.broadcast(_repeated_bits(hashed, n_bits))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suspect = _are_set(bits.value, _bits(batch.column("digest"), n_bits)).all(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(suspect)], [*batch.schema.names, "suspect"])

    kind = hashed.schema["doc_id"].dataType.simpleString()
    return hashed.select("doc_id", "digest").mapInArrow(probe, f"doc_id {kind}, digest binary, suspect boolean")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Group documents by text: doc_id, keep_id, group_size, kept and text_sha256, one row per input row.

    Texts are equal when they are identical after each run of ASCII white
    space is replaced by one space; NULL counts as the empty text.  Of equal
    texts the smallest id is kept.  Rows that repeat an id along with its text
    count as copies and are all marked kept; drop such repeats beforehand.  A
    row without an id is kept only if no row of its group has one.
    """
    n_bits = max(1, docs.count()) * BITS_PER_TEXT
    slices = -(-n_bits // max_filter_bits)
    n_bits = -(-n_bits // slices // BLOCK_BITS) * BLOCK_BITS
    digest = F.unhex(F.sha2(F.regexp_replace(whole_text(text), SPACES, " "), 256))
    hashed = docs.select(F.col(doc_id).alias("doc_id"), digest.alias("digest"))
    hashed = stored(hashed.withColumn("slice", F.pmod(F.xxhash64("digest"), F.lit(slices)).cast("int")), "slice")
    flagged = stored(reduce(DataFrame.unionAll, (_flagged(hashed.where(F.col("slice") == i), n_bits)
                                                 for i in range(slices))), "suspect")
    suspects = flagged.where("suspect")
    groups = stored(suspects.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    unique = flagged.where("not suspect").select("doc_id", "digest", F.col("doc_id").alias("keep_id"),
                                                 F.lit(1).cast("long").alias("group_size"))
    together = unique.unionByName(suspects.drop("suspect").join(groups, "digest"))
    return together.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                           F.lower(F.hex("digest")).alias("text_sha256"))
