"""Remove passages of ``size`` words or more that occur at several places of a corpus.

Fixed blocks are the anchors: each document is cut into blocks of half a
window, which don't overlap, and every rolling window of that length, of any
document, is matched with the blocks.  A repeated passage always covers a whole
block, so each of its occurrences has a hit.  Around the hits only, windows of
the full ``size`` are compared, which extends hits to maximal exact repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedline.llm.common import SPACES, split_words, whole_text
from heedline.llm.repeats import (Found, document_chunks, found_elsewhere, hash_ranges, join_texts, small,
                                  unpacked, window_hashes, within)

WINDOW_WORDS = 35


def _windows(batch: pa.RecordBatch, size: int, block: int, near: bool) -> Iterator[tuple[Found, np.ndarray]]:
    """Every window of ``size`` words, each ``block``-th of a document an anchor; or, if ``near``, those with a hit."""
    ids = batch.column("doc_id").to_numpy()
    done = 0
    for rows, tokens, offsets in document_chunks(batch, "words"):
        doc = np.repeat(np.arange(len(rows)), np.diff(offsets))
        place = np.arange(len(tokens)) - offsets[doc]
        inside = place + size <= np.diff(offsets)[doc]
        if near:
            hits = rows.column("places")
            hit_doc = np.repeat(np.arange(len(rows)), np.diff(hits.offsets.to_numpy()))
            at = hits.flatten().to_numpy() + offsets[hit_doc]
            inside &= within(np.maximum(at - size + block, offsets[hit_doc]), at + 1, len(tokens))
        here = np.flatnonzero(inside)
        anchor = np.ones(len(here), bool) if near else place[here] % block == 0
        yield Found(ids[done + doc[here]], place[here], anchor), window_hashes(tokens.view(np.uint64), size)[here]
        done += len(rows)


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).cast("binary").alias("data"))


def repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, places): the words at which windows start that also start elsewhere in the corpus."""
    block = (size + 1) // 2
    texts = _texts(docs, doc_id, text).where("doc_id is not null")
    words = F.transform(split_words(F.col("data").cast("string"), SPACES), lambda word: F.xxhash64(word)).alias("words")
    ranges = hash_ranges(texts, "data")
    hits = found_elsewhere(texts.select("doc_id", words), lambda batch: _windows(batch, block, block, False), ranges, np.uint32)
    near = join_texts(texts, hits).sortWithinPartitions("doc_id")
    near = near.mapInArrow(lambda batches: map(unpacked, batches), near.schema).select("doc_id", words, "places")
    return found_elsewhere(near, lambda batch: _windows(batch, size, block, True), ranges)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Per input row: doc_id, n_words, n_removed and kept, the remaining words joined by one space.

    Words are what ASCII white space separates, as they stand.  A word goes if a
    window of ``size`` words that covers it also starts at any other place, in
    the same document or another; so every copy of a passage goes.  NULL and
    empty texts have no words.  Ids are whole numbers; a row without one is
    neither compared nor changed, and rows that repeat an id are copies.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(unpacked, small(batches)):
            rows = []
            for text, places in zip(batch.column("data"), batch.column("places")):
                words = text.as_py().split()
                kept = words
                if places.is_valid:
                    starts = places.values.to_numpy()
                    gone = within(starts, np.minimum(starts + size, len(words)), len(words))
                    kept = [words[i] for i in np.flatnonzero(~gone)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()),
                                              pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    return (join_texts(_texts(docs, doc_id, text), repeated_windows(docs, doc_id, text, size), "left")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))
