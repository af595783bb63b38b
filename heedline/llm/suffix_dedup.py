"""Remove byte strings of a given length that occur at several places of a corpus.

Suffixes are put in buckets by bucket-pointer refinement: the bucket of a
suffix's first 2h bytes follows from two buckets known already, that of its
first h bytes and that of the suffix h bytes later, and each refinement uses the
last.  Buckets are told apart by 64-bit hashes, so that the same string has the
same bucket in every task.

Sorting all suffixes of a large corpus isn't needed.  Of the suffixes that begin
in a string, the one with the smallest initial bucket stands for the string.
These samples are grouped by their initial bucket; those alone in it occur once.
The others are refined to the whole stretch of text that they stand for.  Where
stretches are equal, all their strings repeat.  Where several differ, at the
edges of copies, each string in them is refined to its full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedline.llm.common import stored, whole_text
from heedline.llm.repeats import (RANGE_BYTES, Found, Frequent, Question, document_chunks, exchange, found_elsewhere, hash_ranges,
                                  join_texts, mixed, runs, small, unpacked, window_hashes, within)

STRING_BYTES = 200
INITIAL_BYTES = 48
RANGE_STARTS = 1 << 20    # strings or samples that one hash range holds, about
BUCKETS = np.dtype([("initial", "<u8"), ("refined", "<u8")])
_LOW = np.uint64(0xFFFFFFFF)
_FACTOR, _INVERSE = 0xD1342543DE82EF95, pow(0xD1342543DE82EF95, -1, 1 << 64)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    n, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:n], values[width - reach:][:n])


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _samples(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, size: int,
             initial: int) -> tuple[Found, np.ndarray]:
    """The sampled suffixes of a chunk and their buckets, initial and refined.

    A sample's place is the first start of the strings that it stands for, its
    note the number of further ones.
    """
    bucket = window_hashes(data.astype(np.uint64), initial)
    ranked = bucket & ~_LOW | np.arange(len(bucket), dtype=np.uint64)
    sample = (_smallest(ranked, size - initial + 1) & _LOW).astype(np.int64)
    doc = np.repeat(np.arange(len(rows)), np.diff(offsets))[:len(sample)]
    starts = np.flatnonzero(np.arange(len(sample)) + size <= offsets[doc + 1])
    new, count = runs(sample[starts])
    first, more = starts[new], count - 1
    # The buckets within a stretch, weighted by place and added up, tell the stretch.
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(bucket * _powers(_FACTOR, len(bucket))[:-1])))
    stretch = (total[first + more + size - initial + 1] - total[first]) * _powers(_INVERSE, len(bucket))[first]
    buckets = np.empty(len(first), BUCKETS)
    buckets["initial"], buckets["refined"] = bucket[sample[first]], mixed(stretch + more.astype(np.uint64) * np.uint64(_FACTOR))
    return Found(rows.column("doc_id").to_numpy()[doc[first]], first - offsets[doc[first]], more), buckets


def _sorted_out(found: Found, buckets: np.ndarray) -> tuple[Found, np.ndarray]:
    """Sort samples by their buckets, initial before refined, and settle those that share an initial one.

    Stretches that are equal repeat as a whole.  Where an initial bucket has
    several, one of each is open: its strings are yet to be compared.  Notes come
    back doubled, plus 1 for open ones.  The second result has one sample of each
    initial bucket.
    """
    order = np.lexsort((buckets["refined"], buckets["initial"]))
    buckets = buckets[order]
    stretch, copies = runs(buckets)
    first, kinds = runs(buckets["initial"][stretch])
    whole, opened = found.at(order[np.repeat(copies > 1, copies)]), found.at(order[stretch[np.repeat(kinds > 1, kinds)]])
    settled = Found(np.append(whole.doc, opened.doc), np.append(whole.place, opened.place),
                    np.append(whole.note * 2, opened.note * 2 + 1))
    return settled, order[stretch[first]]


def _met_before(buckets: np.ndarray, stretches: Frequent, asked: Frequent) -> tuple[np.ndarray, np.ndarray]:
    """Which samples, one of each initial bucket, a task can settle by what it met earlier: as a whole, or as open.

    A stretch that came twice before repeats as a whole.  Once the task has asked
    about two stretches of an initial bucket, the owner opens one of each that it
    hears of, so any other one is open, too.  ``asked`` keeps the first stretch
    asked about in each bucket and counts those that differ from it.
    """
    initial, refined = buckets["initial"], buckets["refined"]
    stretch = mixed(initial + refined * np.uint64(_FACTOR))
    whole = stretches.seen(stretch)[0] > 1
    stretches.add(stretch)
    times, first = asked.seen(initial)
    opened = ~whole & (times > 1)
    new = ~whole & ~opened & ((times == 0) | (first != refined))
    asked.add(initial[new], refined[new])
    return whole, opened


def sampled_suffixes(texts: DataFrame, size: int, initial: int, ranges: int) -> DataFrame:
    """(doc_id, places, notes) for the samples of texts (doc_id, data) that share their initial bucket with others."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[Question]:
        stretches, asked = Frequent(1 << 16), Frequent(1 << 16)  # a chunk has a few thousand samples
        for rows, data, offsets in chain.from_iterable(document_chunks(batch, "data") for batch in batches):
            if len(data) >= size:
                found, buckets = _samples(rows, data, offsets, size, initial)
                # Of several stretches in a bucket all are open already, so one will do to tell the other chunks.
                settled, one = _sorted_out(found, buckets)
                whole, opened = _met_before(buckets[one], stretches, asked)
                new = one[~(whole | opened)]
                notes = np.concatenate((settled.note, found.note[one[whole]] * 2, found.note[one[opened]] * 2 + 1))
                known = found.at(np.concatenate((one[whole], one[opened])))
                settled = Found(np.append(settled.doc, known.doc), np.append(settled.place, known.place), notes)
                # Samples have small initial buckets, which would all go to the first owners.
                yield Question(settled, found.at(new), mixed(buckets["initial"][new]), buckets[new])

    def answer(found: Found, buckets: np.ndarray) -> Found:
        return _sorted_out(found, buckets)[0]

    return exchange(texts, ask, answer, BUCKETS, ranges)


def _refined(batch: pa.RecordBatch, size: int) -> Iterator[tuple[Found, np.ndarray]]:
    """The full-length buckets of the strings that start in the open stretches of each document."""
    for rows, data, offsets in document_chunks(unpacked(batch), "data"):
        places, notes = rows.column("places"), rows.column("notes").flatten().to_numpy()
        first = places.flatten().to_numpy() + np.repeat(offsets[:-1], np.diff(places.offsets.to_numpy()))
        opened = notes % 2 > 0
        here = np.flatnonzero(within(first[opened], (first + notes // 2 + 1)[opened], len(data)))
        doc = np.searchsorted(offsets, here, "right") - 1
        found = Found(rows.column("doc_id").to_numpy()[doc], here - offsets[doc], np.ones(len(here), np.int64))
        yield found, window_hashes(data.astype(np.uint64), size)[here]


def repeated_stretches(texts: DataFrame, size: int = STRING_BYTES, initial: int = INITIAL_BYTES) -> DataFrame:
    """(doc_id, places, notes): where strings start that also start elsewhere.

    An even note says how many further starts follow, times 2; places with odd notes don't count.
    """
    # A sample stands for half as many strings as it can, on average.
    apart = max((size - initial) // 2, 1)
    samples = stored(sampled_suffixes(texts, size, initial, 1 + hash_ranges(texts, "data") * RANGE_BYTES // (apart * RANGE_STARTS)))
    opened = F.filter("notes", lambda note: note % 2 == 1)
    strings = samples.agg(F.sum(F.aggregate(opened, F.lit(0).cast("long"), lambda n, note: n + F.shiftright(note, 1) + 1))).first()[0]
    unclear = join_texts(texts, samples.where(F.exists("notes", lambda note: note % 2 == 1))).sortWithinPartitions("doc_id")
    single = found_elsewhere(unclear, lambda batch: _refined(batch, size), 1 + (strings or 0) // RANGE_STARTS)
    single = single.withColumn("notes", F.transform("places", lambda _: F.lit(0)))
    return samples.unionByName(single).groupBy("doc_id").agg(
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("places", "notes")))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = STRING_BYTES) -> DataFrame:
    """Per input row: doc_id, n_bytes, n_removed, n_spans and kept, the remaining bytes of the text in UTF-8.

    A byte goes if a string of ``size`` bytes that covers it also starts at any
    other place, in the same document or another; ``n_spans`` counts the
    unbroken runs that go.  A cut can fall inside a character, so ``kept`` is
    binary.  NULL is the empty text.  Ids are whole numbers; a row without one is
    neither compared nor changed, and rows that repeat an id are copies.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(unpacked, small(batches)):
            rows = []
            for value, places, notes in zip(*map(batch.column, ("data", "places", "notes"))):
                data = np.frombuffer(value.as_buffer(), np.uint8)
                gone = np.zeros(len(data), bool)
                if places.is_valid:
                    first, more = places.values.to_numpy(), notes.values.to_numpy()
                    first, more = first[more % 2 == 0], more[more % 2 == 0] // 2
                    gone = within(first, np.minimum(first + more + size, len(data)), len(data))
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
                rows.append((len(data), int(gone.sum()), int(spans), data[~gone].tobytes()))
            columns = zip(*rows) if rows else ((),) * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).cast("binary").alias("data"))
    return (join_texts(texts, repeated_stretches(texts.where("doc_id is not null"), size), "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
