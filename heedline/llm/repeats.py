"""Find equal windows of a corpus without shuffling a row for each window.

Tasks hash the windows of their documents and send the hashes, packed into one
binary per hash range, to the tasks that own the ranges.  Those send back the
places whose hash came from elsewhere, too, packed by ranges of documents.  A
hash that a chunk of documents has several times is settled there and sent once,
and a task that has sent a frequent hash twice settles the rest itself.  So the
commonest window of a corpus reaches its owner a few times per task, not once
per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 18           # tokens hashed at once
SLICE_ROWS = 1000
RANGE_BYTES = 8_000_000   # text whose windows one hash range holds, about
SENT_PLACES = 1 << 19     # places that a task sends at once
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Found(NamedTuple):
    """Places in documents, each with a small number that says something about it."""

    doc: np.ndarray
    place: np.ndarray
    note: np.ndarray

    def at(self, index: np.ndarray) -> Found:
        return Found(*(part[index] for part in self))


class Question(NamedTuple):
    """What a chunk of documents settles itself, and what it asks the owners of ``key`` (64 bits) about.

    ``data`` is what an owner needs to answer, one element for each place asked about.
    """

    settled: Found
    asked: Found
    key: np.ndarray
    data: np.ndarray


class Frequent:
    """Counts the keys that a task meets, in so few slots that rare keys make room for frequent ones.

    A count can be too low, never too high.
    """

    def __init__(self, slots: int = 1 << 19):
        self._key, self._note = np.zeros((2, slots), np.uint64)
        self._times = np.zeros(slots, np.int32)

    def _slots(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = (key % np.uint64(len(self._key))).astype(np.int64)
        return slot, (self._key[slot] == key) & (self._times[slot] > 0)

    def seen(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each key was added, and the note that it came with when it got its slot."""
        slot, held = self._slots(key)
        return np.where(held, self._times[slot], 0), self._note[slot]

    def add(self, key: np.ndarray, note: np.ndarray | None = None) -> None:
        """Count each of the keys once, however often it is among them."""
        slot, held = self._slots(key)
        self._times[slot[held]] += 1  # first, so that no key takes the slot of one that is there again
        self._times[slot[~held]] -= 1
        new = np.flatnonzero(~held & (self._times[slot] < 1))
        self._key[slot[new]], self._times[slot[new]] = key[new], 1
        if note is not None:
            new = new[self._key[slot[new]] == key[new]]  # of several keys for a slot, one got it
            self._note[slot[new]] = note[new]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIX
    return values ^ values >> np.uint64(29)


def window_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive tokens, put together from hashes of 1, 2, 4, ... tokens."""
    whole, covered = None, 0
    block, width = mixed(tokens), 1
    while True:
        if size & width:
            if whole is None:
                whole = block
            else:
                n = len(block) - covered
                whole = mixed(whole[:max(n, 0)] * _MIX + block[covered:])
            covered += width
        if covered == size:
            return whole[:max(len(tokens) - size + 1, 0)]
        block = mixed(block[:-width] * _MIX + block[width:]) if len(block) > width else block[:0]
        width *= 2


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows, which bounds what a task has in memory beside them."""
    return (batch.slice(at, SLICE_ROWS) for batch in batches for at in range(0, len(batch), SLICE_ROWS))


def document_chunks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with about ``CHUNK`` tokens: (rows, tokens, offsets) of an array or binary column."""
    offsets = np.frombuffer(batch.column(column).buffers()[1], np.int32)[batch.column(column).offset:][:len(batch) + 1]
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        rows = batch.slice(first, last - first)
        data = batch.column(column)
        if pa.types.is_binary(data.type):
            tokens = np.frombuffer(data.buffers()[2] or b"", np.uint8)[offsets[first]:offsets[last]]
        else:
            tokens = data.values.to_numpy()[offsets[first]:offsets[last]]
        yield rows, tokens, (offsets[first:last + 1] - offsets[first]).astype(np.int64)
        first = last


def within(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the ranges."""
    steps = np.bincount(starts, minlength=n + 1)[:n + 1] - np.bincount(ends, minlength=n + 1)[:n + 1]
    return np.cumsum(steps)[:n] > 0


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values begin, and how long they are."""
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[:len(values)])
    return first, np.diff(np.append(first, len(values)))


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, "zstd"), kind)


def _messages(found: Found, to: np.ndarray, data: np.ndarray | None = None) -> Iterator[dict]:
    """One message for each value of ``to``.  Places are sent in order, as differences, which pack well."""
    order = np.lexsort((found.place, found.doc, to))
    for first, n in zip(*runs(to[order])):
        here = order[first:first + n]
        doc, place, note = found.at(here)
        steps = np.where(np.diff(doc, prepend=doc[0] - 1) != 0, place, np.diff(place, prepend=0))
        yield {"to": int(to[here[0]]), "n": int(n), "doc": _packed(np.diff(doc, prepend=0)),
               "place": _packed(steps.astype(np.uint32)), "note": _packed(note.astype(np.uint32)),
               "data": None if data is None else data[here].tobytes()}


def _read(message: dict) -> Found:
    n = message["n"]
    doc = np.cumsum(_unpacked(message["doc"], n, np.int64))
    steps = _unpacked(message["place"], n, np.uint32).astype(np.int64)
    first, size = runs(doc)
    total = np.cumsum(steps)
    return Found(doc, total - np.repeat(total[first] - steps[first], size), _unpacked(message["note"], n, np.uint32))


def _joined(parts: Sequence[Found]) -> Found:
    return Found(*map(np.concatenate, zip(*parts))) if parts else Found(*(np.empty(0, np.int64),) * 3)


def _together(questions: Iterator[Question], places: int) -> Iterator[Question]:
    """The questions of consecutive chunks joined to ones of about ``places`` places.

    A question is sent as one message to each owner, and there are as many owners as the corpus is large.  So the
    number of messages would grow with the square of the corpus if every chunk sent its own.
    """
    waiting, n = [], 0
    for question in questions:
        waiting.append(question)
        n += len(question.settled.doc) + len(question.asked.doc)
        if n >= places:
            yield _one_question(waiting)
            waiting, n = [], 0
    if waiting:
        yield _one_question(waiting)


def _one_question(parts: list[Question]) -> Question:
    settled, asked, key, data = zip(*parts)
    return Question(_joined(settled), _joined(asked), np.concatenate(key), np.concatenate(data))


def exchange(texts: DataFrame, ask: Callable[[Iterator[pa.RecordBatch]], Iterator[Question]],
             answer: Callable[[Found, np.ndarray], Found], kind: np.dtype, ranges: int) -> DataFrame:
    """(doc_id, places, notes): what tasks settle and what owners answer, gathered for each document, unsorted.

    What a task settles depends on the order of its rows, so ``texts`` must come
    in the same order when a task is run again.
    """
    schema = pa.schema([("to", pa.int32()), ("n", pa.int32()), ("doc", pa.binary()), ("place", pa.binary()),
                        ("note", pa.binary()), ("data", pa.binary())])
    columns = "to int, n int, doc binary, place binary, note binary, data binary"

    def home(found: Found) -> np.ndarray:
        """Where the places of a document are gathered; hashed, as ids may have a common step."""
        return (mixed(found.doc.astype(np.int64).view(np.uint64)) % np.uint64(ranges)).astype(np.int64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for settled, asked, key, data in _together(ask(small(batches)), SENT_PLACES):
            owner = ((key >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            yield pa.RecordBatch.from_pylist([*_messages(asked, owner, data), *_messages(settled, home(settled))], schema)

    def decide(table: pa.Table) -> pa.Table:
        messages = table.to_pylist()
        questions = [m for m in messages if m["data"] is not None]
        found = [_read(m) for m in messages if m["data"] is None]  # settled already
        if questions:
            data = np.frombuffer(b"".join(m["data"] for m in questions), kind)
            found.append(answer(_joined([_read(m) for m in questions]), data))
        found = _joined(found)
        return pa.Table.from_pylist([*_messages(found, home(found))], schema)

    def gather(table: pa.Table) -> pa.Table:
        found = _joined([_read(m) for m in table.to_pylist()])
        found = found.at(np.argsort(found.doc, kind="stable"))
        first, _ = runs(found.doc)
        edges = pa.array(np.append(first, len(found.doc)), pa.int32())
        lists = [pa.ListArray.from_arrays(edges, pa.array(part, pa.int32())) for part in (found.place, found.note)]
        return pa.table([pa.array(found.doc[first], pa.int64()), *lists], ["doc_id", "places", "notes"])

    return (texts.mapInArrow(send, columns).groupBy("to").applyInArrow(decide, columns)
            .groupBy("to").applyInArrow(gather, "doc_id long, places array<int>, notes array<int>"))


def found_elsewhere(texts: DataFrame, windows: Callable[[pa.RecordBatch], Iterator[tuple[Found, np.ndarray]]],
                    ranges: int, kind: type = np.uint64) -> DataFrame:
    """(doc_id, places): where documents have a window whose hash occurs at another place, too.

    ``windows`` gives places and their hashes; a note of 1 marks an anchor, and
    at least one place of those with equal hashes must be one.  With ``kind``
    uint64, hashes are compared on 63 bits.  With uint32, they are on 31 bits and
    those of the range, which halves what is sent, and a few places too many
    come back.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[Question]:
        asked = Frequent()
        for found, key in chain.from_iterable(map(windows, batches)):
            order = np.argsort(key, kind="stable")
            first, size = runs(key[order])
            one = order[first]
            anchor = np.maximum.reduceat(found.note[order], first).astype(np.uint64) if len(first) else first.astype(np.uint64)
            # Anchors count by themselves, so that the owner hears of one if there is any.
            marked = key[one] & ~np.uint64(1) | anchor
            known = asked.seen(marked)[0] > 1
            asked.add(marked)
            new = one[~known]
            yield Question(found.at(order[np.repeat((size > 1) | known, size)]), found.at(new), key[new],
                           key[new].astype(kind) & ~kind(1) | anchor[~known].astype(kind))

    def answer(found: Found, data: np.ndarray) -> Found:
        order = np.argsort(data)  # the lowest bit tells anchors, which come last
        first, size = runs(data[order] >> kind(1))
        hit = (size > 1) & (data[order][first + size - 1] & kind(1) > 0)
        return found.at(order[np.repeat(hit, size)])

    return exchange(texts, ask, answer, kind, ranges).select("doc_id", "places")


def join_texts(texts: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    """Join texts (doc_id, data) with ``other`` on doc_id, compressed while they're shuffled; read with ``unpacked``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            size = pc.binary_length(batch.column("data")).cast(pa.int64())
            small = pa.array([codec.compress(value.as_buffer(), asbytes=True) for value in batch.column("data")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, small], ["doc_id", "size", "data"])

    packed = texts.select("doc_id", "data").mapInArrow(pack, "doc_id long, size long, data binary")
    return packed.join(other, "doc_id", how)


def unpacked(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A batch of joined texts with ``data`` as it was."""
    codec = pa.Codec("zstd", 1)
    pairs = zip(batch.column("data"), batch.column("size"))
    data = pa.array([codec.decompress(data.as_buffer(), size.as_py(), asbytes=True) for data, size in pairs], pa.binary())
    return batch.set_column(batch.schema.get_field_index("data"), "data", data)


def hash_ranges(texts: DataFrame, text: str) -> int:
    """How many hash ranges the texts need, so that one fits a task whatever the size of the corpus."""
    return 1 + (texts.agg(F.sum(F.octet_length(text))).first()[0] or 0) // RANGE_BYTES
