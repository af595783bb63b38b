"""Repeats that tasks settle themselves: many small chunks, frequent passages and edges that differ."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from heedline.llm import substring_dedup, suffix_dedup
from heedline.llm.repeats import Found, Frequent, Question, _together
from tests.llm import plain


@pytest.fixture
def small_batches(spark):
    """Each batch of two rows is hashed as a chunk of its own."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "2")
    yield
    spark.conf.set(name, before)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))
    passage, other, page = prose(70), prose(45), prose(150)
    made = []
    for _ in range(40):  # common passages with edges of their own, whole copies, and parts of passages
        made += [f"{prose(rng.randint(0, 30))} {passage} {prose(rng.randint(0, 30))}", page,
                 " ".join(passage.split()[rng.randint(0, 30):][:rng.randint(20, 60)]), prose(50)]
        made.append(f"{other} {prose(5)} {other}" if rng.random() < 0.3 else None)
    rng.shuffle(made)
    return dict(enumerate(made))


@pytest.mark.parametrize("tasks", [1, 3])
def test_common_words_and_bytes_over_many_chunks(spark, small_batches, texts, tasks):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(tasks)
    words = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in substring_dedup.without_repeats(docs).collect()}
    assert words == plain.without_word_repeats(texts)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
             for r in suffix_dedup.without_repeats(docs).collect()}
    assert found == plain.without_byte_repeats(texts)


def test_counts_of_frequent_keys_are_never_too_high():
    rng = np.random.default_rng(3)
    met, counts = Frequent(64), Counter()
    for _ in range(300):
        keys = np.unique(np.append(rng.integers(1, 5000, 20), [7, 8])).astype(np.uint64)
        times, notes = met.seen(keys)
        assert all(n <= counts[key] for key, n in zip(keys.tolist(), times.tolist()))
        assert (notes[times > 0] == keys[times > 0] * np.uint64(3)).all()
        met.add(keys, keys * np.uint64(3))
        counts.update(keys.tolist())
    assert (met.seen(np.array([7, 8], np.uint64))[0] > 100).all()


def test_messages_grow_with_the_places_and_not_with_the_chunks():
    found = lambda doc: Found(np.full(3, doc), np.arange(3), np.ones(3, np.int64))
    key = lambda doc: np.arange(3, dtype=np.uint64) + np.uint64(doc)
    chunks = [Question(found(doc), found(doc), key(doc), key(doc)) for doc in range(100)]
    sent = list(_together(iter(chunks), 60))
    assert len(sent) == 10
    for part in ("doc", "place", "note"):
        for side in ("settled", "asked"):
            assert (np.concatenate([getattr(getattr(q, side), part) for q in sent])
                    == np.concatenate([getattr(getattr(q, side), part) for q in chunks])).all()
    assert (np.concatenate([q.key for q in sent]) == np.concatenate([q.key for q in chunks])).all()
