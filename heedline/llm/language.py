"""Tell the language of texts with multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of all texts whose language is known.  The model is a
matrix of log-probabilities, one row for each language, that is broadcast;
texts are scored in batches, each one touching only the n-grams that it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedline.llm.common import whole_text

N_GRAM = 3
BUCKET_BITS = 16
UNDETERMINED = "und"
_BLOCK = 1 << 16


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of a text's character n-grams, case ignored, repeats included, block by block."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    for at in range(0, len(codes) - N_GRAM + 1, _BLOCK):
        part = codes[at:at + _BLOCK + N_GRAM - 1].astype(np.uint64)
        key = np.zeros(len(part) - N_GRAM + 1, np.uint64)
        for i in range(N_GRAM):
            key = (key + part[i:i + len(key)]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        yield (key >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log-probability of each bucket (rows) in each language
    priors: np.ndarray   # log share of the texts in each language

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of each language (columns) for each text."""
        total = np.tile(self.priors, (len(texts), 1))
        parts = [(i, part) for i, text in enumerate(texts) for part in ngram_buckets(text)]
        first = 0
        while first < len(parts):  # as many blocks at once as make up one full block, so memory stays bounded
            last, size = first, 0
            while last < len(parts) and (last == first or size + len(parts[last][1]) <= _BLOCK):
                size += len(parts[last][1])
                last += 1
            rows, buckets = zip(*parts[first:last])
            starts = np.concatenate(([0], np.cumsum([len(b) for b in buckets])[:-1]))
            sums = np.add.reduceat(self.weights[np.concatenate(buckets)], starts, axis=0, dtype=np.float64)
            np.add.at(total, list(rows), sums)
            first = last
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.1) -> LanguageModel:
    """Learn from every row of ``docs`` that has a text and a language.

    Only the counts reach the driver: a row for each language and bucket, 65,536
    buckets at most, however large the corpus is.  Each distinct value of
    ``language`` is one language.
    """
    known = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()) \
        .select(F.col(language).cast("string").alias("language"), whole_text(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch.column("language").to_pylist(), batch.column("text")):
                seen = counts.setdefault(name, np.zeros((1 << BUCKET_BITS) + 1, np.int64))
                seen[-1] += 1  # the last place counts texts
                for buckets in ngram_buckets(value.as_py()):
                    seen[:-1] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for name, seen in counts.items():
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                                              pa.array(seen[at])], ["language", "bucket", "n"])

    counted = (known.mapInArrow(count, "language string, bucket int, n long")
               .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = counted.column("language").to_numpy()
    languages, row = np.unique(names, return_inverse=True) if len(names) else (np.empty(0, object), np.empty(0, int))
    seen = np.zeros(((1 << BUCKET_BITS) + 1, len(languages)))
    seen[counted.column("bucket").to_numpy(), row] = counted.column("n").to_numpy()
    weights = seen[:-1] + smoothing
    return LanguageModel(list(languages), np.log(weights / weights.sum(axis=0)).astype(np.float32),
                         np.log(seen[-1] / max(seen[-1].sum(), 1)))


def languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row: the likeliest language and its probability.

    Texts that are NULL or have no letter are ``und`` with score 0, and so are all
    texts if the model has learned no language.  Of equally likely languages, the first by
    code point is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in (b.slice(at, 256) for b in batches for at in range(0, len(b), 256)):
            texts = [value or "" for value in batch.column("text").to_pylist()]
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            written = [i for i, value in enumerate(texts) if model.languages and any(map(str.isalpha, value))]
            if written:
                likely = model.score([texts[i] for i in written])
                scores[written] = likely.max(axis=1)
                for i, best in zip(written, likely.argmax(axis=1)):
                    names[i] = model.languages[best]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return narrow.mapInArrow(tell, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
