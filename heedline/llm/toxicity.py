"""Score documents for toxicity with a linear classifier on character n-grams.

The features are the hashed character n-grams that a text has, each scaled by
its naive Bayes log-count ratio: how much commoner it is in toxic than in other
labelled texts.  A logistic regression on them is fitted once, on a bounded
sample of labelled texts; the model is a small array, and scoring is one scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedline.llm.common import stored, whole_text

N_GRAM = 5
BUCKETS = 1 << 22
#: At most so many labelled texts are learned from, whole texts of any length.
MAX_TRAINING_ROWS = 8_000
_BLOCK = 1 << 20


def ngram_buckets(text: str, among: np.ndarray | None = None) -> np.ndarray:
    """The distinct buckets of a text's character n-grams, case ignored; only those set in ``among``, if given."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    found = []
    for at in range(0, len(codes) - N_GRAM + 1, _BLOCK):
        part = codes[at:at + _BLOCK + N_GRAM - 1].astype(np.uint64)
        key = np.zeros(len(part) - N_GRAM + 1, np.uint64)
        for i in range(N_GRAM):
            key = (key + part[i:i + len(key)]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        buckets = (key * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - 22)).astype(np.int64)
        found.append(np.unique(buckets if among is None else buckets[among[buckets]]))
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # one for each bucket, log-count ratio included
    bias: float

    def score(self, text: str, used: np.ndarray) -> float:
        """From 0 to 1; ``used`` tells which buckets have a weight."""
        total = self.bias + float(self.weights[ngram_buckets(text, used)].sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _telling(buckets: np.ndarray, in_all: np.ndarray, in_toxic: np.ndarray, all_total: float, toxic_total: float,
             smoothing: float = 1.0, least_texts: int = 8, least_ratio: float = 2.0) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that tell toxic texts from others, ascending, and their log-count ratios.

    ``in_all`` and ``in_toxic`` say in how many texts a bucket is; the totals are their sums over all buckets.
    Buckets in fewer than ``least_texts`` texts or with a ratio within ``least_ratio`` of 0 are left out.
    """
    extra = smoothing * BUCKETS
    ratio = (np.log((in_toxic + smoothing) / (toxic_total + extra))
             - np.log((in_all - in_toxic + smoothing) / (all_total - toxic_total + extra)))
    chosen = np.flatnonzero((in_all >= least_texts) & (np.abs(ratio) >= least_ratio))
    chosen = chosen[np.argsort(buckets[chosen])]
    return buckets[chosen], ratio[chosen]


def _regressed(rows: list[np.ndarray], toxic: list[int], features: np.ndarray, ratio: np.ndarray, penalty: float = 1.0,
               steps: int = 100) -> ToxicityModel:
    """Logistic regression on the features, scaled by their ratios; ``rows`` holds each text's features.

    Without texts of both kinds, the score is the share of toxic ones for any
    text, and a half if there are none at all.
    """
    y = np.array(toxic, np.float64)
    share = np.clip((y.sum() + 0.5) / (len(y) + 1), 0.01, 0.99)
    weights, bias = np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share)))
    if len(set(toxic)) < 2:
        return ToxicityModel(weights, bias)
    n = len(features)
    doc, index = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.searchsorted(features, np.concatenate(rows))
    # Accelerated gradient descent; a step is the inverse of the curvature's bound, found by power iteration.
    forward = lambda w: np.bincount(doc, (w * ratio)[index], len(y))
    backward = lambda g: np.bincount(index, g[doc], n) * ratio
    v = np.abs(ratio)
    for _ in range(8):
        v = backward(forward(v / max(np.linalg.norm(v), 1e-300)))
    step = 1 / (np.linalg.norm(v) * 0.3 + len(y) * 0.25 + penalty)
    w, ahead, b, b_ahead = np.zeros(n), np.zeros(n), bias, bias
    for k in range(steps):
        error = 1 / (1 + np.exp(-np.clip(forward(ahead) + b_ahead, -500, 500))) - y
        w_new, b_new = ahead - step * (backward(error) + penalty * ahead), b_ahead - step * error.sum()
        pull = k / (k + 3)
        ahead, b_ahead = w_new + pull * (w_new - w), b_new + pull * (b_new - b)
        w, b = w_new, b_new
    weights[features] = w * ratio
    return ToxicityModel(weights, float(b))


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit the classifier on texts at hand; ``fit_on_labels`` does the same on tables."""
    rows = [ngram_buckets(text) for text in texts]
    in_all, in_toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row, label in zip(rows, toxic):
        in_all[row] += 1
        in_toxic[row] += label
    features, ratio = _telling(np.arange(BUCKETS), in_all, in_toxic, in_all.sum(), in_toxic.sum())
    return _regressed([row[np.isin(row, features)] for row in rows], toxic, features, ratio)


def fit_on_labels(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on the labelled documents with the smallest hashes of their ids, ``max_rows`` at most.

    Rows without an id or a label aren't learned from.  Tasks turn texts into
    n-grams and Spark counts these; what reaches the driver are those in eight or more
    texts, and for each text the ones that tell.  So long texts cost it little.
    """
    chosen = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
              .select(F.col(doc_id).alias("_labelled_id"), F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_labelled_id"), "_labelled_id", "_label").limit(max_rows))
    texts = (docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("_labelled_id"))
             .select(F.col("_labelled_id").cast("string").alias("id"), F.col("_label").alias("label"), whole_text(text).alias("text")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):  # a text at a time: one can be very long
                one = batch.slice(at, 1)
                buckets = pa.array([ngram_buckets(one.column("text")[0].as_py()).astype(np.int32)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([one.column("id"), one.column("label"), buckets], ["id", "label", "buckets"])

    sample = stored(texts.mapInArrow(hashed, "id string, label int, buckets array<int>"))
    counts = (sample.select("label", F.explode("buckets").alias("bucket")).groupBy("bucket")
              .agg(F.count("*").alias("n"), F.sum("label").alias("toxic")))
    totals = sample.agg(F.sum(F.size("buckets")), F.sum(F.col("label") * F.size("buckets"))).first()
    common = counts.where("n >= 8").toArrow()  # BUCKETS rows at most
    column = lambda name: common.column(name).to_numpy()
    features, ratio = _telling(column("bucket"), column("n").astype(np.float64), column("toxic").astype(np.float64),
                               totals[0] or 0, totals[1] or 0)
    shared = docs.sparkSession.sparkContext.broadcast(features)

    def narrowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.intersect1d(row.values.to_numpy(), shared.value) for row in batch.column("buckets")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(kept, pa.list_(pa.int32()))],
                                             ["id", "label", "buckets"])

    rows = sorted(((r["id"], r["label"], r["buckets"]) for r in sample.mapInArrow(narrowed, sample.schema).toArrow().to_pylist()))
    return _regressed([np.array(row[2], np.int64) for row in rows], [row[1] for row in rows], features, ratio)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every row, from 0 to 1; texts without n-grams, NULL included, get the model's base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        used = model.weights != 0
        for batch in batches:
            scores = [model.score(value.as_py(), used) for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    narrow = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    return narrow.mapInArrow(rate, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores less than ``limit``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        used = model.weights != 0
        for batch in batches:
            scores = (model.score(value.as_py() or "", used) for value in batch.column(place))
            yield batch.filter(pa.array([score < limit for score in scores], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
