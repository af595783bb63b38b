"""The manifest's trees and proofs against a plain tree over all leaves."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from heedline.llm import manifest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, now string, path string, tree string"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _record(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the joined hashes left and right of its way up."""
    paths, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        upper = []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for k, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
            upper.append((_hash("".join(d for d, _ in run)), [i for _, below in run for i in below]))
        nodes = upper
    return nodes[0][0], paths


def _plain(rows):
    series = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees, result = [], []
    for lang in series:
        members = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _record(r, r[1])))
        trees.append((members, *_tree([_record(r, r[1]) for r in members])))
    root, above = _tree([subroot for _, subroot, _ in trees])
    for (members, subroot, paths), upper in zip(trees, above):
        for row, path in zip(members, paths):
            folded = _record(row, row[5])
            for before, after in path + upper:
                folded = _hash(before + folded + after)
            proof = _hash("".join(before + after for before, after in path + upper))
            result.append((row[0], _record(row, row[1]), subroot, root, proof, folded, folded == root))
    return sorted(result, key=repr)


def _rows(n, langs):
    rng = random.Random(n)
    rows = []
    for i in range(n):
        text = rng.choice([None, "", f"Text {i} é\U0001F600", "same"])
        rows.append((None if i % 50 == 7 else i, text, rng.choice(langs), rng.choice([None, "s"]), rng.choice([None, i]),
                     text and text.lower(), "x", "y"))
    return rows + rows[:n // 10]  # repeated rows


@pytest.mark.parametrize("n, langs, height", [(1, ["en"], 4), (3, ["en", "de", None], 4), (8, ["en"], 4), (9, [None], 1),
                                              (700, ["en", "de", "", None, "Zz", "é"], 1), (700, ["en"] * 9 + ["de"], 2),
                                              (90, [f"l{i}" for i in range(70)], 1)])
def test_audit_matches_plain_trees(spark, monkeypatch, n, langs, height):
    monkeypatch.setattr(manifest.with_proofs, "__defaults__", ("leaf", height))
    rows = _rows(n, langs)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.audit(docs, "doc_id", "lang", FIELDS, {"text": "now"})
    assert sorted(map(tuple, found.collect()), key=repr) == _plain(rows)


def test_rows_keep_their_columns_and_empty_tables(spark):
    docs = spark.createDataFrame(_rows(20, ["en", "de"]), SCHEMA)
    leaves = docs.select("doc_id", "lang", "tree", F.lit(1).alias("place"), manifest.record_digest("text").alias("leaf"))
    found = manifest.with_proofs(leaves, "doc_id", "lang")
    assert found.columns == [*leaves.columns, "subroot", "root", "path"]
    assert found.where(manifest.folded_root(F.col("leaf"), F.col("path")) == F.col("root")).count() == docs.count()
    assert manifest.audit(docs.where("false"), "doc_id", "lang", FIELDS, {}).count() == 0
