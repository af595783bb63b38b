"""Language identification: counts and scores against plain ones, and accuracy on texts that weren't learned from."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from heedline.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"], "cc": ["ñio", "que", "lo", "ción"]}


def _text(rng, name, n):
    word = lambda: "".join(rng.choices(SYLLABLES[name], k=rng.randint(1, 4)))
    return " ".join(word() for _ in range(n)).capitalize()


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, _text(rng, name, rng.randint(2, 60)), name, "x") for i, name in enumerate(rng.choices(list(SYLLABLES), k=600))]
    rows += [(1000, None, "aa", ""), (1001, "", "aa", ""), (1002, "12 34 ²!", "aa", ""), (1003, _text(rng, "bb", 200_000), None, ""),
             (1004, "kalo", None, ""), (None, "schung", None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string").repartition(4)
    model = language.fit_languages(docs.where("doc_id % 3 > 0 or doc_id is null"))
    assert model.languages == ["aa", "bb", "cc"]
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.languages(docs, model).collect()}
    held_out = [r for r in rows[:600] if r[0] % 3 == 0]
    assert sum(found[i][0] == name for i, _, name, _ in held_out) >= 0.98 * len(held_out)
    assert found[1000] == found[1001] == found[1002] == ("und", 0.0)
    assert found[1003][0] == "bb" and found[None][0] == "bb" and all(0 <= score <= 1 for _, score in found.values())


def test_scores_match_plain_naive_bayes(spark):
    docs = spark.createDataFrame([(1, "Kalo mi", "aa"), (2, "kalo", "aa"), (3, "ein", "bb")], "doc_id long, text string, lang string")
    model = language.fit_languages(docs, smoothing=0.1)
    grams = lambda text: Counter(int(b) for part in language.ngram_buckets(text) for b in part)
    learned = {"aa": grams("kalo mi") + grams("KALO"), "bb": grams("ein")}
    total = {name: math.log(share) + sum(
        n * math.log((learned[name][b] + 0.1) / (learned[name].total() + 0.1 * 2 ** language.BUCKET_BITS))
        for b, n in grams("lo ein").items()) for name, share in (("aa", 2 / 3), ("bb", 1 / 3))}
    odds = np.exp(np.array([total["aa"], total["bb"]]) - max(total.values()))
    assert np.allclose(model.score(["lo ein"])[0], odds / odds.sum(), atol=1e-5)


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    for known in (docs, docs.where("false")):
        found = language.languages(docs, language.fit_languages(known)).collect()
        assert [tuple(r) for r in found] == [(1, "und", 0.0)]
    assert language.languages(docs.where("false"), language.fit_languages(docs)).count() == 0
