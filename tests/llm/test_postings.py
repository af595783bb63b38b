"""The inverted index of fingerprints: close pairs meet, also where large postings are split."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from heedline.llm.simhash_dedup import fingerprint_links, postings


def _prints() -> list[int]:
    """Fingerprints that share four bytes, or differ from one another in few bits."""
    rng = random.Random(6)
    base = rng.getrandbits(64)
    close = [base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(60)]
    return [x - (x >> 63 << 64) for x in {*close, *((base & 0xFFFFFFFF) | rng.getrandbits(32) << 32 for _ in range(60))}]


def _distance(a: int, b: int) -> int:
    return ((a ^ b) & (1 << 64) - 1).bit_count()


@pytest.mark.parametrize("max_bits", [0, 3, 4, 6])
def test_close_fingerprints_meet_in_split_postings(spark, max_bits):
    prints = _prints()
    frame = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    keys = {x: set() for x in prints}
    for row in postings(frame, max_bits, most=10).collect():
        keys[row["fingerprint"]].add(row["key"])
    assert all(keys[a] & keys[b] for a, b in combinations(prints, 2) if _distance(a, b) <= max_bits)


def test_links_join_what_is_close_over_many_batches(spark):
    prints = _prints()
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")  # so that postings span batches
    found = fingerprint_links(spark.createDataFrame([(x,) for x in prints], "fingerprint long"), 4).collect()
    spark.conf.set(name, before)
    group = {x: x for x in prints}

    def first(x: int) -> int:
        while group[x] != x:
            x = group[x]
        return x

    assert found and all(_distance(r["node"], r["other"]) <= 4 for r in found)
    for row in found:
        group[first(row["node"])] = first(row["other"])
    assert all(first(a) == first(b) for a, b in combinations(prints, 2) if _distance(a, b) <= 4)
