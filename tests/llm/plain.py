"""The same results as the corpus operators give, worked out plainly for a few documents: {doc_id: ...}."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

SPACE = re.compile(r"[\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def exact_duplicates(docs: dict) -> dict:
    groups = defaultdict(list)
    for i, text in docs.items():
        groups[SPACE.sub(" ", text or "")].append(i)
    return {i: (min(ids), len(ids), i == min(ids), sha(text)) for text, ids in groups.items() for i in ids}


def simhash(text: str | None, size: int = 4) -> int:
    parts = words((text or "").translate(LOWER))
    if not parts:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i:i + size]), 42) for i in range(max(1, len(parts) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_duplicates(docs: dict, max_bits: int = 4) -> dict:
    prints = {i: simhash(text) for i, text in docs.items()}
    root = {i: i for i in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(docs)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (f"{prints[i]:016x}", find(i)) for i in docs}


def covered(sequences: dict, size: int) -> dict:
    """For each sequence, the positions inside windows that start at more than one place."""
    counts = Counter(tuple(s[i:i + size]) for s in sequences.values() for i in range(len(s) - size + 1))
    return {k: {p for i in range(len(s) - size + 1) if counts[tuple(s[i:i + size])] > 1 for p in range(i, i + size)}
            for k, s in sequences.items()}


def without_word_repeats(docs: dict, size: int = 35) -> dict:
    parts = {i: words(text) for i, text in docs.items()}
    gone = covered(parts, size)
    return {i: (len(p), len(gone[i]), " ".join(w for n, w in enumerate(p) if n not in gone[i])) for i, p in parts.items()}


def without_byte_repeats(docs: dict, size: int = 200) -> dict:
    data = {i: (text or "").encode() for i, text in docs.items()}
    counts = Counter(d[i:i + size] for d in data.values() for i in range(len(d) - size + 1))
    result = {}
    for k, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if counts[d[i:i + size]] > 1:
                gone[i:i + size] = b"\x01" * size
        spans = len(re.findall(b"\x01+", bytes(gone)))
        result[k] = (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g))
    return result


def secrets(docs: dict) -> dict:
    """Only the known shapes: (kind, start, end) by start, then kind."""
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = {}
    for i, text in docs.items():
        text = text or ""
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        found[i] = [(kind, start, end) for start, _, end, kind in sorted(spans)]
    return found


def phrase_places(docs: dict, phrases: dict) -> dict:
    result = {}
    for i, text in docs.items():
        parts = plain_words(text)
        places = [(at, label) for phrase, label in phrases.items() for p in [phrase.split()]
                  for at in range(len(parts)) if parts[at:at + len(p)] == p]
        result[i] = (len(parts), sorted(at for at, _ in places), sorted({label for _, label in places}))
    return result


def contamination(docs: dict, items: list, size: int = 10) -> dict:
    windows = defaultdict(set)
    for item, text in items:
        parts = plain_words(text)
        for i in range(max(len(parts) - size + 1, min(1, len(parts)))):
            windows[tuple(parts[i:i + size])].add(str(item))
    result = {}
    for i, text in docs.items():
        parts, hit, found = plain_words(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(parts) - n + 1):
                if tuple(parts[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    found |= windows[tuple(parts[at:at + n])]
        result[i] = (len(parts), len(hit), sorted(found))
    return result
