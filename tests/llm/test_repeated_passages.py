"""Removed passages and suffix order against plain searches."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripstats.llm import repeated_passages
from tripstats.llm.suffix_order import SuffixOrder


def removed_by_searching(docs: list[tuple[int | None, str | None]], length: int) -> dict:
    """First document of every string, then every byte that an earlier one covers."""
    order = [(float("inf") if i is None else i, (t or "").encode()) for i, t in docs]
    first: dict[bytes, float] = {}
    for i, text in order:
        for at in range(len(text) - length + 1):
            part = text[at:at + length]
            first[part] = min(i, first.get(part, i))
    found = []
    for i, text in order:
        out = [False] * len(text)
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < i:
                out[at:at + length] = [True] * length
        found.append((None if i == float("inf") else i, len(text), bytes(b for b, o in zip(text, out, strict=True) if not o)))
    return sorted(found, key=repr)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 3000)


def test_removed_bytes_equal_those_found_by_searching(spark, small_blocks):
    r = random.Random(4)
    words = ["".join(r.choices("abcdeé字", k=r.randint(1, 9))) for _ in range(60)]
    passages = [" ".join(r.choices(words, k=r.randint(5, 40))) for _ in range(12)]
    docs = []
    for i in range(400):
        parts = [r.choice(passages) if r.random() < .4 else " ".join(r.choices(words, k=r.randint(1, 30))) for _ in range(r.randint(0, 5))]
        docs.append((r.randrange(100_000), " ".join(parts)))
    notice = "this line stands in very many of the documents "
    docs += [(200_000 + i, notice + " ".join(r.choices(words, k=20)) + "=" * r.randint(0, 300)) for i in range(150)]
    docs += [(5, None), (6, ""), (None, docs[3][1]), (None, docs[3][1]), docs[7], docs[8], (300_000, "ab" * 5000), (300_001, "ba" * 400)]
    r.shuffle(docs)
    df = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, kept string").repartition(3)
    got = repeated_passages.remove_repeated_passages(df).collect()
    assert sorted(((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got), key=repr) == removed_by_searching(docs, 50)
    assert all(sum(s.length for s in r.removed) == r.n_bytes - len(r.kept) for r in got)


def test_nothing_to_compare(spark):
    df = spark.createDataFrame([(1, None), (2, "short")], "doc_id long, text string")
    rows = repeated_passages.summarize_removed(repeated_passages.remove_repeated_passages(df)).collect()
    assert sorted(r[:4] for r in rows) == [(1, 0, 0, 0), (2, 5, 0, 0)]
    assert repeated_passages.remove_repeated_passages(df.limit(0)).count() == 0


def test_suffixes_are_sorted_in_buckets():
    r = random.Random(1)
    for _ in range(150):
        n, letters = r.choice([0, 1, 5, 40, 300]), r.choice([1, 2, 3, 200])
        text = np.array([r.randint(1, letters) for _ in range(n)], "u1")
        if n and r.random() < 0.5:
            text = np.tile(text[:r.randint(1, n)], 5)[:n]
        plain = text.tobytes()
        got = [int(x) for bucket in SuffixOrder(text).buckets(np.arange(len(text)), 50) for x in bucket]
        assert got == sorted(range(len(text)), key=lambda i: plain[i:])
