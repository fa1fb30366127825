"""Repeated runs against a search that tries every start and period."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from tripstats.llm.repeated_runs import collapse_runs, find_runs, summarize_runs


def runs_by_trying(words: list, least: int, times: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, times * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_text(r: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(r.randint(0, 5)):
        part = [r.randrange(r.choice([2, 3, 500])) for _ in range(r.choice([1, 2, 5, 17, 25, 40, 90]))]
        words += (part * r.randint(1, 6))[:r.randint(1, 400)]
    return words


def test_runs_equal_those_found_by_trying_all():
    r = random.Random(3)
    for _ in range(60):
        texts = [made_up_text(r) for _ in range(6)]
        sizes = np.array([len(t) for t in texts])
        numbers = np.array([w + 1000 * i for i, t in enumerate(texts) for w in t], "i8")
        least, times = r.choice([(24, 3), (6, 3), (24, 4)])
        want, first = [], 0
        for t in texts:
            want += [(s + first, n, p) for s, n, p in runs_by_trying(t, least, times)]
            first += len(t)
        assert [*map(tuple, find_runs(numbers, sizes, least, times).tolist())] == want


def test_one_period_is_left_of_every_run(spark):
    passage = "one two three four five six seven eight"
    rows = [(1, f"start\t{passage} {passage}\n{passage} stop"), (2, None), (3, ""), (4, passage), (4, passage),
            (None, "la " * 30), (5, " ".join(f"w{i % 5000}" for i in range(20_000)))]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert got[1].collapsed == f"start {passage} stop" and [tuple(x) for x in got[1].runs] == [(1, 24, 8)]
    assert got[2].collapsed == got[3].collapsed == "" and got[2].runs == []
    assert got[4].collapsed == passage and got[None].collapsed == "la"
    assert [tuple(x) for x in got[5].runs] == [(0, 20_000, 5000)]
    digests = {r.doc_id: r for r in summarize_runs(collapse_runs(docs)).collect()}
    assert tuple(digests[1])[:6] == (1, 1, 1, 24, 8, 3000) and tuple(digests[2])[1:6] == (0, None, None, None, None)
    assert digests[1].runs_sha256 == sha256(b"1,24,8\n").hexdigest() and digests[2].runs_sha256 == sha256(b"").hexdigest()
    assert collapse_runs(docs.limit(0)).count() == 0
