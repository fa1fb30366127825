"""Passages in which the same words come round again and again.

A run is a stretch of consecutive words with a period: words that lie ``period`` apart are
the same. Broken page templates, stuck generators and pasted lists leave such runs.

Short periods are found by comparing the words with themselves at every short lag. Longer
ones are found scale by scale. A scale covers the periods from ``low`` to ``high`` words. It
looks at all stretches of ``high`` words and marks the one of smallest hash in every window
of neighbouring stretches. In a run the same stretch is smallest again one period later, and
nowhere between, so the next equal mark tells the period. Such pairs are then extended to
both sides as far as the words go on repeating.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT = 16                              # periods up to here are compared directly
BASE = 0x9E3779B97F4A7C15               # odd, so it has an inverse modulo 2**64
RUNS = "array<struct<start: long, length: long, period: long>>"


def repeats_at(words: np.ndarray, period: int, least: int, times: int) -> list[tuple[int, int, int]]:
    """Runs (``start``, ``length``, ``period``) of one period, by comparing at that lag."""
    same = np.flatnonzero(words[period:] == words[:-period])
    if not len(same):
        return []
    breaks = np.flatnonzero(np.diff(same) != 1)
    first, last = same[np.r_[0, breaks + 1]], same[np.r_[breaks, len(same) - 1]]
    length = last - first + 1 + period
    kept = length >= max(least, times * period)
    return [(int(s), int(n), period) for s, n in zip(first[kept], length[kept], strict=True)]


class _Stretches:
    """Hashes of all stretches of words, from one running sum."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        mixed = (words.astype("u8") + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        self.power = np.cumprod(np.r_[np.uint64(1), np.full(n, BASE, "u8")])
        self.inverse = np.cumprod(np.r_[np.uint64(1), np.full(n, pow(BASE, -1, 1 << 64), "u8")])
        self.total = np.r_[np.uint64(0), np.cumsum(mixed * self.power[:-1])]

    def hashes(self, size: int) -> np.ndarray:
        found = (self.total[size:] - self.total[:-size]) * self.inverse[:len(self.total) - size]
        found ^= found >> np.uint64(31)
        return found * np.uint64(0xD6E8FEB86659FD93)

    def same(self, at: np.ndarray, lag: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Are the ``size`` words from ``at`` on the same as those ``lag`` words later?"""
        t = self.total
        return (t[at + size] - t[at]) * self.power[lag] == t[at + lag + size] - t[at + lag]

    def extend(self, at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and number of the words around ``at`` that are the same one lag later."""
        n = len(self.total) - 1
        left, right = np.zeros_like(at), np.zeros_like(at)
        for step in 1 << np.arange(n.bit_length())[::-1]:
            more = np.minimum(right + step, n - at - lag)
            right = np.where((more == right + step) & self.same(at, lag, more), more, right)
            more = np.minimum(left + step, at)
            left = np.where((more == left + step) & self.same(at - more, lag, more), more, left)
        return at - left, left + right


def _running(choose, values: np.ndarray, window: int) -> np.ndarray:
    """Smallest or largest value of every window, by doubling the part already known."""
    known = 1
    while known < window:
        step = min(known, window - known)
        values = choose(values[:-step], values[step:])
        known += step
    return values


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions whose hash is the smallest of a window of neighbours; ties all count."""
    if len(hashes) < window:
        return np.empty(0, "i8")
    least = _running(np.minimum, hashes, window)
    edge = np.zeros(window - 1, hashes.dtype)
    return np.flatnonzero(_running(np.maximum, np.concatenate([edge, least, edge]), window) == hashes)


def find_runs(words: np.ndarray, sizes: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """Runs of several texts at once: rows of ``start``, ``length`` and ``period``.

    ``words`` has the number of every word of all texts, one text after the other, and
    ``sizes`` the words of each; texts must not share numbers. Runs have at least ``least``
    words and ``times`` periods and are as long as they can be. The period is the smallest.
    """
    found: set[tuple[int, int, int]] = set()
    longest = int(sizes.max(initial=0)) // times
    for period in range(1, min(SHORT, longest) + 1):
        found.update(repeats_at(words, period, least, times))
    low = SHORT
    while low < longest:
        high = low * 3 // 2
        # texts too short for this scale are left out, and so for all that follow
        long = sizes >= times * (low + 1)
        chosen = np.flatnonzero(np.repeat(long, sizes))
        part = words[chosen]
        stretches = _Stretches(part)
        hashes = stretches.hashes(high)
        marks = window_minima(hashes, (times - 1) * (low + 1) - high + 1)
        marks = marks[np.argsort(hashes[marks], kind="stable")]
        lag = np.diff(marks)
        seeds = np.flatnonzero((hashes[marks[1:]] == hashes[marks[:-1]]) & (lag > low) & (lag <= high))
        start, same = stretches.extend(marks[seeds], lag[seeds])
        lag = lag[seeds]
        kept = same + lag >= np.maximum(least, times * lag)
        for s, n, p in {*zip(start[kept].tolist(), same[kept].tolist(), lag[kept].tolist(), strict=True)}:
            if np.array_equal(part[s:s + n], part[s + p:s + p + n]):
                found.add((int(chosen[s]), n + p, p))
            else:  # two stretches of one hash: compare the words themselves
                found.update((int(chosen[a]), b, p) for a, b, p in repeats_at(part, p, least, times))
        low = high
    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in sorted(found, reverse=True):
        smallest[start, length] = min(period, smallest.get((start, length), period))
    return np.array(sorted((s, n, p) for (s, n), p in smallest.items()), "i8").reshape(-1, 3)


def _collapse(texts: list[str | None], least: int, times: int) -> pd.DataFrame:
    split = [(text or "").encode().split() for text in texts]
    sizes = np.array([len(words) for words in split], "i8")
    known: dict[bytes, int] = {}
    number = known.setdefault
    words = np.fromiter((number(w, len(known)) for text in split for w in text), "i8", int(sizes.sum()))
    words += np.repeat(np.arange(len(split)) * len(known), sizes)
    first = np.cumsum(sizes) - sizes
    runs: list[list[dict]] = [[] for _ in split]
    gone: dict[int, np.ndarray] = {}
    for start, length, period in find_runs(words, sizes, least, times).tolist():
        text = int(np.searchsorted(first, start, side="right")) - 1
        start -= int(first[text])
        runs[text].append({"start": start, "length": length, "period": period})
        gone.setdefault(text, np.zeros(len(split[text]), bool))[start + period:start + length] = True
    for text, out in gone.items():
        split[text] = [split[text][i] for i in np.flatnonzero(~out)]
    return pd.DataFrame({"runs": runs, "collapsed": [b" ".join(words).decode() for words in split]})


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed``, the text with one period left of every run.

    Words are divided by ASCII white space and numbered from 0. A run has at least ``least``
    words and ``times`` (3 or more) periods; runs are listed by start, then period, and may overlap. A
    word goes if any run has it after its first period. The words that stay are joined by
    single spaces. Null and empty texts have no runs and collapse to an empty text. Every
    row is handled alone, so repeated rows get equal results and an empty table stays
    empty. Columns of the added names are replaced.
    """

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def collapse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield _collapse(texts.tolist(), least, times)

    return (docs.withColumn("_collapsed", collapse(text))
            .withColumns({c: F.col(f"_collapsed.{c}") for c in ("runs", "collapsed")}).drop("_collapsed"))


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Number of runs of every row, its most repeated run, and digests of runs and text.

    The most repeated run has the greatest ``length / period``, then the smallest start and
    period; its columns are null where there is none. ``exponent_milli`` is a thousand
    times that ratio, rounded down.
    """
    best = F.expr("""array_max(transform(runs, r -> struct(r.length / r.period AS ratio,
        -r.start AS start, -r.period AS period, r.length AS length)))""")
    listed = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return collapsed.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_best.start")).alias("start"), F.col("_best.length").alias("length"), (-F.col("_best.period")).alias("period"),
        F.expr("_best.length * 1000 div -_best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
