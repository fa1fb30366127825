"""Toxicity scores that see through leetspeak, spaced-out and stretched words.

A disguised word is read as a noisy copy of a plain one. Every character of it may stand
for some letters (``1`` for i or l), and a stretched letter for one of its kind. These
choices span a lattice, and the Viterbi path through it under a character language model
of the whole corpus is the restored word. Restored words are then scored by weights learnt
from labelled documents.

The weights are of words and of word beginnings, so inflected forms of a known insult
count as well. Most words hold nothing to restore and keep their only path.
"""

from __future__ import annotations

import math
import re
import sys
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstats.llm.worker_cache import kept

# Letters that a character may stand for besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou", "#": "h",
}
# Punctuation and symbols of all scripts; inside a disguised word only those that stand for no letter part words.
EDGES = regex.compile(r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$")
ENDS = regex.compile(r"[\p{P}\p{S}]+$")
BREAKS = regex.compile(r"[\p{P}\p{S}]+")
PLAIN_BREAKS = regex.compile(r"[[\p{P}\p{S}]--[" + "".join("\\" + c for c in LOOKALIKES if not c.isalnum()) + r"]]+", regex.V1)
# Letters of the language model; any other character shares the last number.
ALPHABET = " abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿßœ"
SIZE = len(ALPHABET) + 1
SWAP_COST = 1.0
# Three or more single characters in a row, and characters set apart within a word.
SPACED = re.compile(r"(?<!\S)\S(?:[ \t]{1,2}\S){2,}(?!\S)")
SET_APART = re.compile(r"[^\W_](?:[.\-_*][^\W_]){2,}")
DISGUISED = re.compile(r"[0-9@$!|+(€£*#]|(.)\1\1")
# Symbols that end no plain word, perhaps before punctuation.
ENDING = regex.compile(r"[^\W\d_][$+@|€£]+[\p{P}]*$")
RUN = re.compile(r"(.)\1*")
LONGEST_WORD = 60
KEPT_WORDS = 150_000


def _numbers() -> np.ndarray:
    numbers = np.full(512, SIZE - 1, "i8")
    for i, letter in enumerate(ALPHABET):
        numbers[min(ord(letter), 511)] = i
    numbers[[9, 10, 13]] = 0
    numbers[511] = SIZE - 1
    return numbers


NUMBERS = _numbers()


def trigram_counts(docs: DataFrame) -> DataFrame:
    """Character trigrams of all lower-cased texts (``trigram``, ``n``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SIZE ** 3, "i8")
        for batch in batches:
            for start in range(0, len(batch), 200):
                text = " ".join(t for t in batch["text"].iloc[start:start + 200] if t)
                x = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
                x = NUMBERS[np.minimum(x, 511)]
                total += np.bincount((x[:-2] * SIZE + x[1:-1]) * SIZE + x[2:], minlength=SIZE ** 3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"trigram": seen, "n": total[seen]})

    return (docs.select("text").mapInPandas(count, "trigram long, n long")
            .groupBy("trigram").agg(F.sum("n").alias("n")))


@dataclass
class CharacterModel:
    """Log-probabilities of a letter after the two before it."""

    log_p: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        counts = np.zeros(SIZE ** 3)
        for row in trigram_counts(docs).collect():  # at most SIZE ** 3 rows
            counts[row.trigram] = row.n
        counts = counts.reshape(SIZE, SIZE, SIZE)
        pairs = counts.sum(axis=0) + 0.1
        back_off = pairs / pairs.sum(axis=1, keepdims=True)
        return cls(np.log((counts + 2 * back_off) / (counts.sum(axis=2, keepdims=True) + 2)))

    def restore(self, choices: Sequence[Sequence[tuple[str, float]]]) -> str:
        """The likeliest way to pick one string from every position, given their costs."""
        log_p, paths = self.log_p, {(0, 0): (0.0, "")}
        for options in [*choices, [(" ", 0.0)]]:
            longer: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in paths.items():
                for letters, cost in options:
                    first, second, total = a, b, score - cost
                    for letter in letters:
                        third = int(NUMBERS[min(ord(letter), 511)])
                        total += log_p[first, second, third]
                        first, second = second, third
                    if total > longer.get((first, second), (-math.inf,))[0]:
                        longer[first, second] = (total, text + letters)
            paths = longer
        return max(paths.values())[1].strip()


def word_lattice(word: str, spaced: bool = False) -> list[list[tuple[str, float]]]:
    """What each character of a disguised word, or each run of one, may stand for.

    With ``spaced`` a word may begin at any character.
    """
    lattice = []
    for run in RUN.finditer(word):
        letter, length = run[1], len(run[0])
        options = [(letter * length if length < 3 else letter, 0.0)]
        if length > 2:
            options.append((letter * 2, 0.0))
        options += [(x * n, SWAP_COST) for x in LOOKALIKES.get(letter, "") for n in {1, min(length, 2)}]
        if spaced and lattice:
            options += [(" " + x, cost) for x, cost in options]
        lattice.append(options)
    return lattice


def restore_pieces(lattice: list[list[tuple[str, float]]], model: CharacterModel) -> list[str]:
    """The words of a lattice; a long one is read in overlapping pieces."""
    half = LONGEST_WORD // 2
    return [word for start in range(0, max(len(lattice) - half, 1), half)
            for word in model.restore(lattice[start:start + LONGEST_WORD]).split()]


def restored_words(chunk: str, model: CharacterModel) -> list[str]:
    """A chunk's words as written and, if it looks disguised, as restored."""
    raw = chunk.lower()
    word = EDGES.sub("", raw)
    disguised_end = ENDING.search(raw) is not None
    if word.isalpha() and raw[0] == word[0] and not disguised_end and len(set(word)) > len(word) - 2:
        return [word]  # nothing stands for a letter and none stands three times
    found = {word, *BREAKS.split(word)}
    only_lookalikes = all(c in LOOKALIKES for c in raw)
    if only_lookalikes or any(map(str.isalpha, raw)):
        joined = re.sub(r"[.\-_*]", "", word) if SET_APART.fullmatch(word) else word
        if only_lookalikes or joined != word or DISGUISED.search(word) or raw[:1] in LOOKALIKES or disguised_end:
            # an edge may be part of the disguise: $cum
            readings = {joined, ENDS.sub("", raw), *PLAIN_BREAKS.split(raw)} | ({raw} if only_lookalikes else set())
            found.update(w for x in readings if x for w in restore_pieces(word_lattice(x), model))
    return sorted(found - {""})


def spaced_words(text: str, model: CharacterModel) -> list[str]:
    """Words spelled out with spaces, put together again."""
    found = []
    for match in SPACED.finditer(text):
        letters = "".join(match[0].lower().split())
        # longer runs are tables or lists; they are read in overlapping pieces
        for start in range(0, len(letters), LONGEST_WORD // 2):
            piece = letters[start:start + LONGEST_WORD]
            if sum(map(str.isalpha, piece)) >= 3:
                found += model.restore(word_lattice(piece, spaced=True)).split()
    return found


def word_features(word: str) -> list[str]:
    """The word and its beginnings of four to eight letters."""
    return [word + " ", *{word[:n] for n in range(4, 9) if len(word) >= n}] if len(word) > 2 else []


@dataclass
class ToxicityModel:
    """Weights of word features; a text's evidence is the sum over those it has."""

    language: CharacterModel
    weights: dict[str, float]
    intercept: float

    def __post_init__(self):
        self.seen: set[str] = set()
        self.telling: dict[str, list[str]] = {}

    def _features(self, text: str) -> set[str]:
        chunks = set(text.split())
        unseen = chunks - self.seen
        for chunk in unseen:
            found = [f for w in restored_words(chunk, self.language) for f in word_features(w) if f in self.weights]
            if found:
                self.telling[chunk] = found
        if len(self.seen) > KEPT_WORDS:
            self.seen.clear()
            self.telling = {c: f for c, f in self.telling.items() if c in chunks}
            unseen = chunks
        self.seen |= unseen
        features = {f for chunk in chunks if chunk in self.telling for f in self.telling[chunk]}
        for word in spaced_words(text, self.language):
            features.update(f for f in word_features(word) if f in self.weights)
        return features

    def score(self, text: str | None) -> float:
        total = self.intercept + sum(self.weights[f] for f in self._features(text or ""))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def fit_weights(texts: Sequence[tuple[str, int]], language: CharacterModel, base_rate: float,
                features: int = 2000, steps: int = 600, shrink: float = 2e-4) -> ToxicityModel:
    """Logistic regression on the features that most set toxic texts apart.

    Weights are never negative: no word makes an insult harmless.
    """
    counts, known, earlier = (Counter(), Counter()), {}, set()
    distinct: list[tuple[str, int]] = []

    def own_features(text: str) -> set[str]:
        own = {f for w in spaced_words(text, language) for f in word_features(w)}
        for c in set(text.split()):
            if c not in known:
                known[c] = tuple(sys.intern(f) for w in restored_words(c, language) for f in word_features(w))
            own.update(known[c])
        return own

    for text, toxic in texts:
        copies = copy_keys(set(text.split()))
        if not copies & earlier:  # a near copy would make its chance words look telling
            earlier |= copies
            distinct.append((text, toxic))
            counts[toxic].update(own_features(text))
    y = [toxic for _, toxic in distinct]
    y = np.array(y, "f4")
    toxic_n, clean_n = max(float(y.sum()), 1), max(float((1 - y).sum()), 1)
    lift = {f: n * math.log((n / toxic_n) / ((counts[0][f] + 0.5) / clean_n))
            for f, n in counts[1].items() if n > 1 and n / toxic_n > 4 * counts[0][f] / clean_n}
    names = sorted(lift, key=lambda f: (-lift[f], f))[:features]
    places = {f: i for i, f in enumerate(names)}
    x = np.zeros((len(distinct), len(names) + 1), "f4")
    x[:, -1] = 1
    for row, (text, _) in zip(x, distinct, strict=True):
        row[[places[f] for f in own_features(text) if f in places]] = 1
    rate = min(max(base_rate, 1e-4), 1 - 1e-4)
    share = np.where(y == 1, rate / toxic_n, (1 - rate) / clean_n).astype("f4")
    w = np.zeros(len(names) + 1, "f4")
    w[-1] = math.log(rate / (1 - rate))
    ahead, top = w.copy(), np.ones(len(w), "f4")
    for _ in range(20):  # the steepest curvature bounds the step
        top = (x @ top * share) @ x
        steepest = float(np.linalg.norm(top)) or 1.0
        top /= steepest
    for step in range(steps if len(names) else 0):
        error = (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) * share
        slope = error @ x
        slope[:-1] += np.float32(shrink * rate) * ahead[:-1]
        new = ahead - slope * np.float32(4 / steepest)
        new[:-1] = np.maximum(new[:-1], 0)
        ahead, w = new + np.float32(step / (step + 3)) * (new - w), new
    return ToxicityModel(language, {f: float(v) for f, v in zip(names, w, strict=False) if v > 1e-3}, float(w[-1]))


def copy_keys(chunks: set[str]) -> set[tuple]:
    """Two keys that near copies mostly share: least hashes of the distinct chunks."""
    if len(chunks) < 10:
        return set()
    hashes = np.array([zlib.crc32(c.encode("utf-8", "replace")) for c in chunks], "u8")
    least = [int((hashes * m % 4_294_967_291).min()) for m in (1, 40_503, 69_069, 1_664_525, 22_695_477, 134_775_813)]
    return {(0, *least[:3]), (1, *least[3:])}


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Learn from labelled documents (``doc_id``, ``toxic``) and the language of all.

    At most ``per_class`` toxic and as many clean documents are used, picked by a hash of
    their id. Labels that are null, or of no document, are left out; without any toxic
    document every text gets a score near 0.
    """
    labels = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = labels.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("doc_id")
    picked = (labels.where("toxic = 1").orderBy(order, "doc_id").limit(per_class)
              .union(labels.where("toxic = 0").orderBy(order, "doc_id").limit(per_class)))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where("text IS NOT NULL").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return fit_weights([(r.text, r.toxic) for r in rows], CharacterModel.fit(docs), total)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row.

    Null and empty texts get the score of a text without any sign of toxicity. Columns of
    the added names are replaced.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid4().hex

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # the words it has seen belong to the worker, not to the shared model
        own = kept(("toxicity", name), lambda: replace(shared.value))
        for texts in batches:
            yield pd.Series([own.score(text) for text in texts], dtype=float)

    return (docs.withColumn("score", score("text"))
            .withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0)))
