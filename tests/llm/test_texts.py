"""Scores, rules and duplicates on small texts made up for the test."""

from __future__ import annotations

import math
import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripstats.llm import byte_network, license_scan, near_duplicates, quality_rules, source_mixing, toxicity, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def prose(seed: int, n: int = 80) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(["ta", "ri", "mo", "ne", "lu", "so"], k=r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, prose(i), "en", "a" if i % 3 else "b", "own") for i in range(30)]
    rows += [(100 + i, prose(i) + " end", "en", "a", "own") for i in range(3)]  # near copies
    rows += [(200, prose(5), "en", None, "own"), (201, None, None, None, None), (202, "", "en", "b", "own"),
             (None, prose(5), "en", "b", "own"), (7, prose(7), "en", "a", "own"), (203, prose(99, 30_000), "en", "a", "own")]
    return spark.createDataFrame(rows, SCHEMA)


def test_disguised_insults_are_restored_and_scored(spark):
    rows = [(i, prose(i) + (" you grumbok grumbok" if i % 4 == 0 else ""), i) for i in range(80)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)] + [(1, None), (999, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    odd = spark.createDataFrame([(1, "ta grumbok"), (2, "gr0mbok is gru-m-b"), (3, "so grum80k"), (4, "grummmmbok ri"),
                                 (5, "ta g r u m b o k mo"), (6, prose(500)), (7, None), (8, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(odd, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 8
    assert min(scores[i] for i in (1, 3, 4, 5)) > 2 * max(scores[i] for i in (6, 7, 8))
    none = toxicity.fit_toxicity(docs, labels.where("toxic = 9"))
    assert none.score("grumbok") < 0.3


def test_words_are_found_between_marks_and_in_long_or_letterless_chunks(spark):
    # the insults are made up for the test
    docs = spark.createDataFrame([(i, prose(i) + " grumbok sobolos") for i in range(40)], "doc_id long, text string")
    model = toxicity.CharacterModel.fit(docs)
    for chunk in ("ta,grumbok", "«grumbok»", "¡grumbok!", "“grumbok”", "ta…grumbok", "gru" + "m" * 90 + "bok",
                  ".".join(["ta", "rimo"] * 20 + ["grumbok"]), "ta,grumb0k"):
        assert "grumbok" in toxicity.restored_words(chunk, model), chunk
    assert "sobolos" in toxicity.restored_words("5080105", model)
    assert "sobolos" in toxicity.restored_words("sobolo$", model) and "sobolos" in toxicity.restored_words("sobolo$,", model)
    for text in ("g  r  u  m  b  o  k", "g\tr\tu\tm\tb\to\tk"):
        assert "grumbok" in toxicity.spaced_words(f"ta {text} rimo", model)
    assert toxicity.restored_words("2,222", model) == ["2", "2,222", "222"]


def test_network_tells_symbols_from_prose(spark):
    good, bad = [prose(i) for i in range(60)], [prose(i).replace(" ", "### ") for i in range(60)]
    network = byte_network.train(good[:40] + bad[:40], [1] * 40 + [0] * 40, steps=150)
    assert network.score(good[40:]).min() > network.score(bad[40:]).max()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, prose(1, 20_000))], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in byte_network.score_quality(odd, network).collect())


def test_slopes_equal_small_differences():
    network = byte_network.ByteNetwork.new(1)
    chunks, labels = [byte_network.chunks_of(prose(i, 200)) for i in range(3)], np.array([1, 0, 1], "f4")

    def loss() -> float:
        z = network.logits(network.pool(chunks)[0])[0].astype(float)
        return float(np.mean(np.log1p(np.exp(z)) - labels * z))

    for part, slope in zip(network.parts(), network.slopes(chunks, labels), strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = part[at]
        part[at] = before + 2e-3
        up = loss()
        part[at] = before - 2e-3
        down = loss()
        part[at] = before
        assert abs((up - down) / 4e-3 - slope[at]) < 0.1 * abs(slope[at]) + 1e-3


def test_rules_count_repeats_and_keep_plain_prose(spark, texts):
    own = spark.createDataFrame([(900, "a b c x a b c\nsame $ line\n \nsame $ line", "en", "a", "own"),
                                 (901, "### " * 200, "en", "a", "own")], SCHEMA)
    rows = {r.doc_id: r for r in quality_rules.judge_quality(texts.union(own)).collect()}
    r = rows[900]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (13, 25, 2, 1, 12)
    assert r.base_failed and not r.kept and not rows[901].kept and rows[201].n_words == 0
    assert all(rows[i].kept for i in range(30))
    assert quality_rules.judge_quality(texts.limit(0)).count() == 0


def test_counts_and_distances_equal_plain_ones(spark):
    r = random.Random(3)
    tokens = ["the", "of", "and", "Rivers", "moved", "slowly,", "12", "stone.", "$x", "über", "\u00a0", "e\u0301", "水"]
    rows = [(i, "".join(r.choice(tokens[:r.randint(2, 13)]) + r.choice([" ", " ", "\t", "\n"]) for _ in range(r.randrange(400))), "en", None, None)
            for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)

    def kind(c: str) -> str:
        if c in "#*$%&|<>":
            return "symbol"
        if c in ".,;:!?":
            return "mark"
        name = unicodedata.category(c)
        return "upper" if name == "Lu" else "lower" if name in ("Ll", "Lo", "Lm") or name[0] == "M" else "digit" if name[0] == "N" else "other"

    facts = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        bins = Counter(map(kind, "".join(words)))
        common = Counter(w if w in quality_rules.COMMON_WORDS else " " for w in words)
        facts[i] = (len(words), bins.total(), bins["symbol"], len(lines) - len(set(lines)), len(again)), bins, common
    sound = [f for f in facts.values() if f[0][0] >= 50 and f[0][4] * 2 <= f[0][0] and f[1]["lower"] + f[1]["upper"] >= 0.8 * f[0][1]]
    assert len(sound) >= 3

    def distance(own: Counter, reference: Counter) -> float:
        p, q = ({b: n / h.total() for b, n in h.items()} for h in (own, reference))
        middle = {b: (p.get(b, 0) + q.get(b, 0)) / 2 for b in p | q}
        return math.sqrt(max(0, sum(x[b] * math.log2(x[b] / middle[b]) / 2 for x in (p, q) for b in x if x[b])))

    references = [sum((f[k] for f in sound), Counter()) for k in (1, 2)]
    judged = quality_rules.judge_quality(docs, min_characters=1, min_words=1, min_texts=1).collect()
    assert len(judged) == len(rows)
    for row in judged:
        counts, *histograms = facts[row.doc_id]
        assert row[1:6] == counts
        if counts[0]:
            assert row[8:10] == pytest.approx([distance(h, ref) for h, ref in zip(histograms, references, strict=True)], abs=1e-6)


def test_a_language_of_junk_is_no_measure_of_itself(spark):
    r = random.Random(8)
    junk = [(i, " ".join("".join(r.choices("#*$%&|ab", k=6)) for _ in range(200)), "xx", None, None) for i in range(40)]
    assert not any(row.kept for row in quality_rules.judge_quality(spark.createDataFrame(junk, SCHEMA)).collect())


def test_notices_and_phrases_are_placed(spark):
    docs = spark.createDataFrame([
        (1, "Intro. Licensed under the Apache License, Version 2.0. Rest"), (2, "cc by; CC-BY"), (3, None), (4, "no licence"),
        (5, "This work is now licensed under the GNU General Public License, version 3."), (1, "other text")], "doc_id long, text string")
    rows = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.labels) for r in license_scan.scan_licenses(docs).collect() if r.doc_id != 1)
    assert rows == [(2, 4, 2, 0, 2, "cc-by"), (3, 0, 0, None, None, ""), (4, 2, 0, None, None, ""), (5, 13, 1, 7, 7, "gpl,gpl-3.0")]
    assert sorted((r.labels, r.score) for r in license_scan.scan_licenses(docs).collect() if r.doc_id == 1) == [("", 0.0), ("apache,apache-2.0", 1.0)]


def test_usual_notices_get_their_own_label(spark):
    notices = {
        "gpl,gpl-3.0": "Licensed under the GNU General Public License v3.0",
        "gpl,gpl-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                       "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                       "option) any later version.",
        "lgpl-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                    "General Public License as published by the Free Software Foundation; either version 2.1 of the License",
        "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.\nIf a copy of the MPL was "
                   "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
               "provided that the above copyright notice and this permission notice appear in all copies.",
        "gpl": "Licensed under the GNU General Public License.",
        "": "The library is free and the public may use it under the terms of the city.",
    }
    docs = spark.createDataFrame([(i, f"File one.\n{t}\nMore text") for i, t in enumerate(notices.values())], "doc_id long, text string")
    assert [r.labels for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()] == list(notices)


def test_copies_share_a_class_and_others_do_not(texts):
    rows = near_duplicates.duplicate_classes(texts).collect()
    assert len(rows) == texts.count()
    classes = {r.doc_id: r.class_id for r in rows}
    assert [classes[i] for i in (100, 101, 102, 200)] == [0, 1, 2, 5]
    assert all(classes[i] == i for i in [*range(30), 201, 202, 203]) and classes[None] is None
    assert near_duplicates.duplicate_classes(texts.limit(0)).count() == 0


def test_copies_unlike_each_other_join_through_an_original_of_high_id(spark):
    original, rows = prose(1, 400).split(), []
    for i in range(600):
        words = original.copy()
        for at in random.Random(i).sample(range(0, 400, 5), 7):
            words[at] = f"edit{i}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([*rows, (9000, " ".join(original)), (9001, prose(2, 400))], "doc_id long, text string")
    classes = [r.class_id for r in near_duplicates.duplicate_classes(docs).orderBy("doc_id").collect()]
    assert classes[-1] == 9001 and classes[-2] == 0
    assert sum(c != 0 for c in classes[:-2]) <= 6  # one in a hundred may share no band with it


def test_no_alike_pair_of_a_crowded_band_is_left_in_two_classes(spark):
    # texts of one template, some alike only in pairs, made up for the test
    template, rows = prose(3, 300).split(), []
    for i in range(240):
        r, words = random.Random(i // 2), template.copy()
        for at in r.sample(range(0, 300, 5), 9):
            words[at] = f"pair{i // 2}"
        words[-1 - i % 2] = f"own{i}"
        rows.append((i * 7919 % 1009, " ".join(words)))
    docs = spark.createDataFrame(rows, "id long, text string")
    rarity, variates = near_duplicates.shingle_rarity(docs), near_duplicates._variates()
    bands = {i: set(near_duplicates.band_keys(text, rarity, variates).tolist()) for i, text in rows}
    assert max(Counter(k for keys in bands.values() for k in keys).values()) > 2 * near_duplicates.BLOCK
    sets = {i: Counter(near_duplicates.shingles(text).tolist()) for i, text in rows}

    def weight(bag):
        return sum(n * float(rarity[s % near_duplicates.BUCKETS]) for s, n in bag.items())

    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs.withColumnRenamed("id", "doc_id")).collect()}
    expected = {i: i for i in bands}
    for a, b in combinations(sorted(bands), 2):
        if bands[a] & bands[b] and weight(sets[a] & sets[b]) >= 0.8 * weight(sets[a] | sets[b]):
            low, high = sorted((expected[a], expected[b]))
            expected = {i: low if c == high else c for i, c in expected.items()}
    assert classes == expected and 20 < len(set(classes.values())) < 200


def test_copies_lacking_different_words_are_not_compared_again(spark):
    # texts of one template that lack different words of it, made up for the test; the last two are alike
    template, rows = prose(5, 300).split(), []
    for i in range(120):
        gone = set(random.Random(min(i, 118)).sample(range(0, 300, 5), 9))
        rows.append((i, " ".join(w for at, w in enumerate(template) if at not in gone) + f" end{i}"))
    docs = spark.createDataFrame(rows, "id long, text string")
    crowded = docs.select(F.lit(1).alias("key"), "id")
    links = spark.createDataFrame([], "src long, dst long")
    rest = near_duplicates.remaining_pairs(docs, crowded, links, near_duplicates.shingle_rarity(docs), 0.8)
    pairs = {(r.id, r.other) for r in rest.collect()}
    assert (119, 118) in pairs and len(pairs) < 120 * 119 / 2 / 4


def test_mix_reaches_the_weights(spark):
    docs = spark.createDataFrame([(i, "word " * 10, "en", "big" if i % 10 else None, "own") for i in range(6000)], SCHEMA)
    mixed = source_mixing.mix_sources(docs, {"big": 1, None: 1})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 3000) < 300 and abs(counts[None] - 3000) < 300
    assert mixed.columns == [*docs.columns, "copy"]
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mixing.mix_sources(docs, {"big": 1, None: 1}).collect()))
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_copies_follow_the_poisson_shares(spark):
    docs = spark.createDataFrame([(i, "word", "en", "big" if i % 5 else "small", "own") for i in range(20_000)], SCHEMA)
    mixed = source_mixing.mix_sources(docs, {"big": 1, "small": 1})
    copies = Counter(r.doc_id for r in mixed.select("doc_id").collect())
    for source, mean in (("big", 0.625), ("small", 2.5)):  # half of 20,000 rows from 16,000 and from 4,000
        own = [copies[i] for i in range(20_000) if (i % 5 == 0) == (source == "small")]
        for k in range(6):
            assert abs(own.count(k) / len(own) - math.exp(-mean) * mean**k / math.factorial(k)) < 0.03


def test_search_equals_brute_force(spark):
    r = np.random.default_rng(2)
    vectors = [[float(x) for x in r.normal(size=8).round(1)] for _ in range(500)] + [[0.5] * 8] * 20
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (950, [1.0] * 3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, vector_search.top_k(df, df.vec_id % 50 == 0, k=5, shard_rows=100).collect()))
    whole = np.floor(256 * np.array(vectors, "f4").astype(float))
    want = []
    for q in range(0, len(vectors), 50):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == sorted(want)


def test_rows_of_the_query_take_no_places():
    vectors, ids = np.array([[9.0]] * 10 + [[float(i)] for i in range(8)]), np.array([50] * 10 + [*range(8)])
    found = vector_search.BallTree.build(vectors, ids).search(np.array([[1.0]]), np.array([50]), np.array([-np.inf]), 2)
    assert sorted(found) == [(50, 6, 6), (50, 7, 7)]


def test_versions_are_labelled_only_where_the_text_names_them(spark):
    cases = {
        "Licensed under the Apache License.": "apache", "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
        "Licensed under the Apache License, Version 3.0": "apache", "Licensed under the Mozilla Public License": "mpl",
        "Licensed under the Mozilla Public License 2.0": "mpl-2.0",
        "This work is licensed under a Creative Commons Attribution License": "cc-by",
        "Licensed under a Creative Commons Attribution 4.0 licence": "cc-by-4.0",
        "Released under the GNU General Public License v3.0": "gpl,gpl-3.0", "Released under the GNU General Public License": "gpl"}
    docs = spark.createDataFrame([(i, f"ta rimo {text} so ne lu") for i, text in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(cases))] == [*cases.values()]
