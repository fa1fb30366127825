"""Find licence notices in texts by voting on diagonals.

Every rolling word k-gram of every text is joined by hash to the places where it stands
in a licence template. A notice leaves many hits at one offset between text and template,
a diagonal. Votes are counted by diagonal, neighbouring diagonals are merged, as an added
or missing word moves the rest of a notice by one, and the merged span is verified by how
much of the template it covers. Everything is built-in SQL expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that name a licence wherever their words stand in a row, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Names that short notices give to a licence, by label.
NAMES = {
    "apache": ("Apache License",),
    "mpl": ("Mozilla Public License", "MPL"),
    "apache-1.1": ("Apache License, Version 1.1", "Apache License 1.1", "Apache-1.1"),
    "apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "mit-notice": ("MIT License", "MIT"),
    "isc": ("ISC License", "ISC"),
    "bsd-notice": ("BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-3-Clause"),
    "mpl-1.1": ("Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL-1.1", "MPL 1.1"),
    "mpl-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL-2.0", "MPL 2.0"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL"),
    "lgpl": ("GNU Lesser General Public License", "GNU LGPL", "LGPL"),
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL"),
    **{f"{short.lower()}-{v}": tuple(f"{name}{sep}{n}" for name in (f"GNU {long}", f"GNU {short}", short)
                                     for sep in (", version ", " v", " ") for n in {v, v.removesuffix(".0")})
       for short, long, versions in (("GPL", "General Public License", ("2.0", "3.0")),
                                     ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
                                     ("AGPL", "Affero General Public License", ("3.0",))) for v in versions},
    **{f"cc-{kind.lower()}-{v}": (f"CC {kind} {v}", f"Creative Commons {name} {v}", f"a Creative Commons {name} {v}")
       for kind, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
       for v in ("2.0", "2.5", "3.0", "4.0")},
    **{f"cc-{kind.lower()}": (f"CC {kind} license", f"Creative Commons {name} License", f"a Creative Commons {name} License")
       for kind, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"))},
}
# None shares three in five of its word triples with plain prose.
LEAD_INS = ("Licensed under {}", "Licensed under the {}", "Released under the {}", "terms of the {}",
            "SPDX-License-Identifier: {}")
GNU_HEADER = ("{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
              "the Free Software Foundation, either version {2} of the License, or (at your option) any later version")
GNU_ONLY = ("{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} version {2} "
            "as published by the Free Software Foundation")
GNU_TITLE = ("GNU {1} Version {2}, {3} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and "
             "distribute verbatim copies of this license document, but changing it is not allowed")
GNU = (("gpl-2.0", "This program", "General Public License", "2", "June 1991"),
       ("gpl-3.0", "This program", "General Public License", "3", "29 June 2007"),
       ("lgpl-2.1", "This library", "Lesser General Public License", "2.1", "February 1999"),
       ("lgpl-3.0", "This library", "Lesser General Public License", "3", "29 June 2007"),
       ("agpl-3.0", "This program", "Affero General Public License", "3", "19 November 2007"))
# Headers and full texts, cut into passages that are found one by one.
PASSAGES = (
    ("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                   "associated documentation files, to deal in the software without restriction"),
    ("mit-notice", "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                   "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies or substantial "
                   "portions of the Software"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    ("apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                   "REPRODUCTION, AND DISTRIBUTION"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at"),
    ("mpl-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity that "
                "creates, contributes to the creation of, or owns Covered Software"),
    ("bsd-notice", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                   "provided that the following conditions are met"),
    ("bsd-notice", "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                   "following disclaimer"),
    ("bsd-notice", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                   "following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)
TEMPLATES = (
    *((label, lead_in.format(name)) for label, names in NAMES.items() for name in names for lead_in in LEAD_INS),
    *((label, form.format(*rest)) for label, *rest in GNU for form in (GNU_HEADER, GNU_ONLY, GNU_TITLE)),
    *PASSAGES,
)
REACH = 200  # no span is as long in words
NOT_A_WORD = r"[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_words``: runs of letters, digits and non-ASCII characters, A-Z in lower case.

    lower() is quicker, but turns two non-ASCII capitals into ASCII letters.
    """
    plain = F.coalesce(text, F.lit(""))
    lowered = F.when(plain.rlike("[Kİ]"), F.translate(plain, UPPER, LOWER)).otherwise(F.lower(plain))
    return docs.withColumn("_lowered", lowered).withColumn(
        "_words", F.expr(f"array_remove(split(_lowered, '{NOT_A_WORD}'), '')"))


def gram_hashes(k: int) -> str:
    """SQL for the hash of every ``k`` words in a row, in order."""
    others = "".join(f", _words[i + {j}]" for j in range(1, k))
    return (f"CASE WHEN size(_words) < {k} THEN array() ELSE "
            f"transform(slice(_words, 1, size(_words) - {k - 1}), (w, i) -> xxhash64(w{others})) END")


def phrase_places(docs: DataFrame) -> DataFrame:
    """Add ``_places``: where each phrase stands, as an array of (word, label)."""
    tests, seen = [], []
    for phrase, label in PHRASES.items():
        first, *rest = phrase.split()
        tests.append(f"WHEN w = '{first}'" + "".join(f" AND get(_words, i + {j}) = '{r}'" for j, r in enumerate(rest, 1))
                     + f" THEN struct(i AS word, '{label}' AS label)")
        seen.append(NOT_A_WORD.join(phrase.split()))
    places = f"filter(transform(_words, (w, i) -> CASE {' '.join(tests)} END), x -> x IS NOT NULL)"
    none = "cast(array() AS array<struct<word: int, label: string>>)"
    # few texts hold a phrase at all, and a search of the text tells
    return docs.withColumn("_places", F.expr(f"CASE WHEN _lowered rlike '{'|'.join(seen)}' THEN {places} ELSE {none} END"))


def version_place(label: str, text: str) -> tuple[int, int] | None:
    """First and last word of a template that state its label's version; None without one."""
    version = re.search(r"-(\d+)\.(\d+)$", label)
    if not version:
        return None
    words = re.findall("[0-9a-z]+", text.lower())
    major = [i for i, word in enumerate(words) if word.removeprefix("v") == version[1]]
    whole = [i for i in major if words[i + 1:i + 2] == [version[2]]]
    return (whole[0], whole[0] + 1) if whole else (major[0], major[0])


def template_positions(spark: SparkSession, k: int) -> DataFrame:
    """Hash and place of every k-gram of every template; a few thousand rows.

    ``tells`` is true for k-grams that hold the whole version, and null for templates of a
    licence without one.
    """
    rows = [(i, label, text, *(version_place(label, text) or (None, None))) for i, (label, text) in enumerate(TEMPLATES)]
    templates = spark.createDataFrame(rows, "template int, label string, text string, first int, last int")
    grams = with_words(templates).withColumn("_grams", F.expr(gram_hashes(k)))
    return grams.select("template", "label", F.size("_grams").alias("grams"), "first", "last", F.posexplode("_grams").alias("at", "hash")).select(
        "template", "label", "grams", "at", "hash", F.expr(f"at <= first AND at + {k - 1} >= last").alias("tells"))


def template_spans(docs: DataFrame, k: int = 3, shift: int = 2, min_covered: float = 0.6) -> DataFrame:
    """Spans of texts that hold a template.

    ``docs`` has the columns ``keys`` names and ``_words``. Diagonals up to ``shift`` words
    apart are one span; a span counts if it holds ``min_covered`` of the template's k-grams
    and none that it overlaps has more of them or, with as many, covers more. A template of
    one version of a licence counts only where the text names that version.
    Returns the keys, ``label``, ``first_word``, ``last_word`` and ``covered``.
    """
    keys = [c for c in docs.columns if not c.startswith("_")]
    hits = (docs.select(*keys, F.posexplode(F.expr(gram_hashes(k))).alias("word", "hash"))
            .join(F.broadcast(template_positions(docs.sparkSession, k)), "hash"))
    diagonals = (hits.withColumn("diagonal", F.col("word") - F.col("at"))
                 .groupBy(*keys, "template", "label", "grams", "diagonal")
                 .agg(F.collect_set("at").alias("at"), F.max("tells").alias("tells"), F.min("word").alias("first_word"), F.max("word").alias("last_word")))
    along = Window.partitionBy(*keys, "template").orderBy("diagonal")
    starts = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(along) > shift).cast("int"), F.lit(0))
    merged = (diagonals.withColumn("_starts", starts).withColumn("_span", F.sum("_starts").over(along))
              .groupBy(*keys, "template", "label", "grams", "_span")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("_votes"), F.max("tells").alias("_tells"),
                   F.min("first_word").alias("first_word"), (F.max("last_word") + k - 1).alias("last_word")))
    spans = merged.withColumn("covered", F.col("_votes") / F.col("grams")).where(F.col("covered") >= min_covered).where("_tells IS NOT FALSE")
    rank = F.struct("_votes", "covered")
    own = F.struct("first_word", "last_word", rank.alias("rank"))
    around = Window.partitionBy(*keys).orderBy("first_word").rangeBetween(-REACH, REACH)
    return (spans.withColumn("_all", F.collect_set(own).over(around))
            .where(~F.exists("_all", lambda x: (x.first_word <= F.col("last_word")) & (x.last_word >= F.col("first_word"))
                             & (x["rank"] > rank)))
            .select(*keys, "label", "first_word", "last_word", "covered"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named or noticed in every document, one row for each row.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text has no
    words. ``labels`` are sorted and joined by commas, and empty if there are none;
    ``first_word`` and ``last_word`` are the first and last places where a phrase starts,
    or null; ``score`` is the best covered share of a template, or 0. Texts are told
    apart by id and a hash, so repeated rows get the same answer.
    """
    keyed = docs.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_hash"), "text")
    words = with_words(keyed)
    base = phrase_places(words).select(
        "doc_id", "text_hash", F.size("_words").cast("long").alias("n_words"),
        F.size("_places").cast("long").alias("n_base"),
        F.array_min("_places.word").cast("long").alias("first_word"),
        F.array_max("_places.word").cast("long").alias("last_word"),
        F.array_sort(F.array_distinct("_places.label")).alias("_base"))
    found = (template_spans(words.select("doc_id", "text_hash", "_words"))
             .groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
             .agg(F.collect_set("label").alias("_noticed"), F.max("covered").alias("_covered")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    every = F.array_union("_base", F.coalesce("_noticed", F.array().cast("array<string>")))
    return base.join(found, same, "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("_base", ",").alias("base_labels"), F.array_join(F.array_sort(every), ",").alias("labels"),
        F.coalesce("_covered", F.lit(0.0)).alias("score"))
