"""Rule-based quality verdicts from repetition and from unusual distributions.

Besides plain repetition rules, each text's histogram of character classes and of common
words is compared with a reference for its language, by Jensen-Shannon distance (0: alike,
1: nothing in common). The reference is the histogram of the language's sound texts: those
that pass the repetition rules and consist mostly of letters, so junk can't shape it. Short
texts have chance histograms, so each distance only counts from a minimum length on.
Everything is built-in SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstats.session import fresh_folder

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that it for on was be as with by this are at from "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les des en un du une que est pour qui dans par sur pas au plus "
    "el los las y se del por con no su para lo como más pero sus ya o este"
).split()
SPACE = r"[\\x09-\\x0D\\x20]"
# Classes of characters in words. Letters in lower case or without case are "lower", all that
# is left "other".
CLASSES = {"upper": r"\\p{Lu}", "digit": r"\\p{N}", "symbol": r"[#*$%&|<>]", "mark": r"[.,;:!?]"}
LETTERS = r"\\p{Ll}\\p{Lo}\\p{Lm}\\p{M}"
# Usual shares in prose, for languages with too few sound texts.
PROSE = {"lower": 0.94, "upper": 0.03, "mark": 0.025, "digit": 0.005}


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every text; a null text has no words.

    A word is a run of characters other than ASCII white space. Repeated windows are
    found by 64-bit hashes of three words each.
    """
    common = ", ".join(f"'{w}'" for w in dict.fromkeys(COMMON_WORDS))
    of_rest = {name: f"length(rest) - length(regexp_replace(rest, '{p}+', ''))" for name, p in CLASSES.items()}
    steps = [
        {"text": "coalesce(text, '')"},
        {"words": f"array_remove(split(text, '{SPACE}+'), '')",
         "lines": f"filter(split(text, '\\n'), x -> x rlike '[^\\\\x09-\\\\x0D\\\\x20]')",
         "rest": rf"regexp_replace(text, '[{LETTERS}\\x09-\\x0D\\x20]+', '')"},
        {"n_words": "cast(size(words) AS long)", "word_chars": "cast(length(array_join(words, '')) AS long)",
         "n_dup_lines": "cast(size(lines) - size(array_distinct(lines)) AS long)",
         "common": f"sort_array(filter(words, w -> w IN ({common})))",
         "windows": "CASE WHEN size(words) < 3 THEN array() ELSE transform(slice(words, 1, size(words) - 2), "
                    "(w, i) -> xxhash64(w, words[i + 1], words[i + 2])) END",
         **of_rest},
        {"n_symbols": "cast(symbol AS long)",
         "lower": "word_chars - length(rest)", "other": "length(rest) - upper - digit - symbol - mark",
         "kinds": "array_distinct(common)",
         # only texts with a repeated window need to know where
         "placed": "CASE WHEN size(array_distinct(windows)) < size(windows) "
                   "THEN sort_array(transform(windows, (h, i) -> struct(h, i))) ELSE array() END"},
        {"starts": "transform(kinds, w -> array_position(common, w))",
         "again": "transform(filter(placed, (x, k) -> (k > 0 AND placed[greatest(k - 1, 0)].h = x.h) OR "
                  "(k < size(placed) - 1 AND placed[least(k + 1, size(placed) - 1)].h = x.h)), x -> x.i)"},
        {"n_repeat_words": "cast(size(array_distinct(flatten(transform(again, i -> array(i, i + 1, i + 2))))) AS long)",
         "characters": "filter(array(" + ", ".join(f"struct('{c}' AS bin, cast({c} AS double) AS n)"
                                                    for c in ("lower", *CLASSES, "other")) + "), x -> x.n > 0)",
         "frequent": "filter(concat(transform(kinds, (w, i) -> struct(w AS bin, cast(coalesce(get(starts, i + 1), "
                     "size(common) + 1) - starts[i] AS double) AS n)), "
                     "array(struct(' ' AS bin, cast(n_words - size(common) AS double) AS n))), x -> x.n > 0)"},
    ]
    measured = docs.select("doc_id", "text", "lang")
    for step in steps:
        measured = measured.withColumns({name: F.expr(e) for name, e in step.items()})
    return measured.select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "characters", "frequent")


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def sound_texts(measures: DataFrame) -> DataFrame:
    """Texts that pass the base rules and are letters for four fifths at least."""
    letters = F.expr("aggregate(filter(characters, x -> x.bin IN ('lower', 'upper')), 0D, (n, x) -> n + x.n)")
    return measures.where(~base_failed() & (letters >= 0.8 * F.col("word_chars")))


def reference_histogram(measures: DataFrame, histogram: str, min_texts: int) -> DataFrame:
    """Share of every bin among all given texts of a language (``_lang``, map of shares), for
    languages where ``min_texts`` or more share a bin."""
    bins = (measures.select("lang", F.explode(histogram).alias("x"))
            .groupBy("lang", "x.bin").agg(F.sum("x.n").alias("n"), F.count("*").alias("texts")))
    return (bins.groupBy(F.col("lang").alias("_lang"))
            .agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_n"), F.sum("n").alias("_all"),
                 F.max("texts").alias("_texts"))
            .where(F.col("_texts") >= min_texts)
            .select("_lang", F.transform_values("_n", lambda _, n: n / F.col("_all")).alias(f"_{histogram}")))


def js_distance(histogram: str, total: Column) -> Column:
    """Jensen-Shannon distance of a text's histogram from its language's; null without one."""

    def part(x: Column) -> Column:
        p, q = x["n"] / total, F.coalesce(F.element_at(f"_{histogram}", x["bin"]), F.lit(0.0))
        middle = (p + q) / 2
        # a bin that the text lacks adds q / 2, so start from 1/2 and take out the others
        return (p * F.log2(p / middle) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0) - q) / 2

    divergence = F.aggregate(histogram, F.lit(0.5), lambda total, x: total + part(x))
    return F.when((total > 0) & F.col(f"_{histogram}").isNotNull(), F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), divergence))))


def judge_quality(docs: DataFrame, max_character_distance: float = 0.3, max_word_distance: float = 0.3,
                  min_characters: int = 200, min_words: int = 150, min_texts: int = 20) -> DataFrame:
    """Measures and verdict of every document.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored. A text
    fails the base rules with under 50 words, or with over half of its words in repeated
    three-word windows. Else it is kept if neither distance is too large; a distance is
    null, and never too large, below the minimum length. Texts without a language are
    compared with the sound ones among them. In a language with fewer than ``min_texts``
    sound texts, characters are compared with the usual shares in prose, and common words
    aren't. Measures are written once and read for both the references and the verdicts.
    """
    spark = docs.sparkSession
    stored = fresh_folder(spark, "quality-measures")
    text_measures(docs).write.parquet(stored)
    measures = spark.read.parquet(stored)
    for histogram in ("characters", "frequent"):
        reference = reference_histogram(sound_texts(spark.read.parquet(stored)), histogram, min_texts)
        measures = measures.join(reference, F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang")
    prose = F.create_map(*(F.lit(x) for share in PROSE.items() for x in share))
    measures = measures.withColumn("_characters", F.coalesce("_characters", prose))
    return (measures.withColumns({
        "character_distance": F.when(F.col("word_chars") >= min_characters, js_distance("characters", F.col("word_chars"))),
        "word_distance": F.when(F.col("n_words") >= min_words, js_distance("frequent", F.col("n_words"))),
        "base_failed": base_failed()})
        .withColumn("kept", ~F.col("base_failed")
                    & (F.coalesce("character_distance", F.lit(0.0)) <= max_character_distance)
                    & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "character_distance", "word_distance"))
