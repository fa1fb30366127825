"""Classes of near-duplicate texts by consistent weighted sampling.

A text is the set of its five-word shingles, each weighed by how often it stands in the
text times how rare it is in the corpus. Improved consistent weighted sampling draws from
such a set so that two texts draw the same with the probability of their weighted Jaccard
similarity. Draws are grouped into bands; texts that share a band are compared in full.

1. Exact copies are folded into the one of smallest id.
2. Rarity comes from counts of hashed shingles over all texts.
3. In each band every text is compared with the smallest id it shares the band with.
4. Where some texts are unlike that one, all that share the band are compared with each
   other, except pairs that it already joins. Crowded bands are first split by the texts'
   further draws into small blocks. An original stands out there, as it is like most of
   its copies while they may be unlike each other; so all texts of a crowded band are then
   compared with those that have the most links.
5. What is left are texts that share a crowded band but no class. All such pairs are
   compared, but for those that can't be alike because too much of one stands nowhere else.
6. Links join texts into classes, named after their smallest id. So no two texts of
   different classes share a band and are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripstats.operators.graph import connected_components
from tripstats.session import fresh_folder, stored_once

SHINGLE = 5
BUCKETS = 1 << 16       # of hashed shingle counts
VARIATES = 1 << 10      # rows of random numbers; a shingle has one row of each kind
BANDS, ROWS = 12, 4     # at a similarity of 0.8 a pair shares a band in 998 of 1000 cases
AT_ONCE = 4096
BLOCK = 16              # up to so many texts are all compared with each other
CENTRES = 4             # texts of a crowded band that all others are compared with first
GROUP = 512             # crowded bands are dealt into groups of about so many texts
PARTS = 64              # a text's shingles are weighed in so many parts to bound its similarities
# Up to this many ids (8 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 4_000_000


def shingles(text: str | None) -> np.ndarray:
    """Sorted 32-bit hashes of a text's shingles, repeated as often as they occur.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, "<u4")
    h = np.fromiter(map(xxh3_64_intdigest, words), "u8", len(words))
    n = max(1, len(h) - SHINGLE + 1)
    mixed = np.zeros(n, "u8")
    for i in range(min(SHINGLE, len(h))):
        mixed = (mixed ^ h[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.sort((mixed >> np.uint64(32)).astype("<u4"))


def distinct(ordered: np.ndarray) -> np.ndarray:
    return ordered[np.diff(ordered, prepend=ordered[:1] + 1) != 0]


def shingle_rarity(texts: DataFrame) -> np.ndarray:
    """Damped inverse frequency of every bucket of hashed shingles, counted once for each text.

    The root keeps weights close together: with the plain logarithm the words that a large
    group of copies shares would count too little beside each copy's own edits.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, "i8")
        for batch in batches:
            for start in range(0, len(batch), 200):
                own = [distinct(shingles(text)) for text in batch["text"].iloc[start:start + 200]]
                total += np.bincount(np.concatenate(own) % BUCKETS, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    rows = (texts.select("text").mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # at most BUCKETS rows
    counts = np.ones(BUCKETS)
    for row in rows:
        counts[row.bucket] += row.n
    return np.sqrt(1 + np.log(counts.sum() / counts)).astype("f4")


def _variates() -> tuple[np.ndarray, ...]:
    random = np.random.default_rng(11)
    shape = (VARIATES, BANDS * ROWS)
    r, c = random.gamma(2.0, size=shape), random.gamma(2.0, size=shape)
    return r.astype("f4"), (1 / r).astype("f4"), np.log(c).astype("f4"), random.uniform(size=shape).astype("f4")


def band_keys(text: str, rarity: np.ndarray, variates: tuple[np.ndarray, ...]) -> np.ndarray | None:
    """One 64-bit key for each band, or None for a text without words."""
    own, times = np.unique(shingles(text), return_counts=True)
    if not len(own):
        return None
    r, per_r, log_c, beta = variates
    log_weight = np.log(times * rarity[own % BUCKETS]).astype("f4")
    best = np.full(BANDS * ROWS, np.inf, "f4")
    drawn = np.zeros(BANDS * ROWS, "u8")
    columns = np.arange(BANDS * ROWS)
    for start in range(0, len(own), AT_ONCE):
        part = own[start:start + AT_ONCE]
        steps, shift, luck = (part >> np.uint32(bits) & np.uint32(VARIATES - 1) for bits in (0, 11, 22))
        shift = beta.take(shift, axis=0)
        level = per_r.take(steps, axis=0)
        level *= log_weight[start:start + AT_ONCE, None]
        level += shift
        np.floor(level, out=level)
        score = level - shift
        score += 1
        score *= r.take(steps, axis=0)
        np.subtract(log_c.take(luck, axis=0), score, out=score)
        first = score.argmin(axis=0)
        least = score[first, columns]
        better = least < best
        best[better] = least[better]
        sample = part[first].astype("u8") << np.uint64(32) | level[first, columns].astype("i4").view("u4")
        drawn[better] = sample[better]
    keys = np.arange(1, BANDS + 1, dtype="u8")
    for row in drawn.reshape(BANDS, ROWS).T:
        keys = (keys ^ row) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    return keys.view("i8")


def with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose ``id`` is listed; few ids are broadcast, many are shuffled."""
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return texts.join(F.broadcast(ids) if few else ids, "id", "left_semi")


def similar_pairs(texts: DataFrame, pairs: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """The pairs (``id``, ``other``) whose weighted Jaccard similarity reaches the threshold."""

    @F.pandas_udf("binary")
    def shingle_bytes(text: pd.Series) -> pd.Series:
        return text.map(lambda t: shingles(t).tobytes())

    @F.pandas_udf("double")
    def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right, strict=True):
            a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
            every, place = np.unique(np.concatenate([a, b]), return_inverse=True)
            in_a, in_b = np.bincount(place[:len(a)], minlength=len(every)), np.bincount(place[len(a):], minlength=len(every))
            weight = rarity[every % BUCKETS]
            found.append(float((weight * np.minimum(in_a, in_b)).sum() / (weight * np.maximum(in_a, in_b)).sum()))
        return pd.Series(found, dtype=float)

    needed = pairs.select("id").union(pairs.select("other")).distinct()
    sets = with_ids(texts, needed).select("id", shingle_bytes("text").alias("own"))
    others = sets.select(F.col("id").alias("other"), F.col("own").alias("others"))
    return (pairs.join(sets, "id").join(others, "other")
            .where(similarity("own", "others") >= threshold).select("id", "other"))


def met(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Pairs (``id``, ``other``, the larger id first) of rows that share ``on``, without
    those that are both ``linked`` to the same third text."""
    right = right.select(on, F.col("id").alias("other"), F.col("linked").alias("too"))
    return (left.select(on, "id", "linked").join(right, on).where("id != other AND NOT (linked AND too)")
            .select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).distinct())


def block_pairs(unsettled: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs to compare within bands, crowded ones being split by further bands.

    ``unsettled`` has ``key``, ``id``, ``linked`` and ``n``, the texts of the key;
    ``signed`` has each text's ``keys``. A text goes to the first split that leaves it among
    at most ``BLOCK``. Texts alike in all draws are compared with the smallest id of them.
    """
    blocks = unsettled.where(F.col("n") <= BLOCK).select(F.col("key").alias("block"), "id", "linked")
    crowded = unsettled.where(F.col("n") > BLOCK).join(signed, "id").withColumn("at", F.array_position("keys", F.col("key")).cast("int"))
    turned = F.expr(f"concat(slice(keys, at, {BANDS}), slice(keys, 1, at - 1))")
    left = stored_once(crowded.select("id", "linked", turned.alias("turned")), "near-duplicate-splits")
    for n in range(2, BANDS + 1):
        if left.isEmpty():
            break
        split = left.withColumn("block", F.xxhash64(F.slice("turned", 1, n)))
        full = split.groupBy("block").count().where(F.col("count") > BLOCK).select("block", F.lit(True).alias("full"))
        split = stored_once(split.join(full, "block", "left"), "near-duplicate-splits")
        blocks = blocks.union(split.where("full IS NULL").select("block", "id", "linked"))
        left = split.where("full").select("id", "linked", "turned")
    same = crowded.select("id", F.xxhash64("keys").alias("draws")).distinct()
    first = same.groupBy("draws").agg(F.min("id").alias("other"))
    return met(blocks, blocks, "block").union(same.join(first, "draws").where("id != other").select("id", "other")).distinct()


def centre_pairs(unsettled: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of the texts of crowded bands with those of the same band that have most links."""
    crowded = unsettled.where(F.col("n") > BLOCK)
    degrees = links.select("id").union(links.select("other")).groupBy("id").agg(F.count("*").alias("degree"))
    order = Window.partitionBy("key").orderBy(F.desc("degree"), "id")
    centres = crowded.join(degrees, "id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= CENTRES)
    return met(crowded, centres, "key")


def shared_weights(texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Weight of every text's shingles (``whole``) and of those that another text has too
    (``common``), the latter for each of :data:`PARTS` parts that shingles are dealt into."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, text in zip(batch["id"], batch["text"], strict=True):
                own, times = np.unique(shingles(text), return_counts=True)
                yield pd.DataFrame({"id": i, "shingle": own.view("i4"), "weight": times * rarity[own % BUCKETS].astype("f8")})

    weighed = texts.select("id", "text").mapInPandas(weigh, "id long, shingle int, weight double")
    alone = (weighed.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id"), F.min("weight").alias("weight"))
             .where("n = 1").select("id", "shingle", F.lit(0.0), -F.col("weight")))
    parts = (weighed.select("id", "shingle", "weight", F.col("weight").alias("common")).union(alone)
             .groupBy("id", F.expr(f"pmod(shingle, {PARTS})").alias("part"))
             .agg(F.sum("weight").alias("weight"), F.sum("common").alias("common"))
             .groupBy("id").agg(F.sum("weight").alias("whole"), F.map_from_entries(F.collect_list(F.struct("part", "common"))).alias("by_part")))
    return parts.select("id", "whole", F.expr(f"transform(sequence(0, {PARTS - 1}), p -> coalesce(by_part[p], 0D))").alias("common"))


def remaining_pairs(texts: DataFrame, crowded: DataFrame, links: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """Pairs of texts that share a crowded band, are in different classes and may be alike.

    In each part of the shingles, two texts have at most the lesser ``common`` weight in
    common. The sum bounds their similarity closely: copies of one text that lack different
    words of it fall short in different parts. The texts of a band are dealt into groups and
    every two groups meet on their own, so a band that many texts share is spread over many
    tasks.
    """
    classes = connected_components(links).select(F.col("node").alias("id"), "component")
    placed = crowded.select("key", "id").join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = (placed.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("a"), F.max("component").alias("b"))
             .where("a < b").select("key", F.ceil(F.col("n") / GROUP).cast("int").alias("groups")))
    placed = stored_once(placed.join(split, "key"), "near-duplicate-rest")
    weights = shared_weights(with_ids(texts, placed.select("id").distinct()), rarity)
    dealt = (placed.join(weights, "id").withColumn("own", F.expr("pmod(xxhash64(id), groups)"))
             .withColumn("with", F.explode(F.expr("sequence(0, groups - 1)")))
             .select("key", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"),
                     "own", "id", "component", "whole", "common"))

    def may_be_alike(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids, component, own, whole = (group[c].to_numpy() for c in ("id", "component", "own", "whole"))
        common, one_group = np.stack(group["common"]), group["low"].iloc[0] == group["high"].iloc[0]
        left, right = [], []
        for i in range(1, len(ids)):
            apart = np.flatnonzero((component[:i] != component[i]) & (one_group | (own[:i] != own[i])))
            shared = np.minimum(common[apart], common[i]).sum(axis=1)
            others = ids[apart[shared >= (threshold - 1e-6) * (whole[apart] + whole[i] - shared)]].tolist()
            left += [ids[i]] * len(others)
            right += others
        return pd.DataFrame({"id": left, "other": right}, dtype="i8")

    return dealt.groupBy("key", "low", "high").applyInPandas(may_be_alike, "id long, other long").distinct()


def duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row for every row of ``docs``: ``doc_id``, ``class_id`` and ``first_of_class``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The class is named
    after its smallest document id. Texts without words and rows without an id are never
    duplicates: each is its own class, that of a missing id being null. Rows that repeat an
    id count as one document. Counts, samples and links cover all texts.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    usable = docs.select(F.col("doc_id").alias("id"), "text").where(r"id IS NOT NULL AND text rlike '\\S'")
    hashes = usable.select("id", F.xxhash64("text").alias("h"), F.xxhash64(F.lit(1), "text").alias("g"))
    firsts = hashes.groupBy("h", "g").agg(F.min("id").alias("first"))
    copies = stored(hashes.join(firsts, ["h", "g"]).select("id", "first").distinct(), "copies")
    texts = with_ids(usable, copies.select(F.col("first").alias("id")).distinct())

    rarity = shingle_rarity(texts)
    variates = spark.sparkContext.broadcast(_variates())

    @F.pandas_udf("array<long>")
    def keys(text: pd.Series) -> pd.Series:
        return text.map(lambda t: band_keys(t, rarity, variates.value))

    signed = stored(texts.select("id", keys("text").alias("keys")).where("keys IS NOT NULL"), "signed")
    bands = signed.select("id", F.explode("keys").alias("key"))
    shared = bands.groupBy("key").agg(F.min("id").alias("other"), F.max("id").alias("last")).where("other < last")
    members = stored(bands.join(shared.select("key", "other"), "key").where("id != other"), "members")
    alike = stored(similar_pairs(texts, members.select("id", "other").distinct(), rarity, threshold), "alike")

    linked = members.join(alike.withColumn("linked", F.lit(True)), ["id", "other"], "left").select(
        "key", "id", F.coalesce("linked", F.lit(False)).alias("linked"))
    unsettled = linked.groupBy("key").agg(F.count("*").alias("n"), F.min("linked").alias("all")).where("n > 1 AND NOT all")
    unsettled = stored(linked.join(unsettled.select("key", "n"), "key"), "unsettled")
    near = stored(block_pairs(unsettled, signed), "blocks")
    more = stored(similar_pairs(texts, near, rarity, threshold), "more")
    central = stored(centre_pairs(unsettled, alike.union(more)).join(near, ["id", "other"], "left_anti"), "centres")
    links = stored(alike.union(more).union(similar_pairs(texts, central, rarity, threshold)).toDF("src", "dst"), "links")
    crowded = unsettled.where(F.col("n") > BLOCK)
    compared = near.select("id", "other").union(central.select("id", "other"))
    rest = stored(remaining_pairs(texts, crowded, links, rarity, threshold)
                  .join(compared, ["id", "other"], "left_anti"), "rest")
    last = stored(similar_pairs(texts, rest, rarity, threshold), "last")

    links = links.union(last).union(copies.where("id != first"))
    classes = connected_components(links).select(F.col("node").alias("_node"), "component")
    return (docs.select("doc_id").join(classes, F.col("doc_id") == F.col("_node"), "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
            .withColumn("first_of_class", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without all but the smallest id of every class.

    Rows that repeat an id, or have none, stay or go as :func:`duplicate_classes` says.
    """
    gone = duplicate_classes(docs, threshold).where("NOT first_of_class").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
