"""Remove passages that an earlier document has already, by sorting suffixes in buckets.

A passage counts as repeated if a string of a given length also starts in a document with a
smaller id. To find all such strings, the suffixes of all texts are sorted; equal strings
then stand next to each other. No machine could hold all suffixes, and most need no sorting:

1. Texts are packed into blocks of a megabyte.
2. In every string of the given length, one short gram of bytes is its anchor: the one of
   smallest hash. Equal strings have equal anchors. Neighbouring strings mostly share theirs
   and form a piece of text.
3. Each block sends the hashes of its anchors to where all equal ones meet, and gets those
   back that several documents have. Only their pieces go on.
4. Pieces are dealt out by their anchor. Each block sends equal pieces once, for the smallest
   id that has them, so a passage in a third of all documents isn't sent from each of them.
   Anchors that very many blocks have are replaced by rarer grams of the same string.
5. Where pieces meet, their suffixes are sorted (:mod:`tripstats.llm.suffix_order`), and each
   string learns the smallest document id that has it. One bit for each string goes back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import compress, decompress

from tripstats.llm.batches import keep_batches_small
from tripstats.llm.suffix_order import PERIOD, SuffixOrder
from tripstats.session import stored_once

GRAM = 20                   # bytes of an anchor
BLOCK_BYTES = 1 << 20       # of text; compressed, a block stays small enough for Spark to move as one row
BUCKET_BYTES = 1 << 22      # aimed at for what meets in one task
AT_ONCE = 1 << 14           # strings looked at together
PLACE = np.uint64((1 << 17) - 1)     # low bits of a ranked hash, for the gram's place
NO_ID = (1 << 63) - 1

_random = np.random.default_rng(7)
BYTES = _random.integers(0, 1 << 63, 256, dtype="u8")
MULTIPLIERS = _random.integers(0, 1 << 62, 8, dtype="u8") * np.uint64(2) + np.uint64(1)


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hashes of all grams of the text, doubled up from those of single bytes."""
    known = [BYTES[text]]
    for n, by in zip((1, 2, 4, 8), MULTIPLIERS, strict=False):
        known.append(known[-1][:-n] * by + known[-1][n:])
    found = known[4][:-4] * MULTIPLIERS[5] + known[2][16:]
    found ^= found >> np.uint64(32)
    return found * MULTIPLIERS[6]


def _least(values: np.ndarray, window: int) -> np.ndarray:
    known = 1
    while known < window:
        step = min(known, window - known)
        values = np.minimum(values[:-step], values[step:])
        known += step
    return values


def among(hashes: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Where the hashes are that stand in the sorted array ``some``."""
    if not len(some):
        return np.empty(0, "i8")
    likely = np.zeros(1 << 16, bool)
    likely[some >> np.uint64(40) & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(likely[hashes >> np.uint64(40) & np.uint64(0xFFFF)])
    return at[some[np.minimum(np.searchsorted(some, hashes[at]), len(some) - 1)] == hashes[at]]


def pieces(text: np.ndarray, wanted: np.ndarray, length: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of wanted strings that share an anchor: first string, count, anchor's place and hash.

    ``wanted`` tells for each string of ``length`` bytes whether it takes part. Grams whose
    hash is among ``common`` are anchors only of strings that have no others.
    """
    parts = [(np.empty(0, "i8"),) * 3 + (np.empty(0, "u8"),)]
    for start in range(0, len(wanted), AT_ONCE):
        use = wanted[start:start + AT_ONCE]
        if not use.any():
            continue
        hashes = gram_hashes(text[start:start + len(use) + length - 1])
        ranked = (hashes >> np.uint64(18) << np.uint64(17)) | np.arange(len(hashes), dtype="u8")
        if len(common):
            ranked[among(hashes, common)] |= np.uint64(1 << 63)
        anchors = (_least(ranked, length - GRAM + 1) & PLACE).astype("i8")
        new = np.ones(len(use), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (use[1:] != use[:-1])
        first = np.flatnonzero(new)
        count = np.diff(first, append=len(use))
        kept = use[first]
        first, count = first[kept], count[kept]
        parts.append((first + start, count, anchors[first] + start, hashes[anchors[first]]))
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


class Block:
    """Texts of several documents, one after the other, and their strings' anchors."""

    def __init__(self, ids, sizes, data: bytes, length: int):
        self.ids, self.sizes, self.data, self.length = np.asarray(ids, "i8"), np.asarray(sizes, "i8"), data, length
        self.text = np.frombuffer(data, "u1")
        self.ends = np.cumsum(self.sizes)
        self.strings = np.ones(len(data), bool)     # does a string of one document start here?
        for end, size in zip(self.ends.tolist(), self.sizes.tolist(), strict=True):
            self.strings[end - min(size, length - 1):end] = False
        self.strings = self.strings[:max(0, len(data) - length + 1)]
        self.pieces = pieces(self.text, self.strings, length, np.empty(0, "u8"))

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions, side="right")

    def anchors(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Bucket and hash of every different anchor, by bucket. The hash's lowest bit tells
        whether two documents of this block have the anchor."""
        first, _, _, key = self.pieces
        key = key >> np.uint64(1)
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.diff(key[order], prepend=key[order][:1] + np.uint64(1)))
        if not len(starts):
            return np.empty(0, "i8"), key
        owner = self.document(first)[order]
        several = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)
        key = key[order][starts]
        bucket = (key % np.uint64(buckets)).astype("i8")
        by_bucket = np.argsort(bucket, kind="stable")
        return bucket[by_bucket], (key << np.uint64(1) | several.astype("u8"))[by_bucket]

    def keep_shared(self, shared: np.ndarray | None, common: np.ndarray) -> None:
        """Leave only pieces whose anchor is ``shared``, and find those of equal text."""
        passed = np.sort(np.frombuffer(b"".join(() if shared is None else shared), "u8"))
        kept = among(self.pieces[3] >> np.uint64(1), passed)
        self.pieces = tuple(p[kept] for p in self.pieces)
        if len(common):
            self._replace_anchors(common)
        numbers: dict[bytes, int] = {}
        data, more = self.data, self.length - 1
        self.equal = np.fromiter((numbers.setdefault(data[a:a + n + more], len(numbers))
                                  for a, n in zip(self.pieces[0].tolist(), self.pieces[1].tolist(), strict=True)),
                                 "i8", len(self.pieces[0]))
        self.owner = np.full(len(numbers), NO_ID)
        self.doc_id = self.ids[self.document(self.pieces[0])]
        np.minimum.at(self.owner, self.equal, self.doc_id)
        self.sent = np.empty(len(numbers), "i8")        # one piece of each text
        self.sent[self.equal] = np.arange(len(self.equal))

    def _replace_anchors(self, common: np.ndarray) -> None:
        """Give strings whose anchor is common another one, looking only at their own text."""
        often = np.zeros(len(self.pieces[3]), bool)
        often[among(self.pieces[3], common)] = True
        if not often.any():
            return
        wanted = np.zeros(len(self.text), bool)
        wanted[spread(self.pieces[0][often], self.pieces[1][often])] = True
        covered = np.cumsum(wanted, dtype="i4")
        covered[self.length:] -= covered[:-self.length].copy()
        places = np.flatnonzero(covered)
        first, count, anchor, key = pieces(self.text[places], wanted[places][:len(places) - self.length + 1], self.length, common)
        again = places[first], count, places[anchor], key
        self.pieces = tuple(np.concatenate([p[~often], new]) for p, new in zip(self.pieces, again, strict=True))

    def by_bucket(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Different pieces (numbers of ``sent``) by bucket, and their buckets."""
        bucket = ((self.pieces[3][self.sent] >> np.uint64(1)) % np.uint64(buckets)).astype("i8")
        order = np.argsort(bucket, kind="stable")
        return order, bucket[order]

    def repeated(self, buckets: int, earlier: np.ndarray | None) -> np.ndarray:
        """Bytes that belong to a string which an earlier document has too.

        ``earlier`` has one bit for every string of the different pieces of every bucket: does
        a document before the piece's owner have it? All other documents come after the owner.
        """
        first, count = self.pieces[:2]
        order, bucket = self.by_bucket(buckets)
        sizes = count[self.sent[order]]
        offset = np.empty(len(order), "i8")
        offset[order] = np.cumsum(sizes) - sizes
        bits = np.zeros(int(sizes.sum()), bool)
        ends = np.r_[0, np.cumsum(sizes)]
        for row in () if earlier is None else earlier:
            at, end = ends[np.searchsorted(bucket, [row["bucket"], row["bucket"] + 1])]
            bits[at:end] = np.unpackbits(np.frombuffer(row["bits"], "u1"), count=end - at)
        found = np.zeros(len(self.text) + self.length, "i4")
        later = self.doc_id != self.owner[self.equal]
        found[spread(first, count)] = bits[spread(offset[self.equal], count)] | np.repeat(later, count)
        seen = np.cumsum(found)
        return (seen[:len(self.text)] - np.r_[np.zeros(self.length, "i4"), seen][:len(self.text)]) > 0


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first``, ``first + 1``, ... for every row, ``count`` numbers each."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


def seen_earlier(texts: list[bytes], leads: np.ndarray, owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For every string of every piece, whether a piece with a smaller owner has it too.

    A piece's ``lead`` is how far its anchor is from its start. Anchors are lined up, so that
    equal strings start at the same place of a period and need no comparing one by one.
    """
    numbers: dict[bytes, int] = {}
    which = np.fromiter((numbers.setdefault(t, len(numbers)) for t in texts), "i8", len(texts))
    least = np.full(len(numbers), NO_ID)
    np.minimum.at(least, which, owners)
    lead = np.empty(len(numbers), "i8")
    lead[which] = leads
    starts, parts, end = [], [], 0
    for text, before in zip(numbers, lead.tolist(), strict=True):
        gap = 1 + (-(end + 1 + before)) % PERIOD
        parts += [bytes(gap), text]
        starts.append(end + gap)
        end += gap + len(text)
    joined = np.frombuffer(b"".join(parts), "u1").copy()
    starts = np.array(starts)
    sizes = np.array([*map(len, numbers)])
    joined[spread(starts, sizes)] += 1      # zeros stand between pieces only; UTF-8 has no byte 255
    counts = sizes - length + 1
    strings = spread(starts, counts)
    order = SuffixOrder(joined)
    earliest = np.full(len(joined), NO_ID)
    earliest[strings] = np.repeat(least, counts)
    for bucket in order.buckets(strings):
        first = np.flatnonzero(~order.same_as_previous(bucket, length))
        of_group = np.minimum.reduceat(earliest[bucket], first)
        earliest[bucket] = np.repeat(of_group, np.diff(first, append=len(bucket)))
    return [earliest[starts[n]:starts[n] + counts[n]] < owner for n, owner in zip(which.tolist(), owners.tolist(), strict=True)]


def pack_blocks(docs: DataFrame) -> DataFrame:
    """``block``, ``ids``, ``sizes``, their sum ``size``, and ``data``: texts joined and compressed."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block() -> pd.DataFrame:
            made = pd.DataFrame({"block": [uuid4().int >> 65], "ids": [ids[:]], "sizes": [[*map(len, texts)]], "size": sum(map(len, texts)), "data": [compress(b"".join(texts))]})
            ids.clear()
            texts.clear()
            return made

        ids: list[int] = []
        texts: list[bytes] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["id"].tolist(), batch["text"], strict=True):
                ids.append(doc_id)
                texts.append((text or "").encode())
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    size = 0
        if ids:
            yield block()

    return (docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text")
            .mapInPandas(pack, "block long, ids array<long>, sizes array<int>, size long, data binary"))


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` and ``kept`` for every row of ``docs``.

    A byte is removed if it belongs to a string of ``length`` bytes of UTF-8 (24 or more)
    that also starts in a document with a smaller ``doc_id``. ``removed`` lists the ranges
    that go as ``start`` and ``length``; ``kept`` is what is left, as bytes, because a range
    may end inside a character. Null texts are empty. Documents without an id come after
    all others, and rows of one id are one document: they take nothing from each other.
    Only ``doc_id`` and ``text`` are read; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    keep_batches_small(spark)
    blocks = stored_once(pack_blocks(docs), "passage-blocks")
    n_blocks, n_bytes = blocks.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    anchor_buckets = max(tasks, n_bytes // 4 // BUCKET_BYTES)

    def send_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                bucket, key = Block(row.ids, row.sizes, decompress(row.data), length).anchors(anchor_buckets)
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                yield pd.DataFrame({"bucket": bucket[cuts], "block": row.block, "keys": [k.tobytes() for k in np.split(key, cuts[1:])][:len(cuts)]})

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        ends = np.cumsum([len(k) // 8 for k in rows["keys"]])
        keys = np.frombuffer(b"".join(rows["keys"]), "u8")
        values, which, count = np.unique(keys >> np.uint64(1), return_inverse=True, return_counts=True)
        shared = count > 1
        shared[which[(keys & np.uint64(1)).astype(bool)]] = True
        common = values[count > max(16, n_blocks // 8)]
        back = [part[shared[own]] >> np.uint64(1) for part, own in zip(np.split(keys, ends[:-1]), np.split(which, ends[:-1]), strict=True)]
        return pd.DataFrame({"block": rows["block"], "shared": [part.tobytes() for part in back],
                             "n": [*map(len, back)], "common": [common.tobytes()] + [b""] * (len(rows) - 1)})

    anchors = blocks.mapInPandas(send_anchors, "bucket long, block long, keys binary")
    met = stored_once(anchors.groupBy("bucket").applyInPandas(meet, "block long, shared binary, n long, common binary"), "passage-anchors")
    # an anchor is common if an eighth of all blocks have it, so there are at most eight blocks' worth of them
    common = np.frombuffer(b"".join(r.common for r in met.where("common != X''").select("common").collect()), "u8")
    common = np.sort(np.concatenate([common << np.uint64(1), common << np.uint64(1) | np.uint64(1)]))
    n_shared = met.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    piece_buckets = max(tasks, n_shared * 2 * length // BUCKET_BYTES)

    # both uses of this join below read the same shuffle of the blocks
    back = stored_once(met.groupBy("block").agg(F.collect_list("shared").alias("shared")), "passage-anchors")
    with_shared = blocks.join(back, "block", "left")

    def sharing(row) -> Block:
        block = Block(row.ids, row.sizes, decompress(row.data), length)
        block.keep_shared(row.shared, common)
        return block

    def send_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = sharing(row)
                order, bucket = block.by_bucket(piece_buckets)
                first, count, anchor, _ = (p[block.sent[order]] for p in block.pieces)
                ends = first + count + length - 1
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                parts = [slice(a, b) for a, b in pairwise([*cuts, len(bucket)])]
                yield pd.DataFrame({
                    "bucket": bucket[cuts], "block": row.block,
                    "texts": [compress(b"".join([block.data[a:b] for a, b in zip(first[p].tolist(), ends[p].tolist(), strict=True)])) for p in parts],
                    "sizes": [(ends - first)[p].astype("i4").tobytes() for p in parts],
                    "leads": [(anchor - first)[p].astype("i4").tobytes() for p in parts],
                    "owners": [block.owner[order[p]].tobytes() for p in parts]})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = [np.frombuffer(s, "i4") for s in rows["sizes"]]
        texts = []
        for joined, own in zip(map(decompress, rows["texts"]), sizes, strict=True):
            ends = np.cumsum(own).tolist()
            texts += [joined[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        found = seen_earlier(texts, np.frombuffer(b"".join(rows["leads"]), "i4"), np.frombuffer(b"".join(rows["owners"]), "i8"), length)
        ends = np.cumsum([len(own) for own in sizes]).tolist()
        bits = [np.packbits(np.concatenate(found[a:b])).tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "bits": bits})

    sent = with_shared.mapInPandas(send_pieces, "bucket long, block long, texts binary, sizes binary, leads binary, owners binary")
    earlier = sent.groupBy("bucket").applyInPandas(compare, "block long, bucket long, bits binary")
    earlier = earlier.groupBy("block").agg(F.collect_list(F.struct("bucket", "bits")).alias("earlier"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = sharing(row)
                gone = block.repeated(piece_buckets, row.earlier)
                ends = np.cumsum(row.sizes)
                rows = []
                for doc_id, a, b in zip(row.ids, ends - row.sizes, ends, strict=True):
                    out, text = gone[a:b], block.data[a:b]
                    edges = np.flatnonzero(np.diff(out, prepend=False, append=False)) if out.any() else ()
                    spans = [{"start": s, "length": e - s} for s, e in zip(edges[::2], edges[1::2], strict=True)]
                    kept = np.frombuffer(text, "u1")[~out].tobytes() if spans else text
                    rows.append((doc_id, len(text), spans, kept))
                yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])

    done = with_shared.join(earlier, "block", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary")
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def summarize_removed(cut: DataFrame) -> DataFrame:
    """Bytes and ranges removed from every document, and the digest of what is left."""
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
