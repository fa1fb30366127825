"""Encode documents to token ids and back, with a lexicon of the corpus's frequent words.

The most frequent words of the whole corpus are encoded once and compiled into a shared
automaton (:mod:`tripstats.llm.lexicon`), which every worker maps from the shared folder.
Words outside it are merged exactly by the tokenizers library.
"""

from __future__ import annotations

import uuid
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstats.llm.lexicon import Lexicon
from tripstats.llm.shared_files import qualified
from tripstats.llm.word_encoding import ChunkEncoder, load_tokenizer, merge_words, split_words
from tripstats.llm.worker_cache import kept
from tripstats.session import stored_once

COUNTED_AT_ONCE = 150_000
# Words and chunks that a worker keeps with their ids, some 200 bytes each.
KEPT_CHUNKS = 100_000


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each lower-case word stands in all texts (``word``, ``n``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def words() -> pd.DataFrame:
            found: Counter = Counter()
            for chunk, n in chunks.items():
                for word in split_words(chunk):
                    found[word] += n
            chunks.clear()
            return pd.DataFrame({"word": pd.Series([*found], dtype=object), "n": [*found.values()]})

        chunks: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                chunks.update((text or "").split())
                if len(chunks) > COUNTED_AT_ONCE:
                    yield words()
        yield words()

    return (docs.select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """The words of highest counts, at most ``size`` of them.

    Counts fall into classes nine hundredths apart (small ones stand alone), and a class is
    taken whole or not at all. So no more than ``size`` words leave the executors.
    """
    level = F.floor(8 * F.log2("n"))
    found, least = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):  # some hundred rows
        found += row["count"]
        if found > size:
            break
        least = row.level
    return counts.where(level >= least if least is not None else F.lit(False))


def build_lexicon(docs: DataFrame, folder: str, tokenizer_path: str, size: int = 50_000) -> str:
    """Compile up to ``size`` most frequent words of all texts; returns where it is saved.

    The size bounds memory and build time only: any other word is merged when met.
    """
    counts = stored_once(word_counts(docs), "word-counts")
    words = [r.word for r in most_frequent(counts, size).collect()]
    ids = merge_words(load_tokenizer(tokenizer_path), words)
    uri = f"{qualified(docs.sparkSession, folder)}/lexicon-{uuid.uuid4().hex}"
    Lexicon.build(dict(zip(words, ids, strict=True))).save(uri)
    return uri


def _encoder(lexicon_uri: str, tokenizer_path: str, kept_chunks: int = KEPT_CHUNKS) -> ChunkEncoder:
    """Encoder of chunks to the bytes of their ids."""
    lexicon, tokenizer = Lexicon.load(lexicon_uri), load_tokenizer(tokenizer_path)

    def encode_words(words: list[str]) -> list[bytes]:
        places = lexicon.find(words)
        rest = [w for w, place in zip(words, places, strict=True) if place < 0]
        merged = iter(merge_words(tokenizer, rest))
        ids = [next(merged) if place < 0 else lexicon.ids[lexicon.offsets[place]:lexicon.offsets[place + 1]].tolist()
               for place in places]
        return [array("I", x).tobytes() for x in ids]

    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return ChunkEncoder(special, encode_words, b"".join, limit=kept_chunks)


@lru_cache(maxsize=1)
def _token_names(tokenizer_path: str) -> np.ndarray:
    """The token of each id; the last place stands for all higher ids and is empty."""
    vocabulary = load_tokenizer(tokenizer_path).get_vocab()
    names = np.full(max(vocabulary.values()) + 2, "", dtype=object)
    for token, i in vocabulary.items():
        names[i] = token
    return names


def text_of(ids: bytes, tokenizer_path: str) -> str:
    """The text of little-endian unsigned 32-bit ids; ids without a token add nothing.

    This tokenizer has no decoder of its own: its tokens are joined by single spaces.
    """
    names = _token_names(tokenizer_path)
    tokens = names[np.minimum(np.frombuffer(ids, "<u4"), len(names) - 1)].tolist()
    return " ".join(filter(None, tokens))


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of every row's ``ids``; null ids have a null text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else text_of(x, tokenizer_path) for x in ids], dtype=object)

    return encoded.withColumn("decoded", decode("ids"))


CODED = {"ids": "binary", "decoded": "string", "ids_sha256": "string", "decoded_sha256": "string"}


def encode_and_decode(docs: DataFrame, lexicon_uri: str, tokenizer_path: str,
                      wanted: tuple[str, ...] = ("ids", "decoded"), kept_chunks: int = KEPT_CHUNKS) -> DataFrame:
    """Add ``n_tokens`` and the wanted columns to every row.

    ``ids`` are little-endian unsigned 32-bit integers, ``decoded`` is the text decoded
    from them; ``ids_sha256`` and ``decoded_sha256`` are their digests. Ids are those of
    the tokenizers library without added special tokens, the decoded text keeps special
    tokens. A null text counts as empty: no ids and an empty text. Columns of the added
    names are replaced. A worker that keeps more chunks merges rare words less often.
    """

    with_text = any(c.startswith("decoded") for c in wanted)

    @F.pandas_udf(", ".join(["n_tokens long", *(f"{c} {CODED[c]}" for c in wanted)]))
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = kept(("codec", lexicon_uri, kept_chunks), lambda: _encoder(lexicon_uri, tokenizer_path, kept_chunks))
        for texts in batches:
            rows = []
            for values in codec.encode(texts.tolist()):
                ids = b"".join(values)
                text = text_of(ids, tokenizer_path) if with_text else ""
                made = {"ids": lambda ids=ids: ids, "decoded": lambda d=text: d,
                        "ids_sha256": lambda ids=ids: sha256(ids).hexdigest(),
                        "decoded_sha256": lambda d=text: sha256(d.encode()).hexdigest()}
                rows.append((len(ids) // 4, *(made[c]() for c in wanted)))
            yield pd.DataFrame(rows, columns=["n_tokens", *wanted], dtype=object)

    coded = docs.withColumn("_coded", code("text"))
    return coded.withColumns({c: F.col(f"_coded.{c}") for c in ("n_tokens", *wanted)}).drop("_coded")
