"""Token counts of documents, without encoding words that are one token.

Before the run, every string of the vocabulary that can stand alone as a word is encoded
once; those that come back as exactly their own id are proven to count as one token. The
count of a text is then one for each proven word plus the merged length of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstats.llm.worker_cache import kept
from tripstats.llm.word_encoding import WORD, ChunkEncoder, load_tokenizer, merge_words

WORD_END = "</w>"


def proven_single_tokens(tokenizer_path: str) -> frozenset[str]:
    """Plain words that the tokenizer encodes as exactly one token, their own.

    Only ASCII strings are tried, as others are stored under byte-level names; words
    outside this set are merged, so the set affects speed alone.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    own_id = {t.removesuffix(WORD_END): i for t, i in tokenizer.get_vocab().items()
              if t.endswith(WORD_END) and t.isascii()}
    words = [w for w in own_id if WORD.fullmatch(w)]
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)
    return frozenset(w for w, e in zip(words, encoded, strict=True) if e.ids == [own_id[w]])


def _counter(tokenizer_path: str) -> ChunkEncoder:
    tokenizer = load_tokenizer(tokenizer_path)
    single = proven_single_tokens(tokenizer_path)

    def count_words(words: list[str]) -> list[int]:
        rest = [w for w in words if w not in single]
        merged = dict(zip(rest, map(len, merge_words(tokenizer, rest)), strict=True))
        return [merged.get(w, 1) for w in words]

    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return ChunkEncoder(special, count_words, sum)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row.

    Counts are those of the tokenizers library without added special tokens; the file
    must be readable under ``tokenizer_path`` on every executor. A null text counts as
    empty: 0 bytes, 0 tokens. Repeated rows are counted each; an empty table stays
    empty; columns of the added names are replaced.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = kept(("counts", tokenizer_path), lambda: _counter(tokenizer_path))
        for texts in batches:
            yield pd.Series([sum(x) for x in counter.encode(texts.tolist())], dtype="int64")

    return (docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
                              "n_tokens": tokens(text)})
            .withColumn("over_limit", F.col("n_tokens") > limit))
