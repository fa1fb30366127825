"""Token ids in flat binary files, ordered by document id.

A dataset is a set of parts. Each part has three files of plain little-endian integers:

- ``<part>.tokens``: the ids of its documents, one after the other, as unsigned 16-bit
  integers if the vocabulary fits, else unsigned 32-bit ones;
- ``<part>.offsets``: 64-bit positions in the tokens file, one more than documents;
- ``<part>.documents``: 64-bit document ids (the smallest integer stands for null).

Parts hold ascending ranges of document ids. A part's base, the ids in all parts before
it, is the prefix sum of the parts' lengths, so no task needs to know another's output.
"""

from __future__ import annotations

import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstats.llm.shared_files import map_array, qualified, write_arrays
from tripstats.llm.worker_cache import kept
from tripstats.llm.word_encoding import ChunkEncoder, load_tokenizer, merge_words

NULL_ID = np.iinfo("int64").min
# Words and chunks that a worker keeps, some 200 bytes each. Merging a word again costs far more than a lookup.
KEPT_CHUNKS = 1_000_000


def _encoder(tokenizer_path: str) -> tuple[ChunkEncoder, str]:
    tokenizer = load_tokenizer(tokenizer_path)
    dtype, code = ("<u2", "H") if tokenizer.get_vocab_size() <= 1 << 16 else ("<u4", "I")

    def encode_words(words: list[str]) -> list[bytes]:
        return [array(code, ids).tobytes() for ids in merge_words(tokenizer, words)]

    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return ChunkEncoder(special, encode_words, b"".join, limit=KEPT_CHUNKS), dtype


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Encode every document and write the dataset; returns one row for each part.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``end_id`` is
    appended to every document, so an empty or null text has that one id. Rows with a
    null id come first, rows with equal ids follow each other. A task that is run again
    writes files of a new name, and only those of the attempt that succeeded are listed.
    The result (``part``, ``dtype``, ``base``, ``n_docs``, ``n_tokens``) holds counts alone.
    """

    folder = qualified(docs.sparkSession, folder)

    def write_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, dtype = kept(("ids", tokenizer_path), lambda: _encoder(tokenizer_path))
        end = np.array([end_id], dtype).tobytes()
        part = f"{folder}/{uuid.uuid4().hex}"
        doc_ids, lengths = [], []

        def encoded():
            for batch in batches:
                doc_ids.extend(NULL_ID if pd.isna(x) else int(x) for x in batch["doc_id"])
                for values in encoder.encode(batch["text"].tolist()):
                    ids = np.frombuffer(b"".join(values) + end, dtype)
                    lengths.append(len(ids))
                    yield ids

        total = write_arrays(f"{part}.tokens", encoded())
        if doc_ids:
            write_arrays(f"{part}.offsets", [np.array([0, *accumulate(lengths)], "<i8")])
            write_arrays(f"{part}.documents", [np.array(doc_ids, "<i8")])
            yield pd.DataFrame({"part": [part], "dtype": dtype, "first_id": doc_ids[0],
                                "n_docs": len(doc_ids), "n_tokens": total})

    spark = docs.sparkSession
    # ids as text: pandas would turn integers beside nulls into floats
    parts = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
             .select(F.col("doc_id").cast("string").alias("doc_id"), "text")
             .mapInPandas(write_part, "part string, dtype string, first_id long, n_docs long, n_tokens long")
             .collect())  # one short row for each part
    parts.sort(key=lambda p: p.first_id)
    bases = accumulate((p.n_tokens for p in parts), initial=0)
    return spark.createDataFrame(
        [(p.part, p.dtype, base, p.n_docs, p.n_tokens) for p, base in zip(parts, bases, strict=False)],
        "part string, dtype string, base long, n_docs long, n_tokens long")


def read_token_files(parts: DataFrame) -> DataFrame:
    """One row for each document of the dataset, read back from its files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                tokens = map_array(f"{p.part}.tokens", p.dtype)
                offsets = map_array(f"{p.part}.offsets", "<i8")
                doc_ids = pd.Series(np.array(map_array(f"{p.part}.documents", "<i8")))
                yield pd.DataFrame({
                    "doc_id": doc_ids.astype("Int64").mask(doc_ids == NULL_ID),
                    "start": offsets[:-1] + p.base, "n_tokens": np.diff(offsets),
                    "ids_crc32": [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(offsets, offsets[1:], strict=False)]})

    n = max(1, parts.count())
    return parts.repartition(n, "part").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_to_files(docs: DataFrame, folder: str, tokenizer_path: str) -> DataFrame:
    """Write the dataset into ``folder`` and return its documents as read back."""
    return read_token_files(write_token_files(docs, folder, tokenizer_path))
