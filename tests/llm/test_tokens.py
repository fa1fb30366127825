"""Token operators against the tokenizers library on odd texts made up for the test."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import numpy as np
import pytest

from tripstats.llm import bpe_codec, token_counts, token_files
from tripstats.llm.lexicon import Lexicon
from tripstats.llm.queries import tokenizer_path
from tripstats.llm.shared_files import qualified, resolve
from tripstats.llm.word_encoding import load_tokenizer

TEXTS = [None, "", "  ", "The quick brown fox; it's 12 o'clock!", "naïve CAFÉ ñandú ß İstanbul ΣΑΣ 日本語", "a\x1cb\u0085c",
         "see <|endoftext|> here", "x" * 5000, "''s 's'LL'x ½²", "\x00 a\x00b \x1b[31mred\x1b[0m \x08\x7f x\x7f", "The quick brown fox; it's 12 o'clock!"]
SCHEMA = "doc_id long, text string, n_tokens string"  # an extra column with a clashing name


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(len(TEXTS) - i, t, "own") for i, t in enumerate(TEXTS)] + [(None, "no id", "own")], SCHEMA)


@pytest.fixture(scope="module")
def expected():
    tokenizer = load_tokenizer(tokenizer_path())
    ids = {t: tokenizer.encode(t or "", add_special_tokens=False).ids for t in [*TEXTS, "no id"]}
    return ids, {t: tokenizer.decode(x, skip_special_tokens=False) for t, x in ids.items()}


def test_counts_equal_the_library(docs, expected):
    rows = token_counts.count_tokens(docs, tokenizer_path(), limit=9).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert (r.n_tokens, r.n_bytes) == (len(expected[0][r.text]), len((r.text or "").encode()))
        assert r.over_limit == (r.n_tokens > 9)


def test_files_hold_all_ids_in_order_of_id(spark, docs, expected, tmp_path):
    rows = sorted(token_files.encode_to_files(docs, str(tmp_path), tokenizer_path()).collect(), key=lambda r: r.start)
    by_id = {r.doc_id: r.text for r in docs.collect()}
    assert [r.doc_id for r in rows] == [None, *range(1, len(TEXTS) + 1)]
    start = 0
    for r in rows:
        ids = np.array([*expected[0][by_id[r.doc_id]], 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.encode_to_files(docs.limit(0), str(tmp_path / "none"), tokenizer_path()).count() == 0


def test_rare_words_are_merged_once():
    encoder, _ = token_files._encoder(tokenizer_path())
    merged, encode_words = [], encoder.encode_words
    encoder.encode_words = lambda words: merged.extend(words) or encode_words(words)
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [" ".join(f"{a}{b}{c}{d}" for c in letters for d in letters[:12]) for a in letters for b in letters]  # 210,912 made-up words
    for _ in range(2):
        assert sum(len(values) for values in encoder.encode(texts)) == 26 ** 3 * 12
    assert len(merged) == 26 ** 3 * 12


def test_chunks_are_split_as_the_library_does():
    random.seed(5)
    chunks = ["".join(random.choices("aZ'tsSreVE09_-.\x01é", k=random.randint(1, 8))) for _ in range(3000)]
    encoder, dtype = token_files._encoder(tokenizer_path())
    ids = np.frombuffer(b"".join(next(encoder.encode([" ".join(chunks)]))), dtype)
    assert ids.tolist() == load_tokenizer(tokenizer_path()).encode(" ".join(chunks), add_special_tokens=False).ids


def test_codec_round_trip_with_a_small_lexicon(docs, expected, tmp_path):
    lexicon = bpe_codec.build_lexicon(docs, str(tmp_path), tokenizer_path(), size=5)
    for r in bpe_codec.encode_and_decode(docs, lexicon, tokenizer_path(), ("ids", "decoded", "ids_sha256")).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == expected[0][r.text]
        assert r.decoded == expected[1][r.text]
        assert r.ids_sha256 == sha256(r.ids).hexdigest()


def test_given_ids_are_decoded(spark, expected):
    ids = [np.array(x, "<u4").tobytes() for x in expected[0].values()]
    rows = spark.createDataFrame([*enumerate(ids), (99, None)], "doc_id long, ids binary")
    decoded = {r.doc_id: r.decoded for r in bpe_codec.decode_ids(rows, tokenizer_path()).collect()}
    assert decoded == {**dict(enumerate(expected[1].values())), 99: None}


def test_ids_without_a_token_add_nothing():
    the, end = (load_tokenizer(tokenizer_path()).encode(w, add_special_tokens=False).ids for w in ("the", "end"))
    ids = np.array([*the, 2 ** 32 - 1, *end, 10 ** 6], "<u4").tobytes()
    assert bpe_codec.text_of(ids, tokenizer_path()) == load_tokenizer(tokenizer_path()).decode([*the, *end])
    assert bpe_codec.text_of(b"", tokenizer_path()) == ""


def test_codec_merges_rare_words_once_if_it_may_keep_them(tmp_path):
    lexicon = str(tmp_path / "lexicon")
    Lexicon.build({"the": [5]}).save(lexicon)
    encoder = bpe_codec._encoder(lexicon, tokenizer_path(), kept_chunks=600_000)
    merged, encode_words = [], encoder.encode_words
    encoder.encode_words = lambda words: merged.extend(words) or encode_words(words)
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [" ".join(f"{a}{b}{c}{d}" for c in letters for d in letters[:12]) for a in letters for b in letters]  # made-up words
    for _ in range(2):
        assert sum(len(values) for values in encoder.encode(texts)) == 26 ** 3 * 12
    assert len(merged) == 26 ** 3 * 12


def test_no_more_than_the_most_frequent_words_are_taken(spark):
    counts = spark.createDataFrame([(f"w{i}", 1000 // (i + 1)) for i in range(300)], "word string, n long")
    assert {r.word for r in bpe_codec.most_frequent(counts, 3).collect()} == {"w0", "w1", "w2"}
    taken = bpe_codec.most_frequent(counts, 100)
    assert 80 <= taken.count() <= 100 and taken.agg({"n": "min"}).first()[0] >= 10
    assert bpe_codec.most_frequent(counts, 1000).count() == 300
    assert bpe_codec.most_frequent(counts.limit(0), 5).count() == 0


def test_folders_without_a_scheme_lie_in_the_default_store(spark, tmp_path):
    assert resolve(qualified(spark, str(tmp_path)))[1] == str(tmp_path)
    assert qualified(spark, str(tmp_path)).startswith("file:")


def test_lexicon_finds_its_words_and_no_others():
    random.seed(3)
    words = {"".join(random.choices("abé", k=random.randint(1, 7))): [i] * (i % 4) for i in range(400)}
    lexicon = Lexicon.build(words)
    for word, place in zip(words, lexicon.find(list(words)), strict=True):
        assert lexicon.ids[lexicon.offsets[place]:lexicon.offsets[place + 1]].tolist() == words[word]
    assert set(lexicon.find(["", "zz", "abababababab"])) == {-1}
    assert len(lexicon.finals) < len({w[:n] for w in words for n in range(len(w) + 1)})  # suffixes are shared
    assert Lexicon.build({}).find(["a"]).tolist() == [-1]
