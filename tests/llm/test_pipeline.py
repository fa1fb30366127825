"""The whole corpus pipeline on small tables written out for the test."""

from __future__ import annotations

import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripstats.llm.byte_network import ByteNetwork, score_quality
from tripstats.llm.word_encoding import ChunkEncoder


def prose(seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(["ta", "ri", "mo", "ne", "lu", "so"], k=r.randint(1, 4))) for _ in range(80))


def stored(spark, rows) -> str:
    folder = tempfile.mkdtemp(prefix="tripstats-pipeline-")
    schema = "doc_id long, text string, lang string, source string, score string, predicted string, copy int, class_id string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 != 1), int(i % 5 == 0)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def own_columns():
    return ("en", "a", "own score", "own prediction", 7, "own class")


def test_every_stage_keeps_the_columns_of_documents(spark, own_columns):
    # toxic texts hold a made-up insult, bad ones are full of symbols
    text = [prose(i) + (" grumbok grumbok" if i % 5 == 0 else "") if i % 5 != 1 else prose(i).replace(" ", " ### ") for i in range(100)]
    rows = [(i, t, *own_columns) for i, t in enumerate(text)] + [(200, text[2], *own_columns), (201, None, *own_columns), (2, text[2], *own_columns)]
    folder = stored(spark, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.schema == docs.schema, name
        left.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert {r[2:] for r in docs.collect()} == {own_columns}, name
        ids = {r.doc_id for r in docs.collect()}
        assert not ids & {0, 5, 10} and (name == "toxicity" or not ids & {1, 6, 11}) and (name in ("toxicity", "quality") or 200 not in ids)


def test_empty_table_gives_an_empty_result(spark):
    assert os.environ["TOKENIZER_DIR"]
    assert corpus_pipeline.run(spark, stored(spark, [])).count() == 0


def test_words_met_again_outlive_a_full_cache():
    learnt = []

    def encode(words):
        learnt.extend(words)
        return [len(w) for w in words]

    encoder = ChunkEncoder([], encode, sum, limit=40)
    for start in range(0, 400, 10):
        texts = ["common " + " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(start, start + 10))]
        assert [*encoder.encode(texts)] == [[6] + [3] * 10]
    assert learnt.count("common") == 1 and len(encoder.chunks) + len(encoder.older_chunks) <= 40 + 11


def test_scoring_quality_frees_what_workers_kept_before(spark):
    @F.pandas_udf("long")
    def keep(ids: pd.Series) -> pd.Series:
        from tripstats.llm.worker_cache import kept

        kept("an earlier step", list)
        return ids

    @F.pandas_udf("boolean")
    def still_kept(ids: pd.Series) -> pd.Series:
        from tripstats.llm.worker_cache import _kept

        return pd.Series("an earlier step" in _kept, index=ids.index)

    docs = spark.range(0, 80, numPartitions=40).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    docs.select(keep("doc_id")).collect()
    assert any(r[0] for r in docs.select(still_kept("doc_id")).collect())
    score_quality(docs, ByteNetwork.new(1)).collect()
    assert not any(r[0] for r in docs.select(still_kept("doc_id")).collect())
