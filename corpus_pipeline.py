"""Prepare a document table for training: filter, deduplicate, mix and tokenize.

Every stage takes the session, the documents that the stage before kept and the folder of
the data tables, and returns the documents it keeps with their columns; the last returns
token ids. Stages are separated by Parquet tables, so a stopped run can go on from the
last one written.

Null texts count as empty. Repeated rows are scored alike, fall into one class of near
duplicates and are mixed alike; rows without an id are never duplicates. Documents may have
further columns, whatever their names; they are kept up to the last stage. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.llm import bpe_codec, byte_network, near_duplicates, source_mixing, toxicity
from tripstats.llm.queries import read_table, tokenizer_path
from tripstats.session import fresh_folder


def with_prediction(docs: DataFrame, score: Callable[[DataFrame], DataFrame], wanted: int) -> DataFrame:
    """Documents that a model predicts to be ``wanted``, with all their own columns.

    Models add the columns ``score`` and ``predicted``; those of the documents are set aside.
    """
    aside = {c: f"own {c}" for c in ("score", "predicted") if c in docs.columns}
    scored = score(docs.withColumnsRenamed(aside)).where(F.col("predicted") == wanted).drop("score", "predicted")
    return scored.withColumnsRenamed({new: c for c, new in aside.items()}).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones, doesn't flag."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return with_prediction(docs, lambda d: toxicity.score_toxicity(d, model), 0)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, learnt from the labelled ones, accepts."""
    network = byte_network.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return with_prediction(docs, lambda d: byte_network.score_quality(d, network), 1)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight, in random order."""
    return source_mixing.mix_sources(docs, number=None)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    lexicon = bpe_codec.build_lexicon(docs, fresh_folder(spark, "lexicon"), tokenizer_path())
    coded = bpe_codec.encode_and_decode(docs.select("doc_id", "source", "text"), lexicon, tokenizer_path(), wanted=("ids",))
    return coded.select("doc_id", "source", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
