"""The operators of this package applied to the tables of a data folder.

Each function takes a session and the folder that holds ``documents``, ``labels`` and
``embeddings``. The tokenizer's files are found in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.llm import (
    bpe_codec,
    byte_network,
    centroid_clustering,
    license_scan,
    near_duplicates,
    quality_rules,
    repeated_passages,
    source_mixing,
    token_counts,
    token_files,
    toxicity,
    vector_search,
)
from tripstats.llm.batches import keep_batches_small
from tripstats.session import fresh_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table; from then on Python workers get few rows at once."""
    keep_batches_small(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a training window."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_path(), limit=2048).drop("text")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as flat token files and list them as read back."""
    docs = read_table(spark, data_dir, "documents")
    return token_files.encode_to_files(docs, fresh_folder(spark, "token-files"), tokenizer_path())


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed to source weights that grow with the root of a source's size."""
    return source_mixing.mix_sources(read_table(spark, data_dir, "documents"), temperature=0.5)


def run_bpe_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = bpe_codec.build_lexicon(docs, fresh_folder(spark, "lexicon"), tokenizer_path())
    digests = ("ids_sha256", "decoded_sha256")
    return bpe_codec.encode_and_decode(docs, lexicon, tokenizer_path(), digests, kept_chunks=600_000).drop("text")


def run_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def hash_remainder(divisor: int):
    """crc32 of the document id as text, modulo ``divisor``: who is held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without the held-out quarter of the labels."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels.where(hash_remainder(4) != 2))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model, threshold=0.3)
    return scored.select("doc_id", (hash_remainder(4) == 2).alias("held_out"), "score", "predicted")


def run_quality_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt without the held-out third of the labels."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    network = byte_network.fit_quality(docs, labels.where(hash_remainder(3) != 1))
    scored = byte_network.score_quality(docs.select("doc_id", "text"), network, threshold=0.5)
    return scored.select("doc_id", (hash_remainder(3) == 1).alias("held_out"), "score", "predicted")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based measures and verdict of every document."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or carries a notice of."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.duplicate_classes(read_table(spark, data_dir, "documents"))


def run_centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, with sums of distances and its centroid's digest."""
    assigned, centroids = centroid_clustering.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    return centroid_clustering.describe_clusters(assigned, centroids)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    return repeated_passages.summarize_removed(repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents")))
