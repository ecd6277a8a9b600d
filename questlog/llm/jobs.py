"""One runnable job per corpus operator: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``benchmark``, ``labels``, ``conversations`` and
``embeddings`` as Parquet tables. Classifiers learn from one part of the documents, chosen by a
checksum of ``doc_id``, and mark the other part as held out, so accuracy can be measured there.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm import (clustering, decontaminate, language_id, line_dedup, piece_encoding,
                          simhash_dedup, source_mix, suffix_dedup, token_files, toxicity,
                          vector_search, whitening)
from questlog.sources.workspace import new_run_dir

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
END_ID = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages seen earlier, and a digest of the rest."""
    return (suffix_dedup.cut_repeats(_table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans",
                    F.sha2("kept", 256).alias("kept_sha256")))


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return source_mix.mix(_table(spark, data_dir, "documents")).drop("source")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of every document are near copies of a line seen earlier."""
    return line_dedup.surplus_lines(_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files and report position, length and checksum of each."""
    return encode_documents(spark, _table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files under the shared work folder and read their index back."""
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER),
                                  END_ID, words_apart=True)
    return token_files.read_token_files(spark, path)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents")
    samples = language_id.sample_languages(docs, _fold(3) != 1)
    return (language_id.identify_languages(docs.select("doc_id", "text"), samples)
            .select("row.doc_id", "lang_pred", "score", "accepted")
            .select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit(docs, _table(spark, data_dir, "labels"), _fold(4) != 2)
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which items."""
    return decontaminate.benchmark_overlap(_table(spark, data_dir, "documents"),
                                           _table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return vector_search.nearest_vectors(_table(spark, data_dir, "embeddings"),
                                         F.col("vec_id") % 20 == 0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates along the four leading components."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the text read from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    encoded = piece_encoding.encode_texts(_table(spark, data_dir, "documents"), model)
    return piece_encoding.decode_ids(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding after ten rounds over eight clusters."""
    return clustering.cluster_vectors(_table(spark, data_dir, "embeddings"))
