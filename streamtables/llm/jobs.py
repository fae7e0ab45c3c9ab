"""The operators on the stored tables: functions of a session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from streamtables.llm import (
    byte_pairs, embedding_dedup, fill_in_middle, language, lexical_search, nearest, packing, personal_data, quality,
    secret_scan, similar_documents, token_files, toxicity,
)
from streamtables.llm.common import fold
from streamtables.session import run_folder
from streamtables.sources import read_table

END_ID = 2
HELD_OUT = 2
KEEP_SCORE = 0.7
TOXIC_SCORE = 0.3


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more to others: links, class and the one to keep."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids, written to token files and read back, with place, number and checksum."""
    path = run_folder(spark, "token_archive")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), END_ID)
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product to every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_languages(docs.where(~_held_out()))
    return (docs.select("doc_id", _held_out().alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def _held_out() -> Column:
    return F.coalesce(fold("doc_id") == HELD_OUT, F.lit(False))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-pair ids and decoded again, with digests of both."""
    path = _tokenizer("byte_bpe_50k.json")
    encoded = byte_pairs.encode_documents(read_table(spark, data_dir, "documents"), path)
    return (byte_pairs.decode_documents(encoded, path)
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: what the rules find by kind, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_field(docs))
    ruled = F.filter("entities", lambda s: s["rule"])
    return found.select("doc_id", *[_count(ruled, kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
                        F.sha2(_joined(ruled), 256).alias("base_sha256"), _joined(F.col("entities")).alias("spans"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: what the patterns find by kind, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "random")
    return docs.select("doc_id", *[_count(known, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                       F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return similar_documents.similar_documents(read_table(spark, data_dir, "documents"), width=4, percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of power-of-two length."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels").where(~_held_out()))
    return (docs.select("doc_id", _held_out().alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= KEEP_SCORE, 1).otherwise(0)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels").where(~_held_out()))
    return (docs.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= TOXIC_SCORE, 1).otherwise(0)))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and reordered for fill-in-the-middle training, with digests of the new and the restored text."""
    moved = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share the most telling words with each benchmark item."""
    found = lexical_search.search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                                            k=20, query_id="item_id")
    return found.withColumnRenamed("query_id", "item_id")
