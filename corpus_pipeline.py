"""From raw documents to training sequences, in five stages.

Each stage is a function of a session, the documents that the stage before
it kept, and the folder with the stored tables. ``run`` applies them in turn;
what a stage returns is written as Parquet and read again, so that lost
executors never cost more than the stage at work.

All stages but the last keep columns that they don't know. Repeated rows are judged alike,
and one of them stays after the third stage; empty tables stay empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from streamtables.llm import language, packing, quality, secret_scan, similar_documents
from streamtables.session import run_folder
from streamtables.sources import read_table

LEAST_QUALITY_SCORE = 0.5
END_ID = 2


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; those without letters, and those mostly in no such language, go."""
    model = language.train_languages(docs, reject=True)
    return docs.where(language.language_of(F.col("text"), model)["lang"] != language.UNKNOWN)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents more like those labelled good than like those labelled bad."""
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= LEAST_QUALITY_SCORE)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies: that with the smallest id. Documents without id all stay."""
    classes = similar_documents.similar_documents(docs)
    first = classes.where("doc_id = component_id").select("doc_id")
    return (docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .unionByName(docs.where("doc_id is null")).select(docs.columns))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret in their texts masked."""
    text = secret_scan.redact(F.col("text"), secret_scan.find_secrets(F.col("text")))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids as training sequences of power-of-two length."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_ID)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_each),
    ("secrets", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; their tables stay in a new folder below the session's checkpoint folder."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for place, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{place}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
