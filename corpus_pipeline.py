"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before kept, judges whole texts, and drops
what it rejects.  The stages are written as Parquet in the shared folder and read back, so
a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm import decontaminate, language, pieces, quality, simhash
from adcredit.llm.text import in_fold, read_table
from adcredit.sources.storage import job_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality network rejects."""
    net = quality.learn_quality(docs, read_table(spark, sf_dir, "labels").where(~in_fold(F.col("doc_id"), 5, 0)))
    return quality.keep_accepted(docs, net)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text in any language."""
    tables = language.learn_languages(docs.where(~in_fold(F.col("doc_id"), 5, 0)))
    return language.keep_identified(docs, tables)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, by the vocabulary in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_pieces(docs, model).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_texts),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
