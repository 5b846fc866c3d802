"""From raw documents to training tokens.

Each stage takes the documents that its predecessor kept and decides over all
of them; its result is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.llm import bpe, leaks, quality, similar, suffixes
from feedkeep.llm.jobs import rank_path, table
from feedkeep.session import fresh_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short, repetitive and symbol-laden documents."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return similar.keep_one(docs)


def without_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of more than 50 words that occur more than once out of the texts."""
    return suffixes.cut_passages(docs, n_words=51).withColumn("n_chars", F.length("text").cast("long"))


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote the benchmark."""
    return leaks.drop_leaks(docs, table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left as token ids."""
    return bpe.encode_texts(docs, rank_path())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_passages),
    ("benchmark leaks", without_leaks),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of corpus tables."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
