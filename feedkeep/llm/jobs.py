"""Jobs over the corpus tables; each takes a session and the folder that holds them as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.llm import bpe, language_model, leaks, licenses, packing, phrases, quality, shards, similar, suffixes, warc
from feedkeep.session import fresh_work_dir

#: Rank file of the tokenizer, in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Tokenizer of the packed sequences, in the same folder.
WORD_FILE = "word_bpe_49k.json"


def rank_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def word_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_FILE)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests show that both are exact."""
    return bpe.round_trip(table(spark, folder, "documents"), rank_path())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the documents into 16 shards of nearly equal bytes."""
    placed = shards.put_in_shards(table(spark, folder, "documents"), 16, map_path=fresh_work_dir(spark, "slot-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "map_version",
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and report each record."""
    path = fresh_work_dir(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.payload_report(warc.read_archives(spark, path))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each document repeats itself and judge it."""
    return quality.quality_rules(table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licenses that each document names or quotes."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that quote benchmark items."""
    return leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Link near-duplicate documents and name the class of each."""
    return similar.near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 400 bytes that occur more than once and report what is left of each document."""
    return suffixes.passage_report(table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by a language model trained on the others."""
    return language_model.score_texts(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and tell where each piece lies."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), word_path())
    return packing.pack(pieces.drop("ids"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return phrases.mine_phrases(table(spark, folder, "documents"))
