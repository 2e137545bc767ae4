"""Jobs of (spark, folder) that apply the text operators to the folder's `documents` table.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import bpe, language_id, language_model, line_dedup, ngram_join, packing, quality_classifier, quality_rules, search_index, token_files, toxicity
from courtside.llm.calibration import fold
from courtside.session import scratch_path

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, its posterior quality, and whether it is kept."""
    return quality_rules.judge(table(spark, folder, "documents"), ["doc_id"])


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic; one third of the documents is held out from fitting."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").filter(~held_out))
    scored = toxicity.score_toxicity(docs, ["doc_id"], model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = bpe.encode_and_decode(table(spark, folder, "documents"), ["doc_id"], tokenizer_file())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return line_dedup.dedup_lines(table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality; one fifth of the documents is held out from fitting."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = quality_classifier.fit_quality(docs, table(spark, folder, "labels").filter(~held_out))
    scored = quality_classifier.score_quality(docs, ["doc_id"], model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; one quarter of the documents is held out from fitting."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = language_id.identify(docs, ["doc_id"], language_id.fit_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_share").alias("score"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability; one fifth of the documents is held out from training."""
    held_out = fold(F.col("doc_id"), 5) == 1
    scored = language_model.score(table(spark, folder, "documents"), ["doc_id"], ~held_out)
    return scored.withColumn("held_out", held_out)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match best, for every document whose id is divisible by 20."""
    docs = table(spark, folder, "documents")
    return search_index.search(docs, docs.filter("doc_id % 20 = 0"))


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The place, length and checksum of every document's ids, read back from newly written token files."""
    path = scratch_path(spark, "token-files")
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer_file(), end_id=2)
    return token_files.read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
