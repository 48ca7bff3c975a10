"""The corpus operators applied to the tables of a folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routekit.llm import (filter_audit, importance, language_model, line_dedup, neighbours, packing, pieces, quality_rules,
                          sharding, simhash, target_sample, token_files, url_filter)
from routekit.session import run_dir

END_ID = 2
# A seventh of the documents, chosen by their id, stays out of training.
TRAINING = "crc32(cast(doc_id as string)) % 7 <> 2"
QUERY_VECTORS = "vec_id % 100 = 0"
SHINGLE_WORDS, MAX_BITS = 4, 4
SHARDS = 40
SITE_RULES = [url_filter.Rule(False, "net/"), url_filter.Rule(True, "example.net/en/"),
              url_filter.Rule(False, "example.com/de/"), url_filter.Rule(True, "org/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), QUERY_VECTORS)


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    found = pieces.piece_digests(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats within the corpus, with its class and whether it stays."""
    return line_dedup.repeated_lines(_table(spark, folder, "documents")).drop("doc")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document, and whether the sample that follows the good ones keeps it."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = importance.weigh(documents, _table(spark, folder, "labels"))
    return found.select("row.doc_id", "log_weight", "kept")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model trained on the others' words."""
    return language_model.score_texts(_table(spark, folder, "documents"), TRAINING)


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files and list its documents as read back from them."""
    shards = token_files.write_token_files(_table(spark, folder, "documents"), run_dir(spark, "token_files"),
                                           _tokenizer("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(shards)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in batches of little padding."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and whether the quality rules keep it."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    judged = quality_rules.judge(documents, _table(spark, folder, "labels"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the site rules or else by its likeness to allowed ones."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), SITE_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    found = sharding.number_in_shards(documents, "doc_id", [1.0] * SHARDS)
    return found.select("row.*", F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(F.col("row.doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters adds in each language, for every order of the filters."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def target_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by likeness to the benchmark texts, and its rank in the sample drawn by it."""
    found = target_sample.draw_like(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), carry=["doc_id"])
    return found.select("row.doc_id", "n_features", "weight", "score", "rank")
