"""Cleans and packs a document corpus in five stages, each stored before the next one reads it.

As a stage starts, what the one before stored for its own use is deleted.

Documents with a NULL or blank text end at the quality rules, which ask for words.  Rows that
repeat an id stay apart until near duplicates are removed.  Columns may have any name, and no
documents give no batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routekit.llm import importance, line_dedup, packing, quality_rules, simhash
from routekit.llm.jobs import MAX_BITS, SHINGLE_WORDS
from routekit.session import release_stored, store, stored


# Tables that the last stage stored for its own use.
_left: list[str] = []


def _apply(operator: Callable[..., DataFrame], docs: DataFrame, *arguments) -> DataFrame:
    release_stored(docs.sparkSession, _left, keep=docs)
    before = set(stored)
    found = operator(docs, *arguments)
    _left[:] = [path for path in stored if path not in before]
    return found


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a sample following known good ones keeps."""
    return _apply(importance.resample, docs, _labels(spark, sf_dir))


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _apply(quality_rules.keep_good, docs, _labels(spark, sf_dir))


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that stand elsewhere in the corpus before."""
    return _apply(line_dedup.drop_repeated_lines, docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _apply(simhash.drop_near_duplicates, docs, SHINGLE_WORDS, MAX_BITS)


def batch_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document's tokens in training batches."""
    return _apply(packing.pack, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_filter),
    ("line dedup", line_deduplication),
    ("near dedup", near_deduplication),
    ("packing", batch_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed batches."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
