"""Training corpus from raw documents: quality rules, quality classifier, near copies, benchmark passages, tokens.

Every stage takes the session, the documents that the stage before kept and the folder of the tables.  It returns the
documents it keeps with their own columns; the last one returns their tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import bpe, decontaminate, jobs, quality_classifier, quality_rules, simhash
from slotwise.operators.carry import cut_lineage


#: Small blocks for encoding, as executors still hold memory that the stages before used.
TOKEN_BLOCK_CHARS = 2 << 20
#: Bytes of rows that Spark hands to Python at a time, on both sides of the pipe, instead of its default of 64 MB.
BATCH_BYTES = 4 << 20


def _small_batches(spark: SparkSession) -> None:
    """Bound what the Python operators of this session hold at once, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _with(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operator`` applied to each document's text, with the document beside it in ``_doc``, so that no names clash."""
    return operator(docs.select(F.struct("*").alias("_doc")))


def quality_rules_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return _with(docs, lambda d: quality_rules.with_quality_verdict(d, text_col="_doc.text")).where("kept").select("_doc.*")


def quality_classifier_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that their labelled neighbours call bad.

    The neighbours come from the whole table of documents, as those that the stages before dropped show what is bad.
    """
    _small_batches(spark)
    model = jobs.quality_model(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _with(docs, lambda d: quality_classifier.with_quality_score(d, model, text_col="_doc.text")).where("predicted = 1").select("_doc.*")


def near_duplicates_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    _small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a passage of a benchmark item."""
    _small_batches(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _with(docs, lambda d: decontaminate.with_passages(d, benchmark, text_col="_doc.text")).where("n_hit = 0").select("_doc.*")


def tokens_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every document, packed as little-endian unsigned 32-bit integers."""
    _small_batches(spark)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.MULTILINGUAL_RANKS))
    return bpe.with_tokens(docs.select("doc_id", "text"), ranks, block_chars=TOKEN_BLOCK_CHARS).select("doc_id", "n_tokens", "tokens")


STAGES = [
    ("quality_rules", quality_rules_stage),
    ("quality_classifier", quality_classifier_stage),
    ("near_duplicates", near_duplicates_stage),
    ("decontamination", decontamination_stage),
    ("tokens", tokens_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written as a table that the next one reads."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
