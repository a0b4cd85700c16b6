"""Jobs over the tables of a folder: each reads whole tables, applies one operator and returns a row per input row.

Rows carry digests next to the counts, so that results can be compared between runs without moving texts.
Tokenizer files are looked for in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import bpe, centroids, chat, decontaminate, html_text, language, passages, quality_classifier, quality_rules, simhash, token_counts, url_rules, word_runs

URL_RULES = (
    url_rules.Rule(True, "org", "/"),
    url_rules.Rule(False, "example.org", "/es/"),
    url_rules.Rule(False, "example.org", "/en/1"),
    url_rules.Rule(True, "com", "/fr/"),
    url_rules.Rule(False, "com", "/de/"),
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(id_col: str, folds: int) -> Column:
    """A row's fold by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and the smallest id of its group of near copies."""
    found = simhash.near_duplicates(_read(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page with host and path of its URL, the allow or block rule that decides and the verdict."""
    judged = url_rules.with_url_verdict(_read(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, a digest of its tokens and one of the bytes they decode to."""
    ranks = bpe.read_ranks(_tokenizer_file(MULTILINGUAL_RANKS))
    docs = bpe.with_tokens(_read(spark, root, "documents").select("doc_id", "text"), ranks).drop("text")
    return docs.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words that lie in benchmark passages and a digest of the items found."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.with_passages(docs, _read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted, and digests of its turns and trained text as read back from the format."""
    done = chat.format_turns(chat.canonical_turns(conversations, "conv_id"))
    done = done.withColumn("formatted", chat.formatted(F.col("segments"))).withColumn("trained", chat.trained_text(F.col("segments")))
    read = done.withColumn("turns", chat.parse_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.with_main_text(_read(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality_rules.with_quality_verdict(_read(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from learning."""
    docs = _read(spark, root, "documents")
    model = language.fit(docs.where(_fold("doc_id", 3) != 1))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, whether it is over the limit and how many characters fit."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, token_counts.read_tokenizer(_tokenizer_file(TOKENIZER)), TOKEN_LIMIT).drop("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The predicted quality of every document; a fifth of the labels is held out from learning."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    scored = quality_classifier.with_quality_score(docs, quality_model(docs, _read(spark, root, "labels")))
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    """A model of ``labels.quality``, learned from the rows that are not held out."""
    known = labels.where((_fold("doc_id", 5) != 0) & F.col("quality").isNotNull()).select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality_classifier.SAMPLE)
    return quality_classifier.fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs of repeated words, the longest one and digests of all runs and of the text without repeats."""
    found = word_runs.with_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many lie in passages that stand elsewhere already, and a digest of the others."""
    found = passages.without_repeated_passages(_read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector, its squared distance, their sums and a digest of the cluster's centroid."""
    found = centroids.cluster_vectors(_read(spark, root, "embeddings"))
    digests = [(n, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for n, c in enumerate(found.centroids)]
    sums = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    each = spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(sums, "cluster").join(F.broadcast(total))
    return found.assigned.join(F.broadcast(each), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
