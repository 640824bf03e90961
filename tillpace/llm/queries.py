"""The operators applied to the tables of a folder, one function for each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpace.llm.blocks import fold
from tillpace.llm.contamination import contamination, words_hit
from tillpace.llm.hashed_search import nearest_vectors
from tillpace.llm.interpolation import interpolated_scores
from tillpace.llm.languages import language_predictions
from tillpace.llm.minhash import near_duplicate_groups
from tillpace.llm.packing import pack_documents
from tillpace.llm.personal_data import BASE_PATTERNS, personal_data, span_list
from tillpace.llm.pieces import piece_digests
from tillpace.llm.repetition import repetition_quality
from tillpace.llm.sharding import ring_shards
from tillpace.llm.toxicity import toxicity_scores


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document; a quarter of the labels is held out."""
    labels = _table(spark, folder, "labels").where(fold("doc_id", 4) != 2)
    scored = toxicity_scores(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition figures of every document, and whether it is kept."""
    found = repetition_quality(_table(spark, folder, "documents").select("doc_id", "text"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "repeat_share", "line_share")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and the one document kept of each."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a slot in it for every document, with even row counts."""
    dealt = ring_shards(_table(spark, folder, "documents"), shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents").select("doc_id", "text"), size=2048)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(_table(spark, folder, "documents"), ["doc_id"])
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(base) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_PATTERNS]
    return found.select("row.doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the known ones is held out."""
    docs = _table(spark, folder, "documents")
    found = language_predictions(docs.select("doc_id", "text"), docs.where(fold("doc_id", 5) != 0), keep=["doc_id"])
    return found.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    return piece_digests(_table(spark, folder, "documents").select("doc_id", "text"), keep=["doc_id"])


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model that learns from nine tenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 10) != 0).alias("learn"))
    return interpolated_scores(docs).select("doc_id", F.coalesce(fold("doc_id", 10) == 0, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside benchmark passages, and the items they come from."""
    found = contamination(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item_id"]), lambda i: i.isNotNull())))
    hit = words_hit(F.col("hits"))
    return found.select("row.doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
