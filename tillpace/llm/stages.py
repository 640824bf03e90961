"""Steps from raw documents to training sequences.

Each takes (spark, docs, folder of tables) and returns the documents that go on, with
their columns; the last returns their places in the sequences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField

from tillpace.llm.blocks import annotate, stored
from tillpace.llm.key_filters import with_keys, without_keys
from tillpace.llm.minhash import NearCopies, near_duplicate_groups
from tillpace.llm.packing import pack_documents
from tillpace.llm.personal_data import masked, personal_data
from tillpace.llm.repetition import RepetitionRules, measure
from tillpace.llm.toxicity import scored_rows

SHORT_TEXTS = RepetitionRules(((3, 0.5), (5, 0.5), (8, 0.5)), line_share=0.5, min_words=1, repeat_words_percent=100)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the classifier takes for toxic; it learns from all labels."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return scored_rows(docs, labels, docs.columns).where("predicted = 0").select("row.*")


def _good(texts: pa.Array) -> dict[str, np.ndarray]:
    """Whether each text is kept: by the usual rules, or by looser ones if it is short."""
    found = measure(texts, RepetitionRules())
    kept, short = found["kept"].copy(), (found["n_words"] > 0) & (found["n_words"] < RepetitionRules.min_words)
    if short.any():
        kept[short] = measure(texts.filter(pa.array(short)), SHORT_TEXTS)["kept"]
    return {"kept": kept}


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat themselves or consist of markup.

    Short documents aren't bad ones, and one repeated line is up to half of such a text; so
    one word is enough, and of texts under 50 words only those go that repeat more than
    half of themselves.
    """
    return annotate(docs, lambda: _good, [StructField("kept", BooleanType())]).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of every group of near copies, that with the least doc_id.

    Rows are told apart by a key of their own, so repeated rows and rows without doc_id are
    copies like any other. Documents are linked from a similarity of 80 percent; 40 bands
    miss such a link with a probability of 5e-6.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), row), "keyed")
    groups = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "row.text"), NearCopies(percent=80, bands=40))
    groups = stored(groups.select(F.col("doc_id").alias("key"), "component_id"), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    shared = groups.groupBy("component_id").count().where("count > 1").select("component_id")
    groups = stored(groups.join(shared, "component_id"), "shared")
    first = with_keys(rows.select("key", "row.doc_id"), groups, "key").groupBy("component_id").agg(F.min(order)["key"].alias("key"))
    rejected = stored(groups.join(first, "key", "left_anti").select("key"), "rejected")
    return without_keys(rows, rejected, "key").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind, and brings ``n_chars`` up to date."""
    found = personal_data(docs, docs.columns)
    text = masked(F.col("row.text"), F.col("spans"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    return pack_documents(docs, size=2048)
