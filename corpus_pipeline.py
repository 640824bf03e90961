"""Turns raw documents into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder of tables); its result is written as
Parquet and reread as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpace.llm import stages
from tillpace.llm.blocks import stored

STAGES = [
    ("drop toxic documents", stages.drop_toxic),
    ("drop low-quality documents", stages.drop_low_quality),
    ("drop near copies", stages.drop_near_copies),
    ("mask personal data", stages.mask_personal_data),
    ("pack into sequences", stages.pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
