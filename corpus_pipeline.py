"""Prepares a corpus for training: text of a known language, not toxic, without near-copies, packed into sequences.

``run`` reads ``documents.parquet`` (and ``labels.parquet``) in a folder, and
returns the places of the remaining documents' tokens. Each stage's result is
written to the folder that the cluster shares, so a lost executor repeats no
earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.batches import shared_folder
from eventide.llm.language import keep_identified
from eventide.llm.packing import pack_for_training
from eventide.llm.simhash import keep_one_of_each
from eventide.llm.toxicity import keep_clean

#: Name and function of each stage, which takes (spark, docs, tables).
STAGES = [
    ("language_id", keep_identified),
    ("toxicity", keep_clean),
    ("simhash_dedup", keep_one_of_each),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
