"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before it kept, and every stage
but the last returns documents with their columns as they came. ``run`` writes each stage's result as
Parquet in the shared checkpoint folder before the next one reads it, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.llm.stages import (
    drop_low_quality,
    drop_near_copies,
    drop_repeated_lines,
    mix_to_target_shares,
    pack_sequences,
)
from feedwright.llm.storage import new_shared_dir

STAGES = [
    ("quality classifier", drop_low_quality),
    ("line deduplication", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_target_shares),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents in ``folder`` that the stages keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = new_shared_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
