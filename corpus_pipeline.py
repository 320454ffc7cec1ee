"""From raw documents to training sequences: filter, deduplicate, decontaminate, pack.

Every stage takes the documents that the one before it kept. ``run`` writes each
stage's result to the shared checkpoint folder, so a lost executor never sends the
work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.decontamination import drop_leaks
from riskloom.llm.line_dedup import shorten_documents
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.packing import pack_documents, tokenizer_json
from riskloom.llm.quality import select_good
from riskloom.llm.stored import read_text_table, stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the ordinal quality model rates good."""
    return select_good(docs, read_text_table(spark, sf_dir, "labels")).select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that came earlier, and documents that hold nothing else."""
    return shorten_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold an item of the benchmark."""
    return drop_leaks(docs, read_text_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences of 2,048."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality", quality),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
