"""From raw documents to packed training sequences.

Drops repetitive texts, keeps one document of every group of near-duplicates,
redacts secrets, mixes the sources to their target weights and packs the rest
into token sequences. Each stage's result is a table that the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.mixing import mix
from blotter.llm.packing import pack
from blotter.llm.repetition import drop_repetitive
from blotter.llm.secrets import redact_secrets
from blotter.llm.simhash import drop_near_duplicates
from blotter.llm.texts import saved
from blotter.session import table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the repetition rules keep."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their secrets replaced by a mark."""
    return redact_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mix(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of documents that make up the token sequences."""
    return pack(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
