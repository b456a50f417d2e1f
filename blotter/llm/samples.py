"""Bounded samples of labelled documents, and the fold that no model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold kept for testing, by a checksum of its id; a null id does."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % FOLDS == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, doc_id: str = "doc_id") -> DataFrame:
    """Documents outside the test fold with their ``label``: at most ``rows`` labels, by a hash of the id.

    Of several labels for an id the largest counts; rows without id or label are
    left out. The chosen labels, two numbers each, go to every task, so the texts
    aren't shuffled.
    """
    chosen = (labels.filter(F.col(doc_id).isNotNull() & F.col(label).isNotNull() & ~held_out(doc_id))
              .groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    return docs.drop("label").join(F.broadcast(chosen), F.col(doc_id) == F.col("_id")).drop("_id")
