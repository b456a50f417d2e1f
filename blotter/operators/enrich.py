"""Enrichment of typed reports from the offence-code lookup.

The lookup is a left equi-join on the exact code text: a report keeps its
row whether or not its code is known, and the join never multiplies rows
because the lookup holds one row per padded code.  Only the lookup side is
padded; a report code of ``110`` does not match ``0110``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.time import event_time, month_label

# The lookup is broadcast only when it holds at most this many rows; a larger
# lookup is joined by shuffling both sides on the code.
BROADCAST_MAX_ROWS = 200_000


def lookup_side(codes: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The lookup prepared for the join: broadcast when its row count, checked
    here, is within ``max_rows``."""
    side = codes.select(
        F.col("code").alias("_code"),
        F.col("primary_description").alias("_category"),
        F.col("index_code").alias("_index_code"),
    )
    # Not cached: a plain plan lets Spark reuse one broadcast, and the shuffles
    # above it, wherever a job reads the reports twice.
    return F.broadcast(side) if side.count() <= max_rows else side


def enrich(reports: DataFrame, codes: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add ``PrimaryDescription``, ``is_index``, ``event_time`` and ``Month``.

    ``PrimaryDescription`` is the lookup category when the code matches, else
    ``UNKNOWN``; ``is_index`` is true only for a match whose index code is
    exactly ``I``; ``event_time`` is the strictly parsed date as a UTC instant
    and ``Month`` its ``yyyy-MM`` text in the report's own offset.
    """
    side = lookup_side(codes, max_rows)
    joined = reports.join(side, reports["IUCR"] == side["_code"], "left")
    ts = event_time(F.col("Date"))
    matched = F.col("_code").isNotNull()
    return (joined
            .withColumn("PrimaryDescription",
                        F.when(matched, F.col("_category")).otherwise(F.lit("UNKNOWN")))
            .withColumn("is_index", F.coalesce(F.col("_index_code") == F.lit("I"), F.lit(False)))
            .withColumn("code_matched", matched)
            .withColumn("event_time", ts)
            .withColumn("Month", month_label(F.col("Date"), F.col("event_time")))
            .drop("_code", "_category", "_index_code"))
