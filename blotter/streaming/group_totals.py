"""Monthly statistics kept as a table of totals, to which every batch adds differences.

Differences may be negative, so a report can leave its group again. The table is
partitioned by a hash of the message key: a batch rewrites the partitions that it
touches, and groups that share a message key always meet in one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import messages as M
from blotter.operators.stats import MONTHLY_KEYS
from blotter.schemas import COUNTERS, STATS_FIELDS
from blotter.streaming.sinks import read_batches

KEY_BUCKETS = 64
BUCKET = "key_bucket"


def count_differences(incidents: DataFrame, weight: Column, **others: Column) -> DataFrame:
    """Counters per monthly group, to which a report adds ``weight``, and the sums of ``others``."""
    flags = dict(zip(COUNTERS, [F.lit(True), F.col("Arrest"), F.col("Domestic"), F.col("is_index")]))
    return incidents.groupBy(*MONTHLY_KEYS).agg(
        *[F.sum(F.when(flag, weight).otherwise(0)).alias(name) for name, flag in flags.items()],
        *[F.sum(value).alias(name) for name, value in others.items()])


def add_differences(differences: DataFrame, totals: DataFrame | None) -> DataFrame:
    """The new version of all partitions of ``totals`` that ``differences`` fall into.

    ``changed`` tells the groups whose counters are no longer what they were."""
    sums = [c for c in differences.columns if c not in MONTHLY_KEYS]
    rows = differences.withColumn(BUCKET, F.pmod(F.hash(M.stats_key()), F.lit(KEY_BUCKETS))).withColumn(
        "changed", F.greatest(*[F.abs(c) for c in COUNTERS]) > 0)
    if totals is not None:
        touched = F.broadcast(rows.select(BUCKET).distinct())
        rows = rows.unionByName(totals.join(touched, BUCKET, "left_semi").withColumn("changed", F.lit(False)))
    return rows.groupBy(*MONTHLY_KEYS, BUCKET).agg(
        *[F.sum(c).cast("long").alias(c) for c in sums], F.bool_or("changed").alias("changed"))


def changed_messages(totals: DataFrame) -> DataFrame:
    """Statistics messages for the keys of changed groups.

    A key whose groups have all lost their last report gets a null value. Where
    groups share a key, all that still have reports are sent."""
    value = F.when(F.col("TotalCrimes") > 0, M.stats_value())
    keys = totals.groupBy(M.stats_key().alias("msg_key")).agg(
        F.bool_or("changed").alias("changed"), F.collect_list(value).alias("values"))
    return keys.where("changed").select("msg_key", F.explode_outer("values").alias("msg_value"))


def read_totals(spark: SparkSession, path: str, *others: str) -> DataFrame | None:
    """The table of totals, or None before the first batch."""
    rows = read_batches(spark, path)
    return None if rows is None else rows.select(*STATS_FIELDS, *others)
