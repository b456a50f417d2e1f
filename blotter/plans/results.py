"""Jobs over the landed output topics of an earlier run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import messages as M
from blotter.plans.inputs import result_messages
from blotter.plans.reports import monthly_stats
from blotter.session import run_dir
from blotter.streaming.sinks import BATCH, read_state, save_state, write_batch


def decoded_stat_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed statistics messages as typed rows."""
    return M.decode_stat_messages(result_messages(spark, folder))


def decoded_alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed alert messages as typed rows."""
    return M.decode_alert_messages(result_messages(spark, folder))


def undecodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Output-topic messages whose value is not one well-formed JSON object."""
    return M.undecodable_messages(result_messages(spark, folder))


def latest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The current statistics table behind the statistics changelog."""
    return M.latest_stats(result_messages(spark, folder))


def latest_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest alert per district and window, which may be stale."""
    return M.latest_alerts(result_messages(spark, folder))


def stats_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Published statistics against statistics recomputed from the reports: every
    disagreement."""
    return M.stats_reconciliation(latest_stats(spark, folder), monthly_stats(spark, folder))


def output_topic_compaction(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Shrink the landed output topics to the messages that the current tables still need.

    The compacted topics and a quarantine of malformed messages go to ``output``.
    Run again with the same ``output``, the job reads only messages landed since and
    merges them into the compacted ones.
    """
    out, landed = output or run_dir(spark, "compacted-topics"), result_messages(spark, folder)
    last, place = read_state(spark, f"{out}/topics"), ["topic", "topic_partition"]
    run = last[1][BATCH] + 1 if last else 0
    if last:
        ends = spark.read.parquet(f"{last[0]}/ends")
        landed = landed.join(ends, place, "left").where("last_offset IS NULL OR topic_offset > last_offset").drop("last_offset")
    write_batch(M.undecodable_messages(landed), f"{out}/quarantine", run)
    new_ends = landed.groupBy(*place).agg(F.max("topic_offset").alias("last_offset"))
    messages = landed
    if last:
        new_ends = new_ends.unionByName(ends).groupBy(*place).agg(F.max("last_offset").alias("last_offset"))
        messages = landed.withColumn("replaced", F.lit(0).cast("long")).unionByName(
            spark.read.parquet(f"{last[0]}/messages"))
    save_state(f"{out}/topics", last, {"messages": M.compacted_messages(messages), "ends": new_ends},
               spark.createDataFrame([(run,)], f"{BATCH} long"))
    return spark.read.parquet(f"{read_state(spark, f'{out}/topics')[0]}/messages")
