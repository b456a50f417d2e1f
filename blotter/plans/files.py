"""Jobs over incoming report files: the topic load and the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import string_hash
from blotter.operators.alerts import share_alerts
from blotter.operators.enrich import enrich
from blotter.operators.parsing import parse_lines
from blotter.operators.stats import monthly_stats, window_stats
from blotter.plans.inputs import codes, ordered_file_lines
from blotter.session import run_dir, table, use_utc
from blotter.sources.files import select_file_lines
from blotter.streaming.jobs import kafka_records

FILE_COLUMNS = ["file_path", "line_no", "seq"]


def report_lines_in_order(spark: SparkSession, folder: str, header_lines: int = 1) -> DataFrame:
    """Selected file lines after header skipping, numbered in arrival order."""
    return ordered_file_lines(spark, folder, header_lines).select("file_path", "line_no", "line", "seq")


def parsed_report_files(spark: SparkSession, folder: str, header_lines: int = 1) -> DataFrame:
    """Accepted file lines as typed reports, with their position."""
    lines = ordered_file_lines(spark, folder, header_lines)
    return parse_lines(lines, "line", FILE_COLUMNS)


def keyed_lines(lines: DataFrame) -> DataFrame:
    """File lines as topic messages: the line unchanged as the value, its
    32-bit string hash as the key."""
    return lines.select(*FILE_COLUMNS, string_hash(F.col("line")).alias("msg_key"),
                        F.col("line").alias("msg_value"))


def publish(messages: DataFrame, servers: str | None = None, topic: str | None = None,
            landed_path: str | None = None) -> None:
    """Publish keyed lines to a Kafka topic (acknowledged by all replicas) or
    land them as a Parquet copy of the topic.

    Lines go out range-partitioned and sorted on ``seq``, so every task sends
    a contiguous run of files in path order and lines in file order.  A
    ``headers`` column (such as the record-timestamp header) is sent along.
    The landed copy is a topic with one partition: offsets count from 0 in the
    same order, and the application can read it as its input topic.
    """
    ordered = messages.repartitionByRange("seq").sortWithinPartitions("seq")
    if servers and topic:
        (kafka_records(ordered).write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("kafka.acks", "all").option("topic", topic).save())
    if landed_path:
        (ordered.withColumns({"topic_partition": F.lit(0), "topic_offset": F.col("seq") - 1,
                              "ingest_time": F.current_timestamp()})
         .write.mode("overwrite").parquet(landed_path))


def report_file_load(spark: SparkSession, folder: str, landed_path: str | None = None) -> DataFrame:
    """Load the selected incoming files into the input topic, one keyed
    record per line; returns the landed records."""
    out = landed_path or run_dir(spark, "report-file-load")
    publish(keyed_lines(ordered_file_lines(spark, folder)), landed_path=out)
    return spark.read.parquet(out).select(*FILE_COLUMNS, "msg_key", "msg_value")


def file_incidents(spark: SparkSession, folder: str, header_lines: int = 1) -> DataFrame:
    """Accepted file lines, enriched from the lookup.  Statistics need no line order."""
    use_utc(spark)
    lines = select_file_lines(table(spark, folder, "report_lines"), header_lines)
    return enrich(parse_lines(lines, "line", ["file_path", "line_no"]), codes(spark, folder))


def monthly_stats_file_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Monthly statistics of the incoming files, written as a table that
    replaces an earlier run's."""
    out = output or run_dir(spark, "monthly-stats")
    monthly_stats(file_incidents(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def share_alert_file_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Final district alerts of the incoming files, written as a table that
    replaces an earlier run's."""
    out = output or run_dir(spark, "share-alerts")
    share_alerts(window_stats(file_incidents(spark, folder))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
