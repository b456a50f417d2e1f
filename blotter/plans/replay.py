"""Loading a folder of report files into a topic and running the application on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.enrich import enrich
from blotter.operators.parsing import parse_lines
from blotter.plans.files import keyed_lines, publish
from blotter.plans.inputs import codes
from blotter.plans.streams import run_app
from blotter.session import run_dir, table, use_utc
from blotter.sources.files import is_report_file, report_lines_in_order


def folder_replay_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the files of ``folder_lines`` into a new topic, run the application
    on that topic, and account for every file, ignored ones included.

    ``output`` receives the topic (``topic``) and the application's statistics
    and alerts (``stats-out``, ``alerts-out``). The result tells for each file
    whether it was loaded, which line was skipped as its header, its records and
    their offsets, and how many were accepted and index crimes.
    """
    use_utc(spark)
    out = output or run_dir(spark, "folder-replay")
    lines = table(spark, folder, "folder_lines")
    publish(keyed_lines(report_lines_in_order(lines)), landed_path=f"{out}/topic")
    run_app(spark, folder, f"{out}/topic", out)
    return _file_accounts(lines, spark.read.parquet(f"{out}/topic"), codes(spark, folder))


def _file_accounts(lines: DataFrame, topic: DataFrame, lookup: DataFrame) -> DataFrame:
    header = F.max(F.when(is_report_file() & (F.col("line_no") == 1), F.col("line")))
    files = lines.groupBy("file_path").agg(F.max(is_report_file()).alias("loaded"), header.alias("skipped_line"))
    loaded = topic.groupBy("file_path").agg(
        F.count("*").alias("records"), F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"))
    accepted = enrich(parse_lines(topic, "msg_value", ["file_path"]), lookup).groupBy("file_path").agg(
        F.count("*").alias("accepted"), F.count_if("is_index").alias("index_crimes"))
    return (files.join(loaded, "file_path", "left").join(accepted, "file_path", "left")
            .fillna(0, ["records", "accepted", "index_crimes"])
            .select("file_path", "loaded", "skipped_line", "records", "first_offset", "last_offset",
                    "accepted", "index_crimes"))
