"""Reading the landed tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.enrich import enrich
from blotter.operators.parsing import parse_lines
from blotter.session import table, use_utc
from blotter.sources.codes import code_table, code_table_four_fields
from blotter.sources.files import report_lines_in_order
from blotter.sources.topic import read_landed_topic

# Columns of a topic record carried through parsing and enrichment.
RECORD_COLUMNS = ["topic_partition", "topic_offset", "msg_key", "msg_value", "ingest_time"]


def report_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed input topic."""
    use_utc(spark)
    return read_landed_topic(spark, f"{folder.rstrip('/')}/report_messages.parquet")


def result_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed output topics of an earlier run."""
    use_utc(spark)
    return table(spark, folder, "result_messages")


def codes(spark: SparkSession, folder: str, four_fields: bool = False) -> DataFrame:
    """The clean lookup, or the four-field lookup of a naive loader."""
    raw = table(spark, folder, "offence_codes")
    return code_table_four_fields(raw) if four_fields else code_table(raw)


def incidents(spark: SparkSession, folder: str, four_fields: bool = False) -> DataFrame:
    """Accepted topic records, parsed and enriched, with their topic columns."""
    parsed = parse_lines(report_messages(spark, folder), "msg_value", RECORD_COLUMNS)
    return enrich(parsed, codes(spark, folder, four_fields))


def ordered_file_lines(spark: SparkSession, folder: str, header_lines: int = 1) -> DataFrame:
    """Selected incoming report-file lines, headers skipped, numbered in
    arrival order."""
    use_utc(spark)
    return report_lines_in_order(table(spark, folder, "report_lines"), header_lines)
