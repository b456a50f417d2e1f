"""Report lines to typed incidents, and the rejects of that step.

A line is accepted when, after removing all trailing commas, it splits on
every comma into at least six fields.  Fields 1, 2, 3 and 6 are the ID, the
date, the offence code and the district, verbatim; fields 4 and 5 are the
arrest and domestic flags.  Nothing else is validated, so a stray header
line is accepted like any report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import field, parse_flag, split_fields
from blotter.functions.time import event_time

MIN_FIELDS = 6
REPORT_FIELDS = ["ID", "Date", "IUCR", "Arrest", "Domestic", "District"]


def accepted(value: Column) -> Column:
    """True when a line value yields a report."""
    return value.isNotNull() & (F.size(split_fields(value)) >= MIN_FIELDS)


def parse_lines(df: DataFrame, value: str = "msg_value", keep: list[str] | None = None) -> DataFrame:
    """Accepted lines of ``df`` as typed reports.

    ``keep`` lists the input columns carried along (default: all of them);
    the report fields ``ID, Date, IUCR, Arrest, Domestic, District`` are
    appended.
    """
    keep = list(df.columns) if keep is None else keep
    with_fields = df.where(accepted(F.col(value))).select(
        *keep, split_fields(F.col(value)).alias("_f"))
    return with_fields.select(
        *keep,
        field("_f", 0).alias("ID"),
        field("_f", 1).alias("Date"),
        field("_f", 2).alias("IUCR"),
        parse_flag(field("_f", 3)).alias("Arrest"),
        parse_flag(field("_f", 4)).alias("Domestic"),
        field("_f", 5).alias("District"),
    )


def parsed_reports(messages: DataFrame) -> DataFrame:
    """Accepted topic records as typed reports (one row per delivery)."""
    return parse_lines(messages, "msg_value", ["topic_partition", "topic_offset"])


def rejected_lines(messages: DataFrame) -> DataFrame:
    """Topic records the intake rejects or cannot date, with a reason:
    ``null value``, ``short line``, or ``bad date`` for an accepted record
    whose non-empty date does not parse.  Accepted records with an empty
    date and records with valid dates are not listed."""
    v = F.col("msg_value")
    f = split_fields(v)
    date = field(f, 1)
    reason = (F.when(v.isNull(), F.lit("null value"))
              .when(F.size(f) < MIN_FIELDS, F.lit("short line"))
              .when((date != F.lit("")) & event_time(date).isNull(), F.lit("bad date")))
    return (messages.select("topic_partition", "topic_offset", "msg_value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
