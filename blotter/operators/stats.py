"""Counters per group: monthly statistics, district totals and windows.

Every statistic carries four counters over the rows of its group: all
reports, arrests, domestic reports and index crimes.  Rows landed twice and
repeated report IDs count again, and texts group exactly (``8`` and ``8.0``
are different districts).  The aggregates are plain ``groupBy`` aggregates,
so Spark combines partial counts before the shuffle; a hot group costs one
partial row per task, not one row per report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.encoding import percentage
from blotter.functions.time import WEEK, window_of

MONTHLY_KEYS = ["Month", "District", "PrimaryDescription"]


def counters() -> list[Column]:
    """The four counters as aggregate expressions."""
    return [
        F.count(F.lit(1)).alias("TotalCrimes"),
        F.count_if(F.col("Arrest")).alias("Arrests"),
        F.count_if(F.col("Domestic")).alias("DomesticCrimes"),
        F.count_if(F.col("is_index")).alias("FBICrimes"),
    ]


def monthly_stats(incidents: DataFrame) -> DataFrame:
    """Counters per (Month, District, PrimaryDescription) over all time."""
    return incidents.groupBy(*MONTHLY_KEYS).agg(*counters())


def monthly_category_totals(incidents: DataFrame) -> DataFrame:
    """Counters per (Month, PrimaryDescription) across all districts."""
    return incidents.groupBy("Month", "PrimaryDescription").agg(*counters())


def district_totals(incidents: DataFrame) -> DataFrame:
    """Counters per district over the whole history."""
    return incidents.groupBy("District").agg(*counters())


def district_month_index_share(incidents: DataFrame) -> DataFrame:
    """Reports, index crimes and their share per (Month, District)."""
    agg = incidents.groupBy("Month", "District").agg(
        F.count(F.lit(1)).alias("TotalCrimes"), F.count_if(F.col("is_index")).alias("FBICrimes"))
    return agg.withColumn("percentage", percentage("FBICrimes", "TotalCrimes"))


def window_stats(incidents: DataFrame, time_col: str = "event_time",
                 duration: str = WEEK) -> DataFrame:
    """Counters per district and tumbling window of ``duration`` placed by
    ``time_col``; rows whose time is null fall in no window."""
    w = window_of(F.col(time_col), duration)
    agg = (incidents.where(F.col(time_col).isNotNull())
           .groupBy("District", w.alias("window")).agg(*counters()))
    return agg.select(
        "District",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "TotalCrimes", "Arrests", "DomesticCrimes", "FBICrimes",
    )


def category_arrest_rates(incidents: DataFrame) -> DataFrame:
    """Arrest share per (Month, PrimaryDescription): reports, arrests and
    arrests as a percentage of reports, unrounded."""
    agg = incidents.groupBy("Month", "PrimaryDescription").agg(
        F.count(F.lit(1)).alias("TotalCrimes"), F.count_if(F.col("Arrest")).alias("Arrests"))
    return agg.withColumn("arrest_percentage", percentage("Arrests", "TotalCrimes"))


def district_top_categories(incidents: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most reported categories per (District, Month), ranked by
    reports, ties broken by category text.  Counting first makes every ranked
    group one row per category, so no group is large."""
    counts = incidents.groupBy("District", "Month", "PrimaryDescription").agg(
        F.count(F.lit(1)).alias("TotalCrimes"))
    rank = Window.partitionBy("District", "Month").orderBy(
        F.col("TotalCrimes").desc(), F.col("PrimaryDescription").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(rank).cast("long")).where(F.col("rank") <= k)
            .select("District", "Month", "rank", "PrimaryDescription", "TotalCrimes"))


def district_category_shift(incidents: DataFrame) -> DataFrame:
    """Month-over-month change of each category's share of a district's
    reports.

    One row per (District, Month, PrimaryDescription) with a known month:
    the category's reports, its share of the district's reports that month,
    its share in the calendar month before (0 when the district had reports
    then but none of this category, null when it had none at all) and the
    change.  Every input is an aggregate, so the joins are between small
    tables keyed by district and month.
    """
    dated = incidents.where(F.col("Month") != F.lit("UNKNOWN"))
    totals = dated.groupBy("District", "Month").agg(F.count(F.lit(1)).alias("_total"))
    counts = dated.groupBy("District", "Month", "PrimaryDescription").agg(
        F.count(F.lit(1)).alias("reports"))
    shares = counts.join(totals, ["District", "Month"]).withColumn(
        "share", percentage("reports", "_total"))
    previous_month = F.date_format(F.add_months(F.to_date(F.concat("Month", F.lit("-01"))), -1), "yyyy-MM")
    shares = shares.withColumn("_prev", previous_month)
    prev_totals = totals.select("District", F.col("Month").alias("_prev"), F.col("_total").alias("_prev_total"))
    prev_counts = counts.select(F.col("District").alias("_d"), F.col("Month").alias("_m"),
                                F.col("PrimaryDescription").alias("_c"), F.col("reports").alias("_prev_reports"))
    joined = shares.join(prev_totals, ["District", "_prev"], "left").join(
        prev_counts,
        (F.col("District") == F.col("_d")) & (F.col("_prev") == F.col("_m"))
        & F.col("PrimaryDescription").eqNullSafe(F.col("_c")),
        "left")
    previous = F.when(F.col("_prev_total").isNotNull(),
                      percentage(F.coalesce(F.col("_prev_reports"), F.lit(0)), F.col("_prev_total")))
    return joined.select(
        "District", "Month", "PrimaryDescription", "reports", "share",
        previous.alias("previous_share"), (F.col("share") - previous).alias("share_change"))


def changed_stats(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Groups whose published monthly statistics differ from the corrected ones,
    with the ``action`` that corrects them: ``insert``, ``update`` or ``delete``.

    Carries the corrected counters of a group, which are null for ``delete``, and
    the old and new totals.  Null keys match each other.
    """
    counters = ["TotalCrimes", "Arrests", "DomesticCrimes", "FBICrimes"]
    # Both sides' rows meet in one aggregate per group: no join, and null keys group together.
    sides = published.select(*MONTHLY_KEYS, F.struct(*counters).alias("_old"), F.lit(None).alias("_new")).unionByName(
        corrected.select(*MONTHLY_KEYS, F.lit(None).alias("_old"), F.struct(*counters).alias("_new")))
    both = sides.groupBy(*MONTHLY_KEYS).agg(F.first("_old", True).alias("_old"), F.first("_new", True).alias("_new"))
    action = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete")
              .when(F.col("_old") != F.col("_new"), "update"))
    return (both.withColumn("action", action).where(F.col("action").isNotNull())
            .select(*MONTHLY_KEYS, "action", *[F.col(f"_new.{c}").alias(c) for c in counters],
                    F.col("_old.TotalCrimes").alias("old_total"), F.col("_new.TotalCrimes").alias("new_total"),
                    F.col("_old.FBICrimes").alias("old_fbi"), F.col("_new.FBICrimes").alias("new_fbi")))
