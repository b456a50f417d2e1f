"""Share-threshold alerts on district windows.

A district window alerts when it holds at least one report and its index
crimes exceed ``threshold`` percent of its reports, strictly.  The share is
computed as a double division times one hundred and never rounded, so 7 of
25 gives 28.000000000000004 and passes a threshold of 28.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.encoding import percentage
from blotter.functions.time import WEEK, utc_text, window_of

THRESHOLD = 40.0
ALERT_COLUMNS = ["start", "end", "district", "fbiCrimes", "totalCrimes", "percentage"]


def alert_rule(fbi: Column, total: Column, threshold: float = THRESHOLD) -> Column:
    """True when a window's counts raise an alert."""
    return (total > 0) & (percentage(fbi, total) > F.lit(float(threshold)))


def share_alerts(windows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Alerts for the windows of :func:`~blotter.operators.stats.window_stats`
    whose counts pass the rule, with window bounds as UTC text."""
    return (windows.where(alert_rule(F.col("FBICrimes"), F.col("TotalCrimes"), threshold))
            .select(
                utc_text("window_start").alias("start"),
                utc_text("window_end").alias("end"),
                F.col("District").alias("district"),
                F.col("FBICrimes").alias("fbiCrimes"),
                F.col("TotalCrimes").alias("totalCrimes"),
                percentage("FBICrimes", "TotalCrimes").alias("percentage"),
            ))


def district_alert_counts(alerts: DataFrame) -> DataFrame:
    """Per district: number of alerting windows, first and last window start
    and the largest share."""
    return alerts.groupBy("district").agg(
        F.count(F.lit(1)).alias("alert_windows"),
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
        F.max("percentage").alias("max_percentage"),
    )


def alerting_window_reports(incidents: DataFrame, alerts: DataFrame, duration: str = WEEK) -> DataFrame:
    """The reports behind each alert: dated reports whose district and
    window start match an alert.  One alert row exists per (district,
    start), so the join keeps each report at most once; it is a shuffle join
    on (district, start), the alert side being as large as the data allows."""
    dated = incidents.where(F.col("event_time").isNotNull()).withColumn(
        "start", utc_text(window_of(F.col("event_time"), duration).start))
    keys = alerts.select(F.col("district").alias("_district"), F.col("start").alias("_start"))
    joined = dated.join(keys, (dated["District"] == keys["_district"]) & (dated["start"] == keys["_start"]),
                        "left_semi")
    return joined.select(
        "topic_partition", "topic_offset", "start", F.col("District").alias("district"),
        "ID", "IUCR", "PrimaryDescription", "is_index", "event_time")


def alert_streaks(alerts: DataFrame, duration_days: int = 7) -> DataFrame:
    """Runs of consecutive alerting windows per district (gaps and islands):
    one row per run with its first and last window start and its length.
    A district has one window per week, so its alerts are a small group."""
    start = F.to_timestamp("start", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    index = F.floor(F.unix_seconds(start) / F.lit(duration_days * 86400)).cast("long")
    numbered = alerts.select("district", "start", index.alias("_w"))
    order = Window.partitionBy("district").orderBy("_w")
    islands = numbered.withColumn("_run", F.col("_w") - F.row_number().over(order))
    return islands.groupBy("district", "_run").agg(
        F.min("start").alias("first_start"), F.max("start").alias("last_start"),
        F.count(F.lit(1)).alias("windows")).drop("_run")


def alert_setting_sweep(incidents: DataFrame, days: Sequence[int], thresholds: Sequence[int]) -> DataFrame:
    """How many alerts every pair of window length and threshold would raise.

    Dated reports are counted per district and day once; all window lengths are
    sums of those counts.  Every pair of settings has a row, even without alerts.
    """
    spark = incidents.sparkSession
    day = F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000))
    daily = incidents.where(F.col("event_time").isNotNull()).groupBy("District", day.alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("is_index").alias("_fbi"))
    windows = (daily.withColumn("days", F.explode(F.array(*map(F.lit, days))))
               .groupBy("days", "District", F.floor(F.col("_day") / F.col("days")).alias("_window"))
               .agg(F.sum("_n").alias("_n"), F.sum("_fbi").alias("_fbi"))
               .withColumn("threshold", F.explode(F.array(*map(F.lit, thresholds)))))
    alerting = percentage("_fbi", "_n") > F.col("threshold")
    by_district = windows.groupBy("days", "threshold", "District").agg(
        F.count(F.lit(1)).alias("windows"), F.count_if(alerting).alias("alerts"),
        F.sum(F.when(alerting, F.col("_n")).otherwise(0)).alias("alert_reports"))
    found = by_district.groupBy("days", "threshold").agg(
        F.sum("windows").alias("windows"), F.sum("alerts").alias("alerts"),
        F.count_if(F.col("alerts") > 0).alias("districts"), F.sum("alert_reports").alias("alert_reports"))
    settings = spark.createDataFrame([(d, t) for d in days for t in thresholds], "days int, threshold int")
    counts = ["windows", "alerts", "districts", "alert_reports"]
    return settings.join(found, ["days", "threshold"], "left").select(
        "days", "threshold", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
