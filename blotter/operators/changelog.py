"""Per-record changelogs, late-record filtering and latest-value tables.

The streaming application emits one update for every input record: the
counters of the record's group after that record.  In batch these are
running sums in arrival order (ingestion time, then partition, then offset),
computed chunk-wise by :func:`blotter.operators.ordering.running_sums` so
that a hot group is spread over many tasks.  ``chunk`` (see
:func:`blotter.operators.ordering.chunk_for`) may be taken from the raw
input, which reads the order's columns instead of parsing the reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.encoding import percentage
from blotter.functions.time import WEEK, utc_text, window_of
from blotter.operators.alerts import THRESHOLD, alert_rule, share_alerts
from blotter.operators.ordering import ARRIVAL, max_before, running_sums
from blotter.operators.stats import MONTHLY_KEYS


def _counter_values() -> dict:
    return {
        "TotalCrimes": F.lit(1),
        "Arrests": F.col("Arrest").cast("int"),
        "DomesticCrimes": F.col("Domestic").cast("int"),
        "FBICrimes": F.col("is_index").cast("int"),
    }


def running_stats(incidents: DataFrame, chunk: Column | None = None) -> DataFrame:
    """One row per accepted record with its (Month, PrimaryDescription,
    District) group's counters over all records up to and including itself
    in arrival order.  The last row of a group equals its monthly
    statistics."""
    out = running_sums(incidents, MONTHLY_KEYS, _counter_values(), chunk=chunk)
    return out.select("topic_partition", "topic_offset", *MONTHLY_KEYS,
                      "TotalCrimes", "Arrests", "DomesticCrimes", "FBICrimes")


def _windowed(incidents: DataFrame, time_col: str, duration: str) -> DataFrame:
    w = window_of(F.col(time_col), duration)
    return (incidents.where(F.col(time_col).isNotNull())
            .withColumn("window_start", w.start).withColumn("window_end", w.end))


def running_window_counts(incidents: DataFrame, time_col: str = "event_time",
                          duration: str = WEEK, chunk: Column | None = None) -> DataFrame:
    """Every dated record with its district window's counters up to and
    including itself in arrival order."""
    windowed = _windowed(incidents, time_col, duration)
    values = {"_total": F.lit(1), "_fbi": F.col("is_index").cast("int")}
    return running_sums(windowed, ["District", "window_start"], values, chunk=chunk)


def running_alerts(incidents: DataFrame, time_col: str = "event_time", duration: str = WEEK,
                   threshold: float = THRESHOLD, chunk: Column | None = None) -> DataFrame:
    """One alert for each record after which its district window passes the
    rule.  Nothing is retracted when a window later falls back."""
    return alerts_of(running_window_counts(incidents, time_col, duration, chunk), threshold)


def _alert_columns() -> list[Column]:
    return [utc_text("window_start").alias("start"), utc_text("window_end").alias("end"),
            F.col("District").alias("district"), F.col("_fbi").alias("fbiCrimes"),
            F.col("_total").alias("totalCrimes"), percentage("_fbi", "_total").alias("percentage")]


def alerts_of(running: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One alert for each of the running window counts that passes the rule."""
    return running.where(alert_rule(F.col("_fbi"), F.col("_total"), threshold)).select(
        "topic_partition", "topic_offset", *_alert_columns())


def alert_changes(running: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The records after which a window starts or stops alerting, with the ``action`` ``raised`` or ``cleared``.

    The counts before a record are those after it less the record itself
    (``is_index`` says how), so every row of ``running`` tells both states.
    """
    after = alert_rule(F.col("_fbi"), F.col("_total"), threshold)
    before = alert_rule(F.col("_fbi") - F.col("is_index").cast("int"), F.col("_total") - 1, threshold)
    return running.where(after != before).select(
        "topic_partition", "topic_offset", F.when(after, "raised").otherwise("cleared").alias("action"), *_alert_columns())


def stale_alerts(running: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """District windows that raised a per-record alert but whose final share
    does not pass the threshold.

    ``running`` is the output of :func:`running_window_counts`.  A window's
    final counts are its largest running counts, so one aggregate gives both
    the last alert and the final share.  Copies of a record landed twice share
    their arrival position; the later copy is the one with the larger count.
    """
    alerting = alert_rule(F.col("_fbi"), F.col("_total"), threshold)
    update = F.struct(*ARRIVAL, "_total", percentage("_fbi", "_total").alias("share"))
    windows = running.groupBy("District", "window_start").agg(
        F.max(F.when(alerting, update)).alias("_last"),
        F.max("_total").alias("TotalCrimes"), F.max("_fbi").alias("FBICrimes"))
    return (windows.where(F.col("_last").isNotNull()
                          & ~alert_rule(F.col("FBICrimes"), F.col("TotalCrimes"), threshold))
            .select(
                F.col("District").alias("district"),
                utc_text("window_start").alias("start"),
                F.col("FBICrimes").alias("fbiCrimes"),
                F.col("TotalCrimes").alias("totalCrimes"),
                F.col("_last.share").alias("last_alert_percentage"),
                percentage("FBICrimes", "TotalCrimes").alias("final_percentage"),
            ))


def mark_late(incidents: DataFrame, duration: str = WEEK, chunk: Column | None = None) -> DataFrame:
    """Dated records with their window and a ``late`` flag.

    A record is late, with zero grace, when some record earlier in arrival
    order (any district, any partition) has an event time at or after the end
    of this record's window.  Identical copies of a record are late or not
    together, since a copy adds no later event time.  ``horizon`` carries
    the largest event time of all dated records.
    """
    windowed = _windowed(incidents, "event_time", duration)
    seen = max_before(windowed, "event_time", "_seen_max", chunk=chunk, overall="horizon")
    return seen.withColumn("late", F.coalesce(F.col("_seen_max") >= F.col("window_end"),
                                              F.lit(False))).drop("_seen_max")


def late_filtered_window_stats(incidents: DataFrame, duration: str = WEEK,
                               chunk: Column | None = None) -> DataFrame:
    """Window statistics over records that were not late, with the number of
    late records dropped from each window; windows left empty have no row."""
    return _late_filtered(incidents, duration, chunk).drop("horizon")


def _late_filtered(incidents: DataFrame, duration: str, chunk: Column | None) -> DataFrame:
    marked = mark_late(incidents, duration, chunk)
    on_time = ~F.col("late")
    agg = marked.groupBy("District", "window_start", "window_end", "horizon").agg(
        F.count_if(on_time).alias("TotalCrimes"),
        F.count_if(on_time & F.col("Arrest")).alias("Arrests"),
        F.count_if(on_time & F.col("Domestic")).alias("DomesticCrimes"),
        F.count_if(on_time & F.col("is_index")).alias("FBICrimes"),
        F.count_if(F.col("late")).alias("dropped_late"),
    )
    return agg.where(F.col("TotalCrimes") > 0)


def closed_window_alerts(incidents: DataFrame, duration: str = WEEK, threshold: float = THRESHOLD,
                         chunk: Column | None = None) -> DataFrame:
    """Alerts of windows that have closed: windows whose end is at or before
    the largest event time over all accepted reports, counted over their
    records that were not late.  The largest event time comes out of the
    lateness pass, so the reports are not read again for it."""
    filtered = _late_filtered(incidents, duration, chunk)
    closed = filtered.where(F.col("window_end") <= F.col("horizon")).drop("horizon")
    return share_alerts(closed, threshold)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = tuple(ARRIVAL)) -> DataFrame:
    """The latest row per key in ``order``: the current table behind a
    changelog.  A two-stage ``max_by`` aggregate, so a hot key is combined
    per task before the shuffle."""
    value_cols = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order))
    return df.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])

