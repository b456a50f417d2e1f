"""Jobs over the landed input topic: parsing, statistics, windows, alerts
and per-record changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.time import epoch_millis_text, event_time
from blotter.operators import alerts as A
from blotter.operators import changelog as C
from blotter.operators import messages as M
from blotter.operators import quality as Q
from blotter.operators import stats as S
from blotter.operators.ordering import chunk_for
from blotter.operators.parsing import parsed_reports as parse_records
from blotter.operators.parsing import parse_lines, rejected_lines
from blotter.plans.inputs import RECORD_COLUMNS, codes, incidents, report_messages
from blotter.schemas import INCIDENT_COLUMNS
from blotter.session import run_dir, table


def parsed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted topic records as typed reports."""
    return parse_records(report_messages(spark, folder))


def rejected_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected and undated topic records with a reason."""
    return rejected_lines(report_messages(spark, folder))


def enriched_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records with category, index flag, event time and month."""
    return incidents(spark, folder).select(*INCIDENT_COLUMNS)


def report_intake_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the enriched incidents and the quarantine of rejected and
    undated records as two tables; return the incident table."""
    out = output or run_dir(spark, "intake")
    incidents(spark, folder).select(*INCIDENT_COLUMNS).write.mode("overwrite").parquet(f"{out}/incidents")
    rejected_lines(report_messages(spark, folder)).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/incidents")


def timestamp_header_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records with a ``record-timestamp`` header holding the event
    time in epoch milliseconds (no header when the date does not parse)."""
    header_type = T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))
    parsed = parse_lines(report_messages(spark, folder), "msg_value", RECORD_COLUMNS)
    ts = event_time(F.col("Date"))
    header = F.array(F.struct(F.lit("record-timestamp").alias("key"),
                              F.encode(epoch_millis_text(ts), "UTF-8").alias("value")))
    headers = F.when(ts.isNotNull(), header).otherwise(F.array().cast(header_type))
    return parsed.select("topic_partition", "topic_offset", "msg_key", "msg_value",
                         headers.cast(header_type).alias("headers"))


def monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statistics per month, category and district."""
    return S.monthly_stats(incidents(spark, folder))


def monthly_stats_legacy_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statistics with the four-field lookup of a naive loader."""
    return S.monthly_stats(incidents(spark, folder, four_fields=True))


def monthly_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Counters per month and category across all districts."""
    return S.monthly_category_totals(incidents(spark, folder))


def district_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Counters per district over the whole history."""
    return S.district_totals(incidents(spark, folder))


def district_month_index_share(spark: SparkSession, folder: str) -> DataFrame:
    """Reports, index crimes and their share per district and month."""
    return S.district_month_index_share(incidents(spark, folder))


def window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """District statistics per seven-day event-time window."""
    return S.window_stats(incidents(spark, folder), "event_time")


def window_stats_ingest_time(spark: SparkSession, folder: str) -> DataFrame:
    """District statistics per seven-day ingestion-time window."""
    return S.window_stats(incidents(spark, folder), "ingest_time")


def share_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Final alerts on event-time windows."""
    return A.share_alerts(window_stats(spark, folder))


def share_alerts_ingest_time(spark: SparkSession, folder: str) -> DataFrame:
    """Final alerts on ingestion-time windows."""
    return A.share_alerts(window_stats_ingest_time(spark, folder))


def district_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per district: number of alerting windows, first and last alert and the largest
    share."""
    return A.district_alert_counts(share_alerts(spark, folder))


def alerting_window_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The dated reports behind every final alert, for inspecting what drove it."""
    inc = incidents(spark, folder)
    return A.alerting_window_reports(inc, A.share_alerts(S.window_stats(inc)))


def _chunk(spark: SparkSession, folder: str):
    """Arrival-order chunks of the raw topic, found without parsing reports."""
    return chunk_for(report_messages(spark, folder))


def late_filtered_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Window statistics without records that arrived after their window
    closed (zero grace)."""
    return C.late_filtered_window_stats(incidents(spark, folder), chunk=_chunk(spark, folder))


def closed_window_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of closed windows, counted over on-time records."""
    return C.closed_window_alerts(incidents(spark, folder), chunk=_chunk(spark, folder))


def running_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-record monthly statistics changelog."""
    return C.running_stats(incidents(spark, folder), chunk=_chunk(spark, folder))


def running_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-record alerts on event-time windows."""
    return C.running_alerts(incidents(spark, folder), "event_time", chunk=_chunk(spark, folder))


def running_alerts_ingest_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per-record alerts on ingestion-time windows."""
    return C.running_alerts(incidents(spark, folder), "ingest_time", chunk=_chunk(spark, folder))


def stale_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Windows that alerted per record but whose final share does not pass."""
    running = C.running_window_counts(incidents(spark, folder), chunk=_chunk(spark, folder))
    return C.stale_alerts(running)


def stats_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statistics as keyed JSON messages for the statistics topic."""
    return M.stats_messages(monthly_stats(spark, folder))


def alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Final alerts as JSON messages keyed by district, for the alerts topic."""
    return M.alert_messages(share_alerts(spark, folder))


def stats_changelog_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics topic as a per-record feed fills it: one keyed message per accepted
    record with running counters."""
    return M.stats_changelog_messages(running_stats(spark, folder))


def alert_changelog_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The alert topic as a per-record feed fills it: one message keyed by district for
    every per-record alert."""
    return M.alert_changelog_messages(running_alerts(spark, folder))


def unknown_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per offence code without a lookup entry: reports and their first and last known
    month."""
    return Q.unknown_code_counts(incidents(spark, folder))


def repeated_report_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Report IDs held by several accepted records, since the statistics count each one."""
    parsed = parse_lines(report_messages(spark, folder), "msg_value", RECORD_COLUMNS)
    return Q.repeated_report_ids(parsed)


def replayed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Topic positions delivered more than once."""
    return Q.replayed_records(report_messages(spark, folder))


def approx_distinct_ids_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Reports and an estimate of distinct report IDs per month, from fixed-size sketches."""
    return Q.approx_distinct_ids_per_month(incidents(spark, folder))


def ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion lag per event month: median, 99th percentile, maximum and reports over
    seven days late."""
    return Q.ingest_lag_quantiles(incidents(spark, folder))


def code_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """The clean lookup: one row per padded code, the later line winning."""
    return codes(spark, folder)


def code_table_load_four_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup as a naive comma split loads it: only four-field lines survive."""
    return codes(spark, folder, four_fields=True)


def code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup codes held by several lines after padding."""
    return Q.code_collisions(table(spark, folder, "offence_codes"))


def category_arrest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Arrest share per offence category and month."""
    return S.category_arrest_rates(incidents(spark, folder))


def district_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The three most reported categories per district and month."""
    return S.district_top_categories(incidents(spark, folder), 3)


def alert_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive alerting seven-day windows per district."""
    return A.alert_streaks(share_alerts(spark, folder))


def district_category_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change of each category's share within a district."""
    return S.district_category_shift(incidents(spark, folder))


def alert_setting_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts that each window length and threshold would raise over the whole history."""
    return A.alert_setting_sweep(incidents(spark, folder), (1, 7, 14, 28), (20, 30, 40, 50, 60))


def lookup_fix_republish(spark: SparkSession, folder: str, landed_path: str | None = None) -> DataFrame:
    """Correct statistics published with the four-field lookup: publish messages for the
    groups that change, and return these groups."""
    out = landed_path or run_dir(spark, "lookup-fix")
    S.changed_stats(monthly_stats_legacy_codes(spark, folder), monthly_stats(spark, folder)).write.mode(
        "overwrite").parquet(f"{out}/changes")
    changed = spark.read.parquet(f"{out}/changes")
    M.correction_messages(changed).write.mode("overwrite").parquet(f"{out}/messages")
    return changed.select("Month", "District", "PrimaryDescription", "action",
                          "old_total", "new_total", "old_fbi", "new_fbi")
