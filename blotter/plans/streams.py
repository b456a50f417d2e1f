"""Streaming jobs over a folder of landed topic files, run until caught up.

Each function follows the landed input topic: the files matching ``glob``
in ``source`` (default: the single-file ``report_messages`` table of
``folder``; a table stored as a folder of files is followed by passing that
folder as ``source``), with the lookup of ``folder``,
processes everything available with an ``availableNow`` trigger, and returns
the job's result as a batch DataFrame.  ``max_files`` bounds the files per
micro-batch; ``output`` holds the sinks and the checkpoint (a fresh folder
below ``spark.checkpoint.dir`` when omitted).  Running again with the same
``output`` resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import messages as M
from blotter.plans.inputs import codes as lookup
from blotter.schemas import INCIDENT_COLUMNS, RESULT_RECORD
from blotter.session import run_dir, table, use_utc
from blotter.sources.files import select_file_lines
from blotter.sources.topic import ANY_AGE, stream_landed_topic
from blotter.streaming import after_history as AH
from blotter.streaming import corrected_stats as CS
from blotter.streaming import final_alerts as FA
from blotter.streaming import incident_table as IT
from blotter.streaming import jobs as J
from blotter.streaming import per_record as PR
from blotter.streaming.app import LANDED, start_app
from blotter.streaming.sinks import read_batches

REPORTS = "report_messages.parquet"
RESULTS = "result_messages.parquet"


def _records(spark: SparkSession, folder: str, source: str | None, glob: str,
             max_files: int | None) -> DataFrame:
    use_utc(spark)
    return stream_landed_topic(spark, source or folder, glob, max_files)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema) if df is None else df


_STATS_SCHEMA = ("Month string, District string, PrimaryDescription string, TotalCrimes long, "
                 "Arrests long, DomesticCrimes long, FBICrimes long")
_ALERT_SCHEMA = ("start string, end string, district string, fbiCrimes long, totalCrimes long, "
                 "percentage double")
_INCIDENT_TABLE_SCHEMA = ("ID string, topic_partition long, topic_offset long, IUCR string, Arrest boolean, "
                          "Domestic boolean, District string, PrimaryDescription string, is_index boolean, "
                          "event_time timestamp, Month string, versions long")
_WINDOW_SCHEMA = ("District string, window_start timestamp, window_end timestamp, TotalCrimes long, "
                  "Arrests long, DomesticCrimes long, FBICrimes long")


def monthly_stats_stream_job(spark: SparkSession, folder: str, source: str | None = None,
                             glob: str = REPORTS, max_files: int | None = None,
                             output: str | None = None) -> DataFrame:
    """The statistics service: monthly statistics messages from the input
    stream, with malformed lines quarantined; returns the statistics table
    the emitted messages describe."""
    out = output or run_dir(spark, "stats-service")
    records = _records(spark, folder, source, glob, max_files)
    codes = lookup(spark, folder)
    stats = J.start_monthly_stats(records, codes, f"{out}/stats", f"{out}/checkpoints/stats",
                                  available_now=True)
    rejects = J.start_rejects(records, f"{out}/rejects", f"{out}/checkpoints/rejects",
                              available_now=True)
    _finish(stats)
    _finish(rejects)
    return _or_empty(spark, J.current_stats(spark, f"{out}/stats"), _STATS_SCHEMA)


def _window_job(spark, folder, source, glob, max_files, output, time_basis, label):
    out = output or run_dir(spark, label)
    records = _records(spark, folder, source, glob, max_files)
    query = J.start_window_stats(records, lookup(spark, folder), out, f"{out}/checkpoint",
                                 time_basis=time_basis, available_now=True)
    _finish(query)
    return out


def share_alert_stream_job(spark: SparkSession, folder: str, source: str | None = None,
                           glob: str = REPORTS, max_files: int | None = None,
                           output: str | None = None) -> DataFrame:
    """The alert service on event-time windows: returns the windows whose
    latest counters pass the rule."""
    out = _window_job(spark, folder, source, glob, max_files, output, "event", "alert-service")
    return _or_empty(spark, J.final_alerts(spark, out), _ALERT_SCHEMA)


def stream_ingest_time_alerts(spark: SparkSession, folder: str, source: str | None = None,
                              glob: str = REPORTS, max_files: int | None = None,
                              output: str | None = None) -> DataFrame:
    """Alerts on ingestion-time windows, for feeds whose records carry no
    event timestamp."""
    out = _window_job(spark, folder, source, glob, max_files, output, "ingest", "ingest-alerts")
    return _or_empty(spark, J.final_alerts(spark, out), _ALERT_SCHEMA)


def stream_window_stats(spark: SparkSession, folder: str, source: str | None = None,
                        glob: str = REPORTS, max_files: int | None = None,
                        output: str | None = None) -> DataFrame:
    """District window counters maintained by the stream."""
    out = _window_job(spark, folder, source, glob, max_files, output, "event", "window-stats")
    windows = J.current_windows(spark, out)
    if windows is None:
        return _or_empty(spark, None, _WINDOW_SCHEMA)
    return windows.select(
        "District", "window_start", "window_end", "TotalCrimes", "Arrests", "DomesticCrimes",
        "FBICrimes")


def stream_early_alerts(spark: SparkSession, folder: str, source: str | None = None,
                        glob: str = REPORTS, max_files: int | None = None,
                        output: str | None = None) -> DataFrame:
    """Early alerts: the latest alert emitted per (district, start)."""
    out = _window_job(spark, folder, source, glob, max_files, output, "event", "early-alerts")
    return _or_empty(spark, J.latest_alert_messages(spark, out), _ALERT_SCHEMA)


def stream_final_alerts(spark: SparkSession, folder: str, source: str | None = None,
                        glob: str = REPORTS, max_files: int | None = None,
                        output: str | None = None) -> DataFrame:
    """Alerts emitted once per window when it closes, late records dropped."""
    return _final_alerts(spark, folder, source, glob, max_files, output, "event")


def final_alerts_ingest_time(spark: SparkSession, folder: str, source: str | None = None,
                             glob: str = REPORTS, max_files: int | None = None,
                             output: str | None = None) -> DataFrame:
    """Alerts emitted once per ingestion-time window when it closes; undated
    records count too, and none is late."""
    return _final_alerts(spark, folder, source, glob, max_files, output, "ingest")


def _final_alerts(spark, folder, source, glob, max_files, output, time_basis):
    out = output or run_dir(spark, "final-alerts")
    records = _records(spark, folder, source, glob, max_files)
    _finish(FA.start_final_alerts(records, lookup(spark, folder), out, f"{out}/checkpoint",
                                  available_now=True, time_basis=time_basis))
    return _or_empty(spark, FA.emitted_final_alerts(spark, out), _ALERT_SCHEMA)


def bounded_window_alerts(spark: SparkSession, folder: str, source: str | None = None,
                          glob: str = REPORTS, max_files: int | None = None,
                          output: str | None = None) -> DataFrame:
    """The alert service with a week's allowance for late records: it forgets
    older windows and accounts for the records that it drops."""
    out = output or run_dir(spark, "bounded-alerts")
    records = _records(spark, folder, source, glob, max_files)
    _finish(FA.start_final_alerts(records, lookup(spark, folder), out, f"{out}/checkpoint",
                                  available_now=True, allowance_days=7))
    return _or_empty(spark, FA.window_accounts(spark, out),
                     _ALERT_SCHEMA + ", alert boolean, dropped long, kept boolean")


def incident_table_merge(spark: SparkSession, folder: str, source: str | None = None,
                         glob: str = REPORTS, max_files: int | None = None,
                         output: str | None = None) -> DataFrame:
    """One current row per report ID: a resent report replaces its earlier
    version."""
    out = output or run_dir(spark, "incident-table")
    records = _records(spark, folder, source, glob, max_files)
    _finish(IT.start_incident_table(records, lookup(spark, folder), f"{out}/table", f"{out}/checkpoint",
                                    available_now=True))
    return _or_empty(spark, IT.read_incident_table(spark, f"{out}/table"), _INCIDENT_TABLE_SCHEMA)


def corrected_stats_service(spark: SparkSession, folder: str, source: str | None = None,
                            glob: str = REPORTS, max_files: int | None = None,
                            output: str | None = None) -> DataFrame:
    """Monthly statistics that count each report once, by its newest version, and
    the versions ``withdrawn`` from each group."""
    out = output or run_dir(spark, "corrected-stats")
    records = _records(spark, folder, source, glob, max_files)
    _finish(CS.start_corrected_stats(records, lookup(spark, folder), out, f"{out}/checkpoint", available_now=True))
    return _or_empty(spark, CS.read_corrected_stats(spark, out), _STATS_SCHEMA + ", withdrawn long")


def history_then_live_stats(spark: SparkSession, folder: str, source: str | None = None,
                            glob: str = REPORTS, max_files: int | None = None,
                            output: str | None = None) -> DataFrame:
    """The statistics service started from the incoming files of ``report_lines``:
    topic records that repeat a line of theirs aren't counted again."""
    out = output or run_dir(spark, "history-then-live")
    records = _records(spark, folder, source, glob, max_files)
    lines = select_file_lines(table(spark, folder, "report_lines"))
    _finish(AH.start_after_history(lines, records, lookup(spark, folder), out, f"{out}/checkpoint",
                                   available_now=True))
    return _or_empty(spark, AH.read_after_history(spark, out), _STATS_SCHEMA + ", from_files long")


def record_updates_app(spark: SparkSession, folder: str, source: str | None = None,
                       glob: str = REPORTS, output: str | None = None) -> DataFrame:
    """The application with one message per record on the statistics topic and,
    if due, on the alerts topic (seven-day ingestion-time windows, 40 percent)."""
    out = output or run_dir(spark, "record-updates")
    run_app(spark, folder, source or folder, out, glob, emit="record", time_basis="ingest")
    stats = PR.read_updates(spark, f"{out}/stats-out/updates", PR.RUNNING_STATS_SCHEMA)
    alerts = PR.read_updates(spark, f"{out}/alerts-out/updates", PR.RUNNING_ALERTS_SCHEMA)
    return M.stats_changelog_messages(stats).withColumn("output", F.lit("stats")).unionByName(
        M.alert_changelog_messages(alerts).withColumn("output", F.lit("alerts"))).select(
        "output", F.col("topic_partition").cast("long").alias("topic_partition"), "topic_offset",
        "msg_key", "msg_value")


def run_app(spark: SparkSession, folder: str, source: str, output: str, glob: str = "*.parquet",
            emit: str = "batch", time_basis: str = "event") -> None:
    """Run the whole application over the landed topic ``source`` until caught
    up, with the lookup of ``folder``; its topics lie below ``output``."""
    for query in start_app(spark, LANDED, source, f"{output}/stats-out", f"{output}/alerts-out",
                           f"{folder.rstrip('/')}/offence_codes.parquet", 7, 40.0, state=f"{output}/state",
                           available_now=True, input_glob=glob, emit=emit, time_basis=time_basis):
        _finish(query)


def stream_parsed_reports(spark: SparkSession, folder: str, source: str | None = None,
                          glob: str = REPORTS, max_files: int | None = None,
                          output: str | None = None) -> DataFrame:
    """The incident table appended by the stream."""
    out = output or run_dir(spark, "incident-stream")
    records = _records(spark, folder, source, glob, max_files)
    _finish(J.start_incidents(records, lookup(spark, folder), f"{out}/incidents",
                              f"{out}/checkpoint", available_now=True))
    return spark.read.parquet(f"{out}/incidents").select(*INCIDENT_COLUMNS)


def stream_rejects(spark: SparkSession, folder: str, source: str | None = None,
                   glob: str = REPORTS, max_files: int | None = None,
                   output: str | None = None) -> DataFrame:
    """The quarantine table appended by the stream."""
    out = output or run_dir(spark, "reject-stream")
    records = _records(spark, folder, source, glob, max_files)
    _finish(J.start_rejects(records, f"{out}/rejects", f"{out}/checkpoint", available_now=True))
    return spark.read.parquet(f"{out}/rejects").select(
        "topic_partition", "topic_offset", "msg_value", "reason")


def monthly_stats_upsert(spark: SparkSession, folder: str, source: str | None = None,
                         glob: str = REPORTS, max_files: int | None = None,
                         output: str | None = None) -> DataFrame:
    """The statistics table kept current by merging every micro-batch."""
    out = output or run_dir(spark, "stats-upsert")
    records = _records(spark, folder, source, glob, max_files)
    _finish(J.start_upsert(records, lookup(spark, folder), f"{out}/table", f"{out}/checkpoint",
                           available_now=True))
    return _or_empty(spark, J.read_upsert_table(spark, f"{out}/table"), _STATS_SCHEMA)


def stream_running_stats(spark: SparkSession, folder: str, source: str | None = None,
                         glob: str = REPORTS, max_files: int | None = None,
                         output: str | None = None) -> DataFrame:
    """Per-record statistics updates emitted by the stream."""
    out = output or run_dir(spark, "running-stats")
    records = _records(spark, folder, source, glob, max_files)
    updates = PR.running_stats_stream(records, lookup(spark, folder))
    _finish(PR.start_per_record(updates, f"{out}/updates", f"{out}/checkpoint", available_now=True))
    return PR.read_updates(spark, f"{out}/updates", PR.RUNNING_STATS_SCHEMA)


def stream_running_alerts(spark: SparkSession, folder: str, source: str | None = None,
                          glob: str = REPORTS, max_files: int | None = None,
                          output: str | None = None) -> DataFrame:
    """Per-record alerts emitted by the stream."""
    out = output or run_dir(spark, "running-alerts")
    records = _records(spark, folder, source, glob, max_files)
    updates = PR.running_alerts_stream(records, lookup(spark, folder))
    _finish(PR.start_per_record(updates, f"{out}/alerts", f"{out}/checkpoint", available_now=True))
    return PR.read_updates(spark, f"{out}/alerts", PR.RUNNING_ALERTS_SCHEMA)


def alert_state_service(spark: SparkSession, folder: str, source: str | None = None,
                        glob: str = REPORTS, max_files: int | None = None,
                        output: str | None = None) -> DataFrame:
    """The alert service with an all-clear: one row for each record after which a
    district window starts or stops alerting."""
    out = output or run_dir(spark, "alert-states")
    records = _records(spark, folder, source, glob, max_files)
    updates = PR.running_alerts_stream(records, lookup(spark, folder), changes_only=True)
    _finish(PR.start_per_record(updates, f"{out}/changes", f"{out}/checkpoint", available_now=True))
    changes = PR.read_updates(spark, f"{out}/changes", PR.ALERT_CHANGES_SCHEMA)
    return changes.withColumn("topic_partition", F.col("topic_partition").cast("long"))


def stream_latest_stats(spark: SparkSession, folder: str, source: str | None = None,
                        glob: str = RESULTS, max_files: int | None = None,
                        output: str | None = None) -> DataFrame:
    """The current statistics table maintained from the statistics
    changelog stream; malformed values are quarantined."""
    use_utc(spark)
    out = output or run_dir(spark, "latest-stats")
    reader = spark.readStream.schema(RESULT_RECORD).option("pathGlobFilter", glob).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    changelog = reader.parquet(source or folder)
    for query in J.start_latest_table(changelog, f"{out}/table", f"{out}/quarantine",
                                      f"{out}/checkpoint", available_now=True):
        _finish(query)
    return _or_empty(spark, J.read_latest_table(spark, f"{out}/table"), "msg_key string, " + _STATS_SCHEMA)


def report_stream_app(spark: SparkSession, folder: str, source: str | None = None,
                      glob: str = REPORTS, output: str | None = None) -> DataFrame:
    """Run the whole application over the landed input topic until caught up
    (seven-day windows, 40 percent); returns every message it emitted on the
    statistics and alert topics."""
    out = output or run_dir(spark, "report-stream-app")
    run_app(spark, folder, source or folder, out, glob)
    parts = []
    for topic in ("stats-out", "alerts-out"):
        rows = read_batches(spark, f"{out}/{topic}/messages")
        if rows is not None:
            parts.append(rows.select(F.lit(topic).alias("topic"), "batch_id", "msg_key", "msg_value"))
    if not parts:
        return _or_empty(spark, None, "topic string, batch_id int, msg_key string, msg_value string")
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def stream_file_monthly_stats(spark: SparkSession, folder: str, incoming: str,
                              pattern: str = "part-*-*.csv", header_lines: int = 1,
                              max_files: int | None = None, max_file_age: str = ANY_AGE,
                              output: str | None = None) -> DataFrame:
    """Watch ``incoming`` for report files and keep monthly statistics over
    all of them; returns the statistics table the emitted messages describe."""
    from blotter.streaming.files import start_file_monthly_stats

    use_utc(spark)
    out = output or run_dir(spark, "file-stats")
    query = start_file_monthly_stats(spark, incoming, lookup(spark, folder), f"{out}/stats",
                                     f"{out}/checkpoint", pattern, header_lines, max_files,
                                     max_file_age, available_now=True)
    _finish(query)
    return _or_empty(spark, J.current_stats(spark, f"{out}/stats"), _STATS_SCHEMA)
