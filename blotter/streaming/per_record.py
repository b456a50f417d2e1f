"""Per-record emission on a stream: one output row for every input record, with
its group's counters up to and including that record in arrival order.

Records come in arrival order from :mod:`blotter.streaming.arrivals`.  A release
is counted with :func:`blotter.operators.ordering.running_sums`, which spreads a
hot group over many tasks, and each group's totals so far are added from a
table with one row for each group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.alerts import THRESHOLD
from blotter.operators.changelog import alert_changes, alerts_of
from blotter.operators.ordering import ARRIVAL, chunk_for, join_on_keys, running_sums
from blotter.operators.stats import MONTHLY_KEYS
from blotter.streaming.arrivals import MAX_WAIT, CatchUp, start_in_order
from blotter.streaming.jobs import enriched_stream, publish_messages
from blotter.streaming.sinks import BATCH, batch_path, read_batches, read_state, save_state, write_batch

RUNNING_STATS_SCHEMA = (
    "topic_partition int, topic_offset long, Month string, District string, "
    "PrimaryDescription string, TotalCrimes long, Arrests long, DomesticCrimes long, FBICrimes long"
)
RUNNING_ALERTS_SCHEMA = (
    "topic_partition int, topic_offset long, start string, end string, district string, "
    "fbiCrimes long, totalCrimes long, percentage double"
)
ALERT_CHANGES_SCHEMA = RUNNING_ALERTS_SCHEMA.replace("start", "action string, start", 1)


@dataclass(frozen=True)
class RecordUpdates:
    """What a per-record job counts: a stream of records, the ``keys`` of their
    groups, the ``flags`` summed up under other names, and the rows to emit.

    With ``expire_after``, the totals of windows that ended so long before the
    newest ``window_end`` released are forgotten, and later records for them dropped.
    """

    records: DataFrame
    keys: Sequence[str]
    flags: dict[str, str]
    total: str
    emit: Callable[[DataFrame], DataFrame] = lambda running: running
    expire_after: str | None = None

    def values(self) -> dict[str, Column]:
        return {self.total: F.lit(1)} | {name: F.col(flag).cast("int") for flag, name in self.flags.items()}


def running_stats_stream(records: DataFrame, codes: DataFrame) -> RecordUpdates:
    """Per-record statistics updates: for every accepted record, its
    (Month, PrimaryDescription, District) group's counters after that record
    in arrival order."""
    flags = {"Arrest": "Arrests", "Domestic": "DomesticCrimes", "is_index": "FBICrimes"}
    incidents = enriched_stream(records, codes).select(*MONTHLY_KEYS, *ARRIVAL, *flags)
    columns = ["topic_partition", "topic_offset", "Month", "District", "PrimaryDescription", "TotalCrimes", *flags.values()]
    return RecordUpdates(incidents, MONTHLY_KEYS, flags, "TotalCrimes", lambda running: running.select(columns))


def running_alerts_stream(records: DataFrame, codes: DataFrame, days: int = 7,
                          threshold: float = THRESHOLD, time_basis: str = "event",
                          expire_after: str | None = None, changes_only: bool = False) -> RecordUpdates:
    """Per-record alerts: one alert for each record after which its district
    window passes the share rule; with ``changes_only``, one row for each record
    after which a window starts or stops to pass it.

    By default late records are counted, so a window's counters are kept for
    as long as the query runs.  ``expire_after`` (such as ``"30 days"``)
    trades that for bounded state.
    """
    time_col = {"event": "event_time", "ingest": "ingest_time"}[time_basis]
    w = F.window(time_col, f"{days} days")
    incidents = (enriched_stream(records, codes).where(F.col(time_col).isNotNull())
                 .select("District", w.start.alias("window_start"), w.end.alias("window_end"), *ARRIVAL, "is_index"))
    rows = alert_changes if changes_only else alerts_of
    return RecordUpdates(incidents, ["District", "window_start", "window_end"], {"is_index": "_fbi"}, "_total",
                         lambda running: rows(running, threshold), expire_after)


def start_per_record(updates: RecordUpdates, output: str, checkpoint: str, available_now: bool = False,
                     processing_time: str | None = None,
                     shape: Callable[[DataFrame], DataFrame] | None = None,
                     kafka: tuple[str, str] | None = None,
                     max_wait: dt.timedelta = MAX_WAIT) -> StreamingQuery | CatchUp:
    """Write per-record updates to a folder for each release below ``output``, and
    publish them, as the keyed messages that ``shape`` makes of them, to ``kafka`` =
    (bootstrap servers, topic), if given."""
    spark = updates.records.sparkSession

    def step(ready: DataFrame, number: int) -> None:
        rows = count_records(updates, ready, f"{checkpoint}-totals", number)
        write_batch(rows, output, number)
        if kafka:
            publish_messages(shape(spark.read.parquet(batch_path(output, number))), kafka)

    return start_in_order(updates.records, step, checkpoint, available_now, processing_time, max_wait)


def read_updates(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """All updates that a per-record job has emitted."""
    rows = read_batches(spark, output)
    return spark.createDataFrame([], schema) if rows is None else rows.drop(BATCH)


def count_records(updates: RecordUpdates, ready: DataFrame, state: str, number: int) -> DataFrame:
    """The rows to emit for released records; their groups' new totals are saved in ``state`` under the release's ``number``."""
    spark, keys, values = ready.sparkSession, list(updates.keys), updates.values()
    last = read_state(spark, state, number)
    counts = ready.groupBy(*keys).agg(*[F.sum(v).cast("long").alias(n) for n, v in values.items()])
    totals = spark.read.parquet(f"{last[0]}/totals") if last else counts.limit(0)
    if updates.expire_after:
        end = totals.agg(F.max("window_end")).first()[0]
        if end is not None:
            lives = F.col("window_end") >= F.lit(end) - F.expr(f"INTERVAL {updates.expire_after}")
            ready, counts, totals = (df.where(lives) for df in (ready, counts, totals))
    earlier = totals.select(*keys, *[F.col(n).alias(f"_before_{n}") for n in values])
    running = join_on_keys(running_sums(ready, keys, values, chunk=chunk_for(ready)), earlier, keys, "left").withColumns(
        {n: F.col(n) + F.coalesce(f"_before_{n}", F.lit(0)) for n in values})
    totals = totals.unionByName(counts).groupBy(*keys).agg(*[F.sum(n).alias(n) for n in values])
    save_state(state, last, {"totals": totals}, spark.createDataFrame([(number,)], f"{BATCH} long"))
    return updates.emit(running)
