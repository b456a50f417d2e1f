"""Final alerts on a stream: each district window's alert once, when the
window closes, with zero grace for late records or an allowance of some days.

A record is late when some earlier record, in any district or partition,
carries a time at or after the end of its window.  Spark's watermark
moves only between micro-batches, so it cannot apply that rule record by
record; this job applies it exactly in ``foreachBatch``:

* the state is the largest time seen so far (epoch microseconds) and the
  counters of open windows;
* within a batch, each record's "largest earlier event time" comes from the
  chunked prefix maximum of :func:`blotter.operators.ordering.max_before`,
  combined with the state's value;
* on-time records are added to their window's counters; windows whose end is
  at or before the new largest event time are closed, their alert (if the
  share rule holds) is emitted once, and their counters leave the state.
  What was counted and dropped goes to a table of closed windows;
* open windows lie in a table partitioned by their end.  A batch rewrites the
  partitions that it touches.  They are saved beside the table and take their
  place in it when the next batch begins, as this one may be repeated until then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.encoding import percentage
from blotter.functions.time import utc_text
from blotter.operators import alerts as A
from blotter.operators import messages as M
from blotter.operators.ordering import chunk_for, max_before
from blotter.streaming.arrivals import CatchUp, start_in_order
from blotter.streaming.jobs import enriched_stream, publish_messages
from blotter.streaming.sinks import BATCH, read_batches, read_state, replace_partitions, save_state, write_batch

_KEYS = ["District", "window_start", "window_end"]
_COUNTERS = ["TotalCrimes", "Arrests", "DomesticCrimes", "FBICrimes", "dropped"]
_DAY = 86_400_000_000
#: The day on which a window ends partitions the table of open windows.
_END = "end_day"


def start_final_alerts(records: DataFrame, codes: DataFrame, output: str, checkpoint: str,
                       days: int = 7, threshold: float = A.THRESHOLD, available_now: bool = False,
                       processing_time: str | None = None,
                       kafka: tuple[str, str] | None = None, time_basis: str = "event",
                       allowance_days: int = 0) -> StreamingQuery | CatchUp:
    """Emit each district window's alert once, when it closes; records that
    arrive after their window closed are dropped.  Alerts go to
    ``output``/messages and, if given, to a Kafka topic.  With
    ``time_basis="ingest"`` windows follow the ingestion time, so undated
    records count too and no record in arrival order is late.  A window closes
    ``allowance_days`` after its end, by the largest time seen."""
    time_col = {"event": "event_time", "ingest": "ingest_time"}[time_basis]
    w = F.window(time_col, f"{days} days")
    dated = (enriched_stream(records, codes).where(F.col(time_col).isNotNull())
             .select("District", w.start.alias("window_start"), w.end.alias("window_end"),
                     F.unix_micros(time_col).alias("_t"), "ingest_time", "topic_partition", "topic_offset",
                     "Arrest", "Domestic", "is_index"))

    def closed_by(horizon: int | None) -> Column:
        """Whether a window is closed once ``horizon`` is the largest time seen. Windows end at midnight."""
        day = F.to_date(F.timestamp_micros(F.lit(horizon).cast("long") - allowance_days * _DAY))
        return F.coalesce(F.col(_END) <= day, F.lit(False))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark, windows = batch.sparkSession, f"{output}/windows"
        rows = batch.persist()
        last = read_state(spark, f"{output}/state", batch_id)
        horizon = last[1]["horizon"] if last else None
        batch_max = rows.agg(F.max("_t")).first()[0]
        seen = max_before(rows, "_t", "_seen", chunk=chunk_for(rows))
        if horizon is not None:
            seen = seen.withColumn("_seen", F.greatest(F.col("_seen"), F.lit(horizon)))
        closing = F.unix_micros("window_end") + F.lit(allowance_days * _DAY)
        late = F.coalesce(F.col("_seen") >= closing, F.lit(False))
        counts = seen.withColumn("_late", late).groupBy(*_KEYS, F.to_date("window_end").alias(_END)).agg(
            F.count_if(~F.col("_late")).alias("TotalCrimes"),
            *[F.count_if(~F.col("_late") & F.col(flag)).alias(name) for flag, name in
              [("Arrest", "Arrests"), ("Domestic", "DomesticCrimes"), ("is_index", "FBICrimes")]],
            F.count_if("_late").alias("dropped")).persist()
        new_horizon = max((t for t in (horizon, batch_max) if t is not None), default=None)
        merged = counts
        if last:
            replace_partitions(spark.read.parquet(f"{last[0]}/windows"), windows, _END)
        kept = read_batches(spark, windows) if last else None
        if kept is not None:
            kept = kept.where(~closed_by(horizon))
            touched = F.broadcast(counts.select(_END).distinct())
            merged = counts.unionByName(kept.where(closed_by(new_horizon))).unionByName(
                kept.where(~closed_by(new_horizon)).join(touched, _END, "left_semi")).groupBy(*_KEYS, _END).agg(
                *[F.sum(c).cast("long").alias(c) for c in _COUNTERS])
        merged = merged.persist()
        closed = merged.where(closed_by(new_horizon)).drop(_END)
        write_batch(closed, f"{output}/closed", batch_id)
        messages = M.alert_messages(A.share_alerts(closed, threshold))
        write_batch(messages, f"{output}/messages", batch_id)
        publish_messages(messages, kafka)
        closed_until = None if new_horizon is None else new_horizon - allowance_days * _DAY
        save_state(f"{output}/state", last, {"windows": merged.where(~closed_by(new_horizon))}, spark.createDataFrame(
            [(batch_id, new_horizon, closed_until)], f"{BATCH} long, horizon long, closed_until long"))
        for cached in (merged, counts, rows):
            cached.unpersist()

    return start_in_order(dated, step, checkpoint, available_now, processing_time)


def emitted_final_alerts(spark: SparkSession, output: str) -> DataFrame | None:
    """Every alert the job has emitted, decoded."""
    rows = read_batches(spark, f"{output}/messages")
    if rows is None:
        return None
    return rows.select(M.decode_json(F.col("msg_value"), M.ALERT_VALUE).alias("_p")).select(
        *[F.col(f"_p.{c}").alias(c) for c in A.ALERT_COLUMNS])


def window_accounts(spark: SparkSession, output: str, threshold: float = A.THRESHOLD) -> DataFrame | None:
    """Every district window's counted and ``dropped`` records, whether it is an
    ``alert``, and whether its counters are still ``kept``.

    Records dropped after a window closed are rows of their own in the table of
    closed windows, so its rows are added up.
    """
    last = read_state(spark, f"{output}/state")
    if last is None:
        return None
    is_open, untouched = spark.read.parquet(f"{last[0]}/windows"), read_batches(spark, f"{output}/windows")
    if untouched is not None:
        closed_until = F.to_date(F.timestamp_micros(F.lit(last[1]["closed_until"]).cast("long")))
        is_open = is_open.unionByName(untouched.where(F.col(_END) > closed_until).join(
            is_open.select(_END).distinct(), _END, "left_anti"))
    is_open = is_open.drop(_END).withColumn("kept", F.lit(True))
    closed = read_batches(spark, f"{output}/closed").drop(BATCH).withColumn("kept", F.lit(False))
    windows = closed.unionByName(is_open).groupBy(*_KEYS, "kept").agg(
        *[F.sum(c).cast("long").alias(c) for c in _COUNTERS])
    return windows.select(
        utc_text("window_start").alias("start"), utc_text("window_end").alias("end"),
        F.col("District").alias("district"), F.col("FBICrimes").alias("fbiCrimes"),
        F.col("TotalCrimes").alias("totalCrimes"),
        F.when(F.col("TotalCrimes") > 0, percentage("FBICrimes", "TotalCrimes")).alias("percentage"),
        F.coalesce(A.alert_rule(F.col("FBICrimes"), F.col("TotalCrimes"), threshold), F.lit(False)).alias("alert"),
        "dropped", "kept")
