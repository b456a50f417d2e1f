"""The statistics service, the alert service and their variants.

* :func:`start_monthly_stats` keeps monthly statistics in the state store
  (update mode, no watermark, so late records still update their month) and
  emits the changed groups of every micro-batch as keyed JSON messages.
* :func:`start_window_stats` keeps district window counters the same way and
  emits the changed windows plus alert messages for those that pass the
  share rule: early alerts that are updated as windows grow.
* :func:`start_rejects` and :func:`start_incidents` append quarantined and
  accepted records through the exactly-once file sink.
* :func:`start_upsert` merges each micro-batch's changed groups into a
  statistics table partitioned by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException

from blotter.operators import alerts as A
from blotter.operators import messages as M
from blotter.operators import stats as S
from blotter.operators.enrich import enrich
from blotter.operators.ordering import ARRIVAL, join_on_keys
from blotter.operators.parsing import parse_lines, rejected_lines
from blotter.schemas import INCIDENT_COLUMNS, STATS_FIELDS, STATS_VALUE
from blotter.streaming.sinks import (
    BATCH, latest_rows, merge_into_partitions, nothing_written, read_batches, write_batch)

RECORD_COLUMNS = ["topic_partition", "topic_offset", "msg_key", "msg_value", "ingest_time"]


def enriched_stream(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Accepted records of a topic stream, enriched from the static lookup
    (a stream-static left join; the lookup is read once at start)."""
    return enrich(parse_lines(records, "msg_value", RECORD_COLUMNS), codes)


def start_writer(writer: DataStreamWriter, checkpoint: str, available_now: bool,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start a stream writer with its checkpoint: until caught up with
    ``available_now``, else on a processing-time trigger if given."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def kafka_records(messages: DataFrame) -> DataFrame:
    """Keyed messages in the Kafka sink's shape: ``key``, ``value`` and, when
    the messages carry them, ``headers``."""
    cols = [F.col("msg_key").alias("key"), F.col("msg_value").alias("value")]
    if "headers" in messages.columns:
        cols.append(F.col("headers"))
    return messages.select(*cols)


def publish_messages(messages: DataFrame, kafka: tuple[str, str] | None) -> None:
    """Send keyed messages to ``kafka`` = (bootstrap servers, topic), if given."""
    if kafka:
        servers, topic = kafka
        (kafka_records(messages).write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("kafka.acks", "all").option("topic", topic).save())


def start_monthly_stats(records: DataFrame, codes: DataFrame, output: str, checkpoint: str,
                        available_now: bool = False, kafka: tuple[str, str] | None = None,
                        processing_time: str | None = None) -> StreamingQuery:
    """Monthly statistics over the stream; every micro-batch emits the groups
    it changed, with their counters over all records so far, as statistics
    messages (to ``output``/messages and, if given, a Kafka topic)."""
    return start_incident_stats(enriched_stream(records, codes), output, checkpoint,
                                available_now, kafka, processing_time)


def start_incident_stats(incidents: DataFrame, output: str, checkpoint: str,
                         available_now: bool = False, kafka: tuple[str, str] | None = None,
                         processing_time: str | None = None) -> StreamingQuery:
    """Monthly statistics over a stream of enriched incidents, emitted as in
    :func:`start_monthly_stats`."""
    stats = S.monthly_stats(incidents)

    def emit(batch: DataFrame, batch_id: int) -> None:
        messages = M.stats_messages(batch)
        write_batch(messages, f"{output}/messages", batch_id)
        publish_messages(messages, kafka)

    writer = stats.writeStream.outputMode("update").foreachBatch(emit)
    return start_writer(writer, checkpoint, available_now, processing_time)


def current_stats(spark: SparkSession, output: str) -> DataFrame | None:
    """The statistics table the emitted messages describe: the latest message
    of every group.  Messages are decoded first, because two groups can share a
    message key when their texts hold underscores."""
    rows = read_batches(spark, f"{output}/messages")
    if rows is None:
        return None
    decoded = rows.select(BATCH, M.decode_json(F.col("msg_value"), M.STATS_VALUE).alias("_p")).select(
        BATCH, *[F.col(f"_p.{c}").alias(c) for c in STATS_FIELDS])
    return latest_rows(decoded, S.MONTHLY_KEYS).select(*STATS_FIELDS)


def start_window_stats(records: DataFrame, codes: DataFrame, output: str, checkpoint: str,
                       days: int = 7, threshold: float = A.THRESHOLD, time_basis: str = "event",
                       available_now: bool = False, kafka: tuple[str, str] | None = None,
                       processing_time: str | None = None,
                       lateness: str | None = None) -> StreamingQuery:
    """District window counters over the stream, on event time or on
    ingestion time (``time_basis="ingest"``, for feeds whose records carry no
    event timestamp).  By default no record is dropped for lateness.  Every micro-batch emits
    its changed windows to ``output``/windows and, for those passing the
    share rule, alert messages keyed by district to ``output``/messages.

    ``lateness`` (such as ``"3 days"``) bounds the state: with a watermark
    that far behind the largest time seen, Spark drops records older than
    the watermark and forgets windows that end before it.  Without it every
    window is kept, so late records always count.
    """
    time_col = {"event": "event_time", "ingest": "ingest_time"}[time_basis]
    incidents = enriched_stream(records, codes)
    if lateness is not None:
        incidents = incidents.withWatermark(time_col, lateness)
    windows = S.window_stats(incidents, time_col, f"{days} days")

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, f"{output}/windows", batch_id)
        messages = M.alert_messages(A.share_alerts(batch, threshold))
        write_batch(messages, f"{output}/messages", batch_id)
        publish_messages(messages, kafka)
        batch.unpersist()

    writer = windows.writeStream.outputMode("update").foreachBatch(emit)
    return start_writer(writer, checkpoint, available_now, processing_time)


def current_windows(spark: SparkSession, output: str) -> DataFrame | None:
    """The latest counters of every window the job has emitted."""
    rows = read_batches(spark, f"{output}/windows")
    return None if rows is None else latest_rows(rows, ["District", "window_start"]).drop(BATCH)


def final_alerts(spark: SparkSession, output: str, threshold: float = A.THRESHOLD) -> DataFrame | None:
    """Alerts of the windows whose latest counters pass the rule."""
    windows = current_windows(spark, output)
    return None if windows is None else A.share_alerts(windows, threshold)


def latest_alert_messages(spark: SparkSession, output: str) -> DataFrame | None:
    """The latest emitted alert per (district, start), decoded."""
    rows = read_batches(spark, f"{output}/messages")
    if rows is None:
        return None
    decoded = rows.select(BATCH, M.decode_json(F.col("msg_value"), M.ALERT_VALUE).alias("_p")).select(
        BATCH, *[F.col(f"_p.{c}").alias(c) for c in A.ALERT_COLUMNS])
    return latest_rows(decoded, ["district", "start"]).select(*A.ALERT_COLUMNS)


def start_rejects(records: DataFrame, output: str, checkpoint: str,
                  available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Append rejected and undated records with their reason to a quarantine
    table.  Null values and short lines never stop the stream."""
    writer = (rejected_lines(records).writeStream.format("parquet")
              .option("path", output).outputMode("append"))
    return start_writer(writer, checkpoint, available_now, processing_time)


def start_incidents(records: DataFrame, codes: DataFrame, output: str, checkpoint: str,
                    available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Append accepted, enriched records to an incident table.  The file
    sink commits each batch once, so a replayed batch is not appended
    twice."""
    incidents = enriched_stream(records, codes).select(*INCIDENT_COLUMNS)
    writer = incidents.writeStream.format("parquet").option("path", output).outputMode("append")
    return start_writer(writer, checkpoint, available_now, processing_time)


def start_upsert(records: DataFrame, codes: DataFrame, table_path: str, checkpoint: str,
                 available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Keep a monthly statistics table current.

    The table is partitioned by month.  After each micro-batch the months it
    touched are rewritten: their untouched groups are kept, the touched ones
    take the batch's counters over all records so far.  The latest batch's
    merged months are kept beside the checkpoint before they replace their
    partitions.  A replay after an interruption writes those months again,
    whole, whatever state the table was left in.
    """
    stats = S.monthly_stats(enriched_stream(records, codes))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_changed_groups(batch, table_path, f"{checkpoint}-merged", batch_id)

    writer = stats.writeStream.outputMode("update").foreachBatch(merge)
    return start_writer(writer, checkpoint, available_now, processing_time)


def merge_changed_groups(changed: DataFrame, table_path: str, merged_path: str, batch_id: int) -> None:
    """Insert or overwrite ``changed`` statistics rows in the month-partitioned
    table at ``table_path``; only the touched months are rewritten, by way of
    ``merged_path`` (see :func:`blotter.streaming.sinks.merge_into_partitions`)."""
    merge_into_partitions(changed.select(*STATS_FIELDS), lambda rows: _merged_months(rows, table_path),
                          table_path, merged_path, batch_id, "Month")


def _merged_months(changed: DataFrame, table_path: str) -> DataFrame:
    """All groups of the months that ``changed`` touches, with its counters where it has them."""
    spark = changed.sparkSession
    keys = S.MONTHLY_KEYS
    current = _read_table(spark, table_path)
    if current is None:
        return changed
    months = changed.select("Month").distinct()
    touched = current.join(months, "Month", "left_semi")
    kept = join_on_keys(touched, changed.select(*keys), keys, "left_anti")
    return kept.select(*STATS_FIELDS).unionByName(changed)


def _read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The month-partitioned statistics table, with its declared types (the
    partition column is not left to type inference)."""
    try:
        return spark.read.schema(STATS_VALUE).parquet(path)
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return None


def read_upsert_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    table = _read_table(spark, table_path)
    return None if table is None else table.select(*STATS_FIELDS)


#: The current table of a changelog is partitioned by a hash of the key; a batch rewrites the partitions that it touches.
KEY_BUCKETS = 64


def start_latest_table(changelog: DataFrame, table_path: str, quarantine: str, checkpoint: str,
                       available_now: bool = False, processing_time: str | None = None
                       ) -> list[StreamingQuery]:
    """Consume the statistics changelog topic and keep its current table.

    The table at ``table_path`` holds the latest message of every key in arrival
    order, so reading it doesn't depend on the number of past batches, and
    merging a batch again changes nothing.  Malformed values are appended to
    ``quarantine`` by a second query and never stop the stream.  Returns both queries.
    """
    keys = ["msg_key", "key_bucket"]
    rows = changelog.where(F.col("topic") == M.STATS_TOPIC).select(
        "msg_key", F.pmod(F.hash("msg_key"), F.lit(KEY_BUCKETS)).alias("key_bucket"), "msg_value", *ARRIVAL)

    def merged(new: DataFrame) -> DataFrame:
        current = read_batches(new.sparkSession, table_path)
        if current is not None:
            touched = F.broadcast(new.select("key_bucket").distinct())
            new = new.unionByName(current.join(touched, "key_bucket", "left_semi"))
        return latest_rows(new, keys, ARRIVAL)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_partitions(batch, merged, table_path, f"{checkpoint}/merged", batch_id, "key_bucket")

    table = start_writer(rows.writeStream.foreachBatch(merge), checkpoint + "/table", available_now, processing_time)
    bad = (M.undecodable_messages(changelog).writeStream.format("parquet")
           .option("path", quarantine).outputMode("append"))
    return [table, start_writer(bad, checkpoint + "/quarantine", available_now, processing_time)]


def read_latest_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current statistics table: per key the latest message wins; a
    winning tombstone deletes the key and a winning malformed value leaves
    no row."""
    latest = read_batches(spark, table_path)
    return None if latest is None else M.decode_stat_messages(
        latest.withColumn("topic", F.lit(M.STATS_TOPIC)), extra=["msg_key"])
