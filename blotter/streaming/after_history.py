"""The statistics service, started from report files that already exist.

The files are counted once, in a batch run, and the live topic adds to their
counters. Where the topic also carries lines of those files, the same text isn't
counted again. The history's texts are kept in a table partitioned by month, so a
batch is compared with the months that it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.enrich import enrich
from blotter.operators.parsing import parse_lines
from blotter.streaming.group_totals import (
    BUCKET, add_differences, changed_messages, count_differences, read_totals)
from blotter.streaming.jobs import publish_messages, start_writer
from blotter.streaming.sinks import BATCH, read_batches, read_state, replace_partitions, save_state, write_batch

_HISTORY = -1  # The history counts as the batch before the stream's first one.


def start_after_history(lines: DataFrame, records: DataFrame, codes: DataFrame, output: str, checkpoint: str,
                        available_now: bool = False, kafka: tuple[str, str] | None = None,
                        processing_time: str | None = None) -> StreamingQuery:
    """Count the report ``lines`` of files, then follow ``records``; a restart goes on with the stream.

    Changed groups are published to ``output``/messages and, if given, to a Kafka topic."""
    spark = records.sparkSession
    if read_state(spark, f"{output}/state") is None:
        history = _texts(lines, "line", codes).persist()
        history.select("text", "Month").write.mode("overwrite").partitionBy("Month").parquet(f"{output}/history")
        _save(history.withColumn("from_files", F.col("copies")), output, _HISTORY)
        history.unpersist()
    if read_state(spark, f"{output}/state")[1][BATCH] == _HISTORY:
        _release(spark, output, kafka)

    def step(batch: DataFrame, batch_id: int) -> None:
        count_live(batch, codes, output, batch_id, kafka)

    return start_writer(records.select("msg_value").writeStream.foreachBatch(step), checkpoint, available_now,
                        processing_time)


def count_live(batch: DataFrame, codes: DataFrame, output: str, batch_id: int,
               kafka: tuple[str, str] | None = None) -> None:
    """Add a batch of live records to the totals, but for those that the history holds."""
    history = batch.sparkSession.read.schema("text string, Month string").parquet(f"{output}/history")
    live = _texts(batch, "msg_value", codes).join(history, ["Month", "text"], "left_anti")
    _save(live.withColumn("from_files", F.lit(0)), output, batch_id)
    _release(batch.sparkSession, output, kafka)


def _texts(lines: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Accepted lines, enriched, each text once with the number of its ``copies``."""
    texts = lines.groupBy(F.col(column).alias("text")).agg(F.count("*").alias("copies"))
    return enrich(parse_lines(texts, "text", ["text", "copies"]), codes)


def _save(reports: DataFrame, output: str, batch_id: int) -> None:
    """Save the totals that ``reports`` change, with the batch's number; a repeated batch isn't added again."""
    spark = reports.sparkSession
    last = read_state(spark, f"{output}/state")
    if last is None or last[1][BATCH] < batch_id:
        differences = count_differences(reports, F.col("copies"), from_files=F.col("from_files"))
        save_state(f"{output}/state", last,
                   {"groups": add_differences(differences, read_batches(spark, f"{output}/groups"))},
                   spark.createDataFrame([(batch_id,)], f"{BATCH} long"))


def _release(spark: SparkSession, output: str, kafka: tuple[str, str] | None) -> None:
    """Publish the totals saved last and put them in their place in the table."""
    folder, mark = read_state(spark, f"{output}/state")
    groups = spark.read.parquet(f"{folder}/groups")
    messages = changed_messages(groups)
    write_batch(messages, f"{output}/messages", mark[BATCH])
    publish_messages(messages, kafka)
    replace_partitions(groups.drop("changed"), f"{output}/groups", BUCKET)


def read_after_history(spark: SparkSession, output: str) -> DataFrame | None:
    """The statistics over files and topic, or None if nothing was counted yet."""
    return read_totals(spark, f"{output}/groups", "from_files")
