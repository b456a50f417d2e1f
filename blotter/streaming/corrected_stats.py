"""Monthly statistics that count each report once, by its newest version.

A resent correction moves its report to another group: the report's earlier
version is taken off the old group's counters and stays there as withdrawn. Which
version is current follows arrival order, whatever order the batches come in.

A batch changes three tables: the current reports, the group totals and the set of
offsets merged so far. Their new partitions are saved together first, with the
batch's number, so a batch repeated after an interruption puts the same partitions
in place instead of counting again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.streaming import incident_table as IT
from blotter.streaming.group_totals import (
    BUCKET, add_differences, changed_messages, count_differences, read_totals)
from blotter.streaming.jobs import publish_messages, start_writer
from blotter.streaming.sinks import BATCH, read_batches, read_state, replace_partitions, save_state, write_batch

#: The tables that a batch changes, with the column that partitions each.
_TABLES = {"reports": IT.BUCKET, "groups": BUCKET, "offsets": "stretch"}


def start_corrected_stats(records: DataFrame, codes: DataFrame, output: str, checkpoint: str,
                          available_now: bool = False, kafka: tuple[str, str] | None = None,
                          processing_time: str | None = None) -> StreamingQuery:
    """Keep the corrected statistics below ``output`` and publish the groups that change
    to ``output``/messages and, if given, to a Kafka topic."""
    reports = IT.report_versions(records, codes)

    def step(batch: DataFrame, batch_id: int) -> None:
        count_versions(batch, output, batch_id, kafka)

    return start_writer(reports.writeStream.foreachBatch(step), checkpoint, available_now, processing_time)


def count_versions(batch: DataFrame, output: str, batch_id: int, kafka: tuple[str, str] | None = None) -> None:
    """Merge one batch of report versions into the tables below ``output``."""
    spark = batch.sparkSession
    last = read_state(spark, f"{output}/state")
    if last is None or last[1][BATCH] < batch_id:
        rows = batch.persist()
        save_state(f"{output}/state", last, _merged_tables(rows, output),
                   spark.createDataFrame([(batch_id,)], f"{BATCH} long"))
        rows.unpersist()
        last = read_state(spark, f"{output}/state")
    merged = {name: spark.read.parquet(f"{last[0]}/{name}") for name in _TABLES}
    messages = changed_messages(merged["groups"])
    write_batch(messages, f"{output}/messages", last[1][BATCH])
    publish_messages(messages, kafka)
    for name, partition in _TABLES.items():
        replace_partitions(merged[name].drop("changed"), f"{output}/{name}", partition)


def _merged_tables(rows: DataFrame, output: str) -> dict[str, DataFrame]:
    reports, groups, offsets = (read_batches(rows.sparkSession, f"{output}/{name}") for name in _TABLES)
    new = IT.new_records(rows, offsets)
    merged = IT.merged_reports(new, reports)
    # Every new version starts as withdrawn; current ones are then moved to the counters, and former ones back.
    moves = _weighted(new, 0, 1).unionByName(_weighted(merged, 1, -1))
    if reports is not None:
        touched = F.broadcast(new.select(IT.BUCKET).distinct())
        moves = moves.unionByName(_weighted(reports.join(touched, IT.BUCKET, "left_semi"), -1, 1))
    differences = count_differences(moves, F.col("weight"), withdrawn=F.col("withdrawn"))
    return {"reports": merged, "groups": add_differences(differences, groups),
            "offsets": IT.joined_bits(IT.offset_bits(rows), offsets)}


def _weighted(reports: DataFrame, weight: int, withdrawn: int) -> DataFrame:
    return reports.select(*IT.VALUES, F.lit(weight).alias("weight"), F.lit(withdrawn).alias("withdrawn"))


def read_corrected_stats(spark: SparkSession, output: str) -> DataFrame | None:
    """The corrected statistics, or None before the first batch."""
    return read_totals(spark, f"{output}/groups", "withdrawn")
