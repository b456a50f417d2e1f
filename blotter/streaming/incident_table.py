"""A table with one current row per report ID, merged from the stream.

A resent correction replaces the earlier version of its report. Batches may bring
records in any order: the last one in arrival order is kept, and older ones still
count as versions. Beside the table lies the set of offsets merged so far, a bit for
each, so a record landed twice counts once, and merging a batch again, even an old
one, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.ordering import ARRIVAL
from blotter.streaming.jobs import enriched_stream, start_writer
from blotter.streaming.sinks import merge_into_partitions, read_batches

#: The table is partitioned by a hash of the ID; a batch rewrites the partitions that it touches.
BUCKETS = 64
VALUES = ["IUCR", "Arrest", "Domestic", "District", "PrimaryDescription", "is_index", "event_time", "Month"]
BUCKET = "id_bucket"
#: Offsets in one partition of the set of merged offsets: a batch rewrites those that it touches.
OFFSETS_KEPT_TOGETHER = 1 << 30


def start_incident_table(records: DataFrame, codes: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = False, processing_time: str | None = None,
                         buckets: int = BUCKETS) -> StreamingQuery:
    """Keep the last accepted record of every report ID, with the number of its ``versions``."""
    incidents = report_versions(records, codes, buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_reports(batch, table_path, f"{checkpoint}-merged", batch_id)

    return start_writer(incidents.writeStream.foreachBatch(merge), checkpoint, available_now, processing_time)


def report_versions(records: DataFrame, codes: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Accepted records with their place in arrival order and the partition that their report ID falls into."""
    return enriched_stream(records, codes).select("ID", *ARRIVAL, *VALUES).withColumn(
        BUCKET, F.pmod(F.hash("ID"), F.lit(buckets)))


def merge_reports(batch: DataFrame, table_path: str, merged_path: str, batch_id: int) -> None:
    """Merge accepted records into the table at ``table_path`` by report ID."""
    spark, offsets = batch.sparkSession, f"{merged_path}-offsets"
    merge_into_partitions(
        batch, lambda rows: merged_reports(new_records(rows, read_batches(spark, offsets)), read_batches(spark, table_path)),
        table_path, merged_path, batch_id, BUCKET)
    # The offsets go last: until they are saved, a repeated merge still knows what was new in this batch.
    merge_into_partitions(offset_bits(batch), lambda bits: joined_bits(bits, read_batches(spark, offsets)),
                          offsets, f"{merged_path}-bits", batch_id, "stretch")


def offset_bits(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as bits, one row for each partition and block of offsets."""
    stretch = F.concat_ws("-", "topic_partition", F.floor(F.col("topic_offset") / OFFSETS_KEPT_TOGETHER))
    return records.groupBy("topic_partition", F.bitmap_bucket_number("topic_offset").alias("block"), stretch.alias("stretch")
                           ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("topic_offset")).alias("bits"))


def joined_bits(bits: DataFrame, merged: DataFrame | None) -> DataFrame:
    if merged is not None:
        bits = bits.unionByName(merged.join(F.broadcast(bits.select("stretch").distinct()), "stretch", "left_semi"))
    return bits.groupBy("topic_partition", "block", "stretch").agg(F.bitmap_or_agg("bits").alias("bits"))


def new_records(rows: DataFrame, merged: DataFrame | None) -> DataFrame:
    """The rows whose offsets have not been merged yet, each once."""
    rows = rows.dropDuplicates(["topic_partition", "topic_offset"])
    if merged is None:
        return rows
    place = F.bitmap_bit_position("topic_offset")
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    known = merged.select("topic_partition", "block", "bits")
    return (rows.withColumn("block", F.bitmap_bucket_number("topic_offset"))
            .join(known, ["topic_partition", "block"], "left")
            .where(F.col("bits").isNull() | (F.getbit(byte, (place % 8).cast("int")) == 0))
            .select(rows.columns))


def merged_reports(new: DataFrame, current: DataFrame | None) -> DataFrame:
    """The new version of all buckets that the ``new`` records fall into."""
    new = new.withColumn("versions", F.lit(1).cast("long"))
    if current is not None:
        touched = F.broadcast(new.select(BUCKET).distinct())
        new = new.unionByName(current.join(touched, BUCKET, "left_semi"))
    kept = F.max_by(F.struct(*ARRIVAL, *VALUES), F.struct(*ARRIVAL))
    return new.groupBy("ID", BUCKET).agg(kept.alias("r"), F.sum("versions").alias("versions")).select(
        "ID", "r.*", "versions", BUCKET)


def read_incident_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current row of every report ID, or None before the first batch."""
    rows = read_batches(spark, table_path)
    return None if rows is None else rows.select(
        "ID", F.col("topic_partition").cast("long").alias("topic_partition"), "topic_offset", *VALUES, "versions")
