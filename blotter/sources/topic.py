"""Topic sources.

Every job consumes topic-shaped records: ``topic_partition``,
``topic_offset``, ``msg_key``, ``msg_value`` and ``ingest_time`` (the append
time).  They come from a Kafka topic, or from a landed copy of one stored as
Parquet, which can be read as a table or followed as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schemas import TOPIC_RECORD


# Spark's file source by default skips files whose modification time lies more
# than a week behind the newest one seen.  No file may be skipped here.
ANY_AGE = "36500d"


def read_landed_topic(spark: SparkSession, path: str) -> DataFrame:
    """A landed copy of a topic, one row per delivered record."""
    return spark.read.schema(TOPIC_RECORD).parquet(path)


def stream_landed_topic(spark: SparkSession, folder: str, glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a folder that receives landed topic records as Parquet files.

    Each new file is picked up once; ``max_files_per_trigger`` bounds the
    size of a micro-batch.  Files must be added in arrival order; their
    modification times do not matter.
    """
    reader = spark.readStream.schema(TOPIC_RECORD).option("pathGlobFilter", glob).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_topic(spark: SparkSession, servers: str, topic: str, stream: bool = True,
               starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Read a Kafka topic as topic-shaped records, from the earliest offset
    when no progress is saved.  ``max_offsets_per_trigger`` bounds a
    micro-batch.  Needs the Spark Kafka connector on the classpath."""
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return topic_records(reader.load())


def topic_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows (``key``/``value`` bytes, ``partition``, ``offset``,
    ``timestamp``) as topic-shaped records with UTF-8 text key and value."""
    return raw.select(
        F.col("offset").alias("topic_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("ingest_time"),
    )
