"""Finding the report lines that never reached the input topic, and sending only those again.

Files and topic are compared by text, since topic records don't name their file. A
text that several lines share is missing as often as the topic holds it too rarely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import string_hash
from blotter.operators.ordering import running_sums
from blotter.sources.topic import read_landed_topic

#: Copies of one text that are made together; further ones are spread over tasks.
_COPIES = 10_000
#: Parts in which missing texts are numbered.
_PARTS = 4096


def missing_lines(sent: DataFrame, topic: DataFrame) -> DataFrame:
    """Texts that the ``topic`` holds fewer times than their ``line`` was ``sent``.

    One row per text, with its message key, how often it was sent and delivered, and
    how often it is missing. Null values in the topic are no lines."""
    counts = sent.select("line", F.lit(1).alias("s"), F.lit(0).alias("d")).unionByName(
        topic.where(F.col("msg_value").isNotNull()).select(
            F.col("msg_value").alias("line"), F.lit(0).alias("s"), F.lit(1).alias("d")))
    return (counts.groupBy("line").agg(F.sum("s").alias("sent"), F.sum("d").alias("delivered"))
            .where(F.col("sent") > F.col("delivered"))
            .select("line", string_hash(F.col("line")).alias("msg_key"), "sent", "delivered",
                    (F.col("sent") - F.col("delivered")).alias("missing")))


def messages_to_resend(missing: DataFrame, first_offset: int = 0) -> DataFrame:
    """A keyed message for every time that a text is missing, with offsets that count up from ``first_offset``."""
    placed = missing.select("line", "msg_key", "missing", F.lit(0).alias("topic_partition"),
                            F.pmod(F.hash("line"), F.lit(_PARTS)).cast("long").alias("part"))
    placed = running_sums(placed, ["topic_partition"], {"upto": F.col("missing")}, ("part", "line"), F.col("part"))
    blocks = placed.withColumn("done", F.explode(F.sequence(F.lit(0).cast("long"), F.col("missing") - 1, F.lit(_COPIES))))
    copies = F.least(F.lit(_COPIES), F.col("missing") - F.col("done")).cast("int")
    return blocks.repartition("line", "done").select(
        "*", F.posexplode(F.array_repeat("line", copies)).alias("place", "msg_value")).select(
        (F.col("upto") - F.col("missing") + F.col("done") + F.col("place") + first_offset).alias("topic_offset"),
        "topic_partition", "msg_key", "msg_value", F.current_timestamp().alias("ingest_time"))


def resend_missing_lines(sent: DataFrame, topic_path: str, report_path: str) -> DataFrame:
    """Complete the landed topic at ``topic_path`` with the ``sent`` lines that it lacks.

    Returns what was missing, kept at ``report_path``. The job then compares again
    and fails if anything is still missing. After an interruption it can simply run
    again: it sends what is missing then."""
    spark = sent.sparkSession
    missing_lines(sent, read_landed_topic(spark, topic_path)).write.mode("overwrite").parquet(report_path)
    missing = spark.read.parquet(report_path)
    last = read_landed_topic(spark, topic_path).agg(F.max("topic_offset")).first()[0]
    messages_to_resend(missing, 0 if last is None else last + 1).write.mode("append").parquet(topic_path)
    if not missing_lines(sent, read_landed_topic(spark, topic_path)).isEmpty():
        raise RuntimeError(f"lines are still missing in {topic_path}")
    return missing
