"""Keyed JSON messages of the two output topics, and reading them back.

Statistics messages are keyed ``Month_PrimaryDescription_District`` and
alerts by district; values are JSON objects with the published field names
in order, null fields written as ``null``.  Decoding takes fields by name,
ignores unknown ones and separates values that are not one well-formed JSON
object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.encoding import CORRUPT, decode_json, to_json_object
from blotter.operators.changelog import latest_per_key
from blotter.operators.ordering import ARRIVAL
from blotter.schemas import ALERT_FIELDS, ALERT_VALUE, STATS_FIELDS, STATS_VALUE

STATS_TOPIC = "stats-out"
ALERTS_TOPIC = "alerts-out"


def _text(c: str) -> Column:
    # String concatenation renders a missing part as the text "null".
    return F.coalesce(F.col(c), F.lit("null"))


def stats_key() -> Column:
    """``Month_PrimaryDescription_District``."""
    return F.concat(_text("Month"), F.lit("_"), _text("PrimaryDescription"), F.lit("_"), _text("District"))


def stats_value() -> Column:
    return to_json_object(*STATS_FIELDS)


def alert_value() -> Column:
    return to_json_object(*ALERT_FIELDS)


def stats_messages(stats: DataFrame) -> DataFrame:
    """Monthly statistics as keyed JSON messages."""
    return stats.select(stats_key().alias("msg_key"), stats_value().alias("msg_value"))


def correction_messages(changed: DataFrame) -> DataFrame:
    """Messages that correct the published statistics: new values for inserted
    and updated groups, a null value under the key of each deleted one.

    Two groups can share a key when their texts hold underscores.  A deleted
    group then sends nothing if the other one has a new value."""
    value = F.when(F.col("action") != "delete", stats_value())
    keyed = changed.select(stats_key().alias("msg_key"), value.alias("msg_value"))
    kept = keyed.where(F.col("msg_value").isNotNull())
    return kept.unionByName(keyed.where(F.col("msg_value").isNull()).distinct().join(kept, "msg_key", "left_anti"))


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alerts as JSON messages keyed by district."""
    return alerts.select(F.col("district").alias("msg_key"), alert_value().alias("msg_value"))


def stats_changelog_messages(running: DataFrame) -> DataFrame:
    """One statistics message per accepted record, with running counters."""
    return running.select("topic_partition", "topic_offset",
                          stats_key().alias("msg_key"), stats_value().alias("msg_value"))


def alert_changelog_messages(running_alerts: DataFrame) -> DataFrame:
    """One alert message per per-record alert."""
    return running_alerts.select("topic_partition", "topic_offset",
                                 F.col("district").alias("msg_key"), alert_value().alias("msg_value"))


def _well_formed(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def _decode(results: DataFrame, topic: str, schema, counters: list[str], texts: list[str],
            extra: list[str]) -> DataFrame:
    rows = results.where((F.col("topic") == topic) & F.col("msg_value").isNotNull())
    parsed = rows.select(*extra, decode_json(F.col("msg_value"), schema).alias("_p"))
    ok = parsed.where(_well_formed(F.col("_p")))
    cols = []
    for f in schema.fieldNames():
        c = F.col(f"_p.{f}")
        cols.append((F.coalesce(c, F.lit(0).cast(schema[f].dataType)) if f in counters else c).alias(f))
    return ok.select(*extra, *cols)


def decode_stat_messages(results: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Well-formed statistics messages as typed rows; missing or null counters
    become 0 and missing texts null."""
    extra = ["topic_partition", "topic_offset", "msg_key"] if extra is None else extra
    return _decode(results, STATS_TOPIC, STATS_VALUE, STATS_FIELDS[3:], STATS_FIELDS[:3], extra)


def decode_alert_messages(results: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Well-formed alert messages as typed rows; missing or null numbers
    become 0 and missing texts null."""
    extra = ["topic_partition", "topic_offset", "msg_key"] if extra is None else extra
    return _decode(results, ALERTS_TOPIC, ALERT_VALUE, ["fbiCrimes", "totalCrimes", "percentage"],
                   ["start", "end", "district"], extra)


def undecodable_messages(results: DataFrame) -> DataFrame:
    """Messages with a non-null value that is not one well-formed JSON
    object of its topic's shape.  Tombstones are not listed."""
    stats = decode_json(F.col("msg_value"), STATS_VALUE)
    alerts = decode_json(F.col("msg_value"), ALERT_VALUE)
    ok = F.when(F.col("topic") == STATS_TOPIC, _well_formed(stats)).otherwise(_well_formed(alerts))
    return (results.where(F.col("msg_value").isNotNull() & ~ok)
            .select("topic", "topic_partition", "topic_offset", "msg_key", "msg_value"))


def latest_stats(results: DataFrame) -> DataFrame:
    """The current statistics table behind the statistics changelog.

    Per key the latest message in arrival order wins; a winning tombstone
    (null value) deletes the key and a winning malformed value leaves no
    row."""
    rows = results.where(F.col("topic") == STATS_TOPIC).select("msg_key", "msg_value", "topic", *ARRIVAL)
    latest = latest_per_key(rows, ["msg_key"])
    return decode_stat_messages(latest, extra=["msg_key"])


def latest_alerts(results: DataFrame) -> DataFrame:
    """The latest decoded alert per (district, start) in arrival order; the
    last emitted alert, which may be stale."""
    decoded = decode_alert_messages(results, extra=["topic_partition", "topic_offset", "ingest_time"])
    keyed = decoded.where(F.col("district").isNotNull() & F.col("start").isNotNull())
    latest = latest_per_key(keyed, ["district", "start"])
    return latest.select("topic_partition", "topic_offset", *ALERT_FIELDS)


def compacted_messages(results: DataFrame) -> DataFrame:
    """The messages that :func:`latest_stats` and :func:`latest_alerts` still take rows from, unchanged.

    ``replaced`` counts the messages that go because of one that stays: the others
    of its key, or of its district and window. If ``results`` has that column from an
    earlier compaction, its counts are carried on.
    """
    columns = ["topic", "topic_partition", "topic_offset", "msg_key", "msg_value", "ingest_time"]
    earlier = F.col("replaced") if "replaced" in results.columns else F.lit(0)
    alert = decode_json(F.col("msg_value"), ALERT_VALUE)
    names_window = _well_formed(alert) & alert["district"].isNotNull() & alert["start"].isNotNull()
    about = F.when(F.col("topic") == STATS_TOPIC, F.struct("topic", F.col("msg_key").alias("key"), F.lit(None).cast("string").alias("start"))
                   ).when((F.col("topic") == ALERTS_TOPIC) & names_window,
                          F.struct("topic", alert["district"].alias("key"), alert["start"].alias("start")))
    latest = (results.select(*columns, earlier.cast("long").alias("replaced"), about.alias("about")).where("about IS NOT NULL")
              .groupBy("about").agg(F.max_by(F.struct(*columns), F.struct(*ARRIVAL)).alias("m"),
                                    (F.count("*") - 1 + F.sum("replaced")).alias("replaced")).select("m.*", "replaced"))
    return latest.where((F.col("topic") != STATS_TOPIC) | _well_formed(decode_json(F.col("msg_value"), STATS_VALUE)))


def stats_reconciliation(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Every (Month, PrimaryDescription, District) whose published and
    recomputed counters differ, with a status of ``missing`` (only
    recomputed), ``extra`` (only published) or ``differs``.

    ``published`` must hold one row per key; both sides are aggregates and
    meet in a full outer shuffle join on the three texts.
    """
    keys = ["Month", "PrimaryDescription", "District"]
    pub = published.where(F.col("Month").isNotNull() & F.col("PrimaryDescription").isNotNull()
                          & F.col("District").isNotNull()).select(
        *keys, F.lit(True).alias("_pub"),
        *[F.col(c).alias(f"p_{c}") for c in STATS_FIELDS[3:]])
    rec = recomputed.select(*keys, F.lit(True).alias("_rec"),
                            *[F.col(c).alias(f"r_{c}") for c in STATS_FIELDS[3:]])
    both = pub.join(rec, keys, "full_outer")
    same = F.lit(True)
    for c in STATS_FIELDS[3:]:
        same = same & (F.col(f"p_{c}") == F.col(f"r_{c}"))
    status = (F.when(F.col("_pub").isNull(), F.lit("missing"))
              .when(F.col("_rec").isNull(), F.lit("extra"))
              .when(~same, F.lit("differs")))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select("Month", "District", "PrimaryDescription", "status",
                    F.col("p_TotalCrimes").alias("published_total"),
                    F.col("r_TotalCrimes").alias("recomputed_total"),
                    F.col("p_FBICrimes").alias("published_fbi"),
                    F.col("r_FBICrimes").alias("recomputed_fbi")))
