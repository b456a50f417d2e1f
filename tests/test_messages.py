"""JSON messages: rendering, reading back, quarantine and current tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from blotter.operators import messages as M
from blotter.schemas import RESULT_RECORD

from helpers import sorted_rows

STATS = [("2001-01", "16", "THEFT", 3, 3, 0, 3), ("UNKNOWN", "8.0", "OTHER OFFENSE ", 1, 0, 1, 0)]
STATS_SCHEMA = ("Month string, District string, PrimaryDescription string, TotalCrimes long, "
                "Arrests long, DomesticCrimes long, FBICrimes long")
STATS_SCHEMA_COLS = ["Month", "District", "PrimaryDescription", "TotalCrimes", "Arrests",
                     "DomesticCrimes", "FBICrimes"]


def _results(spark, rows):
    base = dt.datetime(2020, 1, 1)
    data = [(i, 0, topic, key, value, base + dt.timedelta(minutes=i))
            for i, (topic, key, value) in enumerate(rows)]
    return spark.createDataFrame(data, RESULT_RECORD)


def test_stats_messages_round_trip(spark):
    stats = spark.createDataFrame(STATS, STATS_SCHEMA)
    msgs = M.stats_messages(stats)
    assert sorted(r.msg_key for r in msgs.collect()) == ["2001-01_THEFT_16", "UNKNOWN_OTHER OFFENSE _8.0"]
    value = msgs.where(F.col("msg_key") == "2001-01_THEFT_16").first().msg_value
    assert value == ('{"Month":"2001-01","District":"16","PrimaryDescription":"THEFT",'
                     '"TotalCrimes":3,"Arrests":3,"DomesticCrimes":0,"FBICrimes":3}')
    landed = msgs.select(F.lit("stats-out").alias("topic"), F.lit(0).alias("topic_partition"),
                         F.lit(0).cast("long").alias("topic_offset"), "msg_key", "msg_value")
    back = M.decode_stat_messages(landed)
    assert sorted_rows(back, STATS_SCHEMA_COLS) == sorted(STATS)


def test_alert_percentage_reads_back_as_the_same_double(spark):
    alerts = spark.createDataFrame(
        [("2001-01-04T00:00:00Z", "2001-01-11T00:00:00Z", "16", 5, 7, 5 / 7 * 100),
         ("2001-01-04T00:00:00Z", "2001-01-11T00:00:00Z", "9", 7, 25, 7 / 25 * 100),
         ("2001-01-04T00:00:00Z", "2001-01-11T00:00:00Z", None, 1, 1, 100.0)],
        "start string, end string, district string, fbiCrimes long, totalCrimes long, percentage double")
    msgs = M.alert_messages(alerts)
    nulls = msgs.where(F.col("msg_key").isNull()).first().msg_value
    assert '"district":null' in nulls
    landed = msgs.select(F.lit("alerts-out").alias("topic"), F.lit(0).alias("topic_partition"),
                         F.monotonically_increasing_id().alias("topic_offset"), "msg_key", "msg_value")
    back = {r.totalCrimes: r.percentage for r in M.decode_alert_messages(landed).collect()}
    assert back == {7: 5 / 7 * 100, 25: 28.000000000000004, 1: 100.0}


def test_decoding_tolerates_extra_missing_and_null_fields(spark):
    rows = [
        ("stats-out", "k1", '{"Month":"2001-01","District":"1","PrimaryDescription":"X","TotalCrimes":2,'
                            '"Arrests":1,"DomesticCrimes":0,"FBICrimes":1,"Extra":"y"}'),
        ("stats-out", "k2", '{"Month":"2001-01","District":"1","TotalCrimes":null}'),
        ("stats-out", "k3", '  { "Month" : "2001-02" , "TotalCrimes" : 4 }  '),
        ("stats-out", "k4", '{"Month":"2001-01","Dis'),
        ("stats-out", "k5", None),
        ("alerts-out", "1", '{"start":"2001-01-04T00:00:00Z","district":"1","percentage":50.0}'),
        ("alerts-out", "2", "not json"),
    ]
    results = _results(spark, rows)
    stats = {r.msg_key: r for r in M.decode_stat_messages(results).collect()}
    assert set(stats) == {"k1", "k2", "k3"}
    assert stats["k2"].TotalCrimes == 0 and stats["k2"].PrimaryDescription is None
    assert stats["k3"].TotalCrimes == 4
    alerts = M.decode_alert_messages(results).collect()
    assert [(a.district, a.fbiCrimes, a.percentage) for a in alerts] == [("1", 0, 50.0)]
    bad = sorted(r.msg_key for r in M.undecodable_messages(results).collect())
    assert bad == ["2", "k4"]


def test_only_single_well_formed_objects_decode(spark):
    good = {'{"TotalCrimes":3}': 3, '{"TotalCrimes":"3"}': 3, '{"TotalCrimes":3.0}': 3, ' {"Other":[1]} ': 0, "{}": 0}
    bad = ['{"TotalCrimes":3} x', '{"TotalCrimes":3}{"TotalCrimes":4}', '{"TotalCrimes":3},{"TotalCrimes":4}',
           "{'TotalCrimes':3}", "[1]", "3", "", " ", '{"TotalCrimes":3', "null"]
    results = _results(spark, [("stats-out", v, v) for v in [*good, *bad]])
    assert {r.msg_key: r.TotalCrimes for r in M.decode_stat_messages(results).collect()} == good
    assert sorted(r.msg_key for r in M.undecodable_messages(results).collect()) == sorted(bad)


def test_latest_stats_applies_tombstones_and_ignores_malformed_winners(spark):
    v = '{{"Month":"2001-01","District":"1","PrimaryDescription":"X","TotalCrimes":{}}}'
    rows = [
        ("stats-out", "a", v.format(1)), ("stats-out", "a", v.format(2)),
        ("stats-out", "b", v.format(5)), ("stats-out", "b", None),
        ("stats-out", "c", v.format(7)), ("stats-out", "c", '{"Month":'),
        ("stats-out", "d", None), ("stats-out", "d", v.format(9)),
    ]
    got = {r.msg_key: r.TotalCrimes for r in M.latest_stats(_results(spark, rows)).collect()}
    assert got == {"a": 2, "d": 9}


def test_reconciliation_statuses(spark):
    published = spark.createDataFrame(
        [("2001-01", "1", "X", 2, 0, 0, 1), ("2001-01", "1", "Y", 1, 0, 0, 0),
         ("2001-01", "2", "Z", 3, 0, 0, 0), ("2001-01", None, "Z", 3, 0, 0, 0)], STATS_SCHEMA)
    recomputed = spark.createDataFrame(
        [("2001-01", "1", "X", 2, 0, 0, 1), ("2001-01", "1", "Y", 2, 0, 0, 0),
         ("2001-03", "9", "Q", 1, 0, 0, 0)], STATS_SCHEMA)
    got = {(r.Month, r.District, r.PrimaryDescription): r.status
           for r in M.stats_reconciliation(published, recomputed).collect()}
    assert got == {("2001-01", "1", "Y"): "differs", ("2001-01", "2", "Z"): "extra",
                   ("2001-03", "9", "Q"): "missing"}


def test_kafka_records_carry_headers_when_present(spark):
    from blotter.streaming.jobs import kafka_records

    plain = spark.createDataFrame([("k", "v")], "msg_key string, msg_value string")
    assert kafka_records(plain).columns == ["key", "value"]
    with_headers = plain.select("*", F.array(F.struct(F.lit("record-timestamp").alias("key"),
                                                      F.encode(F.lit("1"), "UTF-8").alias("value")))
                                .alias("headers"))
    assert kafka_records(with_headers).columns == ["key", "value", "headers"]


def test_compaction_merges_later_messages(spark, data_dir, scratch):
    from blotter.plans import results

    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "result_messages.parquet"))
    middle = rows.agg(F.percentile_approx("ingest_time", 0.5)).first()[0]
    first, second = f"{scratch}/first", f"{scratch}/second"
    rows.where(F.col("ingest_time") <= middle).write.parquet(f"{first}/result_messages.parquet")
    rows.write.parquet(f"{second}/result_messages.parquet")
    results.output_topic_compaction(spark, first, f"{scratch}/out")
    for _ in range(2):  # the second time there is nothing new
        found = results.output_topic_compaction(spark, second, f"{scratch}/out")
        once = results.output_topic_compaction(spark, second)
        assert sorted_rows(found.drop("replaced")) == sorted_rows(once.drop("replaced"))
    assert 0 < found.count() < rows.count()
    for latest in (M.latest_stats, M.latest_alerts):
        assert sorted_rows(latest(found)) == sorted_rows(latest(rows))
    bad = spark.read.parquet(f"{scratch}/out/quarantine").drop("batch_id")
    assert sorted_rows(bad) == sorted_rows(M.undecodable_messages(rows))
