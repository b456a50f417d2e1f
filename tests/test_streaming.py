"""Streaming jobs give the batch results whatever the micro-batch boundaries."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from blotter.operators import alerts as A
from blotter.operators import changelog as C
from blotter.operators import stats as S
from blotter.operators.enrich import enrich
from blotter.operators.parsing import parse_lines, rejected_lines
from blotter.plans import streams
from blotter.plans.inputs import RECORD_COLUMNS
from blotter.schemas import TOPIC_RECORD
from blotter.sources.codes import code_table
from blotter.sources.topic import stream_landed_topic
from blotter.streaming import jobs as J
from blotter.streaming.jobs import merge_changed_groups

from helpers import codes, sorted_rows, topic

LOOKUP = [(2, "110", "HOMICIDE", "A", "I"), (3, "0810", "THEFT", "B", "I"),
          (4, "1120", "DECEPTIVE PRACTICE", "C", "N"), (5, "486", "BATTERY", "D", "N")]


def _records(n=400, seed=11):
    rnd = random.Random(seed)
    start = dt.datetime(2001, 1, 1)
    rows = []
    for i in range(n):
        ingest = start + dt.timedelta(hours=i * 2)
        lag = dt.timedelta(hours=rnd.randint(0, 30))
        if rnd.random() < 0.08:
            lag = dt.timedelta(days=rnd.randint(8, 40))  # late record
        event = ingest - lag
        date = event.strftime("%Y-%m-%dT%H:%M:%S.000Z")
        if rnd.random() < 0.05:
            date = "2001-02-30T00:00:00Z"
        code = rnd.choice(["0110", "0810", "1120", "0486", "9999"])
        district = rnd.choice(["1.0", "2.0", "2", "16.0"])
        line = f"{i},{date},{code},{rnd.choice(['True', 'False'])},{rnd.choice(['true', 'FALSE'])},{district},,"
        if rnd.random() < 0.03:
            line = "short,line"
        if rnd.random() < 0.02:
            line = None
        rows.append((i, 0, None, line, ingest))
    rows += [r for r in rows[100:104]]  # records landed twice
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    codes(spark, LOOKUP).write.parquet(os.path.join(folder, "offence_codes.parquet"))
    return folder


def _deliver(spark, rows, folder, slices):
    ordered = sorted(rows, key=lambda r: (r[4], r[1], r[0]))
    size = -(-len(ordered) // slices)
    for k in range(slices):
        part = ordered[k * size:(k + 1) * size]
        spark.createDataFrame(part, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(folder)


def _incidents(spark, rows):
    recs = spark.createDataFrame(rows, TOPIC_RECORD)
    return recs, enrich(parse_lines(recs, "msg_value", RECORD_COLUMNS), code_table(codes(spark, LOOKUP)))


@pytest.mark.parametrize("slices", [1, 3])
def test_per_record_streams_equal_batch(spark, tables, scratch, slices):
    rows = _records()
    src = os.path.join(scratch, "in")
    _deliver(spark, rows, src, slices)
    _, inc = _incidents(spark, rows)
    kw = {"source": src, "glob": "*.parquet", "max_files": 1}
    got = streams.stream_running_stats(spark, tables, output=os.path.join(scratch, "s"), **kw)
    assert sorted_rows(got) == sorted_rows(C.running_stats(inc))
    got = streams.stream_running_alerts(spark, tables, output=os.path.join(scratch, "a"), **kw)
    assert sorted_rows(got) == sorted_rows(C.running_alerts(inc))


def _unsorted(spark, rows, folder):
    """Files that each hold records of all times, some of them delivered twice."""
    for k in range(3):
        spark.createDataFrame(rows[k::3] + rows[:2], TOPIC_RECORD).coalesce(1).write.mode("append").parquet(folder)


def test_per_record_rows_do_not_depend_on_batches_of_unsorted_files(spark, tables, scratch):
    rows = [(o, o % 2, k, v, t) for o, _, k, v, t in _records(seed=3)]
    src = os.path.join(scratch, "in")
    _unsorted(spark, rows, src)
    _, inc = _incidents(spark, rows + rows[:2] * 3)
    changes = {}
    for files in (1, None):
        kw = {"source": src, "glob": "*.parquet", "max_files": files}
        got = streams.stream_running_stats(spark, tables, output=os.path.join(scratch, f"s{files}"), **kw)
        assert sorted_rows(got) == sorted_rows(C.running_stats(inc))
        changes[files] = streams.alert_state_service(spark, tables, output=os.path.join(scratch, f"a{files}"), **kw)
    assert sorted_rows(changes[1]) == sorted_rows(changes[None])
    alerting = {(r.topic_partition, r.topic_offset) for r in C.running_alerts(inc).collect()}
    assert {(r.topic_partition, r.topic_offset) for r in changes[1].where("action = 'raised'").collect()} <= alerting
    last = {}
    for r in sorted(changes[1].collect(), key=lambda r: r.topic_offset):
        assert r.action == ("cleared" if last.get((r.district, r.start)) == "raised" else "raised")
        last[r.district, r.start] = r.action
    assert {k for k, action in last.items() if action == "raised"} == {
        (r.district, r.start) for r in A.share_alerts(S.window_stats(inc)).collect()}


def test_records_wait_for_partitions_that_are_behind(spark, scratch):
    from blotter.streaming.arrivals import release
    from blotter.streaming.per_record import RecordUpdates, count_records
    from blotter.streaming.sinks import write_batch

    def record(minute, partition, offset):
        return ("a", dt.datetime(2001, 1, 1) + dt.timedelta(minutes=minute), partition, offset, True)

    schema = "k string, ingest_time timestamp, topic_partition int, topic_offset long, flag boolean"
    batches = [[record(0, 0, 0), record(30, 0, 1)], [record(10, 1, 0), record(20, 1, 1)], [record(25, 1, 2)],
               [record(200, 0, 2)], []]
    seen = []

    def step(ready, number):
        updates = RecordUpdates(ready, ["k"], {"flag": "flags"}, "n")
        for _ in range(2):  # an interrupted release is counted again
            rows = count_records(updates, ready, f"{scratch}/totals", number).collect()
        seen.append(sorted((r.n, r.topic_partition, r.topic_offset) for r in rows))

    for number, rows in enumerate(batches):
        write_batch(spark.createDataFrame(rows, schema), f"{scratch}/landed", number)
        for _ in range(2):  # a replayed batch releases nothing twice
            release(spark, scratch, step, number, dt.timedelta(hours=1))
    release(spark, scratch, step, len(batches) - 1, None)
    assert [s for s in seen if s] == [
        [(1, 0, 0)], [(2, 1, 0)], [(3, 1, 1)], [(4, 1, 2), (5, 0, 1)], [(6, 0, 2)]]


@pytest.mark.parametrize("slices", [1, 4, None], ids=["one file", "in order", "unsorted"])
def test_final_alerts_stream_equals_batch(spark, tables, scratch, slices):
    rows = _records(seed=5)
    src = os.path.join(scratch, "in")
    if slices:
        _deliver(spark, rows, src, slices)
    else:
        _unsorted(spark, rows, src)
        rows = rows + rows[:2] * 3
    _, inc = _incidents(spark, rows)
    got = streams.stream_final_alerts(spark, tables, source=src, glob="*.parquet", max_files=1,
                                      output=os.path.join(scratch, "out"))
    expected = C.closed_window_alerts(inc)
    assert sorted_rows(got) == sorted_rows(expected)
    assert C.mark_late(inc).where("late").count() > 0


def test_restart_continues_the_counts(spark, tables, scratch):
    rows = sorted(_records(seed=8), key=lambda r: r[4])
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    half = len(rows) // 2
    _deliver(spark, rows[:half], src, 2)
    streams.monthly_stats_stream_job(spark, tables, source=src, glob="*.parquet", max_files=1, output=out)
    _deliver(spark, rows[half:], src, 2)
    got = streams.monthly_stats_stream_job(spark, tables, source=src, glob="*.parquet", max_files=1,
                                           output=out)
    _, inc = _incidents(spark, rows)
    assert sorted_rows(got) == sorted_rows(S.monthly_stats(inc), list(got.columns))


def test_early_alerts_end_in_final_alerts_or_stale_windows(spark, tables, scratch):
    rows = _records(seed=9)
    src = os.path.join(scratch, "in")
    _deliver(spark, rows, src, 3)
    _, inc = _incidents(spark, rows)
    got = {(r.district, r.start): r for r in streams.stream_early_alerts(
        spark, tables, source=src, glob="*.parquet", max_files=1,
        output=os.path.join(scratch, "out")).collect()}
    final = {(r.district, r.start): r for r in A.share_alerts(S.window_stats(inc)).collect()}
    assert set(final) <= set(got)
    for key, row in final.items():
        assert got[key] == row
    ever = {(r.district, r.start) for r in C.running_alerts(inc).collect()}
    assert set(got) - set(final) <= ever


def test_rejects_stream_keeps_running_past_null_values(spark, tables, scratch):
    rows = _records(seed=13)
    src = os.path.join(scratch, "in")
    _deliver(spark, rows, src, 2)
    got = streams.stream_rejects(spark, tables, source=src, glob="*.parquet", max_files=1,
                                 output=os.path.join(scratch, "out"))
    recs = spark.createDataFrame(rows, TOPIC_RECORD)
    assert sorted_rows(got) == sorted_rows(rejected_lines(recs))
    assert got.where(F.col("reason") == "null value").count() > 0


def schema_cols(schema):
    return [part.split()[0] for part in schema.split(",")]


def test_upsert_replay_leaves_the_table_unchanged(spark, scratch):
    schema = ("Month string, District string, PrimaryDescription string, TotalCrimes long, "
              "Arrests long, DomesticCrimes long, FBICrimes long")
    table = os.path.join(scratch, "table")
    first = spark.createDataFrame([("2001-01", "1", "X", 1, 0, 0, 1), ("2001-02", "1", "X", 2, 0, 0, 0),
                                   ("2001-02", "1", None, 1, 0, 0, 0)], schema)
    second = spark.createDataFrame([("2001-02", "1", "X", 3, 1, 0, 0), ("2001-02", "1", None, 2, 0, 0, 0)],
                                   schema)
    merge_changed_groups(first, table, f"{scratch}/merged", 0)
    merge_changed_groups(second, table, f"{scratch}/merged", 1)
    once = sorted_rows(spark.read.schema(schema).parquet(table), schema_cols(schema))
    merge_changed_groups(second, table, f"{scratch}/merged", 1)
    twice = sorted_rows(spark.read.schema(schema).parquet(table), schema_cols(schema))
    assert once == twice
    assert set(once) == {("2001-01", "1", "X", 1, 0, 0, 1), ("2001-02", "1", "X", 3, 1, 0, 0),
                         ("2001-02", "1", None, 2, 0, 0, 0)}


def test_replay_restores_a_month_lost_in_an_interrupted_upsert(spark, scratch):
    schema = ("Month string, District string, PrimaryDescription string, TotalCrimes long, "
              "Arrests long, DomesticCrimes long, FBICrimes long")
    table = os.path.join(scratch, "table")
    first = spark.createDataFrame([("2001-02", "1", "X", 1, 0, 0, 1), ("2001-02", "2", "Y", 2, 0, 0, 0)], schema)
    second = spark.createDataFrame([("2001-02", "1", "X", 3, 1, 0, 1)], schema)
    merge_changed_groups(first, table, f"{scratch}/merged", 0)
    merge_changed_groups(second, table, f"{scratch}/merged", 1)
    # As if the job had stopped after the month's old files were gone.
    second.limit(0).write.mode("overwrite").partitionBy("Month").parquet(table)
    merge_changed_groups(second, table, f"{scratch}/merged", 1)
    got = spark.read.schema(schema).parquet(table)
    assert sorted_rows(got, schema_cols(schema)) == [("2001-02", "1", "X", 3, 1, 0, 1), ("2001-02", "2", "Y", 2, 0, 0, 0)]


@pytest.mark.parametrize("emit", ["final", "record"])
def test_application_emit_modes(spark, tables, scratch, emit):
    from blotter.streaming.app import LANDED, start_app
    from blotter.streaming.final_alerts import emitted_final_alerts

    rows = _records(seed=21)
    src = os.path.join(scratch, "in")
    _deliver(spark, rows, src, 2)
    _, inc = _incidents(spark, rows)
    out = os.path.join(scratch, "app")
    queries = start_app(spark, LANDED, src, f"{out}/stats", f"{out}/alerts",
                        os.path.join(tables, "offence_codes.parquet"), 7, 40.0,
                        state=f"{out}/state", available_now=True, emit=emit)
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None
    if emit == "final":
        got = emitted_final_alerts(spark, f"{out}/alerts")
        assert sorted_rows(got) == sorted_rows(C.closed_window_alerts(inc))
    else:
        got = spark.read.parquet(f"{out}/alerts/updates").drop("batch_id")
        assert sorted_rows(got) == sorted_rows(C.running_alerts(inc))


def test_window_state_can_be_bounded_by_a_watermark(spark, tables, scratch):
    from blotter.streaming.jobs import current_windows, start_window_stats

    rows = _records(seed=4)
    src = os.path.join(scratch, "in")
    _deliver(spark, rows, src, 3)
    _, inc = _incidents(spark, rows)
    out = os.path.join(scratch, "out")
    records = stream_landed_topic(spark, src, "*.parquet", 1)
    query = start_window_stats(records, code_table(codes(spark, LOOKUP)), out, f"{out}/cp",
                               available_now=True, lateness="1 day")
    query.awaitTermination()
    got = {(r.District, r.window_start): r.TotalCrimes for r in current_windows(spark, out).collect()}
    full = {(r.District, r.window_start): r.TotalCrimes for r in S.window_stats(inc).collect()}
    # Late records may be dropped, never added.
    assert set(got) <= set(full)
    assert all(got[k] <= full[k] for k in got)
    assert sum(got.values()) < sum(full.values())


def test_application_checks_its_arguments(capsys):
    from blotter.streaming.app import main

    assert main(["localhost:9092", "in", "out"]) == 1
    assert "usage" in capsys.readouterr().err


@pytest.mark.parametrize("allowance", ["36500 days", "1 day"])
def test_per_record_alert_state_can_expire(spark, tables, scratch, allowance):
    from blotter.streaming.per_record import running_alerts_stream, start_per_record

    rows = _records(seed=6)
    src = os.path.join(scratch, "in")
    _deliver(spark, rows, src, 3)
    _, inc = _incidents(spark, rows)
    out = os.path.join(scratch, "out")
    updates = running_alerts_stream(stream_landed_topic(spark, src, "*.parquet", 1),
                                    code_table(codes(spark, LOOKUP)), expire_after=allowance)
    query = start_per_record(updates, f"{out}/alerts", f"{out}/cp", available_now=True)
    query.awaitTermination()
    assert query.exception() is None
    got = spark.read.parquet(f"{out}/alerts").drop("batch_id")
    expected = C.running_alerts(inc)
    if allowance == "36500 days":
        assert sorted_rows(got) == sorted_rows(expected)
    else:
        assert got.count() <= expected.count()


def test_late_records_do_not_restart_an_expired_window(spark, scratch):
    from blotter.streaming.per_record import running_alerts_stream, start_per_record

    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    start = dt.datetime(2001, 3, 1)
    batches = [[("2001-02-20", "1120")] * 10 + [("2001-03-20", "1120")], [("2001-03-21", "1120")],
               [("2001-02-20", "0110"), ("2001-03-29", "0110")]]
    n = 0
    for batch in batches:
        rows = [(n + i, 0, None, f"{i},{day}T00:00:00Z,{code},True,False,1.0", start + dt.timedelta(hours=n + i))
                for i, (day, code) in enumerate(batch)]
        n += len(rows)
        spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(src)
    updates = running_alerts_stream(stream_landed_topic(spark, src, "*.parquet", 1),
                                    code_table(codes(spark, LOOKUP)), expire_after="1 day")
    start_per_record(updates, f"{out}/alerts", f"{out}/cp", available_now=True).awaitTermination()
    got = [(r.start, r.fbiCrimes, r.totalCrimes) for r in spark.read.parquet(f"{out}/alerts").collect()]
    assert got == [("2001-03-29T00:00:00Z", 1, 1)]


def test_streams_read_files_with_old_modification_times(spark, tables, scratch):
    rows = _records(seed=9)
    src = os.path.join(scratch, "in")
    _deliver(spark, rows, src, 2)
    oldest = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))[0]
    month_ago = os.path.getmtime(os.path.join(src, oldest)) - 30 * 86400
    os.utime(os.path.join(src, oldest), (month_ago, month_ago))
    got = streams.monthly_stats_stream_job(spark, tables, source=src, glob="*.parquet", max_files=1,
                                           output=os.path.join(scratch, "out"))
    _, inc = _incidents(spark, rows)
    assert sorted_rows(got) == sorted_rows(S.monthly_stats(inc), list(got.columns))


def test_groups_that_share_a_message_key_both_stay(spark, scratch):
    lookup = codes(spark, [(2, "0110", "A", "x", "I"), (3, "0810", "A_B", "x", "I")])
    lines = ["1,2001-01-02T00:00:00Z,0110,True,False,B_C", "2,2001-01-02T00:00:00Z,0810,True,False,C"]
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    topic(spark, lines).write.parquet(src)
    J.start_monthly_stats(stream_landed_topic(spark, src), code_table(lookup), out, f"{out}/cp",
                          available_now=True).awaitTermination()
    got = {(r.PrimaryDescription, r.District): r.TotalCrimes for r in J.current_stats(spark, out).collect()}
    assert got == {("A", "B_C"): 1, ("A_B", "C"): 1}


@pytest.mark.parametrize("modes", [("final", "ingset"), ("recrod", "event"), ("batch", "evnt")])
def test_unsupported_modes_raise(modes):
    from blotter.streaming.app import main

    with pytest.raises(ValueError):
        main(["landed", "in", "out", "alerts", "codes.csv", "7", "40", *modes])


def test_incident_table_ignores_replayed_batches(spark, scratch):
    from blotter.streaming.incident_table import VALUES, merge_reports

    schema = ("ID string, ingest_time timestamp, topic_partition int, topic_offset long, IUCR string, Arrest boolean, "
              "Domestic boolean, District string, PrimaryDescription string, is_index boolean, event_time timestamp, "
              "Month string, id_bucket int")

    def record(name, offset, district):
        return (name, dt.datetime(2001, 1, 1) + dt.timedelta(minutes=offset), 0, offset, "0110", True, False, district, "A", True, None,
                "UNKNOWN", len(name) % 2)

    first = spark.createDataFrame([record("a", 0, "1"), record("a", 0, "1"), record("", 1, "1"), record("a", 2, "2")], schema)
    second = spark.createDataFrame([record("a", 3, None), record("bb", 4, "4")], schema)
    table, got = f"{scratch}/table", []
    for number, batch in [(0, first), (1, second), (1, second), (0, first)]:
        merge_reports(batch, table, f"{scratch}/merged", number)
        got.append(sorted_rows(spark.read.parquet(table), ["ID", "topic_offset", "District", "versions"]))
    assert got[0] == [("", 1, "1", 1), ("a", 2, "2", 2)]
    assert got[1] == got[2] == got[3] == [("", 1, "1", 1), ("a", 3, None, 3), ("bb", 4, "4", 1)]
    assert set(VALUES) < set(spark.read.parquet(table).columns)
    # An older version that arrives late counts, but doesn't replace the newer one.
    late = spark.createDataFrame([record("bb", 40_000, "9"), record("a", 1_000_000, "5")], schema).withColumn(
        "ingest_time", F.lit(dt.datetime(2000, 1, 1)))
    for number in (2, 2):
        merge_reports(late, table, f"{scratch}/merged", number)
        got = sorted_rows(spark.read.parquet(table), ["ID", "topic_offset", "District", "versions"])
        assert got == [("", 1, "1", 1), ("a", 3, None, 4), ("bb", 4, "4", 2)]


def test_incident_table_does_not_depend_on_batches_of_unsorted_files(spark, tables, scratch):
    rows = [(o, o % 2, k, v and v.replace(f"{o},", f"{o % 97},", 1), t) for o, _, k, v, t in _records(seed=2)]
    src = os.path.join(scratch, "in")
    _unsorted(spark, rows, src)
    got = [sorted_rows(streams.incident_table_merge(spark, tables, source=src, glob="*.parquet", max_files=files,
                                                    output=os.path.join(scratch, str(files)))) for files in (1, None)]
    assert got[0] == got[1] and 0 < len(got[0]) <= 97
    _, inc = _incidents(spark, rows)
    assert sum(r[-1] for r in got[0]) == inc.select("topic_partition", "topic_offset").distinct().count()
