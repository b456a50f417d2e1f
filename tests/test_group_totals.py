"""Statistics that change by differences: corrections, and a start from existing files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import streams
from blotter.schemas import FILE_LINE, TOPIC_RECORD
from blotter.sources.codes import code_table
from blotter.streaming import after_history as AH
from blotter.streaming import corrected_stats as CS
from blotter.streaming import incident_table as IT
from blotter.streaming.sinks import read_batches

from helpers import codes, sorted_rows, topic

LOOKUP = [(2, "110", "HOMICIDE", "A", "I"), (3, "0810", "THEFT", "B", "N"), (4, "486", "A_1", "C", "N"),
          (5, "487", "A", "D", "N")]


def _line(name, code, district, month="01"):
    return f"{name},2001-{month}-05T00:00:00.000Z,{code},True,False,{district},,"


def _count(spark, lines, output, number, start):
    records = topic(spark, lines, dt.datetime(2001, 1, 1) + dt.timedelta(days=start)).withColumn(
        "topic_offset", F.col("topic_offset") + 100 * start)
    CS.count_versions(IT.report_versions(records, code_table(codes(spark, LOOKUP))), output, number)


def _messages(spark, output, number):
    rows = spark.read.parquet(f"{output}/messages/batch_id={number}").collect()
    return {r.msg_key: r.msg_value for r in rows}


def test_a_correction_moves_its_report(spark, scratch):
    first = [_line("a", "0110", "1"), _line("b", "0110", "1"), _line("", "0810", "2"), "short,line", None]
    _count(spark, first, scratch, 0, 1)
    stats = {("2001-01", "1", "HOMICIDE"): (2, 2, 0, 2, 0), ("2001-01", "2", "THEFT"): (1, 1, 0, 0, 0)}

    def found():
        return {tuple(r)[:3]: tuple(r)[3:] for r in CS.read_corrected_stats(spark, scratch).collect()}

    assert found() == stats
    second = [_line("", "0110", "1"), _line("c", "0810", "3")]
    stats |= {("2001-01", "1", "HOMICIDE"): (3, 3, 0, 3, 0), ("2001-01", "2", "THEFT"): (0, 0, 0, 0, 1),
              ("2001-01", "3", "THEFT"): (1, 1, 0, 0, 0)}
    for _ in range(2):  # the second time as a repeated batch
        _count(spark, second, scratch, 1, 2)
        assert found() == stats
        sent = _messages(spark, scratch, 1)
        assert set(sent) == {"2001-01_HOMICIDE_1", "2001-01_THEFT_2", "2001-01_THEFT_3"}
        assert sent["2001-01_THEFT_2"] is None and '"TotalCrimes":3' in sent["2001-01_HOMICIDE_1"]
    # An old batch under a new number holds nothing new; an older version that comes late is withdrawn at once.
    _count(spark, first, scratch, 2, 1)
    assert found() == stats and _messages(spark, scratch, 2) == {}
    _count(spark, [_line("c", "0810", "9")], scratch, 3, 0)
    assert found() == stats | {("2001-01", "9", "THEFT"): (0, 0, 0, 0, 1)}
    assert _messages(spark, scratch, 3) == {}


def test_groups_that_share_a_key_are_not_deleted_together(spark, scratch):
    # Category "A_1" in district "x" and category "A" in district "1_x" have the same message key.
    _count(spark, [_line("a", "0486", "x"), _line("b", "0487", "1_x")], scratch, 0, 1)
    _count(spark, [_line("a", "0110", "x")], scratch, 1, 2)
    sent = _messages(spark, scratch, 1)
    assert '"District":"1_x"' in sent["2001-01_A_1_x"] and len(sent) == 2


@pytest.fixture()
def folder(spark, scratch):
    codes(spark, LOOKUP).write.parquet(f"{scratch}/offence_codes.parquet")
    names = ["ID,Date,IUCR,Arrest,Domestic,District,ComArea,Latitude,Longitude"] + [
        _line(i % 5, "0110", "1", f"{1 + i % 5:02d}") for i in range(8)]
    rows = [("incoming/part-0-a.csv", n + 1, line, dt.datetime(2001, 1, 1)) for n, line in enumerate(names)]
    spark.createDataFrame(rows, FILE_LINE).write.parquet(f"{scratch}/report_lines.parquet")
    return scratch


def _land(spark, folder, lines, start):
    rows = [(start + i, 0, None, line, dt.datetime(2001, 2, 1) + dt.timedelta(minutes=(start + i) * 7 % 60))
            for i, line in enumerate(lines)]
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("job", ["corrected_stats_service", "history_then_live_stats"])
def test_results_do_not_depend_on_batches_or_restarts(spark, folder, job):
    lines = [_line(i % 7, ["0110", "0810"][i % 2], i % 3, f"{1 + i % 5:02d}") for i in range(40)] + [None, "a,b"]
    run, source = getattr(streams, job), f"{folder}/in"
    for k in range(3):
        _land(spark, source, lines[k * 14:k * 14 + 14], k * 14)
        steps = run(spark, folder, source=source, glob="*.parquet", max_files=1, output=f"{folder}/steps")
    whole = run(spark, folder, source=source, glob="*.parquet", output=f"{folder}/whole")
    assert sorted_rows(steps) == sorted_rows(whole) != []
    total = sum(r.TotalCrimes for r in whole.collect())
    assert total == (7 if job == "corrected_stats_service" else
                     8 + len([x for x in lines[:40] if x not in {_line(i % 5, "0110", "1", f"{1 + i % 5:02d}") for i in range(8)}]))


def test_records_that_repeat_a_file_line_are_skipped(spark, folder):
    known, new = _line(0, "0110", "1"), _line(0, "0110", "1") + ","
    _land(spark, f"{folder}/in", [known, known, new, new], 0)
    kw = {"source": f"{folder}/in", "glob": "*.parquet", "output": f"{folder}/out"}
    got = {r.Month: (r.TotalCrimes, r.from_files) for r in streams.history_then_live_stats(spark, folder, **kw).collect()}
    assert got["2001-01"] == (4, 2) and sum(n for _, n in got.values()) == 8
    # A repeated batch isn't added again.
    batch = spark.createDataFrame([(new,)], "msg_value string")
    AH.count_live(batch, code_table(codes(spark, LOOKUP)), f"{folder}/out", 0)
    assert {r.Month: r.TotalCrimes for r in AH.read_after_history(spark, f"{folder}/out").collect()}["2001-01"] == 4


def test_final_alerts_rewrite_only_windows_that_records_touch(spark, folder):
    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(f"{folder}/out/windows") for f in names if f.endswith(".parquet")}

    source, seen = f"{folder}/in", []
    kw = {"source": source, "glob": "*.parquet", "output": f"{folder}/out"}
    # A week's allowance keeps both windows open; later batches touch only the second one.
    days = [["05", "12"], ["12"], ["12"], ["12"]]
    for k, dates in enumerate(days):
        _land(spark, source, [f"{k},2001-01-{day}T00:00:00Z,0110,True,False,1" for day in dates], k * 10)
        accounts = streams.bounded_window_alerts(spark, folder, **kw)
        seen.append(files())
    assert {r.start[:10]: (r.totalCrimes, r.kept) for r in accounts.collect()} == {
        "2001-01-04": (1, True), "2001-01-11": (4, True)}
    first = {f for f in seen[1] if "end_day=2001-01-11" in f}
    assert first and first <= seen[3]
    assert {f for f in seen[1] if "end_day=2001-01-18" in f}.isdisjoint(seen[3])
    assert read_batches(spark, f"{folder}/out/closed") is not None
