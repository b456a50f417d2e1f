"""Incoming report files: selection, header skipping, numbering, the lookup file."""

import datetime as dt
import os

import pytest
from pyspark.sql.utils import AnalysisException

from blotter.sources.codes import code_table, read_code_file
from blotter.schemas import FILE_LINE

from helpers import topic


def _lines(spark, files):
    t = dt.datetime(2020, 1, 1)
    rows = [(path, i + 1, line, t) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FILE_LINE)


def test_lookup_file_with_quotes(spark, scratch):
    path = os.path.join(scratch, "codes.csv")
    with open(path, "w", newline="") as fh:
        fh.write("IUCR,PRIMARY DESCRIPTION,SECONDARY DESCRIPTION,INDEX CODE\n")
        fh.write("110,HOMICIDE,FIRST DEGREE MURDER,I\r\n")
        fh.write('0915,MOTOR VEHICLE THEFT,"TRUCK, BUS, MOTOR HOME",I\n')
        fh.write("159,HARASSMENT,WITH FIREARM,\n")
        fh.write("1811,OTHER OFFENSE ,POSSESS,N\n")
    table = {r.code: r for r in code_table(read_code_file(spark, path)).collect()}
    assert table["0110"].primary_description == "HOMICIDE"
    assert table["0110"].index_code == "I"
    assert table["0915"].secondary_description == "TRUCK, BUS, MOTOR HOME"
    assert table["0159"].index_code == ""
    assert table["1811"].primary_description == "OTHER OFFENSE "


def test_lookup_file_must_exist(spark, scratch):
    with pytest.raises((AnalysisException, FileNotFoundError)):
        read_code_file(spark, os.path.join(scratch, "missing.csv")).collect()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_csv_parsing_of_lookup_lines_matches_the_table(spark, data_dir, scale):
    from blotter.sources.codes import parse_code_lines

    raw = spark.read.parquet(os.path.join(data_dir, scale, "offence_codes.parquet"))
    cols = ["line_no", "code", "primary_description", "secondary_description", "index_code"]
    parsed = parse_code_lines(raw.select("line_no", "line")).select(*cols)
    expected = raw.select(*cols).fillna("")
    assert sorted(parsed.collect()) == sorted(expected.collect())


def test_file_jobs_replace_an_earlier_run(spark, data_dir, scratch):
    from blotter.plans.files import monthly_stats_file_job, share_alert_file_job

    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "stats")
    first = sorted(monthly_stats_file_job(spark, folder, output=out).collect())
    second = sorted(monthly_stats_file_job(spark, folder, output=out).collect())
    assert first == second and len(first) > 0
    alerts = os.path.join(scratch, "alerts")
    assert sorted(share_alert_file_job(spark, folder, output=alerts).collect()) == sorted(
        share_alert_file_job(spark, folder, output=alerts).collect())


def test_command_line_runs_a_job(spark, data_dir, scratch):
    from blotter.plans.__main__ import main

    out = os.path.join(scratch, "district_totals")
    assert main(["district_totals", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["district_totals"]) == 1


@pytest.mark.parametrize("max_files", [1, None])
def test_streamed_files_are_split_and_lose_their_headers(spark, data_dir, scratch, max_files):
    from blotter.plans import streams

    lines = {f"part-{k}-0.csv": [f"{i},2001-0{k}-02T00:00:00Z,0110,True,False,1.0" for i in range(3000 * k)] for k in (1, 2)}
    for name, own in lines.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write("\n".join(["a,header,that,looks,like,a line", *own]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = streams.stream_file_monthly_stats(spark, os.path.join(data_dir, "sf0.001"), scratch, max_files=max_files)
        assert sorted((r.Month, r.TotalCrimes) for r in got.collect()) == [("2001-01", 3000), ("2001-02", 6000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_only_lost_lines_are_sent_again(spark, scratch, monkeypatch):
    from blotter.plans import resend

    monkeypatch.setattr(resend, "_COPIES", 3)
    lines = ["a"] * 9 + ["A", "a ", "a\r", "", "", "b", "b"]
    there = ["a", "", "b", "b", "b", "other", None]
    sent = spark.createDataFrame([(x,) for x in lines], "line string")
    topic(spark, there).write.parquet(f"{scratch}/topic")
    found = resend.resend_missing_lines(sent, f"{scratch}/topic", f"{scratch}/missing")
    assert {r.line: (r.sent, r.delivered, r.missing) for r in found.collect()} == {
        "a": (9, 1, 8), "A": (1, 0, 1), "a ": (1, 0, 1), "a\r": (1, 0, 1), "": (2, 1, 1)}
    assert {r.line: r.msg_key for r in found.collect()}["a"] == "97"
    rows = spark.read.parquet(f"{scratch}/topic").collect()
    assert sorted(r.topic_offset for r in rows) == list(range(len(there) + 12))
    assert sorted(r.msg_value for r in rows if r.topic_offset >= len(there)) == sorted(["a"] * 8 + ["A", "a ", "a\r", ""])
    assert resend.resend_missing_lines(sent, f"{scratch}/topic", f"{scratch}/again").isEmpty()
    assert spark.read.parquet(f"{scratch}/topic").count() == len(rows)
