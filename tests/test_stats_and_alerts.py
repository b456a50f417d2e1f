"""A made-up sample of two districts with statistics, windows and alerts worked out by hand."""

import datetime as dt

import pytest

from blotter.operators import alerts as A
from blotter.operators import changelog as C
from blotter.operators import stats as S
from blotter.operators.enrich import enrich
from blotter.operators.parsing import parse_lines
from blotter.plans.inputs import RECORD_COLUMNS
from blotter.session import use_utc
from blotter.sources.codes import code_table

from helpers import codes, sorted_rows, topic

# Date, offence code, arrest, domestic, district; in order of arrival.
SAMPLE = [
    ("2012-05-04", "0610", True, False, "4.0"),
    ("2012-05-05", "1310", False, False, "4.0"),
    ("2012-05-05", "0910", False, False, "22.0"),
    ("2012-05-06", "1310", False, True, "4.0"),
    ("2012-05-08", "0610", False, False, "4.0"),
    ("2012-05-09", "7777", True, False, "22.0"),
    ("2012-05-09", "1320", False, False, "22.0"),
    ("2012-05-11", "0910", True, False, "4.0"),
    ("2012-05-12", "0610", False, False, "22.0"),
    ("2012-05-12", "1310", False, False, "22.0"),
    ("2012-05-14", "0620", True, False, "22.0"),
    ("2012-06-01", "1310", False, False, "4.0"),
]
LOOKUP = [
    (2, "610", "BURGLARY", "FORCED", "I"),
    (3, "620", "BURGLARY", "UNLAWFUL", "I"),
    (4, "910", "VEHICLE THEFT", "CAR", "I"),
    (5, "1310", "DAMAGE", "PROPERTY", "N"),
    (6, "1320", "DAMAGE", "VEHICLE", "N"),
]


@pytest.fixture(scope="module")
def incidents(spark):
    use_utc(spark)
    lines = [f"{i},{date}T09:00:00.000Z,{code},{arrest},{domestic},{district}"
             for i, (date, code, arrest, domestic, district) in enumerate(SAMPLE)]
    # Sent one hour apart from 2012-05-20, all inside one ingestion-time window.
    records = topic(spark, lines, dt.datetime(2012, 5, 20), dt.timedelta(hours=1))
    parsed = parse_lines(records, "msg_value", RECORD_COLUMNS)
    return enrich(parsed, code_table(codes(spark, LOOKUP))).cache()


def test_monthly_stats(incidents):
    got = sorted_rows(S.monthly_stats(incidents))
    assert got == [
        ("2012-05", "22.0", "BURGLARY", 2, 1, 0, 2),
        ("2012-05", "22.0", "DAMAGE", 2, 0, 0, 0),
        ("2012-05", "22.0", "UNKNOWN", 1, 1, 0, 0),
        ("2012-05", "22.0", "VEHICLE THEFT", 1, 0, 0, 1),
        ("2012-05", "4.0", "BURGLARY", 2, 1, 0, 2),
        ("2012-05", "4.0", "DAMAGE", 2, 0, 1, 0),
        ("2012-05", "4.0", "VEHICLE THEFT", 1, 1, 0, 1),
        ("2012-06", "4.0", "DAMAGE", 1, 0, 0, 0),
    ]


def test_final_alerts(incidents):
    got = sorted_rows(A.share_alerts(S.window_stats(incidents)))
    assert [(s, e, d, f, t) for s, e, d, f, t, _ in got] == [
        ("2012-05-03T00:00:00Z", "2012-05-10T00:00:00Z", "4.0", 2, 4),
        ("2012-05-10T00:00:00Z", "2012-05-17T00:00:00Z", "22.0", 2, 3),
        ("2012-05-10T00:00:00Z", "2012-05-17T00:00:00Z", "4.0", 1, 1),
    ]
    assert got[1][5] == 2 / 3 * 100


def test_running_alerts(incidents):
    runs = {}
    for r in sorted(C.running_alerts(incidents).collect(), key=lambda r: r.topic_offset):
        runs.setdefault((r.start[:10], r.district), []).append((r.fbiCrimes, r.totalCrimes))
    assert runs == {
        ("2012-05-03", "4.0"): [(1, 1), (1, 2), (2, 4)],
        ("2012-05-03", "22.0"): [(1, 1), (1, 2)],
        ("2012-05-10", "4.0"): [(1, 1)],
        ("2012-05-10", "22.0"): [(1, 1), (1, 2), (2, 3)],
    }


def test_ingestion_time_windows(incidents):
    got = sorted_rows(A.share_alerts(S.window_stats(incidents, "ingest_time")))
    assert [(r[0], r[2], r[3], r[4]) for r in got] == [("2012-05-17T00:00:00Z", "22.0", 3, 6),
                                                       ("2012-05-17T00:00:00Z", "4.0", 3, 6)]


def test_running_stats_end_in_monthly_stats(incidents):
    running = C.running_stats(incidents)
    last = C.latest_per_key(
        running.join(incidents.select("topic_partition", "topic_offset", "ingest_time"),
                     ["topic_partition", "topic_offset"]),
        S.MONTHLY_KEYS)
    cols = ["Month", "District", "PrimaryDescription", "TotalCrimes", "Arrests", "DomesticCrimes",
            "FBICrimes"]
    assert sorted_rows(last, cols) == sorted_rows(S.monthly_stats(incidents), cols)


def test_threshold_is_strict_and_unrounded(spark):
    windows = spark.createDataFrame(
        [("a", dt.datetime(2001, 1, 4), dt.datetime(2001, 1, 11), 5, 0, 0, 2),
         ("b", dt.datetime(2001, 1, 4), dt.datetime(2001, 1, 11), 25, 0, 0, 7),
         ("c", dt.datetime(2001, 1, 4), dt.datetime(2001, 1, 11), 1, 0, 0, 1)],
        "District string, window_start timestamp, window_end timestamp, TotalCrimes long, "
        "Arrests long, DomesticCrimes long, FBICrimes long")
    assert sorted(r.district for r in A.share_alerts(windows, 40).collect()) == ["c"]
    assert sorted(r.district for r in A.share_alerts(windows, 28).collect()) == ["a", "b", "c"]


def test_texts_group_exactly(spark):
    lines = [f"{i},2001-01-0{1 + i % 3}T00:00:00Z,{code},True,False,{district}"
             for i, (code, district) in enumerate([
                 ("0810", "8"), ("0810", "8.0"), ("0810", " 8.0"), ("0810", ",7.0"), ("0810", "8.0"),
                 ("1811", "8.0"), ("1812", "8.0")])]
    records = topic(spark, lines)
    lookup = codes(spark, [(2, "0810", "THEFT", "A", "I"), (3, "1811", "OTHER OFFENSE", "B", "N"),
                           (4, "1812", "OTHER OFFENSE ", "C", "N")])
    inc = enrich(parse_lines(records, "msg_value", RECORD_COLUMNS), code_table(lookup))
    got = {(r.District, r.PrimaryDescription): r.TotalCrimes for r in S.monthly_stats(inc).collect()}
    # ",7.0" makes the district field empty; an empty last field would be
    # dropped with the trailing comma and the line rejected.
    assert got == {("8", "THEFT"): 1, ("8.0", "THEFT"): 2, (" 8.0", "THEFT"): 1, ("", "THEFT"): 1,
                   ("8.0", "OTHER OFFENSE"): 1, ("8.0", "OTHER OFFENSE "): 1}
