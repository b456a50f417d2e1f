"""Edge lines through parsing, enrichment and the reject report."""

from blotter.operators.enrich import enrich
from blotter.operators.parsing import parse_lines, parsed_reports, rejected_lines
from blotter.sources.codes import code_table, code_table_four_fields

from helpers import codes, topic

T = "2001-01-01T00:00:00.000Z"
HEADER = "ID,Date,IUCR,Arrest,Domestic,District,ComArea,Latitude,Longitude"
EDGE_LINES = [
    f"1,{T},0110,True,False,1.0",
    f"2,{T},0110,True,False",
    f"3,{T},0110,True,False,,,",
    f"4,{T},0110,True,False,,7.0",
    f'5,{T},0110,True,False,""',
    f"6,{T},110,True,False,1.0",
    f"7,{T},0110,TRUE,yes,1.0",
    "8,,0110,True,False,1.0",
    "9,2001-01-01T00:00:00,0110,True,False,1.0",
    "10,2001-02-30T00:00:00Z,0110,True,False,1.0",
    "11,2001-01-31T23:30:00-06:00,0110,True,False,1.0",
    "12,2001-01-01T00:00Z,0110,True,False,1.0",
    f"13,{T},0915,True,False,1.0",
    HEADER,
    "",
    None,
]

LOOKUP = [
    (2, "110", "HOMICIDE", "FIRST DEGREE MURDER", "I"),
    (3, "0915", "MOTOR VEHICLE THEFT", '"TRUCK, BUS, MOTOR HOME"', "I"),
    (4, "12", "OTHER", "X", "N"),
]


def _lookup(spark):
    rows = [(n, c, p, s.strip('"'), i) for n, c, p, s, i in LOOKUP]
    df = codes(spark, rows)
    # The raw line keeps the quotes so that a naive split sees five fields.
    from pyspark.sql import functions as F
    return df.withColumn("line", F.when(F.col("code") == "0915",
                                        F.lit('0915,MOTOR VEHICLE THEFT,"TRUCK, BUS, MOTOR HOME",I'))
                         .otherwise(F.col("line")))


def test_acceptance_follows_field_count(spark):
    parsed = parsed_reports(topic(spark, EDGE_LINES))
    ids = sorted(r.ID for r in parsed.collect())
    assert ids == sorted(["1", "4", "5", "6", "7", "8", "9", "10", "11", "12", "13", "ID"])
    by_id = {r.ID: r for r in parsed.collect()}
    assert by_id["4"].District == ""
    assert by_id["5"].District == '""'
    assert by_id["7"].Arrest is True and by_id["7"].Domestic is False
    assert by_id["ID"].District == "District" and by_id["ID"].Arrest is False


def test_enrichment_of_edge_lines(spark):
    parsed = parse_lines(topic(spark, EDGE_LINES), "msg_value", ["topic_offset", "ingest_time"])
    rows = {r.ID: r for r in enrich(parsed, code_table(_lookup(spark))).collect()}
    assert rows["1"].PrimaryDescription == "HOMICIDE" and rows["1"].is_index is True
    assert rows["6"].PrimaryDescription == "UNKNOWN" and rows["6"].is_index is False
    for i in ("8", "9", "10"):
        assert rows[i].Month == "UNKNOWN" and rows[i].event_time is None
    assert rows["11"].Month == "2001-01"
    assert rows["12"].Month == "2001-01"
    assert rows["13"].is_index is True
    assert rows["ID"].Month == "UNKNOWN" and rows["ID"].PrimaryDescription == "UNKNOWN"


def test_naive_lookup_loses_quoted_lines(spark):
    parsed = parse_lines(topic(spark, EDGE_LINES), "msg_value", ["topic_offset", "ingest_time"])
    rows = {r.ID: r for r in enrich(parsed, code_table_four_fields(_lookup(spark))).collect()}
    assert rows["13"].PrimaryDescription == "UNKNOWN" and rows["13"].is_index is False
    assert rows["1"].PrimaryDescription == "HOMICIDE"


def test_reject_reasons(spark):
    got = {r.topic_offset: r.reason for r in rejected_lines(topic(spark, EDGE_LINES)).collect()}
    # offsets are positions in EDGE_LINES
    assert got == {1: "short line", 2: "short line", 8: "bad date", 9: "bad date",
                   13: "bad date", 14: "short line", 15: "null value"}


def test_lookup_padding_and_later_line_wins(spark):
    rows = [(2, "110", "OLD", "A", "N"), (3, "0110", "NEW", "B", "I"), (4, "12345", "LONG", "C", "N"),
            (5, "31A", "LETTER", "D", "N"), (6, "OTHER ", "TRAILING", "E", "i")]
    table = {r.code: r for r in code_table(codes(spark, rows)).collect()}
    assert table["0110"].primary_description == "NEW"
    assert set(table) == {"0110", "12345", "031A", "OTHER "}
    assert table["OTHER "].index_code == "i"


def _python_millis(line):
    """Epoch milliseconds of a line's date by the intake's date rule, computed
    with the standard library, or None."""
    import datetime as dt
    import re

    fields = line.rstrip(",").split(",")
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
                     r"(Z|[+-]\d{2}:\d{2})", fields[1])
    if not m:
        return None
    y, mo, d, h, mi, sec, frac, off = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(sec or 0),
                            int((frac or "").ljust(6, "0")[:6]))
    except ValueError:
        return None
    if off == "Z":
        shift = dt.timedelta(0)
    else:
        sign = 1 if off[0] == "+" else -1
        shift = sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    micros = (local - shift - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    return micros // 1000


def test_timestamp_headers_hold_epoch_millis(spark, data_dir):
    import os

    from blotter.plans.reports import timestamp_header_records

    folder = os.path.join(data_dir, "odd")
    got = timestamp_header_records(spark, folder).collect()
    accepted = parsed_reports(spark.read.parquet(f"{folder}/report_messages.parquet")).count()
    assert len(got) == accepted
    for r in got:
        ms = _python_millis(r.msg_value)
        if ms is None:
            assert r.headers == []
        else:
            assert [(h.key, bytes(h.value)) for h in r.headers] == [
                ("record-timestamp", str(ms).encode("utf-8"))]
    assert any(r.headers for r in got) and any(not r.headers for r in got)


def test_kafka_rows_become_topic_records(spark):
    import datetime as dt

    from blotter.sources.topic import topic_records

    # Rows shaped like the Kafka source's output, made up for the test.
    raw = spark.createDataFrame(
        [(b"k1", "1,2001-01-01T00:00:00Z,0110,True,False,1.0".encode(), "in", 0, 7, dt.datetime(2001, 1, 1)),
         (None, None, "in", 1, 3, dt.datetime(2001, 1, 2))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    recs = topic_records(raw)
    assert recs.columns == ["topic_offset", "topic_partition", "msg_key", "msg_value", "ingest_time"]
    rows = sorted(recs.collect(), key=lambda r: r.topic_partition)
    assert rows[0].msg_key == "k1" and rows[0].msg_value.startswith("1,2001")
    assert rows[1].msg_value is None
    assert [r.topic_offset for r in parsed_reports(recs).collect()] == [7]
