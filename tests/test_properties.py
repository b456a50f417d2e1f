"""Properties: the intake rule on generated lines, totals, row counts and
independence from partitioning."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.operators import stats as S
from blotter.operators.enrich import enrich
from blotter.operators.parsing import parse_lines
from blotter.plans.inputs import RECORD_COLUMNS, codes, incidents, report_messages
from blotter.schemas import TOPIC_RECORD

from helpers import sorted_rows

LINES = st.lists(st.text(alphabet=',"\r ab1.TtRrUuEe-:Z', max_size=24), min_size=1, max_size=40)


def _python_rule(line):
    fields = line.rstrip(",").split(",")
    if len(fields) < 6:
        return None

    def flag(s):
        return s.lower() == "true"

    return (fields[0], fields[1], fields[2], flag(fields[3]), flag(fields[4]), fields[5])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_acceptance_rule_on_generated_lines(spark, lines):
    rows = [(i, 0, None, line, None) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, TOPIC_RECORD)
    got = {r.topic_offset: (r.ID, r.Date, r.IUCR, r.Arrest, r.Domestic, r.District)
           for r in parse_lines(df, "msg_value", ["topic_offset"]).collect()}
    expected = {i: _python_rule(line) for i, line in enumerate(lines) if _python_rule(line)}
    assert got == expected


def _folder(data_dir):
    return os.path.join(data_dir, "odd")


def test_monthly_totals_sum_to_the_accepted_rows(spark, data_dir):
    inc = incidents(spark, _folder(data_dir))
    total = S.monthly_stats(inc).agg(F.sum("TotalCrimes")).first()[0]
    assert total == inc.count()
    assert S.district_totals(inc).agg(F.sum("TotalCrimes")).first()[0] == total


def test_enrichment_keeps_every_row(spark, data_dir):
    folder = _folder(data_dir)
    parsed = parse_lines(report_messages(spark, folder), "msg_value", RECORD_COLUMNS)
    assert enrich(parsed, codes(spark, folder)).count() == parsed.count()


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = _folder(data_dir)
    lookup = codes(spark, folder)
    results = []
    for n in (1, 7):
        records = report_messages(spark, folder).repartition(n)
        inc = enrich(parse_lines(records, "msg_value", RECORD_COLUMNS), lookup)
        results.append((sorted_rows(S.monthly_stats(inc)), sorted_rows(S.window_stats(inc))))
    assert results[0] == results[1]
