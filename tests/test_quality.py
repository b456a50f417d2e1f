import random

from pyspark.sql import functions as F

from blotter.operators.quality import (
    approx_distinct_ids_per_month, code_collisions, exact_quantiles, replayed_records,
)

from helpers import codes, topic


def test_exact_quantiles_match_the_definition(spark):
    rnd = random.Random(3)
    rows = []
    sizes = {"hot": 40_000, "small": 7, "one": 1, "hundred": 100, "ties": 500}
    for g, n in sizes.items():
        for _ in range(n):
            x = float(rnd.choice([1, 2, 3])) if g == "ties" else rnd.gauss(0, 1000)
            rows.append((g, x))
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.p50, r.p99) for r in exact_quantiles(
        df, "g", "x", {"p50": 0.5, "p99": 0.99}, accuracy=1000).collect()}
    for g in sizes:
        xs = [x for gg, x in rows if gg == g]
        # exact rank r = ceil(q * n) with integer arithmetic
        n = len(xs)
        s = sorted(xs)
        assert got[g][0] == s[(n + 1) // 2 - 1]
        assert got[g][1] == s[(99 * n + 99) // 100 - 1]


def test_approx_distinct_is_exact_for_small_months(spark):
    rnd = random.Random(5)
    rows = [("2020-01", str(rnd.randint(0, 700))) for _ in range(2000)]
    rows += [("2020-02", str(i)) for i in range(60_000)] + [("2020-02", "1")] * 10
    df = spark.createDataFrame(rows, "Month string, ID string")
    got = {r.Month: r for r in approx_distinct_ids_per_month(df).collect()}
    exact_small = len({i for m, i in rows if m == "2020-01"})
    assert abs(got["2020-01"].approx_distinct_ids - exact_small) <= 1
    assert abs(got["2020-02"].approx_distinct_ids - 60_000) <= 0.05 * 60_000
    assert got["2020-02"].reports == 60_010


def test_code_collisions_report_the_winning_line(spark):
    table = codes(spark, [(2, "110", "OLD", "A", "N"), (5, "0110", "NEW", "B", "I"),
                          (7, "0111", "ONLY", "C", "N")])
    got = code_collisions(table).collect()
    assert [(r.code, r.lines, r.winning_line, r.primary_description, r.index_code) for r in got] == [
        ("0110", 2, 5, "NEW", "I")]


def test_replayed_records(spark):
    recs = topic(spark, ["a", "b", "c"])
    twice = recs.unionByName(recs.where(F.col("topic_offset") == 1))
    got = replayed_records(twice).collect()
    assert [(r.topic_offset, r.copies) for r in got] == [(1, 2)]


def test_approx_distinct_ids_on_the_report_tables(spark, data_dir):
    import os

    from blotter.plans.inputs import incidents
    from blotter.plans.reports import approx_distinct_ids_per_month as job

    folder = os.path.join(data_dir, "sf0.01")
    exact = {r.Month: (r.n, r.d) for r in incidents(spark, folder).groupBy("Month").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("ID").alias("d")).collect()}
    got = {r.Month: r for r in job(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, (n, d) in exact.items():
        assert got[month].reports == n
        tolerance = 1 if d < 1000 else 0.05 * d
        assert abs(got[month].approx_distinct_ids - d) <= tolerance


def test_exact_quantiles_stay_exact_with_a_coarse_sketch(spark):
    # A coarse sketch brackets loosely (or misses); the answer must not change.
    rnd = random.Random(17)
    rows = [("g", float(rnd.choice([0, 0, 0, 1, 5, 5, 9, 100]))) for _ in range(3000)]
    rows += [("h", float(v)) for v in range(10)]
    df = spark.createDataFrame(rows, "g string, x double")
    for accuracy in (4, 50, 10_000):
        got = {r.g: (r.p50, r.p99) for r in exact_quantiles(
            df, "g", "x", {"p50": 0.5, "p99": 0.99}, accuracy=accuracy).collect()}
        for g in ("g", "h"):
            s = sorted(x for gg, x in rows if gg == g)
            n = len(s)
            assert got[g] == (s[(n + 1) // 2 - 1], s[(99 * n + 99) // 100 - 1]), accuracy
