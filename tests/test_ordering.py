"""Order-dependent helpers against brute force."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter.operators import ordering
from blotter.operators.ordering import chunk_for, max_before, running_sums


def _frame(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot group holds about a third of the rows; a null key is a group too
        key = "hot" if rnd.random() < 0.34 else rnd.choice(["a", "b", "c", None])
        t = dt.datetime(2020, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 20))
        rows.append((key, t, rnd.randint(0, 3), i, rnd.random() < 0.4, rnd.randint(0, 10**6)))
    rows += rows[:50]  # rows landed twice
    return spark.createDataFrame(
        rows, "k string, ingest_time timestamp, topic_partition int, topic_offset long, "
              "flag boolean, v long").repartition(5)


def test_running_sums_match_cumulative_sums(spark):
    df = _frame(spark)
    order = ["ingest_time", "topic_partition", "topic_offset"]
    # small chunks, so the hot group spans many of them
    out = running_sums(df, ["k"], {"n": F.lit(1), "f": F.col("flag").cast("int")},
                       chunk=chunk_for(df, 100)).toPandas()
    pdf = df.toPandas()
    pdf["kk"] = pdf["k"].fillna("<null>")
    pdf = pdf.sort_values(order, kind="mergesort")
    pdf["n"] = pdf.groupby("kk").cumcount() + 1
    pdf["f"] = pdf.groupby("kk")["flag"].cumsum().astype("int64")
    out["kk"] = out["k"].fillna("<null>")
    key = ["kk", *order, "n"]
    a = out.sort_values(key)[key + ["f"]].reset_index(drop=True)
    b = pdf.sort_values(key)[key + ["f"]].reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_max_before_is_the_maximum_of_earlier_rows(spark):
    df = _frame(spark).dropDuplicates(["ingest_time", "topic_partition", "topic_offset"])
    order = ["ingest_time", "topic_partition", "topic_offset"]
    out = max_before(df, "v", "m", chunk=chunk_for(df, 100)).toPandas()
    out = out.sort_values(order).reset_index(drop=True)
    expected = out["v"].cummax().shift(1)
    assert out["m"].isna().sum() == 1
    assert (out["m"].iloc[1:].astype("int64") == expected.iloc[1:].astype("int64")).all()


def _at_times(spark, seconds):
    rows = [(dt.datetime(2020, 1, 1) + dt.timedelta(seconds=s), i % 3, i, (i * 7919) % 1009) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "ingest_time timestamp, topic_partition int, topic_offset long, v long")


@pytest.mark.parametrize("seconds", [
    [i % 3600 for i in range(20_000)] + [86_400 * i for i in range(500)],
    [0] * 20_000,
    [i if i % 3 else 7 for i in range(20_000)],
], ids=["burst and thin tail", "one instant", "a third at one instant"])
def test_chunks_hold_about_equally_many_rows(spark, seconds):
    df = _at_times(spark, seconds)
    order = ["ingest_time", "topic_partition", "topic_offset"]
    chunk = chunk_for(df, 1000)
    rows = df.withColumn("chunk", chunk).toPandas().sort_values(order)
    assert rows["chunk"].is_monotonic_increasing
    assert rows["chunk"].value_counts().max() < 2000
    out = max_before(df, "v", "m", chunk=chunk).toPandas().sort_values(order)
    assert out["m"].iloc[1:].tolist() == out["v"].cummax().iloc[:-1].tolist()


def test_chunks_of_an_empty_table(spark):
    df = _at_times(spark, [0]).limit(0)
    assert df.select(chunk_for(df)).count() == 0


def test_no_more_cuts_than_the_limit_reach_the_driver(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_CHUNKS", 10)
    df = _at_times(spark, [i % 5000 for i in range(20_000)])
    sizes = df.groupBy(chunk_for(df, 100).alias("chunk")).count().toPandas()["count"]
    assert len(sizes) == 10 and sizes.max() < 4000
