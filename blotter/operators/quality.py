"""Data-quality views: repeats, replays, lookup misses and collisions,
distinct-ID estimates and ingestion lag."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import pad_code
from blotter.session import ensure_checkpoint_dir

WEEK_SECONDS = 7 * 24 * 3600


def repeated_report_ids(reports: DataFrame) -> DataFrame:
    """Report IDs held by two or more accepted records: occurrences, distinct
    line texts among them and the earliest ingestion time.  The distinct
    count is planned as a two-stage aggregate on (ID, text), then ID; texts are
    told apart by their SHA-256, so that long lines aren't shuffled."""
    return (reports.groupBy("ID").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(F.unhex(F.sha2(F.col("msg_value").cast("binary"), 256))).alias("distinct_values"),
        F.min("ingest_time").alias("first_ingest"))
        .where(F.col("occurrences") >= 2))


def replayed_records(messages: DataFrame) -> DataFrame:
    """Topic positions (partition, offset) delivered more than once."""
    return (messages.groupBy("topic_partition", "topic_offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min("ingest_time").alias("ingest_time"))
        .where(F.col("copies") >= 2))


def unknown_code_counts(incidents: DataFrame) -> DataFrame:
    """Per offence code that found no lookup entry: accepted reports and the
    first and last known month among them."""
    known_month = F.when(F.col("Month") != F.lit("UNKNOWN"), F.col("Month"))
    return (incidents.where(~F.col("code_matched")).groupBy("IUCR").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min(known_month).alias("first_month"),
        F.max(known_month).alias("last_month")))


def code_collisions(codes: DataFrame) -> DataFrame:
    """Padded codes held by two or more lookup lines, with the winning
    (highest) line and its category and index code."""
    padded = codes.withColumn("code", pad_code("code"))
    winner = F.max_by(F.struct("primary_description", "index_code"), F.col("line_no"))
    return (padded.groupBy("code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("line_no").alias("winning_line"),
        winner.alias("w"))
        .where(F.col("lines") >= 2)
        .select("code", "lines", "winning_line",
                F.col("w.primary_description").alias("primary_description"),
                F.col("w.index_code").alias("index_code")))


# Sketch size for distinct counts: 2^14 buckets.  Below about 1,500 distinct
# values the sketch keeps its exact coupon list, above that its relative
# standard error is about 0.8%.
HLL_LG_K = 14


def approx_distinct_ids_per_month(incidents: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact report count and estimated distinct report IDs per month.

    The estimate merges fixed-size HyperLogLog sketches, so memory per month
    does not grow with the data."""
    return incidents.groupBy("Month").agg(
        F.count(F.lit(1)).alias("reports"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ID", lg_k)).cast("double").alias("approx_distinct_ids"))


def exact_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float],
                    accuracy: int = 10_000) -> DataFrame:
    """Per group, for every named q: the smallest ``value`` whose share of
    rows at or below it is at least q, i.e. the r-th smallest with
    r = ceil(q * n).  Returns one row per group and one column per name.

    No group is sorted whole.  An approximate quantile sketch brackets each
    answer between two values whose ranks lie just below and just above r;
    exact counts then tell how many rows fall below the bracket, and only the
    distinct values inside it are ranked, each with its number of rows, so many
    equal values don't meet in one task.  A bracket is
    checked against the exact counts and widened to the open side if it
    misses, which keeps every answer exact.  ``df`` is read three times;
    materialise it first when it is expensive to compute.
    """
    names = list(quantiles)
    eps = 2.0 / accuracy
    probes = []
    for name in names:
        q = quantiles[name]
        probes += [max(q - eps, 0.0), min(q + eps, 1.0)]
    rows = df.select(group, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    sketch = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_x", probes, accuracy).alias("_b"))
    per_q = []
    for i, name in enumerate(names):
        q = quantiles[name]
        frac = Fraction(str(q))
        rank = F.floor((F.col("_n") * frac.numerator + frac.denominator - 1) / frac.denominator)
        per_q.append(F.struct(
            F.lit(name).alias("q"),
            F.greatest(rank, F.lit(1)).cast("long").alias("r"),
            (F.lit(float("-inf")) if probes[2 * i] <= 0 else F.col("_b")[2 * i]).alias("lo"),
            (F.lit(float("inf")) if probes[2 * i + 1] >= 1 else F.col("_b")[2 * i + 1]).alias("hi")))
    bounds = sketch.select(group, F.explode(F.array(*per_q)).alias("_q")).select(group, "_q.*")
    # One row per group and quantile: months are bounded (yyyy-MM labels).
    counts = rows.join(F.broadcast(bounds), group).groupBy(group, "q", "r", "lo", "hi").agg(
        F.count_if(F.col("_x") < F.col("lo")).alias("below"),
        F.count_if((F.col("_x") >= F.col("lo")) & (F.col("_x") <= F.col("hi"))).alias("inside"))
    lo_ok = F.col("below") < F.col("r")
    hi_ok = F.col("below") + F.col("inside") >= F.col("r")
    checked = counts.select(
        group, "q", "r",
        F.when(lo_ok, F.col("lo")).otherwise(F.lit(float("-inf"))).alias("lo"),
        F.when(hi_ok, F.col("hi")).otherwise(F.lit(float("inf"))).alias("hi"),
        F.when(lo_ok, F.col("below")).otherwise(F.lit(0)).alias("skip"))
    band = rows.join(F.broadcast(checked), group).where(
        (F.col("_x") >= F.col("lo")) & (F.col("_x") <= F.col("hi")))
    values = band.groupBy(group, "q", "r", "skip", "_x").agg(F.count(F.lit(1)).alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(group, "q").orderBy("_x"))
    reached = values.withColumn("_k", upto + F.col("skip")).where(F.col("_k") >= F.col("r"))
    return reached.groupBy(group).pivot("q", names).agg(F.min("_x"))


def ingest_lag_quantiles(incidents: DataFrame) -> DataFrame:
    """Per event month: reports, the 0.5 and 0.99 quantiles and the maximum
    of the ingestion lag in seconds, and the reports more than seven days
    late."""
    ensure_checkpoint_dir(incidents.sparkSession)
    # Two narrow columns, read four times below: written once to the shared
    # checkpoint folder instead of parsing the reports four times.
    dated = incidents.where(F.col("event_time").isNotNull()).select(
        "Month",
        ((F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1e6)).alias("lag"),
    ).checkpoint(eager=True)
    summary = dated.groupBy("Month").agg(
        F.count(F.lit(1)).alias("reports"),
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > F.lit(float(WEEK_SECONDS))).alias("late_7d"))
    lags = exact_quantiles(dated, "Month", "lag", {"p50_lag": 0.5, "p99_lag": 0.99})
    return (summary.join(lags, "Month")
            .select("Month", "reports", "p50_lag", "p99_lag", "max_lag", "late_7d"))
