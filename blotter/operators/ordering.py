"""Arrival order and order-dependent computations without a global sort.

Per-record results (running counters, lateness) depend on arrival
order.  A plain window ordered over a whole group puts that group in
one task, and a window with no partitioning puts everything in one task, so
the helpers here split the order into chunks:

* rows are assigned to chunks that are contiguous in arrival order and hold
  about equally many rows;
* a small per-chunk summary is aggregated, and prefix values over chunks are
  taken from it;
* each chunk finishes its own rows locally and adds its prefix.

A hot group is spread over many chunks, so no task ever holds more than one
chunk of one group.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Arrival order of topic records: append time, then partition, then offset.
ARRIVAL = ["ingest_time", "topic_partition", "topic_offset"]

# Rows per chunk aimed at, and the most chunks that an input is cut into.
CHUNK_ROWS = 1_000_000
MAX_CHUNKS = 4096
# Size of a quantile sketch: places a cut to within about a chunk of its rank.
SKETCH_SIZE = 32_768


def chunk_for(df: DataFrame, target_rows: int = CHUNK_ROWS, order: Sequence[str] = tuple(ARRIVAL)) -> Column:
    """Number of a row's chunk when ``df`` is cut, in ``order``, into chunks of about ``target_rows`` rows.

    The cuts are made by number of rows on the whole order, so a burst of
    records, or many at one instant, spreads over as many chunks as it needs.
    They come from mergeable quantile sketches of a fixed size, so what reaches
    the driver is at most ``MAX_CHUNKS`` keys however large the input is; beyond
    that many chunks, the chunks grow.  The cuts are values in the plan, so every
    use of the column agrees.  ``order`` holds timestamps and whole numbers.
    """
    types = dict(df.dtypes)
    key = [(F.unix_micros(c) if types[c] == "timestamp" else F.col(c).cast("long")).alias(f"_k{i}")
           for i, c in enumerate(order)]
    return _cuts_passed(F.struct(*key), _cuts(df.select(*key), target_rows))


def _cuts(keys: DataFrame, target_rows: int) -> list[tuple]:
    """Ascending keys that cut the rows of ``keys``, ordered by all its columns, into even chunks.

    The first column is cut alone.  A value on which several cuts fall holds
    more rows than a chunk: only its rows are cut again, by the next column.
    """
    steps = F.lit(json.dumps([i / MAX_CHUNKS for i in range(1, MAX_CHUNKS)]))
    cuts, crowded, size = [], [()], target_rows
    for depth, name in enumerate(keys.columns):
        fixed = keys.columns[:depth]
        rows = keys
        if fixed:
            values = keys.sparkSession.createDataFrame(crowded, ",".join(f"{c} long" for c in fixed))
            rows = keys.join(F.broadcast(values), fixed, "left_semi")
        chunks = F.least(F.floor(F.col("n") / size), F.lit(MAX_CHUNKS)).cast("int")
        even = F.transform(F.sequence(F.lit(1), F.col("chunks") - 1), lambda i: F.element_at(
            "quantiles", F.floor(i * MAX_CHUNKS / F.col("chunks")).cast("int")))
        found = (rows.groupBy(*fixed)
                 .agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint(name, SKETCH_SIZE).alias("sketch"))
                 .withColumn("chunks", chunks)
                 .where("chunks > 1")
                 .withColumn("quantiles", F.kll_sketch_get_quantile_bigint(
                     "sketch", F.from_json(steps, "array<double>")))
                 .select(F.array(*fixed).cast("array<long>").alias("fixed"), "n", even.alias("at"))).collect()
        if not depth and found:
            size = max(target_rows, found[0].n // MAX_CHUNKS)
        cuts += {(*row.fixed, v) for row in found for v in row.at}
        crowded = [(*row.fixed, v) for row in found for v, times in Counter(row.at).items() if times > 1]
        if not crowded:
            break
    lowest = (-(1 << 63),) * len(keys.columns)
    return sorted({(*cut, *lowest[len(cut):]) for cut in cuts})


def _cuts_passed(key: Column, cuts: list[tuple]) -> Column:
    """How many of the ascending ``cuts`` lie at or before ``key``, by binary search."""
    if not cuts:
        return F.lit(0).cast("long")
    names = [f"_k{i}" for i in range(len(cuts[0]))]
    known = F.from_json(F.lit(json.dumps([dict(zip(names, cut)) for cut in cuts])),
                        f"array<struct<{','.join(f'{n}:bigint' for n in names)}>>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(known, at + step - 1) <= key, at + step).otherwise(at)).cast("long")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null (group keys may be null, as
    a lookup category can be).  The result keeps the left side's keys."""
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_rk_{k}" for k in keys])


def running_sums(df: DataFrame, keys: Sequence[str], values: dict[str, Column],
                 order: Sequence[str] = tuple(ARRIVAL), chunk: Column | None = None) -> DataFrame:
    """Add, for every row, the sums of ``values`` over the rows of its
    ``keys`` group up to and including itself in ``order``.

    ``chunk`` must increase with ``order`` (default: chunks of :func:`chunk_for`).
    Sums over earlier chunks come from a per-(group, chunk) aggregate; the
    running part inside a chunk is a window over that chunk of that group.
    """
    chunk = chunk_for(df) if chunk is None else chunk
    names = list(values)
    keys = list(keys)
    # The group keys travel as one struct: a struct is never null, and
    # structs with null fields still match, so groups with a null key part
    # keep their rows while the join stays a plain equi-join.  The chunk is
    # made non-null too, so no null filter is inferred on one side only.
    base = df.select(F.struct(*keys).alias("_gk"), F.coalesce(chunk, F.lit(0).cast("long")).alias("_chunk"),
                     *[c for c in df.columns if c not in keys],
                     *[expr.cast("long").alias(f"_v_{n}") for n, expr in values.items()])
    upto = Window.partitionBy("_gk", "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = base.select(*base.columns, *[F.sum(f"_v_{n}").over(upto).alias(f"_r_{n}") for n in names])
    # A chunk's totals are its largest running sums.  Reading them from the
    # windowed rows keeps both uses of the input on one shuffle, which Spark
    # reuses, so the input is read and shuffled once.
    per_chunk = local.groupBy("_gk", "_chunk").agg(*[F.max(f"_r_{n}").alias(f"_c_{n}") for n in names])
    earlier = Window.partitionBy("_gk").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        "_gk", "_chunk",
        *[F.coalesce(F.sum(f"_c_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in names])
    out = local.join(offsets, ["_gk", "_chunk"])
    out = out.select(*[F.col("_gk")[k].alias(k) for k in keys], *out.columns)
    for n in names:
        out = out.withColumn(n, (F.col(f"_o_{n}") + F.col(f"_r_{n}")).cast("long"))
    drop = ["_gk", "_chunk"] + [f"_{p}_{n}" for n in names for p in ("v", "o", "r")]
    return out.drop(*drop)


def max_before(df: DataFrame, value: str, name: str, order: Sequence[str] = tuple(ARRIVAL),
               chunk: Column | None = None, overall: str | None = None) -> DataFrame:
    """Add the largest ``value`` among all rows strictly earlier in
    ``order``, across the whole input (null when there is none), and, when
    ``overall`` names a column, the largest value of all rows.

    The maximum of every chunk is aggregated first; the maximum over earlier
    chunks is a window over that per-chunk table, whose size is the number
    of chunks (about rows / rows per chunk), not the data.  Each chunk then
    finishes with a window over its own rows.
    """
    chunk = chunk_for(df) if chunk is None else chunk
    base = df.withColumn("_chunk", F.coalesce(chunk, F.lit(0).cast("long")))
    earlier_rows = Window.partitionBy("_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = base.withColumn("_lm", F.max(value).over(earlier_rows))
    # Chunk maxima come from the windowed rows (through the window's own
    # output, so the window stays in both uses), and both uses share one
    # shuffle of the input.
    per_chunk = local.groupBy("_chunk").agg(F.max(F.greatest("_lm", value)).alias("_m"))
    earlier_chunks = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select("_chunk", F.max("_m").over(earlier_chunks).alias("_pm"))
    if overall:
        everything = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding,
                                                           Window.unboundedFollowing)
        prefix = per_chunk.select(
            "_chunk", F.max("_m").over(earlier_chunks).alias("_pm"),
            F.max("_m").over(everything).alias(overall))
    joined = local.join(prefix, "_chunk")
    return joined.withColumn(name, F.greatest("_pm", "_lm")).drop("_chunk", "_pm", "_lm")
