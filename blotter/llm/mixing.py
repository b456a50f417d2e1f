"""A mix of sources with target weights, chosen by thresholds on a hash of each document.

Every document has a fixed place between 0 and 1 by its hash. A source that
shall give a part of its words takes the documents below a threshold. The
threshold comes from histograms of words by source and hash range: the first
finds the range where the running sum passes the budget, and only that range is
divided again. Nothing is sorted, and a document's place never depends on others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.texts import saved

WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words, and how often a document may be taken at most.
BUDGET, MAX_REPEATS = 1.5, 2
#: Three histograms of 4,096 ranges tell 2^36 places apart in every source.
_BITS, _LEVELS = 12, 3


def word_count(text: Column) -> Column:
    """Number of stretches without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place(text: str, doc_id: str) -> Column:
    """A document's place as a whole number below 2^36. Rows equal in id and text share it."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - _BITS * _LEVELS)


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
            max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source_size`` and ``target`` in words for each source of ``sizes`` (columns ``source, size``).

    Sources get the weights in turn, in code point order with null last. No
    target exceeds ``max_repeats`` times its source; what that leaves over goes
    to the others by weight. Take sources in ascending order of limit by weight,
    and suppose those before one are full: the words left, by the weight left, are
    a level for the others. It rises as long as the supposition is right, so the
    highest is the true one. The windows see one row for each source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy("ratio", F.col("source").isNull(), "source")
    before, everywhere = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1))
    left = budget * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", turn)
            .withColumn("limit", (max_repeats * F.col("source_size")).cast("double"))
            .withColumn("ratio", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(everywhere))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def thresholds(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source: ``copies`` that every document gives, and the place ``below`` which one more is taken.

    ``sizes`` has ``source, size, place``. Each histogram covers the range that
    the one before it found. In the end the range holds one document, which is
    taken if that brings the sum nearer to the target. A source without words
    gets no row.
    """
    size, target = F.col("source_size"), F.col("target")
    copies = F.floor(target / size)
    found = wanted.filter(size > 0).select("source", copies.alias("copies"), F.lit(0).cast("long").alias("range"),
                                           (target - copies * size).alias("rest"))
    running = Window.partitionBy("source").orderBy("part")
    for level in range(_LEVELS):
        inside = sizes.select("source", "size", F.shiftright("place", _BITS * (_LEVELS - 1 - level)).alias("part"))
        if level:
            bounds = found.select(F.col("source").alias("s"), "range")
            inside = inside.join(bounds, F.col("source").eqNullSafe(F.col("s"))
                                 & (F.shiftright("part", _BITS) == F.col("range")), "left_semi")
        words = inside.groupBy("source", "part").agg(F.sum("size").alias("words")).withColumn(
            "upto", F.sum("words").over(running))
        budgets = found.select(F.col("source").alias("s"), "copies", "rest")
        passed = F.struct("part", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"), "words")
        found = saved(words.join(budgets, F.col("source").eqNullSafe(F.col("s")))
                      .filter("upto >= rest").groupBy("source", "copies").agg(F.min(passed).alias("p"))
                      .select("source", "copies", F.col("p.part").alias("range"), "p.rest", "p.words"), "mix-ranges")
    nearer = (2 * F.col("rest") > F.col("words")).cast("long")
    return found.select("source", "copies", (F.col("range") + nearer).alias("below"))


def _limits(sizes: DataFrame, weights: Sequence[float], budget: float, max_repeats: int) -> DataFrame:
    """One row for each source: its size, target and thresholds."""
    wanted = saved(targets(sizes, weights, budget, max_repeats), "mix-targets")
    found = thresholds(sizes, wanted).withColumnRenamed("source", "s")
    return saved(wanted.join(found, F.col("source").eqNullSafe(F.col("s")), "left")
                 .select(F.col("source").alias("s"), "source_size", "target", "copies", "below"), "mix-limits")


def _sizes(docs: DataFrame, text: str, source: str, doc_id: str) -> DataFrame:
    return saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                             word_count(F.col(text)).alias("size"), _place(text, doc_id).alias("place")), "mix-sizes")


def mix_counts(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
               weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
               max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per document: ``doc_id, source, size``, its source's ``source_size`` and ``target``, and ``times`` taken.

    Documents with a null source form a source of their own. The same table gives
    the same mix every time. Rows equal in id and text are taken equally often.
    """
    sizes = _sizes(docs, text, source, doc_id)
    return _with_times(sizes, _limits(sizes, weights, budget, max_repeats)).select(
        "doc_id", "source", "size", "source_size", "target", "times")


def _with_times(docs: DataFrame, limits: DataFrame, source: str = "source") -> DataFrame:
    times = F.coalesce(F.col("copies") + (F.col("place") < F.col("below")).cast("long"), F.lit(0))
    return docs.join(limits, F.col(source).eqNullSafe(F.col("s"))).withColumn("times", times.cast("int"))


def mix(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
        weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed documents: each as many times as the mix takes it, with its own columns."""
    limits = _limits(_sizes(docs, text, source, doc_id), weights, budget, max_repeats)
    placed = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), _place(text, doc_id).alias("place"))
    return (_with_times(placed, limits)
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times"))))
            .select("doc.*"))
