"""Periodic runs: stretches of words that repeat the same words three times or more.

A run with period p is a stretch in which words p apart are the same; "a b a b a b"
has period 2. It is found by its matches, the places i at which word i equals word
i + p, which form one interval of twice the period at least.

Periods are handled by octave. For the periods from P to 2P - 1, a document is cut into
blocks of P words, so every run's matches fill a whole block. A tile is a block with
the words around it that its periods can reach. Tiles are solved on their own: the
Z-function at the block's start tells for every period how far the words match
ahead, and the one that runs backwards how far they match behind. The interval is cut
at the neighbouring blocks' far ends; fragments of one document and period then meet in
a shuffle and are joined where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from blotter.llm.texts import saved

#: Shortest run in words, and fewest repetitions of its period.
MIN_LENGTH, MIN_REPEATS = 24, 3
#: Periods below twice this number form the first octave: a run of ``MIN_LENGTH`` words fills a block of this size.
FIRST_BLOCK = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _octaves(n: int) -> Iterator[tuple[int, int, int]]:
    """Lowest period, first period above, and block size of every octave that ``n`` words have room for."""
    low, block = 1, FIRST_BLOCK
    while MIN_REPEATS * low <= n:
        yield low, 2 * block, block
        low = block = 2 * block


def tiles(words: list[bytes]) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """The tiles in which a run may lie: lowest period, the block's start, words before it, and the words as numbers.

    A block counts only if its words come again within reach of its octave. Hashes
    of all stretches of a block's length tell so; each octave's follow from the last.
    """
    n = len(words)
    codes = None
    hashes, size = np.fromiter(map(hash, words), np.int64, n).view(np.uint64), 1
    for low, above, block in _octaves(n):
        while size < block:
            hashes, size = hashes[:max(len(hashes) - size, 0)] * _ODD ** np.uint64(size) + hashes[size:], 2 * size
        order = np.argsort(hashes, kind="stable")
        again = hashes[order[1:]] == hashes[order[:-1]]
        if not again.any():
            return
        gaps = np.full(len(hashes), above)
        gaps[order[:-1][again]] = np.diff(order)[again]
        if codes is None:
            numbers: dict[bytes, int] = {}
            codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, n)
        for start in np.flatnonzero(gaps[::block] < above).tolist():
            start *= block
            behind = min(start, block)
            yield low, start, behind, codes[start - behind:start + 2 * block + above]


def z_function(words: list[int]) -> list[int]:
    """For every place, how many words from there on equal those at the start."""
    n = len(words)
    found, left, right = [n] + [0] * (n - 1), 0, 0
    for i in range(1, n):
        k = min(found[i - left], right - i) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        found[i] = k
        if i + k > right:
            left, right = i, i + k
    return found


def solve(low: int, start: int, behind: int, words: list[int]) -> list[tuple[int, int, int]]:
    """Period, begin and end of the matches that fill a tile's block, as far as the neighbouring blocks.

    A period is left out if the words also have one that divides it. Matches that
    begin and end inside the tile are left out if they are too few for a run.
    """
    block = max(low, FIRST_BLOCK)
    ahead = z_function(words[behind:])
    back, reach, found = None, [0], []
    for q, k in enumerate(ahead[1:], 1):
        reach.append(max(reach[-1], q + k))
    for p in range(low, min(2 * block, len(ahead))):
        if ahead[p] < block or reach[p // 2] >= block + p:
            continue
        if back is None:
            until = min(behind + 2 * block, len(words))
            back = z_function([*words[:behind][::-1], -1, *words[:until][::-1]])[behind + 1:] + [0]
        before, after = min(back[until - behind - p], behind), min(ahead[p], 2 * block)
        open_ = before == block or after == 2 * block
        if open_ or before + after >= max(MIN_LENGTH - p, (MIN_REPEATS - 1) * p):
            found.append((p, start - before, start + after))
    return found


def _explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents to tiles."""
    for batch in batches:
        for doc, text in zip(batch["doc"], batch["text"]):
            rows = list(tiles((text.as_py() or "").encode("utf-8", "surrogatepass").split()))
            if rows:
                low, start, behind, words = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc.as_py()] * len(rows), batch["doc"].type), pa.array(low, pa.int64()),
                     pa.array(start, pa.int64()), pa.array(behind, pa.int64()), pa.array(words, pa.list_(pa.int32()))],
                    ["doc", "low", "start", "behind", "words"])


_FRAGMENTS = pa.list_(pa.struct([("period", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())]))


def _solve(low: pa.Array, start: pa.Array, behind: pa.Array, words: pa.Array) -> pa.Array:
    return pa.array([solve(*tile) for tile in zip(*(c.to_pylist() for c in (low, start, behind, words)))], _FRAGMENTS)


def _runs(docs: DataFrame) -> DataFrame:
    """``doc, runs`` for every document (columns ``doc, text``) that has any."""
    kind = docs.schema["doc"].dataType.simpleString()
    solved = arrow_udf(_solve, "array<struct<period:long,begin:long,end:long>>")
    fragments = (docs.mapInArrow(_explode, f"doc {kind}, low long, start long, behind long, words array<int>")
                 .select("doc", F.explode(solved("low", "start", "behind", "words")).alias("f")).select("doc", "f.*"))
    along = Window.partitionBy("doc", "period").orderBy("begin", "end")
    apart = F.col("begin") > F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    length = F.col("end") - F.col("begin") + F.col("period")
    return (fragments.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("apart").over(along))
            .groupBy("doc", "period", "run").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
            .filter(length >= F.greatest(F.lit(MIN_LENGTH), MIN_REPEATS * F.col("period")))
            .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct(
                F.col("begin").alias("start"), "period", length.alias("length")))).alias("runs")))


def find_runs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add ``runs``: start, period and length in words of every run in a text, by start and period.

    A run has the smallest period that its words allow, and no neighbouring word
    continues it. Texts without runs, such as null and empty ones, get an empty array.
    """
    doc = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text")).alias("doc")
    runs = saved(_runs(docs.select(doc, F.col(text).alias("text"))), "periodic-runs").select(
        F.col("doc").alias("_doc"), F.col("runs").alias("_runs"))
    # The table of runs grows with the corpus, so it is never broadcast.
    none = F.array().cast(runs.schema["_runs"].dataType)
    return (docs.withColumn("_key", doc).join(runs.hint("merge"), F.col("_key") == F.col("_doc"), "left")
            .withColumn("runs", F.coalesce("_runs", none)).drop("_key", "_doc", "_runs"))


def _collapse(texts: pa.Array, runs: pa.Array) -> pa.Array:
    def kept(text: str, runs: list[dict]) -> str:
        words = np.array(text.encode("utf-8", "surrogatepass").split(), object)
        stays = np.ones(len(words), bool)
        for run in runs:
            stays[run["start"] + run["period"]:run["start"] + run["length"]] = False
        return b" ".join(words[stays]).decode("utf-8", "surrogatepass")

    return pa.array((kept(t.as_py() or "", r.as_py()) for t, r in zip(texts, runs)), pa.string(), size=len(texts))


def collapse_runs(text: str = "text", runs: str = "runs") -> Column:
    """The text with every run cut to its first period, its words joined by one space."""
    return arrow_udf(_collapse, "string")(text, runs)
