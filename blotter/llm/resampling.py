"""Importance resampling of documents towards the word use of a target table.

Features are runs of one to three words, hashed to buckets. A document's weight
adds up, over its features, how much more frequent each one's bucket is in the
target than in the corpus; random noise by a hash of the id turns the highest
scores into a draw without replacement.

Web texts repeat lines: menus, licences, signatures. The corpus is therefore
counted by line. Newlines cut the texts, the features of each distinct line are
counted once and multiplied by its occurrences, and the features that reach
across a newline are counted for every document on their own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import saved, text_function
from blotter.operators.ordering import chunk_for, running_sums

BUCKETS = 10_000
#: Documents with fewer words are never drawn; of the others, so many percent are.
MIN_WORDS, PERCENT = 20, 5
SEED = 42
#: Documents that a task ranks, and features that it counts at a time.
RANKED_ROWS, _SLICE = 20_000, 1 << 20

#: Lower case for A-Z, and a space for every other ASCII character that is no digit or lower-case letter.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words(text: bytes) -> list[bytes]:
    """Lower-case words: stretches of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(_FOLD).split()


def features(own: list[bytes]) -> list[int]:
    """Checksums of all runs of one to three words, repeats included.

    The checksum of a longer run continues that of the shorter one by a word.
    """
    more = [b" " + w for w in own]
    one = list(map(crc32, own))
    two = list(map(crc32, more[1:], one))
    return one + two + list(map(crc32, more[2:], two))


def line_features(text: str) -> list[int]:
    """Checksums of all features of a text, newlines counting as any other space."""
    return features(words(text.encode("utf-8", "surrogatepass")))


def crossing_features(text: str) -> list[int]:
    """Checksums of the features that begin on one line and end on a later one."""
    found, before = [], []
    for line in text.encode("utf-8", "surrogatepass").split(b"\n"):
        own = words(line)
        if own and before:
            pair = before[-1] + b" " + own[0]
            found.append(crc32(pair))
            if len(before) > 1:
                found.append(crc32(before[-2] + b" " + pair))
            if len(own) > 1:
                found.append(crc32(pair + b" " + own[1]))
        before = own[-2:] if len(own) > 1 else (before + own)[-2:]
    return found


def _counter(find: Callable[[str], list[int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns a task's rows of ``text, times`` into one count for each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, found, times = np.zeros(BUCKETS, np.int64), [], []

        def add() -> None:
            np.add.at(counts, np.array(found, np.int64) % BUCKETS, np.array(times, np.int64))
            found.clear()
            times.clear()

        for batch in batches:
            for text, n in zip(batch["text"], batch["times"].to_pylist()):
                own = find(text.as_py())
                found.extend(own)
                times.extend(repeat(n, len(own)))
                if len(found) > _SLICE:
                    add()
        add()
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    return run


def feature_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket; null texts have none."""
    texts = docs.select(F.col(text).alias("text")).filter("text <> ''")
    lines = (texts.select(F.explode(F.split("text", "\n")).alias("text"))
             .groupBy("text").agg(F.count("*").alias("times")))
    crossing = texts.filter(F.contains("text", F.lit("\n"))).select("text", F.lit(1).alias("times"))
    found = lines.mapInArrow(_counter(line_features), "bucket long, n long").unionByName(
        crossing.mapInArrow(_counter(crossing_features), "bucket long, n long"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket adds to a weight: 1,000 times the log of its share in the target by that in the corpus."""
    all_corpus, all_target = (float(x.sum() + BUCKETS) for x in (corpus, target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resampling_scores(docs: DataFrame, target: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      percent: int = PERCENT) -> DataFrame:
    """Per document: its id, ``n_words, n_features, weight, score`` and, if it is drawn, its ``rank``.

    ``target`` has a column named like ``text``. Of the documents with at least
    ``MIN_WORDS`` words, ``percent`` percent are drawn: those with the highest
    scores, by smaller id if equal. A null text has no features and weight 0. Rows
    equal in id share their noise, and each has a rank of its own.
    """
    gain = gains(feature_counts(docs, text), feature_counts(target, text))

    def weigh(text: str) -> tuple[int, int, int]:
        own = words(text.encode("utf-8", "surrogatepass"))
        found = np.array(features(own), np.int64)
        return len(own), len(found), int(gain[found % BUCKETS].sum())

    measure = text_function(weigh, "struct<n_words:long,n_features:long,weight:long>",
                            pa.struct([(n, pa.int64()) for n in ("n_words", "n_features", "weight")]))
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    place = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / (1 << 32)
    scored = saved(docs.select(F.col(doc_id).alias("doc_id"), measure(F.col(text)).alias("m"))
                   .select("doc_id", "m.*")
                   .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(place))))
                   .withColumns({"fits": F.col("n_words") >= MIN_WORDS, "_down": -F.col("score")}), "resampling-scores")
    drawn = scored.filter("fits").count() * percent // 100
    order = ["_down", "doc_id"]
    ranked = running_sums(scored, ["fits"], {"rank": F.lit(1)}, order, chunk_for(scored, RANKED_ROWS, order))
    return ranked.select(
        F.col("doc_id").alias(doc_id), "n_words", "n_features", "weight", "score",
        F.when(F.col("fits") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, text: str = "text", doc_id: str = "doc_id",
             percent: int = PERCENT) -> DataFrame:
    """The drawn documents, with their own columns."""
    drawn = resampling_scores(docs, target, text, doc_id, percent).filter("rank IS NOT NULL").select(doc_id)
    return docs.join(drawn, doc_id, "left_semi")
