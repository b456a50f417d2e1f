"""Exact copies, found through a minimal perfect hash over the texts of an earlier corpus.

The index holds every distinct text of the earlier corpus once: its digest, and
the id of the document that was kept for it. A minimal perfect hash gives each
digest a slot of its own and leaves none empty, for about three bits a digest:

* digests are dealt by a hash to parts that are small enough for one task;
* in a part, they are hashed to a row of bits, two for each digest. Digests alone
  on their bit are placed; the others go on to the next, shorter row, until none
  is left. A digest's slot is the number of set bits before its own.

A text that isn't in the index leads to some slot, too, so a lookup counts only if
all bytes of the slot's digest agree. Texts without a slot are grouped among
themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import saved

#: Digests in a part of the index.
PART_SIZE = 100_000
#: Bits in a row for each digest still to be placed.
_ROOM = 2
_INDEX = ["rows", "bits", "digests", "keep_ids"]


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with every stretch of ASCII white space as one space; null reads as empty."""
    one_space = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(one_space, 256))


def _spots(digests: np.ndarray, row: int, size: int) -> np.ndarray:
    """Where digests, four 64-bit numbers each, fall in a row of bits; every row has a hash of its own."""
    mixed = np.full(len(digests), row, np.uint64)
    for part in digests.T:
        mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots 0 to n - 1 for n distinct digests. ``rows`` are the lengths of the rows that make up ``bits``."""

    def __init__(self, rows: list[int], bits: np.ndarray):
        self.rows, self.bits = rows, bits
        self.before = np.cumsum(bits) - bits

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        rows, bits = [], []
        while len(digests):
            rows.append(_ROOM * len(digests))
            spots = _spots(digests, len(rows), rows[-1])
            alone = np.bincount(spots, minlength=rows[-1]) == 1
            bits.append(alone)
            digests = digests[~alone[spots]]
        return cls(rows, np.concatenate(bits))

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of every digest. One that the hash wasn't built for gets any slot, or the first."""
        found, left, start = np.zeros(len(digests), np.int64), np.arange(len(digests)), 0
        for row, size in enumerate(self.rows, 1):
            spots = start + _spots(digests[left], row, size)
            hit = self.bits[spots]
            found[left[hit]] = self.before[spots[hit]]
            left, start = left[~hit], start + size
        return found


def _digests(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def _build_part(texts: pa.Table) -> pa.Table:
    digests = _digests(texts["digest"])
    perfect = PerfectHash.build(digests)
    order = np.argsort(perfect.slots(digests))
    return pa.table({
        "part": texts["part"][:1], "parts": texts["parts"][:1],
        "rows": pa.array([perfect.rows], pa.list_(pa.int64())),
        "bits": [np.packbits(perfect.bits).tobytes()], "digests": [digests[order].tobytes()],
        "keep_ids": [texts["keep_id"].to_numpy()[order].tobytes()]})


def index_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The index of a corpus: one row for every part, to be stored and used for later documents.

    A text's smallest id is kept for it. Documents without an id are left out.
    """
    texts = saved(docs.filter(F.col(doc_id).isNotNull()).groupBy(text_digest(F.col(text)).alias("digest"))
                  .agg(F.min(doc_id).cast("long").alias("keep_id")), "distinct-texts")
    parts = texts.count() // PART_SIZE + 1
    dealt = texts.select(_part(F.lit(parts)).alias("part"), F.lit(parts).alias("parts"), "digest", "keep_id")
    return saved(dealt.groupBy("part").applyInArrow(
        _build_part, "part long, parts int, rows array<long>, bits binary, digests binary, keep_ids binary"), "text-index")


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("digest"), parts)


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests with the id kept for them, if any. Each part's row of the index comes before its digests."""
    part = None
    for batch in batches:
        heads = np.flatnonzero(batch["digests"].is_valid())
        for start, end in pairwise([*sorted({0, *heads}), len(batch)]):
            rows = batch.slice(start, end - start)
            if start in heads:
                part, rows = _Part(rows.slice(0, 1).to_pylist()[0]), rows.slice(1)
            known = part.find(rows["part"].to_numpy(), _digests(rows["digest"])) if part else pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays([rows["digest"], known], ["digest", "known_id"])


class _Part:
    """One part of the index, ready for lookups."""

    def __init__(self, row: dict):
        self.number = row["part"]
        self.digests = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
        self.keep_ids = np.frombuffer(row["keep_ids"], np.int64)
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["rows"])).astype(bool)
        self.hash = PerfectHash(row["rows"], bits)

    def find(self, parts: np.ndarray, digests: np.ndarray) -> pa.Array:
        """The ids kept for digests of the given parts; null where this part's slot doesn't hold the very digest."""
        slots = self.hash.slots(digests)
        same = (parts == self.number) & (self.digests[slots] == digests).all(axis=1)
        return pa.array(self.keep_ids[slots], mask=~same)


def known_texts(texts: DataFrame, index: DataFrame) -> DataFrame:
    """``digest, known_id`` for every row of ``texts`` (column ``digest``): the id that the index keeps for it, or null."""
    parts = index.agg(F.coalesce(F.max("parts"), F.lit(1))).first()[0]
    asked = texts.select(_part(F.lit(parts)).alias("part"), "digest",
                         *(F.lit(None).cast(index.schema[c].dataType).alias(c) for c in _INDEX))
    held = index.select("part", F.lit(None).cast("binary").alias("digest"), *_INDEX)
    return (held.unionByName(asked).repartition("part")
            .sortWithinPartitions("part", F.col("digests").isNull())
            .mapInArrow(_look_up, "digest binary, known_id long"))


def exact_copies(docs: DataFrame, index: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: its id, ``digest``, the ``keep_id`` that stays for its text, ``group_size`` and ``kept``.

    If the index knows the text, the document it names stays; else the one with the
    smallest id in ``docs``. ``group_size`` is the number of rows in ``docs`` with the
    text. A null id counts only if a new text has no other. Rows equal in id and
    text are kept or dropped together.
    """
    prints = saved(docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_digest(F.col(text)).alias("digest")),
                   "text-digests")
    groups = saved(prints.groupBy("digest").agg(F.min("doc_id").alias("least"), F.count("*").alias("group_size")),
                   "text-groups")
    named = groups.join(known_texts(groups, index), "digest").select(
        "digest", F.coalesce("known_id", "least").alias("keep_id"), "group_size")
    return prints.join(named, "digest").select(
        F.col("doc_id").alias(doc_id), "digest", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_exact_copies(docs: DataFrame, index: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents that stay, one row for each text, with their own columns."""
    stay = exact_copies(docs, index, text, doc_id).filter("kept").select(
        F.struct("digest", "keep_id").alias("_stays")).distinct()
    own = docs.withColumn("_stays", F.struct(text_digest(F.col(text)).alias("digest"),
                                             F.col(doc_id).cast("long").alias("keep_id")))
    return own.join(stay, "_stays", "left_semi").dropDuplicates(["_stays"]).select(docs.columns)
