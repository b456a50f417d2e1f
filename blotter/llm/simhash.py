"""Near-duplicate documents by SimHash, found through an inverted index on fingerprint bytes.

Two 64-bit fingerprints that differ in at most two bits differ in at most two
bytes, so at least six of their eight bytes agree in value and position. A list
for one byte value would hold a 256th of the corpus. The index therefore has a
list for every choice of six positions and their values: fingerprints that meet
in a list have reached the guaranteed count of shared bytes, and the remaining
two bytes decide the distance. A list holds at most 65,536 fingerprints, as many
as two bytes have values, however large the corpus or a group of copies is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.texts import saved, text_function

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Hashes counted at a time; fewer than a 16-bit sum can hold.
_SLICE = 1 << 15
#: The pairs of byte positions that a list leaves open.
_OPEN = list(combinations(range(8), 2))
#: What turns a 16-bit value into all values at most one bit away.
_NEAR = np.array([0] + [1 << i for i in range(16)], np.uint16)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    A bit is set if it is set in over half the shingles' hashes, repeats
    included. A text with fewer words is one shingle; one without words gets zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(x), SEED) for x in zip(*(words[i:] for i in range(size)))], "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _SLICE):
        bits = np.unpackbits(hashes[i:i + _SLICE].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


_fingerprint = text_function(fingerprint, "long", pa.int64())


def _links_in_list(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked values in one list: enough pairs at most two bits apart to connect all such pairs.

    Values at most two bits apart share a value at most one bit away from both.
    Every value is linked to the first one that has such a value in common.
    """
    near = values[:, None] ^ _NEAR[None, :]
    first = np.zeros(1 << 16, np.int64)
    first[near[::-1].ravel()] = np.repeat(np.arange(len(values))[::-1], len(_NEAR))
    a, b = np.repeat(np.arange(len(values)), len(_NEAR)), first[near].ravel()
    pairs = np.unique((a * len(values) + b)[a != b])
    return pairs // len(values), pairs % len(values)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the lists of an index that comes sorted by list."""
    rest = (np.empty(0, np.int64), np.empty(0, np.int64))
    for batch in batches:
        keys, prints = (np.concatenate([r, c.to_numpy()]) for r, c in zip(rest, batch.columns))
        if len(keys):
            last = int(np.searchsorted(keys, keys[-1]))
            rest = keys[last:], prints[last:]
            yield from _list_links(keys[:last], prints[:last])
    yield from _list_links(*rest)


def _list_links(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
    cuts = np.flatnonzero(np.diff(keys)) + 1
    bounds = np.concatenate([[0], cuts, [len(keys)]])
    sizes = np.diff(bounds)
    pairs = bounds[:-1][sizes == 2]
    close = np.bitwise_count((prints[pairs] ^ prints[pairs + 1]).view(np.uint64)) <= MAX_BITS
    a, b = [prints[pairs][close]], [prints[pairs + 1][close]]
    for k in np.flatnonzero(sizes > 2):
        own = prints[bounds[k]:bounds[k + 1]]
        i, j = _OPEN[int(keys[bounds[k]] & 31)]
        as_bytes = own.astype("<i8").view(np.uint8).reshape(-1, 8)
        x, y = _links_in_list(as_bytes[:, i].astype(np.uint16) << 8 | as_bytes[:, j])
        a.append(own[x])
        b.append(own[y])
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def similar_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values at most two bits apart.

    Each value enters 28 lists, one for every choice of six bytes. The list's key
    holds the six bytes and, in its lowest five bits, which bytes they are.
    """
    value = F.col("fingerprint")
    keys = []
    for k, (i, j) in enumerate(_OPEN):
        low = value.bitwiseAND(F.lit((1 << 8 * i) - 1))
        mid = F.shiftrightunsigned(value, 8 * (i + 1)).bitwiseAND(F.lit((1 << 8 * (j - i - 1)) - 1))
        high = F.shiftrightunsigned(value, 8 * (j + 1)) if j < 7 else F.lit(0)
        six = low.bitwiseOR(F.shiftleft(mid, 8 * i)).bitwiseOR(F.shiftleft(high.cast("long"), 8 * (j - 1)))
        keys.append(F.shiftleft(six, 5).bitwiseOR(F.lit(k)))
    index = prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
    return index.repartition("key").sortWithinPartitions("key").mapInArrow(_links, "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: its id, ``fingerprint``, and ``component_id``, the smallest id reachable over links.

    Documents are linked if their fingerprints differ in at most two bits; texts
    without words share fingerprint zero and are linked like any others. A null
    id counts only if a component has no other. Repeated rows stay repeated.
    """
    prints = saved(docs.select(doc_id, _fingerprint(F.col(text)).alias("fingerprint")), "fingerprints")
    own = _rooted(prints, doc_id)
    ids = own.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(own.join(ids, "root").select("fingerprint", "component_id"), "fingerprint").select(
        doc_id, "fingerprint", "component_id")


def _rooted(prints: DataFrame, doc_id: str) -> DataFrame:
    """Every distinct fingerprint with its least id and its component's root."""
    own = saved(prints.groupBy("fingerprint").agg(F.min(doc_id).alias("least")), "distinct-fingerprints")
    roots = connected_components(similar_fingerprints(own))
    return (own.join(roots, own["fingerprint"] == roots["node"], "left")
            .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One document of every component, with its own columns only.

    The document with the component's smallest id stays; of several rows with
    that id and fingerprint, one stays. Documents meet the list of those that
    stay by fingerprint and id, so a large group of copies spreads over all tasks.
    """
    key = ["_fingerprint", "_id"]
    prints = saved(docs.withColumns({"_fingerprint": _fingerprint(F.col(text)), "_id": F.xxhash64(doc_id)}),
                   "fingerprints")
    own = _rooted(prints.select(F.col("_fingerprint").alias("fingerprint"), doc_id), doc_id)
    first = F.min(F.struct(F.col("least").isNull(), "least", "fingerprint"))
    stay = own.groupBy("root").agg(first.alias("s")).select(
        F.col("s.fingerprint").alias("_fingerprint"), F.xxhash64("s.least").alias("_id"))
    return prints.join(stay, key).dropDuplicates(key).select(docs.columns)
