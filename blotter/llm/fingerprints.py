"""Fingerprints of whole texts from prefix polynomial hashes.

An array holds the polynomial hash of every prefix of a text. Two of its entries
give the hash of the span between them, so any two spans compare in constant time
and the longest stretch that two texts share from given places is found by binary
search. A fingerprint is the hash of the whole text with a sketch of its spans of
one length: the smallest of their hashes, which texts have in common to the
degree to which they share spans.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Two primes and the base of the polynomials; together a hash has 62 bits.
PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003
#: Code points in a span, and hashes in a sketch.
SPAN, SKETCH = 12, 64


@cache
def _powers(prime: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the base, n a power of two."""
    powers = np.ones(1, np.uint64)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * np.uint64(pow(BASE, len(powers), prime)) % np.uint64(prime)])
    return powers


class PrefixHashes:
    """Polynomial hashes of all prefixes of a text.

    Prefix i is the sum of code point k times base^k, for k below i. Spans at
    different places compare after multiplication by a power that lifts both to the
    same place.
    """

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self.room = 1 << max(self.n, SPAN).bit_length()
        self.prefixes = []
        for prime in PRIMES:
            terms = codes * _powers(prime, self.room)[:self.n] % np.uint64(prime)
            self.prefixes.append(np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64) % np.uint64(prime)]))

    def span(self, start: int, end: int, room: int | None = None) -> tuple[int, ...]:
        """The hash of a span; equal for equal spans under the same ``room``, a bound on both texts' lengths."""
        room = room or self.room
        return tuple((int(h[end]) - int(h[start])) * int(_powers(p, room)[room - 1 - start]) % p
                     for p, h in zip(PRIMES, self.prefixes))

    def spans(self, size: int) -> np.ndarray:
        """62-bit hashes of all spans of a size, wherever they start."""
        out = np.zeros(max(self.n - size + 1, 0), np.uint64)
        for prime, h in zip(PRIMES, self.prefixes):
            p = np.uint64(prime)
            back = _powers_down(prime, self.room)[:len(out)]
            out = (out << np.uint64(31)) | ((h[size:] + p - h[:len(out)]) % p * back % p)
        return out


@cache
def _powers_down(prime: int, n: int) -> np.ndarray:
    """Powers 0 to 1 - n of the base: its inverse's powers."""
    inverse, powers = pow(BASE, -1, prime), np.ones(1, np.uint64)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * np.uint64(pow(inverse, len(powers), prime)) % np.uint64(prime)])
    return powers


def common_extension(a: PrefixHashes, b: PrefixHashes, i: int = 0, j: int = 0) -> int:
    """Length of the longest span that starts at ``i`` in one text and at ``j`` in the other."""
    room, low, high = max(a.room, b.room), 0, min(a.n - i, b.n - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle, room) == b.span(j, j + middle, room):
            low = middle
        else:
            high = middle - 1
    return low


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 32 bits, so that the smallest are a fair draw."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) >> np.uint64(32)).astype(np.uint32)


def fingerprint(hashes: PrefixHashes) -> str:
    """The whole text's hash in 16 hexadecimal digits, then its sketch in groups of eight, ascending."""
    whole = hashes.span(0, hashes.n, hashes.room)
    spans = np.sort(_mixed(hashes.spans(min(SPAN, max(hashes.n, 1)))))
    distinct = spans[np.concatenate([[True], spans[1:] != spans[:-1]])[:len(spans)]][:SKETCH]
    return f"{whole[0]:08x}{whole[1]:08x}" + distinct.astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated share of spans that two fingerprinted texts have in common, 0 to 1."""
    if a == b:
        return 1.0
    x, y = ({s[i:i + 8] for i in range(16, len(s), 8)} for s in (a, b))
    least = sorted(x | y)[:SKETCH]
    return sum(h in x and h in y for h in least) / max(len(least), 1)


def fingerprint_versions(docs: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Add ``fingerprint``, and compare each text with other texts in its row.

    ``others`` maps a name to the column that holds the other text. For each
    name, ``fingerprint_<name>`` is that text's fingerprint, ``near_<name>`` its
    likeness to the row's own, and ``shared_<name>`` the number of code points with
    which both begin. Equal texts have equal fingerprints and likeness 1; empty
    texts count as equal to each other and unlike all others.
    """
    kinds = {"string": pa.string(), "double": pa.float64(), "long": pa.int64()}
    fields = [("fingerprint", "string")] + [
        (f"{part}_{name}", kind) for name in others
        for part, kind in (("fingerprint", "string"), ("near", "double"), ("shared", "long"))]
    arrow = pa.struct([(n, kinds[t]) for n, t in fields])

    def read(text: str) -> tuple[PrefixHashes, str]:
        hashes = PrefixHashes(text)
        return hashes, fingerprint(hashes)

    def rows(columns: tuple[pa.Array, ...]):
        known: dict[str, tuple[PrefixHashes, str]] = {}
        for values in zip(*columns):
            texts = [v.as_py() or "" for v in values]
            known = {x: known.get(x) or read(x) for x in texts}  # a text often comes again in the next row
            (own, mark), *rest = (known[x] for x in texts)
            row = [mark]
            for hashes, other in rest:
                row += [other, likeness(mark, other), common_extension(own, hashes)]
            yield tuple(row)

    def run(first: pa.Array, *more: pa.Array) -> pa.Array:
        return pa.array(rows((first, *more)), arrow, size=len(first))

    compare = arrow_udf(run, "struct<" + ",".join(f"`{n}`:{t}" for n, t in fields) + ">").asNondeterministic()
    found = docs.withColumn("_found", compare(F.col(text), *map(F.col, others.values())))
    return found.withColumns({n: F.col(f"_found.{n}") for n, _ in fields}).drop("_found")
