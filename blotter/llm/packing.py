"""Packing of tokenized documents into fixed windows by the sum-of-squares rule.

Documents arrive one by one. An array holds, for every fill level, how many
windows are filled that far. A document goes where the sum of the squared counts
becomes smallest, which keeps windows of many levels at hand, so that most later
documents find one that they fill exactly. Tokens beyond a whole window fill
windows of their own. Each task packs its own documents: no shuffle, and what a
task holds is bounded by the number of windows it may keep open.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from blotter.llm.tokens import tokenizer

WINDOW = 2048
END_OF_DOCUMENT = 1
#: Windows that a task keeps open; at this number it fills them up with cut documents.
MAX_OPEN = 2048
_ROWS = 2000


class Piece(NamedTuple):
    """Part of a document: ``ids`` from position ``start`` of its ``total`` tokens."""

    doc: object
    start: int
    ids: np.ndarray
    total: int


class Packer:
    """Packs documents into windows of ``size`` tokens and hands out the pieces of each closed window."""

    def __init__(self, size: int = WINDOW, max_open: int = MAX_OPEN):
        self.size, self.max_open = size, max_open
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = {}

    def add(self, doc: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; yields the windows that this fills."""
        whole = len(ids) // self.size * self.size
        for i in range(0, whole, self.size):
            yield [Piece(doc, i, ids[i:i + self.size], len(ids))]
        if whole < len(ids):
            window = self._place(Piece(doc, whole, ids[whole:], len(ids)))
            if window:
                yield window
            if self.counts.sum() >= self.max_open:
                yield from self.settle()

    def _place(self, piece: Piece) -> list[Piece] | None:
        n, counts = len(piece.ids), self.counts
        # Change of the sum of squares when a window rises from each level; a full one leaves the sum.
        change = 2 * (counts[n + 1:] - counts[1:self.size - n + 1]) + 2
        change[-1:] -= 1
        change[counts[1:self.size - n + 1] == 0] = np.iinfo(np.int64).max
        level = 0
        if len(change) and change.min() <= 2 * counts[n] + 1:
            level = len(change) - int(change[::-1].argmin())
        window = self._take(level) if level else []
        window.append(piece)
        return self._keep(window, level + n)

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        return self.windows[level].pop()

    def _keep(self, window: list[Piece], level: int) -> list[Piece] | None:
        if level == self.size:
            return window
        self.counts[level] += 1
        self.windows.setdefault(level, []).append(window)
        return None

    def settle(self, last: bool = False) -> Iterator[list[Piece]]:
        """Fill the fullest open windows with the contents of the emptiest, cut to fit.

        At most one window's worth stays open. At the end it is given out in
        windows whose lengths are powers of two, which need no padding.
        """
        levels = np.repeat(np.arange(self.size + 1), self.counts)[::-1].tolist()
        full = sum(levels) // self.size
        kept = [(self._take(x), x) for x in levels[:full]]
        rest = deque(piece for x in levels[full:] for piece in self._take(x))
        for window, level in kept:
            yield window + _cut(rest, self.size - level)
        left = sum(len(x.ids) for x in rest)
        if not last and left:
            self._keep(list(rest), left)
        while last and left:
            size = 1 << left.bit_length() - 1
            yield _cut(rest, size)
            left -= size


def _cut(pieces: deque[Piece], n: int) -> list[Piece]:
    """Take the next ``n`` tokens off ``pieces``."""
    out = []
    while n:
        x = pieces.popleft()
        if len(x.ids) > n:
            pieces.appendleft(x._replace(start=x.start + n, ids=x.ids[n:]))
            x = x._replace(ids=x.ids[:n])
        out.append(x)
        n -= len(x.ids)
    return out


def pack(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", tokenizer_dir: str | None = None,
         window: int = WINDOW) -> DataFrame:
    """Pack whole documents into sequences of at most ``window`` tokens; one row for each piece.

    A document's tokens are those of its text and an end-of-document token, so
    an empty or null text has one. ``start`` counts its tokens before the piece,
    ``length`` those in it, ``doc_tokens`` all; ``offset`` is the piece's place
    in ``sequence_id``, and ``token_ids`` holds little-endian 32-bit ids. Repeated
    rows are packed as often as they occur. ``tokenizer_dir`` defaults to the
    environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    rest = _parse_datatype_string("start long, length long, doc_tokens long, sequence_id long, offset long, "
                                  "token_ids binary")
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, end = tokenizer(folder).ids, Packer(window), np.array([END_OF_DOCUMENT], "<u4")
        kind, number, rows = pa.null(), TaskContext.get().partitionId() << 33, []

        def filled() -> Iterator[list[Piece]]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0).type
                for doc, x in zip(*batch.columns):
                    yield from packer.add(doc.as_py(), np.concatenate([encode(x.as_py() or ""), end]))
            yield from packer.settle(last=True)

        for pieces in filled():
            offset = 0
            for x in pieces:
                rows.append((x.doc, x.start, len(x.ids), x.total, number, offset, x.ids.tobytes()))
                offset += len(x.ids)
            number += 1
            if len(rows) >= _ROWS:
                yield _batch(rows, kind)
                rows.clear()
        if rows:
            yield _batch(rows, kind)

    return source.mapInArrow(run, StructType([StructField("doc_id", source.schema["doc_id"].dataType), *rest]))


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
    types = [kind, *[pa.int64()] * 5, pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
