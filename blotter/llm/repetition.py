"""Quality rules that measure how much of a text repeats itself.

Word n-grams of several lengths get rolling hashes in numpy. Every n-gram whose
hash occurs twice in the text marks its words; the share of characters inside
marked words, and inside repeated lines, decides whether the text is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import text_function

#: Largest share of a text's characters inside n-grams that occur at least twice, by length in words.
MAX_REPEATED_SHARE = {2: 0.40, 3: 0.30, 5: 0.25, 6: 0.24, 8: 0.22, 10: 0.20}
#: Any long text uses short n-grams again. Those under five words count only if they recur within so many words.
NEAR = 50
#: Largest share of a text's characters inside lines equal to an earlier line.
MAX_LINE_SHARE = 0.25
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

SYMBOLS = b"#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"
_BASE = np.uint64(0x9E3779B97F4A7C15)

_FIELDS = [("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"), ("n_dup_lines", "long"),
           ("n_repeat_words", "long"), ("line_share", "double"), ("ngram_shares", "array<double>")]
_ARROW = pa.struct([(n, {"long": pa.int64(), "double": pa.float64()}.get(t, pa.list_(pa.float64())))
                    for n, t in _FIELDS])


def repeated_words(words: list[bytes], lengths: tuple[int, ...]) -> dict[int, np.ndarray]:
    """For each n-gram length, which words lie in an n-gram that occurs at least twice.

    N-grams of less than five words must do so within ``NEAR`` words.
    The hash of a longer n-gram extends that of the shorter one by a word. Once
    no n-gram of a length repeats, no longer one can, and the masks stay empty.
    """
    n = len(words)
    masks = {k: np.zeros(n, bool) for k in lengths}
    codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    rolled = codes
    for k in range(2, min(max(lengths), n) + 1):
        rolled = rolled[:-1] * _BASE + codes[k - 1:]
        if k not in masks:
            continue
        order = np.argsort(rolled, kind="stable" if k < 5 else None)
        same = rolled[order[1:]] == rolled[order[:-1]]
        if not same.any():
            break
        if k < 5:
            same &= np.diff(order) <= NEAR
        starts = np.zeros(len(rolled), bool)
        starts[order[1:][same]] = True
        starts[order[:-1][same]] = True
        edges = np.zeros(n + 1, np.int64)
        edges[:len(rolled)] += starts
        edges[k:] -= starts
        masks[k] = np.cumsum(edges[:-1]) > 0
    return masks


def measure(text: str) -> tuple:
    """The repetition figures of one text, in the order of the result's fields."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    word_chars = len(text) - len(raw) + sum(map(len, words))
    n_symbols = len(raw) - len(raw.translate(None, SYMBOLS))

    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    n_dup_lines = line_chars = 0
    if len(set(lines)) < len(lines):
        seen: set[str] = set()
        for x in lines:
            if x in seen:
                n_dup_lines += 1
                line_chars += len(x)
            seen.add(x)

    masks = repeated_words(words, tuple(MAX_REPEATED_SHARE))
    shares = [0.0] * len(masks)
    if any(m.any() for m in masks.values()):
        sizes = np.fromiter((len(w.decode("utf-8", "replace")) for w in words), np.int64, len(words))
        shares = [float(sizes[m].sum() / word_chars) for m in masks.values()]
    return (len(words), word_chars, n_symbols, n_dup_lines, int(masks[5].sum()),
            line_chars / max(len(text), 1), shares)


_measure = text_function(measure, "struct<" + ",".join(f"{n}:{t}" for n, t in _FIELDS) + ">", _ARROW)


def _base_failed(m) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def _kept(m) -> Column:
    fits = ~_base_failed(m) & (m["line_share"] <= MAX_LINE_SHARE)
    for i, most in enumerate(MAX_REPEATED_SHARE.values()):
        fits &= m["ngram_shares"][i] <= most
    return fits


def repetition_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add each text's repetition figures and the verdict ``kept``.

    ``base_failed`` marks texts under ten words and texts with over a fifth of
    their words in repeated five-word windows. Others are kept unless a share of
    repeated n-grams (``ngram_shares``, by the lengths of
    ``MAX_REPEATED_SHARE``) or of repeated lines (``line_share``) is too large.
    An empty text has no words and fails. Repeated rows get equal verdicts.
    """
    m = F.col("_measured")
    return (docs.withColumn("_measured", _measure(F.col(text)))
            .withColumns({name: m[name] for name, _ in _FIELDS}
                         | {"base_failed": _base_failed(m), "kept": _kept(m)})
            .drop("_measured"))


def drop_repetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass the rules, with their own columns only."""
    return (docs.withColumn("_measured", _measure(F.col(text)))
            .filter(_kept(F.col("_measured")))
            .drop("_measured"))
