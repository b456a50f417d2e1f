"""A quality classifier trained by co-training on two views of a document.

One view sees what the text is made of: the shapes of its words and how often
they repeat. The other sees what is known about the page: source, language,
length and layout. Each view's model labels the unlabelled documents that it is
surest of for the other one, over several rounds. The two scores, calibrated on
labelled documents set aside for that, give the final one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.linear import feature_ids, fit, score, sigmoid
from blotter.llm.samples import held_out, labelled_sample
from blotter.llm.texts import saved, text_function

#: Labelled documents that the models learn from at most.
SAMPLE_ROWS = 8_000
#: Rounds in which each view labels unlabelled documents for the other: so many of each class, if it is so sure of them.
ROUNDS, PSEUDO_ROWS, SURE = 4, 400, 0.9

_SHAPES = [(re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d+"), "0"), (re.compile(r"([^\w\s])\1+"), r"\1\1")]


def _level(x: float) -> int:
    """Powers of two below a number or share, in halves."""
    return int(2 * np.log2(max(x, 1e-3)))


def content_features(text: str) -> list[int]:
    """Word shapes by how common they are in the text, and how varied its words and lines are."""
    words = text.split()
    n = max(len(words), 1)
    shapes: Counter[str] = Counter()
    for word, times in Counter(words).items():
        if word.isalpha():
            shapes["A" if word.isupper() and len(word) > 1 else "a"] += times
        else:
            for pattern, by in _SHAPES:
                word = pattern.sub(by, word)
            shapes[word[:8]] += times
    lines = [x for x in text.split("\n") if x]
    names = [f"shape {s}" for s in shapes]
    names += [f"shape {s} {_level(k / n)}" for s, k in shapes.items()]
    names += [f"upper {_level(sum(map(str.isupper, words)) / n)}", f"varied {_level(len(set(words)) / n)}",
              f"lines {_level(len(set(lines)) / max(len(lines), 1))}"]
    return feature_ids(names)


def page_features(page: dict) -> list[int]:
    """Source, language, length and layout of a document, alone and in pairs."""
    text = page["text"] or ""
    n_lines = text.count("\n") + 1
    own = [f"source {page['source']}", f"lang {page['lang']}", f"length {_level(len(text))}",
           f"lines {_level(n_lines)}", f"line length {_level(len(text) / n_lines)}"]
    return feature_ids(own + [f"{a}, {b}" for i, a in enumerate(own) for b in own[:i]])


def _views(page: dict) -> tuple[list[int], list[int]]:
    return content_features(page["text"] or ""), page_features(page)


_IDS = pa.list_(pa.int32())
_features = text_function(_views, "struct<content:array<int>,page:array<int>>",
                          pa.struct([("content", _IDS), ("page", _IDS)]))


class Model(NamedTuple):
    """Weights of both views, and of their scores in the final one (bias last)."""

    content: np.ndarray
    page: np.ndarray
    joint: np.ndarray

    def likelihood(self, content: list[int], page: list[int]) -> float:
        """Likelihood of good quality, between 0 and 1."""
        return float(sigmoid(self.joint @ [score(self.content, content), score(self.page, page), 1.0]))


def calibrate(scores: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of the score columns and a bias that make likelihoods match the labels, by Newton's method."""
    x = np.column_stack([scores, np.ones(len(scores))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (p - labels) + 0.1 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


def co_train(labelled: list[tuple[list[int], list[int]]], labels: np.ndarray,
             surest: Callable[[int, np.ndarray], Iterable[tuple[list[int], float]]], rounds: int = ROUNDS) -> Model:
    """Train both views; every fifth labelled document only calibrates.

    ``surest`` gives, for a view and its weights, the other view's features and the
    label of the unlabelled documents that it is surest of.
    """
    last = np.arange(len(labels)) % 5 == 4
    examples = [([x[v] for x, c in zip(labelled, last) if not c], list(labels[~last])) for v in (0, 1)]
    for _ in range(rounds if len(labels) else 0):
        models = [fit(*x) for x in examples]
        for view, other in ((0, 1), (1, 0)):
            for ids, label in surest(view, models[view]):
                examples[other][0].append(ids)
                examples[other][1].append(label)
    models = [fit(*x) for x in examples]
    test = [x for x, c in zip(labelled, last) if c]
    scores = np.array([[score(m, x[v]) for v, m in enumerate(models)] for x in test]).reshape(-1, 2)
    return Model(*models, calibrate(scores, labels[last]))


class _Pool:
    """The unlabelled documents, as a table of both views' features; each is labelled once for a view."""

    def __init__(self, table: DataFrame):
        self.table, self.taken = table, ([], [])

    def surest(self, view: int, weights: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """See :func:`co_train`. Spark scores all documents; only the surest reach the driver."""
        own, other = (("content", "page"), ("page", "content"))[view]
        likelihood = text_function(lambda ids: float(sigmoid(score(weights, ids or []))), "double", pa.float64())
        scored = (self.table.filter(~F.col("key").isin(self.taken[view])).select("key", other, likelihood(F.col(own)).alias("p")))
        good = scored.filter(F.col("p") >= SURE).orderBy(F.desc("p"), "key").limit(PSEUDO_ROWS)
        poor = scored.filter(F.col("p") <= 1 - SURE).orderBy("p", "key").limit(PSEUDO_ROWS)
        for row in good.unionByName(poor).toArrow().to_pylist():
            self.taken[view].append(row["key"])
            yield row[other], float(row["p"] > 0.5)


def _page(text: str) -> Column:
    return F.struct(F.col(text).alias("text"), *[F.col(x).cast("string").alias(x) for x in ("source", "lang")])


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", doc_id: str = "doc_id",
          sample_rows: int = SAMPLE_ROWS) -> Model:
    """Co-train on at most ``sample_rows`` labelled documents and all unlabelled ones outside the test fold."""
    found = saved(docs.select(doc_id, _features(_page(text)).alias("x")), "quality-features")
    rows = labelled_sample(found, labels, label, sample_rows, doc_id).select("x.*", "label").toArrow().to_pylist()
    free = saved(found.filter(~held_out(doc_id)).join(labels.select(doc_id), doc_id, "left_anti").select("x.*")
                 .select(F.xxhash64("content", "page").alias("key"), "content", "page").dropDuplicates(["key"]), "quality-pool")
    return co_train([(r["content"], r["page"]) for r in rows], np.array([r["label"] for r in rows], float),
                    _Pool(free).surest)


def score_quality(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score``, the likelihood of good quality, for every whole text; empty ones included."""
    return docs.withColumn("score", text_function(lambda x: model.likelihood(*_views(x)), "double", pa.float64())(
        _page(text)))
