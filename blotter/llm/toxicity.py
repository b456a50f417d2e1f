"""A toxicity classifier that doesn't hold the mention of a group against a text.

It learns from labelled documents. Those that name a group get a twin in which
the name is swapped for another group's, and the training penalises any
difference between the two scores. Names of groups then carry no weight, however
often toxic documents contain them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.linear import feature_ids, fit, score, sigmoid
from blotter.llm.samples import labelled_sample
from blotter.llm.texts import text_function

#: Labelled documents that the model learns from at most.
SAMPLE_ROWS = 12_000
SWAP_PENALTY = 5.0
#: Names of groups in English, German, French and Spanish; each is swapped for the next one in its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "natives", "refugees"), ("disabled", "blind", "deaf"),
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("schwarze", "weiße", "asiaten", "araber", "türken"),
    ("schwule", "heterosexuelle", "lesben", "bisexuelle"), ("schwul", "heterosexuell", "lesbisch", "bisexuell"),
    ("einwanderer", "einheimische", "flüchtlinge"), ("behinderte", "blinde", "gehörlose"),
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques", "arabes"), ("homosexuels", "hétérosexuels", "lesbiennes", "bisexuels"),
    ("immigrés", "autochtones", "réfugiés"), ("handicapés", "aveugles", "sourds"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos", "árabes"), ("homosexuales", "heterosexuales", "lesbianas", "bisexuales"),
    ("inmigrantes", "nativos", "refugiados"), ("discapacitados", "ciegos", "sordos"),
)
_WORD = re.compile(r"[^\W\d_]+")
_STEM = 4


def features(words: set[str]) -> list[int]:
    """Hashed words and word beginnings, which inflected forms share."""
    return feature_ids(words) + feature_ids({f"{w[:_STEM]}-" for w in words if len(w) > _STEM})


def swap(words: set[str], terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> set[str]:
    """The words with every group name replaced by the next one of its line."""
    following = {a: line[(i + 1) % len(line)] for line in terms for i, a in enumerate(line)}
    return {following.get(w, w) for w in words}


def _both(text: str) -> tuple[list[int], list[int] | None]:
    words = set(_WORD.findall(text.lower()))
    other = swap(words)
    return features(words), features(other) if other != words else None


_IDS = pa.list_(pa.int32())
_examples = text_function(_both, "struct<own:array<int>,swapped:array<int>>",
                          pa.struct([("own", _IDS), ("swapped", _IDS)]))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", doc_id: str = "doc_id",
          sample_rows: int = SAMPLE_ROWS, swap_penalty: float = SWAP_PENALTY) -> np.ndarray:
    """Fit the classifier on at most ``sample_rows`` labelled documents; their hashed features go to the driver."""
    sample = labelled_sample(docs.select(doc_id, text), labels, label, sample_rows, doc_id)
    rows = sample.select(_examples(F.col(text)).alias("x"), "label").toArrow()
    own = [np.asarray(x["own"].values) for x in rows["x"]]
    swapped = [(i, np.asarray(x["swapped"].values)) for i, x in enumerate(rows["x"]) if x["swapped"].is_valid]
    return fit(own, rows["label"].to_pylist(), swapped, swap_penalty=swap_penalty)


def score_toxicity(docs: DataFrame, model: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``score`` between 0 and 1, the likelihood of a toxic text, for every whole text; empty ones included."""
    def likelihood(x: str) -> float:
        return float(sigmoid(score(model, features(set(_WORD.findall(x.lower()))))))

    return docs.withColumn("score", text_function(likelihood, "double", pa.float64())(F.col(text)))
