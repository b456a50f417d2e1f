"""Periodic runs, exact copies and resampling against brute force. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from blotter.llm import exact_copies as copies
from blotter.llm import resampling
from blotter.llm.exact_copies import PerfectHash, drop_exact_copies, exact_copies, index_texts
from blotter.llm.periodic_runs import collapse_runs, find_runs
from blotter.llm.resampling import resample, resampling_scores


def plain_runs(words):
    """All runs by their definition: the smallest period of every stretch that can't be extended."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        begin = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i - begin + p >= max(24, 3 * p):
                    found.setdefault((begin, i - begin + p), p)
                begin = i + 1
    return sorted((start, p, length) for (start, length), p in found.items())


def periodic_text(rng):
    """Pieces with random periods, some cut short or spoilt by another word, between random words."""
    words = []
    for _ in range(rng.randint(1, 6)):
        letters = "ab" if rng.random() < 0.5 else "abcdefgh"
        words += rng.choices(letters, k=rng.randint(0, 20))
        root = rng.choices(letters, k=rng.choice([1, 2, 3, 7, 8, 15, 16, 17, 31, 33, 70]))
        piece = (root * 12)[:rng.randint(1, 8 * len(root) + 20)]
        if rng.random() < 0.3:
            piece[rng.randrange(len(piece))] = "x"
        words += piece
    return words


def test_runs_are_those_of_the_definition(spark):
    rng = random.Random(11)
    texts = [periodic_text(rng) for _ in range(400)] + [["a"] * n for n in (23, 24, 25, 400)]
    rows = [(i, rng.choice([" ", "\n", "\t "]).join(t), "x") for i, t in enumerate(texts)]
    rows += [(None, None, "x"), (1000, "", None), (1001, " \n", None), rows[0], (0, "c " * 30, None), (None, "é " * 24, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(7)
    found = find_runs(docs).withColumn("short", collapse_runs()).collect()
    assert len(found) == len(rows) and sum(bool(r.runs) for r in found) > 150
    for r in found:
        words = (r.text or "").split()
        runs = plain_runs(words)
        assert [(x.start, x.period, x.length) for x in r.runs] == runs
        gone = {i for start, p, length in runs for i in range(start + p, start + length)}
        assert r.short == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert find_runs(docs.limit(0)).count() == 0


def test_perfect_hash_fills_every_slot():
    for n in (1, 2, 1000):
        digests = np.frombuffer(b"".join(hashlib.sha256(b"%d" % i).digest() for i in range(n)), np.uint64).reshape(-1, 4)
        assert sorted(PerfectHash.build(digests).slots(digests)) == list(range(n))


@pytest.mark.parametrize("part_size", [100_000, 7])
def test_copies_of_earlier_and_new_texts(spark, monkeypatch, part_size):
    monkeypatch.setattr(copies, "PART_SIZE", part_size)
    rng = random.Random(12)
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a b", " a b", *(f"text {i}" for i in range(60))]
    old = [(i, rng.choice(texts), "x") for i in range(150)] + [(None, "only without id", "x"), (3, "text 3", "x")]
    new = [(i, rng.choice([*texts, f"new {i % 9}"]), None) for i in range(200, 400)] + [(None, "new 3", None), (None, "z", None)]
    schema = "doc_id long, text string, digest string"
    earlier, later = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)

    def norm(t):
        return re.sub("[\x20\x09-\x0d]+", " ", t or "")

    known, groups, sizes = {}, {}, Counter(norm(t) for _, t, _ in new)
    for rows, into in ((old, known), (new, groups)):
        for i, t, _ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
            if i is not None:
                into.setdefault(norm(t), i)
    index = index_texts(earlier)
    text_of = {hashlib.sha256(norm(t).encode()).digest(): norm(t) for _, t, _ in new}
    found = exact_copies(later, index).collect()
    assert len(found) == len(new)
    for r in found:
        text = text_of[bytes(r.digest)]
        assert r.keep_id == known.get(text, groups.get(text)) and r.group_size == sizes[text]
        assert r.kept == (r.doc_id == r.keep_id)
    stay = drop_exact_copies(later.union(later), index)
    assert stay.columns == later.columns
    assert Counter(norm(r.text) for r in stay.collect()) == Counter(t for t in sizes if t not in known)
    assert exact_copies(later.limit(0), index).count() == 0
    alone = exact_copies(earlier, index_texts(earlier.limit(0))).filter("kept").select("digest").distinct().count()
    assert alone == len({norm(t) for _, t, _ in old})


def plain_features(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", low)
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_scores(rows, target):
    corpus, wanted = Counter(), Counter()
    for texts, counts in (([t for _, t in rows], corpus), (target, wanted)):
        for t in texts:
            counts.update(zlib.crc32(f.encode()) % 10_000 for f in plain_features(t)[1])
    s, t = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(10_000)]
    found = []
    for i, text in rows:
        n, own = plain_features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10_000] for f in own)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        found.append((i, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    return found


def test_resampling_scores_and_draw(spark, monkeypatch):
    monkeypatch.setattr(resampling, "RANKED_ROWS", 50)
    monkeypatch.setattr(resampling, "_SLICE", 1000)
    rng = random.Random(13)
    vocabulary = ["Wort", "ÉTÉ", "a", "B2", "c-d", "e_f", "--", "x y", "日本", "Z"]
    lines = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 9))) for _ in range(40)]
    rows = [(i, rng.choice(["\n", "\n\n", "\r\n"]).join(rng.choices(lines, k=rng.randint(0, 12)))) for i in range(600)]
    rows += [(None, "a " * 30), (700, None), (701, "one"), (702, "\n"), (5, rows[5][1])]
    target = ["a B2 a b2", "日本 a\nWort", None]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, rank string").repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling_scores(docs, wanted, percent=20).collect()
    plain = plain_scores(rows, target)
    assert Counter(tuple(r)[:5] for r in found) == Counter(plain)
    fits = sorted(((-p[4], p[0] is not None, p[0] or 0) for p in plain if p[1] >= 20))
    drawn = sorted((r for r in found if r.rank), key=lambda r: r.rank)
    assert [r.rank for r in drawn] == list(range(1, len(fits) // 5 + 1))
    assert [(-r.score, r.doc_id is not None, r.doc_id or 0) for r in drawn] == fits[:len(drawn)]
    picked = resample(docs, wanted)
    assert picked.columns == docs.columns and picked.count() >= len(fits) // 20
    assert resampling_scores(docs.limit(0), wanted).count() == 0
