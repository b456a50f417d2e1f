"""Tokens, packing and source mixing: exact round trips and plain versions of the targets."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.mixing import mix, mix_counts
from blotter.llm.packing import Packer, pack
from blotter.llm.tokens import tokenizer

ODD = ["", " ", "a", "a  b\n\n c ", "don't 's it'll", "\ta", "x\u00a0y \u00a0z", "a \x1cb", "é1a2,,b", "a\n", "a\r\nb c",
       "日本語 テスト。", "a 　b", "x\x85 y", "one two\nthree four.", "😀 😀"]


@pytest.fixture(scope="module")
def encode():
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: plain.encode(text, add_special_tokens=False).ids


def test_word_lookup_gives_the_vocabularys_ids(encode):
    own = tokenizer(os.environ["TOKENIZER_DIR"])
    for text in ODD + ODD:
        assert own.ids(text).tolist() == encode(text)


def test_packer_places_by_sum_of_squares():
    packer = Packer(size=10, max_open=100)
    closed = [w for n in (6, 3, 4, 7, 1, 3) for w in packer.add(n, np.arange(n))]
    assert [[p.doc for p in w] for w in closed] == [[6, 3, 1], [7, 3]]
    assert packer.counts.tolist() == [0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0]


def test_every_token_lies_in_one_piece_without_padding(spark, encode):
    rng = random.Random(6)
    texts = [None, *ODD, "word " * 6000, *(" ".join(rng.choices(["alpha", "be", "c"], k=k)) for k in range(0, 4000, 90))]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(3, texts[3], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    pieces = pack(docs).collect()
    whole = {i: encode(t or "") + [1] for i, t, _ in rows}
    seen = {i: [] for i in whole}
    windows = {}
    for p in pieces:
        ids = np.frombuffer(p.token_ids, "<u4").tolist()
        assert ids == whole[p.doc_id][p.start:p.start + p.length] and p.doc_tokens == len(whole[p.doc_id])
        seen[p.doc_id] += range(p.start, p.start + p.length)
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert all(sorted(s) == sorted([*range(len(whole[i]))] * (1 + (i == 3))) for i, s in seen.items())
    for spans in windows.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0
    assert pack(docs.limit(0)).count() == 0


def plain_targets(sizes, weights=(5, 2, 1), budget=1.5, most=2):
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), weights * len(sizes)))
    left, open_, target = budget * sum(sizes.values()), set(sizes), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def test_mix_reaches_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, " ".join("w" * rng.randint(1, 40)), rng.choice(["big"] * 6 + ["a", "b", "É", "", None]), 1)
            for i in range(3000)]
    rows += [(5000, None, "a", 1), (5001, "", "void", 1), (None, "x y", "a", 1), (7, "z", None, 1), (7, "z", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, times int")
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    found = mix_counts(docs)
    by = {r.source: r for r in found.groupBy("source").agg(
        F.sum(F.col("size") * F.col("times")).alias("taken"), F.first("target").alias("target"),
        F.first("source_size").alias("size"), F.max("times").alias("most"), F.count("*").alias("n")).collect()}
    targets = plain_targets(sizes)
    assert sum(r.n for r in by.values()) == len(rows)
    for source, r in by.items():
        assert r["size"] == sizes[source] and abs(r.target - targets[source]) < 1e-6 * max(targets[source], 1)
        assert abs(r.taken - r.target) <= 40 and r.most <= 2
    assert sorted(map(str, found.collect())) == sorted(map(str, mix_counts(docs.repartition(5)).collect()))
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == found.agg(F.sum("times")).first()[0]
    assert mix(docs.limit(0)).count() == 0
