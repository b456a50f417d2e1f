"""The whole pipeline and the corpus queries over a small folder of odd tables. All texts and credentials are made up."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from blotter.llm import queries
from blotter.session import table

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = "river stone cloud table window garden paper music winter morning bread silver lamp road hill".split()


def _documents():
    rng = random.Random(17)

    def prose(n):
        return " ".join(f"{rng.choice(WORDS)}{rng.randint(0, 99)}" for _ in range(n))

    texts = [prose(rng.randint(12, 200)) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " \n", None, "", "  ", "same words " * 40, prose(5000)]
    texts += [f"{prose(30)} password: Hunter2abcdefghi{i} {prose(30)}" for i in range(3)]
    texts += [f"{prose(20)} AKIA{'Q' * 16} and {'0f' * 8} {prose(20)}"]
    return [(i, t, rng.choice(["en", None]), rng.choice(["web", "web", "books", None]), len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(_documents(), DOCUMENT).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_every_stage_works_on_what_the_one_before_it_kept(spark, folder):
    docs = table(spark, folder, "documents")
    columns, before, kept = docs.columns, docs.count(), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == columns
    texts = {r.doc_id: r.text for r in kept["quality_rules"]}
    assert len(kept["quality_rules"]) < before and not {63, 64, 65, 66} & set(texts) and 0 in texts
    ids = [r.doc_id for r in kept["near_duplicates"]]
    assert len(ids) == len(set(ids)) and 0 in ids and not {60, 61, 62} & set(ids)
    clean = {r.doc_id: r.text for r in kept["secret_scan"]}
    assert set(clean) == set(ids)
    assert all("Hunter2" not in t and "AKIAQ" not in t for t in clean.values())
    assert sum(t != texts[i] for i, t in clean.items()) == 4
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = sum(len(encode.encode(r.text, add_special_tokens=False).ids) + 1 for r in kept["source_mix"])
    assert sum(r.length for r in kept["packing"]) == tokens


def test_pipeline_of_an_empty_table(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], DOCUMENT).write.parquet(f"{path}/documents.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0


def test_checksums_of_packed_pieces(spark, folder):
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: encode.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in _documents()}
    found = queries.packed_sequences(spark, folder).collect()
    for r in found:
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert (r.length, r.ids_crc32, r.doc_tokens) == (len(piece), zlib.crc32(piece.tobytes()), len(ids[r.doc_id]))
    assert sum(r.length for r in found) == sum(map(len, ids.values()))


def test_span_texts_of_secrets(spark, folder):
    patterns = {"assign": r"password: [A-Za-z0-9]+", "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
    texts = {i: t or "" for i, t, *_ in _documents()}
    for r in queries.secret_spans(spark, folder).collect():
        found = sorted((m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, p) in enumerate(patterns.items())
                       for m in re.finditer(p, texts[r.doc_id]))
        joined = ",".join(x for *_, x in found)
        assert (r.base_sha256, r.spans) == (hashlib.sha256(joined.encode()).hexdigest(), joined)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(n == k for _, n, _ in found) for k in range(3)]


def test_copies_and_runs_as_digests(spark, folder):
    rows = {i: t or "" for i, t, *_ in _documents()}
    one_space = {i: re.sub("[\x20\x09-\x0d]+", " ", t) for i, t in rows.items()}
    for r in queries.copied_documents(spark, folder).collect():
        same = [i for i, t in one_space.items() if t == one_space[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(one_space[r.doc_id].encode()).hexdigest()
    found = {r.doc_id: r for r in queries.run_digests(table(spark, folder, "documents")).collect()}
    top = found[66]  # "same words", forty times
    assert (top.n_runs, top.start, top.length, top.period, top.exponent_milli) == (1, 0, 80, 2, 40_000)
    assert top.runs_sha256 == hashlib.sha256(b"0,80,2\n").hexdigest()
    assert top.collapsed_sha256 == hashlib.sha256(b"same words").hexdigest()
    assert found[63].n_runs == 0 and found[63].start is None
    assert found[63].runs_sha256 == found[63].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
