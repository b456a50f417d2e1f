"""SimHash near-duplicates, fingerprints and connected components against brute force."""

import os
import random
import string

import xxhash

from blotter.llm.components import connected_components
from blotter.llm.fingerprints import PrefixHashes, common_extension, fingerprint, fingerprint_versions, likeness
from blotter.llm.simhash import drop_near_duplicates, near_duplicates, similar_fingerprints

SCHEMA = "doc_id long, text string, source string, fingerprint string, component_id string"


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = chain + [(7, i) for i in range(8, 30)] + [(200, 201), (201, 202), (202, 200), (5, 5), (200, 201)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 30)}, 200: 200, 201: 200, 202: 200}
    assert found == expected


def test_links_connect_exactly_the_close_fingerprints(spark):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        base = rng.getrandbits(64)
        values.add(base)
        for _ in range(25):
            values.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = similar_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    pairs = {(r.a % (1 << 64), r.b % (1 << 64)) for r in links}
    assert all((a ^ b).bit_count() <= 2 for a, b in pairs)
    near = components(sorted(values), lambda a, b: (a ^ b).bit_count() <= 2)
    assert components(sorted(values), lambda a, b: (a, b) in pairs or (b, a) in pairs) == near


def odd_documents():
    rng = random.Random(1)
    words = ["".join(rng.choices(string.ascii_letters, k=5)) for _ in range(300)]
    long = " ".join(rng.choices(words, k=3000))
    texts = [None, "", " \n\t", "one", "One", "a b c", "A  b\nc", "été\u00a0noir x y", long, long + " end", long[:-1],
             " ".join(words), " ".join(words), " ".join(words[:150])]
    rows = [(i, t, None if i % 3 else "s", "own", None) for i, t in enumerate(texts)]
    return rows + [rows[-1], (20, texts[-1], "s", None, "x")]


def test_near_duplicates_match_brute_force(spark):
    rows = odd_documents()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    prints = {r[0]: plain_simhash(r[1]) for r in rows}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    roots = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in found} == roots


def test_one_document_of_each_component_stays(spark):
    rows = odd_documents() + [(None, "one", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    roots = {r.component_id for r in near_duplicates(docs).collect()}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(roots)


def test_near_duplicates_of_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0


def test_common_extension_matches_character_comparison():
    rng = random.Random(3)
    texts = ["", "a", "ab" * 50] + ["".join(rng.choices("abé😀", k=rng.randint(1, 60))) for _ in range(20)]
    for a in texts:
        for b in texts:
            i, j = rng.randint(0, len(a)), rng.randint(0, len(b))
            expected = len(os.path.commonprefix([a[i:], b[j:]]))
            assert common_extension(PrefixHashes(a), PrefixHashes(b), i, j) == expected


def test_spans_hash_alike_wherever_they_stand():
    text = "some words, some words, and some more"
    spans = PrefixHashes(text).spans(10)
    cut = [text[i:i + 10] for i in range(len(text) - 9)]
    assert all((a == b) == (x == y) for a, x in zip(cut, spans) for b, y in zip(cut, spans))


def test_fingerprints_of_edited_texts(spark):
    rng = random.Random(9)
    text = "".join(rng.choices(string.ascii_lowercase + "   ", k=4000))
    other = "".join(rng.choices(string.ascii_lowercase + "   ", k=4000))
    rows = [(text, text[:3000] + other[:1000], other), (text, text, None), (None, "", "x"), ("", "ab", "")]
    frame = spark.createDataFrame(rows, "text string, edited string, next string")
    a, b, c, d = fingerprint_versions(frame, "text", {"edited": "edited", "next": "next"}).collect()
    assert a.near_edited > 0.4 and a.near_next < 0.1 and a.shared_edited >= 3000
    assert b.fingerprint == b.fingerprint_edited == a.fingerprint and b.near_edited == 1.0
    assert c.fingerprint == c.fingerprint_edited and c.near_edited == 1.0 and c.near_next == 0.0
    assert d.near_edited == 0.0 and d.near_next == 1.0
    assert likeness(fingerprint(PrefixHashes(text)), a.fingerprint) == 1.0
