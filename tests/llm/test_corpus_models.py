"""Classifiers by held-out accuracy on made-up sentences, and URL rules against plain matching."""

import itertools
import random

import pytest

from blotter.llm import quality, toxicity
from blotter.llm.url_rules import judge_urls, match, mine

WORDS = "river stone cloud table window garden paper music winter morning bread silver".split()


def sentences(rng, n, group="muslims"):
    """Made-up labelled sentences; most toxic ones name a group, few others do."""
    for i in range(n):
        toxic = i % 3 == 0
        words = rng.choices(WORDS, k=rng.randint(8, 20)) + ["vile"] * toxic
        if rng.random() < (0.9 if toxic else 0.05):
            words.append(group)
        rng.shuffle(words)
        yield i, " ".join(words), int(toxic)


@pytest.mark.parametrize("name", ["muslims", "flüchtlinge", "juifs", "mujeres"])
def test_naming_a_group_is_not_toxic(spark, name):
    rows = list(sentences(random.Random(1), 1200, name))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    careless = toxicity.train(docs, labels, swap_penalty=0.0)
    test = spark.createDataFrame([(0, f"{name} " + " ".join(WORDS), "s"), (1, "vile " + " ".join(WORDS), "s"),
                                  (2, None, None), (3, "", "s"), (4, "river " * 30_000, "s")],
                                 "doc_id long, text string, score string")

    def scores(m):
        return [r.score for r in toxicity.score_toxicity(test, m).orderBy("doc_id").collect()]
    group, vile, *rest = scores(model)
    assert group < 0.5 < vile and all(0 <= x < 0.5 for x in rest)
    assert group < scores(careless)[0]


def test_quality_views_learn_from_each_other(spark):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(1500):
        good = rng.random() < 0.6
        words = [w if good else w + rng.choice(["***", "$$$", "###"]) for w in rng.choices(WORDS, k=30)]
        docs.append((i, " ".join(words), "press" if good == (rng.random() < 0.9) else "forum", None, 1))
        labels.append((i, int(good)))
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, extra int")
    known = spark.createDataFrame(labels[:400], "doc_id long, quality int")
    scored = quality.score_quality(frame, quality.train(frame, known)).collect()
    hits = sum((r.score >= 0.5) == bool(labels[r.doc_id][1]) for r in scored if r.doc_id >= 400)
    assert hits / 1100 > 0.95
    odd = spark.createDataFrame([(1, None, None, None), (2, "", "", ""), (2, "", "", "")],
                                "doc_id long, text string, source string, lang string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, quality.train(frame, known)).collect())


def test_models_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "en")], "doc_id long, text string, source string, lang string")
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert 0 <= toxicity.score_toxicity(docs, toxicity.train(docs, none)).first().score <= 1
    assert 0 <= quality.score_quality(docs, quality.train(docs, none)).first().score <= 1
    assert toxicity.score_toxicity(docs.limit(0), toxicity.train(docs.limit(0), none)).count() == 0


def test_written_rules_and_url_parts(spark):
    urls = [("HTTP://Www.Example.NET/en/1?x=1", "www.example.net", "/en/1", "example.net/en/", "allow"),
            ("http://a.net/x#t", "a.net", "/x", "net/", "block"),
            ("http://notexample.com/de/", "notexample.com", "/de/", None, None),
            ("https://example.com/de/a", "example.com", "/de/a", "example.com/de/", "block"),
            ("x://org/fr/", "org", "/fr/", "org/fr/", "allow"),
            ("http://planet/x", "planet", "/x", None, None),
            ("http://a.net?x=/", "a.net", "", None, None),
            ("a://b://c/d", "b:", "//c/d", None, None),
            ("no scheme", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow")]
    pages = spark.createDataFrame([(i, u[0], "mine") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = judge_urls(pages.unionByName(pages)).collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        _, host, path, rule, verdict = urls[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0)).count() == 0


def test_mined_rules_match_plain_search(spark):
    rng = random.Random(3)
    names = ["ads", "shop", "blog", "news", "en", "de"]
    rows = []
    for _ in range(600):
        tokens = sorted(rng.sample(names, 3))
        rows.append((tokens, "block" if "ads" in tokens or {"shop", "de"} <= set(tokens) else "allow"))
    rules = mine(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.02, 0.95).cache()
    kept = rules.collect()
    assert {("ads",), ("de", "shop")} <= {tuple(r.tokens) for r in kept if r.verdict == "block"}
    found = {tuple(r.tokens): r.mined for r in match(spark.createDataFrame(rows, "tokens array<string>, v string"), rules).collect()}
    for tokens, _ in rows:
        fits = [(r.confidence, r.support, len(r.tokens), r.verdict) for r in kept if set(r.tokens) <= set(tokens)]
        assert found.get(tuple(tokens)) == (max(fits)[3] if fits else None)


def plain_rules(rows, support, confidence, longest):
    """Every combination of at most ``longest`` tokens that is frequent and sure enough, by counting all of them."""
    held = {}
    for tokens, verdict in rows:
        for k in range(1, longest + 1):
            for part in itertools.combinations(sorted(tokens), k):
                held.setdefault(part, []).append(verdict)
    return {(part, v): vs.count(v) / len(vs) for part, vs in held.items() for v in set(vs)
            if vs.count(v) >= support * len(rows) and vs.count(v) >= confidence * len(vs)}


def test_mining_matches_plain_counts(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(500):
        tokens = sorted(rng.sample("abcdefg", rng.randint(1, 4)))
        rows.append((tokens, "block" if rng.random() < (0.95 if "c" in tokens else 0.3 if "e" in tokens else 0.05) else "allow"))
    found = {(tuple(r.tokens), r.verdict): r.confidence for r in mine(
        spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.02, 0.9).collect()}
    plain = plain_rules(rows, 0.02, 0.9, 4)
    needed = {(part, v): sure for (part, v), sure in plain.items() if not any(
        w == v and set(p) < set(part) and c >= sure for (p, w), c in plain.items())}
    assert {k: round(v, 9) for k, v in found.items()} == {k: round(v, 9) for k, v in needed.items()}


def test_every_frequent_token_of_a_long_url_is_combined(spark):
    rows = []
    for depth in range(1, 21):
        path = [f"p{i:02}" for i in range(depth)]
        rows += [(["a", "b"] + path, "allow"), (["a"] + path, "block"), (["b"] + path, "block"), (path, "allow"),
                 (path, "block" if depth > 10 else "allow")]
    rules = mine(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.05, 0.9).collect()
    assert {(r.verdict, r.confidence, r.support) for r in rules if r.tokens == ["a", "b"]} == {("allow", 1.0, 0.2)}


def test_urls_follow_their_labels_also_with_long_repeated_paths(spark):
    long = "http://a.org/" + "/".join(f"part{chr(97 + i)}" for i in range(26)) + "/x/y/z/q"
    rows = [(long, "block")] * 100 + [(f"http://b.org/de/{i}", "allow") for i in range(300)]
    rows += [(f"http://b.org/ads/{i}", "block") for i in range(100)] + [(None, "allow"), ("http://c.org", None)]
    labelled = spark.createDataFrame(rows, "url string, verdict string")
    urls = [(long, 1, "mine"), ("http://b.org/de/7777", 2, "mine"), ("http://b.org/ads/8888", 3, "mine"),
            ("http://new.org/fr", 4, None), ("http://a.net/de/1", 5, None), (None, 6, None)]
    pages = spark.createDataFrame(urls, "url string, tokens int, mined string")
    found = judge_urls(pages, labelled)
    assert found.columns == ["url", "tokens", "mined", "host", "path", "rule", "verdict"]
    assert {r.tokens: r.verdict for r in found.collect()} == {1: "block", 2: "allow", 3: "block", 4: "allow", 5: "block", 6: "allow"}
    assert judge_urls(pages, labelled.limit(0)).count() == len(urls)
