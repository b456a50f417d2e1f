"""Repetition rules, secret scan and main text against plain versions of the same rules."""

import base64
import gzip
import itertools
import random
import re
import time
import tracemalloc
import urllib.parse
import zlib
from collections import Counter

from blotter.llm import secrets
from blotter.llm.main_text import extract_main_text, main_text, minimum_cut
from blotter.llm.repetition import drop_repetitive, repetition_rules
from blotter.llm.secrets import find, find_secrets, redact, redact_secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_figures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_repetition_figures_match_plain_counts(spark):
    rng = random.Random(2)
    texts = [None, "", "\n \n", "a b c d e a b c d e", "x\nx\n\nx\u00a0y\x1cz", "été " * 40, "#|<> $% &* ok"]
    texts += [" ".join(rng.choices("abcdefgh", k=k)) + "\n" * (k % 3) + "line one\nline one" for k in range(0, 300, 7)]
    texts += [" ".join(f"w{i}" for i in range(50_000))]
    docs = spark.createDataFrame([(i, t, "mine", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept string, extra int")
    for r in repetition_rules(docs).collect():
        n_words, *rest = plain_figures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n_words, *rest)
        assert r.base_failed == (n_words < 10 or 100 * rest[-1] > 20 * n_words)
        assert not (r.base_failed and r.kept) and r.extra == 1
    left = drop_repetitive(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in repetition_rules(docs).filter("kept").collect()}
    assert len(texts) - 1 in {r.doc_id for r in left.collect()}


def test_short_repeats_decide_only_close_to_each_other(spark):
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(w for w in words[:8] for _ in range(5)),  # each word five times
             " ".join(f"buy now {w}" for w in words[:30]),
             " ".join(f"of the {w}" if i % 60 == 0 else w for i, w in enumerate(words)),
             " ".join(words[i + k] for i in range(0, 399, 3) for k in range(3)) + " "
             + " ".join(f"{words[i]} {words[i + 1]} {words[i + 2]} x{i}" for i in range(0, 396, 3))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.base_failed, r.kept) for r in repetition_rules(docs).collect()}
    assert found == {0: (False, False), 1: (False, False), 2: (False, True), 3: (False, True)}


# All credentials in these tests are made up.
PLAIN = 'password = "abcdefghijkl"'


def test_secrets_in_plain_sight():
    text = f"é {PLAIN}, AKIA{'Q' * 16} and {'0f' * 8}; token: short, AKIAQ, {'0f' * 7}"
    found = [(kind, text[a:b]) for kind, a, b, plain in find(text) if plain]
    assert found == [("assign", PLAIN[:-1]), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 8)]
    assert find("secret=token: abcdefghijklmnop") == []  # the short match takes the inner name with it


def test_secrets_under_nested_layers():
    raw = PLAIN.encode()
    packed = base64.b64encode(gzip.compress(base64.b64encode(zlib.compress(raw)))).decode()
    for hidden in (urllib.parse.quote(PLAIN, safe=""), "".join(f"\\u{ord(c):04x}" for c in PLAIN),
                   base64.urlsafe_b64encode(raw).decode(), packed, urllib.parse.quote(urllib.parse.quote(packed))):
        text = f"before é {hidden} after"
        spans = [(a, b) for _, a, b, plain in find(text) if not plain]
        assert spans and all(9 <= a < b <= 9 + len(hidden) for a, b in spans), hidden
    percent = "x " + urllib.parse.quote("token=" + "k" * 12, safe="") + " y"
    assert [percent[a:b] for _, a, b, _ in find(percent)] == ["token%3D" + "k" * 12]
    assert find("100%25 of %zz and \\u12 and " + "Q" * 40) == []


def test_secrets_in_base64_after_other_letters():
    hidden = base64.b64encode(PLAIN.encode()).decode()
    for before in ("https://example.com/cb/", "session_", "key-", "id"):
        text = f"see {before}{hidden} after"
        assert redact(text) == f"see {before}[secret] after", before
    assert redact(f"{hidden}/more of it").endswith(" of it")


def test_secrets_in_wrapped_base64():
    for size in range(35, 57):  # the secret begins on the first line and ends on the second
        hidden = base64.encodebytes(b"." * size + PLAIN.encode()).decode().strip()
        for lines in (hidden, hidden.replace("\n", "\r\n  ")):
            assert redact(f"x {lines} after") == "x [secret] after", size
    alone = base64.b64encode(b"token=abcdefghijklmno").decode()
    for word in ("This", "with", "We", "Another"):
        assert redact(f"{alone}\n{word} line") == f"[secret]\n{word} line"


def test_secrets_in_repeatedly_compressed_data():
    packed = gzip.compress(zlib.compress(gzip.compress(PLAIN.encode())))
    hidden = base64.b64encode(packed).decode()
    assert redact(f"a {hidden} b") == redact(f"a {hidden}\nb").replace("\n", " ") == "a [secret] b"


def test_secrets_across_pieces_of_unpacked_data(monkeypatch):
    monkeypatch.setattr(secrets, "PIECE", 1000)
    monkeypatch.setattr(secrets, "OVERLAP", 100)
    for before in range(900, 1100, 7):
        hidden = base64.b64encode(gzip.compress(b"." * before + PLAIN.encode() + b"-" * 5000)).decode()
        assert redact(f"a {hidden} b") == "a [secret] b"


def test_unpacking_takes_little_memory_and_linear_time():
    hidden = base64.b64encode(gzip.compress(b" " * 200_000_000 + PLAIN.encode(), 9)).decode()
    tracemalloc.start()
    assert [kind for kind, *_ in find(hidden)] == ["assign"]
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()
    begin = time.process_time()
    assert find("\x1f\x8b\x08\x08" * 60_000) == []
    assert time.process_time() - begin < 5


def test_plain_secrets_equal_a_plain_scan():
    kinds = {"assign": r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    least = {"assign": 12, "access": 18, "hex": 16}
    rng = random.Random(5)
    parts = ["password", "Passwd", "api_key", "apikey", "TOKEN", "secret", ":", "=", '"', "'", " ", "\n", "AKIA", "é",
             "0123456789abcdef", "abcdef", "QWERTYUIOPASDFGH", "x.y-z/+_", "ſecret", "Z"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        plain = [(m.start(), list(kinds).index(kind), m.end()) for kind, pattern in kinds.items()
                 for m in re.finditer(pattern, text, re.IGNORECASE | re.ASCII if kind == "assign" else 0)
                 if len(m[2] if kind == "assign" else m[0]) >= least[kind]]
        assert [(a, list(kinds).index(k), b) for k, a, b, base in find(text) if base] == sorted(plain)


def test_secrets_beside_unprintable_characters():
    for raw in (f"a\u00a0b {PLAIN}".encode(), f"\0{PLAIN}\x07".encode(), b"\xff\xfe" + PLAIN.encode(),
                PLAIN.encode("utf-16"), PLAIN.encode("utf-16-be")):
        assert [kind for kind, *_ in find(f"a {base64.b64encode(raw).decode()} b")] == ["assign"], raw
        assert [kind for kind, *_ in find("a " + "".join(f"%{x:02X}" for x in raw))] == ["assign"], raw


def test_secrets_in_compressed_bytes_under_percent_signs_and_escapes():
    for i in range(40):
        for pack in (gzip.compress, zlib.compress):
            packed = pack(f"{i} {PLAIN} {i * 7919}".encode())
            for hidden in (urllib.parse.quote(packed), urllib.parse.quote_plus(packed), repr(packed)[2:-1],
                           "".join(f"\\x{x:02x}" for x in packed)):
                spans = [(a, b) for _, a, b, _ in find(f"é {hidden} after")]
                assert spans == [(2, 2 + len(hidden))], hidden


def test_secret_columns_and_redaction(spark):
    texts = [None, "", "nothing here", f"a {PLAIN} b", f"a {PLAIN} b", "word " * 20_000 + PLAIN]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    assert [len(r.secrets) for r in find_secrets(docs).orderBy("doc_id").collect()] == [0, 0, 0, 1, 1, 1]
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean[0] is None and clean[2] == texts[2] and clean[3] == clean[4] == 'a [secret]" b'
    assert redact(clean[3]) == clean[3]


def test_minimum_cut_matches_all_labellings():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 8)
        costs = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(side):
            return (sum(-c if c < 0 and s else c if c > 0 and not s else 0 for c, s in zip(costs, side))
                    + sum(c for a, b, c in edges if side[a] != side[b]))
        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert abs(cost(minimum_cut(costs, edges)) - best) < 1e-6


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site name</header>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><script>var t = "</p>";</script>
<div class="cookie-notice">We use cookies to make this site better for you.</div>
<article><h1>A &amp; B</h1><p>First  <b>bold
text</b>.<p>Second&nbsp;one &#233; &lt;i&gt;<br>goes on.<!-- not this --><div class="ad">Buy this now, it is very good.</div></article>
<section id="comments"><article><p>What a great article, thanks for writing it.</p></article></section>
<aside>Related things</aside><form>Your mail <input></form><footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text(PAGE) == "A & B\nFirst bold text.\nSecond one é <i> goes on."


def test_main_text_without_article_element():
    body = "This is a long paragraph that ends with a full stop, as articles do."
    page = f"<div><p>{body}</p><p>Short</p><p>{body}</p></div><ul><li><a href=x>Home</a></li><li><a href=y>More</a></li></ul>"
    assert main_text(page) == f"{body}\nShort\n{body}"


def test_names_of_wrappers_do_not_discard_an_article():
    body = "This is a long paragraph that ends with a full stop, as articles do. " * 3
    kept = "\n".join([body.strip()] * 5)
    text = f"<p>{body}</p>" * 5
    for page in (f'<div class="site-content has-sidebar"><article>{text}</article></div>',
                 f'<article class="post category-social comments-open">{text}</article>',
                 f'<div class="social"><main>{text}</main></div>', f'<div class="post share">{text}</div>'):
        assert main_text(page + '<div class="share"><p>Share this with your friends.</p></div>') == kept, page
    for name in ("sidebar-left", "comment-list", "ad slot-1", "related"):
        assert main_text(f'<main>{text}<div class="{name}"><article><p>{body}</p></article></div></main>') == kept, name
    assert main_text(f"<aside><article>{text}</article></aside>") == ""


def test_long_boilerplate_of_common_kinds_is_dropped():
    body = "This is a long paragraph that ends with a full stop, as articles do. " * 3
    attributes = ['role="complementary"', 'role="contentinfo"', 'class="user-comment"', 'class="commentlist"',
                  'class="gdpr-consent-layer"', 'class="adsbygoogle"', 'role="navigation"', 'id="cookie-notice"',
                  'class="newsletter-signup"']
    elements = ["nav", "header", "footer", "aside", "form", "script", "style"]
    other = f"<p>{body}</p>" * 3
    for part in [f"<div {a}>{other}</div>" for a in attributes] + [f"<{e}>{other}</{e}>" for e in elements]:
        for page in (f"<div><p>{body}</p></div>{part}", f"{part}<article><p>{body}</p></article>",
                     f"<main><p>{body}</p>{part}</main>"):
            assert main_text(page) == body.strip(), page
    assert main_text(f"<article><p>{body}</p></article><div>{other}</div>") == body.strip()


def test_broken_pages_take_linear_time():
    begin = time.process_time()
    assert main_text("<b x" * 50_000) == ("<b x" * 50_000)
    assert main_text("<b x" * 50_000 + "=\">\"") == '"'
    assert main_text("<div>" * 40_000 + "</p>" * 40_000 + "Text.") == "Text."
    assert main_text("<p>One.</p><!-- rest " * 20_000) == "One."
    assert main_text("<p>One.</p><script>var x = 1") == main_text("<p>One.</p><!-- rest") == "One."
    assert main_text("<p title=\"a > b\" x\">One.</p>") == "One."
    assert time.process_time() - begin < 5


def test_formulas_are_text():
    page = "<article><p>Here <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>"
    assert main_text(page) == "Here x=2 holds."


def test_main_text_column(spark):
    long = "<article>" + "<p>Some text.</p>" * 5000
    pages = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (3, PAGE, None), (3, PAGE, None), (4, long, ""),
                                   (5, "<", ""), (6, "<p", "")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found[1] == found[2] == "" and found[3] == main_text(PAGE) and found[4].count("\n") == 4999
