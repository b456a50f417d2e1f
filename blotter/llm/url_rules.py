"""URL filtering by written rules, and by token combinations mined from labelled urls.

Combinations of url tokens that are frequent among labelled urls and almost always
carry one label become rules, however many tokens a url has. Tokens that stand in
the same urls are mined as one, and a combination that tells no more than a shorter
one isn't extended, so long paths cost little more than short ones. Many frequent
tokens that come and go independently still make many combinations; a higher
``min_support`` has fewer. An inverted index lists each rule under its rarest token,
so a url only meets rules that share a telling token with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import saved

#: (rule, verdict); a rule is a host with its subdomains, and the start of a path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Share of labelled urls that hold a combination, and share of those with the rule's label, at least.
MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.9
DEFAULT = "allow"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _UPPER.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What stands between the host and the query or fragment; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def written_rule(rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as a struct of ``rule`` and ``verdict``."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith("." + name) & F.col("path").startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(url: Column) -> Column:
    """The distinct parts of ``host`` and ``path`` and the names in the query, numbers written as ``0``."""
    def named(kind: str, parts: Column) -> Column:
        plain = F.transform(parts, lambda x: F.regexp_replace(F.lower(x), r"\d+", "0"))
        return F.transform(F.filter(plain, lambda x: x != ""), lambda x: F.concat(F.lit(kind), x))

    query = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    return F.array_sort(F.array_distinct(F.concat(
        named("host ", F.split("host", r"\.")), named("path ", F.split("path", "/")), named("query ", query))))


def mine(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules from ``labelled`` (columns ``tokens, verdict``): ``tokens, verdict, confidence, support``.

    A rule is left out if a shorter one inside it says the same with no less
    confidence. That check meets only rules that share the shorter one's first token.
    """
    urls = saved(labelled.select("tokens", "verdict", F.monotonically_increasing_id().alias("url")), "labelled-urls")
    n = urls.count()
    items = saved(_items(urls, min_support * n), "url-items")
    baskets = (urls.select("url", "verdict", F.explode("tokens").alias("item")).join(items, "item")
               .groupBy("url", "verdict").agg(F.array_sort(F.collect_set("item")).alias("items")))
    found = (_combinations(baskets, min_support * n)
             .select("part", "n", F.explode("labels").alias("label")).select("part", "n", "label.*")
             .filter((F.col("votes") >= min_support * n) & (F.col("votes") / F.col("n") >= min_confidence))
             .select("part", "verdict", (F.col("votes") / F.col("n")).alias("confidence"),
                     (F.col("votes") / F.lit(n)).alias("support")))
    rules = saved(found.withColumn("item", F.explode("part")).join(items, "item")
                  .groupBy("part", "verdict", "confidence", "support")
                  .agg(F.array_sort(F.flatten(F.collect_list("tokens"))).alias("tokens")).drop("part"), "url-rules")
    shorter = rules.select(F.col("tokens").alias("part"), F.col("verdict").alias("same"),
                           F.col("confidence").alias("sure"), F.col("tokens")[0].alias("token"))
    needless = (rules.withColumn("token", F.explode("tokens")).join(shorter, "token")
                .filter((F.size("part") < F.size("tokens")) & (F.col("same") == F.col("verdict"))
                        & (F.col("sure") >= F.col("confidence")) & (F.size(F.array_except("part", "tokens")) == 0))
                .select("tokens", "verdict").distinct())
    return rules.join(needless, ["tokens", "verdict"], "left_anti").select("tokens", "verdict", "confidence", "support")


def _items(urls: DataFrame, least: float) -> DataFrame:
    """What is mined: tokens in at least so many urls, one ``item`` for all ``tokens`` that stand in the same urls."""
    return (urls.select("url", F.explode("tokens").alias("token")).groupBy("token")
            .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("url")).alias("urls")).filter(F.col("n") >= least)
            .groupBy("n", "urls").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
            .select(F.col("tokens")[0].alias("item"), "tokens"))


def _combinations(baskets: DataFrame, least: float) -> DataFrame:
    """Combinations of ``items`` that at least so many urls of one label hold: ``part, n, labels``, with votes by label.

    They grow by one item at a time, each from the urls that hold it, where equal
    rests of urls are one row. One whose urls all have the same label, or are those
    of a shorter one inside it, doesn't grow: no longer one could be surer.
    """
    rests = baskets.select(F.array().cast("array<string>").alias("part"), F.col("items").alias("more"), "verdict",
                           F.lit(1).alias("n"))
    found = growing = None
    while True:
        rests = saved(rests.groupBy("part", "more", "verdict").agg(F.sum("n").alias("n")), "url-rests")
        level = (rests.select("part", F.explode("more").alias("item"), "verdict", "n")
                 .groupBy(F.concat("part", F.array("item")).alias("part"), "verdict").agg(F.sum("n").alias("votes"))
                 .groupBy("part").agg(F.sum("votes").alias("n"), F.max("votes").alias("most"),
                                      F.collect_list(F.struct("verdict", "votes")).alias("labels"))
                 .filter(F.col("most") >= least))
        if growing is not None:
            inner = F.explode(F.transform("part", lambda x: F.array_except("part", F.array(x))))
            wider = growing.select(F.col("part").alias("inner"), F.col("n").alias("wider"))
            narrower = (level.select("part", "n", inner.alias("inner")).join(wider, "inner").filter("wider > n")
                        .groupBy("part").agg(F.count("*").alias("parts")).filter(F.col("parts") == F.size("part")))
            level = level.join(narrower, "part", "left_semi")
        level = saved(level, "url-combinations")
        found = level if found is None else found.unionByName(level)
        growing = level.filter("most < n")
        if growing.isEmpty():
            return found
        last = growing.groupBy(F.slice("part", 1, F.size("part") - 1).alias("part")).agg(
            F.collect_list(F.element_at("part", -1)).alias("last"))
        rests = (rests.join(last, "part").withColumn("more", F.array_intersect("more", "last"))
                 .select("part", "more", "verdict", "n", F.posexplode("more").alias("place", "item"))
                 .select(F.concat("part", F.array("item")).alias("part"), "verdict", "n",
                         F.slice("more", F.col("place") + 2, F.size("more")).alias("more"))
                 .filter(F.size("more") > 0))


def match(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``tokens`` of ``urls`` that a mined rule fits: the ``mined`` verdict of the surest one.

    Among equally sure rules the one with more support decides, then the one with
    more tokens, then ``block``.
    """
    distinct = urls.select("tokens").distinct()
    commonness = distinct.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    index = (rules.select(F.explode("tokens").alias("token"), F.col("tokens").alias("needs"), "verdict",
                          "confidence", "support").join(commonness, "token")
             .groupBy("needs", "verdict", "confidence", "support")
             .agg(F.min(F.struct("n", "token"))["token"].alias("token")))
    rank = F.struct("confidence", "support", F.size("needs"), "verdict")
    return (distinct.withColumn("token", F.explode("tokens")).join(index, "token")
            .filter(F.size(F.array_except("needs", "tokens")) == 0)
            .groupBy("tokens").agg(F.max(rank)["verdict"].alias("mined")))


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, url: str = "url",
               rules: Sequence[tuple[str, str]] = RULES, default: str = DEFAULT) -> DataFrame:
    """Add ``host``, ``path``, the written ``rule`` that decides a url, and its ``verdict``.

    Where no written rule fits, ``rule`` is null and rules mined from ``labelled``
    decide (columns ``url`` and ``verdict``, which is allow or block); where none of
    those fits either, the verdict is ``default``. A null url, or one without
    ``://``, has empty parts.
    """
    def read(urls: DataFrame, url: str) -> DataFrame:
        return (urls.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
                .withColumns({"_written": written_rule(rules), "_tokens": tokens(F.col(url))}))

    found = read(pages, url)
    verdict = F.coalesce("_written.verdict", F.lit(default))
    if labelled is not None:
        examples = read(labelled.filter("verdict IS NOT NULL").select(F.col("url"), F.col("verdict").alias("label")), "url")
        mined = match(found.filter("_written IS NULL").select(F.col("_tokens").alias("tokens")),
                      mine(examples.select(F.col("_tokens").alias("tokens"), F.col("label").alias("verdict"))))
        found = found.join(mined.select(F.col("tokens").alias("_tokens"), F.col("mined").alias("_mined")), "_tokens", "left")
        verdict = F.coalesce("_written.verdict", "_mined", F.lit(default))
    return found.withColumns({"rule": F.col("_written.rule"), "verdict": verdict}).drop("_written", "_tokens", "_mined")
