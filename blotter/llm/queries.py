"""The corpus operators over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import quality, toxicity
from blotter.llm.exact_copies import exact_copies, index_texts
from blotter.llm.main_text import extract_main_text
from blotter.llm.mixing import mix_counts
from blotter.llm.packing import pack
from blotter.llm.periodic_runs import collapse_runs, find_runs
from blotter.llm.repetition import repetition_rules
from blotter.llm.resampling import resampling_scores
from blotter.llm.samples import held_out
from blotter.llm.secrets import KINDS, find_secrets
from blotter.llm.simhash import near_duplicates
from blotter.llm.url_rules import judge_urls, path
from blotter.session import table


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of ``documents`` lies in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    return pack(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html").withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document, and the smallest id among the near-duplicates it is linked to."""
    return near_duplicates(table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and verdict for every document."""
    return repetition_rules(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes from every document."""
    return mix_counts(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source", "times")


def _judged(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood that each document is toxic, learned from the labels outside the test fold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return _judged(toxicity.score_toxicity(docs, toxicity.train(docs, table(spark, folder, "labels"))))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood that each document is of good quality, learned from the labels outside the test fold."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    model = quality.train(docs, table(spark, folder, "labels"))
    return _judged(quality.score_quality(docs, model)).withColumn("kept", F.col("predicted") == 1)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and the written rule that says so.

    Other rules are mined from the labels of documents: a url's path ends in the number of the document that the
    page shows. A url counts as blocked if its document is toxic or of poor quality.
    """
    pages = table(spark, folder, "pages").select("page_id", "url")
    labels = table(spark, folder, "labels").filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("string").alias("number"),
        F.when((F.col("toxic") == 1) | (F.col("quality") == 0), "block").otherwise("allow").alias("verdict"))
    numbered = pages.select("url", F.regexp_extract(path(F.col("url")), r"/([0-9]+)[^/]*/?$", 1).alias("number"))
    return judge_urls(pages, numbered.join(labels, "number").select("url", "verdict")).select(
        "page_id", "host", "path", "rule", "verdict", "url")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: numbers by kind and checksum of those in plain sight, and the spans of all."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["base"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, KINDS),
        F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each one's text, with the older half of ``documents`` as the indexed corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    older = docs.filter(F.col("doc_id") <= F.lit(docs.agg(F.avg("doc_id")).first()[0]))
    return exact_copies(docs, index_texts(older)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of every document for a draw that resembles ``benchmark``, and the rank of those drawn."""
    return resampling_scores(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document (columns ``doc_id, text``): its number of periodic runs and the one with most repetitions, with
    checksums of all runs and of the text without their repeats."""
    more = F.aggregate("runs", F.try_element_at("runs", F.lit(1)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_runs(docs).withColumn("top", more).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(collapse_runs(), 256).alias("collapsed_sha256"))
