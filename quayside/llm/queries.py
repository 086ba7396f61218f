"""Whole-table jobs over a folder of corpus tables, one for each operator.

Each takes a session and the folder that holds ``documents``, ``labels``, ``benchmark`` and
``pages`` as Parquet, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    byte_bpe,
    decontamination,
    html_text,
    near_duplicates,
    quality,
    resampling,
    secret_scan,
    text_rules,
    token_counts,
    toxicity,
    url_rules,
    warc,
)
from quayside.session import new_run_dir


# Which sites and sections of the crawl may be used.
URL_RULES = (
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
)
# Well-known advertising, tracking, adult and gambling sites, blocked where no rule above fits.
BLOCKED_SITES = tuple(
    url_rules.Rule("block", host, "", reported=False)
    for host in (
        "2mdn.net", "adnxs.com", "adsrvr.org", "criteo.com", "doubleclick.net", "googlesyndication.com",
        "outbrain.com", "popads.net", "pubmatic.com", "rubiconproject.com", "scorecardresearch.com", "taboola.com",
        "chaturbate.com", "pornhub.com", "redtube.com", "xhamster.com", "xnxx.com", "xvideos.com", "youporn.com",
        "888casino.com", "bet365.com", "betfair.com", "bwin.com", "pokerstars.com", "williamhill.com",
    )
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id written as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def _verdicts(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out third."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = _in_fold(F.col("doc_id"), 3, 1)
    return _verdicts(quality.score(docs, quality.fit(docs, labels.where(~held_out))), held_out)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones outside the held-out fifth."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = _in_fold(F.col("doc_id"), 5, 0)
    return _verdicts(toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out))), held_out)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(docs, ranks).select(
        "doc_id",
        byte_bpe.token_count(F.col("tokens.ids")).alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the base kinds' spans."""
    found = secret_scan.scan(_table(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id",
        *[secret_scan.count_of(spans, kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS],
        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
        secret_scan.listed(spans).alias("spans"),
    )


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    failed = text_rules.too_short_or_repetitive()
    rules = [text_rules.Rule("short or repetitive", failed), *text_rules.prose_rules()]
    return text_rules.cascade(docs, rules).select(
        "doc_id", *text_rules.MEASURES, failed.alias("base_failed"), "kept"
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary."""
    scores = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.add_counts(_table(spark, sf_dir, "documents").select("doc_id", "text"), scores).drop("text")


def page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url")
    return url_rules.judge(pages, (*URL_RULES, *BLOCKED_SITES)).drop("url")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage, and a digest of the items found."""
    found = decontamination.phrase_matches(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to archives that store repeated payloads once, and list what they hold."""
    folder = f"{new_run_dir(spark, 'archives')}/warc"
    pages = _table(spark, sf_dir, "pages").select(
        F.col("page_id").alias("id"), "url", F.col("html").alias("payload")
    )
    warc.write(pages, folder)
    return warc.read(spark, folder).select(
        F.col("id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of every document by word-pair similarity, and whether it is the one that stays."""
    return near_duplicates.groups(_table(spark, sf_dir, "documents"), words=2).drop("text_key")


def document_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark's texts the likeliest."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return resampling.draw(docs, _table(spark, sf_dir, "benchmark").select("text"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = html_text.add_text(_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
