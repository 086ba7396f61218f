"""Prepare the documents of a corpus for language-model training.

The stages run in order, each over all that the one before kept: toxic documents go, one document
of each group of near-duplicates stays, documents that hold benchmark passages go, secrets are
blanked out, and the rest is tokenised. Every stage takes and returns the columns of ``documents``;
the last one adds the tokens.

Defined results: documents with a NULL or empty text are clean, alike with nothing and have no tokens;
rows that repeat an id but not the text are judged each by itself; of rows that repeat both one
stays; other columns are passed through, but the token columns replace any of the same name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import byte_bpe, decontamination, near_duplicates, secret_scan, toxicity
from quayside.llm.storage import stored, unused_name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below even odds."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    name = unused_name(docs, "toxicity")
    return toxicity.score(docs, model, to=name).where(F.col(name) < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are 80 % alike."""
    return near_duplicates.without_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ten words from the benchmark, and without an edited item of it."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    text_key, nearby = unused_name(docs, "text_key"), unused_name(docs, "nearby")
    # Whether a row holds a passage depends on its text alone, so a hash of the text names it.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = decontamination.phrase_matches(texts, benchmark).where("n_hit > 0").select(F.col("doc_id").alias(text_key))
    kept = decontamination.add_nearby_items(docs, benchmark, to=nearby).where(F.size(nearby) == 0)
    return kept.withColumn(text_key, F.xxhash64("text")).join(found.distinct(), text_key, "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids, token count, and whether the ids decode to the text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pair = unused_name(docs, "tokens")
    tokens = {
        "token_ids": F.col(f"{pair}.ids"),
        "n_tokens": byte_bpe.token_count(F.col(f"{pair}.ids")),
        "round_trip": F.col(f"{pair}.decoded") == F.coalesce("text", F.lit("")).cast("binary"),
    }
    kept = [name for name in docs.columns if name.lower() not in tokens]
    return byte_bpe.round_trip(docs, ranks, to=pair).select(*kept, *[value.alias(name) for name, value in tokens.items()])


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", blank_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents`` in ``sf_dir``; each result but the last is stored as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
