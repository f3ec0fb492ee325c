"""Corpus preparation in five stages: from raw documents to token ids.

Toxic documents go, one document of each near-duplicate group stays, secrets are
masked, sources are mixed to their target weights, and the mix is encoded.  Each
stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it
kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import bpe, mixing, secrets, simhash, toxicity
from churnwise.llm.queries import TOXIC_FROM, tokenizer_file
from churnwise.llm.stored import store

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels in ``sf_dir``, does not reject."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.keep_clean(docs.select(*COLUMNS), model, TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return simhash.keep_first(docs.select(*COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    return secrets.redact_secrets(docs.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a weighted mix of all sources begins them (up to three times, or never), in the order of the mix."""
    rows, _ = store(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("key")), "mixed-documents")
    mark = F.xxhash64(*COLUMNS).alias("mark")
    pieces, _ = mixing.mixture(rows.select("key", "source", mixing.word_count(F.col("text")).alias("size"), mark))
    begun = pieces.where("first_word = 0").select("key", "slot", "place")
    mixed = rows.join(begun, "key").repartitionByRange("slot", "place").sortWithinPartitions("slot", "place")
    return mixed.select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``ids`` (packed token ids) and ``n_tokens`` of every document of the mix."""
    encoded = bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("source mixing", mix_sources),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``, each written and read back before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
