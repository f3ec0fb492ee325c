"""Corpus jobs over a folder of tables: each applies one operator to a whole table and reports digests of its output."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import bpe, id_files, language_model, mixing, packing, secrets, simhash, toxicity, url_filter, vectors, weighted_sets, whitening
from churnwise.llm.stored import store
from churnwise.session import new_work_dir

#: Verdicts known for sites and sections of sites; others are judged by their templates.
SITE_RULES = [
    url_filter.Rule("org/", allow=True),
    url_filter.Rule("example.org/es/", allow=False),
    url_filter.Rule("example.org/en/1", allow=False),
    url_filter.Rule("com/fr/", allow=True),
    url_filter.Rule("com/de/", allow=False),
]
#: The id that closes each document in token-id files.
END_ID = 2
TOXIC_FROM = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(count: int) -> Column:
    """Fold of a document among ``count``, by its id's checksum."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(count))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings; ``kept`` marks one vector of each group."""
    found = vectors.similar_vectors(_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, the spans, and a digest of those that need no linking."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    digest = F.sha2(joined(base), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, secrets.BASE_KINDS), digest, joined("secrets").alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes, and the first ``slot`` of the mix that holds some."""
    docs = _table(spark, tables_dir, "documents")
    mark = F.xxhash64("doc_id", "source", "text").alias("mark")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), mark)
    # Written once, so that the key stays with its row.
    sized, _ = store(sized.withColumn("key", F.monotonically_increasing_id()), "sized-documents")
    pieces, sources = mixing.mixture(sized)
    taken = pieces.groupBy("key").agg(F.sum("words").alias("taken"), F.min("slot").alias("slot"))
    targets = sources.select("source", "source_size", "target")
    return (
        sized.join(taken, "key", "left")
        .join(targets, sized.source.eqNullSafe(targets.source))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "slot")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document under a model that never saw the labels of the held-out third."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels").where(_fold(3) != 1))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def token_id_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all documents as packed token-id files, then read them back: place, length and checksum of each document."""
    path = f"{out_dir or new_work_dir(spark, 'token-ids')}/ids"
    id_files.write_id_files(_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return id_files.read_id_files(spark, path)


def _numbered(table: DataFrame) -> DataFrame:
    """``table``, read from Parquet files, with a unique long ``row`` that every scan gives again, however it splits the files."""
    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index")
    paths = sorted(r.file for r in table.select(place[0]).distinct().collect())
    files = table.sparkSession.createDataFrame(list(enumerate(paths)), "number long, file string")
    row = F.shiftleft("number", 40) + F.col("index")
    return table.select("*", *place).join(F.broadcast(files), "file").select(*table.columns, row.alias("row"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they and the next document are."""
    docs = _numbered(_table(spark, tables_dir, "documents"))
    order, _ = store(weighted_sets.neighbours(docs), "neighbours")
    texts = weighted_sets.edited_texts(docs, order)
    # Partitioned by row already: both versions are counted and sampled without another shuffle.
    version = lambda text, changed: F.struct(F.col(text).alias("text"), F.lit(changed).alias("changed"))
    both_texts = F.explode(F.array(version("text", False), version("edited", True))).alias("version")
    sampled = weighted_sets.fingerprints(texts.select("row", both_texts).select("row", "version.*"), ["row", "changed"])
    sampled = sampled.select("row", "changed", weighted_sets.packed("samples").alias("samples"))
    prints_of = sampled.groupBy("row").agg(
        F.max(F.when(~F.col("changed"), F.col("samples"))).alias("own"),
        F.max(F.when(F.col("changed"), F.col("samples"))).alias("edited"),
    )
    both = texts.select("row", F.sha2("edited", 256).alias("edited_sha256")).join(prints_of, "row")
    prints, _ = store(order.join(both, "row"), "fingerprints")
    following = prints.select(F.col("row").alias("next_row"), F.col("own").alias("next"))
    own, edited, after = map(weighted_sets.unpacked, ("own", "edited", "next"))
    return prints.join(following, "next_row").select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        F.lower(F.hex("own")).alias("fingerprint"),
        F.lower(F.hex("edited")).alias("edited_fingerprint"),
        weighted_sets.likeness(own, edited).alias("near_edited"),
        weighted_sets.likeness(own, after).alias("near_next"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under a model of six sevenths of them."""
    scored = language_model.score_texts(_table(spark, tables_dir, "documents"), _fold(7) != 2)
    held_out = F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each document with a word-level BPE vocabulary and decode it again: lengths and digests."""
    file = tokenizer_file("word_bpe_49k.json")
    decoded = bpe.decode_documents(bpe.encode_documents(_table(spark, tables_dir, "documents"), file), file)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), SITE_RULES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: where each piece of a document lies, and its checksum."""
    pieces = packing.cut_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=0)
    placed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))
