"""The operators applied to whole tables, as functions of the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import (
    bpe, embedding_links, encoding, graph_index, license_scan, near_duplicates, packing, secrets, sharding, token_files, toxicity, url_templates,
)
from pricelake.session import new_run_dir

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return encoding.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def packed_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    packed = packing.pack_texts(_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))
    return packed.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = _table(spark, tables, "labels").where(~held_out)
    scores = toxicity.score_toxicity(_table(spark, tables, "documents"), labelled)
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate vectors with equal labels, and one of each component to keep."""
    return embedding_links.linked_vectors(_table(spark, tables, "embeddings"))


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's url is allowed or blocked."""
    return url_templates.judge_urls(_table(spark, tables, "pages"), URL_RULES)


def stored_token_ids(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents' token ids to compressed files, and reads each document's ids back from them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables, "documents"), path, _tokenizer("word_bpe_49k.json", tokenizers), end_id=2)
    ids = token_files.read_token_files(spark.read.parquet(path))
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json", tokenizers))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts of the known kinds, and all places found."""
    found = secrets.find_secrets(_table(spark, tables, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind_no"] < len(secrets.KINDS))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(of, secrets.KINDS), F.sha2(secrets.written_spans(known), 256).alias("base_sha256"), secrets.written_spans(F.col("secrets")).alias("spans")
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, tables, "documents"), percent=85)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, tables, "embeddings")
    return graph_index.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def sharded_documents(spark: SparkSession, tables: str, shards: int = 8, seed: int = 17) -> DataFrame:
    """Shuffles all documents into shards, and tells where each one went and would go with one shard more."""
    path = new_run_dir(spark, "shards")
    documents = _table(spark, tables, "documents")
    sharding.write_shuffled(documents, path, shards, seed=seed)
    schema = documents.select("doc_id", "text").schema
    for column in ("bucket", "place", "shard"):
        schema = schema.add(column, "integer")
    written = spark.read.schema(schema).parquet(path)
    sized = written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        "bucket", "place", "shard",
    )
    return sharding.with_slots(sized).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), sharding.shard_of(F.col("doc_id"), shards + 1, seed).alias("grown_shard")
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses that every document states, by phrases and by the words of known notices."""
    found = license_scan.find_licenses(_table(spark, tables, "documents").select("doc_id", "text"))
    part = F.col("licenses")
    return found.select(
        "doc_id", part["n_words"].alias("n_words"), part["n_phrases"].alias("n_base"), part["first_word"].alias("first_word"), part["last_word"].alias("last_word"),
        F.array_join(part["phrase_labels"], ",").alias("base_labels"), F.array_join(part["labels"], ",").alias("labels"), part["score"].alias("score"),
    )
