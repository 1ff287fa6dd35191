"""The operators applied to whole tables, each as a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import bpe, exact, jaccard, licenses, lm, packing, repeats, secrets, shards, spots, toxicity
from matchlens.session import run_folder
from matchlens.sources.tables import read_table

TOXIC_FROM = 0.7

# For each document, which of the documents with its text stays.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's JSON file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text they decode to."""
    definition = tokenizer_definition("byte_bpe_50k")
    coded = bpe.encode_text(read_table(spark, sf_dir, "documents").select("doc_id", "text"), definition).drop("text")
    counted = coded.select("doc_id", bpe.token_count("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bpe.decode_ids(counted, definition).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a language model learned from six sevenths of them."""
    return lm.score(read_table(spark, sf_dir, "documents"), "crc32(cast(cast(doc_id AS string) AS binary)) % 7 = 2")


def reshard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grow the corpus from six hashed shards to eight of near-equal bytes, and rewrite the shards that change."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    placed = shards.reshard(documents, shards.hashed_shard("text", 6), capacities=8)
    folder = shards.rewrite_changed(placed, run_folder(spark, "shards"))
    return shards.current_layout(placed, folder).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document states, with the licence sentences that say so."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return licenses.license_scan(documents).select("doc_id", "licenses", "sentence_ids")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(documents, tokenizer_definition("word_bpe_49k"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard.near_duplicates(read_table(spark, sf_dir, "documents"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, which of the documents with its text stays."""
    return exact.mark_copies(read_table(spark, sf_dir, "documents")).withColumnRenamed("text_digest", "text_sha256")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a third of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, read_table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, which ends with the next document's beginning."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    content = F.struct(text.alias("text"), spots.signatures(text).alias("spots"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (spots.with_next(documents, content).withColumnRenamed("value", "content")
              .select("doc_id", F.char_length("content.text").cast("long").alias("n_chars"), "content", "next")
              .withColumn("edited", F.concat(
                  F.substring("content.text", F.lit(1), F.col("n_chars").cast("int") - half),
                  F.substring("next.text", F.lit(1), half)))
              .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                      F.col("content.spots").alias("spots"), F.col("next.spots").alias("next_spots"),
                      spots.signatures(F.col("edited")).alias("edited_spots")))
    return edited.select(
        "doc_id", "n_chars", "edited_sha256", spots.fingerprint(F.col("spots")).alias("fingerprint"),
        spots.fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        spots.likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        spots.likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce(F.col("text"), F.lit(""))).cast("long")
    return repeats.remove_repeats(documents).select(
        "doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document, with weak parts where the parts that complete them are near."""
    found = secrets.find_secrets(read_table(spark, sf_dir, "documents")).withColumn("certain", secrets.certain(F.col("spans")))
    counts = [secrets.count_of("certain", kind).alias(f"n_{kind}") for kind in secrets.STRONG]
    return found.select("doc_id", *counts, F.sha2(secrets.described(F.col("certain")).cast("binary"), 256).alias("base_sha256"),
                        secrets.described(F.col("spans")).alias("spans"))
