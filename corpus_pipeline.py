"""Turn raw documents into packed training sequences.

Each stage reads everything that the stage before it kept.  ``run`` writes
every stage's result to the shared folder and goes on from there, so a lost
executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import exact, jaccard, packing, repeats, toxicity
from matchlens.llm.queries import TOXIC_FROM, tokenizer_definition
from matchlens.session import run_folder
from matchlens.sources.tables import read_table

REPLACED = "�"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones finds toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, target="_score").where(F.col("_score") < TOXIC_FROM).drop("_score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest id."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    groups = jaccard.near_duplicates(docs)
    gone = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes and more that an earlier document holds; letters cut in half go whole."""
    cut = repeats.remove_repeats(docs)
    left = F.make_valid_utf8(F.col("kept").cast("string"))
    left = F.when(F.contains("text", F.lit(REPLACED)), left).otherwise(F.replace(left, F.lit(REPLACED), F.lit("")))
    text = F.when(F.col("n_removed") > 0, left).otherwise(F.col("text"))
    size = F.when(F.col("n_removed") > 0, F.char_length(text).cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumns({"text": text, "n_chars": size}).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and place it in training sequences of 2048 tokens, ids included."""
    return packing.pack_documents(docs, tokenizer_definition("word_bpe_49k"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
