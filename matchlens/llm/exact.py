"""Exact deduplication with state that outlives the job.

Documents are streamed by digest through a keyed aggregation whose state lies
on disk and never expires.  For each digest it retains the identifier of the
document that stays, where that document's content was read, and how many
share it.  These decide which documents stay, also across jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.session import run_folder

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each partition reserves megabytes
}


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes in lower-case hexadecimal; null counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.coalesce(column.cast("string"), F.lit("")).cast("binary"), 256)


class SeenDocuments:
    """The documents seen so far, below ``folder``, which all executors must reach.

    :meth:`add` may be called again, also by a later job: it takes up the
    stored state and reads only what is new.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def add(self, digests: DataFrame) -> None:
        """Stream ``doc_id, digest, locator`` rows into the state."""
        digests.select("doc_id", "digest", "locator").write.mode("append").parquet(f"{self.folder}/arrived")
        before = {key: self.spark.conf.get(key, None) for key in STATE_CONF}
        for key, value in STATE_CONF.items():
            self.spark.conf.set(key, value)
        try:
            arrived = (self.spark.readStream.schema(digests.select("doc_id", "digest", "locator").schema)
                       .option("maxFileAge", "100000d").parquet(f"{self.folder}/arrived"))
            seen = arrived.groupBy("digest").agg(
                F.max(F.struct("doc_id", "locator")).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
            query = (seen.writeStream.outputMode("update").trigger(availableNow=True)
                     .option("checkpointLocation", f"{self.folder}/state")
                     .foreachBatch(self._store).start())
            query.awaitTermination()
        finally:
            for key, value in before.items():
                if value is None:
                    self.spark.conf.unset(key)
                else:
                    self.spark.conf.set(key, value)

    def _store(self, changed: DataFrame, batch: int) -> None:
        """Write a batch's changed groups; a repeated batch replaces its own folder."""
        changed.write.mode("overwrite").parquet(f"{self.folder}/groups/batch={batch}")

    def groups(self) -> DataFrame:
        """Per digest: ``keeper`` (``doc_id`` and ``locator``) and ``group_size``, as of the last batch.

        Both only ever grow, so the largest stored value is the latest one.
        """
        stored = self.spark.read.parquet(f"{self.folder}/groups")
        latest = stored.groupBy("digest").agg(F.max(F.struct("group_size", "keeper")).alias("last"))
        return latest.select("digest", "last.keeper", "last.group_size")


def mark_copies(df: DataFrame, doc_id: str = "doc_id", text: str = "text", folder: str | None = None,
                digest: Column | None = None) -> DataFrame:
    """Tell for every row which document of its text stays: the one with the largest ``doc_id``.

    Returns ``doc_id, keep_id, group_size, kept, text_digest`` for each row.
    A null text counts as empty.  Rows that repeat an id and its text are one
    document: each of them is kept, and each counts.  A null id stays only
    where its text has no other.  ``digest`` may replace SHA-256; texts that
    share a digest without being equal are told apart by a second one.

    With the ``folder`` of earlier calls, their documents count too: the
    largest id of all calls stays, and a text seen before is a copy.
    """
    spark = df.sparkSession
    plain = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = df.select(F.col(doc_id).alias("doc_id"), (text_digest(text) if digest is None else digest).alias("text_digest"),
                     F.sha2(F.concat(F.lit("."), plain).cast("binary"), 512).alias("proof"), F.input_file_name().alias("locator"))
    rows = rows.withColumn("digest", F.concat("text_digest", "proof")).drop("proof")
    seen = SeenDocuments(spark, folder or run_folder(spark, "seen-documents"))
    seen.add(rows)
    shared = seen.groups().where("group_size > 1").select("digest", F.col("keeper.doc_id").alias("keep_id"), "group_size")
    marked = rows.drop("locator").join(shared, "digest", "left")
    alone = F.col("group_size").isNull()
    return marked.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(alone, True).otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_digest")


def drop_copies(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` whose document stays, with all their columns."""
    gone = mark_copies(df, doc_id, text).where(~F.col("kept")).select(
        F.col("doc_id").alias("_gone_id"), F.col("text_digest").alias("_gone_digest")).distinct()
    same = F.col(doc_id).eqNullSafe(F.col("_gone_id")) & (text_digest(text) == F.col("_gone_digest"))
    return df.join(gone, same, "left_anti")
