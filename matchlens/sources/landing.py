"""The HTTP poller's landing folder: JSON lines, one file per host and hour."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.sources.tables import MAX_FILE_AGE


def relative_name(path_col: Column, root: str) -> Column:
    """A file's path below ``root`` (scheme and leading folders removed)."""
    prefix = re.escape(root.rstrip("/").split(":", 1)[-1].lstrip("/")) + "/"
    return F.regexp_replace(path_col, r"^.*?" + prefix, "")


def read_landing_folder(spark: SparkSession, path: str, stream: bool = True,
                        partitioned: bool = False) -> DataFrame:
    """Lines of every landed file: ``file_name, line_no, line``.

    Files are read whole so that line numbers are exact (from 1 within a
    file); poller files are one host-hour each, so a file fits one task.
    ``file_name`` is the path below ``path``, or, for a folder partitioned
    as ``file_name=<name>/``, that partition value.  A trailing newline adds
    no line.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE) if stream else spark.read
    reader = reader.format("text").option("wholetext", True)
    if not partitioned:
        reader = reader.option("recursiveFileLookup", True)
    raw = reader.load(path)
    name = F.col("file_name") if "file_name" in raw.columns else relative_name(F.col("_metadata.file_path"), path)
    # ``\z`` is the very end of the text: ``$`` would also match before a final
    # newline and so drop a trailing empty line.
    lines = F.split(F.regexp_replace(F.col("value"), r"\n\z", ""), "\n")
    return raw.select(name.alias("file_name"), F.posexplode(lines).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
