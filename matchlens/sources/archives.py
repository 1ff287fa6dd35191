"""Column-oriented JSON match archives.

An archive body is one JSON object ``{column: {"row index": value}}``.  Each
archive is unpivoted within its own row: the row indexes are the union of
the keys of every column, each column's cells are sorted into their order, and
the columns are then read side by side.  No shuffle is needed, so archives are
processed independently and in parallel, and streams can be unpivoted too; a
single archive must fit in one task, which a JSON file that cannot be split
requires anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.numeric import integer_text
from matchlens.schema import ARCHIVE_COLUMNS, FEATURES
from matchlens.sources.tables import MAX_FILE_AGE


def read_archive_folder(spark: SparkSession, path: str, stream: bool = False,
                        partitioned: bool = False) -> DataFrame:
    """Read every archive file of a folder whole: ``archive_id, file_name, body``.

    ``file_name`` is the path below ``path``; ``archive_id`` is a stable
    64-bit hash of it.  A folder partitioned as ``archive_id=<id>/`` or
    ``file_name=<name>/`` supplies those values instead.  With
    ``stream=True`` the folder is read as a file stream, so later runs on
    the same checkpoint take only files that arrived since.
    """
    from matchlens.sources.landing import relative_name

    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE) if stream else spark.read
    reader = reader.option("wholetext", True).format("text")
    if not partitioned:
        reader = reader.option("recursiveFileLookup", True)
    raw = reader.load(path)
    name = F.col("file_name") if "file_name" in raw.columns else relative_name(F.col("_metadata.file_path"), path)
    ident = F.col("archive_id").cast("bigint") if "archive_id" in raw.columns else F.xxhash64(name)
    return raw.select(ident.alias("archive_id"), name.alias("file_name"), F.col("value").alias("body"))


def parse_archive(df: DataFrame, body: str = "body", columns: Sequence[str] = ARCHIVE_COLUMNS,
                  out: str = "cells") -> DataFrame:
    """Parse the body into one map per known column, and ``indexes``: the row indexes of every column, known or not.

    Values are kept as their JSON text (numbers as written, strings
    unquoted, JSON null as null), so the cell type can still be inspected.
    Map keys become numbers, so ``"10"`` never pairs with ``"1"`` as text; keys
    that are no whole numbers, such as ``"total"``, are left out.
    """
    held = F.from_json(F.col(body), "map<string, string>")
    texts = df.withColumn("__columns", held)
    keys = F.flatten(F.transform(F.map_values("__columns"), lambda text: F.coalesce(
        F.json_object_keys(text), F.array().cast("array<string>"))))
    indexes = F.array_sort(F.array_distinct(F.array_compact(F.transform(keys, integer_text))))
    maps = texts.select(*df.columns, F.when(F.col("__columns").isNotNull(), indexes).alias("__indexes"), *[
        F.from_json(F.element_at("__columns", c), "map<string, string>").alias(f"__{c}") for c in columns])
    numeric = F.struct(F.col("__indexes").alias("indexes"), *[
        F.transform_keys(F.map_filter(f"__{c}", lambda k, v: integer_text(k).isNotNull()), lambda k, v: integer_text(k)).alias(c)
        for c in columns])
    return maps.select(*df.columns, numeric.alias(out))


def row_indexes(cells: Column) -> Column:
    """Sorted union of the row indexes found in any column."""
    return cells["indexes"]


def in_row_order(cells: Column, indexes: Column) -> Column:
    """A column's cells in the order of the archive's rows, null where it has none."""
    found = F.coalesce(F.map_entries(cells), F.array().cast("array<struct<key: bigint, value: string>>"))
    keys = F.coalesce(F.map_keys(cells), F.array().cast("array<bigint>"))
    missing = F.transform(F.array_except(indexes, keys), lambda index: F.struct(
        index.alias("key"), F.lit(None).cast("string").alias("value")))
    return F.transform(F.array_sort(F.concat(found, missing)), lambda cell: cell["value"])


def cell_int(text: Column) -> Column:
    """A cell's number as an integer (``2.0`` gives 2); other text gives null."""
    return text.try_cast("double").try_cast("int")


def unpivot_archives(df: DataFrame, body: str = "body", keep: Sequence[str] = (),
                     features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per archive row index: ``*keep, row_index, TagPlayer, BattleTime, features``.

    A missing cell or a JSON null gives null.  Identical bodies in different
    archives give separate rows.
    """
    parsed = parse_archive(df.select(*keep, body), body)
    cells, names = F.col("cells"), ("TagPlayer", "BattleTime", *features)
    columns = F.arrays_zip(row_indexes(cells).alias("row_index"), *[in_row_order(cells[c], row_indexes(cells)).alias(c) for c in names])
    # Spark tests for empty arrays before it explodes them, and would move that
    # test, with all the parsing, down to the scan.  It leaves a test of a value
    # that is not deterministic in place; this condition is always true.
    lined_up = parsed.select(*keep, F.when(F.spark_partition_id() >= 0, columns).alias("rows"))
    rows = lined_up.select(*keep, F.explode("rows").alias("row"))
    return rows.select(*keep, *[F.col("row")[c].alias(c) for c in ("row_index", "TagPlayer", "BattleTime")],
                       *[cell_int(F.col("row")[f]).alias(f) for f in features])
