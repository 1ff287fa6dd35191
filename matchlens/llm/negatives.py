"""Hard negatives: vectors of another label that come close to an anchor's positives.

Vectors are dealt into blocks of bounded size by their ids, so that neither a
frequent label nor a frequent vector gathers in one task.  Each block is searched
through a cover tree of its own, and the best of all blocks are kept.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.covertree import CoverTree
from matchlens.llm.stages import stored

BLOCK = 8192  # vectors in one tree
QUERIES = 8192  # anchors that search a tree in one task
LARGEST = 2 ** 27  # of a component, so that sums of products fit a long
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def usable(df: DataFrame, vec_id: str, label: str, vector: str, anchor: Column, scale: float) -> DataFrame:
    """``vec_id, label, vector, anchor`` with whole-number components, one row for each id that takes part."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(F.col(vector), lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    kept = df.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.struct(F.col(label).alias("label"), whole.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")).alias("row"))
    return kept.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as the rows of an array; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    for number, vector in enumerate(vectors):
        rows[number, :len(vector)] = vector
    return rows


def _search(same_label: bool, count: int, lowest: int, highest: int):
    """A function that searches one block for a group of anchors."""
    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(queries) and len(block):
            width = max(block["vector"].map(len).max(), queries["query"].map(len).max(), 1)
            labels = pd.factorize(pd.concat([block["label"], queries["anchor_label"]]))[0]
            ids, tree, labels, asked = block["vec_id"].to_numpy(), CoverTree(matrix(block["vector"], width)), labels[:len(block)], labels[len(block):]
            for anchor, label, query, positives in zip(queries["anchor_id"], asked, matrix(queries["query"], width), queries["positives"]):
                if same_label:
                    windows, allowed = [(-np.inf, np.inf)], (labels == label) & (ids != anchor)
                else:  # lowest% of the positive's score to highest% of it, in whole numbers
                    windows = [(-(-lowest * positive["score"] // 100), highest * positive["score"] // 100) for positive in positives]
                    allowed = labels != label
                for positive, found in zip(positives, tree.search(query, windows, allowed, ids, count)):
                    rows.extend((anchor, positive["found_id"], positive["score"], found_id, score) for score, found_id in found)
        return pd.DataFrame(rows, columns=["anchor_id", "positive_id", "positive_score", "found_id", "score"]).astype("int64")
    return search


def best(queries: DataFrame, rows: DataFrame, blocks: int, groups: int, count: int, search) -> DataFrame:
    """The ``count`` best finds of every query over all blocks, with their ``rank``."""
    dealt = queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                           F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int").alias("part"))
    vectors = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    found = dealt.groupBy("block", "part").cogroup(vectors.groupBy("block", "part")).applyInPandas(search, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(df: DataFrame, vec_id: str, label: str, vector: str, anchor: Column, scale: float = 1,
                   positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95) -> DataFrame:
    """Hard negatives of the rows that ``anchor`` marks: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product with the anchor, of components times ``scale``
    rounded down.  An anchor's positives are the ``positives`` best other rows of its
    label.  For each of them the ``negatives`` best rows of other labels count whose
    score is ``lowest`` to ``highest`` percent of the positive's.  Ties go to the
    smaller id.  The search is exact.

    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part.  Of rows that share an id, the one with the smallest
    label and vector does.  Shorter vectors count as ending in zeros, and scaled
    components beyond 2**27 as that.  Other columns are not read.
    """
    rows = stored(usable(df, vec_id, label, vector, anchor, scale), "vectors")
    anchors = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("query"))
    blocks, groups = (max(1, ceil(table.count() / size)) for table, size in ((rows, BLOCK), (anchors, QUERIES)))
    rows = rows.drop("anchor")

    def search(queries: DataFrame, same_label: bool, count: int) -> DataFrame:
        return best(queries, rows, blocks, groups, count, _search(same_label, count, lowest, highest))

    itself = F.array(F.struct(F.col("anchor_id").alias("found_id"), F.lit(0).cast("long").alias("score")))
    near = search(anchors.withColumn("positives", itself), True, positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("found_id", "score")).alias("positives"))
    found = search(anchors.join(near, "anchor_id"), False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
