"""Near-duplicate texts: an exact Jaccard join over word shingles.

All shingles share one global order, the frequent ones last.  Two similar sets
must share one of their first shingles in that order, which yields candidates.
The whole sets of each candidate pair are then compared once.

Texts with equal sets are one node, however many there are.  Within a group of
candidates each node meets a few leaders first; only nodes that this leaves in
different components are compared with each other.  A large group of copies so
needs few comparisons, and no link that matters is left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlens.llm.bitmaps import bitmap_of, contains
from matchlens.llm.graph import components
from matchlens.llm.stages import stored
from matchlens.llm.words import distinct, sequence_hashes, slices, text_blocks, word_hashes
from matchlens.session import materialize

WORDS = 5
PERCENT = 75
SHARED = 3              # first shingles that a pair must share, where its sets are large enough
LEADERS = 4             # nodes of each group that all its nodes are compared with first
SIZE_STEP = 1.03        # sizes up to this factor apart are looked at together
FREQUENT = 1 << 18      # shingles put last in the order; the choice affects speed only


def shingle_sets(texts: list[str | None], words: int = WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes; a text with fewer words has one, of all its words."""
    sets = []
    for block in text_blocks(texts):
        hashes, bounds = word_hashes(block)
        runs = sequence_hashes(hashes, words)
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            if last - first >= words:
                sets.append(distinct(runs[first:last - words + 1]))
            else:
                sets.append(sequence_hashes(hashes[first:last], last - first) if last > first else np.zeros(0, np.uint64))
    return sets


def _node(shingles: np.ndarray) -> int:
    """A signed 64-bit number for a set, the same for equal sets."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _per_slice(df: DataFrame, work, schema: str, limit: int = 1 << 23) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, limit=limit):
            yield work(frame)

    return df.mapInPandas(run, schema)


def _frequent(texts: DataFrame, words: int) -> np.ndarray:
    """The shingles found in most texts, the most frequent last."""
    def count(frame: pd.DataFrame) -> pd.DataFrame:
        sets = {_node(found): found for found in shingle_sets(frame["text"].tolist(), words)}
        values = np.concatenate(list(sets.values()))
        del sets
        values.sort()
        again, counts = np.unique(values[1:][values[1:] == values[:-1]], return_counts=True)
        return pd.DataFrame({"shingle": again.view(np.int64), "n": counts + 1})

    top = (_per_slice(texts, count, "shingle long, n long", 1 << 25).groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas())
    return top["shingle"].to_numpy(dtype=np.int64)[::-1].view(np.uint64)


def _first_shingles(shingles: np.ndarray, ordered: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The part of a set in which any similar set must share ``SHARED`` shingles, or as many as it needs to."""
    needed = -(-percent * len(shingles) // 100)
    if len(ordered):
        place = np.minimum(np.searchsorted(ordered, shingles), len(ordered) - 1)
        late = ordered[place] == shingles
        shingles = np.concatenate([shingles[~late], shingles[late][np.argsort(ranks[place[late]])]])
    return shingles[:len(shingles) - needed + SHARED]


def _needed(one: str, other: str, percent: int) -> Column:
    """How many shingles similar sets of these sizes share at least."""
    return F.ceil((F.col(one) + F.col(other)) * percent / (100 + percent))


def _fewest_shared(one: str, other: str, percent: int) -> Column:
    """How many first shingles similar sets of these sizes share at least.

    Beyond the first shingles, a pair can share no more than the rest of the
    larger set; the shared first ones must make up what is then missing.
    """
    needed = _needed(one, other, percent)
    return F.least(needed, needed - F.ceil(F.greatest(one, other) * percent / 100) + SHARED)


def _candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a, b, a_size, b_size``, a row for each shared first shingle) whose sets could be similar enough."""
    return (pairs.where(F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent)
            .groupBy("a", "b", "a_size", "b_size").count()
            .where(F.col("count") >= _fewest_shared("a_size", "b_size", percent)).drop("count"))


def _rarest(held: DataFrame, percent: int, shared: Callable[[str, str, int], Column], slack: int = 0) -> DataFrame:
    """The shingles at which nodes of different components have to meet, if their sets are similar.

    ``held`` has ``shingle, node, size, component``.  Each node counts its
    shingles that other components hold in sets of about one size.  If a similar
    set must have ``fewest`` of these ``n``, it has one of the ``n - fewest + 1``
    that the fewest nodes hold, and only those are returned.  A node that shares
    too little with all others together so has none.  ``shared`` gives the least
    that sets of two sizes share, exact to ``slack`` between the ends of a range.
    """
    # All steps up to the join need the rows of a shingle together, so they share one shuffle.
    group = Window.partitionBy("shingle")
    placed = (held.withColumns({"low": F.min("component").over(group), "high": F.max("component").over(group),
                                "held": F.count(F.lit(1)).over(group)})
              .where("low < high").select("shingle", "node", "size", "component", "held")
              .withColumn("range", F.floor(F.log("size") / math.log(SIZE_STEP)).cast("int")))
    ranges = placed.groupBy("shingle", F.col("range").alias("other_range")).agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.min("size").alias("least"), F.max("size").alias("most"))
    fewest = F.least(shared("size", "least", percent), shared("size", "most", percent)) - slack
    near = (F.col("most") * 100 >= F.col("size") * percent) & (F.col("size") * 100 >= F.col("least") * percent)
    counted = Window.partitionBy("node", "other_range")
    return stored(
        placed.join(ranges, "shingle").where(near & F.expr("low <> component OR high <> component"))
        .withColumns({"n": F.count(F.lit(1)).over(counted), "fewest": F.min(fewest).over(counted),
                      "place": F.row_number().over(counted.orderBy("held", "shingle"))})
        .where("place <= n - fewest + 1").select("shingle", "node", "size", "component", "range", "other_range"), "near-rarest")


def _meeting(rows: DataFrame) -> DataFrame:
    """Those of the rarest shingles at which a node does meet one of another component."""
    one, other = F.col("range"), F.col("other_range")
    group = Window.partitionBy("shingle", F.least(one, other), F.greatest(one, other))
    below, above = F.when(one <= other, F.col("component")), F.when(one >= other, F.col("component"))
    facing = {name: F.when(one < other, pick(above).over(group)).otherwise(pick(below).over(group))
              for name, pick in (("low", F.min), ("high", F.max))}
    return rows.withColumns(facing).where("low <> component OR high <> component").drop("low", "high")


def _meet(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes from different components that meet at a shingle, once each."""
    one = rows.select("shingle", F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("component").alias("c"),
                      F.col("range").alias("a_range"), F.col("other_range").alias("b_range"))
    other = rows.select("shingle", F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("component").alias("d"),
                        F.col("range").alias("b_range"), F.col("other_range").alias("a_range"))
    return (one.join(other, ["shingle", "a_range", "b_range"]).where("a < b AND c <> d")
            .where(F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent)
            .select("a", "b", "a_size", "b_size").distinct())


def _sets_of(texts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The whole sets of at least these nodes: ``node, shingles``."""
    known = texts.sparkSession.sparkContext.broadcast(bitmap_of(nodes, "node"))

    def whole(frame: pd.DataFrame) -> pd.DataFrame:
        sets = {_node(found): found for found in shingle_sets(frame["text"].tolist(), words) if len(found)}
        nodes = np.array(list(sets), dtype=np.int64)
        nodes = nodes[contains(known.value, nodes.view(np.uint64))].tolist()
        return pd.DataFrame({"node": pd.Series(nodes, dtype="int64"),
                             "shingles": pd.Series([sets[node].view(np.int64) for node in nodes], dtype=object)})

    return stored(_per_slice(texts, whole, "node long, shingles array<long>").dropDuplicates(["node"]), "near-sets")


def _links(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    overlap = F.col("overlap")
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", "a_size", "b_size", F.size(F.array_intersect("one", "other")).alias("overlap"))
            .where(overlap * 100 >= percent * (F.col("a_size") + F.col("b_size") - overlap)).select("a", "b"))


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """The group of near copies that each text belongs to.

    Two texts are linked when ``100 * shared >= percent * all`` of their
    distinct shingles of ``words`` words.  Returns ``doc_id, n_shingles,
    component_id`` for every row; ``component_id`` is the smallest ``doc_id``
    that links lead to.  Null and empty texts have no shingles and no links.
    Rows that repeat an id belong to one text each; rows with a null id are
    named by the rest of their group, or null.
    """
    spark = df.sparkSession
    texts = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def describe(frame: pd.DataFrame) -> pd.DataFrame:
        sets = shingle_sets(frame["text"].tolist(), words)
        return pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "n_shingles": [len(found) for found in sets],
                             "node": pd.array([_node(found) if len(found) else None for found in sets], dtype="Int64")})

    documents = materialize(_per_slice(texts, describe, "doc_id long, n_shingles long, node long"))

    frequent = _frequent(texts.select("text"), words)
    order = np.argsort(frequent)
    shared_order = spark.sparkContext.broadcast((frequent[order], order))  # at most FREQUENT numbers

    def first(frame: pd.DataFrame) -> pd.DataFrame:
        sets = {_node(found): found for found in shingle_sets(frame["text"].tolist(), words) if len(found)}
        parts = [_first_shingles(found, *shared_order.value, percent) for found in sets.values()]
        sizes = [len(part) for part in parts]
        return pd.DataFrame({
            "shingle": np.concatenate([np.zeros(0, dtype=np.uint64), *parts]).view(np.int64),
            "node": np.repeat(np.array(list(sets), dtype=np.int64), sizes),
            "size": np.repeat(np.array([len(found) for found in sets.values()], dtype=np.int32), sizes)})

    group = Window.partitionBy("shingle")
    met = stored(_per_slice(texts.select("text"), first, "shingle long, node long, size int")
                 .withColumns({"low": F.min("node").over(group), "high": F.max("node").over(group)})
                 .where("low < high").select("shingle", "node", "size").distinct(), "near-shingles")
    # The text that others were copied from has the fewest shingles of its own, and so leads best.
    own = F.lit(0.0) - F.count(F.lit(1)).over(Window.partitionBy("node")) / F.col("size")
    ranks = {"leader_0": F.struct("order", "node", "size")} | {
        f"leader_{number}": F.struct(F.xxhash64("node", F.lit(number)).alias("order"), "node", "size")
        for number in range(1, LEADERS)}
    # Two leaders of one shingle meet once, from the smaller one's side.
    led = (met.withColumn("order", own)
           .select("node", "size", *[F.min(rank).over(group).alias(name) for name, rank in ranks.items()])
           .withColumn("leaders", F.array_distinct(F.array(*[F.struct(f"{name}.node", f"{name}.size") for name in ranks])))
           .withColumn("leads", F.array_contains("leaders.node", F.col("node")))
           .select("node", "size", "leads", F.explode("leaders").alias("leader"))
           .where("node < leader.node OR (node > leader.node AND NOT leads)"))
    swap = F.col("node") < F.col("leader.node")
    led = led.select(F.when(swap, F.col("node")).otherwise(F.col("leader.node")).alias("a"),
                     F.when(swap, F.col("leader.node")).otherwise(F.col("node")).alias("b"),
                     F.when(swap, F.col("size")).otherwise(F.col("leader.size")).alias("a_size"),
                     F.when(swap, F.col("leader.size")).otherwise(F.col("size")).alias("b_size"))
    pairs = stored(_candidates(led, percent), "near-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = stored(_links(_sets_of(texts.select("text"), ends, words), pairs, percent), "near-links")
    parts = components(links)

    # First shingles tell which nodes may still be similar to one of another component, whole sets to which.
    placed = met.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    left = stored(_meeting(_rarest(placed, percent, _fewest_shared, slack=1))
                  .select("node", "size", "component").distinct(), "near-left")
    sets = _sets_of(texts.select("text"), left.select("node"), words)
    whole = sets.join(left, "node").select(F.explode("shingles").alias("shingle"), "node", "size", "component")
    more = stored(_links(sets, stored(_meet(_rarest(whole, percent, _needed), percent), "near-pairs"), percent), "near-links")
    parts = components(links.union(more)) if not more.isEmpty() else parts

    grouped = documents.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = (grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id")))
    return grouped.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
