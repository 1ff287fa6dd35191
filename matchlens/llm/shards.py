"""Spread a corpus over shards of near-equal size while moving as few bytes as possible.

The unit that moves is a block: a share of the texts chosen by hash, so that
equal texts stay together.  A minimum-cost flow from the old shards to the new
capacities says how many bytes each pair of shards exchanges; whole blocks are
then chosen to make up these amounts, and only files of changed shards are rewritten.
"""

from __future__ import annotations

import heapq
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlens.session import materialize

BLOCKS = 64     # blocks of each old shard for each new one
PARTS = 16      # parts for each shard that a text's copies would fill, if no shard can hold them all
SMALL = 100_000  # rows of a table that every task may hold


@dataclass(frozen=True)
class Flow:
    """Bytes that go from an old shard to a new one."""

    source: int
    target: int
    amount: int


def least_moves(sizes: dict[int, int], capacities: dict[int, int]) -> list[Flow]:
    """Send every byte of the old shards to new ones within ``capacities``, at the lowest cost.

    A byte that stays in the shard of its number costs nothing, any other
    costs one.  Solved by cheapest augmenting paths; the capacities must
    hold all bytes together.
    """
    if sum(sizes.values()) > sum(capacities.values()):
        raise ValueError("the new shards cannot hold all bytes")
    sent: dict[tuple[int, int], int] = defaultdict(int)
    room, left = dict(capacities), {shard: size for shard, size in sizes.items() if size}
    while left:
        start = next(iter(left))
        # Cheapest way from this old shard to a new one with room; going back
        # along an existing transfer returns its cost.
        cost: dict[tuple[str, int], int] = {("old", start): 0}
        before: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:
            changed = False
            for kind, shard in list(cost):
                if kind == "old":
                    steps = [(("new", target), int(target != shard)) for target in capacities]
                else:
                    steps = [(("old", source), -int(source != shard))
                             for source in sizes if sent[source, shard]]
                for node, price in steps:
                    total = cost[kind, shard] + price
                    if total < cost.get(node, total + 1):
                        cost[node], before[node], changed = total, (kind, shard), True
        end = min((node for node in cost if node[0] == "new" and room[node[1]]), key=lambda node: (cost[node], node[1]))
        path = [end]
        while path[-1] in before:
            path.append(before[path[-1]])
        path.reverse()
        amount = min([left[start], room[end[1]]] + [
            sent[target[1], source[1]] for source, target in zip(path[:-1], path[1:], strict=True)
            if source[0] == "new"])
        for source, target in zip(path[:-1], path[1:], strict=True):
            if source[0] == "old":
                sent[source[1], target[1]] += amount
            else:
                sent[target[1], source[1]] -= amount
        room[end[1]] -= amount
        left[start] -= amount
        if not left[start]:
            del left[start]
    return [Flow(source, target, amount) for (source, target), amount in sorted(sent.items()) if amount]


def assign_blocks(blocks: dict[tuple, tuple[int, int]], capacities: list[int]) -> dict[tuple, int]:
    """The new shard of every block; ``blocks`` maps each to its old shard and size.

    Shards are filled in proportion to ``capacities``.  Each old shard hands
    out its largest blocks first, each to the transfer that is furthest from
    done, so the amounts are met to within the smallest blocks.  A block for
    which that shard has no room goes to the emptiest one.
    """
    total, whole = sum(size for _, size in blocks.values()), sum(capacities)
    ends = [total * sum(capacities[:shard]) // whole for shard in range(len(capacities) + 1)]
    room = {shard: ends[shard + 1] - ends[shard] for shard in range(len(capacities))}
    slack = max(room.values()) // 50
    old: dict[int, int] = defaultdict(int)
    for shard, size in blocks.values():
        old[shard] += size
    due: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for flow in least_moves(dict(old), room):
        heapq.heappush(due[flow.source], (-flow.amount, flow.target))
    chosen = {}
    for block, (shard, size) in sorted(blocks.items(), key=lambda item: (-item[1][1], item[0])):
        amount, target = heapq.heappop(due[shard])
        if size > room[target] + slack:
            heapq.heappush(due[shard], (amount, target))
            target = max(room, key=lambda other: (room[other], -other))
        else:
            heapq.heappush(due[shard], (amount + size, target))
        room[target] -= size
        chosen[block] = target
    return chosen


def text_size(text: str | Column) -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has only its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def hashed_shard(text: str | Column, shards: int) -> Column:
    """The shard of a text in a corpus that is spread over ``shards`` by hash alone."""
    column = F.col(text) if isinstance(text, str) else text
    return F.pmod(F.xxhash64(F.coalesce(column.cast("string"), F.lit(""))), F.lit(shards)).cast("int")


def reshard(df: DataFrame, old_shard: str | Column, capacities: int | Sequence[int], doc_id: str = "doc_id",
            text: str = "text") -> DataFrame:
    """Move a corpus from the shards where its rows lie to new ones, filled in proportion to ``capacities``.

    ``old_shard`` is each row's present shard, null for a row that has none
    yet.  A single number as ``capacities`` stands for so many equal shards.
    Adds ``size``, ``text_crc32``, ``old_shard``, ``shard`` and ``slot`` (the
    row's place in its shard, from 0 without gaps).  Equal texts share a shard
    unless together they exceed it; only then are they split by ``doc_id``.
    A null text counts as empty.  Every row stays, repeated ones too.
    """
    capacities = [1] * capacities if isinstance(capacities, int) else list(capacities)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = df.withColumns({
        "size": text_size(text),
        "text_crc32": F.crc32(content.cast("binary")),
        "old_shard": (F.col(old_shard) if isinstance(old_shard, str) else old_shard).cast("int"),
        "_text": F.xxhash64(content),
    }).withColumn("_home", F.coalesce("old_shard", F.lit(-1)))
    texts = materialize(
        rows.groupBy("_text", "_home").agg(F.sum("size").alias("size")).groupBy("_text").agg(
            F.max(F.struct("size", "_home"))["_home"].alias("_most"), F.sum("size").alias("_bytes"),
            F.count(F.lit(1)).alias("_homes")))
    total = texts.agg(F.sum("_bytes")).first()[0] or 0
    limit = max(1, total * max(capacities) // sum(capacities))
    # Texts whose copies lie in several shards meet where most of them are; those that no shard can hold stay apart.
    parts = F.when(F.col("_bytes") > limit, F.ceil(F.col("_bytes") * PARTS / limit))
    special = texts.where((F.col("_homes") > 1) | (F.col("_bytes") > limit)).select("_text", "_most", parts.alias("_parts"))
    count = special.count()
    if count:
        rows = rows.join(F.broadcast(special) if count <= SMALL else special, "_text", "left").withColumns({
            "_home": F.when(F.col("_parts").isNull(), F.coalesce("_most", "_home")).otherwise(F.col("_home")),
            "_part": F.coalesce(F.pmod(F.xxhash64(F.col(doc_id), F.lit(1)), F.col("_parts")), F.lit(-1)).cast("int"),
        }).drop("_most", "_parts")
    else:
        rows = rows.withColumn("_part", F.lit(-1))
    unit = ["_home", "_block", "_part"]
    rows = rows.withColumn("_block", F.pmod(F.hash("_text"), F.lit(max(512, BLOCKS * len(capacities))))).drop("_text")
    counted = sorted(rows.groupBy(*unit).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect())
    chosen = assign_blocks({tuple(row[:3]): (row["_home"], row["size"]) for row in counted}, capacities)
    first, places = defaultdict(int), []
    for row in counted:
        shard = chosen[tuple(row[:3])]
        places.append((*row[:3], shard, first[shard]))
        first[shard] += row["n"]
    # The number of blocks follows from the number of shards, not from the size of the corpus.
    table = df.sparkSession.createDataFrame(places, "_home int, _block int, _part int, shard int, _first long")
    order = Window.partitionBy(*unit).orderBy(F.col(doc_id), F.col("text_crc32"))
    return (rows.join(F.broadcast(table), unit)
            .withColumn("slot", F.col("_first") + F.row_number().over(order) - 1)
            .drop(*unit, "_first"))


def rewrite_changed(placed: DataFrame, path: str) -> str:
    """Write the rows of every shard that gains or loses rows to a new folder below ``path``.

    ``placed`` comes from :func:`reshard`.  Shards whose rows all stay are not
    written; their old files remain valid.  Returns the new folder, with one
    subfolder for each shard.
    """
    moved = placed.where(~F.col("shard").eqNullSafe(F.col("old_shard")))
    pairs = moved.select("shard", "old_shard").distinct().collect()
    changed = {shard for pair in pairs for shard in pair if shard is not None}
    folder = f"{path.rstrip('/')}/layout-{uuid.uuid4().hex}"
    # The rows lie together by block already, so they are written from where they are.
    placed.where(F.col("shard").isin(sorted(changed))).write.partitionBy("shard").parquet(folder, compression="zstd")
    return folder


def current_layout(placed: DataFrame, folder: str) -> DataFrame:
    """All rows after :func:`rewrite_changed`: those of the new files, and those of shards that kept their old ones."""
    written = placed.sparkSession.read.schema(placed.schema).parquet(folder).select(placed.columns)
    changed = [row[0] for row in written.select("shard").distinct().collect()]
    return written.unionByName(placed.where(~F.col("shard").isin(changed)))
