"""The prefix tree of conversations that share their beginnings.

Conversations are often rebuilt: one begins with turns of another and goes on
by itself.  A sequence of turns has a fingerprint that composes: that of a
joined sequence follows from those of its parts and their lengths.  So the
fingerprint of every prefix of a rebuilt conversation is put together from the
running fingerprints of two stored ones, and no rebuilt text is ever made.

A fingerprint is the sum of ``turn * BASE ** place`` modulo a prime, for three
primes.  Prefixes with one fingerprint become a node of the tree once their
last turns, looked up where they are stored, and their parents prove equal.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.stages import stored

PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)  # products of two residues fit a long
SUMS = [f"sum_{number}" for number in range(len(PRIMES))]
BLOCK = 1024  # turns whose running totals one window holds
TURN = ("conv_id", "place")


def power(base: int, exponent: Column, prime: int) -> Column:
    """``base ** exponent`` modulo a prime, for exponents from 0 to 2**32 - 1."""
    digits = [F.element_at(F.array(*[F.lit(pow(base, digit << shift, prime)) for digit in range(16)]),
                           (F.shiftright(exponent, shift).bitwiseAND(15) + 1).cast("int")).cast("long")
              for shift in range(0, 32, 4)]
    return reduce(lambda done, digit: done * digit % prime, digits)


def running(rows: DataFrame, key: str, position: Column, order: list[Column], columns: dict[str, Column]) -> DataFrame:
    """Add running totals within ``key``, each up to and including its own row.

    Rows are summed in blocks of positions, and a block starts from the totals
    of those before it, so a long group is not left to one task.
    """
    blocks = rows.withColumn("block", F.floor(position / BLOCK)).withColumns(columns)
    totals = blocks.groupBy(key, "block").agg(*[F.sum(name).alias(f"{name}_before") for name in columns])
    earlier = Window.partitionBy(key).orderBy(F.col("block").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(F.col(key).alias("of"), F.col("block").alias("at"), *[
        F.coalesce(F.sum(f"{name}_before").over(earlier), F.lit(0)).alias(f"{name}_before") for name in columns])
    within = Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = blocks.withColumns({name: F.sum(name).over(within) for name in columns})
    return (summed.join(before, F.col(key).eqNullSafe(F.col("of")) & F.col("block").eqNullSafe(F.col("at")))
            .withColumns({name: F.col(name) + F.col(f"{name}_before") for name in columns})
            .drop("block", "of", "at", *[f"{name}_before" for name in columns]))


def in_order(conversations: DataFrame) -> DataFrame:
    """Turns with their place in their conversation, from 0: ``conv_id, place, role, text``."""
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")])
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return running(turns, "conv_id", F.col("turn"), order, {"place": F.lit(1).cast("long")}).select(
        "conv_id", (F.col("place") - 1).alias("place"), "role", "text")


def fingerprints(turns: DataFrame, base: int) -> DataFrame:
    """For each turn the fingerprints of its conversation ``before`` and ``through`` it, and its text's ``size``."""
    terms = {name: F.pmod(F.xxhash64(F.lit(base), F.lit(name), "role", "text"), F.lit(prime)) * power(base, F.col("place"), prime) % prime
             for name, prime in zip(SUMS, PRIMES)}
    each = turns.select("conv_id", "place", F.octet_length("text").cast("long").alias("size"), *[
        term.alias(name) for name, term in terms.items()]).withColumn("term", F.array(*SUMS))
    summed = running(each, "conv_id", F.col("place"), [F.col("place")], {name: F.col(name) for name in SUMS})
    return summed.select(
        "conv_id", "place", "size", F.array(*[F.col(name) % prime for name, prime in zip(SUMS, PRIMES)]).alias("through"),
        F.array(*[(F.col(name) - F.col("term")[number]) % prime for number, (name, prime) in enumerate(zip(SUMS, PRIMES))]).alias("before"))


def named(depth: Column, sums: Column) -> Column:
    """Name of the node that a sequence of ``depth`` turns leads to."""
    return F.concat_ws(":", depth.cast("string"), sums.cast("array<string>"))


def rebuilt_prefixes(turns: DataFrame, rebuilt: DataFrame, base: int) -> DataFrame:
    """Every prefix of every rebuilt conversation: ``conv_id, depth, node, parent, size, turn_of, turn_at``.

    The last two say where the last turn is stored.  The empty prefix is one too.
    """
    empty = F.array(*[F.lit(0).cast("long") for _ in PRIMES])
    light = fingerprints(turns, base)
    depth = F.col("place") + 1
    heads = (rebuilt.join(light.withColumnRenamed("conv_id", "begins"), "begins").where("place < head")
             .select("conv_id", depth.alias("depth"), "before", "through", "size", F.col("begins").alias("turn_of"), F.col("place").alias("turn_at")))
    joint = heads.groupBy("conv_id").agg(F.max(F.struct("depth", "through")).alias("joint"))
    own = light.join(rebuilt.select("conv_id", "head"), "conv_id")
    skipped = own.where("place < head").groupBy("conv_id").agg(F.max(F.struct("place", "through")).alias("skipped"))
    tails = (own.where("place >= head").join(joint, "conv_id", "left").join(skipped, "conv_id", "left")
             .withColumn("kept", F.coalesce("joint.depth", F.lit(0).cast("long")))
             .withColumn("joint", F.coalesce("joint.through", empty)).withColumn("skipped", F.coalesce("skipped.through", empty)))

    def moved(sums: str) -> Column:
        """The fingerprint once the turns from place ``head`` on stand at place ``kept``, behind the head."""
        return F.array(*[(F.col("joint")[number] + F.pmod(F.col(sums)[number] - F.col("skipped")[number], F.lit(prime))
                          * power(pow(base, -1, prime), F.col("head") - F.col("kept"), prime)) % prime
                         for number, prime in enumerate(PRIMES)])

    tails = tails.select("conv_id", (depth - F.col("head") + F.col("kept")).alias("depth"), moved("before").alias("before"),
                         moved("through").alias("through"), "size", F.col("conv_id").alias("turn_of"), F.col("place").alias("turn_at"))
    prefixes = heads.unionByName(tails).select(
        "conv_id", "depth", named(F.col("depth"), F.col("through")).alias("node"),
        named(F.col("depth") - 1, F.col("before")).alias("parent"), "size", "turn_of", "turn_at")
    roots = rebuilt.select("conv_id", F.lit(0).cast("long").alias("depth"), named(F.lit(0), empty).alias("node"), F.lit(0).cast("long").alias("size"))
    return prefixes.unionByName(roots, allowMissingColumns=True)


def proven(nodes: DataFrame, prefixes: DataFrame, turns: DataFrame) -> bool:
    """Whether the prefixes of every node are equal: they have one parent, and their last turns are the same.

    Where a node's last turns are stored in several places, they are looked up and compared in full.
    """
    if not nodes.where("parent <> other_parent").isEmpty():
        return False
    several = nodes.where("turn <> other_turn").select("node")
    places = prefixes.join(several, "node").select("node", "turn_of", "turn_at").distinct()
    content = F.struct("role", "text")
    found = places.join(turns, (F.col("turn_of") == F.col("conv_id")) & (F.col("turn_at") == F.col("place")))
    return found.groupBy("node").agg(F.min(content).alias("one"), F.max(content).alias("other")).where("one <> other").isEmpty()


def member_digests(batches):
    """SHA-256 of each node's ids, joined by commas, from rows sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, rows in groupby(zip(batch["node"], batch["conv_id"]), key=lambda row: row[0]):
            ids = ",".join(str(row[1]) for row in rows).encode()
            if name == node:
                digest.update(b"," + ids)
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(ids)
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def prefix_tree(conversations: DataFrame, rebuilt: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the rebuilt conversations.

    ``conversations`` holds ``conv_id, turn, role, text``, and ``rebuilt`` says how to
    put each ``conv_id`` together: the first ``head`` turns of conversation ``begins``,
    then its own turns after its first ``head``.  Without it they stay as they are.

    Returns ``conv_id`` (smallest member), ``depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens`` and ``ends_sha256``.  Members are the
    conversations that begin so; ``saved_tokens`` counts the bytes of text that
    the subtree stores once instead of once for each member.  ``ends_sha256``
    covers the ids of the members that end there, in order.

    Turns are ordered by ``turn``, nulls first, then by role and text; repeated rows
    are repeated turns.  A null role or text is empty, rows without a
    ``conv_id`` are left out, and other columns are not read.  Conversations
    without turns are members of the root only.  Without conversations there
    is no root.
    """
    turns = stored(in_order(conversations), "turns")
    if rebuilt is None:
        rebuilt = turns.select("conv_id").distinct().select("conv_id", F.col("conv_id").alias("begins"), F.lit(0).alias("head"))
    rebuilt = rebuilt.select("conv_id", "begins", F.coalesce("head", F.lit(0)).cast("long").alias("head"))
    base = 1_000_003
    while True:
        prefixes = stored(rebuilt_prefixes(turns, rebuilt, base), "prefixes")
        turn = F.struct("turn_of", "turn_at")
        nodes = stored(prefixes.groupBy("node", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("size").alias("size"), F.min("parent").alias("parent"),
            F.max("parent").alias("other_parent"), F.min(turn).alias("turn"), F.max(turn).alias("other_turn")), "nodes")
        if proven(nodes, prefixes, turns):
            return _measured(nodes, prefixes)
        base += 2  # two different sequences met in one fingerprint: take others


def _measured(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add what each node's subtree holds.

    A node's ``conv_id`` owns it.  On its way down a conversation owns no node
    up to some depth and every node from there on.  So a subtree holds all that
    its members own, apart from what its own owner owns further up.
    """
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.col("size")
    counted = (nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
               .select("node", "depth", "conv_id", "parent", "n_convs", "n_children", saved.alias("saved")))
    owned = counted.groupBy("conv_id").agg(
        F.sum("saved").alias("owned"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    below = prefixes.select("conv_id", "node").join(owned, "conv_id").groupBy("node").agg(
        F.sum("owned").alias("owned"), F.sum("leaves").alias("n_leaves"))
    above = running(counted, "conv_id", F.col("depth"), [F.col("depth")], {"above": F.col("saved")})
    ends = (prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select(F.col("end.node").alias("node"), "conv_id")
            .repartition("node").sortWithinPartitions("node", "conv_id").mapInPandas(member_digests, "node string, ends_sha256 string"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (above.join(below, "node").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("owned") - F.col("above") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
