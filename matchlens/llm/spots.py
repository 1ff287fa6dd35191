"""Document fingerprints from short chains of content words after common words.

A common word such as "the" or "des" is an anchor.  It and the next two content
words make a signature; the set of a text's signatures is its fingerprint.
Headings, menus and boilerplate hold few anchors and so weigh little.
Everything runs on built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlens.llm.stages import stored

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be but by for from had has have he her his in is it its not of on or she that the their "
    "they this to was we were which will with you "
    "aber als am auf aus bei das dem den der des die ein eine er es für ich ist mit nach nicht sich sie sind und "
    "von war wie zu zum zur "
    "au aux avec ce ces cette dans de du elle en est et il ils la le les leur ne nous ou par pas pour que qui sa "
    "se ses son sont sur un une vous "
    "al como con del el ella ellos era esta este fue las lo los más muy no para pero por sin su sus una y").split()
MARK = "\u0001"
BLANKS = r"[ \t-\r]+"
# An anchor between blanks, grouped by first letter so that most words are ruled out at once.
ANCHOR_PATTERN = r"[\x01 \t-\r](?:{})(?=[ \t-\r])".format("|".join(
    f"{letter}(?:{'|'.join(sorted({word[1:] for word in ANCHORS if word[0] == letter}))})"
    for letter in sorted({word[0] for word in ANCHORS})))
DIGITS = 16  # hexadecimal digits of one signature


def signatures(text: Column) -> Column:
    """The distinct signatures of a text as sorted 64-bit numbers.

    Words are lower-cased runs between ASCII white space.  An anchor takes the
    two content words after it, or those left at the end; of several anchors
    in a row all name the same words.  The text's first content words always
    make a signature, so only a text without words has none.
    """
    lower = F.translate(F.lower(F.coalesce(text.cast("string"), F.lit(""))), MARK, " ")
    padded = F.concat(F.lit(MARK), F.regexp_replace(lower, rf"^{BLANKS}|{BLANKS}$", ""))
    marked = F.regexp_replace(padded, ANCHOR_PATTERN, "$0" + MARK)
    words = F.split(F.regexp_replace(marked, rf"{MARK}{BLANKS}", MARK), BLANKS)
    following = F.concat(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), F.array(F.lit("")))
    chains = F.zip_with(words, following, lambda word, after: F.when(
        F.contains(word, F.lit(MARK)), F.xxhash64(word, F.substring_index(after, MARK, -1))))
    found = F.array_sort(F.array_distinct(F.array_compact(chains)))
    return F.when(padded == MARK, F.array().cast("array<bigint>")).otherwise(found)


def fingerprint(found: Column) -> Column:
    """Signatures as one string of fixed-width hexadecimal numbers."""
    return F.array_join(F.transform(found, lambda value: F.lpad(F.hex(value), DIGITS, "0")), "")


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two signature sets, 1 for two empty ones.

    Where the sizes alone rule out ``least``, the sets are not compared and
    the result is 0.
    """
    small, large = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    shared = F.size(F.array_intersect(one, other))
    return (F.when(large == 0, F.lit(1.0)).when(small < large * F.lit(least), F.lit(0.0))
            .otherwise(shared / (small + large - shared)))


def similar_pairs(df: DataFrame, least: float = 0.75) -> DataFrame:
    """Pairs ``left_id < right_id`` of texts whose signature sets are alike to at least ``least``.

    ``df`` has ``doc_id`` and ``signatures``; texts with equal sets are
    compared once, as one class named by its smallest id.  Sets are
    partitioned by length so that only neighbouring partitions can match, and
    within a partition only sets that share one of their first signatures meet.
    """
    classes = (df.where(F.size("signatures") > 0).groupBy("signatures").agg(F.min("doc_id").alias("id"))
               .withColumn("n", F.size("signatures")))
    part = F.floor(F.log(F.col("n").cast("double")) / -math.log(least))
    prefix = F.slice("signatures", 1, (F.col("n") - F.ceil(F.col("n") * least) + 1).cast("int"))
    keyed = classes.withColumns({"part": part, "first": F.explode(prefix)})
    right = keyed.select(F.col("id").alias("right_id"), F.col("signatures").alias("other"), "first",
                         F.explode(F.array("part", F.col("part") + 1, F.col("part") - 1)).alias("part"))
    left = keyed.select(F.col("id").alias("left_id"), "signatures", "first", "part")
    return (left.join(right, ["part", "first"]).where("left_id < right_id")
            .withColumn("likeness", likeness(F.col("signatures"), F.col("other"), least))
            .where(F.col("likeness") >= least).select("left_id", "right_id", "likeness").distinct())


def with_next(df: DataFrame, value: Column, rows_per_group: int = 4096) -> DataFrame:
    """``doc_id, value, next``: an expression over each row, and over the row with the next smaller ``doc_id``.

    After the last row comes the first.  ``df`` has integer ``doc_id``, and
    ``value`` may have any type with an order.  Only ranges of ids are ordered
    in one task, never the whole table; the last row of a range looks up the
    next range that holds rows.
    """
    group = F.floor(F.col("doc_id") / rows_per_group)
    everything = Window.orderBy(F.desc_nulls_last("_range")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    across = Window.orderBy(F.desc_nulls_last("_range"))  # one row for each range of ids
    heads = df.groupBy(group.alias("_range")).agg(F.max("doc_id").alias("_head"))
    heads = stored(heads.select(F.col("_range").alias("_of"), F.coalesce(
        F.lead("_head").over(across), F.first("_head").over(everything)).alias("_head")), "range-heads")
    borders = (df.join(heads, F.col("doc_id") == F.col("_head")).withColumn("_border", value)
               .groupBy("_of").agg(F.max("_border").alias("_border")))

    inside = Window.partitionBy("_range").orderBy(F.desc("doc_id"), F.desc("value"))
    placed = df.select("doc_id", value.alias("value"), group.alias("_range")).withColumns(
        {"next": F.lead("value").over(inside), "_last": F.lead(F.lit(1)).over(inside).isNull()})
    joined = placed.join(stored(borders, "range-borders"),
                         F.col("_last") & F.col("_range").eqNullSafe(F.col("_of")), "left")
    return joined.select("doc_id", "value", F.when(F.col("_last"), F.col("_border")).otherwise(F.col("next")).alias("next"))
