"""Find credentials in texts, also those whose parts stand apart.

Some parts of a credential speak for themselves, such as an assigned password
or a cloud access key.  Others, such as a bare 40-character token, a user name
or an address, are everywhere and mean something only beside their
counterparts.  These weak parts are joined by the interval in which they stand
and reported only where the parts that complete them lie within reach.
Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.stages import stored

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_LENGTH = 8

# Kind of span and its pattern, in the order that ties are reported; the first three always count.
KINDS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "secret": r"(?<![A-Za-z0-9+/])(?![0-9a-f]{40})[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "account": r"""\b(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]+""",
    "endpoint": r"""\b(?:https?|ftp|ssh|s3|redis|amqp|mongodb|mysql|postgres(?:ql)?)://[^\s"'<>]+""",
}
STRONG = ("assign", "access", "hex")

# The part of a credential that each kind is, and the parts that must be near before a weak kind is reported.
PART = {"assign": "key", "access": "holder", "hex": "key", "secret": "key", "account": "holder", "endpoint": "place"}
NEEDS = {"secret": ("holder",), "account": ("key",), "endpoint": ("holder", "key")}

REACH = 400  # characters between the starts of two parts of one credential

SPANS = "array<struct<start: bigint, rank: int, end: bigint>>"


def bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_totals(numbers: Column) -> Column:
    """Totals of an array of longs up to and including each element.

    Arrays are cut into pieces of about the root of their length, since
    appending to one long array would copy it for each element.
    """
    def totals(part: Column, amount) -> Column:
        return F.aggregate(part, F.array(F.lit(0).cast("long")),
                           lambda done, item: F.concat(done, F.array(F.element_at(done, -1) + amount(item))))

    def cut(numbers: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(numbers))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(numbers), width),
                           lambda start: totals(F.slice(numbers, start, width), lambda item: item))

    def joined(pieces: Column) -> Column:
        before = totals(pieces, lambda piece: F.element_at(piece, -1))
        return F.flatten(F.zip_with(pieces, F.slice(before, F.lit(1), F.size(pieces)), lambda piece, base: F.transform(
            F.slice(piece, F.lit(2), F.size(piece) - 1), lambda total: total + base)))

    return bound(numbers, lambda numbers: F.when(F.size(numbers) > 0, bound(cut(numbers), joined)).otherwise(
        F.array().cast("array<bigint>")))


def matches(text: Column, kind: str) -> Column:
    """Where a kind's pattern matches, leftmost first and without overlaps, as ``start, rank, end`` in code points."""
    pattern = KINDS[kind]
    rank = F.lit(list(KINDS).index(kind))
    none = F.lit(0).cast("long")
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda match: F.char_length(match).cast("long"))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.char_length(gap).cast("long"))

    def placed(sizes: Column) -> Column:
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(sizes)), F.slice(F.concat(F.array(none), sizes), F.lit(1), F.size(sizes)),
                           lambda gap, match: gap + match)
        return F.zip_with(running_totals(steps), sizes, lambda start, size: F.struct(
            start.alias("start"), rank.alias("rank"), (start + size).alias("end")))

    spans = bound(sizes, placed)
    if kind == "assign":  # a value that is too short still uses up its text
        long_enough = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(2)), lambda value: F.when(
            F.char_length(value) >= ASSIGNED_LENGTH, F.lit(True)))
        spans = F.array_compact(F.zip_with(spans, long_enough, lambda span, kept: F.when(kept, span)))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def completed(rows: DataFrame, reach: int) -> DataFrame:
    """Weak spans whose missing parts start at most ``reach`` characters away: ``row, span``.

    An interval join: texts are cut into stretches of ``reach`` characters, and
    a span meets what its own stretch and the two beside it hold.  Of each
    stretch only the outermost parts matter, so many parts make no pairs.
    """
    kind = F.element_at(F.array(*[F.lit(name) for name in KINDS]), F.col("span.rank") + 1)
    part = F.element_at(F.create_map(*[F.lit(word) for pair in PART.items() for word in pair]), kind)
    spans = (rows.select("row", F.explode("spans").alias("span"))
             .select("row", "span", kind.alias("kind"), part.alias("part"), F.floor(F.col("span.start") / reach).alias("stretch")))
    start, parts = F.col("span.start"), sorted(set(PART.values()))
    outermost = spans.groupBy("row", "stretch").agg(
        *[F.min(F.when(F.col("part") == name, start)).alias(f"first_{name}") for name in parts],
        *[F.max(F.when(F.col("part") == name, start)).alias(f"last_{name}") for name in parts])
    beside = outermost.withColumn("step", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
    near = beside.groupBy("row", (F.col("stretch") + F.col("step")).alias("stretch")).agg(
        *[F.max(F.when(F.col("step") >= 0, F.col(f"last_{name}"))).alias(f"before_{name}") for name in parts],
        *[F.min(F.when(F.col("step") <= 0, F.col(f"first_{name}"))).alias(f"after_{name}") for name in parts])

    def at_hand(name: str) -> Column:
        return F.coalesce(start - F.col(f"before_{name}") <= reach, F.lit(False)) | F.coalesce(
            F.col(f"after_{name}") - start <= reach, F.lit(False))

    wanted = F.lit(False)
    for name, needs in NEEDS.items():
        met = F.lit(True)
        for need in needs:
            met = met & at_hand(need)
        wanted = wanted | ((F.col("kind") == name) & met)
    return spans.where(~F.col("kind").isin(*STRONG)).join(near, ["row", "stretch"]).where(wanted).select("row", "span")


def find_secrets(df: DataFrame, doc_id: str = "doc_id", text: str = "text", reach: int = REACH) -> DataFrame:
    """``doc_id, spans`` for every row: what looks like a part of a credential, by start and then kind.

    A span is ``start, rank, end``: its place in code points, the end excluded,
    and the number of its kind in ``KINDS``.  Spans of one kind never overlap.
    Null and empty texts hold none.  Repeated rows, repeated ids and null ids
    are each scanned by themselves, and other columns are not read.
    """
    plain = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # Rows are numbered once and stored, so that what is joined to them later finds them again.
    rows = stored(df.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                            F.concat(*[matches(plain, kind) for kind in KINDS]).alias("spans")), "secrets")
    strong = certain(F.col("spans"))
    weak = completed(rows.where(F.size("spans") > F.size(strong)), reach).groupBy("row").agg(F.collect_list("span").alias("weak"))
    return rows.join(weak, "row", "left").select("doc_id", F.array_sort(F.concat(
        strong, F.coalesce("weak", F.array().cast(SPANS)))).alias("spans"))


def certain(spans: Column) -> Column:
    """The spans that count without others beside them."""
    return F.filter(spans, lambda span: span["rank"] < len(STRONG))


def count_of(spans: str, kind: str) -> Column:
    """How many of a column's spans are of one kind."""
    rank = list(KINDS).index(kind)
    return F.size(F.filter(spans, lambda span: span["rank"] == rank)).cast("long")


def described(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(name) for name in KINDS])
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", names[span["rank"]], span["start"].cast("string"), span["end"].cast("string"))), ",")
