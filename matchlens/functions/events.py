"""Parsing, validating and encoding match events carried as JSON text.

An event is valid when its text is one JSON object holding all eight feature
keys, spelt exactly, each a JSON integer within 32-bit range; other keys are
ignored.  Each wanted key is parsed into Spark's VARIANT type, which keeps
the JSON token type: ``2`` is an integer, ``2.0`` and ``2e0`` are not, and
``"2"`` is a string.  All checks are built-in expressions, so they stay inside generated
code with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.schema import FEATURES

# Reasons an event is set aside, in the order they are tested.
REASON_EMPTY = "empty"
REASON_UNPARSEABLE = "unparseable"
REASON_BAD_TYPE = "bad_type"
REASON_MISSING = "missing_feature"

# Field that receives text the JSON parser rejects.
_CORRUPT = "_corrupt_record"

# Characters JSON treats as insignificant whitespace.
_JSON_BLANKS = " \t\n\r"

# ISO-8601 local date-time with an optional fraction of up to six digits.
_ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_event_columns(df: DataFrame, text_col: str, features: Sequence[str] = FEATURES,
                        prefix: str = "") -> DataFrame:
    """Add typed event fields and a rejection reason parsed from ``text_col``.

    Added columns: ``timestamp`` (the event's time text when it is a JSON
    string, else null), one int column per feature (the value when it is a
    JSON integer within 32-bit range, else null), ``reason`` (null for a valid
    event, else the first of empty, unparseable, bad_type, missing_feature) and
    ``corrupt`` (true when the text is not one JSON object or a present feature
    holds a non-integer).  Names get ``prefix`` when given.

    The work is staged so each costly step runs once per row: the text is
    parsed once (only the wanted keys are materialized), each feature's JSON
    type is read once, and the values and flags are then derived from those
    columns.
    """
    text = F.col(text_col)
    keep = [F.col(c) for c in df.columns]
    # Each wanted key is parsed into a VARIANT, which keeps its JSON token
    # type; other keys are skipped by the parser.  Text that is not valid
    # JSON, or not an object, lands in ``_corrupt_record``.
    fields = ", ".join(f"`{name}` variant" for name in ("timestamp", *features))
    schema = f"{fields}, `{_CORRUPT}` string"
    stage1 = df.select(
        *keep,
        F.from_json(text, schema, {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false",
                                   "allowNonNumericNumbers": "false"}).alias("__j"),
        (text.isNull() | (F.trim(text, F.lit(_JSON_BLANKS)) == "")).alias("__empty"),
    )
    j = F.col("__j")
    # The parser stops after the first value; within brackets, text behind it
    # shows, as a second element or as text that cannot be read at all (null).
    whole = F.coalesce(
        F.ltrim(text, F.lit(_JSON_BLANKS)).startswith("{")
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & (F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1), F.lit(False))
    checked = stage1.select(
        *keep, "__j", "__empty", F.when(j.isNotNull() & j[_CORRUPT].isNull(), whole).otherwise(False).alias("__obj"))
    obj = F.col("__obj")
    kinds = [F.when(obj, F.schema_of_variant(j[f])).alias(f"__k{i}") for i, f in enumerate(features)]
    stage2 = checked.select(
        *keep, "__j", "__empty", "__obj", *kinds,
        F.when(obj & (F.schema_of_variant(j["timestamp"]) == "STRING"),
               F.variant_get(j["timestamp"], "$", "string")).alias("__ts"),
    )
    values = [F.when(F.col(f"__k{i}") == "BIGINT", F.try_variant_get(j[f], "$", "int")).alias(prefix + f)
              for i, f in enumerate(features)]
    stage3 = stage2.select(*keep, "__empty", "__obj", *[f"__k{i}" for i in range(len(features))],
                           F.col("__ts").alias(prefix + "timestamp"), *values)
    bad_flags, missing_flags = [], []
    for i, f in enumerate(features):
        kind = F.col(f"__k{i}")
        bad_flags.append(kind.isNotNull() & (kind != "VOID") & F.col(prefix + f).isNull())
        missing_flags.append(kind.isNull() | (kind == "VOID"))
    reason = (
        F.when(F.col("__empty"), F.lit(REASON_EMPTY))
        .when(~F.col("__obj"), F.lit(REASON_UNPARSEABLE))
        .when(_any(bad_flags), F.lit(REASON_BAD_TYPE))
        .when(_any(missing_flags), F.lit(REASON_MISSING))
    )
    # Spark pushes a filter below any projection whose columns are all
    # deterministic, substituting the projected expressions into the filter.
    # A filter on ``reason`` would then re-run the staged parse inline, once
    # per use.  ``spark_partition_id()`` is non-deterministic (and the
    # test is always true), which keeps such filters above this projection.
    fenced = F.when(F.spark_partition_id() >= 0, reason)
    out = stage3.select(*keep, prefix + "timestamp", *[prefix + f for f in features],
                        fenced.alias(prefix + "reason"))
    corrupt = F.col(prefix + "reason").isin(REASON_UNPARSEABLE, REASON_BAD_TYPE)
    return out.withColumn(prefix + "corrupt", F.coalesce(corrupt, F.lit(False)))


def _any(flags: list[Column]) -> Column:
    out = flags[0]
    for flag in flags[1:]:
        out = out | flag
    return F.coalesce(out, F.lit(False))


def parse_event(col: Column | str, schema=None) -> Column:
    """Parse JSON text against the event schema (lenient ``from_json``).

    Unknown keys are ignored; a missing or mistyped key gives null.  Used
    where only the typed values matter; :func:`parse_event_columns` also says
    why an event is rejected.
    """
    from matchlens.schema import EVENT_SCHEMA

    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, schema or EVENT_SCHEMA)


def parse_event_time(col: Column | str) -> Column:
    """Read zone-less ISO-8601 text (fraction optional) as a UTC instant.

    Other text or null gives null.  The text is pinned to UTC explicitly, so
    the result does not depend on the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_ISO_LOCAL), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def encode_event(timestamp: Column | str, features: Sequence[str] = FEATURES) -> Column:
    """Serialize an event as compact JSON: ``timestamp`` then the features.

    Nulls are written as JSON null rather than dropped, so every message has
    the same keys in the same order.
    """
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    body = F.struct(ts.alias("timestamp"), *[F.col(f).cast("int").alias(f) for f in features])
    return F.to_json(body, {"ignoreNullFields": "false"})


def stamp_time(clock: Column | None = None) -> Column:
    """Format a clock as ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` (no zone), in UTC."""
    c = clock if clock is not None else F.current_timestamp()
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def document_id(*parts: Column | str, sep: str = "-") -> Column:
    """Join id parts with ``sep``, e.g. topic-partition-offset; null if a part is, since such an id would name others too."""
    cols = [(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
    return F.concat(cols[0], *[text for c in cols[1:] for text in (F.lit(sep), c)])
