"""Remove long byte strings that an earlier document already holds.

A repeated string is found without comparing all positions.  Of the short
byte runs inside each window of ``length`` bytes, the one with the lowest hash
is its marker; equal windows have equal markers.  A first pass finds the
markers that occur in several documents.  A second pass sends only the text
around those to the tasks that compare it.

Longer copies need none of this.  Texts are first cut into chunks where nearby
bytes say so, and a chunk that an earlier document holds goes as a whole.  The
earliest document with a window is always the first with the chunk around it,
so only the first copy of each chunk takes part in the search for windows.

There, the windows are sorted as in a suffix array, by bucket-pointer
refinement: first buckets hold windows that agree on their first eight bytes;
buckets are refined by sorting on the buckets of later offsets, and the
refined buckets serve the next, twice as long refinement.  The final buckets
hold equal windows, byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.bitmaps import bitmap_of, contains
from matchlens.llm.stages import stored
from matchlens.llm.words import distinct, mix, slices
from matchlens.session import materialize

LENGTH = 50
MARKER = 24             # bytes of a marker
MARKER_BITS = 40        # of its hash; texts are compared, so fewer bits only cost time
CHUNK_BITS = 8          # chunks have about 2 ** CHUNK_BITS windows
CHUNK_LEAST = 64        # and no fewer than this, but for the last of a text
STRETCH = 1 << 19       # bytes examined at once; stretches overlap, so no window is lost
SNIPPETS_AT_ONCE = 100_000
LARGE_GROUP = 20_000    # a marker with more surroundings than this is dealt out by whole windows
_PLACE = np.uint64((1 << 20) - 1)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """For every position, the eight bytes that begin there as one number."""
    count = max(0, len(data) - 7)
    numbers = np.empty(count, dtype=np.uint64)
    for first in range(min(8, count)):
        numbers[first::8] = data[first:first + (count - first + 7) // 8 * 8].view("<u8")
    return numbers


def markers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each marker, and the first and last window that it marks.

    Windows are numbered by the position where they begin.  Which run marks a
    window depends on the window's bytes alone.
    """
    if len(data) < length:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    eight = eight_bytes(data)
    count = len(data) - MARKER + 1
    hashes = mix(eight[:count] * np.uint64(0x9E3779B97F4A7C15) + eight[8:count + 8] * np.uint64(0xC2B2AE3D27D4EB4F)
                 + eight[16:count + 16] * np.uint64(0x165667B19E3779F9))
    lowest = (hashes & ~_PLACE) | np.arange(count, dtype=np.uint64)
    span, width = length - MARKER + 1, 1
    while width < span:
        step = min(width, span - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    place = (lowest & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return hashes[place[first]], first, np.concatenate([first[1:], [len(place)]]) - 1


def _stretches(text: str | None, length: int) -> Iterator[tuple[int, bytes]]:
    """A text's bytes in pieces whose windows together are all of its windows."""
    data = (text or "").encode("utf-8", "surrogatepass")
    for first in range(0, max(1, len(data) - length + 1), STRETCH):
        yield first, data[first:first + STRETCH + length - 1]


def chunk_borders(part: bytes, length: int) -> list[int]:
    """Where the chunks of a text's windows begin, and the number of windows; equal passages are cut alike."""
    windows = len(part) - length + 1
    if windows <= 0:
        return [0]
    scrambled = eight_bytes(np.frombuffer(part, dtype=np.uint8))[:windows] * np.uint64(0x9E3779B97F4A7C15)
    borders = [0]
    for place in np.flatnonzero(scrambled < np.uint64(1 << (64 - CHUNK_BITS))).tolist():
        if place - borders[-1] >= CHUNK_LEAST:
            borders.append(place)
    return [*borders, windows]


def _chunks(text: str | None, length: int) -> Iterator[tuple[int, bytes, list[int], np.ndarray]]:
    """For each stretch of a text: its offset, bytes and chunk borders, and two 64-bit hashes of each chunk."""
    for offset, part in _stretches(text, length):
        borders = chunk_borders(part, length)
        digests = b"".join(xxhash.xxh3_128_digest(part[first:last + length - 1])
                           for first, last in zip(borders[:-1], borders[1:], strict=True))
        yield offset, part, borders, np.frombuffer(digests, dtype="<u8").reshape(-1, 2)


def _runs(text: str | None, number: int, holders: np.ndarray, length: int) -> Iterator[tuple[int, bytes, bool]]:
    """Runs of chunks with their offsets and bytes, and whether an earlier document holds all chunks of the run."""
    for offset, part, borders, keys in _chunks(text, length):
        document = np.array([number], dtype=np.int64).view(np.uint64)
        copied = ~contains(holders, keys[:, 0] ^ document ^ (document << np.uint64(37)))
        for first in np.flatnonzero(np.diff(copied, prepend=~copied[:1])).tolist():
            same = np.flatnonzero(copied[first:] != copied[first])
            last = first + int(same[0]) if len(same) else len(copied)
            yield offset + borders[first], part[borders[first]:borders[last] + length - 1], bool(copied[first])


def _first_holders(texts: DataFrame, length: int) -> np.ndarray:
    """A bitmap of each chunk together with the smallest document that holds it."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            keys = [np.concatenate([found for *_, found in _chunks(text, length)]) for text in frame["text"]]
            both = np.concatenate(keys).view(np.int64)
            yield pd.DataFrame({"low": both[:, 0], "high": both[:, 1],
                                "doc_id": np.repeat(frame["doc_id"].to_numpy(dtype=np.int64), list(map(len, keys)))})

    first = (texts.mapInPandas(cut, "low long, high long, doc_id long").groupBy("low", "high")
             .agg(F.min("doc_id").alias("doc_id")))
    return bitmap_of(first.select(F.col("low").bitwiseXOR(F.col("doc_id")).bitwiseXOR(F.shiftleft("doc_id", 37))
                                  .alias("holder")), "holder")


def window_buckets(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each window of ``data`` that begins at ``starts``; equal windows have equal numbers.

    ``data`` must go on for ``length`` bytes after every start.
    """
    def ranks(values: np.ndarray) -> np.ndarray:
        order = np.argsort(values, kind="stable")
        ordered = values[order]
        result = np.empty(len(values), dtype=np.int64)
        result[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        return result

    buckets, covered = ranks(eight_bytes(data)), 8
    while covered < length:
        step = min(covered, length - covered)
        last = covered + step >= length
        here = starts if last else np.arange(len(buckets) - step)
        buckets = ranks((buckets[here] << 32) | buckets[here + step])
        covered += step
    return buckets


def _earliest(frame: pd.DataFrame, length: int) -> pd.DataFrame:
    """For runs of windows in each snippet, the smallest document that holds them.

    ``frame`` holds whole groups; snippets of different groups share no window.
    """
    groups = frame["group"].to_numpy()
    sizes = frame["snippet"].str.len().to_numpy(dtype=np.int64)
    document = frame["first_doc"].to_numpy(dtype=np.int64)
    border = np.concatenate([[True], groups[1:] != groups[:-1], [True]])
    alone = border[:-1] & border[1:]
    rows = [pd.DataFrame({"row": np.flatnonzero(alone), "from": 0, "to": sizes[alone], "earliest": document[alone]})]
    several = np.flatnonzero(~alone)
    if len(several):
        data = np.frombuffer(b"".join(frame["snippet"].iloc[several]) + bytes(8), dtype=np.uint8)
        size = sizes[several]
        begin = np.cumsum(size) - size
        windows = size - length + 1
        owner = np.repeat(np.arange(len(several)), windows)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        bucket = window_buckets(data, begin[owner] + inside, length)
        low = np.full(int(bucket.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(low, bucket, document[several][owner])
        low = low[bucket]
        first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (low[1:] != low[:-1])]))
        last = np.concatenate([first[1:], [len(owner)]]) - 1
        rows.append(pd.DataFrame({"row": several[owner[first]], "from": inside[first], "to": inside[last] + length,
                                  "earliest": low[first]}))
    found = pd.concat(rows)
    source = frame.iloc[found["row"].to_numpy()]
    return pd.DataFrame({"marker": source["marker"].to_numpy(), "content": source["content"].to_numpy(),
                         "from": found["from"].to_numpy() + source["shift"].to_numpy(),
                         "to": found["to"].to_numpy() + source["shift"].to_numpy(),
                         "earliest": found["earliest"].to_numpy()})


def repeated_spans(df: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, start, end``: byte spans covered by strings that also begin in a document with a smaller id.

    ``df`` has integer ``doc_id``, not null and not repeated, and ``text``;
    spans may overlap.  ``length`` is the length of the strings, 32 at least.
    """
    spark, texts = df.sparkSession, df.select("doc_id", "text")
    holders = spark.sparkContext.broadcast(_first_holders(texts, length))

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            found = [distinct(np.concatenate([np.zeros(0, dtype=np.uint64), *(
                markers(np.frombuffer(part, dtype=np.uint8), length)[0]
                for _, part, copied in _runs(text, number, holders.value, length) if not copied)])
                >> np.uint64(64 - MARKER_BITS))
                for number, text in zip(frame["doc_id"], frame["text"], strict=True)]
            values = np.sort(np.concatenate(found))
            first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else values[:0]
            counts = np.diff(np.concatenate([first, [len(values)]]))
            yield pd.DataFrame({"marker": values[first.astype(np.int64)].view(np.int64), "several": counts > 1})

    shared = (texts.mapInPandas(mark, "marker long, several boolean").groupBy("marker")
              .agg(F.count(F.lit(1)).alias("n"), F.max("several").alias("several")).where("n > 1 OR several"))
    known = spark.sparkContext.broadcast(bitmap_of(shared, "marker", MARKER_BITS))

    def found(frame: pd.DataFrame, wanted: np.ndarray) -> Iterator[tuple]:
        """Marker, content hash, document, start and text of the windows around each wanted marker.

        A run of copied chunks has no marker and no hash.
        """
        for number, text in zip(frame["doc_id"], frame["text"], strict=True):
            for offset, part, copied in _runs(text, number, holders.value, length):
                if copied:
                    yield None, None, number, offset, part
                    continue
                hashes, first, last = markers(np.frombuffer(part, dtype=np.uint8), length)
                hashes >>= np.uint64(64 - MARKER_BITS)
                kept = contains(wanted, hashes, MARKER_BITS)
                for marker, begin, end in zip(hashes[kept].view(np.int64).tolist(), first[kept].tolist(),
                                              last[kept].tolist(), strict=True):
                    snippet = part[begin:end + length]
                    yield marker, xxhash.xxh3_64_intdigest(snippet) - (1 << 63), number, offset + begin, snippet

    def occur(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, limit=1 << 22):
            rows = [(*row[:4], len(row[4])) for row in found(frame, known.value)]
            made = pd.DataFrame(rows, columns=["marker", "content", "doc_id", "start", "size"], dtype=object)
            yield made.astype({"marker": "Int64", "content": "Int64"})

    passages = stored(texts.mapInPandas(
        occur, "marker long, content long, doc_id long, start long, size int"), "repeated-passages")
    copies = passages.where("marker IS NULL").select("doc_id", "start", (F.col("start") + F.col("size")).alias("end"))
    occurrences = passages.where("marker IS NOT NULL")
    contents = stored(occurrences.groupBy("marker", "content").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"), F.max("size").alias("size")), "passages")
    groups = contents.groupBy("marker").agg(F.count(F.lit(1)).alias("n"), F.min("earliest").alias("low"),
                                            F.max("latest").alias("high")).where("low < high")
    groups = materialize(groups.select("marker", "n"))
    # Where all documents have the same text around a marker, there is nothing to compare.
    alike = (contents.join(groups.where("n = 1"), "marker").where("earliest < latest")
             .select("marker", "content", F.lit(0).alias("from"), F.col("size").alias("to"), "earliest"))

    mixed = spark.sparkContext.broadcast(bitmap_of(groups.where("n > 1"), "marker", MARKER_BITS))

    def quote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, limit=1 << 22):
            rows = [(marker, content, number, snippet)
                    for marker, content, number, _, snippet in found(frame, mixed.value) if marker is not None]
            quoted = pd.DataFrame(rows, columns=["marker", "content", "doc_id", "snippet"])
            yield quoted.sort_values("doc_id").drop_duplicates(["marker", "content"])

    quoted = (texts.mapInPandas(quote, "marker long, content long, doc_id long, snippet binary")
              .groupBy("marker", "content", "snippet").agg(F.min("doc_id").alias("first_doc")))
    large = groups.where(F.col("n") > LARGE_GROUP).select("marker", F.lit(True).alias("large"))
    places = F.sequence(F.lit(0), F.octet_length("snippet") - length)
    dealt = (quoted.join(large, "marker", "left")
             .withColumn("shift", F.explode(F.when(F.col("large"), places).otherwise(F.array(F.lit(0)))))
             .withColumn("snippet", F.when(F.col("large"), F.substring("snippet", F.col("shift") + 1, F.lit(length)))
                         .otherwise(F.col("snippet")))
             .withColumn("group", F.when(F.col("large"), F.xxhash64("snippet")).otherwise(F.col("marker"))))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= SNIPPETS_AT_ONCE:
                together = pd.concat(held, ignore_index=True)
                groups = together["group"].to_numpy()
                cut = int(np.searchsorted(groups, groups[-1]))  # the last group may go on
                if cut:
                    yield _earliest(together.iloc[:cut].reset_index(drop=True), length)
                held = [together.iloc[cut:]]
        together = pd.concat(held, ignore_index=True) if held else []
        if len(together):
            yield _earliest(together, length)

    compared = (dealt.select("marker", "content", "shift", "snippet", "group", "first_doc").repartition("group")
                .sortWithinPartitions("group").mapInPandas(
        compare, "marker long, content long, from int, to int, earliest long"))
    return (occurrences.join(alike.unionByName(compared), ["marker", "content"]).where("earliest < doc_id")
            .select("doc_id", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))
            .unionByName(copies))


def merged(spans: DataFrame) -> DataFrame:
    """``doc_id, starts, ends``: the spans of each document, joined where they touch, in order."""
    listed = spans.distinct().groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for number, starts, ends in zip(frame["doc_id"], frame["starts"], frame["ends"], strict=True):
                reach = np.maximum.accumulate(ends)
                new = np.concatenate([[True], starts[1:] > reach[:-1]])
                rows.append((number, starts[new], reach[np.concatenate([new[1:], [True]])]))
            yield pd.DataFrame(rows, columns=["doc_id", "starts", "ends"])

    return (listed.select("doc_id", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
            .mapInPandas(join, "doc_id long, starts array<long>, ends array<long>"))


def remove_repeats(df: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut out of every text what a document with a smaller id already says in ``length`` bytes or more.

    Adds ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` (bytes
    and unbroken runs removed).  Strings are compared on the input, not on
    what is left, and never across documents.  A null text counts as empty.
    Rows with a null id lose nothing; rows that repeat an id are one document
    and are compared with others only.
    """
    texts = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    spark, key = df.sparkSession, F.xxhash64(F.col(doc_id).cast("long"))
    spans = stored(merged(repeated_spans(texts.where("doc_id IS NOT NULL"), length)), "repeated-spans").withColumnsRenamed(
        {"doc_id": "_spans_of", "starts": "_starts", "ends": "_ends"})
    affected = spark.sparkContext.broadcast(bitmap_of(spans.select(F.xxhash64("_spans_of").alias("key")), "key"))

    @F.pandas_udf("boolean")
    def may_change(keys: pd.Series) -> pd.Series:
        return pd.Series(contains(affected.value, keys.to_numpy(np.int64).view(np.uint64)))

    # Only texts that lose something are shuffled.
    same = df.where(~may_change(key)).withColumns(
        {name: F.lit(None).cast("array<long>") for name in ("_starts", "_ends")})
    joined = df.where(may_change(key)).join(spans, F.col(doc_id).cast("long") == F.col("_spans_of"), "left")
    joined = joined.drop("_spans_of").unionByName(same)
    data = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.coalesce("_ends", F.array().cast("array<long>")))
    ends = F.concat(F.coalesce("_starts", F.array().cast("array<long>")), F.array(F.octet_length(data).cast("long")))
    parts = F.zip_with(begins, ends, lambda begin, end: F.substring(data, (begin + 1).cast("int"), (end - begin).cast("int")))
    removed = F.aggregate(F.zip_with("_starts", "_ends", lambda start, end: end - start), F.lit(0).cast("long"),
                          lambda total, size: total + size)
    return joined.withColumns({
        "kept": F.when(F.col("_starts").isNull(), data).otherwise(
            F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part))),
        "n_removed": F.coalesce(removed, F.lit(0)).cast("long"),
        "n_spans": F.coalesce(F.size("_starts"), F.lit(0)).cast("long")}).withColumn(
        "n_spans", F.greatest("n_spans", F.lit(0).cast("long"))).drop("_starts", "_ends")
