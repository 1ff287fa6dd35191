"""An n-gram language model learned from a corpus, and the score of every text under it.

Every word, pair and triple of the corpus is counted, however rare.  No task
holds the model: slices of the corpus send each of their distinct sequences
once to the partition that owns its hash, which adds up the counts and returns
them to the slices that asked.  What a task holds follows from the number of
partitions, and a frequent sequence costs one entry for each slice.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.stages import shuffles_removed
from matchlens.llm.words import distinct, sequence_hashes, slices, word_hashes

END = np.uint64(1)      # the token that ends every text
PRIOR = 10.0            # a context seen n times adds PRIOR * (n + 1) ** GROWTH occurrences, dealt out as the
GROWTH = 0.75           # shorter context predicts; like the number of words that follow it, they grow slower than n
RANGES = 8              # ranges of hashes for each shuffle partition
HASH_BITS = 55
WORD_BITS = 56
SLICE = 1 << 23         # characters of text in a slice


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text with its end token, and the text number of each token."""
    hashes, bounds = word_hashes(texts)
    count = np.diff(bounds)
    return (np.insert(hashes >> np.uint64(64 - WORD_BITS), bounds[1:], END), np.repeat(np.arange(len(texts)), count + 1))


def sequences(words: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Hashes of the words, pairs and triples that end at each token; 0 where the text has no such sequence yet.

    The uppermost bits tell the length, so each length can be sorted by itself.
    """
    found = []
    for length in (1, 2, 3):
        codes = np.zeros(len(words), dtype=np.uint64)
        inside = text[length - 1:] == text[:max(0, len(text) - length + 1)]
        hashes = (sequence_hashes(words, length) >> np.uint64(66 - HASH_BITS)) | np.uint64((length - 1) << (HASH_BITS - 2))
        codes[length - 1:] = np.where(inside, np.maximum(hashes, np.uint64(1)), 0)
        found.append(codes)
    return found


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes of equal weight side by side, as many as the largest needs."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + np.ascontiguousarray(planes).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8, offset=1).reshape(packed[0], -1)
    values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    values[:, :packed[0]] = planes.T
    return values.view("<u8").ravel()


def pack_rising(values: np.ndarray) -> bytes:
    """Ordered numbers by the first one and the differences after it.

    Differences of hashes are random except that large ones are rare, so only
    their uppermost bytes can be written shorter.  The first number stands by
    itself, since it is far larger and would widen every difference.
    """
    if not len(values):
        return b""
    packed = pack(np.diff(values))
    cut = len(packed) - len(values) + 1
    coder = zlib.compressobj(6, zlib.DEFLATED, -15, 8, zlib.Z_HUFFMAN_ONLY)
    return struct.pack("<QI", values[0], cut) + packed[:cut] + coder.compress(packed[cut:]) + coder.flush()


def unpack_rising(packed: bytes) -> np.ndarray:
    if not packed:
        return np.zeros(0, dtype=np.uint64)
    first, cut = struct.unpack_from("<QI", packed)
    steps = unpack(packed[12:12 + cut] + zlib.decompress(packed[12 + cut:], -15))
    return np.cumsum(np.concatenate([np.array([first], dtype=np.uint64), steps]), dtype=np.uint64)


def _squeeze(values: np.ndarray) -> bytes:
    return zlib.compress(pack(values), 1)


def _counted(codes: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and how many of each are ``learned``."""
    marked = ((codes << np.uint64(1)) | learned)[codes > 0]
    marked.sort()
    codes = marked >> np.uint64(1)
    if not len(codes):
        return codes, codes
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[first], np.add.reduceat(marked & np.uint64(1), first)


def _pack_words(words: np.ndarray) -> tuple[bytes, bytes]:
    """The distinct words in order; and how often each occurs, then the rank of each word by frequency.

    Small numbers pack best, and the ranks follow from how often words occur.
    """
    known = distinct(words)
    places = np.searchsorted(known, words)
    often = np.bincount(places, minlength=len(known))
    ranks = np.empty(len(known), dtype=np.int64)
    ranks[np.argsort(-often, kind="stable")] = np.arange(len(known))
    return pack_rising(known), _squeeze(np.concatenate([often, ranks[places]]))


def _unpack_words(codes: bytes, counts: bytes) -> np.ndarray:
    known, numbers = unpack_rising(codes), unpack(zlib.decompress(counts)).astype(np.int64)
    often, ranks = np.split(numbers, [len(known)])
    return known[np.argsort(-often, kind="stable")][ranks]


def _spread(codes: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The value of each asked code; all of them are among the ordered ``codes``."""
    order = np.argsort(asked)
    ordered = asked[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    found = values[np.searchsorted(codes, ordered[new])]
    result = np.empty(len(asked))
    result[order] = found[np.cumsum(new) - 1]
    return result


def _ask(ranges: int):
    """Cut texts into slices; each sends its sequences by range of hashes, and its words to itself."""
    edges = np.array([(number << HASH_BITS) // ranges for number in range(1, ranges)], dtype=np.uint64)

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId() << 32
        for number, frame in enumerate(slices(frames, limit=SLICE)):
            words, text = tokens_of(frame["text"].tolist())
            learned = (~frame["held_out"].to_numpy(dtype=bool)).astype(np.uint64)[text]
            codes, counts = map(np.concatenate, zip(*[_counted(found, learned) for found in sequences(words, text)], strict=True))
            cuts = [0, *np.searchsorted(codes, edges).tolist(), len(codes)]
            parts = [(part, first, last) for part, (first, last) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
                     if first < last]
            yield pd.DataFrame({
                "part": [part for part, _, _ in parts], "slice": task + number,
                "codes": [pack_rising(codes[first:last]) for _, first, last in parts],
                "counts": [_squeeze(counts[first:last]) for _, first, last in parts], "docs": None, "held_out": None})
            known, places = _pack_words(words)
            yield pd.DataFrame({
                "part": [-1 - task - number], "slice": task + number, "codes": [known], "counts": [places],
                "docs": [frame["doc_id"].tolist()], "held_out": [frame["held_out"].tolist()]})

    return ask


def _add_up(asked: pd.DataFrame) -> pd.DataFrame:
    """Replace each slice's counts of a range of hashes by those of the whole corpus."""
    if asked["part"].iloc[0] < 0:
        return asked
    codes = [unpack_rising(packed) for packed in asked["codes"]]
    bounds = np.cumsum([0, *map(len, codes)])
    codes = np.concatenate(codes)
    counts = np.concatenate([unpack(zlib.decompress(packed)) for packed in asked["counts"]])
    order = np.argsort(codes, kind="stable")
    ordered = codes[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    counts[order] = np.add.reduceat(counts[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return asked.assign(codes=None, counts=[
        _squeeze(counts[first:last]) for first, last in zip(bounds[:-1], bounds[1:], strict=True)])


def _log_probabilities(counts: list[np.ndarray], size: int) -> np.ndarray:
    """Each token's log10 probability, from how often the word, pair and triple that end there were learned.

    The counts after a context are added to what the shorter context predicts.
    """
    chance = (counts[0] + 1) / size
    for shorter, longer in zip(counts[:-1], counts[1:], strict=True):
        context = np.concatenate([[0.0], shorter[:-1]])
        prior = PRIOR * (context + 1) ** GROWTH
        chance = np.where(longer >= 0, (longer + prior * chance) / (context + prior), chance)
    return np.log10(chance)


def _score_slice(tokens: int, types: int):
    def score_slice(answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("part")
        own = answers.iloc[0]
        words = _unpack_words(own["codes"], own["counts"])
        held_out = np.array(own["held_out"], dtype=bool)
        rows = len(held_out)
        text = np.cumsum(np.concatenate([[0], words[:-1] == END]))
        asked = sequences(words, text)
        codes = np.concatenate([distinct(part[part > 0]) for part in asked])
        totals = np.concatenate([unpack(zlib.decompress(packed)) for packed in answers["counts"].iloc[1:]])
        counts = [np.where(part > 0, _spread(codes, totals, part), -1) for part in asked]
        size = tokens + types + 1
        return pd.DataFrame({
            "doc_id": list(own["docs"]), "held_out": held_out, "n_tokens": np.bincount(text, minlength=rows),
            "n_known": np.bincount(text[counts[0] > 0], minlength=rows),
            "base_score": np.bincount(text, np.log10((counts[0] + 1) / size), rows),
            "score": np.bincount(text, _log_probabilities(counts, size), rows)})

    return score_slice


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in slices(frames, limit=SLICE):
        words, counts = np.unique(tokens_of(frame["text"].tolist())[0], return_counts=True)
        yield pd.DataFrame({"word": words.view(np.int64), "n": counts})


def score(df: DataFrame, held_out: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``held_out`` (an SQL condition) is false, and score all whole texts.

    Returns one row for each ``doc_id``: ``held_out, n_tokens, n_known,
    train_tokens, base_score`` (add-one word frequencies) and ``score`` (the
    model).  Both scores are sums of log10 probabilities over the words and
    the end of the text.  A null text has only its end.  Rows that repeat an
    id are scored as one document, and so are those with a null id.
    """
    spark = df.sparkSession
    kind = df.schema[doc_id].dataType
    texts = df.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).cast("string").alias("text"),
                      F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    with shuffles_removed(spark):
        total = (texts.where(~F.col("held_out")).select("text").mapInPandas(_count_words, "word long, n long")
                 .groupBy("word").agg(F.sum("n").alias("n"))
                 .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("types")).first())
    ranges = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "part long, slice long, codes binary, counts binary, docs array<string>, held_out array<boolean>"
    scored = (texts.mapInPandas(_ask(ranges), schema).groupBy("part").applyInPandas(_add_up, schema)
              .groupBy("slice").applyInPandas(
                  _score_slice(total["tokens"], total["types"]),
                  "doc_id string, held_out boolean, n_tokens long, n_known long, base_score double, score double"))
    return (scored.groupBy(F.col("doc_id").cast(kind).alias("doc_id")).agg(
        F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(total["tokens"]).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score")))
