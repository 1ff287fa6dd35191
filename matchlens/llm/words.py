"""Hashed words of many texts at once, with numpy instead of a Python loop over words.

A word is a run of bytes other than the space and the control characters tab
to carriage return; ``A`` to ``Z`` count as lower case.  Each word becomes a
64-bit number that depends on its bytes alone, so equal words in different
tasks agree and no dictionary has to be shared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 17
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.RandomState(7).randint(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]

_powers: list[np.ndarray] = []


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_tables(length: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < length:
        size = max(length, CHUNK_BYTES + 1)
        tables = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(size, factor & _MASK, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[:] = tables
    return _powers


def _chunk_words(chunk: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of one chunk, which begins and ends at word borders."""
    edges = np.diff(space.astype(np.int8), prepend=1, append=1)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    power, inverse = _power_tables(len(chunk) + 1)
    sums = np.zeros(len(chunk) + 1, dtype=np.uint64)
    np.cumsum(_CODES[chunk] * power[:len(chunk)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin.

    The second array has one entry more than there are texts; text ``i`` owns
    the hashes from ``bounds[i]`` to ``bounds[i + 1]``.  A null text has none.
    Long texts are hashed in chunks cut between words, so memory stays near
    the size of the texts.
    """
    blobs = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    ends = np.cumsum([len(blob) + 1 for blob in blobs]) if blobs else np.zeros(0, dtype=np.int64)
    buffer = np.frombuffer(b"\n".join(blobs) + b"\n", dtype=np.uint8) if blobs else np.zeros(0, dtype=np.uint8)
    starts, hashes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    at = 0
    while at < len(buffer):
        size = CHUNK_BYTES
        while True:
            space = _SPACE[buffer[at:at + size]]
            cut = np.flatnonzero(space[::-1][:1 << 16]) if len(space) > 1 << 16 else np.flatnonzero(space[::-1])
            if len(cut) or at + size >= len(buffer):
                break
            size *= 2
        stop = len(space) - int(cut[0]) if len(cut) else len(space)
        found, values = _chunk_words(buffer[at:at + stop], space[:stop])
        starts.append(found + at)
        hashes.append(values)
        at += stop
    bounds = np.searchsorted(np.concatenate(starts), np.concatenate([[0], ends]))
    return np.concatenate(hashes), bounds


def sequence_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive values, in order."""
    count = max(0, len(values) - length + 1)
    result = np.full(count, length, dtype=np.uint64)
    for step in range(length):
        result = mix(result ^ values[step:step + count]) + np.uint64(0x632BE59BD9B4E019)
    return result


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for many 64-bit numbers faster than hashing them."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text number of every word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def text_blocks(texts: Sequence[str | None], limit: int = 1 << 20) -> Iterator[Sequence[str | None]]:
    """Consecutive texts of about ``limit`` characters together, so that what is computed from them stays small."""
    first = size = 0
    for number, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield texts[first:number + 1]
            first, size = number + 1, 0
    if first < len(texts):
        yield texts[first:]


def slices(frames: Iterator, column: str = "text", limit: int = 1 << 23) -> Iterator:
    """Cut Arrow-sized pandas batches into pieces of about ``limit`` characters of text, to bound memory."""
    for frame in frames:
        sizes = frame[column].str.len().fillna(0).to_numpy(dtype=np.int64)
        groups = np.cumsum(sizes) // limit
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(frame)]])
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            if last > first:
                yield frame.iloc[first:last]
