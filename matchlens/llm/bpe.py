"""Exact byte-pair encoding in linear time, and decoding through an offset table.

Byte-pair encoding joins the best-ranked pair of neighbours again and again.
The same result can be found from left to right: a sequence of tokens is what
merging yields exactly if every two neighbours are compatible, that is if
merging their joint bytes gives back these two tokens.  An Aho-Corasick
automaton names the longest token at each position; the encoder takes it,
falls back to a shorter one where the pair is not compatible, and steps back
where none is left.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # white space in Unicode
RUNS = re.compile(rf" ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+")  # pieces never cross these
PAIR_LIMIT = 1_000_000   # remembered pairs; the table starts anew beyond that
RUN_LIMIT = 400_000      # remembered runs of text, and as many pieces; frequent ones come early
OUTPUT_ROWS = 512        # rows handed back to Spark at once


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, the others for the
    letters from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {byte: chr(byte if byte in visible else next(hidden)) for byte in range(256)}


class _Runs(dict):
    """Token ids of each run of text, as bytes, filled on first use."""

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, run: str) -> bytes:
        pieces = PIECES.findall(run)
        # A run of one piece is remembered here only.
        ids = self.encoder.piece_ids(run) if len(pieces) == 1 else b"".join(map(self.encoder.piece, pieces))
        if len(self) < RUN_LIMIT and len(run) <= 64:
            self[run] = ids
        return ids


class TokenTable:
    """The bytes of every token, side by side: all that decoding needs."""

    def __init__(self, content: dict):
        back = {ord(letter): byte for byte, letter in byte_letters().items()}
        spelled = {number: token.translate(back).encode("latin-1") for token, number in content["model"]["vocab"].items()}
        spelled |= {entry["id"]: entry["content"].encode("utf-8") for entry in content.get("added_tokens", [])}
        sizes = np.array([len(spelled.get(number, b"")) for number in range(max(spelled) + 1)])
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.bytes = np.frombuffer(b"".join(spelled[number] for number in sorted(spelled)), dtype=np.uint8)

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids; incomplete characters become U+FFFD."""
        numbers = np.frombuffer(ids, dtype="<u4")
        parts = []
        for first in range(0, len(numbers), 1 << 18):
            block = numbers[first:first + (1 << 18)]
            starts = self.offsets[block]
            sizes = self.offsets[block + 1] - starts
            ends = np.cumsum(sizes)
            places = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])
            parts.append(self.bytes[places].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


class BytePairEncoder(TokenTable):
    """Encoder and decoder for a byte-level vocabulary in the JSON layout of the tokenizers library."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        super().__init__(content)
        model = content["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        self.letters = {byte: letter for byte, letter in byte_letters().items() if letter != chr(byte)}
        self.automaton = ahocorasick.Automaton()
        for token in self.vocabulary:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.compatible: dict[str, dict[str, bool]] = {}  # by left token, then by right token
        self.pairs = 0
        self.edges: tuple[dict, dict] = ({}, {})
        self.shorter: dict[str, str] = {}
        self.runs = _Runs(self)
        self.known: dict[str, bytes] = {}

        added = {entry["content"]: entry["id"] for entry in content.get("added_tokens", [])}
        self.special = added
        self.special_split = regex.compile("(" + "|".join(
            regex.escape(text) for text in sorted(added, key=len, reverse=True)) + ")") if added else None

    def history(self, token: str) -> list[str]:
        """The last two parts that merging joins into ``token``, or fewer where merging never makes it."""
        parts = list(token)
        while len(parts) > 2:
            ranked = [self.ranks.get(pair, len(self.ranks)) for pair in zip(parts[:-1], parts[1:], strict=True)]
            best = min(ranked)
            if best == len(self.ranks):
                return []
            joined, at = [], 0
            while at < len(parts):
                if at < len(ranked) and ranked[at] == best:
                    joined.append(parts[at] + parts[at + 1])
                    at += 2
                else:
                    joined.append(parts[at])
                    at += 1
            parts = joined
        return parts if len(parts) == 2 and tuple(parts) in self.ranks else []

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at one end of ``token`` while it is merged: each part, and the rank that ends it.

        ``side`` is 0 for the left end and 1 for the right one.  The list is
        empty for a token that merging never makes.
        """
        known = self.edges[side].get(token)
        if known is None:
            known, part = [(token, len(self.ranks))], token
            while len(part) > 1:
                parts = self.history(part)
                if not parts:
                    known = []
                    break
                part = parts[side]
                known.append((part, self.ranks[tuple(parts)]))
            self.edges[side][token] = known
        return known

    def fits(self, left: str, right: str) -> bool:
        """Whether merging keeps ``left`` and ``right`` apart; an empty ``left`` asks about ``right`` alone.

        A merge across the border happens if its rank comes up while both of
        its parts stand there.  Of equal merges the leftmost goes first.
        """
        known = self.compatible.get(left, {}).get(right)
        if known is None:
            if self.pairs >= PAIR_LIMIT:
                self.compatible.clear()
                self.pairs = 0
            before, after = self.edge(left, 1) if left else [], self.edge(right, 0)
            known = bool(after) and not any(
                (rank := self.ranks.get((one, other))) is not None and rank < gone and rank <= taken
                for one, gone in before for other, taken in after)
            self.compatible.setdefault(left, {})[right] = known
            self.pairs += 1
        return known

    def next_shorter(self, token: str) -> str:
        """The longest token that is a proper prefix of ``token``, or nothing."""
        if token not in self.shorter:
            prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
            self.shorter[token] = next((prefix for prefix in prefixes if prefix in self.vocabulary), "")
        return self.shorter[token]

    def tokens(self, letters: str) -> list[str]:
        """The tokens of one piece, given in the vocabulary's letters."""
        size = len(letters)
        longest = [""] * size
        for end, token in self.automaton.iter(letters):
            longest[end + 1 - len(token)] = token  # a later end means a longer token
        dead, chosen, last, at = set(), [], "", 0
        candidate = longest[0]
        while True:
            known = self.compatible.get(last, {})
            while candidate:
                fits = known.get(candidate)
                if (self.fits(last, candidate) if fits is None else fits) and at + len(candidate) not in dead:
                    break
                candidate = self.next_shorter(candidate)
            if candidate:
                chosen.append(candidate)
                at += len(candidate)
                if at == size:
                    return chosen
                last, candidate = candidate, longest[at]
            elif chosen:
                dead.add(at)
                chosen.pop()
                at -= len(last)
                candidate = self.next_shorter(last)
                last = chosen[-1] if chosen else ""
            else:
                raise ValueError("the vocabulary lacks single bytes of the text")

    def piece_ids(self, piece: str) -> bytes:
        """Token ids of one piece of text."""
        tokens = self.tokens(piece.encode("utf-8").decode("latin-1").translate(self.letters))
        return struct.pack(f"<{len(tokens)}I", *map(self.vocabulary.__getitem__, tokens))

    def piece(self, piece: str) -> bytes:
        """Token ids of one piece of text, remembered or found among the runs."""
        ids = self.known.get(piece) or self.runs.get(piece)
        if ids is None:
            ids = self.piece_ids(piece)
            if len(self.known) < RUN_LIMIT and len(piece) <= 64:
                self.known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.special_split is None or not any(mark in text for mark in self.special):
            return b"".join(map(self.runs.__getitem__, RUNS.findall(text)))
        return b"".join(struct.pack("<I", self.special[part]) if part in self.special
                        else b"".join(map(self.runs.__getitem__, RUNS.findall(part)))
                        for part in self.special_split.split(text))


@lru_cache(maxsize=2)
def encoder(definition: str) -> BytePairEncoder:
    """The encoder of a vocabulary, built once in each Python process."""
    return BytePairEncoder(definition)


@lru_cache(maxsize=2)
def decoder(definition: str) -> TokenTable:
    """The table that decoding needs, built once in each Python process; far smaller than an encoder."""
    return TokenTable(json.loads(definition))


def _apply(df: DataFrame, column: str, target: str, kind: str, convert) -> DataFrame:
    """Add ``target`` by converting ``column`` in Python, a bounded number of rows at a time.

    A column that already has the type to convert from is sent to Python once.
    """
    given = "string" if kind == "binary" else "binary"
    schema = df.withColumn(target, F.lit(None).cast(kind)).schema
    if df.schema[column].dataType.simpleString() == given:
        source = df.drop(target) if target != column else df
    else:
        source, column = df.withColumn(target, F.col(column).cast(given)), target
    names = schema.names

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), OUTPUT_ROWS):
                part = frame.iloc[first:first + OUTPUT_ROWS]
                yield part.assign(**{target: [convert(value) for value in part[column]]})[names]

    return source.mapInPandas(run, schema)


def encode_text(df: DataFrame, definition: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids``: the token ids of ``text`` as little-endian unsigned 32-bit integers.

    ``definition`` is the content of a byte-level tokenizer's JSON file; added
    tokens written out in a text are read as such, and no others are added.
    A null text counts as empty and has no ids.  Every row stays, with all
    its columns; an existing column named ``ids`` is replaced.
    """
    return _apply(df, text, ids, "binary", lambda value: encoder(definition).encode(value or ""))


def decode_ids(df: DataFrame, definition: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text``: the text that token ids stand for, added tokens included; null ids give empty text."""
    return _apply(df, ids, text, "string", lambda value: decoder(definition).decode(bytes(value or b"")))


def token_count(ids: str | Column = "ids") -> Column:
    """Number of tokens in a column of ids."""
    return (F.octet_length(ids) / 4).cast("long")
