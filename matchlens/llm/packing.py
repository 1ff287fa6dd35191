"""Pack tokenized documents into fixed-length training sequences with few gaps.

Documents longer than a sequence are cut; every piece then goes whole into one
sequence.  A task keeps a fixed number of open sequences in a bitset keyed by
free space.  A piece goes where it leaves the least space; if no open sequence
can take it and none may be opened, the fullest closes first.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.bpe import byte_letters
from matchlens.llm.kept import kept, release_unused

# Letters that fold one by one, then marks.
PLAIN = r"^(?P<word>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:;=?@\[-`{}~]*)$"
NOTHING = pa.scalar(b"", pa.large_binary())
LETTERS = {byte: letter for byte, letter in byte_letters().items() if byte != ord(" ")}
MEMORY = 400_000          # remembered parts of text; frequent ones come early
RECENT = 200_000          # later parts, forgotten together once so many have gathered
PIECES_PER_TASK = 250_000
SLICE = 1 << 23           # bytes of text that are tokenized at a time
LEARNED_AT_ONCE = 5_000   # new parts that the tokenizer gets as one text
OUTPUT_ROWS = 500         # pieces that are handed back at a time
NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``SLICE`` bytes of text, to bound memory."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // SLICE
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(ends)]
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            if last > first:
                yield batch.slice(first, last - first)


def _letters(text: bytes) -> str:
    """A UTF-8 text in the letters of byte-level vocabularies, with its spaces."""
    return text.decode("latin-1").translate(LETTERS)


def _cut(ids: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The ids up to each of ``ends``, where all but the first part begin at the entry of ``starts`` before."""
    data = ids.tobytes()
    return [data[4 * first:4 * last] for first, last in zip([0, *starts[:-1].tolist()], ends.tolist(), strict=True)]


class RunTokenizer:
    """Token ids of whole texts from a tokenizer that drops white space.

    For such a tokenizer, the ids of a text are those of its runs between
    ASCII white space, one after the other, so each distinct run is tokenized
    once.  Where the tokenizer also leaves plain words as they are and parts
    them from the marks after them, those skip its slower general steps, and a
    word is tokenized once for all its capitals and marks.
    Runs are split, looked up and put together as Arrow arrays, since Python
    objects for every run would take most of the time and memory.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        folded = "AÉé" if normalizer is None else normalizer.normalize_str("AÉé")
        self.folds = folded == "aéé"
        self.plain = splitter is not None and folded in ("AÉé", "aéé") and [
            part for part, _ in splitter.pre_tokenize_str("aé.,$")] == [_letters("aé".encode()), ".,$"]
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = WhitespaceSplit()
        self.added = {token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items()
                      if token.special and not (token.normalized or token.single_word)}
        ending = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.last[[number for token, number in vocabulary.items() if ending and token.endswith(ending)]] = True
        self.runs = pa.array([], pa.string())
        self.codes = pa.array([], pa.large_binary())  # the ids of each of them

    def _plain_ids(self, parts: list[bytes]) -> list[bytes]:
        """Ids of words and marks that the splitter leaves whole; as one text, if their last tokens can be told."""
        joined = _letters(b" ".join(parts))
        ids = np.array(self.words.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) == len(parts):
            return _cut(ids, ends, ends)
        found = [self.tokenizer.model.tokenize(part) for part in joined.split(" ")]
        return [struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens]) for tokens in found]

    def _general_ids(self, runs: list[bytes]) -> list[bytes]:
        """Ids of any runs; as one text, if an added token that none of them contains can stand between them."""
        texts = [run.decode() for run in runs]
        for mark, number in self.added.items():
            joined = f" {mark} ".join(texts)
            if joined.count(mark) == len(texts) - 1:
                ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype="<u4")
                marks = np.flatnonzero(ids == number)
                if len(marks) == len(texts) - 1:
                    return _cut(ids, np.append(marks, len(ids)), np.append(marks + 1, len(ids)))
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(found.ids)}I", *found.ids) for found in coded]

    def _learn(self, parts: pa.StringArray, ids_of: Callable[[list[bytes]], list[bytes]]) -> None:
        """Remember these parts and their ids."""
        texts = parts.cast(pa.binary()).to_pylist()
        ids = [found for first in range(0, len(texts), LEARNED_AT_ONCE)
               for found in ids_of(texts[first:first + LEARNED_AT_ONCE])]
        self.runs = pa.concat_arrays([self.runs, parts])
        self.codes = pa.concat_arrays([self.codes, pa.array(ids, pa.large_binary())])

    def _run_ids(self, runs: pa.StringArray) -> pa.LargeBinaryArray:
        """Ids of each of these distinct runs, put together from a word, its marks and what is neither."""
        words = marks = pa.nulls(len(runs), pa.string())
        if self.plain:
            words, marks = pc.extract_regex(runs, PLAIN).flatten()
            marks = pc.if_else(pc.equal(marks, ""), None, marks)
        others = pc.if_else(words.is_null(), runs, None)
        parts = pa.concat_arrays([pc.utf8_lower(words) if self.folds else words, marks, others]).dictionary_encode()
        # Words and marks come first, so they have the lower numbers.
        plain = 1 + pc.max(parts.indices[:2 * len(runs)].fill_null(-1)).as_py() if len(runs) else 0
        places = pc.index_in(parts.dictionary, value_set=self.runs).fill_null(-1).to_numpy().copy()
        new = places < 0
        places[new] = np.arange(len(self.runs), len(self.runs) + new.sum())
        for first, last, ids_of in ((0, plain, self._plain_ids), (plain, len(new), self._general_ids)):
            self._learn(parts.dictionary[first:last].filter(pa.array(new[first:last])), ids_of)
        ids = self.codes.take(pa.array(places)).take(parts.indices)
        return pc.binary_join_element_wise(*(ids[first * len(runs):(first + 1) * len(runs)] for first in range(3)), NOTHING,
                                           null_handling="skip")

    def encode_array(self, texts: pa.StringArray) -> pa.LargeBinaryArray:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.runs) > MEMORY + RECENT:
            self.runs, self.codes = (pa.concat_arrays([part[:MEMORY]]) for part in (self.runs, self.codes))
        split = pc.ascii_split_whitespace(texts)
        runs = split.flatten().dictionary_encode()
        ids = self._run_ids(runs.dictionary).take(runs.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), NOTHING)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Like :meth:`encode_array`, for a list of texts."""
        return self.encode_array(pa.array(texts, pa.string())).to_pylist()


class OpenSequences:
    """A fixed number of open sequences; bit ``f`` is set while one of them has ``f`` free places."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.bits = 0
        self.open: dict[int, list[int]] = {}
        self.count = 0
        self.created = 0

    def _take(self, free: int) -> int:
        waiting = self.open[free]
        number = waiting.pop()
        if not waiting:
            del self.open[free]
            self.bits ^= 1 << free
        self.count -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of this length, and the piece's offset in it."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.count >= self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            free, number = self.capacity, self.created
            self.created += 1
        left = free - length
        if left:
            self.open.setdefault(left, []).append(number)
            self.bits |= 1 << left
            self.count += 1
        return number, self.capacity - free


def token_pieces(df: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize every whole text, end it with ``end_id`` and cut what is longer than ``capacity``.

    ``definition`` is the JSON of a tokenizer that drops white space.  A null
    text counts as empty and gives one piece, its end.  Returns ``doc_id``,
    ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and, if asked for,
    ``ids`` (little-endian unsigned 32-bit).
    """
    schema = f"doc_id {df.schema[doc_id].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4").tobytes()
        release_unused()
        for batch in _text_slices(batches):
            rows = []
            coded = kept(RunTokenizer, definition).encode_array(batch["text"])
            for number, ids in enumerate(coded):
                ids = ids.as_py() + end
                for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[first:first + 4 * capacity]
                    rows.append((number, piece, first // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
                if len(rows) >= OUTPUT_ROWS or number == len(coded) - 1:
                    numbers, pieces, *others, parts = zip(*rows, strict=True)
                    columns = [batch["doc_id"].take(pa.array(numbers)), pa.array(pieces, pa.int32()),
                               *[pa.array(values, pa.int64()) for values in others]] + [pa.array(parts, pa.binary())] * with_ids
                    yield pa.RecordBatch.from_arrays(columns, NAMES[:len(columns)])
                    rows = []

    texts = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return df.select(F.col(doc_id).alias("doc_id"), texts.alias("text")).mapInArrow(run, schema + ", ids binary" * with_ids)


def pack(pieces: DataFrame, tasks: int, capacity: int = 2048, open_sequences: int = 1024) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    its other columns stay.  The pieces are dealt to ``tasks`` by hash and
    placed in hash order, so a repeated task packs alike; each task may leave
    up to ``open_sequences`` sequences unfilled.
    """
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40
        sequences = OpenSequences(capacity, open_sequences)
        for batch in batches:
            placed = [sequences.place(length) for length in batch["length"].to_pylist()]
            added = pa.array([first + number for number, _ in placed]), pa.array([offset for _, offset in placed])
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "sequence_id", "offset"])

    order = [F.xxhash64("doc_id", "piece"), F.col("doc_id"), F.col("piece"), F.col("start")]
    return (pieces.repartition(tasks, F.xxhash64("doc_id", "piece"))
            .sortWithinPartitions(*order).mapInArrow(run, schema))


def pack_documents(df: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0,
                   open_sequences: int = 1024, with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack the texts of ``doc_id, text``; an empty table gives no rows.

    Returns the columns of :func:`token_pieces` with ``sequence_id`` and ``offset``.
    """
    tasks = 1 + df.count() // PIECES_PER_TASK
    return pack(token_pieces(df, definition, capacity, end_id, with_ids=with_ids), tasks, capacity, open_sequences)
