"""Encoding, decoding and packing against the tokenizers library."""

import os
import struct
import tracemalloc
import weakref

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchlens.llm import bpe, packing
from matchlens.llm.kept import kept, let_go
from matchlens.llm.queries import tokenizer_definition
from tests.llm.rows import SCHEMA, documents

BYTES, WORDS = "byte_bpe_50k", "word_bpe_49k"


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"))


def ids(data):
    return list(struct.unpack(f"<{len(data) // 4}I", data))


@pytest.fixture(scope="module")
def exact():
    return bpe.BytePairEncoder(tokenizer_definition(BYTES)), library(BYTES)


@pytest.fixture(scope="module")
def small_memory():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(packing, "MEMORY", 20)
        yield packing.RunTokenizer(tokenizer_definition(WORDS)), library(WORDS)


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60) | st.text("ab the'sS\n 1é", max_size=80))
def test_encoding_equals_the_library(exact, text):
    encoder, expected = exact
    coded = encoder.encode(text)
    assert ids(coded) == expected.encode(text, add_special_tokens=False).ids
    assert encoder.decode(coded) == text


def test_documents_survive_the_round_trip(spark):
    df = spark.createDataFrame(documents(), SCHEMA)
    definition = tokenizer_definition(BYTES)
    rows = bpe.decode_ids(bpe.encode_text(df, definition), definition).collect()
    expected = library(BYTES)
    assert len(rows) == len(documents())
    for row in rows:
        assert row["decoded"] == (row["text"] or "")
        assert ids(row["ids"]) == expected.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["size"] == "s"


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(max_size=40) | st.text("abT.,!'s 1é<|\n\xa0", max_size=60), min_size=1, max_size=4))
def test_runs_have_the_ids_of_whole_texts(small_memory, texts):
    runs, expected = small_memory
    assert [ids(coded) for coded in runs.encode(texts)] == [
        expected.encode(text, add_special_tokens=False).ids for text in texts]


def test_runs_of_one_piece_are_remembered_once(exact):
    encoder = bpe.BytePairEncoder(tokenizer_definition(BYTES))
    for text in ("one more and more", "one, more, and,"):
        assert ids(encoder.encode(text)) == exact[1].encode(text, add_special_tokens=False).ids
    assert " more" in encoder.runs and not encoder.runs.keys() & encoder.known.keys()


def test_decoding_needs_no_encoder(exact):
    table = bpe.decoder(tokenizer_definition(BYTES))
    assert table.decode(exact[0].encode("as it was<|endoftext|> é\n")) == "as it was<|endoftext|> é\n"
    assert not isinstance(table, bpe.BytePairEncoder)


def test_accented_words_skip_the_general_steps():
    tokenizer, expected = packing.RunTokenizer(tokenizer_definition(WORDS)), library(WORDS)
    texts = ["Été, ÄÖÜß (x) übermäßig!! naïve...", "Señor$$$ ÿ ÞÆ;: plain Words,,,"]
    general = []
    whole = tokenizer._general_ids
    tokenizer._general_ids = lambda runs: general.extend(runs) or whole(runs)
    assert [ids(coded) for coded in tokenizer.encode(texts)] == [
        expected.encode(text, add_special_tokens=False).ids for text in texts]
    assert general == [b"(x)"]


def test_a_word_is_tokenized_once_for_all_its_capitals_and_marks():
    tokenizer, expected = packing.RunTokenizer(tokenizer_definition(WORDS)), library(WORDS)
    learned = []
    whole = tokenizer._plain_ids
    tokenizer._plain_ids = lambda parts: learned.extend(parts) or whole(parts)
    for text in ("word", "Word, WORD! word,", "Other word!"):
        assert ids(tokenizer.encode([text])[0]) == expected.encode(text, add_special_tokens=False).ids
    assert sorted(learned) == [b"!", b",", b"other", b"word"]


def test_tokenizing_makes_no_object_for_every_run():
    tokenizer, text = packing.RunTokenizer(tokenizer_definition(WORDS)), "one two six " * 100_000
    tokenizer.encode(["one two six"])
    tracemalloc.start()
    coded = tokenizer.encode([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * len(coded[0])


def test_a_process_keeps_one_tokenizer_until_another_step_starts():
    definition = tokenizer_definition(WORDS)
    tokenizer = kept(packing.RunTokenizer, definition)
    assert kept(packing.RunTokenizer, definition) is tokenizer
    alive = weakref.ref(tokenizer)
    del tokenizer
    let_go()
    assert alive() is None


def test_later_runs_are_forgotten_together(monkeypatch):
    monkeypatch.setattr(packing, "MEMORY", 3)
    monkeypatch.setattr(packing, "RECENT", 2)
    tokenizer, expected = packing.RunTokenizer(tokenizer_definition(WORDS)), library(WORDS)
    for text in ("one two, three", "four five six", "six one seven", "Two (2) two,"):
        assert ids(tokenizer.encode([text])[0]) == expected.encode(text, add_special_tokens=False).ids
    assert len(tokenizer.runs) == 7


def test_packing_places_every_token_once(spark):
    df = spark.createDataFrame(documents(), SCHEMA)
    rows = packing.pack_documents(df, tokenizer_definition(WORDS), with_ids=True).collect()
    texts, expected = {row[0]: row[1] for row in documents()}, library(WORDS)
    whole, places = {}, {}
    for row in sorted(rows, key=lambda row: (row["doc_id"], row["piece"])):
        assert row["start"] == len(whole.get(row["doc_id"], b"")) // 4
        whole[row["doc_id"]] = whole.get(row["doc_id"], b"") + row["ids"]
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for number, text in texts.items():
        assert ids(whole[number]) == expected.encode(text or "", add_special_tokens=False).ids + [0]
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(len(part) // 4 for part in whole.values())
    assert len(places) <= total // 2048 + 2


def test_open_sequences_close_the_fullest_first():
    sequences = packing.OpenSequences(10, 2)
    assert [sequences.place(6), sequences.place(7), sequences.place(8)] == [(0, 0), (1, 0), (2, 0)]
    assert sequences.place(4) == (0, 6)   # the one with three free places was closed
    assert sequences.place(3) == (3, 0)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty, tokenizer_definition(WORDS)).count() == 0
    assert bpe.encode_text(empty, tokenizer_definition(BYTES)).count() == 0
