"""Token ids, their files and their packing against whole-text encoding."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from graphloom.llm.packing import BestFit, pack_documents
from graphloom.llm.token_files import TokenFileWriter, read_documents, token_ids
from graphloom.llm.tokenise import Encoder

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json")]
ENCODERS = [Encoder(f) for f in FILES]
SCHEMA = "doc_id bigint, text string, length int, part string"
TEXTS = ["one two  three\n\nfour", None, "", " ", "it's <|endoftext|> x  y", "word " * 3000, "a" * 5000, "éè " * 700,
         "same", "same", "tab\t\tend \n", "x\x1cy z"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(st.sampled_from(" \n\t\r'sab1.!é́  \x1cΣ\U0001f600"), max_size=30), max_size=5))
def test_units_equal_whole_texts(texts):
    for encoder in ENCODERS:
        whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [x.tolist() for x in encoder.encode(texts)] == [x.ids for x in whole]


def test_long_regular_words_are_told_apart():
    """The Thue-Morse word and its opposite have the same hash modulo any power of two."""
    word = "a"
    for _ in range(11):
        word += word.translate({97: 98, 98: 97})
    texts = [f"{word} {word.translate({97: 98, 98: 97})} end", word]
    for encoder in ENCODERS:
        whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [x.tolist() for x in encoder.encode(texts)] == [x.ids for x in whole]


def test_a_full_table_changes_nothing():
    texts = [" ".join(f"w{i * k}x" for i in range(300)) for k in range(1, 6)] * 2
    small = Encoder(FILES[0], slot_bits=6, most_ids=1500)
    for _ in range(2):
        assert [x.tolist() for text in texts for x in small.encode([text])] == [x.tolist() for x in ENCODERS[0].encode(texts)]


@pytest.mark.parametrize("run", [1, 5000, 1 << 20])
def test_files_keep_ids(run):
    rng = np.random.default_rng(1)
    docs = [(i or None, (rng.pareto(0.5, n) * 9).clip(0, 2**32 - 1).astype(np.uint32))
            for i, n in enumerate([0, 1, 1023, 1024, 1025, 0, 7000])]
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink, share=0.8, run=run)
    for doc in docs:
        writer.add(*doc)
    writer.close()
    back = list(read_documents(pa.BufferReader(sink.getvalue()), run=2))
    assert [(d, np.concatenate([*p, []]).tolist()) for d, p in back] == [(d, ids.tolist()) for d, ids in docs]


def _expected(file, end_id):
    whole = Tokenizer.from_file(file).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    return [np.array([*x.ids, end_id], "<u4") for x in whole]


def test_token_files(spark):
    ids = _expected(FILES[1], 1)
    rows = [(10 * (i + 1), t, 1, "p") for i, t in enumerate(TEXTS)]
    got = {r.doc_id: r for r in token_ids(spark.createDataFrame(rows[::-1], SCHEMA), FILES[1], 1).collect()}
    start = 0
    for (doc_id, *_), own in zip(rows, ids):
        assert tuple(got[doc_id]) == (doc_id, start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    odd = token_ids(spark.createDataFrame([(None, "a", 0, ""), (5, "b", 0, ""), (5, "b", 0, "")], SCHEMA), FILES[1], 1)
    assert sorted(r.start for r in odd.collect()) == [0, 2, 4]
    assert token_ids(spark.createDataFrame([], SCHEMA), FILES[1], 1).collect() == []


def test_packing(spark):
    ids = _expected(FILES[0], 2)
    rows = [(i, t, 1, "p") for i, t in enumerate(TEXTS)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), FILES[0], 2, capacity=64).collect()
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, own in enumerate(ids):
        at = 0
        for number, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (number, at) and (r.length == 64 or number == 0)
            assert r.ids_crc32 == zlib.crc32(own[at:at + r.length].tobytes())
            at += r.length
        assert at == len(own)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert pack_documents(spark.createDataFrame([], SCHEMA), FILES[0], 2).collect() == []


def test_fullest_sequence_closes_first():
    bins = BestFit(10, 2)
    assert [bins.place(n) for n in (6, 3, 8, 7, 4)] == [(0, 0), (0, 6), (1, 0), (2, 0), (3, 0)]
    assert bins.n_open == 2 and bins.free[3] == [2] and bins.free[6] == [3]


def test_few_open_sequences_waste_little():
    """Batches sorted by length, as the packing job hands them over, with 40 times more pieces than open sequences."""
    lengths = (np.random.default_rng(2).pareto(1.2, 20_000) * 90 + 1).astype(int) % 1024 + 1
    batches = [sorted(lengths[i:i + 1000].tolist(), reverse=True) for i in range(0, len(lengths), 1000)]
    bins = BestFit(1024, 500)
    filled = {}
    for batch in batches:
        for length in batch:
            number, offset = bins.place(length)
            assert offset == filled.get(number, 0) and offset + length <= 1024
            filled[number] = offset + length
            assert bins.n_open <= 500
    assert len(filled) <= 1.01 * -(-sum(lengths) // 1024)


@pytest.mark.parametrize("lengths, least", [([600, 500, 400, 300, 200], 2), ([1023, 1, 1022, 2], 2), ([700, 700, 700], 3), ([1024], 1)])
def test_small_inputs_take_the_fewest_sequences(lengths, least):
    bins = BestFit(1024, 4)
    assert len({bins.place(n)[0] for n in sorted(lengths, reverse=True)}) == least
