"""Piece encoding: ids against the sentencepiece library, chunks against whole texts, best scores by brute force."""

from __future__ import annotations

import functools
import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

from graphloom.llm.pieces import Pieces, decode_documents, encode_documents, escape

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id bigint, text string, ids string, row int"


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """A small unigram vocabulary of random words."""
    rng, prefix = np.random.default_rng(4), str(tmp_path_factory.mktemp("unigram") / "small")
    words = ["".join(rng.choice(list("etaoinshr"), rng.integers(2, 9))) for _ in range(300)] + ["hello", "world", "spaces"]
    SentencePieceTrainer.train(sentence_iterator=iter(" ".join(rng.choice(words, 12)) for _ in range(2000)), model_prefix=prefix,
                               model_type="unigram", vocab_size=500, byte_fallback=True, normalization_rule_name="identity",
                               remove_extra_whitespaces=False, minloglevel=2)
    return prefix + ".model"


def test_ids_equal_library(spark):
    rng = np.random.default_rng(5)
    texts = ["the house is different", "  two  spaces ", "naïve ☃ \U0001f600", "internationalisation", "a\n\nb\tc", "", " " * 37,
             "aaaaaaaaaaaaa", "日本語のテキスト" * 30, "Größe, élève; don't 12345"]
    texts += [" ".join("".join(rng.choice(list("etaoinshr"), rng.integers(1, 30))) for _ in range(60)) for _ in range(20)]
    library = SentencePieceProcessor(model_file=MODEL)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for chunk in (50, 1 << 16):
        got = {r.doc_id: r.ids for r in encode_documents(frame, MODEL, chunk=chunk).collect()}
        assert got == {i: library.encode(t) for i, t in enumerate(texts)}


def test_best_score(unigram):
    pieces = Pieces(unigram)

    @functools.cache
    def best(text):
        if not text:
            return 0.0
        first = [(pieces.score.get(text[:n], (None,))[0], n) for n in range(1, min(len(text), pieces.reach) + 1)]
        if first[0][0] is None:
            first[0] = (pieces.missing, 1)
        return max(score + best(text[n:]) for score, n in first if score is not None)

    for text in ("hello world", "  two  spaces ", "naïve ☃ \U0001f600", "internationalisation", "a\n\nb"):
        assert sum(pieces.word(w)[0] for w in pieces.words(escape(text))) == pytest.approx(best(escape(text)))


@pytest.mark.parametrize("kind", ["merging", "unigram"])
def test_chunks_equal_whole_and_round_trip(spark, unigram, kind):
    model = MODEL if kind == "merging" else unigram
    rng = np.random.default_rng(2)
    texts = [None, "", " ", "plain words here", "x" * 400, "ab☃\U0001f600c" * 40, " " * 100, "under_score  and tabs\t\n"]
    texts += [" ".join("".join(rng.choice(list("etaoinshr"), rng.integers(1, 30))) for _ in range(60)) for _ in range(10)]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(None, "no id " * 30, "", 0)] * 2
    pieces, frame = Pieces(model), spark.createDataFrame(rows, SCHEMA)
    got = decode_documents(encode_documents(frame, model, chunk=50), model).collect()
    assert sorted((r.doc_id or -1, r.text) for r in got) == sorted((d or -1, t or "") for d, t, *_ in rows)
    for r in got:
        whole = np.frombuffer(pieces.encode(r.text), "<i4").tolist()
        score = lambda ids: sum(pieces.score[pieces.text[i]][0] for i in ids if i in pieces.text)
        assert score(r.ids) == pytest.approx(score(whole))
    assert encode_documents(spark.createDataFrame([], SCHEMA), model).collect() == []
