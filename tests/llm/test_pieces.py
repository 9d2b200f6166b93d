"""Ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from cablecube.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def encoder(model_file):
    with open(model_file, "rb") as f:
        return pieces.PieceEncoder(f.read())


def ids(encoder, text):
    return np.frombuffer(encoder.encode(text), np.int32).tolist()


@pytest.mark.parametrize("letters", ["ab", "aeinrst ", "the andigrs,.", "aaaa ", "\n \t▁x", "éàüñ eß", "абвгдеи ", "=-*/ ", "0123 ", "你好世界。 ", "\x00́\U0001f600ﬁ "])
def test_random_texts(encoder, library, letters):
    draw = random.Random(letters)
    for _ in range(500):
        text = "".join(draw.choices(letters, k=draw.randint(0, 60)))
        assert ids(encoder, text) == library.encode(text), text


def test_runs_of_spaces(encoder, library):
    for text in [" " * n + tail for n in range(70) for tail in ("", "a", "\n", "\nb", "ሴ")]:
        assert ids(encoder, text) == library.encode(text), text


def test_forgetting_changes_nothing(encoder, library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    for text in ["one two three four five six", "six five four", "x" * 5000, "one " * 200]:
        assert ids(encoder, text) == library.encode(text)


def test_documents_and_odd_rows(spark, model_file, library):
    texts = [None, "", " ", "plain text", "plain text", "<s> </s> <unk>", "long " * 50_000, "x" * 100_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "again", "x"), (None, "no id", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = pieces.decode_ids(pieces.encode_texts(documents, model_file), model_file).collect()
    wanted = [(i, library.encode(t or ""), t or "") for i, t, _ in rows]
    key = lambda r: (r[0] or -1, r[2])
    assert sorted(((r.doc_id, r.ids, r.text) for r in found), key=key) == sorted(wanted, key=key)
    assert pieces.encode_texts(documents.limit(0), model_file).isEmpty()


def test_digests(spark, data_dir, library):
    folder = os.path.join(data_dir, "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()}
    for r in pieces.piece_digests(spark, folder).collect():
        own = library.encode(texts[r.doc_id])
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(r)[1:] == (len(own), sha(",".join(map(str, own))), sha(library.decode(own)))
