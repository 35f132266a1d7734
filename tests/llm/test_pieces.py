"""Piece ids against the vocabulary's own library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from geostar.llm.pieces import Pieces, decode, encode


@pytest.fixture(scope="module")
def model() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(model):
    ours, library, rng = Pieces.load(model), sentencepiece.SentencePieceProcessor(model_file=model), random.Random(1)
    texts = ["", " ", "a" * 5000, "".join(rng.choices("abcdethinr", k=4000))]
    texts += ["".join(rng.choices("  aabethin\n\té́ßxTH日0", k=rng.randint(1, 60))) for _ in range(500)]
    for t in texts:
        assert np.frombuffer(ours.encode(t), np.int32).tolist() == library.encode(t)


def test_round_trip(spark, model):
    texts = ["the cat", None, "", "▁ and <s>", " \n\n x ", "the cat", "日本語\x00"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    known = Pieces.load(model)
    ids = df.select("text", encode(df["text"], known).alias("ids"))
    got = ids.select("text", "ids", decode(ids["ids"], known).alias("back")).collect()
    assert [r.back for r in got] == texts
    assert got[1].ids is None and got[2].ids == []
