"""Token counts against the library's own, on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geostar.llm.token_counts import CHUNK, Counter, count_long, token_count

#: Made up, with what could be cut wrongly: special tokens, contractions, marks, and letters that join.
PARTS = ["The house", "we'll", "'re", "<|endoftext|>", "<|end", "ȩ́", "́", "한국어", "한", "东西", "12345", "???", "\x1c", " ", "ﬁ", "ΑΣ", "x" * 300, "🙂👍🏽"]


def _text(rng: random.Random, size: int, gaps: list[str]) -> str:
    return "".join(rng.choice(PARTS) + rng.choice(gaps) for _ in range(size))


def _load(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _size(tokenizer: Tokenizer, text: str) -> int:
    return len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_equal_the_whole(name):
    tokenizer, rng = Tokenizer.from_str(_load(name)), random.Random(9)
    for gaps in ([" ", "\n", ", "], ["", "", " "], [""]):
        for _ in range(12):
            text = _text(rng, 120, gaps)
            for chunk, overlap in ((700, 200), (1500, 400)):
                assert count_long(tokenizer, text, chunk, overlap) == _size(tokenizer, text)
    for text in ("ab" * 5000, "́" * 3000, " " * 5000, "a " * 3000, "一" * 4000):
        assert count_long(tokenizer, text, 700, 200) == _size(tokenizer, text)


def test_column(spark):
    file, rng = _load("word_bpe_49k.json"), random.Random(10)
    assert Counter(file).by_words and not Counter(_load("byte_bpe_50k.json")).by_words
    texts = [None, "", " \n", *(_text(rng, n, [" ", "", "\t\n"]) for n in (1, 2, 5, 30, 30, 30, 200)), "word and more, " * (CHUNK // 5)]
    df = spark.createDataFrame(list(enumerate(texts)) + [(4, texts[4])], "id int, text string")
    tokenizer = Tokenizer.from_str(file)
    got = df.select("id", token_count(F.col("text"), file).alias("n")).collect()
    assert len(got) == len(texts) + 1 and all(r.n == _size(tokenizer, texts[r.id] or "") for r in got)
    assert df.limit(0).select(token_count(F.col("text"), file)).count() == 0
