"""Token counts of whole texts, equal to those of the ``tokenizers`` library.

A long text is encoded in overlapping chunks.  Where two neighbours agree on
all words of their overlap, away from its ends, one of these words is the seam:
the left chunk counts up to it, the right one from there on.  If they don't
agree, as within a very long word, the overlap grows.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters in a chunk, and in the overlap of two.
CHUNK = 1 << 15
OVERLAP = 512
#: At either end of an overlap, what the chunks say is not trusted.  No special token is as long, and no rule looks as far ahead.
MARGIN = 64
#: Words whose token counts a task remembers.
REMEMBERED = 1 << 20


class Chunk:
    """Where the words of ``text[start:end]`` start, in the whole text, and how many tokens come before each."""

    def __init__(self, tokenizer, text: str, start: int, end: int):
        found = tokenizer.encode(text[start:end], add_special_tokens=False)
        first = np.flatnonzero(np.diff(np.array(found.word_ids, np.int64), prepend=-1))
        offsets = found.offsets
        self.starts = np.array([offsets[i][0] + start for i in first.tolist()], np.int64)
        self.before = np.append(first, len(offsets))

    def count(self, place: int) -> int:
        """Tokens of the words that start before ``place``."""
        return int(self.before[np.searchsorted(self.starts, place)])


def _seam(text: str, left: Chunk, right: Chunk, start: int, end: int) -> int | None:
    """The start of a word about which both chunks agree, as about all others there."""
    low, high = start + MARGIN, end - MARGIN
    a, b = (slice(*np.searchsorted(x.starts, [low, high])) for x in (left, right))
    places = left.starts[a]
    if not np.array_equal(places, right.starts[b]) or not np.array_equal(np.diff(left.before[a]), np.diff(right.before[b])):
        return None
    # A mark or a Hangul letter could join the character before it.
    joins = lambda c: unicodedata.category(c).startswith("M") or "ᄀ" <= c <= "ᇿ"
    return next((p for p in places[len(places) // 2 :].tolist() if not joins(text[p])), None)


def count_long(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of a text, encoded in chunks."""
    total, cut, end = 0, 0, chunk
    here = Chunk(tokenizer, text, 0, end)
    while end < len(text):
        shared, seam, more = overlap, None, end + max(chunk, end - cut)
        while seam is None:
            start = max(end - shared, cut)
            there = Chunk(tokenizer, text, start, more)
            # The overlap has reached the last seam: the right chunk replaces the left one.
            seam = cut if start == cut else _seam(text, here, there, start, end)
            shared *= 2
        total += here.count(seam) - here.count(cut)
        here, cut, end = there, seam, more
    return total + int(here.before[-1]) - here.count(cut)


class Counter(dict):
    """Counts tokens, and remembers those of words."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spaced = " a\tb\nc\x0bd\x0ce\rf  g "
        size = lambda text: len(self.tokenizer.encode(text, add_special_tokens=False))
        #: White space leaves no token and always ends a word, so a text has as many tokens as its words.
        self.by_words = size(" \t\n\x0b\x0c\r") == 0 and size(spaced) == sum(map(size, spaced.split()))

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = many = len(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False))
        return many

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(text) > CHUNK:
            return count_long(self.tokenizer, text)
        if self.by_words:
            return sum(map(self.__getitem__, text.encode("utf-8", "replace").split()))
        return len(self.tokenizer.encode(text, add_special_tokens=False))


@lru_cache(maxsize=2)
def _counter(file: str) -> Counter:
    return Counter(file)


def token_count(text: Column, file: str) -> Column:
    """The number of tokens of each text, given the content of a tokenizer's JSON file.

    Begin, end and other special tokens aren't added; their strings within a
    text are the special tokens, as the file says.  A null or empty text has none.
    """

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(file).count).astype("int64")

    return count(text)
