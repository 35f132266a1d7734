"""Document fingerprints by Order MinHash: likeness that feels both the content and its order.

A k-mer is a run of ``K`` words, numbered by how often it has occurred before
in the text.  Scripts without spaces make very long words; in place of one stand
its overlapping runs of letters, so that a changed letter changes only a few.  Each part of a fingerprint selects two k-mers, the smallest under
two permutations, keeps them in text order and hashes the pair.  Two texts
agree on a part if they select the same k-mers in the same order.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geostar.llm.text import SPACE, let

K = 2
#: Letters in a word up to which it stays whole, and in each run that stands for a longer one.
LONG, RUN = 24, 6
PARTS = 48
#: Low bits of a selected value that hold the k-mer's place; no text has more words.
PLACE = (1 << 30) - 1
_random = random.Random(5)
#: A permutation is the k-mer's hash XOR a constant.
PERMUTATIONS = [(_random.getrandbits(63), _random.getrandbits(63)) for _ in range(PARTS)]


def _letter_runs(word: Column) -> Column:
    """The run of letters that starts at each letter; the last runs are shorter."""
    return let(
        F.split(word, ""),
        lambda letters: F.transform(letters, lambda c, i: F.concat_ws("", c, *[F.get(letters, i + j) for j in range(1, RUN)])),
    )


def _words(text: Column) -> Column:
    """What stands between white space, long words as runs of letters."""
    is_long = lambda w: F.char_length(w) > LONG
    cut = lambda w: F.when(is_long(w), _letter_runs(w)).otherwise(F.array(w))
    return let(F.split(text, SPACE), lambda words: F.when(F.exists(words, is_long), F.flatten(F.transform(words, cut))).otherwise(words))


def _kmers(text: Column) -> Column:
    """Hash of the run of words that starts at each word; the last runs are shorter."""
    return let(
        _words(text),
        lambda words: F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, K)])),
    )


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``parts``, the fingerprint as an array of ``PARTS`` hexadecimal numbers.

    ``keys`` must identify rows.  Words are what stands between white space; a
    null text counts as empty.  Equal texts have equal fingerprints.  If ``texts``
    is partitioned by some of the keys, nothing is shuffled.
    """
    kmers = texts.select(*keys, F.posexplode(_kmers(F.coalesce(F.col(text_col), F.lit("")))).alias("place", "kmer"))
    before = Window.partitionBy(*keys, "kmer").orderBy("place")
    numbered = kmers.select(*keys, "place", F.xxhash64("kmer", F.row_number().over(before)).alias("h"))
    value = lambda c: F.col("h").bitwiseXOR(F.lit(c)).bitwiseAND(F.lit(~PLACE)).bitwiseOR(F.col("place").cast("bigint"))
    least = numbered.groupBy(*keys).agg(
        *[F.min(value(c)).alias(f"m{i}_{j}") for i, pair in enumerate(PERMUTATIONS) for j, c in enumerate(pair)]
    )

    def part(i: int) -> Column:
        a, b = F.col(f"m{i}_0"), F.col(f"m{i}_1")
        x, y = (v.bitwiseAND(F.lit(~PLACE)) for v in (a, b))
        in_order = a.bitwiseAND(F.lit(PLACE)) <= b.bitwiseAND(F.lit(PLACE))
        pair = F.when(in_order, F.xxhash64(x, y, F.lit(0))).otherwise(F.xxhash64(y, x, F.lit(1)))
        return F.lpad(F.hex(F.shiftrightunsigned(pair, 32)), 8, "0")

    return least.select(*keys, F.array(*[part(i) for i in range(PARTS)]).alias("parts"))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: the root of the share of equal parts, near the share of k-mers two texts have in common."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda e: e))
    return F.sqrt(same / F.lit(PARTS))
