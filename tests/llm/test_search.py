"""Ranked search against scores of every pair of query and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from geostar.llm.queries import DOCUMENTS_LIKE_BENCHMARK_SQL, documents_like_benchmark
from geostar.llm.search import TERM, build_index, pack, search, unpack
from tests.compare import assert_same


def _plain(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Every document's score for every query, by the formula."""
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    held = [(i, Counter(re.findall(TERM, lower(t)))) for i, t, *_ in docs]
    held = [(i, terms) for i, terms in held if terms]
    many, words = len(held), sum(sum(terms.values()) for _, terms in held)
    found = Counter(t for _, terms in held for t in terms)
    out = []
    for query, text in queries:
        scored = []
        for i, terms in held:
            norm = 75 + 25 * sum(terms.values()) * many // words
            score = sum(
                math.floor(1000 * math.log((2 * many + 2) / (2 * found[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 12 * norm))
                for t in re.findall(TERM, lower(text)) if terms[t]
            )
            if score:
                scored.append((-score, (i is not None, i), score))
        out += [(query, rank, i, score) for rank, (_, (_, i), score) in enumerate(sorted(scored)[:k], 1)]
    return out


def test_numbers_packed():
    rng = np.random.default_rng(1)
    numbers = rng.integers(0, 2**40, 1000) >> rng.integers(0, 40, 1000)
    packed, ends = pack(numbers)
    assert (unpack(packed) == numbers).all() and ends[-1] == len(packed)
    assert (unpack(packed[ends[9] : ends[99]]) == numbers[10:100]).all()


@pytest.mark.parametrize("parts", [1, 5])
def test_equals_scoring_everything(spark, parts):
    rng = random.Random(parts)
    word = lambda: f"W{int(rng.paretovariate(0.6))}" if rng.random() < 0.9 else "Straße"
    docs = [(i, " ".join(word() for _ in range(rng.randint(0, 60))), "own") for i in range(900)]
    docs += [(1000 + i, docs[7][1], "copies") for i in range(30)] + [(2000, None, "x"), (2001, "", "x"), (2002, "?! --", None), (None, "w1 w1 straße", "x")]
    queries = [(i, " ".join(word() for _ in range(rng.randint(1, 30)))) for i in range(12)] + [(12, None), (13, ""), (14, "nowhere"), (15, "w1"), (16, docs[7][1])]
    df = spark.createDataFrame(docs, "doc_id int, text string, shard string").repartition(parts)
    found = search(build_index(df), spark.createDataFrame(queries, "item_id int, text string"), k=9)
    got = sorted(found.collect(), key=lambda r: (r.item_id, r.rank))
    assert [tuple(r) for r in got] == _plain(docs, queries, 9)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    queries = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert search(build_index(docs.limit(0)), queries, k=3).count() == 0
    assert search(build_index(docs), queries.limit(0), k=3).count() == 0


def test_query_equals_sql(spark, sf001):
    assert_same(documents_like_benchmark(spark, sf001), sf001, DOCUMENTS_LIKE_BENCHMARK_SQL)
