"""Phrase mining against a count of every occurrence."""

from __future__ import annotations

import random
import re
from collections import Counter

from geostar.llm.phrases import count_phrases, rank_phrases
from geostar.llm.queries import PHRASES_BY_LANGUAGE_SQL, phrases_by_language
from tests.compare import assert_same


def _plain(docs: list[tuple], longest: int, least: int, percent: int) -> list[tuple]:
    n, f = Counter(), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").lower()):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    inner = lambda p: {(p[0], *p[i : i + k]) for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1)}
    gone = {q for p, a in found.items() for q in inner(p) if 100 * a >= percent * f[q]}
    out = []
    for p, a in found.items():
        if p not in gone:
            cuts = [(10**6 * a * a // (f[p[: k + 1]] * f[p[:1] + p[k + 1 :]]), k) for k in range(1, len(p) - 1)]
            score, k = min(cuts)
            out.append((p[0], -score, -a, " ".join(p[1:]).encode(), f[p[: k + 1]], f[p[:1] + p[k + 1 :]], n[p[0]]))
    return sorted(out)


def test_equals_counting_everything(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["A", "b", "New York", "é", "的", "rare%d" % rng.randrange(999), "c d e f"])
    docs = [("".join(word() + rng.choice(["  ", " ", " ", "\t", ", ", "\n"]) for _ in range(rng.randint(0, 40))), rng.choice(["x", "x", "y z", None])) for _ in range(300)]
    docs += [(None, "x"), ("", "y z"), (",;. \n", "x"), ("a", "alone")] + [("one b", "x")] * 12
    for longest, least in ((3, 5), (4, 3)):
        df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, words int").repartition(4)
        got = rank_phrases(count_phrases(df, longest, least), best=10_000).collect()
        got = sorted(got, key=lambda r: (r.lang, r["rank"]))
        assert [(r.lang, -r.score, -r.a, r.phrase.encode(), r.l, r.r, r.n) for r in got] == _plain(docs, longest, least, 50)
    assert count_phrases(df.limit(0)).count() == 0


def test_products_beyond_64_bits(spark):
    a, left, right = 3 * 10**15 + 1, 4 * 10**15 + 3, 5 * 10**15 + 7
    rows = [("en", "", 0, 10**17), ("en", "a", 1, left), ("en", "b", 1, right), ("en", "a b", 2, a)]
    (got,) = rank_phrases(spark.createDataFrame(rows, "lang string, phrase string, words int, n bigint")).collect()
    assert got.score == 10**6 * a * a // (left * right)


def test_query_equals_sql(spark, sf001):
    assert_same(phrases_by_language(spark, sf001), sf001, PHRASES_BY_LANGUAGE_SQL)
