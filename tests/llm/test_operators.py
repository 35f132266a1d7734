"""Corpus operators on small rows made up for the tests, against plain calculations; odd rows included."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geostar.llm import exact_dedup, language, near_dedup, quality
from geostar.llm.fingerprint import fingerprints, likeness
from geostar.llm.mixing import mix_copies, source_targets, take_copies
from geostar.llm.near_dedup import near_groups
from geostar.llm.sharding import interleave
from geostar.llm.url_filter import Rule, url_verdict

DOCS = "doc_id bigint, text string, source string"


def test_urls(spark):
    rules = [Rule("net", "/", "block"), Rule("a.net", "/en/", "allow"), Rule("b.com", "/x*/ads/", "block")]
    expected = {
        "http://W.A.net/en/1": ("w.a.net", "/en/1", "a.net/en/", "allow"), "http://a.net/fr": ("a.net", "/fr", "net/", "block"),
        "http://ba.net/en/1": ("ba.net", "/en/1", "net/", "block"), "https://b.com/x/y/ads/?q": ("b.com", "/x/y/ads/", "b.com/x*/ads/", "block"),
        "http://a.net?q=/en/": ("a.net", "", None, "allow"), "a.net/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "own") for u in expected], "url string, host string")
    got = df.select("url", url_verdict(F.col("url"), rules).alias("v")).collect()
    assert {r.url: tuple(r.v) for r in got} == expected


def test_exact_groups_with_tiny_blocks(spark, monkeypatch):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aAbÄ", k=rng.randint(0, 9))) for _ in range(120)] + [None, ""]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    named = exact_dedup.name_texts(df, F.coalesce("text", F.lit("")), {"text": F.col("text")}, block_bytes=2).collect()
    assert len({(r.name, r.text or "") for r in named}) == len({r.name for r in named}) == len({t or "" for t in texts})
    lower = lambda t: (t or "").replace("A", "a")
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(lower(t), []).append(i)
    for r in exact_dedup.exact_groups(df).collect():
        own = groups[lower(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
    assert exact_dedup.exact_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("small, block", [(16, 1 << 16), (2, 200)])
def test_near_groups_equal_brute_force(spark, monkeypatch, small, block):
    for name, value in (("SMALL", small), ("SOUGHT", block), ("SEARCHED", block)):
        monkeypatch.setattr(near_dedup, name, value)
    rng = random.Random(3)
    base = [[f"w{rng.randrange(400)}" for _ in range(60)] for _ in range(6)]
    texts = [" ".join(w if rng.random() > 0.025 else "new" for w in rng.choice(base)) for _ in range(70)] + [None, "", "One two", "one TWO"]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for w in words]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_groups(df, size=3, percent=85).collect()}
    assert got == {i: (len(sets[i]), least[i], least[i] == i) for i in range(len(texts))}


def test_mix_and_shards(spark):
    rng = random.Random(4)
    rows = [(i, None, rng.choice(["a", "a", "a", "b", None])) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    sizes = docs.select("doc_id", "source", (F.col("doc_id") % 50).alias("size"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", F.when(F.col("source") == "a", 1).otherwise(9))
    total = 1.5 * sizes.agg(F.sum("size")).first()[0]
    targets = source_targets(sources, total)
    wanted = {r.source: (r.source_size, r.target) for r in targets.collect()}
    assert abs(sum(t for _, t in wanted.values()) - total) < 1e-6 and all(t <= 2 * s for s, t in wanted.values())
    copies = mix_copies(sizes, targets)
    taken = Counter()
    for r in copies.collect():
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[k] - t) <= 50 for k, (_, t) in wanted.items())
    mixed = take_copies(docs, copies)
    assert mixed.columns == docs.columns and mixed.count() == copies.agg(F.sum("copies")).first()[0]

    dealt = interleave(docs.drop("text"), 7).collect()
    count = Counter(r.shard for r in dealt)
    assert sorted(count) == list(range(7)) and max(count.values()) - min(count.values()) <= 1
    assert {(r.shard, r.slot) for r in dealt} == {(s, k) for s, n in count.items() for k in range(n)}
    for source in ("a", "b", None):
        part = Counter(r.shard for r in dealt if r.source == source)
        assert max(part.values()) - min(part.values()) <= 2
    assert interleave(docs.limit(0), 7).count() == 0


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(5)
    words = {"en": "the of and with house water", "de": "der und nicht haus wasser über", "fr": "le des avec maison eau être", "es": "el los con casa agua señor"}
    text = lambda lang: " ".join(rng.choices(words[lang].split(), k=12))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(words) * 30)] + [(900, None, "en"), (901, "123 !!", "en")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(df.where("doc_id % 4 < 4 AND doc_id < 80"))
    got = df.where("doc_id >= 80").select("doc_id", "lang", language.predict(F.col("text"), model).alias("p")).collect()
    assert all(r.p.lang == (r.lang if r.doc_id < 900 else "und") and 0 <= r.p.score <= 1 for r in got)
    assert language.train(df.limit(0)).predict("the house") == ("und", 0.0)

    short = spark.createDataFrame([("A.",), ("a",), ("é",), ("7.",), ("",), (None,)], "text string")
    got = {r.text: r.p.lang for r in short.select("text", language.predict(F.col("text"), model).alias("p")).collect()}
    assert {t for t, lang in got.items() if lang == "und"} == {"7.", "", None}

    good = [(i, text("en") if i % 3 else text("en").upper() + "!!", int(i % 3 > 0)) for i in range(240)] + [(240, None, None)]
    stats = spark.createDataFrame(good, "doc_id bigint, text string, label int").withColumn("stats", quality.document_statistics(F.col("text")))
    fitted = quality.train(stats.where("doc_id < 160").withColumn("calibrate", F.col("doc_id") % 4 == 0))
    scored = stats.select("label", quality.score(F.col("stats"), fitted).alias("s")).where("doc_id >= 160").collect()
    assert all(0 <= r.s <= 1 and (r.label is None or (r.s >= 0.7) == r.label) for r in scored)


def test_fingerprints(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words), " ".join(words[200:] + words[:200]), " ".join(f"v{i}" for i in range(400)), None, "", "a a a"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    parts = fingerprints(df, ["id"])
    first = parts.where("id = 0").select(F.col("parts").alias("p"))
    near = {r.id: r.n for r in parts.join(F.broadcast(first)).select("id", likeness(F.col("parts"), F.col("p")).alias("n")).collect()}
    assert near[1] == 1 and near[3] < 0.2 < near[2] < 0.95 and len(near) == len(texts)


def test_fingerprints_of_texts_without_spaces(spark):
    rng = random.Random(6)
    letters = [chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(400)]
    lines = [f"w{i}" for i in range(400)]
    pairs = []
    for parts, gap in ((letters, ""), (lines, "\n"), (lines, "\t")):
        pairs.append((gap.join(parts), gap.join([*parts[:200], "x", *parts[201:]]), gap.join(f"{p}v" for p in reversed(parts))))
    df = spark.createDataFrame([(3 * i + j, t) for i, three in enumerate(pairs) for j, t in enumerate(three)], "id int, text string")
    got = {r.id: r.parts for r in fingerprints(df, ["id"]).collect()}
    same = lambda a, b: sum(x == y for x, y in zip(got[a], got[b])) / len(got[a])
    assert all(same(i, i + 1) > 0.7 and same(i, i + 2) < 0.1 for i in (0, 3, 6))
