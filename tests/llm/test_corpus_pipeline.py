"""Stages of the corpus preparation on odd rows made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from geostar.llm import mixing
from geostar.operators import keys
from geostar.sources.tables import materialize

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in rows], DOCS).repartition(3)


def test_repeated_rows_and_missing_ids_leave_one_row_each(spark):
    text = {k: " ".join(f"{k}{i}" for i in range(20)) for k in "abcde"}
    rows = [(1, text["a"], "en", "x")] * 4 + [(None, text["b"], "en", "x")] * 3 + [(None, text["c"], "en", "y"), (None, text["a"], "en", "y")]
    rows += [(2, text["d"], "en", "y"), (2, text["e"], "en", "y"), (3, text["d"], "en", "x"), (4, None, "en", "x"), (4, None, "en", "x")]
    left = corpus_pipeline.remove_near_copies(spark, _docs(spark, rows), "")
    expected = [(1, text["a"]), (None, text["b"]), (None, text["c"]), (2, text["d"]), (2, text["e"]), (4, None)]
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(expected)


def test_mix_takes_each_row_once_or_twice(spark):
    rows = [(None, f"one two {i}", "en", "large") for i in range(40)] + [(7, "three four", "en", "large")] * 5 + [(8, "five six", "en", "small")] * 3
    docs = _docs(spark, rows)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    taken, given = (Counter((r.doc_id, r.text) for r in df.collect()) for df in (mixed, docs))
    assert taken.keys() == given.keys() and all(given[k] <= n <= 2 * given[k] for k, n in taken.items())
    assert all(taken[k] == given[k] for k in given if k[0] != 8)


def test_mix_writes_no_text_but_its_own_result(spark, monkeypatch):
    written = []
    for module in (corpus_pipeline, mixing, keys):
        monkeypatch.setattr(module, "materialize", lambda s, df, path: written.append(df.schema.simpleString()) or materialize(s, df, path))
    docs = _docs(spark, [(i % 9, f"made up {i % 20}", "en", "ab"[i % 2]) for i in range(60)])
    assert corpus_pipeline.mix_sources(spark, docs, "").count() >= 60
    assert written and not [columns for columns in written if "text" in columns]


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(1, "The house by the water", None, "x"), (2, "é", None, "x"), (3, "12 + 3", None, "x"), (4, "", None, "x"), (5, None, None, "x")]
    docs = _docs(spark, rows)
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {(1, None), (2, None)}


def test_letters_decide_what_is_text(spark):
    rows = [(1, "½", "en", "x"), (2, "②", "en", "x"), (3, "Ⅷ 7", "en", "x"), (4, "the house", "en", "x"), (5, "ª", None, "x")]
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, _docs(spark, rows), "").collect()} == {4, 5}


def test_columns_of_any_name_keep_their_values(spark):
    """Four stages in a row on a table whose own columns are named like those that jobs tend to add."""
    names = ["_id", "_row", "_found", "_copy", "_copies", "_runs", "_text", "_doc", "id", "row", "found", "copies", "doc", "key", "hash", "size", "order", "rank", "component_id"]
    rows = [(i, f"text number {i} says {i * i} things", "en", "x") for i in range(8)]
    docs = _docs(spark, rows).select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        got = docs.collect()
        assert {r.doc_id for r in got} == set(range(8)), name
        assert all(r[n] == f"{n}{r.doc_id}" for r in got for n in names), name


def test_encoding_keeps_every_row(spark):
    rows = [(1, "The house", "en", "x"), (1, "The house", "en", "x"), (None, None, None, None), (2, "", "en", "x")]
    got = corpus_pipeline.encode_text(spark, _docs(spark, rows), "").collect()
    assert len(got) == 4 and all(bool(r.ids) == (r.doc_id == 1) for r in got)
