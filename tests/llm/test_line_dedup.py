"""Line dedup against a plain scan over all earlier runs of words."""

from __future__ import annotations

import random

import pyarrow as pa

from geostar.llm.line_dedup import ROWS, _selected, drop_repeated_lines


def _plain(docs: dict[int, str], least: int) -> dict[int, list[str]]:
    """The words left after deleting each run of ``least`` words that an earlier document holds."""
    out, seen = {}, set()
    for i in sorted(docs):
        words = docs[i].split()
        runs = [(s, tuple(words[s : s + least])) for s in range(len(words) - least + 1)]
        gone = {k for s, run in runs if run in seen for k in range(s, s + least)}
        seen.update(run for _, run in runs)
        out[i] = [w for k, w in enumerate(words) if k not in gone]
    return out


def test_equals_a_plain_scan(spark):
    rng = random.Random(4)
    source = [f"w{i}" for i in range(300)]
    for least in (8, 24):
        docs = {}
        for i in range(80):  # no word twice in a document: overlaps with itself have a test of their own
            at, many = rng.randrange(260), rng.randint(1, 3 * least)
            own = [f"own{i}-{k}" for k in range(rng.randint(0, 30))]
            words = own[:9] + source[at : at + many] + own[9:]
            docs[i] = "".join(w + rng.choice("   \n") for w in words)
        df = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string").repartition(5)
        assert {r.doc_id: r.text.split() for r in drop_repeated_lines(df, least=least).collect()} == _plain(docs, least)


def test_a_passage_inside_a_line_goes(spark):
    passage = " ".join(f"p{i}" for i in range(54))
    rows = [(1, f"It began so: {passage} and went on."), (2, f"Quite\nanother text, {passage}\nwith its own  end. "), (3, "Clean  text.\n")]
    got = dict(drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert got == {1: rows[0][1], 2: "Quite\nanother text,\nwith its own  end. ", 3: rows[2][1]}


def test_a_short_phrase_that_fills_a_text_goes_after_the_first_run(spark):
    rows = [(100 * n + many, " ".join(f"t{n}-{many}-{i % n}" for i in range(many))) for n in (1, 5, 12) for many in (51, 57, 62, 63, 90)]
    got = dict(drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    # The second run of 50 words starts one phrase after the first.
    assert got == {i: " ".join(t.split()[: 50 if len(t.split()) >= 50 + i // 100 else None]) for i, t in rows}


def test_odd_rows(spark):
    long = "one two three four five"
    rows = [
        (1, long, "a"), (2, None, "b"), (3, "", "c"), (4, f"x\n\n {long} \ny", "d"), (5, "\n".join(["a b c"] * 4), "e"),
        (None, long, "f"), (6, "six seven eight nine ten", "g"), (6, "six seven eight nine ten", "g"),
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = sorted(drop_repeated_lines(df, least=5).collect(), key=lambda r: r.runs)
    assert got[0].text == "" and got[5].text == long  # a null id comes first
    assert got[1].text is None and got[2].text == ""
    assert got[3].text == "x\n\n y"
    assert got[4].text == "a b c\na b"  # the first run of five words stays whole
    assert got[6].text == got[7].text == rows[6][1]
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_columns_of_any_name_stay(spark):
    names = ["_id", "_t", "_runs", "id", "t", "runs", "doc", "own", "hash", "a.b"]
    rows = [(i, "one two three four five", *(f"{n}{i}" for n in names)) for i in range(3)]
    df = spark.createDataFrame(rows, ["doc_id", "text", *names])
    got = sorted(tuple(r) for r in drop_repeated_lines(df, least=5).collect())
    assert got == [rows[0], *((r[0], "", *r[2:]) for r in rows[1:])]


def test_few_texts_are_hashed_at_a_time():
    texts = [" ".join(f"w{i}-{k}" for k in range(60)) for i in range(2 * ROWS + 1)]
    ids = pa.array(range(len(texts)))
    whole = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts)], ["id", "t", "text"])
    got = list(_selected(iter([whole]), 50))
    assert [len(batch) for batch in got] == [ROWS, ROWS, 1]
    assert pa.concat_arrays([batch.column("id") for batch in got]) == ids
