"""Line deduplication by winnowing: later copies of passages are deleted.

A line is any run of ``LINE`` words, however the text is wrapped, so a passage
is also found in the middle of running text.  Of each window of neighbouring lines
the smallest hash is selected.  A run of ``least`` words holds several windows,
and two places that share it select the same hashes in them.  So only where
all of these occur more than once, the text around each selected line is joined
with the first place that has the same.  Where a match ends, runs of ``least``
words are joined one by one, so it reaches as far as the texts agree, both ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from geostar.llm.rows import pack, unpack
from geostar.llm.shingles import SPACES, mix, word_hashes
from geostar.sources.tables import materialize, new_work_dir

MIN_WORDS = 50
#: Words in a line, or all of a run where that is shorter.
LINE = 16
#: Texts hashed at a time; the hashes of a whole Arrow batch of long texts would take several times their size.
ROWS = 250
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


@lru_cache(maxsize=8)
def _table(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))


def _powers(base: int, many: int) -> np.ndarray:
    """The first ``many`` powers; tables are kept for texts of common lengths."""
    size = 1 << max(many - 1, 1023).bit_length()
    return (_table if size <= 1 << 16 else _table.__wrapped__)(base, size)[:many]


def _runs(words: np.ndarray, size: int, base: int = _BASES[0]) -> np.ndarray:
    """A hash of each run of ``size`` words, from differences of one running sum."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(base, len(words)))])
    return mix((total[size:] - total[:-size]) * _powers(pow(base, -1, 1 << 64), n))


def _windows(least: int) -> tuple[int, int, int]:
    """Words in a line, lines in a window, and windows in a run of ``least`` words."""
    size = min(LINE, least)
    lines = least - size + 1
    window = (2 * lines + 2) // 3
    return size, window, lines - window + 1


def _sliding(pick: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """The smallest or largest value of each window."""
    reach = 1
    while reach < window and len(values):
        step = min(reach, window - reach)
        values, reach = pick(values[:-step], values[step:]), reach + step
    return values


def _marks(lines: np.ndarray, window: int) -> np.ndarray:
    """The hash of each line that is the smallest of some window; of neighbours with the same hash, two."""
    smallest = _sliding(np.minimum, lines, window)
    if not len(smallest):
        return smallest
    marks = lines[lines == _sliding(np.maximum, np.pad(smallest, window - 1), window)]
    return marks[np.concatenate([[True] * 2, (marks[2:] != marks[1:-1]) | (marks[1:-1] != marks[:-2])])[: len(marks)]]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS``."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _selected(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The number of words of each text, a hash of them all, and the selected line hashes."""
    size, window, _ = _windows(least)
    for batch in _slices(batches):
        texts = [word_hashes(t.as_py()) for t in batch.column("text")]
        marks = [_marks(_runs(words, size), window).view(np.int64) for words in texts]
        whole = np.array([(words * _powers(_BASES[1], len(words))).sum() for words in texts], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("t"), pa.array([len(words) for words in texts], pa.int32()),
             pa.array(whole.view(np.int64)), pa.array(marks, pa.list_(pa.int64()))],
            ["id", "t", "words", "whole", "marks"],
        )


def _matches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """All runs of ``least`` words in which each window's smallest hash is repeated, as stretches.

    A stretch is made of neighbouring runs with the same smallest line, so two
    texts that agree around that line have the same stretch.  ``whole`` and
    ``more`` hash a stretch, ``runs`` and ``mores`` its runs.
    """
    size, window, many = _windows(least)
    for batch in _slices(batches):
        texts, firsts, parts = [], [], ([], [])
        starts, reach = [], 0
        for row, (text, repeated) in enumerate(zip(batch.column("text"), batch.column("repeated"))):
            words = word_hashes(text.as_py())
            lines = _runs(words, size)
            smallest = _sliding(np.minimum, lines, window)
            once = np.concatenate([[0], np.cumsum(~np.isin(smallest, repeated.values.to_numpy().view(np.uint64)))])
            first = np.flatnonzero(once[many:] == once[:-many])
            if not len(first):
                continue
            line = _sliding(np.minimum, lines, least - size + 1)[first]
            start = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (np.diff(first) > 1)]))
            texts.append(np.full(len(start), row))
            firsts.append(first[start])
            starts.append(start + reach)
            reach += len(first)
            for part, base in zip(parts, _BASES):
                part.append(_runs(words, least, base)[first])
        if texts:
            at, start = pa.array(np.concatenate(texts)), np.concatenate(starts)
            run, more = np.concatenate(parts[0]).view(np.int64), (np.concatenate(parts[1]) >> np.uint64(32)).astype(np.int64)
            lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(np.append(start, reach), pa.int32()), pa.array(values, kind))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("t").take(at), pa.array(np.concatenate(firsts), pa.int32()),
                 pa.array(np.add.reduceat(run, start)), pa.array(np.add.reduceat(more, start)), lists(run, pa.int64()), lists(more.astype(np.uint32).view(np.int32), pa.int32())],
                ["id", "t", "first", "whole", "more", "runs", "mores"],
            )


def _cut(text: str, runs: np.ndarray) -> str:
    """``text`` without some runs of words; of the white space around each, the side with more line feeds stays."""
    data = text.encode("utf-8", "surrogatepass")
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACES[np.frombuffer(data, np.uint8)], out=inside[1:-1])
    start, end = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
    keep = np.ones(len(start), bool)
    for first, last in np.reshape(runs, (-1, 2)):
        keep[first : last + 1] = False
    edges = np.flatnonzero(np.diff(keep, prepend=False, append=False)).tolist()
    out, before = [], b""
    for first, stop in zip(edges[::2], edges[1::2]):
        after = data[end[first - 1] if first else 0 : start[first]]
        if out or not first:
            out.append(max(before, after, key=lambda gap: gap.count(b"\n")) if out else after)
        out.append(data[start[first] : end[stop - 1]])
        before = data[end[stop - 1] : start[stop] if stop < len(start) else len(data)]
    return b"".join([*out, before] if len(keep) and keep[-1] else out).decode("utf-8", "surrogatepass")


@F.pandas_udf(StringType())
def _without(text: pd.Series, runs: pd.Series) -> pd.Series:
    """The text without some runs of words."""
    return pd.Series([x if r is None else _cut(x, r) for x, r in zip(text, runs)], dtype=object)


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = MIN_WORDS) -> DataFrame:
    """Where runs of words repeat an earlier one: ``id``, ``t`` (hash of the text), ``runs`` (first and last
    word of each, from 0, one after the other).

    A run counts with ``least`` words or more; white space and the case of A-Z
    make no difference.  Earlier means a smaller id, then text hash, then
    place; a null id is the smallest.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("t"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    marks = texts.mapInArrow(partial(_selected, least=least), f"id {kind}, t bigint, words int, whole bigint, marks array<bigint>")
    marks = materialize(spark, marks, new_work_dir(spark, "marks"))
    # A later copy of a whole text goes at once, so a large group of copies costs one row each.
    copied = marks.where(F.col("words") >= least).groupBy("t", "whole").agg(F.min(F.struct("id")).alias("of"), F.count(F.lit(1)).alias("n"))
    copied = materialize(spark, copied.where("n > 1").drop("n"), new_work_dir(spark, "copied"))
    is_copy = F.col("of").isNotNull() & ~F.col("id").eqNullSafe(F.col("of.id"))
    marks = marks.join(copied.hint("shuffle_hash"), ["t", "whole"], "left").select("id", "t", "words", is_copy.alias("copy"), F.when(~is_copy, F.col("marks")).alias("marks"))
    marks = materialize(spark, marks, new_work_dir(spark, "marks"))
    copies = marks.where("copy").select("id", "t", F.array(F.lit(0), F.col("words") - 1).alias("runs"))
    marks = marks.where("NOT copy").select("id", "t", F.explode("marks").alias("mark"))
    often = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark")
    often = materialize(spark, often, new_work_dir(spark, "often"))
    hits = marks.join(often.hint("shuffle_hash"), "mark").groupBy("id", "t").agg(F.collect_set("mark").alias("repeated"))
    hits = hits.select(F.col("id").alias("_id"), F.col("t").alias("_t"), "repeated")
    # Hashing the few hits of a partition spares sorting the texts.
    near = texts.join(hits.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("_id")) & (F.col("t") == F.col("_t"))).drop("_id", "_t")
    found = near.mapInArrow(
        partial(_matches, least=least), f"id {kind}, t bigint, first int, whole bigint, more bigint, runs array<bigint>, mores array<int>"
    )
    found = materialize(spark, found, new_work_dir(spark, "stretches"))
    # Of equal stretches the first is compared with others run by run; the later ones repeat it as a whole.
    firsts = found.groupBy("whole", "more").agg(F.min(F.struct("id", "t", "first", "runs", "mores")).alias("origin"), F.count(F.lit(1)).alias("n"))
    firsts = materialize(spark, firsts, new_work_dir(spark, "firsts"))
    stretches = found.select("id", "t", "first", (F.col("first") + F.size("runs") + least - 2).alias("last"), "whole", "more")
    origins = firsts.where("n > 1").select("whole", "more", F.struct("origin.id", "origin.t", "origin.first").alias("origin"))
    spans = _later(stretches.join(origins.hint("merge"), ["whole", "more"]), least)
    runs = firsts.select("origin.id", "origin.t", "origin.first", F.posexplode(F.arrays_zip("origin.runs", "origin.mores")).alias("k", "run"))
    runs = runs.select("id", "t", (F.col("first") + F.col("k")).alias("first"), "run.runs", "run.mores")
    # Nearly all of these runs differ, so they are shuffled once, and each meets its first place in the sorted order.
    places = Window.partitionBy("runs", "mores").orderBy("id", "t", "first")
    runs = runs.withColumn("origin", F.first(F.struct("id", "t", "first")).over(places)).withColumn("last", F.col("first") + least - 1)
    spans = spans.union(_later(runs, least))
    return spans.groupBy("id", "t").agg(F.flatten(F.collect_set(F.array("first", "last"))).alias("runs")).union(copies.distinct())


def _later(found: DataFrame, least: int) -> DataFrame:
    """First and last word of what repeats its ``origin``."""
    same = F.col("id").eqNullSafe(F.col("origin.id")) & (F.col("t") == F.col("origin.t"))
    # A run may overlap its own first place, as when one word fills a text; the first place stays whole.
    start = F.when(same, F.greatest("first", F.col("origin.first") + least)).otherwise(F.col("first"))
    return found.where(~same | (F.col("first") > F.col("origin.first"))).select("id", "t", start.alias("first"), "last")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of passages deleted from the text; every row and all other columns stay.

    See :func:`repeated_runs` for what counts.  Rows equal in id and text are
    one document and get the same text.  A text may become empty; a null text
    stays null.
    """
    spark = docs.sparkSession
    runs = materialize(spark, repeated_runs(docs, id_col, text_col, least), new_work_dir(spark, "repeats"))
    packed = pack(docs, own=F.col(id_col), hash=F.xxhash64(text_col))
    # The runs grow with the corpus, so they are never broadcast; hashing those of a partition spares sorting the texts.
    joined = packed.join(runs.hint("shuffle_hash"), F.col("own").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("t")), "left")
    text, repeated = F.col("doc").getField(text_col), F.col("runs").isNotNull()
    # Only texts that change are sent to Python.
    cleaned = F.when(repeated, _without(F.when(repeated, text), F.col("runs"))).otherwise(text)
    return unpack(joined, docs.columns, **{text_col: cleaned})
