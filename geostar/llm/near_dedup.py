"""Near-duplicate documents: MinHash banding, verified links, connected components."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostar.llm.components import connected_components
from geostar.llm.shingles import mix, shingle_set, word_hashes
from geostar.sources.tables import materialize, new_work_dir

MINIMA = 126
#: A pair at the threshold shares no band with at most this chance.
MISS = 1e-4
#: Classes in a bucket up to which all are compared with each other as rows.
SMALL = 16
#: Shingles in a block of classes to search for, and in a block to search through.
SOUGHT, SEARCHED = 1 << 16, 1 << 17
_random = np.random.default_rng(7)
_A = _random.integers(0, 2**63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
_B = _random.integers(0, 2**64, MINIMA, np.uint64)


def band_rows(percent: int) -> int:
    """The most minima a band can hold so that pairs at the threshold still meet."""
    t = percent / 100
    return max(r for r in range(1, MINIMA + 1) if r == 1 or (1 - t**r) ** (MINIMA // r) <= MISS)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash (a * x + b) over a set of shingles."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        h = np.multiply.outer(_A, shingles[i : i + 2048])
        h += _B[:, None]
        np.minimum(least, h.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _sketches(batches: Iterator[pa.RecordBatch], size: int, rows: int) -> Iterator[pa.RecordBatch]:
    place = np.arange(1, MINIMA // rows + 1, dtype=np.uint64)
    for batch in batches:
        n, a, b, bands = [], [], [], []
        for text in batch.column(1):
            s = shingle_set(word_hashes(text.as_py()), size)
            n.append(len(s))
            a.append(int(np.bitwise_xor.reduce(s)) if len(s) else 0)
            b.append(int(mix(s).sum()) if len(s) else 0)
            low = minima(s)[: len(place) * rows].reshape(-1, rows) if len(s) else np.empty((0, rows), np.uint64)
            key = place[: len(low)].copy()
            for column in low.T.astype(np.uint64):
                key = mix(key * np.uint64(31) + column)
            bands.append(key.view(np.int64))
        signed = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
        ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), signed(a), signed(b), pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *bands]))],
            ["id", "n", "a", "b", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(word_hashes(t.as_py()), size) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([minima(s).tobytes() for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
            ["id", "minima", "shingles"],
        )


def _verified(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures come near the threshold and whose full sets reach it."""
    # Five standard deviations of the signature's estimate below the threshold.
    t = percent / 100
    enough = MINIMA * (t - 5 * (t * (1 - t) / MINIMA) ** 0.5)
    for batch in batches:
        keep = []
        for ma, mb, sa, sb in zip(*(batch.column(c) for c in ("minima", "minima2", "shingles", "shingles2"))):
            alike = np.frombuffer(ma.as_buffer(), np.uint32) == np.frombuffer(mb.as_buffer(), np.uint32)
            if ok := alike.sum() >= enough:
                x, y = np.frombuffer(sa.as_buffer(), np.uint64), np.frombuffer(sb.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                ok = 100 * shared >= percent * (len(x) + len(y) - shared)
            keep.append(bool(ok))
        yield batch.select(["id", "id2"]).filter(pa.array(keep, pa.bool_()))


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``id``, ``id2``) that are links, written."""
    spark = pairs.sparkSession
    other = sets.select(F.col("id").alias("id2"), F.col("minima").alias("minima2"), F.col("shingles").alias("shingles2"))
    both = pairs.join(sets, "id").join(other, "id2")
    links = both.mapInArrow(partial(_verified, percent=percent), pairs.select("id", "id2").schema)
    return materialize(spark, links, new_work_dir(spark, "links"))


def _across(shared: DataFrame, found: DataFrame) -> DataFrame:
    """All pairs of classes that share a small bucket and are in different components."""
    placed = shared.where(F.col("many") <= SMALL).join(found, F.col("class") == F.col("node"), "left").select(
        "band", "class", F.coalesce("component", "class").alias("component")
    )
    placed = materialize(shared.sparkSession, placed, new_work_dir(shared.sparkSession, "placed"))
    other = placed.select("band", F.col("class").alias("id2"), F.col("component").alias("component2"))
    return placed.join(other, "band").where("component < component2").select(F.col("class").alias("id"), "id2").distinct()


def _links_between(sought: pd.DataFrame, searched: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between two blocks of classes, one for each class sought and component it meets."""
    sets = [np.frombuffer(s, np.uint64) for s in sought["shingles"]]
    sizes = np.array([len(s) for s in sets], np.int64)
    shingles = np.concatenate([np.empty(0, np.uint64), *sets])
    order = np.argsort(shingles)
    shingles, owner = shingles[order], np.repeat(np.arange(len(sets)), sizes)[order]
    found = []
    for place, s in enumerate(searched["shingles"]):
        x = np.frombuffer(s, np.uint64)
        first = np.searchsorted(shingles, x)
        many = np.searchsorted(shingles, x, "right") - first
        at = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        shared = np.bincount(owner[at], minlength=len(sets))
        found += [(k, place) for k in np.flatnonzero(100 * shared >= percent * (sizes + len(x) - shared))]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    a, b = sought.iloc[a].reset_index(drop=True), searched.iloc[b].reset_index(drop=True)
    links = pd.DataFrame({"id": a["id"], "id2": b["id"], "component": b["component"]})[a["component"] != b["component"]]
    return links.drop_duplicates(["id", "component"])[["id", "id2"]]


def _remaining(shared: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every link still missing between the components of a large bucket.

    Classes outside a bucket's largest component are compared with all others
    of the bucket on full sets.  Both sides are cut into blocks of bounded
    size, and a task compares two blocks, so pairs never become rows.
    """
    spark = shared.sparkSession
    placed = shared.where(F.col("many") > SMALL).join(found, F.col("class") == F.col("node"), "left").select(
        "band", "class", F.coalesce("component", "class").alias("component")
    )
    placed = materialize(spark, placed, new_work_dir(spark, "placed"))
    largest = placed.groupBy("band", "component").count().groupBy("band").agg(
        F.max(F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("components")
    ).where("components > 1")
    largest = materialize(spark, largest.select("band", F.col("largest.component").alias("home")), new_work_dir(spark, "largest"))
    members = placed.join(largest, "band").select("home", "class", "component").distinct()
    members = members.join(sets.select(F.col("id").alias("class"), "shingles"), "class")
    members = materialize(spark, members, new_work_dir(spark, "homes"))
    outside, size = F.col("component") != F.col("home"), F.octet_length("shingles") / 8
    blocks = members.groupBy("home").agg(
        F.ceil(F.sum(F.when(outside, size)) / SOUGHT).alias("a"), F.ceil(F.sum(size) / SEARCHED).alias("b")
    )
    blocks = materialize(spark, blocks, new_work_dir(spark, "blocks"))
    cut = members.join(blocks.hint("merge"), "home").withColumnRenamed("class", "id")
    own = lambda n: F.pmod(F.xxhash64("id", F.lit(n)), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    kept = ["home", "id", "component", "shingles"]
    sought = cut.where(outside).select(*kept, own("a").alias("i"), every("b").alias("j"))
    searched = cut.select(*kept, every("a").alias("i"), own("b").alias("j"))
    # Renamed to themselves, the columns of the two sides are told apart.
    sought, searched = (x.toDF(*x.columns).groupBy("home", "i", "j") for x in (sought, searched))
    kind = sets.schema["id"].dataType.simpleString()
    links = sought.cogroup(searched).applyInPandas(lambda x, y: _links_between(x, y, percent), f"id {kind}, id2 {kind}")
    return materialize(spark, links, new_work_dir(spark, "links"))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar word shingles.

    A document's set is its distinct runs of ``size`` words, A-Z lower-cased; a
    shorter text is one shingle, and one without words has none and is linked
    with nothing.  Two documents are linked if their sets' intersection is at
    least ``percent`` of their union.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, its own included)
    and ``kept`` (whether that is its own), one row per row of ``docs``.  Rows
    that repeat an id are one document.  A null id is linked with nothing, and
    its row is kept.

    Equal sets are one class from the start.  In each bucket of a band all
    classes are compared with the one that meets the most others, the likely
    origin of a group of copies.  Where a bucket then still holds several
    components, a small one compares all pairs across them.  In a large one
    the classes outside its largest component are compared with all others,
    block by block.  So no link that changes a component is lost, and a large
    group never forms all its pairs as rows.
    """
    spark = docs.sparkSession
    rows = band_rows(percent)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = texts.mapInArrow(
        partial(_sketches, size=size, rows=rows),
        f"id {texts.schema['id'].dataType.simpleString()}, n bigint, a bigint, b bigint, bands array<bigint>",
    )
    sketches = materialize(spark, sketched, new_work_dir(spark, "sketches"))
    known = sketches.where("n > 0 AND id IS NOT NULL")
    classes = materialize(spark, known.groupBy("n", "a", "b").agg(F.min("id").alias("class")), new_work_dir(spark, "classes"))
    first = known.withColumn("class", F.col("id")).join(classes, ["n", "a", "b", "class"])
    members = first.select("class", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count(F.lit(1)).alias("many")).where("many > 1")
    buckets = materialize(spark, buckets, new_work_dir(spark, "buckets"))
    shared = materialize(spark, members.join(buckets, "band"), new_work_dir(spark, "members"))
    met = materialize(spark, shared.groupBy("class").agg(F.sum("many").alias("met")), new_work_dir(spark, "met"))
    shared = materialize(spark, shared.join(met, "class"), new_work_dir(spark, "shared"))

    # The classes grow with the corpus, so they are never broadcast.
    sets = texts.join(met.hint("merge"), F.col("id") == F.col("class"), "left_semi").mapInArrow(
        partial(_sets, size=size), f"id {texts.schema['id'].dataType.simpleString()}, minima binary, shingles binary"
    )
    sets = materialize(spark, sets, new_work_dir(spark, "sets"))
    centre = shared.groupBy("band").agg(F.max(F.struct("met", "class")).alias("centre")).select("band", F.col("centre.class").alias("id2"))
    centre = materialize(spark, centre, new_work_dir(spark, "centres"))
    tested = shared.join(centre, "band").where("class != id2").select(F.col("class").alias("id"), "id2").distinct()
    tested = materialize(spark, tested, new_work_dir(spark, "pairs"))
    links = _verify(tested, sets, percent)
    found = connected_components(links)
    pairs = _across(shared, found).join(tested.union(tested.select("id2", "id")), ["id", "id2"], "left_anti")
    links = links.union(_verify(materialize(spark, pairs, new_work_dir(spark, "pairs")), sets, percent))
    found = connected_components(links)
    more = _remaining(shared, found, sets, percent)
    if not more.isEmpty():
        found = connected_components(links.union(more))

    found = found.withColumnRenamed("node", "class")
    classes = classes.join(found, "class", "left").select("n", "a", "b", F.coalesce("component", "class").alias("component"))
    classes = materialize(spark, classes, new_work_dir(spark, "groups"))
    placed = sketches.drop("bands").join(classes, ["n", "a", "b"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return placed.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
