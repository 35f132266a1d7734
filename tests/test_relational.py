"""Relational operators and building shapes from vertex rows."""

from __future__ import annotations

import os
import tempfile
import time
from glob import glob

from pyspark.sql import functions as F

from geostar.functions.geometry import build_geometry
from geostar.operators.relational import semi_join, sort_rows, top_k, update_by_key
from geostar.sources.tables import scan_table, write_table


def test_sort_rows_null_placement(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "v int")
    assert [r.v for r in sort_rows(df, [("v", True)]).collect()] == [1, 3, None]
    assert [r.v for r in sort_rows(df, [("v", False)]).collect()] == [None, 3, 1]
    assert [r.v for r in top_k(df, [("v", False)], 2).collect()] == [None, 3]


def test_semi_join_keeps_left_rows_once(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    right = spark.createDataFrame([(2,), (2,), (5,)], "k int")
    assert sorted(tuple(r) for r in semi_join(left, right, ["k"]).collect()) == [(2, "b"), (2, "b")]


def test_update_by_key(spark):
    df = spark.createDataFrame([(1, 10, "x"), (2, 20, "y"), (3, 30, "z")], "id int, a int, b string")
    up = spark.createDataFrame([(2, 99), (3, None)], "id int, a int")
    got = sorted(tuple(r) for r in update_by_key(df, up, ["id"], ["a"]).collect())
    assert got == [(1, 10, "x"), (2, 99, "y"), (3, None, "z")]


def test_build_geometry_round_trip(spark, sf001):
    layers = {
        "parishes": ("polygons", ["freguesia", "concelho"]),
        "roads": ("lines", ["gid"]),
    }
    for table, (kind, keys) in layers.items():
        src = scan_table(spark, sf001, table).where(F.col("geom").isNotNull()).select(*keys, "geom")
        if kind == "lines":
            rows = src.select(*keys, F.posexplode("geom").alias("part", "p")).select(
                *keys, "part", F.posexplode("p").alias("seq", "v"))
        else:
            rows = src.select(*keys, F.posexplode("geom").alias("part", "p")).select(
                *keys, "part", F.posexplode("p").alias("ring", "r")).select(
                *keys, "part", "ring", F.posexplode("r").alias("seq", "v"))
        rows = rows.select("*", "v.x", "v.y").drop("v")
        rebuilt = build_geometry(rows, keys, kind)
        assert rebuilt.exceptAll(src.select(*keys, "geom")).count() == 0
        assert src.exceptAll(rebuilt.select(*keys, "geom")).count() == 0


def test_sql_select_binds_named_parameters(spark, sf001):
    from geostar.sources.tables import scan_table as scan
    from geostar.sources.tables import sql_select

    scan(spark, sf001, "films").createOrReplaceTempView("films_view")
    got = sql_select(spark, "SELECT count(*) AS n FROM films_view WHERE length > :minimum", {"minimum": 100}).first()
    want = scan(spark, sf001, "films").where(F.col("length") > 100).count()
    assert got["n"] == want


def test_a_written_table_leaves_no_shuffle_files(spark, tmp_path):
    root = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())

    def files() -> set[str]:
        return {f for place in ("", "spark-*/") for f in glob(f"{root}/{place}blockmgr-*/*/shuffle_*.data")}

    before = files()
    write_table(spark.range(1000).repartition(3), str(tmp_path / "table"))
    # Spark deletes them in the background.
    until = time.time() + 20
    while files() - before and time.time() < until:
        time.sleep(0.1)
    assert not files() - before
    rows = spark.range(1000).repartition(3)
    rows.write.format("noop").mode("overwrite").save()
    assert files() - before
