"""Aggregates: exact median and mode, the user fold, NOT IN, patterns and profiles."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

import geostar.jobs as J
from geostar.operators.aggregates import custom_aggregate, exact_median, mode_of
from geostar.operators.relational import not_in
from geostar.plans.films import Var, match_all, match_rows, profile_table
from geostar.sources.tables import scan_table


def test_median_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("a", 10), ("b", 4), ("b", None), ("c", None)], "g string, v int")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    assert got == {"a": 2.5, "b": 4.0}


def test_mode_tie_rules(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, 1), (5, None)], "o int, v int")
    with_order = mode_of(df, [], "v", order_by="o").first()
    assert (with_order["mode"], with_order["mode_count"]) == (2, 2)
    assert mode_of(df, [], "v").first()["mode"] == 1
    distinct = spark.createDataFrame([(1, 7), (2, 8), (3, 9)], "o int, v int")
    r = mode_of(distinct, [], "v", order_by="o").first()
    assert (r["mode"], r["mode_count"]) == (7, 1)


def test_sum_keeps_fractions(spark):
    df = spark.createDataFrame([(1.5,), (1.5,)], "v double")
    assert df.agg(F.sum("v")).first()[0] == 3.0


def test_not_in_with_null_on_the_right_is_empty(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(1,), (None,)], "k int")
    assert not_in(left, right, "k", "k").count() == 0
    right2 = spark.createDataFrame([(1,)], "k int")
    assert [r.k for r in not_in(left, right2, "k", "k").collect()] == [2]


def test_user_fold_matches_builtins(spark, sf001):
    got = J.custom_aggregate(spark, sf001)
    trips = scan_table(spark, sf001, "taxi_services").dropDuplicates(["id"]).select(
        "taxi_id", (F.col("final_ts") - F.col("initial_ts")).alias("s"))
    want = trips.groupBy("taxi_id").agg(F.count("s").alias("n"), F.avg("s").alias("mean_s"),
                                        F.var_pop("s").alias("variance_s"))
    g = {r.taxi_id: r for r in got.collect()}
    for w in want.collect():
        r = g[w.taxi_id]
        assert r.n == w.n
        if w.n:
            assert abs(r.mean_s - w.mean_s) < 1e-6 * max(1.0, abs(w.mean_s))
            assert abs(r.variance_s - w.variance_s) < 1e-6 * max(1.0, abs(w.variance_s))


def test_user_fold_without_groups(spark):
    df = spark.range(1, 101).select(F.col("id").alias("v"))
    out = custom_aggregate(df, "v", [], lambda: 0, lambda s, v: s + v, lambda a, b: a + b, lambda s: s, T.LongType())
    assert out.first()["result"] == 5050


def test_approx_median_rank_error(spark, sf01):
    approx = {r.taxi_id: r.median_s for r in J.approx_median_trip_seconds(spark, sf01).collect()}
    trips = scan_table(spark, sf01, "taxi_services").dropDuplicates(["id"]).select(
        "taxi_id", (F.col("final_ts") - F.col("initial_ts")).alias("s")).where("s IS NOT NULL")
    per = {}
    for r in trips.collect():
        per.setdefault(r.taxi_id, []).append(r.s)
    for taxi, vals in per.items():
        vals.sort()
        n = len(vals)
        m = approx[taxi]
        ranks = [i + 1 for i, v in enumerate(vals) if v == m]
        assert ranks, (taxi, m)
        assert min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1


def test_match_rows_constants_and_repeated_variables(spark):
    # Made-up rows for pattern matching.
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "a"), (3, 3, "b"), (None, None, "a")], "p int, q int, r string")
    got = sorted((tuple(r) for r in match_rows(df, [Var("X"), Var("X"), "a"]).collect()), key=repr)
    assert got == [(1,), (None,)]
    other = spark.createDataFrame([(1, "one"), (3, "three")], "k int, name string")
    joined = match_all([(df, [Var("X"), Var("Y"), Var("R")]), (other, [Var("X"), Var("N")])])
    assert sorted(tuple(r) for r in joined.collect()) == [(1, 1, "a", "one"), (1, 2, "a", "one"), (3, 3, "b", "three")]


def test_profile_widths(spark):
    df = spark.createDataFrame([(123, "hello", 1.5), (-4, None, 1e10)], "a bigint, b string, c double")
    got = [tuple(r) for r in profile_table(df).collect()]
    assert got == [(1, "a", "bigint", True, 3), (2, "b", "string", False, 5), (3, "c", "double", True, 11)]


def test_median_of_one_huge_group_of_distinct_values(spark):
    """All but a few rows are one group; its middle is found without ordering it in one task."""
    df = spark.range(200_001).select(
        F.when(F.col("id") % 1000 > 0, "hot").otherwise(F.when(F.col("id") % 2000 > 0, "b")).alias("g"),
        ((F.col("id") * 7919) % 200_001 / 4).alias("v"))
    rows = df.toPandas()
    want = {g or None: m for g, m in rows.fillna({"g": ""}).groupby("g").v.median().items()}
    assert {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()} == want
    assert exact_median(df, [], "v").first()[0] == rows.v.median()


def test_median_of_no_values_is_null(spark):
    df = spark.createDataFrame([("a", None)], "g string, v int")
    assert exact_median(df, ["g"], "v").count() == 0
    assert exact_median(df, [], "v").collect() == [(None,)]
