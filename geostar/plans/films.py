"""The film catalogue: top actor per film, length statistics, table profiles and pattern matching."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geostar.operators.aggregates import exact_median, mode_of
from geostar.operators.keys import maybe_broadcast


def top_actor_per_film(films: DataFrame, actors: DataFrame, film_actors: DataFrame) -> DataFrame:
    """For each film with a cast, the cast member with the most credits overall (ties: lowest id).

    Credits per actor are one combinable aggregate; each film's winner is a
    ``min`` over ``(-credits, actor_id)``, also combinable, so neither a
    prolific actor nor a large cast concentrates work in one task.
    """
    credits = film_actors.groupBy("actor_id").agg(F.count(F.lit(1)).alias("_credits"))
    cast = film_actors.join(actors.select("actor_id"), "actor_id", "left_semi")
    scored = cast.join(maybe_broadcast(credits), "actor_id")
    best = scored.groupBy("film_id").agg(
        F.min(F.struct((-F.col("_credits")).alias("_k"), F.col("actor_id"))).alias("_b")
    ).select("film_id", F.col("_b")["actor_id"].alias("actor_id"))
    return (
        best.join(films.select("film_id", "title"), "film_id")
        .join(maybe_broadcast(actors.select("actor_id", "first_name")), "actor_id")
        .select("film_id", "title", "actor_id", "first_name")
    )


def length_summary(films: DataFrame, col: str = "length") -> DataFrame:
    """Count (NULLs included), sum, mean, min, max, exact median and mode of a column."""
    basic = films.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(col).cast("long").alias("total"),
        F.avg(col).alias("mean"),
        F.min(col).alias("min"),
        F.max(col).alias("max"),
    )
    med = exact_median(films, [], col, "median")
    mode = mode_of(films, [], col, out="mode", out_count="mode_count")
    out = basic.join(med, how="left").join(mode, how="left")
    return out.select(
        "n", "total", "mean", "min", "max", "median", "mode",
        F.coalesce(F.col("mode_count"), F.lit(0)).cast("long").alias("mode_count"),
    )


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _plain_text(c: str, dt: T.DataType):
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        # Plain decimal form, without an exponent.
        return F.regexp_replace(F.format_string("%.17f", F.col(c)), r"\.?0+$", "")
    return F.col(c).cast("string")


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name, numeric flag and widest value.

    All widths come from one aggregate over the table.
    """
    fields = df.schema.fields
    widths = df.agg(*[F.max(F.length(_plain_text(f.name, f.dataType))).alias(f"w{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(isinstance(f.dataType, _NUMERIC)).alias("is_numeric"),
            F.col(f"w{i}").cast("int").alias("max_width"),
        )
        for i, f in enumerate(fields)
    ])
    return widths.select(F.explode(rows).alias("r")).select("r.*")


# --- positional patterns ------------------------------------------------------------


@dataclass(frozen=True)
class Var:
    """A pattern variable; the same name in two places forces equal values."""

    name: str


def match_rows(df: DataFrame, pattern: list) -> DataFrame:
    """Match rows against a positional pattern of constants and :class:`Var` s.

    Constants filter (NULL-safely), variables bind, and a repeated variable
    forces equality.  The result has one column per distinct variable, in
    first-appearance order.
    """
    cols = df.columns
    if len(pattern) != len(cols):
        raise ValueError(f"pattern has {len(pattern)} terms, table has {len(cols)} columns")
    conds = []
    first: dict[str, str] = {}
    for c, term in zip(cols, pattern):
        if isinstance(term, Var):
            if term.name in first:
                conds.append(F.col(first[term.name]).eqNullSafe(F.col(c)))
            else:
                first[term.name] = c
        else:
            conds.append(F.col(c).eqNullSafe(F.lit(term)))
    out = df.where(reduce(lambda a, b: a & b, conds)) if conds else df
    return out.select(*[F.col(c).alias(v) for v, c in first.items()])


def match_all(goals: list[tuple[DataFrame, list]]) -> DataFrame:
    """Conjunction of patterns: each is matched, then joined on shared variables."""
    result = None
    for df, pattern in goals:
        m = match_rows(df, pattern)
        if result is None:
            result = m
            continue
        shared = [c for c in m.columns if c in result.columns]
        if not shared:
            raise ValueError("patterns without a shared variable would form a cross product")
        right = m.select(*[F.col(c).alias(f"{c}__r") for c in m.columns])
        cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{c}__r")) for c in shared])
        result = result.join(right, cond, "inner").select(
            *result.columns, *[F.col(f"{c}__r").alias(c) for c in m.columns if c not in shared]
        )
    return result


# --- reference SQL (DuckDB dialect) --------------------------------------------------

TOP_ACTOR_PER_FILM_SQL = """
WITH credits AS (SELECT actor_id, count(*) AS c FROM film_actors GROUP BY actor_id),
ranked AS (
  SELECT fa.film_id, fa.actor_id,
         row_number() OVER (PARTITION BY fa.film_id ORDER BY cr.c DESC, fa.actor_id) AS rk
  FROM film_actors fa JOIN credits cr USING (actor_id)
  WHERE fa.actor_id IN (SELECT actor_id FROM actors))
SELECT r.film_id, f.title, r.actor_id, a.first_name
FROM ranked r JOIN films f USING (film_id) JOIN actors a USING (actor_id)
WHERE r.rk = 1
"""

FILM_LENGTH_SUMMARY_SQL = """
SELECT count(*) AS n, CAST(sum(length) AS BIGINT) AS total, avg(length) AS mean,
       min(length) AS min, max(length) AS max, CAST(median(length) AS DOUBLE) AS median,
       (SELECT length FROM films WHERE length IS NOT NULL GROUP BY length ORDER BY count(*) DESC, length LIMIT 1) AS mode,
       coalesce((SELECT count(*) FROM films WHERE length IS NOT NULL GROUP BY length ORDER BY count(*) DESC LIMIT 1), 0)
         AS mode_count
FROM films
"""

PROFILE_FILMS_SQL = """
SELECT 1 AS position, 'film_id' AS column_name, 'bigint' AS data_type, true AS is_numeric,
       CAST(max(length(CAST(film_id AS VARCHAR))) AS INTEGER) AS max_width FROM films
UNION ALL
SELECT 2, 'title', 'string', false, CAST(max(length(title)) AS INTEGER) FROM films
UNION ALL
SELECT 3, 'length', 'int', true, CAST(max(length(CAST(length AS VARCHAR))) AS INTEGER) FROM films
"""


# Run by Spark with the parameters ``minutes`` and ``surname``.
CAST_SIZE_QUERY = """
SELECT f.film_id, f.title, count(*) AS cast_size
FROM films f JOIN film_actors c ON c.film_id = f.film_id JOIN actors a ON a.actor_id = c.actor_id
WHERE f.length >= :minutes AND a.last_name <> :surname
GROUP BY f.film_id, f.title
"""
