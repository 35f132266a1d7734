"""Reading and writing tables.

Tables live as Parquet files named ``<name>.parquet`` inside a data folder.
Intermediate and warehouse tables are written under the job's work folder,
which is the shared checkpoint folder the cluster names in
``spark.checkpoint.dir`` (see :func:`work_root`).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting to delete the shuffle files of a query when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All rows and columns of a named table (column pruning and filters reach the scan)."""
    return spark.read.parquet(table_path(folder, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is ``spark.checkpoint.dir`` when the session names one (the cluster's
    shared checkpoint folder), otherwise the SparkContext's checkpoint folder.
    A session that runs on one machine may name neither: its tables then go to
    that machine's temporary folder.  On a cluster this is an error, because
    executors would not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return f"{tempfile.gettempdir()}/geostar-work"
    raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    app = spark.sparkContext.applicationId
    return f"{work_root(spark)}/geostar/{app}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files; otherwise these stay until the JVM collects its garbage."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write a DataFrame as Parquet; ``overwrite`` replaces the table as a whole."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    with shuffles_freed(df.sparkSession):
        w.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage there.

    The written table is durable in the shared folder, so a lost executor
    never forces the upstream stages to run again.
    """
    write_table(df, path)
    return spark.read.parquet(path)


def sql_select(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL over registered views, with named parameters (``:name``) bound safely."""
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def import_relation(spark: SparkSession, url: str, table: str, alias: str, *,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """Expose a table of a relational database under a local view name.

    With a numeric ``partition_column`` the read is split into
    ``num_partitions`` parallel range queries; without one the bounds are
    looked up first with a single small query.
    """
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in props.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            bounds = (
                spark.read.format("jdbc").option("url", url)
                .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
                .options(**props).load().first()
            )
            lower_bound = 0 if bounds["lo"] is None else int(bounds["lo"])
            upper_bound = 0 if bounds["hi"] is None else int(bounds["hi"])
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound + 1)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    df.createOrReplaceTempView(alias)
    return df
