"""Maintaining the snap-variant fact table while trip files keep arriving.

``taxi_services`` files appended to a folder are read as a stream; stands and
parishes are static.  The stream cleans the trips and drops copies of a trip
id, whose state lives in the checkpoint, so copies count once across batches.
Each batch of new trips is then located exactly like the batch load, with
layers of any size, and summed to facts.

The sink writes what each batch adds to the facts to ``changes/batch=<id>``
with an overwrite of that folder only, so replaying a batch after a failure
rewrites the same rows.  The current fact table is the sum of all additions
(:func:`current_facts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geostar.functions import time as TM
from geostar.plans.cleaning import TRIP_COLUMNS, delete_where, is_near, is_short
from geostar.plans.warehouse import place_endpoints, slot_columns

TRIP_SCHEMA = (
    "id bigint, initial_ts bigint, final_ts bigint, taxi_id int, "
    "initial_point struct<x: double, y: double>, final_point struct<x: double, y: double>"
)

FACT_KEYS = ["n_licenca", "hora", "dia", "mes", "origin_freguesia", "origin_concelho", "origin_stand_id",
             "dest_freguesia", "dest_concelho", "dest_stand_id"]


def new_trips(trips: DataFrame) -> DataFrame:
    """Cleaned trips of the stream, each id once."""
    return delete_where(delete_where(trips.select(*TRIP_COLUMNS), is_short()), is_near()).dropDuplicates(["id"])


def facts_of(trips: DataFrame, stands: DataFrame, parishes: DataFrame) -> DataFrame:
    """Trips and seconds per fact key (natural keys) of cleaned trips."""
    placed = place_endpoints(trips, parishes, stands)
    keyed = placed.select(
        F.col("taxi_id").alias("n_licenca"), *slot_columns(),
        F.col("initial_freguesia").alias("origin_freguesia"), F.col("initial_concelho").alias("origin_concelho"),
        F.col("initial_stand_id").alias("origin_stand_id"),
        F.col("final_freguesia").alias("dest_freguesia"), F.col("final_concelho").alias("dest_concelho"),
        F.col("final_stand_id").alias("dest_stand_id"),
        TM.duration_seconds("initial_ts", "final_ts").alias("seconds"),
    )
    return keyed.groupBy(*FACT_KEYS).agg(F.count(F.lit(1)).alias("trips"), F.sum("seconds").alias("seconds"))


def start_fact_stream(spark: SparkSession, source_dir: str, stands: DataFrame, parishes: DataFrame,
                      out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume, from ``checkpoint_dir``) the fact stream over ``source_dir``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running on new files.  A batch takes files up to one of
    the two limits; each batch has a fixed cost, so where trips arrive in many
    small files a limit in bytes needs fewer batches.
    """
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        facts_of(batch, stands, parishes).write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")
        batch.unpersist()

    writer = (
        new_trips(reader.parquet(source_dir)).writeStream.outputMode("append")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact table now: for each key, the sum of what all batches added."""
    return spark.read.parquet(f"{out_dir}/changes").groupBy(*FACT_KEYS).agg(
        TM.whole_minutes(F.sum("seconds")).alias("tempo_total"), F.sum("trips").cast("int").alias("n_viagens")
    )
