"""The stream of arriving trips against the batch load of the same trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import geostar.jobs as J
from geostar.operators import spatial_join as SJ
from geostar.sources.tables import scan_table
from geostar.streaming.fact_stream import current_facts, start_fact_stream


@pytest.mark.parametrize("rows", [SJ.BROADCAST_MAX_ROWS, 0])
def test_stream_gives_the_facts_of_the_batch_load(spark, sf001, tmp_path, monkeypatch, rows):
    """Copies of a trip arrive in several files; with no rows allowed, stands and parishes meet trips in shuffle joins."""
    batch = J.build_warehouse_snap(spark, sf001).collect()
    monkeypatch.setattr(SJ, "BROADCAST_MAX_ROWS", rows)
    trips = scan_table(spark, sf001, "taxi_services")
    stands, parishes = scan_table(spark, sf001, "taxi_stands"), scan_table(spark, sf001, "parishes")
    folders = [str(tmp_path / name) for name in ("incoming", "facts", "checkpoint")]
    for arrived in (F.col("id") % 3 > 0, F.col("id") % 3 < 2):
        trips.where(arrived).coalesce(1).write.mode("append").parquet(folders[0])
        start_fact_stream(spark, folders[0], stands, parishes, *folders[1:]).awaitTermination()
    assert sorted(current_facts(spark, folders[1]).collect(), key=repr) == sorted(batch, key=repr)


def test_many_small_files_make_one_batch(spark, sf001, tmp_path):
    """A limit in bytes, unlike one in files, keeps the number of batches from growing with the number of files."""
    stands, parishes = scan_table(spark, sf001, "taxi_stands"), scan_table(spark, sf001, "parishes")
    folders = [str(tmp_path / name) for name in ("incoming", "facts", "checkpoint")]
    scan_table(spark, sf001, "taxi_services").repartition(5).write.parquet(folders[0])
    start_fact_stream(spark, folders[0], stands, parishes, *folders[1:], max_bytes_per_trigger=1 << 30).awaitTermination()
    assert len(list((tmp_path / "facts" / "changes").glob("batch=*"))) == 1
