"""Gridded-file ingest, per-tile CSV merge, requests, tile-days and the incremental stream."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatile.operators import extract
from seatile.plans.product import amalgamate_tiles
from seatile.plans.tile_tables import HaulWorkspace, tile_days_table
from seatile.sources.gridfiles import grid_ingest
from seatile.sources.tables import Tables, read_table
from seatile.streaming.tile_days import IncrementalTileDays, haul_line_schema


def test_grid_ingest_flattens_depth_and_surface_files(spark, tmp_path):
    times = np.array(["2021-01-05T00:00:00"], dtype="datetime64[us]")
    lat, lon, depth = np.array([40.0, 41.0]), np.array([-9.0, -8.0, -7.0]), np.array([0.5, 2.5])
    thetao = np.arange(12, dtype="float32").reshape(1, 2, 2, 3)
    thetao[0, 1, 1, 2] = np.nan
    np.savez(tmp_path / "cube_a.npz", time=times, lat=lat, lon=lon, depth=depth, thetao=thetao, so=thetao + 30)
    surface = tmp_path / "surface"
    surface.mkdir()
    np.savez(surface / "surf_a.npz", time=times, lat=lat, lon=lon, zos=np.ones((1, 2, 3), dtype="float32"))

    rows = grid_ingest(spark, str(tmp_path), ["thetao"], glob="cube_*.npz").collect()
    assert len(rows) == 12
    last = [r for r in rows if (r.depth_idx, r.j, r.i) == (1, 1, 2)][0]
    assert last.thetao is None and last.depth == 2.5 and last.lon == -7.0 and last.lat == 41.0
    assert last.time == dt.datetime(2021, 1, 5)

    surf = grid_ingest(spark, str(surface), ["zos"]).collect()
    assert len(surf) == 6 and {r.depth_idx for r in surf} == {-1} and {r.depth for r in surf} == {None}

    with pytest.raises(Exception):
        grid_ingest(spark, str(surface), ["thetao"]).collect()


def test_tile_csvs_merge_by_column_name(spark, tmp_path):
    folder = tmp_path / "bbox_00" / "csv" / "all"
    folder.mkdir(parents=True)
    (folder / "00146.csv").write_text("seq,time,depth,thetao\n1,2021-01-05 00:00:00,0.5,14.25\n")
    (folder / "tile_00325.csv").write_text("thetao,depth,time,seq\n13.5,2.5,2021-01-06 00:00:00,1\n")
    rows = sorted(amalgamate_tiles(spark, str(tmp_path)).collect(), key=lambda r: r.tile_id)
    assert [(r.tile_id, r.seq, r.depth, r.thetao) for r in rows] == [(146, 1, 0.5, 14.25), (325, 1, 2.5, 13.5)]


def test_tile_csvs_are_opened_by_tasks_only(spark, tmp_path, monkeypatch):
    folder = tmp_path / "bbox_00" / "csv" / "all"
    folder.mkdir(parents=True)
    (folder / "00007.csv").write_text('\ufeffseq, note\r\n1,"a, b"\r\n\r\n2,\r\n', newline="")
    (folder / "00008.csv").write_text("depth,seq\n0.5,3\n")
    (folder / "00009.csv").write_text("")
    (tmp_path / "00010.csv").write_text("seq\n4\n")
    # Opening files one by one on the driver takes hours for a fine grid.
    monkeypatch.setattr("seatile.sources.csvfiles.ThreadPoolExecutor", None)
    rows = amalgamate_tiles(spark, str(tmp_path)).select("tile_id", "seq", "depth", "note").collect()
    assert {tuple(r) for r in rows} == {(7, 1, None, "a, b"), (7, 2, None, None), (8, 3, 0.5, None)}


def test_request_window_and_padding(spark):
    td = spark.createDataFrame(
        [(146, dt.datetime(2021, 1, 5), 1.0, 40.0, 0.2)],
        "tile_id bigint, time timestamp, tile_lon_center double, tile_lat_center double, deepest_depth double",
    )
    r = extract.requests_from_tile_days(td, 0.125 / 8).first()
    assert r.tile_id_padded == "00146" and (r.z_min, r.z_max) == (0.6, 0.6)
    assert r.max_lon - r.lon == pytest.approx(0.015625) and str(r.day) == "2021-01-05"


def test_deepest_depth_spans_all_days(spark):
    assigned = spark.createDataFrame(
        [(7, dt.date(2021, 1, 1), 1.0, 40.0, 10.0), (7, dt.date(2021, 1, 2), 1.0, 40.0, 80.0)],
        "tile_id bigint, day date, tile_lon_center double, tile_lat_center double, depth double",
    )
    rows = extract.tile_days(assigned).collect()
    assert len(rows) == 2 and {r.deepest_depth for r in rows} == {80.0}


def test_stream_resumes_and_late_first_lines_win(spark, small_tables, tmp_path):
    lines = read_table(spark, small_tables, "haul_records")
    # A made-up line for an existing haul: it comes first in file order but arrives last, with a
    # different position, so it must replace the first line seen earlier.
    some = lines.filter(F.col("lon_inicio").isNotNull()).orderBy("row_no").limit(1)
    late = some.select(
        F.lit(-1).cast("bigint").alias("row_no"), "idlance", "vessel_code", "dia",
        F.lit("900000").alias("lon_inicio"), "lat_inicio", "lon_final", "lat_final", "profmax", "profmin",
        "loaded_at",
    )
    cut = lines.approxQuantile("row_no", [0.5], 0.0)[0]
    source = tmp_path / "lines"
    lines.filter(F.col("row_no") <= cut).write.parquet(str(source / "part1"))

    job = IncrementalTileDays(spark, small_tables, str(tmp_path / "state"))
    stream = spark.readStream.schema(haul_line_schema()).option("recursiveFileLookup", "true")
    job.start(stream.parquet(str(source))).awaitTermination()
    first_round = job.latest().count()
    assert first_round > 0

    lines.filter(F.col("row_no") > cut).unionByName(late).write.parquet(str(source / "part2"))
    restarted = IncrementalTileDays(spark, small_tables, str(tmp_path / "state"))
    restarted.start(stream.parquet(str(source))).awaitTermination()

    everything = lines.unionByName(late)
    expected = tile_days_table(HaulWorkspace(Tables(spark, small_tables, frames={"haul_records": everything})))
    assert sorted(restarted.latest().collect()) == sorted(expected.collect())
    first = restarted.first_lines().filter(F.col("idlance") == some.first().idlance).first()
    assert first.row_no == -1


def test_stream_over_several_micro_batches_reuses_its_grid(spark, small_tables, tmp_path):
    lines = read_table(spark, small_tables, "haul_records")
    source = tmp_path / "lines"
    lines.repartition(3).write.parquet(str(source))
    job = IncrementalTileDays(spark, small_tables, str(tmp_path / "state"))
    stream = spark.readStream.schema(haul_line_schema()).option("maxFilesPerTrigger", 1).parquet(str(source))
    job.start(stream).awaitTermination()
    expected = tile_days_table(HaulWorkspace(Tables(spark, small_tables)))
    assert sorted(job.latest().collect()) == sorted(expected.collect())
    assert spark.read.parquet(job.result_path).select("batch_id").distinct().count() >= 3


def test_stream_that_starts_with_bad_lines_keeps_running(spark, small_tables, tmp_path):
    lines = read_table(spark, small_tables, "haul_records")
    source, job = tmp_path / "lines", IncrementalTileDays(spark, small_tables, str(tmp_path / "state"))
    stream = spark.readStream.schema(haul_line_schema()).option("recursiveFileLookup", "true")
    # Made-up first delivery: no line has a day.
    lines.limit(20).withColumn("dia", F.lit("unknown")).write.parquet(str(source / "part1"))
    job.start(stream.parquet(str(source))).awaitTermination()
    assert job.latest().count() == 0
    lines.filter("row_no > 100").write.parquet(str(source / "part2"))
    job.start(stream.parquet(str(source))).awaitTermination()
    assert job.latest().count() > 0
    assert sorted(job.latest().collect()) == sorted(job.rebuild().collect())
    # Hauls well inside a sea tile keep it, so later batches don't search for them again.
    points = job.points(up_to_batch=10)
    assert 0 < points.filter("tile_id IS NULL").count() < points.count()


def test_stream_keeps_replaced_hauls_in_logs_and_nothing_in_memory(spark, small_tables, tmp_path):
    lines, source = read_table(spark, small_tables, "haul_records").limit(60).localCheckpoint(), str(tmp_path / "lines")
    # Made-up deliveries: all lines, the same lines again, then each haul's earlier line with another depth.
    earlier = lines.withColumn("row_no", F.col("row_no") - 1_000_000).withColumn("profmax", F.lit(5000.0))
    later = lines.withColumn("row_no", F.col("row_no") + 1_000_000).withColumn("profmax", F.lit(9000.0))
    job = IncrementalTileDays(spark, small_tables, str(tmp_path / "state"))
    for delivery in (lines, lines, earlier, later):
        delivery.write.mode("append").parquet(source)
        job.start(spark.readStream.schema(haul_line_schema()).parquet(source)).awaitTermination()
        assert sorted(job.latest().collect()) == sorted(job.rebuild().collect())
    assert {r.deepest_depth for r in job.latest().collect()} == {5000.0}
    # A state store would hold every haul in the executors' memory.
    assert not (tmp_path / "state" / "checkpoint" / "state").exists()
