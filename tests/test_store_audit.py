"""Extraction log against stored files, and distances from usual values, worked out by hand."""

from __future__ import annotations

from datetime import date

from seatile import jobs
from seatile.operators.climatology import anomalies
from seatile.operators.extract import store_log_audit


def test_lost_empty_and_unlogged_tile_days(spark):
    log = [(1, 1, 5, " OK "), (1, 1, 5, "ok"), (2, 1, 5, "ok"), (3, 1, 5, "ok"), (4, 1, 0, "ok"), (5, 1, 5, "failed")]
    logged = spark.createDataFrame([(t, date(2022, 1, d), 9.0, n, s) for t, d, n, s in log],
                                   "tile_id bigint, day date, z_max double, n_rows bigint, status string")
    files = spark.createDataFrame([
        ("p/bbox_01/nc/00002/2022-01-01.nc", 0), ("q/nc/2/2022-01-01.nc", 0),
        ("p/nc/00003/2022-01-01.nc", 7), ("p/nc/00004/2022-01-01.nc", 8), ("q/nc/4/2022-01-01.nc", 0),
        ("p/nc/00005/2022-01-01.nc", 0), ("p/nc/00006/2022-02-30.nc", 8), ("p/nc/00006/2022-01-01.nc.tmp", 8),
    ], "path string, length bigint")
    day = date(2022, 1, 1)
    assert {tuple(r) for r in store_log_audit(logged, files).collect()} == {
        (1, day, "lost", 0, 0), (2, day, "empty", 2, 0), (4, day, "unlogged", 2, 8),
    }


def test_distances_without_spread_or_value(spark):
    rows = spark.sql("""
        SELECT id AS haul_id, id AS tile_id, TIMESTAMP '2022-03-05' AS time, 0L AS depth_idx, 0.5D AS depth,
               CAST(IF(id = 3, 'NaN', '14') AS FLOAT) AS thetao, 35F AS so FROM range(1, 5)""")
    usual = spark.sql("""
        SELECT id AS tile_id, 3 AS month, 0L AS depth_idx, 0.5D AS depth, 12D AS thetao_mean,
               IF(id = 2, 0D, 4D) AS thetao_std, 35D AS so_mean, CAST(NULL AS DOUBLE) AS so_std FROM range(1, 4)""")
    found = {r.haul_id: (r.thetao_diff, r.thetao_score, r.so_diff, r.so_score) for r in anomalies(rows, usual).collect()}
    assert found == {1: (2, 0.5, 0, None), 2: (2, None, 0, None), 3: (None, None, 0, None), 4: (None,) * 4}


def test_usual_values_are_found_without_moving_whole_cube_rows(spark, small_tables):
    usual = jobs.tile_day_climatology(spark, small_tables)
    assert "source_file" not in usual._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]
