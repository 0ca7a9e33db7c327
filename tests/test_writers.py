"""Writers: resumable extraction, top-ups, per-tile series, monthly exports and failure checks."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from seatile.operators import cube as cube_ops
from seatile.plans import conditions, monthly, product, requests
from seatile.plans.tile_tables import HaulWorkspace, build_tile_tables
from seatile.session import checkpoint_dir, materialize, stage_tables
from seatile.sources.daycube import DAY, on_days, read_day_cube, write_day_cube
from seatile.sources.tables import Tables


@pytest.fixture()
def ws(spark, small_tables):
    return HaulWorkspace(Tables(spark, small_tables))


def test_extraction_resumes_without_repeating(spark, ws, tmp_path):
    t = ws.tables
    out, log = str(tmp_path / "product"), str(tmp_path / "log")
    first = product.run_extract_product(ws, t.ocean_cube, t.extract_log, out, log)
    assert first == product.extract_product(ws, t.ocean_cube, t.extract_log).count()
    stored = spark.read.parquet(out)
    assert stored.count() == first and "bbox_id" in stored.columns
    assert product.run_extract_product(ws, t.ocean_cube, t.extract_log, out, log) == 0
    assert spark.read.parquet(out).count() == first
    logged = spark.read.parquet(log)
    assert logged.filter(F.col("status") != "ok").count() == 0


def test_top_up_appends_only_deeper_levels(spark, ws, tmp_path):
    t = ws.tables
    out, log = str(tmp_path / "product"), str(tmp_path / "log")
    expected = requests.extract_top_up(ws, t.region_boxes, t.ocean_cube, t.extract_log).count()
    assert requests.run_top_up(ws, t.region_boxes, t.ocean_cube, t.extract_log, out, log) == expected
    if expected:
        assert spark.read.parquet(out).count() == expected


def test_rows_of_a_run_without_a_log_are_not_read(spark, ws, tmp_path):
    t, out = ws.tables, str(tmp_path / "product")
    first = product.run_extract_product(ws, t.ocean_cube, t.extract_log, out, str(tmp_path / "lost"))
    log = str(tmp_path / "log")
    assert product.run_extract_product(ws, t.ocean_cube, t.extract_log, out, log) == first
    stored = product.stored_product(spark, out, log)
    assert stored.count() == stored.distinct().count() == first
    assert product.run_extract_product(ws, t.ocean_cube, t.extract_log, out, log) == 0
    assert product.stored_product(spark, out, log).count() == first
    assert spark.read.parquet(log).agg(F.sum("n_rows")).first()[0] >= first


def test_deeper_requests_add_only_deeper_levels(spark, ws, tmp_path):
    t, out, log = ws.tables, str(tmp_path / "product"), str(tmp_path / "log")
    nothing = t.extract_log.limit(0)
    days = ws.tile_days
    ws.__dict__["tile_days"] = days.withColumn("deepest_depth", F.lit(20.0))
    shallow = product.run_extract_product(ws, t.ocean_cube, nothing, out, log)
    ws.__dict__["tile_days"] = days.withColumn("deepest_depth", F.lit(200.0))
    deeper = product.run_extract_product(ws, t.ocean_cube, nothing, out, log)
    stored = product.stored_product(spark, out, log)
    assert shallow and deeper and stored.distinct().count() == stored.count() == shallow + deeper
    assert stored.count() == product.extract_product(ws, t.ocean_cube, nothing).count()


def test_stage_tables_belong_to_the_block_that_wrote_them(spark):
    folder = checkpoint_dir(spark)
    if not folder:
        pytest.skip("spark.checkpoint.dir is not set")
    folder = Path(folder.removeprefix("file:"))
    before = set(folder.glob("stage-*"))
    kept = materialize(spark.range(3))
    with stage_tables(spark):
        materialize(spark.range(4))
        with stage_tables(spark):
            assert materialize(spark.range(5)).count() == 5
            assert len(set(folder.glob("stage-*")) - before) == 3
        assert len(set(folder.glob("stage-*")) - before) == 2
    assert len(set(folder.glob("stage-*")) - before) == 1 and kept.count() == 3


def test_topped_up_requests_do_not_come_back(spark, ws, tmp_path):
    t, log = ws.tables, str(tmp_path / "log")
    requests.run_top_up(ws, t.region_boxes, t.ocean_cube, t.extract_log, str(tmp_path / "product"), log)
    full = t.extract_log.unionByName(spark.read.parquet(log), allowMissingColumns=True)
    left = requests.pending_requests(ws, t.region_boxes, full).filter(F.col("stored_z_max").isNotNull())
    assert left.count() == 0


def test_headers_of_any_length_are_read(spark, tmp_path):
    folder = tmp_path / "bbox_00" / "csv" / "all"
    folder.mkdir(parents=True)
    names = [f"a_rather_long_column_name_{k}" for k in range(400)]
    (folder / "00012.csv").write_text(",".join(names) + "\n" + ",".join(map(str, range(400))) + "\n")
    merged = product.amalgamate_tiles(spark, str(tmp_path)).first()
    assert (merged.tile_id, merged[names[399]]) == (12, "399")


def test_export_without_sea_rows_fails(ws):
    with pytest.raises(ValueError):
        monthly.period_export(ws.grid, ws.tables.ocean_cube.limit(0), ws.tables.grid_cells, check=False)


def test_tile_series_skip_finished_tiles(spark, ws, tmp_path):
    rows = product.extract_product(ws, ws.tables.ocean_cube, ws.tables.extract_log)
    out = str(tmp_path / "series")
    written = product.write_tile_series(rows, out).count()
    assert written == rows.count()
    assert product.write_tile_series(rows, out).count() == 0
    assert spark.read.parquet(out).count() == written


def test_monthly_export_replaces_only_written_months(spark, ws, tmp_path):
    frames = monthly.period_export(ws.grid, ws.tables.ocean_cube, ws.tables.grid_cells)
    out = str(tmp_path / "monthly")
    n = monthly.write_period_export(frames, out)
    periods = [r.period for r in frames.select("period").distinct().collect()]
    one = sorted(periods)[0]
    monthly.write_period_export(frames.filter(F.col("period") == one), out)
    assert spark.read.parquet(out).count() == n
    with pytest.raises(ValueError):
        monthly.write_period_export(frames.limit(0), out)


def test_stored_months_are_united_only_with_equal_columns(spark, tmp_path):
    folder = tmp_path / "monthly"
    months = {"2021-01": ["time", "thetao", "so"], "2021-02": ["time", "thetao", "so"], "2021-03": ["time", "so", "thetao"]}
    for k, (period, columns) in enumerate(months.items()):
        rows = spark.createDataFrame([(k, 10.0, 35.0), (k, 11.0, 36.0)], "time long, thetao double, so double")
        if period == "2021-03":
            assert sorted(tuple(r) for r in monthly.concat_periods(spark, str(folder)).collect()) == [
                ("2021-01", 0, 10.0, 35.0), ("2021-01", 0, 11.0, 36.0), ("2021-02", 1, 10.0, 35.0), ("2021-02", 1, 11.0, 36.0)
            ]
        rows.select(*columns).write.parquet(str(folder / f"period={period}"))
    with pytest.raises(ValueError, match="2021-03"):
        monthly.concat_periods(spark, str(folder))
    (tmp_path / "none").mkdir()
    with pytest.raises(ValueError):
        monthly.concat_periods(spark, str(tmp_path / "none"))


def test_cube_stored_by_day_is_read_on_the_wanted_days_only(spark, ws, tmp_path):
    cube, folder = ws.tables.ocean_cube, str(tmp_path / "cube")
    write_day_cube(cube, folder)
    stored = read_day_cube(spark, folder)
    days = sorted({r.time.date() for r in cube.select("time").distinct().collect()})
    two = on_days(stored, [days[0], days[-1]])
    files = {r[0] for r in two.select("_metadata.file_path").distinct().collect()}
    assert {f.split(f"{DAY}=")[1][:10] for f in files} == {str(days[0]), str(days[-1])}
    plan = two._jdf.queryExecution().executedPlan().toString()
    assert f"{DAY}" in plan.split("PartitionFilters:")[1].split("PushedFilters:")[0]
    # The extraction gives the same rows from either cube.
    expected = conditions.tile_day_conditions(ws, cube)
    assert sorted(conditions.tile_day_conditions(ws, stored).collect()) == sorted(expected.collect())


def test_grid_mismatch_fails_the_export(spark, ws):
    moved = ws.tables.ocean_cube.withColumn(
        "lon", F.when(F.col("i") == 0, F.col("lon") + 3).otherwise(F.col("lon"))
    )
    with pytest.raises(monthly.GridMismatchError):
        monthly.period_export(ws.grid, moved, ws.tables.grid_cells)


def test_conflicting_copies_fail_the_dedupe(spark):
    rows = [(dt.datetime(2021, 1, 1), 0, 0.5, 0, 0, 1.0, 2.0, 10.0, 35.0, "a.nc"),
            (dt.datetime(2021, 1, 1), 0, 0.5, 0, 0, 1.0, 2.0, 11.0, 35.0, "a.nc")]
    cube = spark.createDataFrame(
        rows, "time timestamp, depth_idx bigint, depth double, j int, i int, lon double, lat double, "
              "thetao float, so float, source_file string")
    with pytest.raises(Exception):
        cube_ops.cube_dedupe(cube).select("time").count()
    assert cube_ops.cube_dedupe(cube.limit(1).unionByName(cube.limit(1))).count() == 1


def test_build_writes_its_tables(spark, ws, tmp_path):
    out = str(tmp_path / "tiles")
    result = build_tile_tables(ws, out)
    assert spark.read.parquet(f"{out}/tile_days").count() == result.count()
    assert spark.read.parquet(f"{out}/assigned").count() == ws.points.count()
    assert spark.read.parquet(f"{out}/unreal_days").count() == ws.unreal_days().count()
