"""Tile numbering, sea masks and the exact nearest-tile join on hand-worked and random grids."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from seatile.functions.metric import rounded
from seatile.operators import grid as gridops
from seatile.operators import nearest
from seatile.operators.grid import GridError, TileGrid


def make_grid(spark, lons, lats, sea):
    rows = [
        (j, i, float(lon), float(lat), 1.0 if (j, i) in sea else 2.0)
        for j, lat in enumerate(lats)
        for i, lon in enumerate(lons)
    ]
    cells = spark.createDataFrame(rows, "j int, i int, lon double, lat double, mask double")
    return TileGrid.build(cells)


def assign(spark, grid, points, lat0, tolerance=None):
    df = spark.createDataFrame(
        [(k, float(x), float(y)) for k, (x, y) in enumerate(points)], "haul_id long, lon double, lat double"
    )
    out = nearest.nearest_tile(df, grid, lat0, tolerance=tolerance).collect()
    return [r.tile_id for r in sorted(out, key=lambda r: r.haul_id)]


def tiles_mean(grid):
    return grid.tiles.agg({"tile_lat": "avg"}).first()[0]


def test_catalog_numbers_sea_cells_row_major(spark):
    # Two rows of four cells: sea, sea, land, sea / land, sea, sea, land.
    sea = {(0, 0), (0, 1), (0, 3), (1, 1), (1, 2)}
    g = make_grid(spark, [-12.0, -11.5, -11.0, -10.5], [42.0, 42.5], sea)
    got = sorted((r.tile_id, r.j, r.i) for r in g.tiles.collect())
    assert got == [(0, 0, 0), (1, 0, 1), (2, 0, 3), (3, 1, 1), (4, 1, 2)]


def test_points_go_to_the_cell_they_lie_in_and_beyond_the_edge_to_the_last(spark):
    g = make_grid(spark, [-12.0, -11.5, -11.0], [42.0, 42.5], {(j, i) for j in range(2) for i in range(3)})
    points = [(-11.6, 42.1), (-11.3, 42.4), (-11.1, 42.3), (-30.0, 41.0), (-10.0, 50.0)]
    assert assign(spark, g, points, 42.25) == [1, 4, 5, 0, 5]


def test_cosine_scaling_changes_the_winner(spark):
    # Sea 0.6 degrees east and 0.4 north of the point. At 70 degrees a degree of longitude is worth 0.34,
    # so the eastern cell (0.21) beats the northern one, which would win in plain degrees.
    g = make_grid(spark, [20.0, 20.6], [70.0, 70.4], {(0, 1), (1, 0)})
    assert assign(spark, g, [(20.0, 70.0)], 70.0) == [0]
    assert assign(spark, g, [(20.0, 70.0)], 0.0) == [1]


def test_points_far_outside_the_grid_get_a_tile(spark):
    g = make_grid(spark, [-12.0, -11.5, -11.0], [42.0, 42.5], {(0, 0), (1, 2)})
    points = [(-11.5, 1e55), (1e40, 42.0), (-11.5, -3e7), (-11.9, 42.0)]
    assert None not in (found := assign(spark, g, points, 42.0)) and len(found) == len(points)
    assert found[2:] == [0, 0]


@pytest.mark.parametrize("n", [1, 2, 9, 30_001, 60_000])
def test_median_of_many_and_few_values(spark, n):
    df = spark.range(n).selectExpr(f"cast(pow(id * 7919 % {n}, 2) as double) as v")
    values = sorted(r.v for r in df.collect())
    assert nearest.exact_median(df.selectExpr("v").union(spark.sql("select double('NaN')")), "v") == (values[(n - 1) // 2] + values[n // 2]) / 2


def test_ties_go_to_the_lowest_tile_id(spark):
    g = make_grid(spark, [0, 1], [0, 1], {(0, 0), (0, 1), (1, 0), (1, 1)})
    assert assign(spark, g, [(0.5, 0.5), (0.5, 0.0), (1.0, 0.5)], 0.0) == [0, 0, 1]


def test_tolerance_is_inclusive(spark):
    g = make_grid(spark, [0.0, 1.0], [0.0, 1.0], {(0, 0)})
    got = assign(spark, g, [(0.0, 0.25), (0.0, 0.2500001)], 0.0, tolerance=0.25)
    assert got == [0, -1]


def test_no_sea_fails(spark):
    g = make_grid(spark, [0, 1], [0, 1], set())
    with pytest.raises(GridError):
        assign(spark, g, [(0.0, 0.0)], 0.0)


def brute_force(lons, lats, sea, points, lat0):
    c = math.cos(math.radians(lat0))
    tiles = [(tid, lons[i], lats[j]) for tid, (j, i) in enumerate(sorted(sea))]
    out = []
    for x, y in points:
        best = min(tiles, key=lambda t: ((c * x - c * t[1]) ** 2 + (y - t[2]) ** 2, t[0]))
        out.append(best[0])
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_masks_match_exhaustive_search(spark, seed):
    rnd = random.Random(seed)
    nx, ny = rnd.randint(5, 9), rnd.randint(5, 9)
    lons = sorted(rnd.uniform(-10, 0) for _ in range(nx))
    lats = sorted(rnd.uniform(35, 45) for _ in range(ny))
    if seed == 3:
        lats = lats[::-1]  # a descending latitude axis
    sea = {(j, i) for j in range(ny) for i in range(nx) if rnd.random() < 0.35} or {(0, 0)}
    # Points inside, near and far outside the grid, including exact cell centres.
    points = [(rnd.uniform(-14, 4), rnd.uniform(31, 49)) for _ in range(60)]
    points += [(lons[i], lats[j]) for j, i in list(sea)[:5]]
    g = make_grid(spark, lons, lats, sea)
    lat0 = 40.0
    # Tile ids follow (j, i) order over the table's own indices.
    assert assign(spark, g, points, lat0) == brute_force(lons, lats, sea, points, lat0)


def test_bitwise_mask_ignores_fill_and_missing(spark):
    cells = spark.createDataFrame(
        [(0, 0, 0.0, 0.0, 1.0), (0, 1, 1.0, 0.0, 2.0), (0, 2, 2.0, 0.0, -127.0), (0, 3, 3.0, 0.0, None),
         (0, 4, 4.0, 0.0, float("nan")), (0, 5, 5.0, 0.0, 9.0)],
        "j int, i int, lon double, lat double, mask double",
    )
    attrs = spark.createDataFrame([("static.nc", "mask", "1 = sea", -127.0)],
                                  "source_file string, variable string, long_name string, fill_value double")
    got = {r.i: r.is_sea for r in gridops.sea_mask_bitwise(cells, attrs, sea_value=1).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False, 5: True}
    with pytest.raises(GridError):
        gridops.sea_mask_bitwise(cells, attrs, sea_value=0)


def test_categorical_mask_reads_class_from_long_name(spark):
    cells = spark.createDataFrame(
        [(0, 0, 0.0, 0.0, 1.0), (0, 1, 1.0, 0.0, 0.0), (0, 2, 2.0, 0.0, None)],
        "j int, i int, lon double, lat double, mask double",
    )
    attrs = spark.createDataFrame([("static.nc", "mask", "Land-sea mask: 0 = land ; 1 = SEA", None)],
                                  "source_file string, variable string, long_name string, fill_value double")
    got = {r.i: r.is_sea for r in gridops.sea_mask_categorical(cells, attrs).collect()}
    assert got == {0: True, 1: False, 2: False}
    no_name = attrs.limit(0)
    with pytest.raises(GridError):
        gridops.sea_mask_categorical(cells, no_name)


@pytest.mark.parametrize("seed", [4, 5])
def test_nearest_tile_by_band_matches_exhaustive_search(spark, seed):
    rnd = random.Random(seed)
    lons, lats = [-20 + 1.5 * k for k in range(12)], [30 + 3.5 * k for k in range(12)]
    sea = {(j, i) for j in range(12) for i in range(12) if rnd.random() < 0.2} | {(3, 3)}
    points = [(k, rnd.uniform(-25, 2), rnd.uniform(25, 78)) for k in range(80)]
    # Tall regions that overlap, one that holds nothing and one that can't be used.
    boxes = [(1, -22.0, 28.0, -5.0, 76.0), (2, -15.0, 35.0, 0.0, 70.0), (3, 50.0, 0.0, 60.0, 10.0), (4, 0.0, 9.0, -5.0, 80.0)]
    found = nearest.nearest_tile_by_band(
        spark.createDataFrame(points, "haul_id long, lon double, lat double"), make_grid(spark, lons, lats, sea),
        spark.createDataFrame(boxes, "box_id long, min_lon double, min_lat double, max_lon double, max_lat double"), n_bands=3,
    )
    expected = {}
    for box, west, south, east, north in boxes:
        inside = [p for p in points if west <= p[1] <= east and south <= p[2] <= north]
        band = {p[0]: min(2, int((p[2] - south) / ((north - south) / 3))) for p in inside}
        for haul, lon, lat in inside:
            others = [p[2] for p in inside if band[p[0]] == band[haul]]
            lat0 = sum(others) / len(others)
            tile = brute_force(lons, lats, sea, [(lon, lat)], lat0)[0]
            expected[box, haul] = (band[haul], pytest.approx(lat0), tile)
    assert {(r.box_id, r.haul_id): (r.band, r.lat0, r.tile_id) for r in found.collect()} == expected


def test_overlapping_boxes_store_no_row_per_box(spark, monkeypatch):
    stored, keep = [], nearest.keep

    def counted(df):
        kept = keep(df)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(nearest, "keep", counted)
    grid = make_grid(spark, [float(k) for k in range(6)], [40.0 + k for k in range(6)], {(j, i) for j in range(6) for i in range(4)})
    points = spark.range(300).selectExpr("id as haul_id", "id % 60 / 10d as lon", "40 + id % 50 / 10d as lat")
    boxes = spark.range(100).selectExpr("id as box_id", "-1d as min_lon", "39d as min_lat", "7d as max_lon", "46d as max_lat")
    assert nearest.nearest_tile_by_band(points, grid, boxes).count() == 300 * 100
    # Of points halfway between two cells, a row per box may be stored.
    assert sum(stored) < 300 * 100


def test_rounding_takes_halves_up_like_round(spark):
    values = [(0.125,), (0.135,), (2.675,), (1.005,), (0.0,), (123.456,), (7.0049999,)]
    rows = spark.createDataFrame(values, "v double").select(rounded(F.col("v"), 2).alias("a"), F.round("v", 2).alias("b")).collect()
    assert [r.a for r in rows] == [r.b for r in rows]


def test_rows_on_a_global_grid_are_not_shuffled_to_find_their_tile(spark):
    """Nine million made-up cells of a twelfth of a degree, seven of sea and seven of land in turn."""
    n_lon, n_lat = 4320, 2160
    cells = spark.range(n_lon * n_lat, numPartitions=16).selectExpr(
        f"cast(id div {n_lon} as int) as j", f"cast(id % {n_lon} as int) as i",
        f"(id % {n_lon}) / 12d - 180 as lon", f"(id div {n_lon}) / 12d - 90 as lat", "id div 7 % 2 + 1d as mask",
    )
    grid = TileGrid.build(cells)
    assert grid.n_tiles == n_lon * n_lat // 14 * 7 + min(n_lon * n_lat % 14, 7)
    rows = spark.createDataFrame([(0, 0), (0, 6), (0, 7), (0, 14), (2159, 4319)], "j int, i int")
    found = grid.on_tiles(rows)
    first = {(r.j, r.i): r.tile_id for r in grid.with_tile_id(rows).collect()}
    assert [first[0, i] for i in (0, 6, 7, 14)] == [0, 6, None, 7]
    points = spark.createDataFrame([(1, -179.9, -89.9), (2, 10.0, 10.0)], "haul_id long, lon double, lat double")
    for frame in (found, nearest.nearest_tile(points, grid, 45.0)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan.split("BroadcastExchange")[0]
