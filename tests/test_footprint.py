"""Fishing pressure on a small made-up grid whose second row of latitudes is land."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from seatile.operators.footprint import AxisCuts, fishing_footprint
from seatile.operators.grid import TileGrid, axis

TOWS = "haul_id bigint, vessel_code string, day date, lon0 double, lat0 double, lon1 double, lat1 double, state string"
MAY = dt.date(2022, 5, 3)


def grid_with(spark, lats):
    cells = [(j, i, float(i), lat, 2.0 if lat == 1.0 else 1.0) for j, lat in enumerate(lats) for i in range(4)]
    return TileGrid.build(spark.createDataFrame(cells, "j int, i int, lon double, lat double, mask double"))


@pytest.mark.parametrize("lats", [[0.0, 1.0, 2.0], [2.0, 1.0, 0.0]])
def test_tows_are_cut_at_the_edges_of_cells(spark, lats):
    tows = [
        (1, "A", MAY, 0.0, 0.0, 2.0, 0.0, "usable"),      # half of cell 0, all of 1, half of 2
        (2, "A", MAY, 2.0, 0.0, 0.0, 0.0, "usable"),      # the same back
        (3, None, MAY, 0.5, -0.25, 0.5, 0.25, "usable"),  # along the edge of cells 0 and 1
        (4, "B", MAY, 3.0, 2.0, 9.0, 2.0, "usable"),      # leaves the grid at 3.5
        (5, "B", MAY, 3.0, 1.0, 3.0, 1.0, "usable"),      # does not move
        (6, "B", MAY, 0.0, 0.0, 3.0, 0.0, "bad_end"),
        (7, "C", MAY.replace(month=6), 0.0, 0.5, 1.0, 0.5, "usable"),  # along the edge of two rows
    ]
    rows = fishing_footprint(spark.createDataFrame(tows, TOWS), grid_with(spark, lats)).collect()
    found = {(lats[r.j], r.i, r.period): (r.km, r.n_tows, r.n_vessels) for r in rows}
    km, slanted = 111.32, 111.32 * math.cos(math.radians(0.5))
    upper = max(0, 1, key=lambda k: lats.index(float(k)))
    expected = {
        (0.0, 0, "2022-05"): (km, 2, 1), (0.0, 1, "2022-05"): (2.5 * km, 3, 1), (0.0, 2, "2022-05"): (km, 2, 1),
        (2.0, 3, "2022-05"): (0.5 * 111.32 * math.cos(math.radians(2.0)), 1, 1),
        (upper, 0, "2022-06"): (slanted / 2, 1, 1), (upper, 1, "2022-06"): (slanted / 2, 1, 1),
    }
    assert found.keys() == expected.keys()
    for key, (length, n_tows, n_vessels) in expected.items():
        assert math.isclose(found[key][0], length, rel_tol=1e-9) and found[key][1:] == (n_tows, n_vessels)
    assert all((r.tile_id == -1) == (lats[r.j] == 1.0) for r in rows)


def test_cuts_of_an_uneven_axis(spark):
    centres = [0.0, 1.0, 1.5, 4.0, 20.0]
    cuts = AxisCuts(axis(spark.createDataFrame(list(enumerate(centres)), "i int, lon double"), "i", "lon"))
    edges = [-0.5, 0.5, 1.25, 2.75, 12.0, 28.0]
    values = sorted([*edges, *centres, -3.0, 11.9, 30.0])
    pairs = spark.createDataFrame([(a, b) for a in values for b in values], "a double, b double")
    for r in pairs.select("a", "b", cuts.crossed(F.col("a"), F.col("b")).alias("cut"), cuts.index_of(F.col("a")).alias("idx")).collect():
        assert sorted(r.cut) == [e for e in edges if min(r.a, r.b) < e < max(r.a, r.b)]
        holding = [k for k in range(5) if edges[k] <= r.a <= edges[k + 1]]
        assert r.idx == (max(holding) if holding else None)
