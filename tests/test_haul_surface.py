"""Sea surface heights next to the water-column levels of hauls."""

from __future__ import annotations

from seatile.plans import conditions
from seatile.plans.tile_tables import HaulWorkspace
from seatile.sources.tables import Tables


def test_heights_join_levels_and_stand_alone_without_them(spark, small_tables):
    ws = HaulWorkspace(Tables(spark, small_tables))
    cube, surface = ws.tables.ocean_cube, ws.tables.ocean_surface
    rows = conditions.haul_surface_conditions(ws, cube, surface).collect()
    assert len({(r.haul_id, r.time, r.depth_idx) for r in rows}) == len(rows)
    levels = {(r.haul_id, r.time, r.depth_idx): r.thetao for r in conditions.haul_conditions(ws, cube).collect()}
    assert {(r.haul_id, r.time, r.depth_idx): r.thetao for r in rows if r.depth_idx >= 0} == levels
    # Worked out row by row: the haul's cell and day in the surface table.
    cell = {r.tile_id: (r.j, r.i) for r in ws.grid.tiles.collect()}
    height = {(r.j, r.i, r.time): r.zos for r in surface.collect()}
    for r in rows:
        assert r.zos == height.get((*cell[r.tile_id], r.time))
    days = {(j, i, d.date()) for j, i, d in height}
    hauls = [r for r in ws.assigned.select("haul_id", "tile_id", "day").collect() if r.tile_id >= 0 and r.day]
    expected = {r.haul_id for r in hauls if (*cell[r.tile_id], r.day) in days} | {h for h, _, _ in levels}
    assert {r.haul_id for r in rows} == expected
