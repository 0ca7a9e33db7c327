"""Raw hauls and the static mask to the assigned-points and tile-day tables.

``HaulWorkspace`` holds the intermediates most jobs share (annotated first lines, clean points, the
tile grid, the reference latitude, the assignment) and computes each at most once. Reused frames are
materialised: written to the session's checkpoint folder when one is configured, else persisted.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.operators import cleaning, extract, nearest
from seatile.operators.grid import TileGrid
from seatile.session import materialize
from seatile.sources.tables import Tables


class HaulWorkspace:
    """Shared, lazily computed intermediates of the haul-to-tile pipeline for one tables folder."""

    def __init__(self, tables: Tables, sea_value: int = 1, grid: TileGrid | None = None):
        self.tables = tables
        self.sea_value = sea_value
        if grid is not None:
            self.__dict__["grid"] = grid

    @property
    def spark(self):
        return self.tables.spark

    def release(self) -> None:
        """Unpersist the haul intermediates computed so far (the grid is left alone)."""
        for name in ("annotated", "points", "assigned", "tile_days"):
            frame = self.__dict__.pop(name, None)
            if frame is not None:
                frame.unpersist()

    @cached_property
    def annotated(self) -> DataFrame:
        """First line of each haul id with decoded fields and its cleaning reason.

        Left lazy: the clean points, which most jobs use, are written once; reports that need the
        other first lines recompute them from the log.
        """
        return cleaning.annotate_first_lines(self.tables.haul_records, self.tables.haul_fixes)

    @cached_property
    def points(self) -> DataFrame:
        """Clean points ``haul_id, date, lon, lat, depth`` (plus ``vessel_code``)."""
        return materialize(cleaning.clean_points(self.annotated, extra=("vessel_code",)))

    @cached_property
    def grid(self) -> TileGrid:
        return TileGrid.build(self.tables.grid_cells, self.tables.layer_attrs, sea_value=self.sea_value)

    @cached_property
    def lat0(self) -> float:
        """Exact median of the clean points' latitudes."""
        value = nearest.exact_median(self.points, "lat")
        if value is None:
            raise ValueError("no clean points to take a reference latitude from")
        return value

    def assign(self, lat0: float | None = None, tolerance: float | None = None) -> DataFrame:
        """Clean points with ``tile_id``, ``d2`` and the tile's indices and centre."""
        lat0 = self.lat0 if lat0 is None else lat0
        return nearest.nearest_tile(self.points, self.grid, lat0, tolerance=tolerance)

    @cached_property
    def assigned(self) -> DataFrame:
        """The assignment with the default reference latitude and no tolerance, with ``day``."""
        return materialize(extract.with_day(self.assign()))

    @cached_property
    def tile_days(self) -> DataFrame:
        return materialize(extract.tile_days(self.assigned))

    def unreal_days(self) -> DataFrame:
        """Clean points whose dd/MM/yyyy day does not exist."""
        return self.assigned.filter(F.col("day").isNull()).select("haul_id", "date")

    @cached_property
    def half_width(self) -> float:
        """Request half-width: an eighth of the grid's longitude spacing."""
        return self.grid.lon_spacing() / 8.0

    def requests(self) -> DataFrame:
        """Extraction requests for every tile-day: small box, depth range and UTC day."""
        return extract.requests_from_tile_days(self.tile_days, self.half_width)


def assigned_table(ws: HaulWorkspace) -> DataFrame:
    """The assigned-hauls table: point columns, tile id and the tile centre."""
    return ws.assigned.select(
        "haul_id", "date", "lon", "lat", "depth", "tile_id", "tile_lon_center", "tile_lat_center"
    )


def tile_days_table(ws: HaulWorkspace) -> DataFrame:
    return ws.tile_days.select("tile_id", "tile_lon_center", "tile_lat_center", "time", "deepest_depth")


def build_tile_tables(ws: HaulWorkspace, out_dir: str | None = None) -> DataFrame:
    """Assign every clean haul its nearest sea tile and reduce to tile-days.

    With ``out_dir``, writes ``assigned``, ``tile_days`` and ``unreal_days`` (points whose day does
    not exist) as new Parquet tables under it. Fails when the grid has no sea tile.
    """
    ws.grid.require_sea()
    result = tile_days_table(ws)
    if out_dir:
        base = out_dir.rstrip("/")
        assigned_table(ws).write.parquet(f"{base}/assigned")
        result.write.parquet(f"{base}/tile_days")
        ws.unreal_days().write.parquet(f"{base}/unreal_days")
    return result
