"""The static grid: land-sea masks, the tile catalog, axes, cell rectangles and grid checks.

A tile is a sea cell. Tiles are numbered 0..K-1 in row-major ``(j, i)`` order over the whole grid, so
ids depend only on array position and never on later filters. The numbering is a bitmap of the sea with
running counts, one row per 64 cells: a tile's id is the number of sea cells before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatile.session import broadcast_if_small, keep
from seatile.sources.tables import require_columns

MASK_VARIABLE = "mask"
# Value of mask cells without data.
MISSING_CELL = -127.0
# "N = sea" inside a mask's long name, case ignored, blanks around '=' optional.
SEA_CLASS_PATTERN = r"(?i)([0-9]+)\s*=\s*sea"


class GridError(ValueError):
    """Raised for grids or masks a job cannot use."""


def mask_surface(cells: DataFrame) -> DataFrame:
    """The mask layer reduced to two dimensions: the first time and first level by position.

    Index columns ``time_idx`` and ``depth_idx`` are filtered to 0 when present; a table that already
    is the surface passes through. Latitude and longitude columns are required.
    """
    require_columns(cells.columns, ("lat", "lon"), "mask layer")
    out = cells
    for idx in ("time_idx", "depth_idx"):
        if idx in out.columns:
            out = out.filter(F.col(idx) == 0)
    return out.select("j", "i", "lon", "lat", "mask")


def mask_attribute(attrs: DataFrame | None, field: str, variable: str = MASK_VARIABLE):
    """One attribute of the mask variable from the attribute table (None when absent)."""
    if attrs is None:
        return None
    rows = (
        attrs.filter(F.col("variable") == variable)
        .filter(F.col(field).isNotNull())
        .orderBy("source_file")
        .select(field)
        .limit(1)
        .collect()
    )
    return rows[0][0] if rows else None


def _missing(mask):
    return mask.isNull() | F.isnan(mask) | (F.abs(mask) == F.lit(float("inf")))


def sea_bitwise(mask, sea_value: int, fill: float | None):
    """Sea when any bit of ``sea_value`` is set in the mask's integer part as 16-bit unsigned."""
    if sea_value is None or int(sea_value) <= 0:
        raise GridError("bitwise sea mask needs a positive sea_value")
    whole = mask - (mask % F.lit(1.0))
    as_uint16 = (((whole % F.lit(65536.0)) + F.lit(65536.0)) % F.lit(65536.0)).cast("long")
    bad = _missing(mask)
    if fill is not None:
        bad = bad | (mask == F.lit(float(fill)))
    return F.when(bad, F.lit(False)).otherwise(as_uint16.bitwiseAND(F.lit(int(sea_value) & 0xFFFF)) != 0)


def sea_mask_bitwise(cells: DataFrame, attrs: DataFrame | None = None, sea_value: int = 1) -> DataFrame:
    """Each grid cell with ``is_sea`` by bit test; missing, infinite and fill values are never sea."""
    fill = mask_attribute(attrs, "fill_value")
    return cells.select("j", "i", sea_bitwise(F.col("mask"), sea_value, fill).alias("is_sea"))


def sea_class_from_long_name(attrs: DataFrame | None):
    long_name = mask_attribute(attrs, "long_name")
    if long_name is None:
        return None
    import re

    m = re.search(r"([0-9]+)\s*=\s*sea", long_name, flags=re.IGNORECASE)
    return int(m.group(1)) if m else None


def sea_mask_categorical(cells: DataFrame, attrs: DataFrame | None = None, sea_value=None) -> DataFrame:
    """Each grid cell with ``is_sea`` when the mask equals the sea class.

    The class is ``sea_value`` when given, else N from the first 'N = sea' in the mask's long name.
    """
    cls = sea_value if sea_value is not None else sea_class_from_long_name(attrs)
    if cls is None:
        raise GridError("no sea class: pass sea_value or give the mask a long_name with 'N = sea'")
    mask = F.col("mask")
    is_sea = F.when(mask.isNull() | F.isnan(mask), F.lit(False)).otherwise(mask == F.lit(float(cls)))
    return cells.select("j", "i", is_sea.alias("is_sea"))


def sea_words(flags: DataFrame) -> DataFrame:
    """The sea cells of ``flags`` (``j, i, is_sea``) as a bitmap of 64 cells a row.

    ``bits`` has a bit set for every sea cell among the columns ``64 * word`` to ``64 * word + 63`` of row
    ``j``; ``before`` counts the sea cells of all earlier words. A cell's tile id is therefore ``before``
    plus the bits below its own.
    """
    column = F.col("i").cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), column.bitwiseAND(63).cast("int"))
    words = (
        flags.filter("is_sea").groupBy(F.col("j").cast("long").alias("row"), F.shiftright(column, 6).alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
    )
    earlier = Window.orderBy("row", "word").rowsBetween(Window.unboundedPreceding, -1)
    # One row per 64 cells: ordering them in one task is cheap for any grid.
    return words.withColumn("before", F.coalesce(F.sum(F.bit_count("bits").cast("long")).over(earlier), F.lit(0)))


def axis(cells: DataFrame, index_col: str, value_col: str) -> DataFrame:
    """One axis of a rectilinear grid: ``(idx, value)`` per index, failing on a curvilinear grid."""
    agg = cells.groupBy(index_col).agg(F.min(value_col).alias("_lo"), F.max(value_col).alias("_hi"))
    return agg.select(
        F.col(index_col).alias("idx"),
        F.when(
            F.col("_lo") == F.col("_hi"), F.col("_lo")
        ).otherwise(F.raise_error(F.lit(f"grid is not rectilinear along {value_col}"))).alias("value"),
    )


@dataclass
class TileGrid:
    """A grid with its sea flags and tile numbering, computed once and reused by the operators.

    ``cells``: every cell ``j, i, lon, lat, mask, is_sea, tile_id`` (``tile_id`` NULL off sea).
    ``tiles``: sea cells ``tile_id, j, i, tile_lon, tile_lat``. ``words`` is the sea bitmap that tile ids
    are looked up in: a few megabytes for a global grid of nine million cells, so rows with cell indices
    get their tile without being shuffled.
    """

    flags: DataFrame
    words: DataFrame
    n_words: int
    n_tiles: int

    @cached_property
    def lon_axis(self) -> DataFrame:
        """``idx, value`` of the longitude axis, written once on first use.

        An axis has one row per grid column, so a single partition always holds it.
        """
        return keep(axis(self.flags, "i", "lon").coalesce(1))

    @cached_property
    def lat_axis(self) -> DataFrame:
        """``idx, value`` of the latitude axis, written once on first use."""
        return keep(axis(self.flags, "j", "lat").coalesce(1))

    @classmethod
    def build(cls, cells: DataFrame, attrs: DataFrame | None = None, sea_value: int = 1,
              mode: str = "bitwise") -> "TileGrid":
        """The grid of ``cells``, whose ``mask`` tells sea by bit (``bitwise``) or by class.

        Mask layers mark missing cells by -127, also where no attribute declares a fill value.
        """
        require_columns(cells.columns, ("j", "i", "lon", "lat", "mask"), "grid")
        if mode == "bitwise":
            flag = sea_bitwise(F.col("mask"), sea_value, mask_attribute(attrs, "fill_value"))
        else:
            flags_df = sea_mask_categorical(cells, attrs, sea_value)
            cells = cells.join(flags_df, ["j", "i"])
            flag = F.col("is_sea")
        known = F.coalesce(F.col("mask") != MISSING_CELL, F.lit(False))
        flags = cells.select("j", "i", "lon", "lat", "mask", (flag & known).alias("is_sea"))
        words = keep(sea_words(flags))
        counts = words.agg(F.count("*").alias("words"), F.sum(F.bit_count("bits").cast("long")).alias("tiles")).first()
        return cls(flags=flags, words=words, n_words=counts["words"], n_tiles=counts["tiles"] or 0)

    def with_tile_id(self, rows: DataFrame, j: str = "j", i: str = "i", how: str = "left") -> DataFrame:
        """``rows`` with the ``tile_id`` of the cell at their indices, NULL off sea; ``how="inner"`` drops these."""
        column = F.col(i).cast("long")
        words = self.words.select(
            F.col("row").alias("_row"), F.col("word").alias("_word"), F.col("bits").alias("_bits"), F.col("before").alias("_before")
        )
        joined = rows.join(
            broadcast_if_small(words, rows=self.n_words),
            (F.col(j).cast("long") == F.col("_row")) & (F.shiftright(column, 6) == F.col("_word")), how,
        )
        from_own = F.call_function("shiftleft", F.lit(-1).cast("long"), column.bitwiseAND(63).cast("int"))
        is_sea = F.call_function("getbit", F.col("_bits"), column.bitwiseAND(63).cast("int")) == 1
        if how == "inner":
            joined = joined.filter(is_sea)
        tile_id = F.col("_before") + F.bit_count(F.col("_bits").bitwiseAND(F.bitwise_not(from_own)))
        return joined.withColumn("tile_id", F.when(is_sea, tile_id)).drop("_row", "_word", "_bits", "_before")

    def on_tiles(self, rows: DataFrame, j: str = "j", i: str = "i") -> DataFrame:
        """The ``rows`` on sea cells with ``tile_id`` and the tile's centre ``tile_lon, tile_lat``."""
        lon = F.broadcast(self.lon_axis.select(F.col("idx").alias("_i"), F.col("value").alias("tile_lon")))
        lat = F.broadcast(self.lat_axis.select(F.col("idx").alias("_j"), F.col("value").alias("tile_lat")))
        found = self.with_tile_id(rows, j, i, how="inner")
        return found.join(lon, F.col(i) == F.col("_i")).join(lat, F.col(j) == F.col("_j")).drop("_i", "_j")

    @cached_property
    def cells(self) -> DataFrame:
        return self.with_tile_id(self.flags)

    @cached_property
    def tiles(self) -> DataFrame:
        return self.with_tile_id(self.flags, how="inner").select(
            "tile_id", "j", "i", F.col("lon").alias("tile_lon"), F.col("lat").alias("tile_lat")
        )

    def axes(self) -> tuple[DataFrame, DataFrame]:
        """Both axes, built now if they were not built yet."""
        return self.lon_axis, self.lat_axis

    def require_sea(self) -> None:
        if self.n_tiles == 0:
            raise GridError("the grid has no sea tile")

    def lon_spacing(self) -> float:
        """Spacing of the longitude axis: the distance between its first two centres."""
        if not hasattr(self, "_lon_spacing"):
            rows = self.lon_axis.orderBy("idx").limit(2).collect()
            if len(rows) < 2:
                raise GridError("the longitude axis has fewer than two values")
            self._lon_spacing = abs(rows[1]["value"] - rows[0]["value"])
        return self._lon_spacing

    def tiles_b(self) -> DataFrame:
        """The tiles, broadcast when the grid is small enough."""
        return broadcast_if_small(self.tiles, rows=self.n_tiles)


def axis_edges(ax: DataFrame) -> DataFrame:
    """Cell edges of an axis: midpoints between neighbours, half a step beyond the two ends."""
    w = Window.orderBy("idx")
    prev = F.lag("value").over(w)
    nxt = F.lead("value").over(w)
    lo = F.when(prev.isNotNull(), (prev + F.col("value")) / 2).otherwise(
        F.col("value") - (nxt - F.col("value")) / 2
    )
    hi = F.when(nxt.isNotNull(), (F.col("value") + nxt) / 2).otherwise(
        F.col("value") + (F.col("value") - prev) / 2
    )
    return ax.select("idx", lo.alias("lo"), hi.alias("hi"))


def cell_bounds(grid: TileGrid) -> DataFrame:
    """Each tile's rectangle ``tile_id, west, east, south, north``."""
    lon_e = F.broadcast(axis_edges(grid.lon_axis)).alias("x")
    lat_e = F.broadcast(axis_edges(grid.lat_axis)).alias("y")
    t = grid.tiles.alias("t")
    return (
        t.join(lon_e, F.col("t.i") == F.col("x.idx"))
        .join(lat_e, F.col("t.j") == F.col("y.idx"))
        .select(
            "t.tile_id",
            F.least("x.lo", "x.hi").alias("west"),
            F.greatest("x.lo", "x.hi").alias("east"),
            F.least("y.lo", "y.hi").alias("south"),
            F.greatest("y.lo", "y.hi").alias("north"),
        )
    )


def grid_validate(expected_cells: DataFrame, *sources: DataFrame) -> DataFrame:
    """Per source file: axis lengths and whether its axes equal the expected grid's exactly.

    A file's axes are its distinct ``(i, lon)`` and ``(j, lat)`` pairs. It matches when it has the
    same index sets as the expected grid, one value per index, and every value is exactly equal.
    """
    exp_lon = axis(expected_cells, "i", "lon").withColumnRenamed("value", "exp")
    exp_lat = axis(expected_cells, "j", "lat").withColumnRenamed("value", "exp")
    n_lon = exp_lon.count()
    n_lat = exp_lat.count()

    def per_axis(index_col: str, value_col: str, expected: DataFrame, n_expected: int, label: str):
        pairs = None
        for src in sources:
            part = src.select("source_file", F.col(index_col).alias("idx"), F.col(value_col).alias("v"))
            pairs = part if pairs is None else pairs.unionByName(part)
        pairs = pairs.distinct()
        joined = pairs.join(F.broadcast(expected), "idx", "left")
        return joined.groupBy("source_file").agg(
            F.count_distinct("idx").alias(f"n_{label}"),
            F.count(F.lit(1)).alias(f"_pairs_{label}"),
            F.bool_and(F.coalesce(F.col("v") == F.col("exp"), F.lit(False))).alias(f"_eq_{label}"),
        ).withColumn(
            f"_ok_{label}",
            (F.col(f"n_{label}") == F.lit(n_expected))
            & (F.col(f"_pairs_{label}") == F.col(f"n_{label}"))
            & F.col(f"_eq_{label}"),
        )

    lon_part = per_axis("i", "lon", exp_lon, n_lon, "lon")
    lat_part = per_axis("j", "lat", exp_lat, n_lat, "lat")
    return lon_part.join(lat_part, "source_file").select(
        "source_file",
        F.col("n_lon").cast("bigint"),
        F.col("n_lat").cast("bigint"),
        (F.col("_ok_lon") & F.col("_ok_lat")).alias("matches"),
    )
