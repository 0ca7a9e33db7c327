"""Exact nearest sea tile for every point, without a cross join.

The metric ``(c·lon - c·tile_lon)² + (lat - tile_lat)²`` is separable, so the nearest *cell* of the
grid is the nearest index on each axis independently (lower index on a tie). The plan is:

1. **Snap.** Each axis is cut into bins no wider than its smallest spacing; every bin lists the few
   axis centres that can be nearest to a value inside it. A point looks up its bin (broadcast hash
   join with a table bounded by the axis length) and takes the closest listed centre.
2. **Sea hit.** If the snapped cell is sea, its tile is the answer. The sea is looked up in the grid's
   bitmap, a few megabytes even for a global grid.
3. **Coastal search.** Otherwise the winner is a *coastal* tile, one with a non-sea cell among its
   four neighbours: from any other sea tile, a step towards the snapped cell would be at least as
   close. Coastal tiles are put in square buckets of ``s`` degrees, each bucket listing the tiles of
   its 3×3 neighbourhood. Every tile outside the neighbourhood is more than ``s`` degrees away on one
   axis, so farther than ``c·s``; a point whose best candidate is closer is exact. The others repeat
   with ``s`` four times larger, so far-away points finish in a few rounds.
4. **Far outside.** A point beyond the outermost sea tiles is nearest to the last tile of some row or
   column, so only those are compared.

``c`` is the cosine of a reference latitude, one for all points or one per point. Points on sea cells are
never shuffled: they only meet tables bounded by the axes and the bitmap, so a fishing ground holding a
third of all hauls costs no more than any other. Points off the sea are compared with the coast near
them, which is broadcast when it is small. Ties go to the lowest ``tile_id``.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatile.functions.metric import lon_scale, rounded, squared_distance
from seatile.operators.grid import GridError, TileGrid
from seatile.operators.regions import band_table, lat_band_assign, points_in_boxes
from seatile.session import broadcast_if_small, keep

CENTRE = ("tile_j", "tile_i", "tile_lon_center", "tile_lat_center")

# Values among which a rank is found by sorting, once histograms have narrowed the range.
SORTED_VALUES = 10_000
HISTOGRAM_BINS = 4096
# Growth of the bucket side between rounds of the coastal search.
LEVEL_GROWTH = 4.0
# Tiles that the broadcast buckets of one round may list.
COAST_ROWS = 200_000
# Resolution margin against rounding in bucket arithmetic.
SAFE_FRACTION = 0.999


# ---------------------------------------------------------------------------------------------
# Reference latitude
# ---------------------------------------------------------------------------------------------

def _value_at(values: DataFrame, rank: int, n: int, lo: float, hi: float) -> float:
    """The value at ``rank`` (from 0) of ``values.v`` by histogram refinement; no task sees all values."""
    below = 0
    while lo < hi:
        inside = values.filter(F.col("v").between(lo, hi))
        width = (hi - lo) / HISTOGRAM_BINS
        if n <= SORTED_VALUES or width == 0 or hi - lo == float("inf"):
            return inside.orderBy("v").offset(rank - below).limit(1).first()["v"]
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(HISTOGRAM_BINS - 1))
        bins = inside.groupBy(b.alias("b")).agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        for r in sorted(bins.collect(), key=lambda r: r["b"]):
            if rank - below < r["n"]:
                lo, hi, n = r["lo"], r["hi"], r["n"]
                break
            below += r["n"]
    return lo


def exact_median(df: DataFrame, col: str) -> float | None:
    """Exact median of a column (mean of the two middle values when even); NULL and NaN ignored.

    The middle value is found by histogram refinement: each round is a small distributed aggregate, so
    no task buffers the column, whatever its size.
    """
    values = df.select(F.col(col).cast("double").alias("v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = stats["n"]
    if n == 0:
        return None
    middle = _value_at(values, (n - 1) // 2, n, stats["lo"], stats["hi"])
    if n % 2:
        return middle
    after = values.agg(
        F.count_if(F.col("v") <= middle).alias("n"), F.min(F.when(F.col("v") > middle, F.col("v"))).alias("v")
    ).first()
    return middle if after["n"] > n // 2 else (middle + after["v"]) / 2.0


def reference_latitudes(points: DataFrame, grid: TileGrid) -> DataFrame:
    """The three reference latitudes: median of points, median of the latitude axis, mean of tiles."""
    spark = points.sparkSession
    points_median = exact_median(points, "lat")
    axis_median = exact_median(grid.cells.select("lat").distinct(), "lat")
    tiles_mean = grid.tiles.agg(F.avg("tile_lat")).first()[0]
    return spark.createDataFrame(
        [("points_median", points_median), ("axis_median", axis_median), ("tiles_mean", tiles_mean)],
        "method string, lat0 double",
    )


def approx_median(df: DataFrame, col: str, rank_error: float = 0.001) -> DataFrame:
    """An input value whose rank is within ``rank_error·n`` of the median rank, and n exactly."""
    accuracy = int(math.ceil(10.0 / rank_error))
    values = df.filter(F.col(col).isNotNull() & ~F.isnan(col))
    return values.agg(
        F.percentile_approx(col, 0.5, accuracy).alias("lat0"), F.count(F.lit(1)).alias("n")
    )


# ---------------------------------------------------------------------------------------------
# Snapping to the nearest cell
# ---------------------------------------------------------------------------------------------

class AxisBins:
    """Bins over one axis: ``bin -> [ (value, idx), ... ]`` candidates, plus the bin arithmetic."""

    def __init__(self, ax: DataFrame):
        w = Window.orderBy("value", "idx")
        ordered = ax.select(
            "idx", "value",
            F.lag("value").over(w).alias("prev"),
            F.lead("value").over(w).alias("next"),
        )
        stats = ordered.agg(
            F.min("value").alias("a0"),
            F.max("value").alias("a1"),
            F.min(F.col("next") - F.col("value")).alias("step"),
            F.count(F.lit(1)).alias("n"),
        ).first()
        if stats["n"] == 0:
            raise GridError("empty grid axis")
        step = stats["step"]
        if step is not None and step <= 0:
            raise GridError("grid axis values must be strictly monotonic")
        self.a0 = float(stats["a0"])
        self.a1 = float(stats["a1"])
        self.width = float(step) if step else 1.0
        self.n_bins = int(math.floor((self.a1 - self.a0) / self.width + 0.5)) + 1
        self.mean_step = (self.a1 - self.a0) / max(stats["n"] - 1, 1)
        lo_bin = F.when(
            F.col("prev").isNull(), F.lit(0)
        ).otherwise(F.greatest(self.bin_of((F.col("prev") + F.col("value")) / 2) - 1, F.lit(0)))
        hi_bin = F.when(
            F.col("next").isNull(), F.lit(self.n_bins - 1)
        ).otherwise(F.least(self.bin_of((F.col("value") + F.col("next")) / 2) + 1, F.lit(self.n_bins - 1)))
        # Bins are bounded by the axis extent over its smallest step; one partition holds them.
        self.table = keep(
            ordered.select(
                F.explode(F.sequence(lo_bin, hi_bin)).alias("bin"),
                F.struct(F.col("value").alias("value"), F.col("idx").alias("idx")).alias("cand"),
            )
            .groupBy("bin")
            .agg(F.collect_list("cand").alias("cands"))
            .coalesce(1)
        )

    def bin_of(self, v):
        clamped = F.least(F.greatest(v, F.lit(self.a0 - self.width)), F.lit(self.a1 + self.width))
        raw = F.floor((clamped - F.lit(self.a0)) / F.lit(self.width) + F.lit(0.5))
        return F.least(F.greatest(raw, F.lit(0)), F.lit(self.n_bins - 1)).cast("int")


def _snap(points: DataFrame, bins: AxisBins, value, scale, out_idx: str, out_value: str) -> DataFrame:
    """Add the axis index nearest to ``value`` (lower index on a tie) and the axis value there."""
    key = f"_bin_{out_idx}"
    table = broadcast_if_small(
        bins.table.withColumnRenamed("bin", key).withColumnRenamed("cands", f"_c_{out_idx}"),
        rows=bins.n_bins,
    )
    with_bin = points.withColumn(key, bins.bin_of(value))
    joined = with_bin.join(table, key, "left")
    best = F.array_min(
        F.transform(
            F.col(f"_c_{out_idx}"),
            lambda c: F.struct(((scale * value - scale * c["value"]) * (scale * value - scale * c["value"])).alias("d"),
                               c["idx"].alias("idx"), c["value"].alias("value")),
        )
    )
    return joined.withColumn("_best", best).select(
        *points.columns, F.col("_best.idx").alias(out_idx), F.col("_best.value").alias(out_value)
    )


# ---------------------------------------------------------------------------------------------
# Nearest tile
# ---------------------------------------------------------------------------------------------

def coastal_tiles(grid: TileGrid) -> DataFrame:
    """Sea tiles with at least one non-sea cell among their four neighbours."""
    land = grid.cells.filter(~F.col("is_sea")).select("j", "i")
    steps = F.array(
        F.struct(F.lit(1).alias("dj"), F.lit(0).alias("di")),
        F.struct(F.lit(-1).alias("dj"), F.lit(0).alias("di")),
        F.struct(F.lit(0).alias("dj"), F.lit(1).alias("di")),
        F.struct(F.lit(0).alias("dj"), F.lit(-1).alias("di")),
    )
    neighbours = land.select(F.explode(steps).alias("s"), "j", "i").select(
        (F.col("j") + F.col("s.dj")).alias("j"), (F.col("i") + F.col("s.di")).alias("i")
    ).distinct()
    return grid.tiles.join(neighbours, ["j", "i"], "left_semi")


def _bucket(v, side: float):
    return F.floor(F.least(F.greatest(v / F.lit(side), F.lit(-1e15)), F.lit(1e15))).cast("long")


def _snapped(points: DataFrame, grid: TileGrid, lon: Column, lat: Column, scale: Column) -> tuple[DataFrame, AxisBins, AxisBins]:
    """Points with the nearest cell and its ``tile_id``, NULL where that cell isn't sea."""
    lon_bins, lat_bins = AxisBins(grid.lon_axis), AxisBins(grid.lat_axis)
    snapped = _snap(points, lon_bins, lon, scale, "tile_i", "tile_lon_center")
    snapped = _snap(snapped, lat_bins, lat, F.lit(1.0), "tile_j", "tile_lat_center")
    return grid.with_tile_id(snapped, "tile_j", "tile_i"), lon_bins, lat_bins


def _well_inside(lon_bins: AxisBins, lat_bins: AxisBins) -> Column:
    """Whether a snapped point lies so far inside a sea cell that no reference latitude changes its tile."""
    return (
        F.col("tile_id").isNotNull()
        & (F.abs(F.col("lon") - F.col("tile_lon_center")) < 0.499 * lon_bins.width)
        & (F.abs(F.col("lat") - F.col("tile_lat_center")) < 0.499 * lat_bins.width)
    )


def settled_tile(points: DataFrame, grid: TileGrid) -> DataFrame:
    """Every point with the tile that is nearest whatever the reference latitude, NULL where there is none.

    That is the sea cell a point lies well inside of. Points off the sea, or halfway between two cells,
    have no such tile: which one is nearest depends on how much a degree of longitude counts.
    """
    snapped, *bins = _snapped(points, grid, F.col("lon"), F.col("lat"), F.lit(1.0))
    inside = _well_inside(*bins)
    return snapped.select(*points.columns, *(F.when(inside, F.col(c)).alias(c) for c in ("tile_id", *CENTRE)))


def nearest_tile(
    points: DataFrame,
    grid: TileGrid,
    lat0: float | Column,
    lon_col: str = "lon",
    lat_col: str = "lat",
    tolerance: float | None = None,
) -> DataFrame:
    """Every point with ``tile_id`` (least squared distance, lowest id on ties), ``d2`` and the tile's cell.

    ``lat0`` is the reference latitude of all points, or a column with one for each. With ``tolerance``
    (projected degrees), a point farther than it gets ``tile_id`` -1; equality matches. A point without a
    position gets -1 and NULL ``d2``. The cell is given by ``tile_j, tile_i, tile_lon_center`` and
    ``tile_lat_center``, NULL for tile -1. Rows are never dropped.
    """
    grid.require_sea()
    scaled = points.withColumn("_scale", F.lit(lon_scale(lat0)) if isinstance(lat0, float) else F.cos(F.radians(lat0)))
    lon, lat, scale = F.col(lon_col), F.col(lat_col), F.col("_scale")
    known = F.coalesce(~F.isnan(lon) & ~F.isnan(lat), F.lit(False))
    lacking = points.filter(~known).select(
        "*", F.lit(-1).cast("bigint").alias("tile_id"), F.lit(None).cast("double").alias("d2"),
        *(F.lit(None).cast("int").alias(c) for c in CENTRE[:2]), *(F.lit(None).cast("double").alias(c) for c in CENTRE[2:]),
    )

    snapped, lon_bins, lat_bins = _snapped(scaled.filter(known), grid, lon, lat, scale)
    hits = snapped.filter(F.col("tile_id").isNotNull()).select(
        *points.columns, "tile_id",
        squared_distance(lon, lat, F.col("tile_lon_center"), F.col("tile_lat_center"), scale).alias("d2"), *CENTRE,
    )
    remaining = snapped.filter(F.col("tile_id").isNull()).select(*scaled.columns)
    best = F.array_min(
        F.transform(
            F.col("cands"),
            lambda t: F.struct(squared_distance(lon, lat, t["lon"], t["lat"], scale).alias("d2"), t["tile_id"].alias("tile_id"), t.alias("t")),
        )
    )
    cell = [F.col(f"best.t.{c}").alias(name) for c, name in zip(("j", "i", "lon", "lat"), CENTRE)]
    out = hits.unionByName(lacking)
    for part in _coastal_search(remaining, grid, lon, lat, _start_side(lon_bins, lat_bins), best):
        out = out.unionByName(part.select(*points.columns, "best.tile_id", "best.d2", *cell))
    if tolerance is not None:
        near = F.coalesce(F.sqrt("d2") <= F.lit(float(tolerance)), F.lit(False))
        out = out.select(
            *points.columns, F.when(near, F.col("tile_id")).otherwise(F.lit(-1)).cast("bigint").alias("tile_id"), "d2",
            *(F.when(near, F.col(c)).alias(c) for c in CENTRE),
        )
    return out


def _possible_tiles(off_sea: DataFrame, grid: TileGrid, low: float, high: float, side: float) -> DataFrame:
    """Points off the sea with ``tiles``: each tile that is nearest at some scale of longitudes from ``low`` to ``high``.

    Distances grow with the scale. So a tile farther at ``low`` than another one at ``high`` is never nearest.
    """
    def distance(t: Column, scale: float) -> Column:
        return squared_distance(F.col("lon"), F.col("lat"), t["lon"], t["lat"], scale)

    farthest = F.array_min(F.transform("cands", lambda t: distance(t, high)))
    # An array of one, so that the minimum is taken once a point instead of once a tile.
    best = F.transform(
        F.array(farthest), lambda d2: F.struct(d2.alias("d2"), F.filter("cands", lambda t: distance(t, low) <= d2 * (1 + 1e-9)).alias("tiles"))
    )[0]
    parts = _coastal_search(off_sea.withColumn("_scale", F.lit(low)), grid, F.col("lon"), F.col("lat"), side, best)
    found = [part.select(*off_sea.columns, "best.tiles") for part in parts]
    return reduce(DataFrame.unionByName, found) if found else off_sea.withColumn("tiles", F.array())


def nearest_tile_by_band(points: DataFrame, grid: TileGrid, boxes: DataFrame, n_bands: int = 3) -> DataFrame:
    """The nearest tile of every point inside a region box, measured at the latitude of its band.

    Each usable box is cut into ``n_bands`` latitude bands, and the reference latitude of a band is the mean
    latitude of its points. One latitude for a tall region would stretch or shrink distances at its ends. A
    point in several boxes has a row in each; tiles outside the band or box compete as well.

    Boxes may overlap a hundredfold, so tiles are searched for once a point, not once a row: a point well inside a
    sea cell has that tile in every band, others get the few tiles that are nearest in some band. Rows are
    never stored.
    """
    grid.require_sea()
    lon, lat = F.col("lon"), F.col("lat")
    means = lat_band_assign(points, boxes, n_bands, keep=("lat",)).groupBy("box_id", "band").agg(F.avg("lat").alias("lat0"))
    # As many rows as boxes have bands.
    means = keep(means.withColumn("scale", F.cos(F.radians("lat0"))))
    low, high = means.agg(F.min("scale"), F.max("scale")).first()
    bands = band_table(boxes, n_bands).join(means, ["box_id", "band"])

    known = points.filter(~F.isnan(lon) & ~F.isnan(lat)).select("haul_id", "lon", "lat")
    snapped, lon_bins, lat_bins = _snapped(known, grid, lon, lat, F.lit(1.0))
    snapped = keep(snapped.withColumn("inside", _well_inside(lon_bins, lat_bins)))
    off_sea = _possible_tiles(
        snapped.filter(F.col("tile_id").isNull()).select(*known.columns), grid, low or 1.0, high or 1.0, _start_side(lon_bins, lat_bins)
    )

    def in_bands(some: DataFrame) -> DataFrame:
        rows = points_in_boxes(some, bands, box_cols=("box_id", "band", "lat0", "scale"))
        return rows.filter((lat < F.col("box_max_lat")) | (F.col("band") == n_bands - 1))

    one = snapped.filter("inside").select(*known.columns, "tile_id", *CENTRE[2:]).unionByName(
        off_sea.filter(F.size("tiles") == 1).select(
            *known.columns, F.col("tiles")[0]["tile_id"].alias("tile_id"), *(F.col("tiles")[0][c].alias(name) for c, name in zip(("lon", "lat"), CENTRE[2:]))
        )
    )
    apart = squared_distance(lon, lat, F.col("tile_lon_center"), F.col("tile_lat_center"), F.col("scale"))
    nearest = F.array_min(
        F.transform("tiles", lambda t: F.struct(squared_distance(lon, lat, t["lon"], t["lat"], F.col("scale")).alias("d2"), t["tile_id"].alias("tile_id")))
    )
    # Between two cells, rounding decides, as it does for any other point: these few are snapped at each scale.
    between = nearest_tile(in_bands(snapped.filter("tile_id IS NOT NULL AND NOT inside").select(*known.columns)), grid, F.col("lat0"))
    found = [
        in_bands(one).withColumn("d2", apart),
        in_bands(off_sea.filter(F.size("tiles") > 1)).withColumn("best", nearest).select("*", "best.tile_id", "best.d2"),
        between,
    ]
    columns = ("box_id", "haul_id", "band", "lat0", "tile_id")
    return reduce(DataFrame.unionByName, (rows.select(*columns, rounded(F.sqrt("d2"), 9).alias("dist")) for rows in found))


def outermost_tiles(coast: DataFrame) -> DataFrame:
    """The first and last tile of every grid row and column; as many as the axes are long, at most fourfold."""
    tile = F.struct("tile_id", "j", "i", "lon", "lat")
    ends = [
        coast.groupBy(line).agg(F.array(F.min_by(tile, across), F.max_by(tile, across)).alias("t"))
        for line, across in (("j", "i"), ("i", "j"))
    ]
    return ends[0].select("t").union(ends[1].select("t")).select(F.explode("t").alias("t")).distinct()


def _start_side(lon_bins: AxisBins, lat_bins: AxisBins) -> float:
    return 3.0 * max(lon_bins.mean_step, lat_bins.mean_step, 1e-9)


def _coastal_search(remaining: DataFrame, grid: TileGrid, lon: Column, lat: Column, side: float, best: Column) -> list[DataFrame]:
    """Resolve points whose snapped cell is not sea, in rounds of growing bucket side.

    ``best`` is a struct made from the coastal tiles ``cands`` near a point. Its ``d2`` tells how far they reach, in
    a plane where a degree of longitude counts ``_scale`` at least.
    """
    base_cols = remaining.columns
    todo = keep(remaining)
    if todo.isEmpty():
        return []
    coast = keep(
        coastal_tiles(grid).select("tile_id", "j", "i", F.col("tile_lon").alias("lon"), F.col("tile_lat").alias("lat"))
    )
    n_coast, extent = coast.agg(
        F.count("*"), F.greatest(F.max("lon") - F.min("lon"), F.max("lat") - F.min("lat"))
    ).first()
    steps = F.array(*(F.lit(step) for step in (-1, 0, 1)))
    parts = []
    while side <= 4 * extent:
        occupied = todo.select(_bucket(lon, side).alias("bx"), _bucket(lat, side).alias("by")).distinct()
        buckets = (
            coast.select(F.struct("tile_id", "j", "i", "lon", "lat").alias("t"), F.explode(steps).alias("dx"))
            .select("t", "dx", F.explode(steps).alias("dy"))
            .select((_bucket(F.col("t.lon"), side) + F.col("dx")).alias("bx"), (_bucket(F.col("t.lat"), side) + F.col("dy")).alias("by"), "t")
            .join(occupied, ["bx", "by"], "left_semi")
            .groupBy("bx", "by").agg(F.collect_list("t").alias("cands"))
        )
        listed = 9 * n_coast
        if listed > COAST_ROWS:  # a long coast, of which the points may need little
            buckets = keep(buckets)
            listed = buckets.agg(F.sum(F.size("cands"))).first()[0] or 0
        joined = todo.withColumn("bx", _bucket(lon, side)).withColumn("by", _bucket(lat, side)).join(
            broadcast_if_small(buckets, max_rows=COAST_ROWS, rows=listed), ["bx", "by"], "left"
        )
        # Each round is computed once: the finished points and the rest both read the written result.
        near = F.sqrt("best.d2") < F.col("_scale") * F.lit(SAFE_FRACTION * side)
        scored = keep(joined.select(*base_cols, best.alias("best")).withColumn("_done", F.coalesce(near, F.lit(False))))
        parts.append(scored.filter("_done").select(*base_cols, "best"))
        todo = scored.filter("NOT _done").select(*base_cols)
        if todo.isEmpty():
            return parts
        side *= LEVEL_GROWTH
    # A point left over lies beyond the outermost tiles, so far that buckets no longer tell them apart.
    outer = outermost_tiles(coast).agg(F.collect_list("t").alias("cands")).withColumn("one", F.lit(1))
    scored = todo.withColumn("one", F.lit(1)).join(F.broadcast(outer), "one")
    parts.append(scored.select(*base_cols, best.alias("best")))
    return parts


def nearest_exhaustive(sample: DataFrame, grid: TileGrid, lat0: float, id_col: str = "haul_id") -> DataFrame:
    """Nearest tile by checking every tile, for a bounded sample of points (the audit baseline).

    The sample (a few dozen points, bounded by its ``n``) becomes a constant array; every tile
    scores itself against each sampled point in a projection, and a per-point minimum with partial
    aggregation keeps one candidate per point and task. No join is involved.
    """
    grid.require_sea()
    c = lon_scale(lat0)
    picked = sample.select(id_col, "lon", "lat").collect()
    if not picked:
        return sample.sparkSession.createDataFrame([], f"{id_col} bigint, tile_id bigint, d2 double")
    points = F.array(*[
        F.struct(F.lit(r[id_col]).alias("id"), F.lit(float(r["lon"])).alias("lon"), F.lit(float(r["lat"])).alias("lat"))
        for r in picked
    ])
    scored = grid.tiles.select(
        "tile_id", "tile_lon", "tile_lat", F.explode(points).alias("p")
    ).select(
        F.col("p.id").alias(id_col),
        squared_distance(F.col("p.lon"), F.col("p.lat"), F.col("tile_lon"), F.col("tile_lat"), c).alias("d2"),
        "tile_id",
    )
    best = scored.groupBy(id_col).agg(F.min(F.struct("d2", "tile_id")).alias("b"))
    return best.select(F.col(id_col).cast("bigint"), F.col("b.tile_id").alias("tile_id"), F.col("b.d2").alias("d2"))


def sample_points(points: DataFrame, n: int = 50, seed: int = 0, id_col: str = "haul_id") -> DataFrame:
    """The ``n`` points with the smallest md5 of 'seed:id', ties by id; all when there are fewer.

    A distributed top-k: each task keeps its best ``n`` and the driver merges at most ``n`` per task.
    """
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return points.orderBy(key, F.col(id_col)).limit(int(n))
