"""Region boxes: containment, extents, latitude bands and band advice.

Boxes are closed on all four edges. A box is usable when its four edges are present and min ≤ max on
both axes. Points are matched to boxes by an equi-join on coarse buckets (each box lists the buckets
it overlaps; the box table is bounded by the box list and broadcast after a size check), followed by
the exact closed-box test, so no point meets every box.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.session import broadcast_if_small

EDGES = ("min_lon", "min_lat", "max_lon", "max_lat")
DEFAULT_BUCKET_DEG = 1.0
# One degree of latitude in kilometres, used by the band advice.
KM_PER_DEGREE = 111.32


def _present(c):
    return F.col(c).isNotNull() & ~F.isnan(c)


def usable_boxes(boxes: DataFrame) -> DataFrame:
    """Boxes with four present edges and min ≤ max on both axes."""
    cond = _present(EDGES[0])
    for e in EDGES[1:]:
        cond = cond & _present(e)
    return boxes.filter(cond & (F.col("min_lon") <= F.col("max_lon")) & (F.col("min_lat") <= F.col("max_lat")))


def inside(lon, lat, min_lon, min_lat, max_lon, max_lat):
    """Closed-box containment; NULL coordinates are not inside."""
    return F.coalesce(
        lon.between(min_lon, max_lon) & lat.between(min_lat, max_lat), F.lit(False)
    )


def _bucket(v, side: float):
    # Two such keys fit into one long, which Spark looks up much faster than a row of keys.
    return F.when(v.isNotNull() & ~F.isnan(v), F.floor(F.least(F.greatest(v / F.lit(side), F.lit(-1e9)), F.lit(1e9))).cast("int"))


def points_in_boxes(
    points: DataFrame,
    boxes: DataFrame,
    lon: str = "lon",
    lat: str = "lat",
    box_cols=("box_id",),
    bucket_deg: float = DEFAULT_BUCKET_DEG,
) -> DataFrame:
    """Every (point, usable box) pair with the point inside the closed box.

    Output: the point columns, the ``box_cols`` and the box edges prefixed ``box_``.
    """
    b = usable_boxes(boxes).select(
        *box_cols, *[F.col(e).alias(f"box_{e}") for e in EDGES]
    )
    exploded = b.select(
        "*",
        F.explode(F.sequence(_bucket(F.col("box_min_lon"), bucket_deg),
                             _bucket(F.col("box_max_lon"), bucket_deg))).alias("_bx"),
    ).select(
        "*",
        F.explode(F.sequence(_bucket(F.col("box_min_lat"), bucket_deg),
                             _bucket(F.col("box_max_lat"), bucket_deg))).alias("_by"),
    )
    exploded = broadcast_if_small(exploded)
    p = points.select(
        "*",
        _bucket(F.col(lon), bucket_deg).alias("_bx"),
        _bucket(F.col(lat), bucket_deg).alias("_by"),
    )
    joined = p.join(exploded, ["_bx", "_by"]).filter(
        inside(F.col(lon), F.col(lat), F.col("box_min_lon"), F.col("box_min_lat"),
               F.col("box_max_lon"), F.col("box_max_lat"))
    )
    return joined.drop("_bx", "_by")


def bbox_filter(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """``box_id, haul_id, lon, lat`` for every point inside every usable box."""
    return points_in_boxes(points, boxes).select("box_id", "haul_id", "lon", "lat")


def bbox_orphans(points: DataFrame, boxes: DataFrame, box_id: int | None = None) -> DataFrame:
    """Points outside one box (default the lowest ``box_id``); an unusable box has every point outside."""
    chosen = boxes.orderBy("box_id") if box_id is None else boxes.filter(F.col("box_id") == F.lit(box_id))
    row = chosen.limit(1).collect()
    if not row:
        raise ValueError(f"no region box {box_id}")
    r = row[0]
    vals = [r[e] for e in EDGES]
    usable = all(v is not None and not math.isnan(v) for v in vals) and r["min_lon"] <= r["max_lon"] \
        and r["min_lat"] <= r["max_lat"]
    if not usable:
        return points.select("haul_id", "lon", "lat")
    ins = inside(F.col("lon"), F.col("lat"), F.lit(r["min_lon"]), F.lit(r["min_lat"]),
                 F.lit(r["max_lon"]), F.lit(r["max_lat"]))
    return points.filter(~ins).select("haul_id", "lon", "lat")


def bbox_extent(points: DataFrame, pad: float = 0.0, group_col: str = "vessel_code") -> DataFrame:
    """Smallest box of the positions per group and overall ('all'), widened by ``pad``; no clamping."""
    p = F.lit(float(pad))
    agg = points.rollup(group_col).agg(
        F.grouping(group_col).alias("_g"),
        F.min("lon").alias("min_lon"), F.min("lat").alias("min_lat"),
        F.max("lon").alias("max_lon"), F.max("lat").alias("max_lat"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit("vessel")).alias("scope"),
        F.col(group_col).alias(group_col),
        (F.col("min_lon") - p).alias("min_lon"), (F.col("min_lat") - p).alias("min_lat"),
        (F.col("max_lon") + p).alias("max_lon"), (F.col("max_lat") + p).alias("max_lat"),
        F.col("n").cast("bigint"),
    )


def band_edge(k, lo, hi, n):
    """Edge k of n equal bands over [lo, hi]: ``lo + k·((hi - lo) / n)``, the last exactly ``hi``."""
    return F.when(k >= n, hi).otherwise(lo + k * ((hi - lo) / n))


def lat_band_assign(points: DataFrame, boxes: DataFrame, n_bands: int = 3, keep: Sequence[str] = ()) -> DataFrame:
    """``box_id, haul_id, band`` and the columns of ``keep`` for every point inside a usable box; inner edges go up.

    There are as many rows as points times the boxes around each, so a band is guessed by one division a row and
    then compared with its edges.
    """
    if n_bands < 1:
        raise ValueError("n_bands must be at least 1")
    lat, lo, hi, width, guess = (F.col(c) for c in ("lat", "box_min_lat", "box_max_lat", "_width", "_guess"))
    last = F.lit(int(n_bands) - 1)
    band = (
        F.when(lat >= hi, last)
        .when(lat < lo + guess * width, guess - 1)
        .when((guess < last) & (lat >= lo + (guess + 1) * width), guess + 1)
        .otherwise(guess)
    )
    return (
        points_in_boxes(points, boxes)
        .withColumn("_width", (hi - lo) / F.lit(int(n_bands)))
        .withColumn("_guess", F.when(width > 0, F.least(F.floor((lat - lo) / width), last)).otherwise(last).cast("int"))
        .select("box_id", "haul_id", band.alias("band"), *keep)
    )


def band_table(boxes: DataFrame, n_bands: int) -> DataFrame:
    """n band rows per usable box: ``box_id, band, bbox_id`` and the band box."""
    n = F.lit(int(n_bands))
    b = usable_boxes(boxes).select("box_id", *EDGES, F.explode(F.sequence(F.lit(0), n - 1)).alias("band"))
    lo = band_edge(F.col("band"), F.col("min_lat"), F.col("max_lat"), n)
    hi = band_edge(F.col("band") + 1, F.col("min_lat"), F.col("max_lat"), n)
    return b.select(
        "box_id",
        F.col("band").cast("int"),
        F.format_string("bbox_%02d", F.col("band")).alias("bbox_id"),
        "min_lon", "max_lon",
        lo.alias("min_lat"),
        hi.alias("max_lat"),
    )


def lat_band_summary(points: DataFrame, boxes: DataFrame, n_bands: int = 3) -> DataFrame:
    """A row per band of each box holding a point: count, mean latitude (else midpoint) and midpoint."""
    stats = lat_band_assign(points, boxes, n_bands, keep=("lat",)).groupBy("box_id", "band").agg(F.count(F.lit(1)).alias("n"), F.avg("lat").alias("_mean"))
    bands = band_table(boxes, n_bands)
    filled = stats.select("box_id").distinct()
    mid = (F.col("min_lat") + F.col("max_lat")) / 2
    return (
        bands.join(filled, "box_id", "left_semi")
        .join(stats, ["box_id", "band"], "left")
        .select(
            "box_id", "band", "bbox_id", "min_lon", "max_lon", "min_lat", "max_lat",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.coalesce(F.col("_mean"), mid).alias("band_lat0"),
            mid.alias("band_mid_lat"),
        )
    )


def band_count_advice(boxes: DataFrame, use_abs_max: bool = False) -> DataFrame:
    """Bands per box keeping the cell-area error under ``max_err_km2``.

    By default only ``max_lat`` enters the sine, so a box south of the equator always gets one band.
    With ``use_abs_max`` the latitude farthest from the equator is used instead.
    """
    b = boxes.filter(
        _present("min_lat") & _present("max_lat") & _present("cell_deg") & _present("max_err_km2")
    )
    lat = F.greatest(F.abs("min_lat"), F.abs("max_lat")) if use_abs_max else F.col("max_lat")
    s = F.sin(F.radians(lat))
    # Cells without a size have no error, so one band will do.
    h = F.try_divide("max_err_km2", F.lit(KM_PER_DEGREE * KM_PER_DEGREE) * F.col("cell_deg") * F.col("cell_deg") * s)
    span = F.col("max_lat") - F.col("min_lat")
    n = F.coalesce(F.greatest(F.lit(1), F.ceil(F.try_divide(span, F.lit(2.0) * F.degrees(h)))), F.lit(1))
    return b.select(
        "box_id",
        F.when((s <= 0) | h.isNull() | (h <= 0), F.lit(1)).otherwise(n).cast("int").alias("n_bands"),
    )


def first_containing_box(
    items: DataFrame, boxes: DataFrame, id_col: str, lon: str, lat: str, box_cols=("box_id",),
    order_col: str = "box_id",
) -> DataFrame:
    """For each item, the first box in ``order_col`` order whose closed box holds it."""
    pairs = points_in_boxes(items.select(id_col, lon, lat), boxes, lon=lon, lat=lat, box_cols=box_cols)
    best = pairs.groupBy(id_col).agg(F.min(F.struct(*[F.col(c) for c in (order_col, *[b for b in box_cols if b != order_col])])).alias("_b"))
    return best.select(id_col, *[F.col(f"_b.{c}").alias(c) for c in (order_col, *[b for b in box_cols if b != order_col])])


def first_containing_bbox(tiles: DataFrame, boxes: DataFrame) -> DataFrame:
    """``tile_id, box_id``: the first usable box, by ``box_id``, holding the tile centre."""
    return first_containing_box(tiles, boxes, "tile_id", "tile_lon", "tile_lat")


def tiles_in_no_box(tiles: DataFrame, boxes: DataFrame) -> DataFrame:
    """Tiles whose centre lies in no usable box."""
    return tiles.join(first_containing_bbox(tiles, boxes), "tile_id", "left_anti")


def static_layer_subset(cells: DataFrame, boxes: DataFrame) -> DataFrame:
    """Grid cells inside each usable box, mask unchanged: ``box_id, j, i, lon, lat, mask``."""
    return points_in_boxes(cells.select("j", "i", "lon", "lat", "mask"), boxes).select(
        "box_id", "j", "i", "lon", "lat", "mask"
    )
