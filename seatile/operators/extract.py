"""Tile-days, extraction requests and the cube rows each request selects.

A tile-day is a sea tile and a UTC day on which at least one point fell. Points collapse to tile-days
in a partial aggregate before any cube join, so a busy tile costs one row per day. Requests carry a
small box around the tile centre and a depth range; their cube rows are found by an equi-join on
``(day, bucket of lon, bucket of lat)`` with the box and depth as a residual, using the cube rows' own
coordinates. The request side is bounded by tiles × days and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatile.functions.text import calendar_day
from seatile.functions.timeutil import utc_date, utc_midnight
from seatile.session import broadcast_if_small
from seatile.sources.daycube import on_days

DEPTH_FLOOR = 0.6
# The tile's cell, as assigned points carry it.
CELL = ("tile_j", "tile_i", "tile_lon_center", "tile_lat_center")


def with_day(points: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``day`` (DATE) read from dd/MM/yyyy text; NULL when the day does not exist."""
    return points.withColumn("day", calendar_day(F.col(date_col)))


def tile_days(assigned: DataFrame) -> DataFrame:
    """Distinct ``(tile_id, day)`` with the tile's cell and the tile's deepest depth over all days.

    ``assigned`` has ``tile_id, tile_lon_center, tile_lat_center, day, depth``; rows without a day
    are left out. The per-tile maximum runs over the already reduced tile-days.
    """
    per_day = (
        assigned.filter(F.col("day").isNotNull())
        .groupBy("tile_id", "day")
        .agg(
            F.max("depth").alias("_day_max"),
            *(F.first(c, ignorenulls=True).alias(c) for c in CELL if c in assigned.columns),
        )
    )
    deepest = F.max("_day_max").over(Window.partitionBy("tile_id"))
    return per_day.select(
        "tile_id",
        utc_midnight(F.col("day")).alias("time"),
        *(c for c in CELL if c in assigned.columns),
        deepest.alias("deepest_depth"),
    )


def tile_day_quality(assigned: DataFrame, max_examples: int = 10) -> DataFrame:
    """Violations that stop tile-days: impossible days (count and first texts) and depthless tiles."""
    bad = assigned.filter(F.col("day").isNull())
    examples = bad.select("date").filter(F.col("date").isNotNull()).distinct().orderBy("date").limit(max_examples)
    # One aggregate over the counted rows and the examples; NULLs are not collected, so the list stays short.
    rows = bad.select(F.lit(1).alias("n"), F.lit(None).cast("string").alias("date")).unionByName(
        examples.select(F.lit(0).alias("n"), "date")
    )
    bad_row = rows.agg(F.sum("n").alias("n"), F.array_sort(F.collect_list("date")).alias("examples")).select(
        F.lit("bad_day").alias("kind"), F.lit(None).cast("bigint").alias("tile_id"), F.coalesce("n", F.lit(0)).alias("n"), "examples"
    )
    no_depth = (
        assigned.groupBy("tile_id")
        .agg(F.count("depth").alias("_with"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("_with") == 0)
        .select(
            F.lit("no_depth").alias("kind"),
            F.col("tile_id").cast("bigint"),
            F.col("n").cast("bigint"),
            F.array().cast("array<string>").alias("examples"),
        )
    )
    return bad_row.unionByName(no_depth)


def requests_from_tile_days(tile_days_df: DataFrame, half_width: float, depth_floor: float = DEPTH_FLOOR) -> DataFrame:
    """Each tile-day as a request: centre ± ``half_width``, depth ``depth_floor``..max(deepest, floor)."""
    lon, lat = F.col("tile_lon_center"), F.col("tile_lat_center")
    h = F.lit(float(half_width))
    return tile_days_df.filter(F.col("tile_id") >= 0).select(
        "tile_id",
        utc_date(F.col("time")).alias("day"),
        F.format_string("%05d", F.col("tile_id")).alias("tile_id_padded"),
        lon.alias("lon"),
        lat.alias("lat"),
        F.lit(float(depth_floor)).alias("z_min"),
        F.greatest(F.col("deepest_depth"), F.lit(float(depth_floor))).alias("z_max"),
        (lon - h).alias("min_lon"),
        (lon + h).alias("max_lon"),
        (lat - h).alias("min_lat"),
        (lat + h).alias("max_lat"),
    )


def within_days(cube: DataFrame, days: DataFrame, day_col: str = "day") -> DataFrame:
    """``cube`` narrowed to the UTC days in ``days``, ahead of an exact join on the day.

    The days pass through the driver: there are never more than the calendar has.
    """
    return on_days(cube, [r[0] for r in days.select(day_col).distinct().filter(F.col(day_col).isNotNull()).collect()])


def _bucket(v, side: float):
    return F.floor(v / F.lit(side)).cast("long")


def extract_for_requests(
    requests: DataFrame,
    cube: DataFrame,
    bucket_side: float,
    carry=("tile_id", "day"),
    variables=("thetao", "so"),
    depth_above: str | None = None,
) -> DataFrame:
    """Distinct cube rows of each request's day inside its closed box and depth range.

    ``requests`` has ``day, min_lon, max_lon, min_lat, max_lat, z_min, z_max`` and the ``carry``
    columns. ``bucket_side`` must be at least the box width so a box touches at most 2×2 buckets.
    With ``depth_above`` the lower depth bound is exclusive and read from that column instead.
    """
    side = float(bucket_side)
    lo_col = depth_above or "z_min"
    req = requests.select(
        *carry, "min_lon", "max_lon", "min_lat", "max_lat", F.col(lo_col).alias("_zlo"), "z_max",
        F.explode(
            F.sequence(_bucket(F.col("min_lon"), side), _bucket(F.col("max_lon"), side))
        ).alias("_bx"),
        _bucket(F.col("min_lat"), side).alias("_by0"),
        _bucket(F.col("max_lat"), side).alias("_by1"),
    ).select("*", F.explode(F.sequence("_by0", "_by1")).alias("_by")).drop("_by0", "_by1")
    req = req.withColumn("_day", F.col("day"))
    # One pass over the (small) request side gives its size, for the broadcast decision, and its
    # extent, which becomes plain predicates on the cube that reach the Parquet scan and skip row
    # groups outside the requested days, area and depths.
    span = req.agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("_day").alias("days"),
        F.min("min_lon").alias("x0"), F.max("max_lon").alias("x1"),
        F.min("min_lat").alias("y0"), F.max("max_lat").alias("y1"),
        F.min("_zlo").alias("z0"), F.max("z_max").alias("z1"),
    ).first()
    req = broadcast_if_small(req, rows=span["n"])
    if span["n"]:
        cube = on_days(cube, span["days"]).filter(
            F.col("lon").between(float(span["x0"]), float(span["x1"]))
            & F.col("lat").between(float(span["y0"]), float(span["y1"]))
            & F.col("depth").between(float(span["z0"]), float(span["z1"]))
        )
    c = cube.select(
        utc_date(F.col("time")).alias("_day"),
        _bucket(F.col("lon"), side).alias("_bx"),
        _bucket(F.col("lat"), side).alias("_by"),
        "time", "depth", "depth_idx", "j", "i", "lon", "lat", *variables,
    )
    depth_ok = (F.col("depth") > F.col("_zlo")) if depth_above else (F.col("depth") >= F.col("_zlo"))
    joined = c.join(req, ["_day", "_bx", "_by"]).filter(
        F.col("lon").between(F.col("min_lon"), F.col("max_lon"))
        & F.col("lat").between(F.col("min_lat"), F.col("max_lat"))
        & depth_ok
        & (F.col("depth") <= F.col("z_max"))
    )
    out_cols = [*carry, "time", "depth", "depth_idx", "j", "i", "lon", "lat", *variables]
    return joined.select(*out_cols).distinct()


def stored_requests(log: DataFrame) -> DataFrame:
    """Per tile-day, the deepest ``z_max`` of successful, non-empty stored attempts."""
    ok = (F.lower(F.trim(F.col("status"))) == "ok") & (F.col("n_rows") > 0)
    return log.filter(ok).groupBy("tile_id", "day").agg(F.max("z_max").alias("stored_z_max"))


def pending_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Requests not yet stored deep enough, with ``stored_z_max`` of what is stored (else NULL)."""
    stored = stored_requests(log)
    joined = requests.join(stored, ["tile_id", "day"], "left")
    done = F.coalesce(F.col("stored_z_max") >= F.col("z_max"), F.lit(False))
    return joined.filter(~done)


def coverage_diff(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Tile-days requested but not stored ('missing') and stored but never requested ('extra')."""
    asked = requests.select("tile_id", "day").distinct()
    stored = stored_requests(log).select("tile_id", "day")
    missing = asked.join(stored, ["tile_id", "day"], "left_anti").select(F.lit("missing").alias("side"), "tile_id", "day")
    extra = stored.join(asked, ["tile_id", "day"], "left_anti").select(F.lit("extra").alias("side"), "tile_id", "day")
    return missing.unionByName(extra)


def store_log_audit(log: DataFrame, files: DataFrame) -> DataFrame:
    """Tile-days on which the extraction log and the stored files (``path, length``) disagree.

    ``lost`` is logged without a file, ``empty`` is logged with empty files only, and ``unlogged`` has data
    that the log does not know. Paths that do not name a tile and a real day are ignored.
    """
    tile_day = r"/nc/([0-9]{1,18})/([0-9]{4}-[0-9]{2}-[0-9]{2})[.]nc\z"
    stored = (
        files.where(F.col("path").rlike(tile_day))
        .select(
            F.regexp_extract("path", tile_day, 1).cast("bigint").alias("tile_id"),
            F.try_to_date(F.regexp_extract("path", tile_day, 2), "yyyy-MM-dd").alias("day"), "length",
        )
        .where("day is not null").groupBy("tile_id", "day")
        .agg(F.count("*").alias("n_files"), F.sum("length").alias("bytes"))
    )
    logged = stored_requests(log).select("tile_id", "day", F.lit(True).alias("logged"))
    state = (
        F.when(F.col("logged") & F.col("n_files").isNull(), "lost")
        .when(F.col("logged") & (F.col("bytes") == 0), "empty")
        .when(F.col("logged").isNull() & (F.col("bytes") > 0), "unlogged")
    )
    return (
        logged.join(stored, ["tile_id", "day"], "full").withColumn("state", state).where("state is not null")
        .select("tile_id", "day", "state", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_files", "bytes")))
    )
