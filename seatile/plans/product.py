"""The resumable product: per-box, per-tile series of ocean conditions at tile-days.

``extract_product`` builds requests for tile-days, owned by latitude bands of the tiles' extent,
skips those the extraction log marks as done, and returns the cube rows for the rest.
``run_extract_product`` writes them (appending, partitioned by ``bbox_id`` and ordered by tile and
time) and then appends one log row per completed request, matched or empty. A stop between the two
writes only means the unlogged requests are redone on restart: every write is a run with an id of its own, and
readers take only the runs that the log names. Nothing stored is compared or deleted.
"""

from __future__ import annotations

import csv
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from seatile.operators import extract, regions
from seatile.plans.tile_tables import HaulWorkspace
from seatile.session import materialize, stage_tables

# Names the write that a stored row and a log row belong to.
RUN = "run_id"
LOG_SCHEMA = "tile_id BIGINT, day DATE, z_max DOUBLE, n_rows BIGINT, status STRING, finished_at TIMESTAMP"


def read_if_exists(spark: SparkSession, path: str | None, schema: str | None = None) -> DataFrame | None:
    """A Parquet dataset when ``path`` holds one, else None."""
    if not path:
        return None
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def tile_bands(ws: HaulWorkspace, n_bands: int = 1) -> DataFrame:
    """Latitude bands of the extent of the requested tiles' centres: ``band, bbox_id`` and band box."""
    td = ws.tile_days.filter(F.col("tile_id") >= 0)
    extent = td.agg(
        F.min("tile_lon_center").alias("min_lon"), F.min("tile_lat_center").alias("min_lat"),
        F.max("tile_lon_center").alias("max_lon"), F.max("tile_lat_center").alias("max_lat"),
    ).select(F.lit(0).cast("bigint").alias("box_id"), "*")
    return regions.band_table(extent, n_bands).drop("box_id")


def band_requests(ws: HaulWorkspace, n_bands: int = 1) -> DataFrame:
    """Requests for every tile-day, each owned by the first band holding its tile centre."""
    bands = tile_bands(ws, n_bands)
    tiles = ws.tile_days.filter(F.col("tile_id") >= 0).select(
        "tile_id", F.col("tile_lon_center").alias("tile_lon"), F.col("tile_lat_center").alias("tile_lat")
    ).distinct()
    owner = regions.first_containing_box(
        tiles, bands, "tile_id", "tile_lon", "tile_lat", box_cols=("band", "bbox_id"), order_col="band"
    )
    reqs = extract.requests_from_tile_days(ws.tile_days, ws.half_width)
    return reqs.join(owner.select("tile_id", "bbox_id"), "tile_id")


def pending_band_requests(ws: HaulWorkspace, log: DataFrame, n_bands: int = 1) -> DataFrame:
    return extract.pending_requests(band_requests(ws, n_bands), log)


def extract_product(ws: HaulWorkspace, cube: DataFrame, log: DataFrame, n_bands: int = 1) -> DataFrame:
    """Cube rows for every request the log does not mark as done, with the owning ``bbox_id``."""
    pending = pending_band_requests(ws, log, n_bands)
    rows = extract.extract_for_requests(
        pending, cube, ws.grid.lon_spacing(), carry=("bbox_id", "tile_id", "day")
    )
    return rows.select("bbox_id", "tile_id", "time", "depth", "lon", "lat", "thetao", "so").distinct()


def append_run(rows: DataFrame, folder: str, by: tuple[str, ...]) -> str:
    """Append ``rows`` under ``folder`` as a run of their own and return its id; readers ignore it until it is logged."""
    run = uuid.uuid4().hex
    rows.withColumn(RUN, F.lit(run)).write.mode("append").partitionBy(RUN, *by).parquet(folder)
    return run


def log_run(requests: DataFrame, run: str, log_dir: str) -> None:
    """Log the requests that ``run`` completed. They go into one file, so the run becomes visible as a whole."""
    done = requests.select(
        "tile_id", "day", "z_max", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit("ok").alias("status"), F.current_timestamp().alias("finished_at"), F.lit(run).alias(RUN),
    )
    done.coalesce(1).write.mode("append").parquet(log_dir)


def stored_product(spark: SparkSession, product_dir: str, log_dir: str) -> DataFrame:
    """The rows of all logged runs. What an interrupted run left behind is skipped, not compared."""
    runs = [r[0] for r in spark.read.parquet(log_dir).select(RUN).distinct().collect()]
    return spark.read.parquet(product_dir).filter(F.col(RUN).isin(runs)).drop(RUN)


def run_extract_product(
    ws: HaulWorkspace, cube: DataFrame, log: DataFrame, product_dir: str, log_dir: str, n_bands: int = 1
) -> int:
    """Extract pending requests, append rows under ``product_dir`` and log them under ``log_dir``.

    The log read is the given ``log`` plus everything already appended under ``log_dir``, so a rerun
    adds nothing. Of requests that this store holds less deep, only the deeper levels are added. Read the
    result with ``stored_product``. Returns the number of rows written.
    """
    spark = cube.sparkSession
    own_log = read_if_exists(spark, log_dir, LOG_SCHEMA)
    full_log = log.select(*[c.split()[0] for c in LOG_SCHEMA.split(", ")])
    if own_log is not None:
        full_log = full_log.unionByName(own_log)
    # What the workspace keeps for later jobs is computed before the block, which deletes its own stages.
    pending = pending_band_requests(ws, full_log, n_bands).drop("stored_z_max")
    with stage_tables(spark):
        pending = materialize(pending)
        rows = extract.extract_for_requests(
            pending, cube, ws.grid.lon_spacing(), carry=("bbox_id", "tile_id", "day")
        ).select("bbox_id", "tile_id", "day", "time", "depth", "lon", "lat", "thetao", "so").distinct()
        if own_log is not None:
            rows = rows.join(extract.stored_requests(own_log), ["tile_id", "day"], "left").filter(
                F.col("stored_z_max").isNull() | (F.col("depth") > F.col("stored_z_max"))
            ).drop("stored_z_max")
        rows = materialize(rows)
        run = append_run(
            rows.repartition("bbox_id", "tile_id")
            .sortWithinPartitions("bbox_id", "tile_id", "time", "depth", "lon", "lat").drop("day"),
            product_dir, ("bbox_id",),
        )
        counts = rows.groupBy("tile_id", "day").agg(F.count("*").alias("n_rows"))
        log_run(pending.join(counts, ["tile_id", "day"], "left"), run, log_dir)
        return rows.count()


def tile_series(rows: DataFrame) -> DataFrame:
    """Rows numbered 1.. within each ``(bbox_id, tile_id)`` by time, depth, lon and lat.

    A tile's series is bounded by its days × levels (never by the number of hauls), so one window
    group per tile stays small.
    """
    w = Window.partitionBy("bbox_id", "tile_id").orderBy("time", "depth", "lon", "lat")
    return rows.select(
        "bbox_id", "tile_id", F.row_number().over(w).cast("bigint").alias("seq"),
        "time", "depth", "lon", "lat", "thetao", "so",
    )


def write_tile_series(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write each tile's series in seq order, partitioned by ``bbox_id``; finished tiles are skipped.

    A tile is finished when ``out_dir`` already holds a non-empty series for it. Returns the series
    that were written.
    """
    spark = rows.sparkSession
    series = tile_series(rows)
    done = read_if_exists(spark, out_dir)
    if done is not None:
        finished = done.groupBy("bbox_id", "tile_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 0")
        series = series.join(finished.select("bbox_id", "tile_id"), ["bbox_id", "tile_id"], "left_anti")
    (
        series.repartition("bbox_id", "tile_id")
        .sortWithinPartitions("bbox_id", "tile_id", "seq")
        .write.mode("append")
        .partitionBy("bbox_id")
        .parquet(out_dir)
    )
    return series


# Types of the product's series columns when read back from text.
SERIES_TYPES = {
    "seq": "bigint", "time": "timestamp", "depth": "double", "lon": "double", "lat": "double",
    "thetao": "float", "so": "float",
}


def amalgamate_tiles(spark: SparkSession, product_root: str, types: dict[str, str] | None = None) -> DataFrame:
    """Every ``*/csv/all/*.csv`` series under ``product_root`` in one table, columns aligned by name.

    ``tile_id`` comes from the first run of digits in each file's name. Known series columns get
    their types back (``types`` overrides); others stay text. No files gives an empty table.

    There may be a file per sea tile of a fine grid, so tasks open them, each file once. The driver only sees the
    different header lines. A task holds one file at a time: a tile's series, bounded by its days × levels.
    """
    texts = spark.read.text(product_root, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True)
    stem = F.regexp_replace(F.col("_metadata.file_name"), r"[.][^.]*$", "")
    files = materialize(
        texts.filter(F.col("_metadata.file_path").contains("/csv/all/"))
        .select(F.regexp_extract(stem, r"([0-9]+)", 1).cast("bigint").alias("tile_id"), F.split("value", r"\r\n|\r|\n").alias("lines"))
        .select("tile_id", F.col("lines")[0].alias("header"), F.slice("lines", 2, F.size("lines")).alias("lines"))
        .filter("header <> ''")
    )
    headers = {
        r.header: [name.strip() for name in next(csv.reader([r.header.lstrip("\ufeff")]))] for r in files.select("header").distinct().collect()
    }
    if not headers:
        return spark.createDataFrame([], "tile_id BIGINT")
    wanted = {**SERIES_TYPES, **(types or {})}
    width = max(map(len, headers.values()))
    rows = files.select("tile_id", "header", F.explode("lines").alias("line")).filter(F.trim("line") != "").select(
        "tile_id", "header", F.from_csv("line", ", ".join(f"_{k} STRING" for k in range(width))).alias("fields")
    )

    def field(name: str) -> Column:
        """The field called ``name``, wherever the row's file has it."""
        places = [F.when(F.col("header") == line, F.col(f"fields._{names.index(name)}")) for line, names in headers.items() if name in names]
        return F.coalesce(*places).cast(wanted.get(name, "string")).alias(name)

    found = dict.fromkeys(name for names in sorted(headers.values()) for name in names if name != "tile_id")
    return rows.select("tile_id", *map(field, found))


def publish(tables: dict[str, DataFrame], prefix: str, slug: str, compression: str = "zstd") -> dict[str, str]:
    """Write each result table compressed under ``<prefix>/<slug>/<name>`` on any Hadoop file system.

    ``prefix`` may be any URI Spark can write (object store, HDFS, a shared folder). Publishing only
    writes: it never deletes its inputs. Returns the written paths by table name.
    """
    written = {}
    base = f"{prefix.rstrip('/')}/{slug}"
    for name, df in tables.items():
        path = f"{base}/{name}"
        df.write.mode("overwrite").option("compression", compression).parquet(path)
        written[name] = path
    return written


def published_manifest(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """``table, file, bytes, rows`` for every file of the published tables, read back from storage."""
    out = None
    for name, path in sorted(written.items()):
        files = (
            spark.read.parquet(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
            .groupBy("file")
            .agg(F.max("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table"), "file", "bytes", "rows")
        )
        out = files if out is None else out.unionByName(files)
    if out is None:
        return spark.createDataFrame([], "table STRING, file STRING, bytes BIGINT, rows BIGINT")
    return out
