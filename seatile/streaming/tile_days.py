"""Tile-days kept up to date while haul lines arrive as a stream, late lines included.

Each micro-batch does three things:

1. **Lines.** Its lines are appended to a line log as they are.
2. **Points.** The first of its lines per haul id is cleaned and appended to a point log, with the sea tile of
   every point that lies well inside one. Hauls that earlier batches logged as well are looked up by their id:
   the line with the lowest ``row_no`` counts, even if it arrives last, and the other one is listed as replaced.
3. **Tile-days.** They are counted from the points that weren't replaced. The reference latitude (median of all
   point latitudes) moves as points arrive, but it can't change the tiles logged. Only points off the sea, or on
   the border of two cells, are assigned anew. The result equals the batch job's over all lines read so far.

All state is in these logs, on storage. None is held in memory between batches, however many hauls there are.

Corrections are taken as they are when a haul's line is cleaned; ``rebuild`` recomputes everything with
the present ones.

Restarts: the stream's checkpoint records the last committed batch. A batch
that is replayed after a failure overwrites its own log and result partitions (dynamic partition
overwrite), so replays never duplicate rows. Results of batch ``n`` live in ``tile_days/batch_id=n``, and
``finished`` lists the batches whose result is whole; ``latest`` reads the newest of them, which is empty as long
as no line gave a point. Stage tables of a micro-batch are deleted once its result is written.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from seatile.operators import cleaning, extract, nearest
from seatile.operators.grid import TileGrid
from seatile.plans.tile_tables import HaulWorkspace, tile_days_table
from seatile.session import broadcast_if_small, materialize, stage_tables
from seatile.sources.tables import REQUIRED, SCHEMAS, Tables, require_columns

LINE_COLUMNS = (
    "row_no", "idlance", "vessel_code", "dia", "lon_inicio", "lat_inicio", "lon_final", "lat_final",
    "profmax", "profmin",
)

POINT_LOG = (
    "haul_id BIGINT, row_no BIGINT, kept BOOLEAN, lon DOUBLE, lat DOUBLE, depth DOUBLE, day DATE, tile_id BIGINT, "
    "tile_lon_center DOUBLE, tile_lat_center DOUBLE"
)
# The hauls whose point in the log of batch ``logged_in`` no longer counts.
REPLACED = "haul_id BIGINT, logged_in INT"
TILE_DAYS = "tile_id BIGINT, tile_lon_center DOUBLE, tile_lat_center DOUBLE, time TIMESTAMP, deepest_depth DOUBLE"


def haul_line_schema() -> StructType:
    """Schema of the haul log, for file streams that need one declared."""
    return StructType.fromDDL(SCHEMAS["haul_records"])


def change_log_schema() -> StructType:
    """Schema of the line log: the line fields and the batch that logged them."""
    fields = [f for f in haul_line_schema().fields if f.name in LINE_COLUMNS]
    return StructType([*fields, StructField("batch_id", IntegerType())])


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


class IncrementalTileDays:
    """Maintains the tile-day table of a haul-line stream under ``state_dir``.

    ``tables_dir`` holds the corrections, the grid and its attributes; the haul lines come from the
    stream given to ``start``. ``state_dir`` should be on shared storage, such as the folder named by
    ``spark.checkpoint.dir``, so any executor or a restarted application can read it.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, state_dir: str, sea_value: int = 1):
        self.spark = spark
        self.tables_dir = tables_dir
        base = state_dir.rstrip("/")
        self.checkpoint_path = f"{base}/checkpoint"
        self.log_path = f"{base}/lines"
        self.points_path = f"{base}/points"
        self.replaced_path = f"{base}/replaced"
        self.result_path = f"{base}/tile_days"
        self.finished_path = f"{base}/finished"
        self.sea_value = sea_value

    def first_lines(self, up_to_batch: int | None = None) -> DataFrame:
        """First line of every id logged so far (up to and including ``up_to_batch``)."""
        log = self.spark.read.schema(change_log_schema()).parquet(self.log_path)
        if up_to_batch is not None:
            log = log.filter(F.col("batch_id") <= F.lit(int(up_to_batch)))
        return cleaning.dedupe_first(log.drop("batch_id")).drop("n_lines")

    @cached_property
    def grid(self) -> TileGrid:
        """The static grid and tile numbering, built once and reused by every micro-batch."""
        tables = Tables(self.spark, self.tables_dir)
        return TileGrid.build(tables.grid_cells, tables.layer_attrs, sea_value=self.sea_value)

    def rebuild(self, up_to_batch: int | None = None) -> DataFrame:
        """Tile-days of all first lines logged so far, computed from scratch as the batch job does."""
        tables = Tables(self.spark, self.tables_dir, frames={"haul_records": self.first_lines(up_to_batch)})
        self.grid.require_sea()
        return tile_days_table(HaulWorkspace(tables, sea_value=self.sea_value, grid=self.grid))

    def points(self, up_to_batch: int) -> DataFrame:
        """The clean point of every haul after ``up_to_batch``, with its tile where that is settled."""
        def logged(schema: str, path: str) -> DataFrame:
            return self.spark.read.schema(f"{schema}, batch_id INT").parquet(path).filter(F.col("batch_id") <= int(up_to_batch))

        points = logged(POINT_LOG, self.points_path).filter("kept").drop("kept", "row_no")
        replaced = broadcast_if_small(logged(REPLACED, self.replaced_path).select(F.col("haul_id").alias("id"), "logged_in"))
        gone = F.col("haul_id").eqNullSafe(F.col("id")) & (F.col("batch_id") == F.col("logged_in"))
        return points.join(replaced, gone, "left_anti").drop("batch_id")

    def _write(self, rows: DataFrame, batch_id: int, path: str) -> None:
        (
            rows.withColumn("batch_id", F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    def _log_points(self, batch_id: int) -> None:
        """Clean the batch's first line of each haul; those that give no point are logged as such."""
        lines = self.spark.read.schema(change_log_schema()).parquet(self.log_path).filter(F.col("batch_id") == batch_id)
        fixes = Tables(self.spark, self.tables_dir).haul_fixes
        cleaned = cleaning.annotate_first_lines(lines.drop("batch_id"), fixes).select(
            F.col("idlance").alias("haul_id"), "row_no", (F.col("reason") == "kept").alias("kept"), "date", "lon", "lat", "depth"
        )
        settled = nearest.settled_tile(extract.with_day(cleaned), self.grid)
        self._write(settled.select(*_names(POINT_LOG)), batch_id, self.points_path)

    def _log_replaced(self, batch_id: int) -> None:
        """Of each haul that an earlier batch logged too, list the point whose line comes later in the file."""
        log = self.spark.read.schema(f"{POINT_LOG}, batch_id INT").parquet(self.points_path)
        new = log.filter(F.col("batch_id") == batch_id).select(F.col("haul_id").alias("id"), F.col("row_no").alias("new_row"))
        both = log.filter(F.col("batch_id") < batch_id).join(new, F.col("haul_id").eqNullSafe(F.col("id")))
        loser = F.when(F.col("row_no") > F.col("new_row"), F.col("batch_id")).otherwise(F.lit(batch_id))
        self._write(both.select("haul_id", loser.alias("logged_in")), batch_id, self.replaced_path)

    def _assigned(self, points: DataFrame) -> DataFrame:
        """Every point with its nearest tile; only those without a settled one are searched for."""
        lat0 = nearest.exact_median(points, "lat")
        open_points = points.filter(F.col("tile_id").isNull())
        if lat0 is None or open_points.isEmpty():
            return points
        found = nearest.nearest_tile(open_points.select("haul_id", "day", "lon", "lat", "depth"), self.grid, lat0)
        return points.filter(F.col("tile_id").isNotNull()).unionByName(found.select(*points.columns))

    def _process_batch(self, lines: DataFrame, batch_id: int) -> None:
        self.grid.require_sea()
        # Build the grid's axes outside the block: they are reused by every later batch.
        self.grid.axes()
        with stage_tables(self.spark):
            self._write(lines, batch_id, self.log_path)
            self._log_points(batch_id)
            self._log_replaced(batch_id)
            days = extract.tile_days(self._assigned(materialize(self.points(batch_id))))
            self._write(days.select(*_names(TILE_DAYS)), batch_id, self.result_path)
        self._write(self.spark.range(1).select("id"), batch_id, self.finished_path)

    def start(self, lines: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start the stream over ``lines`` (a streaming DataFrame of haul lines).

        ``trigger`` is passed to ``DataStreamWriter.trigger``; the default processes what is
        available and stops. Restarting with the same ``state_dir`` resumes after the last
        committed batch.
        """
        require_columns(lines.columns, REQUIRED["haul_records"], "haul line stream")
        writer = (
            lines.select(*(c for c in LINE_COLUMNS if c in lines.columns))
            .writeStream.option("checkpointLocation", self.checkpoint_path)
            .foreachBatch(self._process_batch)
        )
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()

    def latest(self) -> DataFrame:
        """The tile-day table of the newest finished batch."""
        newest = self.spark.read.parquet(self.finished_path).agg(F.max("batch_id")).first()[0]
        results = self.spark.read.schema(f"{TILE_DAYS}, batch_id INT").parquet(self.result_path)
        return results.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id")
