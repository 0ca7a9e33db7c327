"""Declared schemas of the input tables and a reader that checks required columns up front.

Each table is one Parquet dataset named ``<name>.parquet`` under a tables folder. The reader checks
the file schema (footer only) before any row is read, then reads with the declared schema so column
types never depend on inference.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatile.sources.csvfiles import files_by_header, list_files, read_csv_files

SCHEMAS: dict[str, str] = {
    "haul_records": (
        "row_no BIGINT, idlance BIGINT, vessel_code STRING, dia STRING, lon_inicio STRING, "
        "lat_inicio STRING, lon_final STRING, lat_final STRING, profmax DOUBLE, profmin DOUBLE, "
        "loaded_at TIMESTAMP"
    ),
    "haul_fixes": "haul_id BIGINT, lon_corrected DOUBLE, note STRING",
    "grid_cells": "j INT, i INT, lon DOUBLE, lat DOUBLE, mask DOUBLE, bottom_depth DOUBLE",
    "ocean_cube": (
        "time TIMESTAMP, depth_idx BIGINT, depth DOUBLE, j INT, i INT, lon DOUBLE, lat DOUBLE, "
        "thetao FLOAT, so FLOAT, source_file STRING"
    ),
    "ocean_history": (
        "time TIMESTAMP, depth_idx BIGINT, depth DOUBLE, j BIGINT, i BIGINT, lon DOUBLE, lat DOUBLE, "
        "thetao FLOAT, so FLOAT, source_file STRING"
    ),
    "ocean_surface": "time TIMESTAMP, j INT, i INT, lon DOUBLE, lat DOUBLE, zos FLOAT, source_file STRING",
    "layer_attrs": "source_file STRING, variable STRING, long_name STRING, units STRING, fill_value DOUBLE",
    "extract_log": (
        "tile_id BIGINT, day DATE, z_max DOUBLE, n_rows BIGINT, status STRING, finished_at TIMESTAMP"
    ),
    "product_files": "path STRING, length BIGINT, modified TIMESTAMP",
    "fetch_windows": (
        "window_id BIGINT, start_text STRING, end_text STRING, n_chunks INT, block_seconds BIGINT"
    ),
    "region_boxes": (
        "box_id BIGINT, box_name STRING, min_lon DOUBLE, min_lat DOUBLE, max_lon DOUBLE, "
        "max_lat DOUBLE, year INT, variables ARRAY<STRING>, cell_deg DOUBLE, max_err_km2 DOUBLE"
    ),
}

# Columns a job cannot run without; checked before rows are read.
REQUIRED: dict[str, tuple[str, ...]] = {
    "haul_records": (
        "row_no", "idlance", "dia", "lon_inicio", "lat_inicio", "lon_final", "lat_final",
        "profmax", "profmin",
    ),
    "haul_fixes": ("haul_id", "lon_corrected"),
    "grid_cells": ("j", "i", "lon", "lat", "mask"),
    "ocean_cube": ("time", "depth_idx", "depth", "j", "i", "lon", "lat"),
    "ocean_history": ("time", "depth_idx", "depth", "j", "i"),
    "ocean_surface": ("time", "j", "i", "lon", "lat"),
    "layer_attrs": ("source_file", "variable"),
    "extract_log": ("tile_id", "day", "z_max", "n_rows", "status"),
    "product_files": ("path", "length"),
    "fetch_windows": ("window_id", "start_text", "end_text"),
    "region_boxes": ("box_id", "min_lon", "min_lat", "max_lon", "max_lat"),
}


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def require_columns(columns, required, what: str) -> None:
    missing = [c for c in required if c not in set(columns)]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema after checking its required columns."""
    path = table_path(tables_dir, name)
    file_schema = spark.read.parquet(path).schema
    require_columns(file_schema.fieldNames(), REQUIRED.get(name, ()), f"table {name}")
    declared = StructType.fromDDL(SCHEMAS[name])
    present = set(file_schema.fieldNames())
    df = spark.read.schema(declared).parquet(path)
    # Declared columns absent from the file read as NULL; keep them so downstream code sees one shape.
    return df.select([F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in declared.fields])


def read_csv_table(
    spark: SparkSession, path: str, name: str, encoding: str = "UTF-8", separator: str = ",", line_breaks: bool = True
) -> DataFrame:
    """A table exported as CSV files with header lines, read with its declared schema.

    Columns bind by name, whatever their order in each file. Every file must have the required columns,
    which is checked before any row is read. Raw haul exports are often Latin-1
    (``encoding="ISO-8859-1"``). Numeric fields that hold NaN become NULL.
    """
    groups = files_by_header(spark, list_files(spark, path), encoding, separator)
    for header, files in groups.items():
        require_columns(header, REQUIRED.get(name, ()), f"{files[0]} of table {name}")
    return read_csv_files(spark, groups, StructType.fromDDL(SCHEMAS[name]), encoding, separator, line_breaks)


class Tables:
    """Lazy access to the input tables of one folder; each table is read at most once per instance.

    ``frames`` replaces some tables with DataFrames, for instance the haul lines seen so far by a
    stream, while the others are still read from the folder.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.frames = dict(frames or {})

    def read(self, name: str) -> DataFrame:
        """The table ``name``: a frame given at construction, else the Parquet dataset in the folder."""
        if name in self.frames:
            return self.frames[name]
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def haul_records(self) -> DataFrame:
        return self.read("haul_records")

    @cached_property
    def haul_fixes(self) -> DataFrame:
        return self.read("haul_fixes")

    @cached_property
    def grid_cells(self) -> DataFrame:
        return self.read("grid_cells")

    @cached_property
    def ocean_cube(self) -> DataFrame:
        return self.read("ocean_cube")

    @cached_property
    def ocean_history(self) -> DataFrame:
        return self.read("ocean_history")

    @cached_property
    def ocean_surface(self) -> DataFrame:
        return self.read("ocean_surface")

    @cached_property
    def layer_attrs(self) -> DataFrame:
        return self.read("layer_attrs")

    @cached_property
    def extract_log(self) -> DataFrame:
        return self.read("extract_log")

    @cached_property
    def product_files(self) -> DataFrame:
        return self.read("product_files")

    @cached_property
    def fetch_windows(self) -> DataFrame:
        return self.read("fetch_windows")

    @cached_property
    def region_boxes(self) -> DataFrame:
        return self.read("region_boxes")


def haul_log_ingest(records: DataFrame) -> DataFrame:
    """The raw haul log as loaded: every row and value unchanged, except NaN depths become NULL."""
    require_columns(records.columns, REQUIRED["haul_records"], "haul log")
    return records.select(
        "row_no", "idlance", "vessel_code", "dia", "lon_inicio", "lat_inicio", "lon_final",
        "lat_final",
        F.nanvl("profmax", F.lit(None).cast("double")).alias("profmax"),
        F.nanvl("profmin", F.lit(None).cast("double")).alias("profmin"),
        "loaded_at",
    )
