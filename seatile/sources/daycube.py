"""A cube stored by day, so that a job reads only the days it needs.

Each UTC day is a partition of its own, and rows are sorted by cell within it, so that Parquet statistics
skip the row groups of other regions as well. A request for two days a year apart reads two days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from seatile.functions.timeutil import utc_date

# Partition column of a stored cube: the UTC day of ``time``.
DAY = "stored_day"


def write_day_cube(cube: DataFrame, path: str) -> None:
    """Add the rows of ``cube`` (or a surface layer) to the cube stored by day under ``path``.

    Rows added twice are copies, which extraction counts once. Days are dealt over tasks by ranges of day and cell, so a large day is written by several tasks.
    """
    (
        cube.withColumn(DAY, utc_date(F.col("time"))).repartitionByRange(DAY, "j", "i")
        .sortWithinPartitions(DAY, "j", "i", "time")
        .write.mode("append").partitionBy(DAY).parquet(path)
    )


def read_day_cube(spark: SparkSession, path: str) -> DataFrame:
    """A cube stored by day, with its partition column; extraction jobs take it in place of any other cube."""
    stored = spark.read.parquet(path).schema
    fields = [f for f in stored.fields if f.name != DAY]
    return spark.read.schema(StructType([*fields, StructField(DAY, DateType())])).parquet(path)


def on_days(cube: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """The rows of the UTC ``days``, by predicates that reach the scan.

    A cube stored by day is read on exactly these days. Of any other cube, the row groups outside their
    span are skipped, and rows of other days in between remain.
    """
    days = sorted(days)
    if not days:
        return cube.limit(0)
    start, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (days[0], days[-1]))
    found = cube.filter((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end + dt.timedelta(days=1))))
    return found.filter(F.col(DAY).isin(days)).drop(DAY) if DAY in cube.columns else found


def in_years(cube: DataFrame, boxes: DataFrame) -> DataFrame:
    """The rows from the first to the last ``year`` of ``boxes``, by predicates that reach the scan."""
    span = boxes.agg(F.min("year").alias("first"), F.max("year").alias("last")).first()
    if span["first"] is None:
        return cube.limit(0)
    start, end = (dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in (span["first"], span["last"] + 1))
    found = cube.filter((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
    return found.filter((F.col(DAY) >= F.lit(start.date())) & (F.col(DAY) < F.lit(end.date()))).drop(DAY) if DAY in cube.columns else found
