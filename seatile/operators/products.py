"""Product file listings: what each stored file holds, read from its path, and monthly blocks.

A listing is a table ``path, length`` (from a ``binaryFile`` scan or the store's inventory). Names
are parsed with column expressions, so a listing of millions of files is one narrow pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatile.functions.names import base_name, file_name, first_digits, name_key, name_period, name_slug


def file_manifest(files: DataFrame) -> DataFrame:
    """``path, length, period, slug, tile_id, empty`` for every listed file."""
    name = file_name(F.col("path"))
    tile = F.when(F.col("path").contains("/csv/all/"), first_digits(base_name(name)))
    return files.select(
        "path",
        "length",
        name_period(name).alias("period"),
        name_slug(name).alias("slug"),
        tile.alias("tile_id"),
        (F.col("length") == 0).alias("empty"),
    )


def monthly_files(files: DataFrame, folder: str = "monthly/") -> DataFrame:
    """Listed CSV files directly under the monthly folder (extension in any case)."""
    return files.filter(F.col("path").startswith(folder) & F.lower(F.col("path")).endswith(".csv"))


def period_blocks(files: DataFrame, n: int | None = None) -> DataFrame:
    """Monthly files grouped n at a time in name order, each labelled by its first and last month.

    ``label`` is ``<first key>__to__<last key>__<first slug>`` (the last file's slug when the first is
    empty). Without ``n`` all files form block 0. The window runs over the monthly files only, whose
    number is bounded by the months stored.
    """
    if n is not None and n <= 0:
        raise ValueError("files per block must be positive")
    m = monthly_files(files).select("path", file_name(F.col("path")).alias("_name"))
    if m.isEmpty():
        raise ValueError("no monthly files to group")
    rank = F.row_number().over(Window.orderBy("_name", "path"))
    ranked = m.select("*", rank.alias("_rank"))
    block = F.lit(0) if n is None else F.floor((F.col("_rank") - 1) / F.lit(int(n))).cast("int")
    ranked = ranked.select("*", block.alias("block"), name_key(F.col("_name")).alias("_key"),
                           name_slug(F.col("_name")).alias("_slug"))
    ends = ranked.groupBy("block").agg(
        F.min(F.struct("_rank", "_key", "_slug")).alias("_first"),
        F.max(F.struct("_rank", "_key", "_slug")).alias("_last"),
    )
    slug = F.when(F.col("_first._slug") != "", F.col("_first._slug")).otherwise(F.col("_last._slug"))
    label = F.concat(F.col("_first._key"), F.lit("__to__"), F.col("_last._key"), F.lit("__"), slug)
    labels = ends.select("block", label.alias("label"))
    return ranked.join(F.broadcast(labels), "block").select("path", F.col("block").cast("int"), "label")
