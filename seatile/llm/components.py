"""Connected components of a table of links, by repeated grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id in ``links`` (a, b) with the smallest id it reaches: rows (id, component).

    Alternates two steps: every id hands its larger neighbours its smallest neighbour, then its smaller
    ones. Both keep components whole and shrink paths to stars in a logarithmic number of rounds; when
    only stars are left, their centres are the components. No step gathers the links of one id in memory.
    Ids must not be null; repeated links and links of an id to itself do no harm. The smallest id of a
    component has no row, since it is its own label.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    while True:
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
        edges = materialize(
            large.join(smallest, "u").select(moved.alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        )
        several = edges.groupBy("u").agg(F.count("*").alias("n")).where("n > 1").select("u")
        if edges.select(F.col("v").alias("u")).join(edges, "u", "left_semi").unionByName(several).isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
