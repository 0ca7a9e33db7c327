"""A global 1-based rank without a single-task window.

Rows are range-partitioned and sorted on the order columns, each row takes its position inside its
partition from ``monotonically_increasing_id`` (partition index in the high bits, position in the low
33 bits), and a running count over the per-partition sizes (one row per partition) gives the offsets.
The sorted frame is materialised first, so both passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatile.session import materialize

POSITION_BITS = 33


def global_rank(df: DataFrame, order_cols, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with ``rank_col``: the 1-based position in ascending ``order_cols`` order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    ids = materialize(ordered.withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_id"), POSITION_BITS)
    pos = F.col("_id").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    sizes = ids.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_p",
        F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    return (
        ids.withColumn("_p", part)
        .join(F.broadcast(offsets), "_p")
        .withColumn(rank_col, (F.col("_off") + pos + 1).cast("bigint"))
        .drop("_id", "_p", "_off")
    )
