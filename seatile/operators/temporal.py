"""Time windows: UTC normalisation, splitting into blocks, and monthly periods.

Block arithmetic runs on microseconds since the epoch (``unix_micros``), so it is exact and does not
depend on the session time zone. Each window explodes into its own blocks; windows are independent,
so the work spreads over tasks with the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.functions.timeutil import MICROS_PER_SECOND, parse_utc_text


def normalize_utc(windows: DataFrame) -> DataFrame:
    """``window_id, start_utc, end_utc, reason``; rejected rows have NULL times and a reason."""
    parsed = windows.select(
        "*",
        parse_utc_text(F.col("start_text")).alias("_s"),
        parse_utc_text(F.col("end_text")).alias("_e"),
    )
    reason = F.when(F.col("_s").isNull(), F.lit("bad_start")).when(F.col("_e").isNull(), F.lit("bad_end"))
    ok = reason.isNull()
    return parsed.select(
        "window_id",
        F.when(ok, F.col("_s")).alias("start_utc"),
        F.when(ok, F.col("_e")).alias("end_utc"),
        reason.alias("reason"),
    )


def _checked(windows: DataFrame, size_col: str) -> DataFrame:
    """Windows with parsed times and a rejection reason for times, order or block size."""
    norm = normalize_utc(windows).join(windows.select("window_id", size_col), "window_id")
    why = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("end_utc") <= F.col("start_utc"), F.lit("end_not_after_start"))
        .when(F.col(size_col).isNull() | (F.col(size_col) <= 0), F.lit(f"bad_{size_col}"))
    )
    return norm.select("window_id", "start_utc", "end_utc", size_col, why.alias("reason"))


def rejected_windows(windows: DataFrame, size_col: str = "n_chunks") -> DataFrame:
    """Windows that cannot be split, with the reason."""
    return _checked(windows, size_col).filter(F.col("reason").isNotNull()).select("window_id", "reason")


def _round_half_even_div(total: str, n: str):
    """Integer ``total / n`` rounded half to even, for long columns named ``total`` and ``n`` (n > 0)."""
    q = F.expr(f"{total} div {n}")
    r = F.col(total) - q * F.col(n)
    n = F.col(n)
    twice = r * 2
    return (
        F.when(twice < n, q)
        .when(twice > n, q + 1)
        .otherwise(F.when(q % 2 == 0, q).otherwise(q + 1))
    )


def time_blocks_by_count(windows: DataFrame) -> DataFrame:
    """Each valid window cut into ``n_chunks`` equal, adjacent, half-open blocks.

    The step is the window length over n in microseconds, rounded half to even; the last block ends
    exactly at the window end.
    """
    ok = _checked(windows, "n_chunks").filter(F.col("reason").isNull())
    start = F.unix_micros("start_utc")
    end = F.unix_micros("end_utc")
    n = F.col("n_chunks").cast("long")
    with_step = ok.select(
        "window_id", "n_chunks", start.alias("_s"), end.alias("_e"), n.alias("_nn"), (end - start).alias("_len"),
    ).withColumn("_step", _round_half_even_div("_len", "_nn"))
    blocks = with_step.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)).alias("idx")
    )
    k = F.col("idx").cast("long")
    return blocks.select(
        "window_id",
        F.col("idx").cast("int"),
        F.timestamp_micros(F.col("_s") + k * F.col("_step")).alias("block_start"),
        F.timestamp_micros(
            F.when(F.col("idx") == F.col("n_chunks") - 1, F.col("_e")).otherwise(F.col("_s") + (k + 1) * F.col("_step"))
        ).alias("block_end"),
    )


def time_blocks_by_duration(windows: DataFrame) -> DataFrame:
    """Each valid window cut into blocks of ``block_seconds`` from its own start, the last cut short."""
    ok = _checked(windows, "block_seconds").filter(F.col("reason").isNull())
    start = F.unix_micros("start_utc")
    end = F.unix_micros("end_utc")
    step = F.col("block_seconds").cast("long") * F.lit(MICROS_PER_SECOND)
    with_n = ok.select(
        "window_id", start.alias("_s"), end.alias("_e"), step.alias("_step"),
    ).select("*", (F.expr("(_e - _s - 1) div _step") + 1).alias("_n"))
    blocks = with_n.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("_k"))
    bs = F.col("_s") + F.col("_k") * F.col("_step")
    return blocks.select(
        "window_id",
        F.col("_k").cast("int").alias("idx"),
        F.timestamp_micros(bs).alias("block_start"),
        F.timestamp_micros(F.least(bs + F.col("_step"), F.col("_e"))).alias("block_end"),
    )


def month_periods(years: DataFrame, year_col: str = "year") -> DataFrame:
    """Twelve ``(year, month, start, end)`` rows per distinct non-NULL year; both ends inclusive."""
    ys = years.select(F.col(year_col).cast("int").alias("year")).filter(F.col("year").isNotNull()).distinct()
    m = ys.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    first = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    return m.select("year", F.col("month").cast("int"), first.alias("start"), F.last_day(first).alias("end"))
