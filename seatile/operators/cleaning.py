"""Cleaning of the raw haul log into points.

The steps run in this order, and a line leaves at the first one it fails:

1. ``repeated_id``   only the first line of each haul id, in file order, is kept
2. ``no_position``   a line needs a longitude field and a latitude field
3. ``bad_position``  the chosen text of each axis must decode; failures are quarantined
4. ``blocked``       a correction row without a corrected longitude removes the haul
5. ``conflicting_fix`` two different corrected longitudes quarantine the haul
6. ``no_depth``      depth is the larger of the two depth fields, ignoring missing ones
7. ``bad_day``       the day text must begin d/m/yyyy

Deduplication is an aggregation keyed by haul id (``min`` of a struct led by the line number), so a
haul id with very many lines collapses in the map-side partial aggregate instead of being sorted in
one task. The correction summary is aggregated on the same key and joined without reshuffling the
lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatile.functions.text import normalized_day, packed_to_degrees, parse_decimal
from seatile.sources.tables import REQUIRED, require_columns

RAW_COLUMNS = (
    "row_no", "idlance", "dia", "lon_inicio", "lat_inicio", "lon_final", "lat_final",
    "profmax", "profmin",
)

REASONS = (
    "repeated_id", "no_position", "bad_position", "blocked", "conflicting_fix", "no_depth",
    "bad_day", "kept",
)


def dedupe_first(records: DataFrame, id_col: str = "idlance", order_col: str = "row_no") -> DataFrame:
    """The first line of each id in file order, all columns unchanged, plus ``n_lines`` per id."""
    others = [c for c in records.columns if c not in (id_col, order_col)]
    first = records.groupBy(id_col).agg(
        F.min(F.struct(order_col, *others)).alias("_first"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return first.select(
        F.col(f"_first.{order_col}").alias(order_col),
        F.col(id_col),
        *[F.col(f"_first.{c}").alias(c) for c in others],
        "n_lines",
    )


def has_position(lon_fields=("lon_inicio", "lon_final"), lat_fields=("lat_inicio", "lat_final")):
    """True when at least one longitude field and one latitude field are not NULL (blank counts)."""
    return F.coalesce(*[F.col(c) for c in lon_fields]).isNotNull() & F.coalesce(
        *[F.col(c) for c in lat_fields]
    ).isNotNull()


def points_with_position(records: DataFrame) -> DataFrame:
    return records.filter(has_position())


def with_decoded_positions(df: DataFrame) -> DataFrame:
    """Add decoded ``lon``, ``lat`` and ``position_status`` ('ok', 'missing' or 'bad_text').

    Per axis the start text is used when not NULL, else the end text; a junk start does not fall
    back to the end. The steps are separate projections so each text is parsed once per row.
    """
    texts = df.select(
        "*",
        F.coalesce("lon_inicio", "lon_final").alias("_lon_text"),
        F.coalesce("lat_inicio", "lat_final").alias("_lat_text"),
    )
    values = texts.select(
        "*",
        parse_decimal(F.col("_lon_text")).alias("_lon_v"),
        parse_decimal(F.col("_lat_text")).alias("_lat_v"),
    )
    status = (
        F.when(F.col("_lon_text").isNull() | F.col("_lat_text").isNull(), F.lit("missing"))
        .when(F.col("_lon_v").isNull() | F.col("_lat_v").isNull(), F.lit("bad_text"))
        .otherwise(F.lit("ok"))
    )
    flagged = values.select("*", status.alias("position_status"))
    ok = F.col("position_status") == "ok"
    return flagged.select(
        "*",
        F.when(ok, packed_to_degrees(F.col("_lon_v"), negate=True)).alias("lon"),
        F.when(ok, packed_to_degrees(F.col("_lat_v"))).alias("lat"),
    ).drop("_lon_text", "_lat_text", "_lon_v", "_lat_v")


def decode_positions(records: DataFrame) -> DataFrame:
    """Every haul line with its decoded signed position, or NULLs and the reason it failed."""
    return with_decoded_positions(records).select(
        "row_no", "lon", "lat", F.col("position_status").alias("status")
    )


def fix_summary(fixes: DataFrame) -> DataFrame:
    """Per haul id: blocked (some row has no corrected longitude), conflicting, and the correction."""
    require_columns(fixes.columns, REQUIRED["haul_fixes"], "corrections")
    lon = F.nanvl("lon_corrected", F.lit(None).cast("double"))
    agg = fixes.groupBy("haul_id").agg(
        F.bool_or(F.col("lon_corrected").isNull()).alias("blocked"),
        F.min(lon).alias("_lo"),
        F.max(lon).alias("_hi"),
    )
    return agg.select(
        "haul_id",
        "blocked",
        (F.col("_lo") != F.col("_hi")).alias("conflicting"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("lon_fix"),
    )


def blocked_ids(fixes: DataFrame) -> DataFrame:
    return fixes.filter(F.col("lon_corrected").isNull()).select("haul_id").distinct()


def drop_blocklisted(records: DataFrame, fixes: DataFrame) -> DataFrame:
    """Every haul line whose id has no correction row lacking a corrected longitude."""
    blocked = blocked_ids(fixes)
    return records.join(blocked, records["idlance"] == blocked["haul_id"], "left_anti")


def annotate_first_lines(records: DataFrame, fixes: DataFrame) -> DataFrame:
    """One row per haul id (its first line) with decoded fields and the cleaning ``reason``.

    ``reason`` is 'kept' for lines that become points, otherwise the first failing step. The
    ``n_lines`` column counts all lines of the id, so repeated lines can be accounted for.
    """
    require_columns(records.columns, REQUIRED["haul_records"], "haul log")
    keep = [c for c in records.columns if c in RAW_COLUMNS + ("vessel_code",)]
    first = dedupe_first(records.select(*keep))
    decoded = with_decoded_positions(first)
    fx = fix_summary(fixes)
    joined = decoded.join(fx, decoded["idlance"] == fx["haul_id"], "left").drop("haul_id")
    depth = F.greatest(
        F.nanvl("profmax", F.lit(None).cast("double")), F.nanvl("profmin", F.lit(None).cast("double"))
    )
    joined = joined.select("*", depth.alias("_depth"), normalized_day(F.col("dia")).alias("_day"))
    depth = F.col("_depth")
    day = F.col("_day")
    lon = F.when(F.col("lon_fix").isNotNull(), F.col("lon_fix")).otherwise(F.col("lon"))
    reason = (
        F.when(F.col("position_status") == "missing", F.lit("no_position"))
        .when(F.col("position_status") != "ok", F.lit("bad_position"))
        .when(F.coalesce("blocked", F.lit(False)), F.lit("blocked"))
        .when(F.coalesce("conflicting", F.lit(False)), F.lit("conflicting_fix"))
        .when(depth.isNull(), F.lit("no_depth"))
        .when(day.isNull(), F.lit("bad_day"))
        .otherwise(F.lit("kept"))
    )
    return joined.select(
        "row_no",
        "idlance",
        *(["vessel_code"] if "vessel_code" in joined.columns else []),
        "n_lines",
        "lon_inicio", "lat_inicio", "lon_final", "lat_final",
        lon.alias("lon"),
        F.col("lat"),
        F.col("lon").alias("lon_decoded"),
        depth.alias("depth"),
        day.alias("date"),
        "position_status",
        F.coalesce("blocked", F.lit(False)).alias("blocked"),
        F.coalesce("conflicting", F.lit(False)).alias("conflicting"),
        F.col("lon_fix").isNotNull().alias("corrected"),
        reason.alias("reason"),
    )


def clean_points(annotated: DataFrame, extra=()) -> DataFrame:
    """The kept lines as points: ``haul_id, date, lon, lat, depth`` (plus ``extra`` columns)."""
    return annotated.filter(F.col("reason") == "kept").select(
        F.col("idlance").alias("haul_id"), "date", "lon", "lat", "depth", *extra
    )


def clean_hauls(records: DataFrame, fixes: DataFrame) -> DataFrame:
    """Raw haul log and corrections to clean points, one row per kept haul."""
    return clean_points(annotate_first_lines(records, fixes))


def quarantined_positions(annotated: DataFrame) -> DataFrame:
    """First lines whose position text did not decode, with line number and reason."""
    return annotated.filter(F.col("reason") == "bad_position").select(
        "row_no", F.col("idlance").alias("haul_id"), F.col("position_status").alias("reason")
    )


def conflicting_corrections(fixes: DataFrame) -> DataFrame:
    """Haul ids whose correction rows give two different corrected longitudes."""
    return fix_summary(fixes).filter("conflicting AND NOT blocked").select("haul_id")


def apply_corrections(annotated: DataFrame) -> DataFrame:
    """Decoded, unblocked points with the corrected longitude where one consistent value exists.

    Ids with conflicting corrections are left out (see ``conflicting_corrections``).
    """
    rows = annotated.filter(
        (F.col("position_status") == "ok") & has_position_flag() & ~F.col("blocked") & ~F.col("conflicting")
    )
    return rows.select(F.col("idlance").alias("haul_id"), "lon", "lat", "corrected")


def has_position_flag():
    return F.col("position_status") != "missing"


def normalize_days(records: DataFrame) -> DataFrame:
    """Haul lines whose day text begins d/m/yyyy, with that day as dd/MM/yyyy."""
    day = normalized_day(F.col("dia"))
    return records.select("row_no", day.alias("date")).filter(F.col("date").isNotNull())


def cleaning_report(records: DataFrame, fixes: DataFrame) -> DataFrame:
    """Lines removed at each cleaning step, one row per reason, zero counts included."""
    annotated = annotate_first_lines(records, fixes)
    per_reason = annotated.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    repeated = annotated.agg(F.sum(F.col("n_lines") - 1).alias("n")).select(
        F.lit("repeated_id").alias("reason"), "n"
    )
    counts = per_reason.unionByName(repeated)
    spark = records.sparkSession
    reasons = spark.createDataFrame([(r, k) for k, r in enumerate(REASONS)], "reason string, step int")
    return (
        reasons.join(counts, "reason", "left")
        .select("reason", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "step")
        .orderBy("step")
        .drop("step")
    )
