"""Cleaning of raw haul lines: decoding, fallbacks, corrections, depths, days and the report."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from seatile.operators import cleaning, extract
from seatile.sources.tables import MissingColumnsError, read_csv_table

RAW = (
    "row_no bigint, idlance bigint, vessel_code string, dia string, lon_inicio string, lat_inicio string, "
    "lon_final string, lat_final string, profmax double, profmin double"
)
FIXES = "haul_id bigint, lon_corrected double, note string"

# Haul lines made up for the test; each id exercises one rule.
LINES = [
    (1, 10, "V1", "5/8/1999 0:00:00", "915250", "4230500,0", None, None, 30.0, None),
    (2, 11, "V1", "05/08/1999", None, "4230500", "915250", None, 30.0, 10.0),
    (3, 12, "V1", "05/08/1999", "x", "4230500", "915250", "4230500", 30.0, 10.0),
    (4, 13, "V1", "05/08/1999", None, None, None, None, 30.0, 10.0),
    (5, 13, "V1", "05/08/1999", "915250", "4230500", None, None, 30.0, 10.0),
    (6, 14, "V1", "05/08/1999", "915250", "4230500", None, None, 30.0, 10.0),
    (7, 15, "V1", "05/08/1999", "915250", "4230500", None, None, 30.0, 10.0),
    (8, 16, "V1", "05/08/1999", "915250", "4230500", None, None, None, None),
    (9, 17, "V1", "1999-08-05", "915250", "4230500", None, None, 30.0, None),
    (10, 18, "V1", " 31/2/2020", "915250", "4230500", None, None, float("nan"), 12.0),
    (11, 19, "V1", "05/08/1999", "915250", "4230500", None, None, 30.0, None),
    (12, 20, "V1", "05/08/1999", " 915 250 ", "4230500", None, None, 30.0, None),
]
CORRECTIONS = [(14, None, "drop"), (15, -9.5, "moved"), (19, -9.1, "a"), (19, -9.2, "b"), (99, -1.0, "unknown")]


@pytest.fixture(scope="module")
def annotated(spark):
    lines = spark.createDataFrame(LINES, RAW)
    fixes = spark.createDataFrame(CORRECTIONS, FIXES)
    return {r.idlance: r for r in cleaning.annotate_first_lines(lines, fixes).collect()}


def test_packed_positions_and_day(annotated):
    r = annotated[10]
    assert r.reason == "kept"
    assert r.lon == pytest.approx(-9.254167, abs=1e-6)
    assert r.lat == pytest.approx(42.508333, abs=1e-6)
    assert r.date == "05/08/1999"


def test_fallback_is_per_axis(annotated):
    r = annotated[11]
    assert r.reason == "kept"
    assert r.lon == pytest.approx(-9.254167, abs=1e-6) and r.lat == pytest.approx(42.508333, abs=1e-6)


def test_junk_start_does_not_fall_back(annotated):
    assert annotated[12].reason == "bad_position"


def test_first_line_wins_even_without_position(annotated):
    assert annotated[13].row_no == 4 and annotated[13].reason == "no_position"


def test_blocked_and_corrected(annotated):
    assert annotated[14].reason == "blocked"
    assert annotated[15].reason == "kept" and annotated[15].lon == -9.5


def test_conflicting_corrections_are_quarantined(annotated):
    assert annotated[19].reason == "conflicting_fix"


def test_depth_is_the_larger_present_value(annotated):
    assert annotated[10].depth == 30.0
    assert annotated[11].depth == 30.0
    assert annotated[16].reason == "no_depth"
    assert annotated[18].depth == 12.0


def test_day_shape_checked_not_calendar(annotated):
    assert annotated[17].reason == "bad_day"
    assert annotated[18].reason == "kept" and annotated[18].date == "31/02/2020"


def test_blanks_and_no_break_spaces_are_removed(annotated):
    assert annotated[20].reason == "kept" and annotated[20].lon == pytest.approx(-9.254167, abs=1e-6)


def test_impossible_day_has_no_calendar_day(spark, annotated):
    points = spark.createDataFrame([(18, "31/02/2020"), (10, "05/08/1999")], "haul_id bigint, date string")
    days = {r.haul_id: r.day for r in extract.with_day(points).collect()}
    assert days[18] is None and str(days[10]) == "1999-08-05"


def test_report_counts_every_line_once(spark):
    lines = spark.createDataFrame(LINES, RAW)
    fixes = spark.createDataFrame(CORRECTIONS, FIXES)
    report = {r.reason: r.n for r in cleaning.cleaning_report(lines, fixes).collect()}
    assert sum(report.values()) == len(LINES)
    assert report == {
        "repeated_id": 1, "no_position": 1, "bad_position": 1, "blocked": 1, "conflicting_fix": 1,
        "no_depth": 1, "bad_day": 1, "kept": 5,
    }


def test_latin1_csv_export_reads_by_header_name(spark, tmp_path):
    # A made-up export: columns in another order, Latin-1 text and a NaN depth.
    text = "idlance;row_no;dia;lon_inicio;lat_inicio;lon_final;lat_final;profmin;profmax;vessel_code\n"
    text += "7;1;5/8/1999 0:00:00;915250;4230500;;;NaN;30;Peñón\n"
    (tmp_path / "hauls.csv").write_bytes(text.encode("latin-1"))
    r = read_csv_table(spark, str(tmp_path), "haul_records", encoding="ISO-8859-1", separator=";").first()
    assert (r.row_no, r.idlance, r.vessel_code, r.profmax, r.profmin) == (1, 7, "Peñón", 30.0, None)
    assert r.lon_final is None and r.loaded_at is None


def test_csv_files_with_differing_column_order_and_odd_fields(spark, tmp_path):
    # Made-up exports. The second has its columns turned round, a further column and line breaks in a field.
    names = ["row_no", "idlance", "vessel_code", "dia", "lon_inicio", "lat_inicio", "lon_final", "lat_final", "profmax", "profmin", "loaded_at"]
    first = ["1", "7", ' V"1",x ', "", "00915250", "4230500\u00a0", "", "'", "12.5", "NaN", "2021-03-04 05:06:07.123456"]
    second = ["2", "7", "a\r\nb\n", "5/8/1999", "", "", "1,0", "", "", "3", "2021-03-04T07:06:07.5+02:00"]
    turned = (["extra", *names[::-1]], ["?", *second[::-1]])
    for name, lines, end in (("a.csv", (names, first), "\r\n"), ("b.csv", turned, "\n")):
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file, lineterminator=end).writerows(lines)
    rows = [tuple(r) for r in read_csv_table(spark, str(tmp_path), "haul_records").orderBy("row_no").collect()]
    assert rows == [
        (1, 7, ' V"1",x ', None, "00915250", "4230500\u00a0", None, "'", 12.5, None, dt.datetime(2021, 3, 4, 5, 6, 7, 123456)),
        (2, 7, "a\r\nb\n", "5/8/1999", None, None, "1,0", None, None, 3.0, dt.datetime(2021, 3, 4, 5, 6, 7, 500000)),
    ]


def test_csv_files_fail_on_missing_columns_and_unreadable_numbers(spark, tmp_path):
    (tmp_path / "good").mkdir()
    (tmp_path / "good" / "a.csv").write_text("haul_id,lon_corrected,note\n5,-9.5,\n6,,moved\n")
    rows = read_csv_table(spark, str(tmp_path / "good"), "haul_fixes").orderBy("haul_id").collect()
    assert [tuple(r) for r in rows] == [(5, -9.5, None), (6, None, "moved")]
    (tmp_path / "good" / "b.csv").write_text("haul_id,note\n5,x\n")
    with pytest.raises(MissingColumnsError, match="b.csv.*lon_corrected"):
        read_csv_table(spark, str(tmp_path / "good"), "haul_fixes")
    (tmp_path / "bad.csv").write_text("haul_id,lon_corrected\n5,west\n")
    with pytest.raises(Exception, match="west"):
        read_csv_table(spark, str(tmp_path / "bad.csv"), "haul_fixes").collect()
    (tmp_path / "none").mkdir()
    assert read_csv_table(spark, str(tmp_path / "none"), "haul_fixes").count() == 0
