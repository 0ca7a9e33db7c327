"""Latitude bands, band advice, closed boxes, UTC parsing and time blocks."""

from __future__ import annotations

import datetime as dt

import pytest

from seatile.operators import regions, temporal

# Invented positions off a west coast; ids are their places in the list.
POSITIONS = [
    (-9.0, 36.5), (-8.5, 37.25), (-7.0, 38.0), (-12.0, 39.0), (-9.5, 40.0), (-9.5, 40.0),
    (-6.25, 41.5), (-10.0, 42.75), (-11.5, 43.0), (-8.0, 44.0), (-15.0, 45.5), (-9.0, 47.9),
]
BOXES = "box_id bigint, min_lon double, min_lat double, max_lon double, max_lat double"
SHELF = (-13.0, 36.0, -6.0, 44.0)


@pytest.fixture(scope="module")
def points(spark):
    rows = [(k, lon, lat) for k, (lon, lat) in enumerate(POSITIONS)]
    return spark.createDataFrame(rows, "haul_id bigint, lon double, lat double")


@pytest.mark.parametrize(
    "box, n, expected",
    [
        (SHELF, 4, [2, 2, 3, 3]),  # edges at 38, 40 and 42
        ((-9.5, 36.5, -8.5, 48.5), 3, [4, 0, 1]),  # narrow and tall: an empty band in the middle
        ((-20.0, 45.0, -10.0, 46.0), 1, [1]),
        ((5.0, 36.0, 9.0, 44.0), 2, []),  # no point at all
    ],
)
def test_band_counts(spark, points, box, n, expected):
    boxes = spark.createDataFrame([(0, *box)], BOXES)
    summary = regions.lat_band_summary(points, boxes, n_bands=n).orderBy("band").collect()
    assert [r.n for r in summary] == expected
    if expected:
        assert [r.bbox_id for r in summary] == [f"bbox_{k:02d}" for k in range(n)]


def test_inner_edge_goes_to_the_upper_band(spark, points):
    boxes = spark.createDataFrame([(0, *SHELF)], BOXES)
    bands = {r.haul_id: r.band for r in regions.lat_band_assign(points, boxes, n_bands=4).collect()}
    assert bands[2] == 1 and bands[4] == bands[5] == 2  # latitudes 38 and 40, inner edges
    assert bands[9] == 3  # latitude 44, the top edge, stays in the last band


def test_first_box_takes_a_shared_edge(spark):
    tiles = spark.createDataFrame([(7, -9.25, 41.0)], "tile_id bigint, tile_lon double, tile_lat double")
    boxes = spark.createDataFrame([(3, -10.0, 38.5, -9.0, 41.0), (4, -10.0, 41.0, -9.0, 43.0)], BOXES)
    assert regions.first_containing_bbox(tiles, boxes).first().box_id == 3


def test_unusable_boxes_contain_nothing(spark, points):
    boxes = spark.createDataFrame([(0, -6.0, 36.0, -13.0, 44.0), (1, None, 36.0, -6.0, 44.0)], BOXES)
    assert regions.bbox_filter(points, boxes).count() == 0


ADVICE = "box_id bigint, min_lat double, max_lat double, cell_deg double, max_err_km2 double"


def test_band_advice_worked_example(spark):
    # At 30 degrees the sine is 1/2, and a cell of 0.1 degrees spans 11.1 km: 2 km2 allow bands of 3.7
    # degrees, 6 km2 bands of 11.1 degrees, for a box of 20 degrees.
    boxes = spark.createDataFrame([(0, 10.0, 30.0, 0.1, 2.0), (1, 10.0, 30.0, 0.1, 6.0)], ADVICE)
    assert {r.box_id: r.n_bands for r in regions.band_count_advice(boxes).collect()} == {0: 6, 1: 2}


WINDOWS = "window_id bigint, start_text string, end_text string, n_chunks int, block_seconds bigint"


def blocks(rows):
    return [(r.block_start, r.block_end) for r in sorted(rows, key=lambda r: (r.window_id, r.idx))]


def test_blocks_by_count(spark):
    w = spark.createDataFrame(
        [(1, "2021-03-05", "2021-03-12", 7, None), (2, "2021-03-05T10:30:00", "2021-03-05T12:00:00", 3, None),
         (3, "2021-03-05", "2021-04-01", 1, None), (4, "2021-03-05", "2021-03-06", -2, None),
         (5, "2021-03-09", "2021-03-05", 4, None), (6, "2021-03-05", "2021-03-05T00:00:00.000014", 4, None)],
        WINDOWS,
    )
    rows = temporal.time_blocks_by_count(w).collect()
    found = {wid: blocks([r for r in rows if r.window_id == wid]) for wid in {r.window_id for r in rows}}
    assert {wid: len(b) for wid, b in found.items()} == {1: 7, 2: 3, 3: 1, 6: 4}
    assert found[1] == [(dt.datetime(2021, 3, d), dt.datetime(2021, 3, d + 1)) for d in range(5, 12)]
    assert [s.minute for s, _ in found[2]] == [30, 0, 30]
    # 14 microseconds in 4 blocks: steps of 3.5, rounded to the even 4, and the last takes what is left.
    assert [(e - s) // dt.timedelta(microseconds=1) for s, e in found[6]] == [4, 4, 4, 2]
    assert {r.window_id for r in temporal.rejected_windows(w).collect()} == {4, 5}


def test_blocks_by_duration(spark):
    w = spark.createDataFrame(
        [(1, "2021-03-05", "2021-03-07", None, 8 * 3600), (2, "2021-03-05", "2021-03-06", None, 7 * 86400),
         (3, "2021-03-05T09:00:00", "2021-03-05T10:10:00", None, 1800), (4, "2021-03-05", "2021-03-06", None, 0)],
        WINDOWS,
    )
    rows = temporal.time_blocks_by_duration(w).collect()
    lengths = {
        wid: [(e - s).total_seconds() / 60 for s, e in blocks([r for r in rows if r.window_id == wid])] for wid in (1, 2, 3, 4)
    }
    assert lengths == {1: [480.0] * 6, 2: [1440.0], 3: [30.0, 30.0, 10.0], 4: []}


# Typed times as UTC: what a day alone, a fraction, blanks and each kind of offset give.
TYPED_TIMES = {
    "  2019-02-28\t": None,
    " 2019-02-28 ": dt.datetime(2019, 2, 28),
    "2020-02-30": None,
    "2019": None,
    "2019-06-30 23:59": dt.datetime(2019, 6, 30, 23, 59),
    "2019-06-30T23:59:60": None,
    "2019-06-30T24:00:00": None,
    "2019-06-30T05:07:09.1234567": dt.datetime(2019, 6, 30, 5, 7, 9, 123456),
    "2019-06-30 05:07:09-0000": dt.datetime(2019, 6, 30, 5, 7, 9),
    "2019-06-30 05:07:09+05:30": None,
    "2019-06-30 05:07:09+00:15": None,
    "30/06/2019": None,
    "": None,
}


def test_typed_times_are_read_as_utc_or_rejected(spark):
    texts = list(TYPED_TIMES)
    w = spark.createDataFrame([(k, text, "2031-12-01", 1, 1) for k, text in enumerate(texts)], WINDOWS)
    rows = {texts[r.window_id]: r for r in temporal.normalize_utc(w).collect()}
    assert {text: r.start_utc for text, r in rows.items()} == TYPED_TIMES
    assert all((r.reason == "bad_start") == (r.start_utc is None) for r in rows.values())
    turned = spark.createDataFrame([(1, "2031-12-01", None, 1, 1), (2, None, None, 1, 1)], WINDOWS)
    assert {r.window_id: r.reason for r in temporal.normalize_utc(turned).collect()} == {1: "bad_end", 2: "bad_start"}


def test_windows_rejected_for_their_block_length(spark):
    rows = [(1, "2021-03-05", "2021-03-06", 2, 0), (2, "2021-03-05", "2021-03-06", 0, 60), (3, "2021-03-05", "2021-03-05", 2, 60),
            (4, "2021-03-05", "2021-03-06", 2, None), (5, "junk", "2021-03-06", 2, 60)]
    rejected = temporal.rejected_windows(spark.createDataFrame(rows, WINDOWS), "block_seconds").collect()
    assert {r.window_id: r.reason for r in rejected} == {
        1: "bad_block_seconds", 3: "end_not_after_start", 4: "bad_block_seconds", 5: "bad_start"
    }


def test_boxes_with_cells_of_no_size_need_one_band(spark):
    boxes = spark.createDataFrame([(0, 30.0, 50.0, 0.0, 2.0), (1, 30.0, 50.0, 0.1, 2.0)], ADVICE)
    advice = {r.box_id: r.n_bands for r in regions.band_count_advice(boxes).collect()}
    assert advice[0] == 1 and advice[1] > 1


def test_band_advice_can_use_the_latitude_farthest_from_the_equator(spark):
    boxes = spark.createDataFrame([(0, -30.0, -10.0, 0.1, 2.0)], ADVICE)
    assert regions.band_count_advice(boxes).first().n_bands == 1
    assert regions.band_count_advice(boxes, use_abs_max=True).first().n_bands == 6


def test_boxes_are_looked_up_by_one_number(spark):
    points = spark.createDataFrame([(1, -8.5, 42.0)], "haul_id long, lon double, lat double")
    boxes = spark.createDataFrame([(7, -9.0, 41.0, -8.0, 44.0)], "box_id long, min_lon double, min_lat double, max_lon double, max_lat double")
    found = regions.lat_band_assign(points, boxes)
    assert [tuple(r) for r in found.collect()] == [(7, 1, 1)]
    # Spark packs two int keys into one long.
    assert "shiftleft" in found._jdf.queryExecution().executedPlan().toString()
