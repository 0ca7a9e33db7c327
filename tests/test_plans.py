"""Physical plans: no Cartesian products or nested-loop joins, no Python in the hot path, and
filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from seatile import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["nearest_tile", "build_tile_tables", "tile_day_conditions", "tile_day_extract", "haul_conditions",
     "nearest_exhaustive", "tile_frame_multi", "period_export", "lat_band_summary", "tile_day_quality"],
)
def test_no_pairwise_join_and_no_python(spark, small_tables, name):
    text = plan_text(getattr(jobs, name)(spark, small_tables))
    for node in PAIRWISE_NODES + PYTHON_NODES:
        assert node not in text, f"{name} plans a {node}"


def test_cube_subset_pushes_box_into_the_scan(spark, small_tables):
    text = plan_text(jobs.cube_subset(spark, small_tables))
    assert "PushedFilters: [IsNotNull(lon), IsNotNull(lat), GreaterThanOrEqual(lon,-12.0)" in text
    assert "source_file" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_extraction_reads_only_needed_cube_columns(spark, small_tables):
    text = plan_text(jobs.tile_day_conditions(spark, small_tables))
    cube_scans = [line for line in text.split("\n") if "ocean_cube" in line and "ReadSchema" in line]
    assert cube_scans and all("source_file" not in line for line in cube_scans)
