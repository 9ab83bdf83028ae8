"""Stored series written as region files, and read by the cell window jobs."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from tracekit.plans import window_queries as q
from tracekit.sinks import cells
from tracekit.session import work_dir


def check_regions(rows, regions: int) -> None:
    """Regions follow each other in row-key order, and none holds much more than its share."""
    tables = {r.table_name for r in rows}
    for table in tables:
        own = sorted((r.row_key, r.region) for r in rows if r.table_name == table)
        numbers = [region for _, region in own]
        assert numbers == sorted(numbers) and numbers[0] == 1 and numbers[-1] <= regions
        assert max(Counter(numbers).values()) <= 1.1 * len(own) / regions + 1


def test_every_point_becomes_a_cell_of_a_region(spark, odd, scratch_dir):
    out = f"{scratch_dir}/region-files"
    rows = q.bulk_load_series_cells(spark, odd, out).collect()
    want = {}
    for r in q.points(spark, odd).collect():
        if r.tick >= 0 and r.value is not None and abs(r.value) < float("inf"):
            want[str(r.series_id), r.tick] = max(r.value, want.get((str(r.series_id), r.tick), r.value))
    assert len(rows) == len(want) and {(r.table_name, r.row_key): r.value for r in rows} == want
    check_regions(rows, 6)

    files = [pq.ParquetFile(path).read().to_pydict() for path in Path(out).rglob("*.parquet") if path.is_file()]
    places = [{*zip(f["table_name"], f["region"], strict=True)} for f in files]
    assert all(len(p) == 1 for p in places) and len(set.union(*places)) == len(files)
    assert all(f["row_key"] == sorted(f["row_key"]) for f in files)

    # Again with fewer regions: nothing of the first load stays.
    again = q.bulk_load_series_cells(spark, odd, out, regions=2).collect()
    assert len(again) == len(rows) and {r.region for r in again} == {1, 2}
    averages = {(r.table_name, r.window_start): r.n for r in q.tumbling_average_cells(spark, out).collect()}
    assert averages == Counter((t, k // q.SIZE * q.SIZE) for t, k in want if k < q.EXTENT)


def test_small_and_odd_tables(spark):
    nan, inf = float("nan"), float("inf")
    points = [(1, 5, 2.0), (1, 5, 3.0), (1, 5, nan), (1, -1, 1.0), (1, 7, None), (1, 8, inf), (2, 1, 3e-05), (2, 2, -1e300), (2, 3, 0.1)]
    frame = spark.createDataFrame(points, "series_id long, tick long, value double")
    made = cells.with_regions(cells.series_cells(frame), 6).collect()
    assert {(r.table_name, r.row_key, float(r.value), r.region) for r in made} == {
        ("1", 5, 3.0, 1), ("2", 1, 3e-05, 1), ("2", 2, -1e300, 2), ("2", 3, 0.1, 3)
    }
    assert {r.region for r in cells.with_regions(cells.series_cells(frame), 1).collect()} == {1}
    out = work_dir(spark, "no-cells")
    cells.write_region_files(frame.where("tick < 0"), out, "f", "q")


def test_many_cells_are_cut_evenly(spark):
    points = spark.range(200_000).selectExpr("id % 2 AS series_id", "id * id AS tick", "double(id) AS value")
    check_regions(cells.with_regions(cells.series_cells(points), 7).collect(), 7)
