"""Jobs whose cost must not grow faster than their tables. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from sparsecube.operators import cells
from sparsecube.operators import quality as Q
from sparsecube.operators.cells import current_lines, latest_lines
from sparsecube.sinks import tables
from sparsecube.sinks.storage import committed_versions, fresh_dir
from sparsecube.streaming.landing import LANDED_SCHEMA, stream_land_cells

DAY = dt.datetime(2024, 1, 1)


def landed(spark, rows):
    """Lines from ``(code, slice_id, line_no, labels, value_text, day)``."""
    return spark.createDataFrame([(*r[:5], DAY + dt.timedelta(days=r[5])) for r in rows], LANDED_SCHEMA)


def test_current_lines_are_the_latest_of_any_number_of_landings(spark):
    rows = [("A", 0, i, [str(i)], f"{day}", day) for i in range(200) for day in range(1 + (i % 50 == 0) + 2 * (i % 70 == 0))]
    rows += [("A", 1, 7, ["x"], "1", 0)] * 3 + [("B", 0, -5, ["y"], "1", 0), ("B", 0, -5, ["y"], "2", 1)]
    lines = landed(spark, rows)
    got = sorted(map(tuple, current_lines(lines).collect()))
    assert got == sorted(map(tuple, latest_lines(lines).collect()))
    assert len(got) == 202


def test_repeated_keys_are_counted_by_their_labels(spark):
    lines = landed(spark, [("A", 0, i, labels, "1", 0) for i, labels in enumerate([["a", "b"], ["a", "b"], ["ab", ""], ["a", "b"], ["", "ab"]])])
    lines = lines.unionAll(landed(spark, [("B", 0, 0, ["a", "b"], "1", 0)]))
    assert {tuple(r) for r in Q.check_duplicate_keys(lines).collect()} == {("A", 5, 2), ("B", 1, 0)}


def test_small_landed_files_are_merged_together(spark, tmp_path):
    landed(spark, [("A", i, 0, ["x"], str(i), i) for i in range(6)]).repartition(6, "slice_id").write.parquet(str(tmp_path / "in"))
    base = fresh_dir(spark, "small-files")
    table = stream_land_cells(spark, str(tmp_path / "in"), f"{base}/cells", f"{base}/ckpt")
    assert sorted(r.value for r in table.collect()) == [0, 1, 2, 3, 4, 5]
    assert len(committed_versions(spark, f"{base}/cells/partitions")) == 1


def test_large_tables_are_dealt_into_more_parts(spark, monkeypatch):
    lines = landed(spark, [("A", i, 0, ["x"], "1", 0) for i in range(40)])
    monkeypatch.setattr(cells, "LINES_IN_MEMORY", 2)
    assert cells.dealt_by(lines, "code", "slice_id").rdd.getNumPartitions() == 20


def test_repeated_keys_are_counted_in_parts_that_fit_in_memory(spark, monkeypatch):
    lines = landed(spark, [("A", 0, i, [str(i // 2)], "1", 0) for i in range(40)])
    monkeypatch.setattr(cells, "LINES_IN_MEMORY", 2)
    counted = Q.check_duplicate_keys(lines)
    assert "REPARTITION_BY_NUM" in counted._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in counted.collect()] == [("A", 40, 20)]
