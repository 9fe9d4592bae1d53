"""Invariants of the jobs: results do not depend on partitioning, writes are
idempotent or versioned, round trips are exact, and the observation path
stays inside the JVM with no Cartesian product."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from oracle import spark_rows
from sparsecube.operators import cube as K
from sparsecube.operators import quality as Q
from sparsecube.plans import catalogue
from sparsecube.plans.inputs import LARGEST_LOCALITY_CUBE, classified, documents, gazetteer
from sparsecube.sinks import tables as T
from sparsecube.sinks.storage import fresh_dir
from sparsecube.sources.metadata import option_rows


def rows(df):
    return Counter(spark_rows(df)[1])


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


def test_merge_registry_rerun_gives_the_same_registry(spark, odd):
    out = fresh_dir(spark, "merge-test")
    first = rows(catalogue.merge_registry(spark, odd, out))
    again = rows(catalogue.merge_registry(spark, odd, out))
    assert first == again


def test_registry_snapshot_round_trip_and_versions(spark, odd):
    saved = spark.read.parquet(f"{odd}/registry_prev.parquet")
    base = fresh_dir(spark, "snapshot-test")
    assert T.load_registry(spark, base) == (None, None)
    T.save_registry(saved, base)
    loaded, set_aside = T.load_registry(spark, base)
    assert rows(loaded.select(*T.SNAPSHOT_COLUMNS)) == rows(saved.where("registry_version = 3").select(*T.SNAPSHOT_COLUMNS))
    assert set_aside.count() == saved.where("registry_version <> 3").count()


def test_landing_stream_restart_neither_loses_nor_repeats(spark, odd):
    from sparsecube.streaming.landing import stream_land_cells

    base = fresh_dir(spark, "stream-test")
    first = rows(stream_land_cells(spark, odd, f"{base}/cells", f"{base}/ckpt", file_glob="obs_cells*.parquet"))
    again = rows(stream_land_cells(spark, odd, f"{base}/cells", f"{base}/ckpt", file_glob="obs_cells*.parquet"))
    assert first == again
    assert sum(first.values()) == len(first)


def test_write_slices_rerun_writes_only_missing(spark, small):
    cls = classified(spark, small)
    dims = K.cube_dimensions(cls, LARGEST_LOCALITY_CUBE)
    county = next(d for d in dims if d.is_territorial and not d.is_locality)
    raw = K.extract(spark.read.parquet(f"{small}/obs_cells.parquet"), documents(spark, small), cls,
                    gazetteer(spark, small), LARGEST_LOCALITY_CUBE, level=None, tidy=False)
    base = fresh_dir(spark, "slices-test")
    options = option_rows(cls.where((F.col("code") == LARGEST_LOCALITY_CUBE) & (F.col("dim_index") == county.index)))
    m1 = T.write_slices(raw, county.column, options, "all", "01-01-2026", LARGEST_LOCALITY_CUBE, f"{base}/d", f"{base}/m")
    n1 = m1.count()
    m2 = T.write_slices(raw, county.column, options, "all", "01-01-2026", LARGEST_LOCALITY_CUBE, f"{base}/d", f"{base}/m")
    assert m2.count() == n1
    landed = spark.read.parquet(f"{base}/d")
    assert landed.count() == raw.count() == m1.agg(F.sum("n_rows")).first()[0]


def test_a_new_option_changes_no_other_slice(spark):
    options = [("TOTAL", 7), ("Alba", 30), ("Cluj", 20)]
    lines = [("Alba", 1.0), ("Cluj", 2.0), ("Cluj", 3.0)]

    def numbers(options, lines):
        base = fresh_dir(spark, "slices-test")
        rows, options = spark.createDataFrame(lines, "Judete string, Valoare double"), spark.createDataFrame(options, "label string, option_id long")
        T.write_slices(rows, "Judete", options, "all", None, "X", f"{base}/d", f"{base}/m")
        return {r.Judete: r.slice_id for r in spark.read.parquet(f"{base}/d").collect()}

    assert numbers(options, lines) == {"Alba": 30, "Cluj": 20}
    assert numbers([("Arad", 25), *options], [("Arad", 4.0), *lines, ("nowhere", 5.0)]) == {"Alba": 30, "Arad": 25, "Cluj": 20, "nowhere": -1}


def test_standardize_only_adds_columns(spark, small):
    cls = classified(spark, small)
    dims = K.cube_dimensions(cls, LARGEST_LOCALITY_CUBE)
    raw = K.extract(spark.read.parquet(f"{small}/obs_cells.parquet"), documents(spark, small), cls,
                    gazetteer(spark, small), LARGEST_LOCALITY_CUBE, level=None, tidy=False)
    tidy = K.standardize(raw, dims, gazetteer(spark, small))
    assert tidy.columns[: len(raw.columns)] == raw.columns
    assert rows(tidy.select(*[F.col(f"`{c}`") for c in raw.columns])) == rows(raw)
    assert any(c.endswith("_an") for c in tidy.columns) and any(c.endswith("_nivel") for c in tidy.columns)


def test_selection_errors(spark, small):
    cls = classified(spark, small)
    args = (spark.read.parquet(f"{small}/obs_cells.parquet"), documents(spark, small), cls, gazetteer(spark, small),
            LARGEST_LOCALITY_CUBE)
    dims = K.cube_dimensions(cls, LARGEST_LOCALITY_CUBE)
    inner = next(d for d in dims if not d.is_territorial and d.role not in ("timp", "um"))
    with pytest.raises(KeyError):
        K.extract(*args, select={inner.index: ["no such option"]}, tidy=False)
    with pytest.raises(TypeError):
        K.extract(*args, select={inner.index: [True]}, tidy=False)
    with pytest.raises(ValueError):
        K.extract(*args, select={inner.index: []}, tidy=False)
    with pytest.raises(KeyError):
        K.extract(*args, select={"no such dimension": "total"}, tidy=False)


PYTHON_OR_PRODUCT = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", [
                                 
                                 catalogue.build_registry])
def test_observation_plans_stay_in_the_jvm(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    for name in PYTHON_OR_PRODUCT:
        assert name not in plan, f"{job.__name__}: {name}"
