"""Jobs over the figures of all indicators at once, against plain-Python readings of the same
tables, and what is left of their writes when a run stops."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sparsecube.operators.cells import consolidate_slices
from sparsecube.plans import catalogue
from sparsecube.plans.inputs import classified, documents
from sparsecube.sinks import merged


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def number(text):
    text = (text or "").strip()
    return float(text) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) else None


def latest_lines(spark, root):
    best = {}
    for r in spark.read.parquet(f"{root}/obs_cells.parquet").collect():
        key = r.code, r.slice_id, r.line_no
        if key not in best or r.landed_at > best[key].landed_at:
            best[key] = r
    return best


def key_of(label):
    return re.sub(r"\s+", " ", label.replace(",", " ")).strip().lower()


@pytest.fixture(scope="module")
def dims(spark, root):
    """Every dimension by code, in order."""
    out = defaultdict(list)
    for r in classified(spark, root).orderBy("code", "dim_index").collect():
        out[r.code].append(r)
    return out


def year_of(label):
    found = re.search(r"(?<!\w)(\d{4})(?!\w)", label)
    return int(found.group(1)) if found else None


def test_locate_dimensions(spark, root, dims):
    places = {(r.code, r.dim_index, r.option_pos): r.level for r in option_levels(spark, root)}
    want = set()
    for code, layout in dims.items():
        for word in ("teritoriu", "national", "macroregiune", "regiune", "judet", "localitate", "timp", "caen", "um"):
            levels = {d.dim_index: {places[code, d.dim_index, i] for i in range(d.n_options)} for d in layout if d.is_territorial}
            label = {d.dim_index: (d.label or "").strip() for d in layout}
            rules = [
                lambda d, w=word: w == "teritoriu" and d.is_locality, lambda d, w=word: w == "teritoriu" and d.is_territorial,
                lambda d, w=word, v=levels: w in v.get(d.dim_index, ()), lambda d, w=word: d.role == w,
                lambda d, w=word, n=label: n[d.dim_index].lower() == w, lambda d, w=word, n=label: w in n[d.dim_index].lower(),
            ]
            found = next((d for rule in rules for d in layout if rule(d)), None)
            if found:
                want.add((code, word, found.dim_index, label[found.dim_index]))
    assert {tuple(r) for r in catalogue.locate_dimensions(spark, root).collect()} == want


def option_levels(spark, root):
    from sparsecube.operators.dimensions import territorial_options
    from sparsecube.plans.inputs import gazetteer

    return territorial_options(classified(spark, root), gazetteer(spark, root)).select("code", "dim_index", "option_pos", "level").collect()


@pytest.fixture(scope="module")
def options(spark, root):
    """Every option with its depth, by dimension."""
    from sparsecube.operators.hierarchy import option_depths

    out = defaultdict(dict)
    for r in option_depths(documents(spark, root)).collect():
        out[r.code, r.dim_index][r.option_pos] = r
    return out


def test_selection_preview(spark, root, dims, options):
    want = set()
    for code, layout in dims.items():
        depths = {d.dim_index: {o.depth for o in options[code, d.dim_index].values()} - {None} for d in layout}
        deep = [d for d in layout if d.role in ("alt", "caen") and len(depths[d.dim_index]) > 1]
        longest = max(deep, key=lambda d: (d.n_options, -d.dim_index), default=None)
        rows, cells, whole = [], 1, 1
        for d in layout:
            own = options[code, d.dim_index].values()
            totals, keyword, kept = sum(o.is_total for o in own), None, d.n_options
            if d is longest:
                deepest = max(depths[d.dim_index])
                keyword, kept = "parents", sum(o.is_total or (o.depth is not None and o.depth < deepest) for o in own)
            elif d.role in ("alt", "caen") and totals:
                keyword, kept = "total", totals
            rows.append((code, d.dim_index, keyword, kept, d.n_options))
            cells, whole = cells * kept, whole * d.n_options
        want |= {(*row, cells, whole) for row in rows}
    assert {tuple(r) for r in catalogue.selection_preview(spark, root).collect()} == want


# ---------------------------------------------------------------- runs that stop

def test_a_stopped_merge_changes_nothing(spark, data_dir, tmp_path, monkeypatch):
    lines = consolidate_slices(spark.read.parquet(str(data_dir / "sf0.001" / "obs_cells.parquet")))
    base, early = str(tmp_path), F.col("slice_id") % 2 == 0
    before = {tuple(map(str, r)) for r in merged.merge_cells(lines.where(early), base).collect()}
    with monkeypatch.context() as stopped:
        stopped.setattr(merged, "write_version", lambda *_: 1 / 0)  # stops after the lines, before the commit
        with pytest.raises(ZeroDivisionError):
            merged.merge_cells(lines, base)
    assert {tuple(map(str, r)) for r in merged.read_cells(spark, base, lines.schema).collect()} == before
    whole = merged.merge_cells(lines, base).collect()
    assert len(whole) == lines.select("code", "slice_id", "line_no").distinct().count() > len(before)
    assert sorted(map(str, merged.merge_cells(lines.where(early), base).collect())) == sorted(map(str, whole))


# ---------------------------------------------------------------- what is set aside, and comments


def test_options_of_a_kind(spark, data_dir):
    from sparsecube.operators.hierarchy import list_options, option_depths, select_kind

    docs = documents(spark, str(data_dir / "sf0.001"))
    leaves = defaultdict(list)
    for r in select_kind(option_depths(docs), "leaves").orderBy("option_pos").collect():
        leaves[r.code, r.dim_index].append((r.option_pos, r.label))
    got = defaultdict(list)
    for r in list_options(docs, 3, kind="leaves").orderBy("option_pos").collect():
        got[r.code, r.dim_index].append((r.option_pos, r.label))
    assert got == {key: rows[:3] for key, rows in leaves.items()} and got
