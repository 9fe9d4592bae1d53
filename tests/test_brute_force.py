"""Jobs without reference SQL against plain-Python versions of their rules."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from sparsecube.plans import catalogue
from sparsecube.sources.metadata import current_documents

LOCALITY = re.compile(r"^([0-9]+)\s+(.*)$", re.S)
PREFIXES = (("MUNICIPIUL", "municipiu"), ("ORASUL", "oras"), ("ORAS", "oras"), ("SECTORUL", "sector"),
            ("SECTOR", "sector"), ("COMUNA", "comuna"))


def parse_locality(label):
    m = LOCALITY.match(label.strip())
    if not m:
        return None
    rest = m.group(2).strip()
    for prefix, kind in PREFIXES:
        if rest.upper().startswith(prefix + " "):
            return int(m.group(1)), rest[len(prefix) + 1:].strip(), kind
    return int(m.group(1)), rest, "comuna"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_territory_lookup(spark, data_dir, folder):
    root = str(data_dir / folder)
    meta = spark.read.parquet(f"{root}/indicator_meta.parquet")
    variants = defaultdict(set)
    roles = {(x["code"], x["dim_index"]): x["role"] for x in catalogue.infer_roles(spark, root).collect()}
    for r in current_documents(meta).select("code", "doc.details.nomLoc", "doc.dimensionsMap").collect():
        dims = r["dimensionsMap"] or []
        loc = [i for i, d in enumerate(dims) if r["nomLoc"] and d["dimCode"] == r["nomLoc"]]
        if not loc:
            continue
        li = loc[0]
        parents = {o["parentId"] for o in dims[li]["options"] or [] if o["parentId"]}
        county_dim = None
        for i, d in enumerate(dims):
            if i != li and roles[(r["code"], i)] == "teritoriu" and any(o["nomItemId"] in parents for o in d["options"] or []):
                county_dim = i
                break
        first_label = {}
        if county_dim is not None:
            for o in dims[county_dim]["options"]:
                first_label.setdefault(o["nomItemId"], o["label"])
        for o in dims[li]["options"] or []:
            parsed = parse_locality(o["label"] or "")
            if parsed is None:
                continue
            siruta, name, kind = parsed
            county = first_label.get(o["parentId"]) if o["parentId"] else None
            variants[siruta].add((name, kind, county))
    got = {r["siruta"]: r for r in catalogue.territory_lookup(spark, root).collect()}
    assert set(got) == set(variants)
    for siruta, seen in variants.items():
        row = got[siruta]
        assert row["n_variants"] == len(seen)
        assert (row["name"], row["type"], row["county"]) in seen
