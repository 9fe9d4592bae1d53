"""Jobs on a tiny catalogue built here, with odd rows on purpose.

Everything below is made up for the test: indicator codes, names, labels,
values and timestamps.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sparsecube.operators import cube as K
from sparsecube.operators.dimensions import classify_dimensions
from sparsecube.operators.registry import size_profile, validation_report
from sparsecube.operators.select import resolve_dimensions
from sparsecube.plans import catalogue
from sparsecube.plans.inputs import classified, documents, gazetteer
from sparsecube.sources.metadata import current_documents

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)
T1 = dt.datetime(2026, 9, 1, 10, 0, 0)


def option(label, item, parent=0, offset=1):
    return {"label": label, "nomItemId": item, "offset": offset, "parentId": parent}


def doc(name, dims, details=None, ancestors=None, notes=None, updated="01-02-2026"):
    base = {k: 0 for k in ("nomJud", "nomLoc", "matRegJ", "matTime", "matCaen1", "matCaen2", "matSiruta",
                           "matMaxDim", "matUMSpec")}
    base.update(details or {})
    return json.dumps({
        "matrixName": name, "definitie": "Prima fraza. A doua.", "metodologie": None, "observatii": notes,
        "ultimaActualizare": updated, "periodicitati": ["Anuala"], "surseDeDate": [],
        "ancestors": ancestors or [{"name": "home", "code": ""}, {"name": "<b>1. Populatie</b>", "code": "1"}],
        "details": base, "dimensionsMap": dims,
    })


POP = doc(
    "Populatia pe localitati",
    [
        {"dimCode": 1, "label": "Sexe", "options": [option("Total", 1), option("Masculin", 2), option("Feminin", 3)]},
        {"dimCode": 2, "label": "Judete", "options": [option("TOTAL", 112), option("Alba", 10), option("Cluj", 20)]},
        {"dimCode": 3, "label": "Localitati", "options": [
            option("TOTAL", 112, 112), option("1017 MUNICIPIUL ALBA IULIA", 1017, 10),
            option("1222 ORAS ABRUD", 1222, 10), option("54975 MUNICIPIUL CLUJ-NAPOCA", 54975, 20)]},
        {"dimCode": 4, "label": "Ani", "options": [option("Anul 2020", 1), option("Anul 2021", 2)]},
        {"dimCode": 5, "label": "UM: Numar persoane", "options": [option("Numar persoane", 9)]},
    ],
    details={"nomJud": 2, "nomLoc": 3, "matTime": 4, "matSiruta": 1},
    notes="Serie revizuita in 2021; vezi si 1850.",
)

TREE = doc(
    "Activitati cu ierarhie ciclica",
    [
        {"dimCode": 7, "label": "Activitati CAEN Rev.2", "options": [
            option("Total", 1), option("A", 2, 1), option("B", 3, 1), option("B1", 4, 3),
            option("X", 5, 6), option("Y", 6, 5), option("Z", 7, 5)]},
        {"dimCode": 8, "label": "Ani", "options": [option("Anul 2020", 1)]},
    ],
    details={"matTime": 8, "matCaen2": 7},
)

REG = doc(
    "Indicator pe regiuni si judete",
    [
        {"dimCode": 1, "label": "Macroregiuni, regiuni de dezvoltare si judete", "options": [
            option("TOTAL", 1), option("Regiunea NORD", 2), option("Alba", 3), option("Cluj", 4)]},
        {"dimCode": 2, "label": "Ani", "options": [option("Anul 2020", 1)]},
    ],
    details={"matTime": 2},
)

# No flag names the locality dimension: its label and options do.
UNFLAGGED = doc(
    "Locuinte pe localitati",
    [
        {"dimCode": 1, "label": "Judete", "options": [option("TOTAL", 112), option("Alba", 10), option("Cluj", 20)]},
        {"dimCode": 2, "label": "Localitati", "options": [
            option("TOTAL", 112), option("1017 MUNICIPIUL ALBA IULIA", 1017, 10),
            option("54975 MUNICIPIUL CLUJ-NAPOCA", 54975, 20)]},
        {"dimCode": 3, "label": "Ani", "options": [option("Anul 2020", 1)]},
    ],
    details={"matTime": 3, "matSiruta": 1},
)

EMPTY = doc("Indicator fara dimensiuni", [])


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("built")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))

    write("county_gazetteer", [("Alba",), ("Cluj",)], "county_name string")
    write("domain_nodes", [("", None, -1, "home"), ("1", "", 0, "<b>1. Populatie</b> &amp; ()")],
          "node_code string, parent_code string, level int, name string")
    write("indicator_list", [("POP1A", "Populatia pe localitati", 1), ("TRE1B", "Activitati", 2),
                             ("ALT1C", "Fara dimensiuni", 3), ("BAD1D", "Fara metadate", 4),
                             ("REG1E", "Regiuni si judete", 5)],
          "code string, name string, list_pos long")
    meta_schema = "code string, fetched_at timestamp, http_status int, body string"
    write("indicator_meta", [
        ("POP1A", T0, 200, POP), ("TRE1B", T0, 200, TREE), ("ALT1C", T0, 200, EMPTY),
        ("BAD1D", T0, 503, None), ("BAD1D", T1, 200, "not json"), ("REG1E", T0, 200, REG),
    ], meta_schema)
    loc = ["1017 MUNICIPIUL ALBA IULIA", "1222 ORAS ABRUD", "54975 MUNICIPIUL CLUJ-NAPOCA"]
    county = {loc[0]: "Alba", loc[1]: "Alba", loc[2]: "Cluj"}
    cells, n = [], 0
    for sex in ("Total", "Masculin"):
        for place in loc:
            for year in ("Anul 2020", "Anul 2021"):
                if place == loc[1] and year == "Anul 2021":
                    continue  # a gap: Abrud has no 2021 figure
                n += 1
                value = {("Total", loc[0], "Anul 2020"): "0", ("Total", loc[2], "Anul 2021"): "c"}.get(
                    (sex, place, year), str(100 + n))
                cells.append(("POP1A", 0, n, [sex, county[place], place, year, "Numar persoane"], value, T0))
    cells.append(("POP1A", 0, 1, ["Total", "Alba", loc[0], "Anul 2020", "Numar persoane"], "5", T1))  # re-landed later
    cells.append(("POP1A", 0, 2, ["Total", "Alba", loc[0], "Anul 2021", "Numar persoane"], "102", T0))  # exact copy
    cells.append(("POP1A", 1, 1, ["Total", "Alba", loc[0]], "7", T0))  # wrong label count
    cells.append(("POP1A", 1, 2, ["Total", "Cluj", "TOTAL", "Anul 2020", "Numar persoane"], None, T0))
    cells.append(("POP1A", 1, 3, ["Total", "Cluj", "TOTAL", "Anul 2021", "Numar persoane"], " ", T0))
    for i, place in enumerate(("TOTAL", "Regiunea NORD", "Alba", "Cluj")):
        cells.append(("REG1E", 0, i + 1, [place, "Anul 2020"], str(10 * (i + 1)), T0))
    cells.append(("TRE1B", 0, 1, ["Total", "Anul 2020"], "-3", T0))
    cells.append(("TRE1B", 0, 2, ["", "Anul 2020"], "2.5", T0))
    write("obs_cells", cells,
          "code string, slice_id int, line_no int, labels array<string>, value_text string, landed_at timestamp")
    write("slice_log", [("POP1A", "aaaa", 0, "ok", 11, None, T0), ("POP1A", "aaaa", 1, "error", None, "timeout", T0),
                        ("TRE1B", "bbbb", 0, "ok", 2, None, T0)],
          "code string, selection_hash string, slice_id int, status string, n_rows long, error string, logged_at timestamp")
    write("responses", [("TRE1B", 0, T0, "Activitati, Ani, Valoare\nTotal, Anul 2020, -3\n")],
          "code string, slice_id int, fetched_at timestamp, body string")
    return str(root)


def test_roles_levels_and_localities(spark, built):
    roles = {(r["code"], r["dim_index"]): r["role"] for r in catalogue.infer_roles(spark, built).collect()}
    assert [roles[("POP1A", i)] for i in range(5)] == ["alt", "teritoriu", "teritoriu", "timp", "um"]
    assert [roles[("TRE1B", i)] for i in range(2)] == ["caen", "timp"]
    loc = {(r["code"], r["dim_index"]): r["is_locality"] for r in catalogue.detect_localities(spark, built).collect()}
    assert loc == {("POP1A", 1): False, ("POP1A", 2): True, ("REG1E", 0): False}
    lv = {r["code"]: (r["levels"], r["finest_level"]) for r in catalogue.territorial_levels(spark, built).collect()}
    assert lv == {"POP1A": ("national,judet,localitate", "localitate"), "REG1E": ("national,regiune,judet", "judet")}


def test_parent_cycle_gives_null_depth(spark, built):
    depth = {r["option_pos"]: (r["depth"], r["in_cycle"])
             for r in catalogue.depth_from_parents(spark, built).where("code = 'TRE1B'").collect()}
    assert depth == {0: (0, False), 1: (1, False), 2: (1, False), 3: (2, False),
                     4: (None, True), 5: (None, True), 6: (None, True)}


def test_registry_records_failures_and_families(spark, built):
    reg = {r["code"]: r for r in catalogue.build_registry(spark, built).collect()}
    assert (reg["BAD1D"]["status"], reg["BAD1D"]["family"]) == ("error", "alt")
    assert (reg["ALT1C"]["status"], reg["ALT1C"]["family"], reg["ALT1C"]["total_cells"]) == ("ok", "alt", 0)
    assert reg["POP1A"]["family"] == "judet_localitate" and reg["POP1A"]["total_cells"] == 3 * 3 * 4 * 2 * 1
    assert reg["TRE1B"]["family"] == "neteritorial" and reg["TRE1B"]["has_caen"]
    assert reg["POP1A"]["domain"] == "1. Populatie"
    quarantine = {r["code"]: r["reason"] for r in catalogue.metadata_quarantine(spark, built).collect()}
    assert quarantine == {"BAD1D": "unparsable"}


def test_extract_levels_on_paired_dimensions(spark, built):
    args = (spark.read.parquet(f"{built}/obs_cells.parquet"), documents(spark, built), classified(spark, built),
            gazetteer(spark, built), "POP1A")
    localities = K.extract(*args, level="localitate", select={"Sexe": "total"})
    got = localities.select("Localitati", "Ani", "Valoare", "Localitati_siruta", "Localitati_tip").collect()
    assert {r["Localitati"] for r in got} == {"1017 MUNICIPIUL ALBA IULIA", "1222 ORAS ABRUD",
                                              "54975 MUNICIPIUL CLUJ-NAPOCA"}
    assert {r["Localitati_tip"] for r in got} == {"municipiu", "oras"}
    assert all(r["Ani_an"] in (2020, 2021) for r in localities.collect())
    counties = K.extract(*args, level="judet", select={"Sexe": "total"}).collect()
    assert {r["Localitati"] for r in counties} == {"TOTAL"}
    assert {r["Judete"] for r in counties} == {"Cluj"}
    with pytest.raises(ValueError):
        K.extract(*args, level="regiune")


def test_localities_known_by_their_labels_are_paired_too(spark):
    landed = [["Alba", "1017 MUNICIPIUL ALBA IULIA"], ["Cluj", "54975 MUNICIPIUL CLUJ-NAPOCA"], ["Alba", "TOTAL"], ["TOTAL", "TOTAL"]]
    cells = spark.createDataFrame(
        [("LOC1F", 0, i, [*places, "Anul 2020"], str(i), T0) for i, places in enumerate(landed)],
        "code string, slice_id int, line_no int, labels array<string>, value_text string, landed_at timestamp")
    meta = spark.createDataFrame([("LOC1F", T0, 200, UNFLAGGED)], "code string, fetched_at timestamp, http_status int, body string")
    counties = spark.createDataFrame([("Alba",), ("Cluj",)], "county_name string")
    docs = current_documents(meta)
    args = (cells, docs, classify_dimensions(docs, counties), counties, "LOC1F")
    assert sorted(r["Valoare"] for r in K.extract(*args, level="localitate").collect()) == [0.0, 1.0]
    got = K.extract(*args, level="judet").collect()
    assert [(r["Valoare"], r["Judete_nivel"], r["Localitati_nivel"]) for r in got] == [(2.0, "judet", "national")]


def test_options_that_lines_cannot_tell_apart_are_refused(spark):
    options = spark.createDataFrame(
        [(0, 0, "a, b", "a b"), (0, 1, "a b", "a b"), (0, 2, "c", "c")], "dim_index int, option_pos int, label string, match_key string")
    K.check_distinguishable(options, {0: options.where("option_pos = 2")})
    K.check_distinguishable(options, {0: options.where("option_pos < 2")})
    with pytest.raises(ValueError, match="a, b"):
        K.check_distinguishable(options, {0: options.where("option_pos = 0")})


def test_sizes_of_codes_that_the_catalogue_does_not_list(spark, built):
    listed = [r["code"] for r in catalogue.size_profile(spark, built).collect()]
    assert sorted(listed) == ["POP1A", "REG1E", "TRE1B"]
    dims = classified(spark, built)
    none = spark.createDataFrame([], "code string, finest_level string")
    assert {r["code"]: r["default_level"] for r in size_profile(none, dims).collect()} == dict.fromkeys(listed)


def test_default_level_is_checked_after_the_selection(spark, built):
    args = (spark.read.parquet(f"{built}/obs_cells.parquet"), documents(spark, built), classified(spark, built),
            gazetteer(spark, built), "REG1E")
    counties = K.extract(*args).select("Macroregiuni, regiuni de dezvoltare si judete", "Valoare").collect()
    assert sorted((r[0], r[1]) for r in counties) == [("Alba", 30.0), ("Cluj", 40.0)]
    with pytest.raises(ValueError):
        K.extract(*args, select={0: ["Regiunea NORD"]})
    regions = K.extract(*args, level="regiune", select={0: ["Regiunea NORD"]}).collect()
    assert [r["Valoare"] for r in regions] == [20.0]


def test_spot_check_pins_totals_first(spark, built):
    cls, docs, gaz = classified(spark, built), documents(spark, built), gazetteer(spark, built)
    obs = spark.read.parquet(f"{built}/obs_cells.parquet")
    dims = K.cube_dimensions(cls, "POP1A")
    options = K.cube_options(docs, cls, gaz, "POP1A")
    units = K.sample_units(obs, cls, "POP1A", n=5, seed=7)
    assert units.count() == 3  # the locality TOTAL has no figure, so it is never sampled
    tidy = K.extract(obs, docs, cls, gaz, "POP1A", level=None, options=options)
    got = {(r["unit"], r["year"]): (r["pins"], r["value"], r["flagged"])
           for r in K.spot_check(tidy, dims, units, options).collect()}
    assert got[("1017 MUNICIPIUL ALBA IULIA", 2020)] == ("Sexe=Total", 5.0, False)
    assert got[("1017 MUNICIPIUL ALBA IULIA", 2021)] == ("Sexe=Total", 102.0, False)
    assert ("54975 MUNICIPIUL CLUJ-NAPOCA", 2021) not in got  # its only 2021 figure is a marker


def test_indicator_overview_joins_its_parts(spark, built):
    rows = {r["code"]: r for r in catalogue.indicator_overview(spark, built).collect()}
    assert set(rows) == {"POP1A", "TRE1B", "ALT1C", "REG1E"}
    pop = rows["POP1A"]
    assert (pop["breadcrumb"], pop["domain"], pop["first_sentence"]) == ("1. Populatie", "1. Populatie", "Prima fraza.")
    assert (pop["units"], pop["levels"], pop["finest_level"]) == ("Numar persoane", "national,judet,localitate", "localitate")
    assert (pop["n_periods"], pop["first_year"], pop["last_year"], pop["break_years"]) == (2, 2020, 2021, "2021")
    assert rows["ALT1C"]["levels"] == "" and rows["ALT1C"]["n_periods"] is None


def pop_args(spark, built):
    return (spark.read.parquet(f"{built}/obs_cells.parquet"), documents(spark, built), classified(spark, built), gazetteer(spark, built), "POP1A")


def test_select_where_keeps_the_lines_of_options_that_fit(spark, built):
    got = K.extract(*pop_args(spark, built), level=None, select={"Sexe": ~F.col("is_total")}, tidy=False)
    alba, abrud, cluj = "1017 MUNICIPIUL ALBA IULIA", "1222 ORAS ABRUD", "54975 MUNICIPIUL CLUJ-NAPOCA"
    assert {tuple(r) for r in got.select("Sexe", "Localitati", "Ani", "Valoare").collect()} == {
        ("Masculin", alba, "Anul 2020", 106.0), ("Masculin", alba, "Anul 2021", 107.0), ("Masculin", abrud, "Anul 2020", 108.0),
        ("Masculin", cluj, "Anul 2020", 109.0), ("Masculin", cluj, "Anul 2021", 110.0)}
    with pytest.raises(ValueError):
        K.extract(*pop_args(spark, built), level=None, select={"Sexe": F.lit(False)}, tidy=False)


def test_check_selection_tells_lost_filters_from_cuts(spark, built):
    dims = K.cube_dimensions(classified(spark, built), "POP1A")
    whole = K.extract(*pop_args(spark, built), level=None, tidy=False)
    got = K.check_selection(whole, dims, {0: 1, 2: 4, 3: 2, 1: 3})
    assert {tuple(r) for r in got.collect()} == {
        (0, "Sexe", 1, 2, "filter_lost"), (1, "Judete", 3, 2, "cut_or_missing"), (2, "Localitati", 4, 4, "ok"), (3, "Ani", 2, 2, "ok")}


def test_validation_report(spark):
    registry = spark.createDataFrame(
        [("B", "ok", True, True), ("A", "ok", True, False), ("C", None, False, False), ("D", "error", None, None)],
        "code string, validation string, has_localities boolean, has_siruta boolean")
    assert {tuple(r) for r in validation_report(registry).collect()} == {
        ("ok", 2, "A,B"), ("unvalidated", 1, "C"), ("error", 1, "D"), ("localities_without_siruta", 1, "A")}


def test_resolve_dimensions(spark, built):
    keys = ("Sexe", " judete ", "judet", "localitate", "teritoriu", "timp", "um", "a", "3", "9")
    keys = spark.createDataFrame([("POP1A", k) for k in keys], "code string, key string")
    got = resolve_dimensions(classified(spark, built), gazetteer(spark, built), keys)
    assert {r.key: tuple(r)[2:] for r in got.collect()} == {
        "Sexe": (0, None, 0), " judete ": (1, None, 1), "judet": (1, None, 1), "localitate": (None, "unknown", 2),
        "teritoriu": (None, "unknown", 2), "timp": (None, "unknown", 3), "um": (4, None, 4), "a": (None, "ambiguous", 2),
        "3": (None, "unknown", 3), "9": (None, "unknown", None)}
