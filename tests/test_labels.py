"""Label and value expressions on small rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparsecube.functions import labels as L


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_values_keep_missing_apart_from_zero(spark):
    raw = ["12", " 3.5 ", "-4", "0", "+.5", "c", ":", "", "   ", None, "1e5", "NaN", "1d", "12,5"]
    got = one_column(spark, raw, L.parse_value)
    assert got == [12.0, 3.5, -4.0, 0.0, 0.5, None, None, None, None, None, None, None, None, None]
    markers = one_column(spark, raw, L.is_marker)
    assert markers == [False, False, False, False, False, True, True, False, False, False, True, True, True, True]


def test_only_texts_that_are_no_number_as_they_stand_are_trimmed(spark):
    raw = ["5\n", "5\u0085", " 5.0", "5 ", "\t7 ", "8", "٣"]  # made-up line ends and digits
    assert one_column(spark, raw, L.parse_value) == [5.0, 5.0, 5.0, 5.0, 7.0, 8.0, None]
    assert one_column(spark, raw, L.is_marker) == [False] * 6 + [True]
    lines = spark.createDataFrame([("8",)], "x string")
    for figure in (L.parse_value("x"), L.is_marker("x")):
        plan = lines.select(figure)._jdf.queryExecution().analyzed().toString()
        assert plan.index("RLIKE(x") < plan.index("regexp_replace(x")


def test_year_is_first_standalone_four_digits(spark):
    raw = ["Anul 2024", "Trimestrul II 2021", "Luna Martie 2022", "Anul necunoscut", "12345", "", None,
           "2021-2022", "x2020", "Anul\t1999 revizuit"]
    assert one_column(spark, raw, L.year_of) == [2024, 2021, 2022, None, None, None, None, 2021, None, 1999]


def test_match_key_and_fold(spark):
    assert one_column(spark, ["  Județul  Alba,  total ", "A,B"], L.match_key) == ["județul alba total", "a b"]
    assert one_column(spark, ["Ăsta ȘI Țara îți", None], L.fold) == ["asta si tara iti", ""]
    assert one_column(spark, [" total general", "Totalul", "Subtotal", None], L.is_total) == [True, True, False, False]


@pytest.mark.parametrize("label, expected", [
    ("  1017 MUNICIPIUL ALBA IULIA ", (1017, "localitate", "municipiu", "ALBA IULIA")),
    ("1222 Orasul Abrud", (1222, "localitate", "oras", "Abrud")),
    ("1300 ORAS CUGIR", (1300, "localitate", "oras", "CUGIR")),
    ("179132 SECTORUL 1", (179132, "localitate", "sector", "1")),
    ("1500 COMUNA ARIESENI", (1500, "localitate", "comuna", "ARIESENI")),
    ("1600 BISTRA", (1600, "localitate", "comuna", "BISTRA")),
    ("1700 ORASULUI", (1700, "localitate", "comuna", "ORASULUI")),
    ("TOTAL", (None, "national", None, "TOTAL")),
    ("Nivel national", (None, "national", None, "Nivel national")),
    ("MACROREGIUNEA UNU", (None, "macroregiune", None, "MACROREGIUNEA UNU")),
    ("Regiunea NORD-VEST", (None, "regiune", None, "Regiunea NORD-VEST")),
    ("Alba", (None, "judet", None, "Alba")),
    ("Extra-regiuni", (None, "necunoscut", None, "Extra-regiuni")),
    ("0 ani", (0, "localitate", "comuna", "ani")),
    ("", (None, "necunoscut", None, "")),
])
def test_place_labels(spark, label, expected):
    # made-up gazetteer membership: only "Alba" is a county here
    df = spark.createDataFrame([(label,)], "x string")
    in_gaz = L.gazetteer_key(F.col("x")) == F.lit("alba")
    p = df.select(L.place_parts(F.col("x"), in_gaz).alias("p")).first()["p"]
    assert (p["siruta"], p["level"], p["type"], p["name"]) == expected


def test_html_names_are_cleaned(spark):
    raw = [
        '<a href="#x">comunicat</a> Populatia &amp; migratia ()',
        "<b>2. Sanatate</b> [ ] ;",
        "Forta de munca &#537;i &Abreve;ngrijire - ",
        None,
    ]
    assert one_column(spark, raw, L.clean_html) == [
        "Populatia & migratia", "2. Sanatate", "Forta de munca și Ăngrijire", "",
    ]
