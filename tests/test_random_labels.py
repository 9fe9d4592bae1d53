"""Value, year and locality-code expressions on generated odd strings,
against plain-Python versions of the same rules."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from sparsecube.functions import labels as L

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
YEAR = re.compile(r"(?<!\w)(\d{4})(?!\w)")
ALPHABET = ["0", "1", "9", "2", "0", "2", "4", ".", "-", "+", " ", "\t", "a", "Z", "ă", "ș", ",", ":", "c",
            " ", "٣", "_", "e", "Anul ", "Luna ", "TOTAL", "\n"]


def generated(n: int = 400, seed: int = 11) -> list[str | None]:
    rng = random.Random(seed)
    out: list[str | None] = [None, "", " ", "0", "-0", "+.5", "5.", "1e5", "NaN", "Infinity"]
    while len(out) < n:
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 9))))
    return out


def py_value(s):
    if s is None:
        return None
    t = s.strip()
    return float(t) if DECIMAL.match(t) else None


def py_year(s):
    m = YEAR.search(s or "")
    return int(m.group(1)) if m and m.group(1).isascii() else None


def test_values_and_years_match_plain_python(spark):
    texts = generated()
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = df.select("x", L.parse_value(F.col("x")).alias("v"), L.year_of(F.col("x")).alias("y")).collect()
    for r in got:
        assert r["v"] == py_value(r["x"]), r["x"]
        assert r["y"] == py_year(r["x"]), r["x"]


def test_leading_codes_match_plain_python(spark):
    texts = generated(seed=23)
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = df.select("x", L.leading_code(F.col("x")).alias("c")).collect()
    for r in got:
        words = (r["x"] or "").strip().split()
        head = words[0] if words else ""
        expected = int(head) if re.fullmatch(r"[0-9]+", head) else None
        assert r["c"] == expected, repr(r["x"])
