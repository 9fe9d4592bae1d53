"""Results that must not depend on how large or how split a table is. The rows are made up."""

from __future__ import annotations

from sparsecube.functions import labels as L
from sparsecube.operators.hierarchy import depth_from_parents
from sparsecube.sinks.tables import write_table


def test_depths_of_a_long_chain_and_of_cycles(spark):
    rows = [("a", 0, i, i - 1 if i else None) for i in range(1500)]
    rows += [("b", 0, 0, 1), ("b", 0, 1, 0), ("b", 0, 2, 1), ("b", 0, 3, None), ("b", 0, 4, 3)]
    edges = spark.createDataFrame(rows, "code string, dim_index int, option_pos int, parent_pos int")
    got = {(r.code, r.option_pos): (r.depth, r.in_cycle) for r in depth_from_parents(edges).collect()}
    assert all(got["a", i] == (i, False) for i in range(1500))
    assert [got["b", i] for i in range(5)] == [(None, True)] * 3 + [(0, False), (1, False)]


def test_a_partitioned_table_without_rows_reads_back(spark, tmp_path):
    none = spark.createDataFrame([], "code string, reason string")
    assert write_table(none, str(tmp_path / "empty"), partition_by=["code"]).schema == none.schema
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_entities_are_decoded_once_and_unicode_spaces_collapse(spark):
    row = spark.createDataFrame([("A &amp;lt;5 ani&amp;gt; B &abreve;&icirc;", "a    b")], "html string, label string")
    assert tuple(row.select(L.clean_html("html"), L.match_key("label")).first()) == ("A &lt;5 ani&gt; B ăî", "a b")
