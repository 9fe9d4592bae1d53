"""Series views of a cube: coverage per unit, totals by county, wide tables.

The unit of a series is a territorial unit (a locality code, or a label when
there is none) and its key is the year read from the time label. Aggregates
are computed in two steps: first per ``(code, unit, year)``, which Spark
combines on the map side and which spreads even the largest indicator over
many keys, then per unit on the much smaller result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparsecube.functions import labels as L
from sparsecube.operators.cells import current_lines, latest_lines
from sparsecube.operators.layout import broadcast_layout, label_at
from sparsecube.sinks.storage import saved


def unit_year_columns(lines: DataFrame, classified: DataFrame, unit_pos: str = "unit_dim",
                      keep_labels: bool = False, total_label: str = "Total") -> DataFrame:
    """``lines`` with ``unit_label``, ``year``, ``value`` and ``at_total``
    (every inner dimension's label is ``total_label``).

    ``keep_labels`` keeps the label array for callers that read more labels.
    Lines of indicators without a time dimension are dropped; ``unit_label`` is
    null without territory, ``year`` where the time label names none.
    """
    layout = broadcast_layout(classified)
    joined = lines.select("code", "slice_id", "line_no", "labels", "value_text", "landed_at").join(
        layout, "code", "inner"
    ).where(F.col("time_dim").isNotNull())
    at_total = F.forall(
        F.col("inner_dims"), lambda i: F.coalesce(F.try_element_at(F.col("labels"), i + 1) == total_label, F.lit(False))
    )
    cols = [
        "code", "slice_id", "line_no", "landed_at", "locality_dim", "unit_dim", "place_dim", "territory_dim",
        label_at(unit_pos).alias("unit_label"),
        L.year_of(label_at("time_dim")).alias("year"),
        L.parse_value(F.col("value_text")).alias("value"),
        at_total.alias("at_total"),
    ] + (["labels"] if keep_labels else [])
    return joined.select(*cols)


def unit_year_cells(obs_cells: DataFrame, classified: DataFrame, unit_pos: str = "unit_dim") -> DataFrame:
    """The latest landed lines that name a year, with :func:`unit_year_columns`.

    The labels a series needs are read before the landings are de-duplicated,
    so the de-duplication shuffles a few short columns instead of every
    line's whole label array. Filtering happens after it, so the latest
    landing of a line always wins.
    """
    return latest_lines(unit_year_columns(obs_cells, classified, unit_pos)).where("year is not null")


def series_coverage(rows: DataFrame, keys: list[str], scope: list[str]) -> DataFrame:
    """Coverage per ``keys`` from rows with ``year`` and ``value``.

    ``scope`` (a prefix of ``keys``) names the columns within which missing
    years are counted: a year is missing for a unit when some unit of the
    same scope has it. Extremes skip null values; their year is the earliest
    year holding them.

    The lines are aggregated once, per ``(keys, year)`` with map-side partial
    aggregation. That aggregate, whose size per indicator is its units times
    its years whatever the number of lines, is saved and read twice. The
    years of a scope are counted from partial aggregates and joined back, so no
    task gathers all units of a scope.
    """
    per_year = saved(rows.groupBy(*keys, "year").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx")))
    scope_years = per_year.groupBy(*scope).agg(F.count_distinct("year").alias("_scope_years"))
    unit = Window.partitionBy(*keys)
    marked = (
        per_year.withColumn("_omin", F.min("_mn").over(unit))
        .withColumn("_omax", F.max("_mx").over(unit))
    )
    per_unit = marked.groupBy(*keys).agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.count("*").alias("n_years"),
        F.first("_omin", ignorenulls=True).alias("min_value"),
        F.min(F.when(F.col("_mn") == F.col("_omin"), F.col("year"))).cast("int").alias("min_year"),
        F.first("_omax", ignorenulls=True).alias("max_value"),
        F.min(F.when(F.col("_mx") == F.col("_omax"), F.col("year"))).cast("int").alias("max_year"),
    )
    return per_unit.join(scope_years, scope).withColumn(
        "missing_years", F.col("_scope_years") - F.col("n_years")
    ).drop("_scope_years")


def coverage(obs_cells: DataFrame, classified: DataFrame) -> DataFrame:
    """Per territorial unit of every indicator with a time dimension: years
    covered, years missing (seen elsewhere in the indicator), and the lowest
    and highest values with the earliest year holding each.

    The unit is the leading locality code of the unit label when it has one,
    else the label; an indicator without territory is one unit, ``(all)``.
    """
    rows = unit_year_cells(obs_cells, classified)
    code = F.regexp_extract(F.coalesce(L.strip(F.col("unit_label")), F.lit("")), r"(?U)^([0-9]+)\s+", 1)
    unit = (
        F.when(F.col("unit_dim").isNull(), F.lit("(all)"))
        .when(code != "", code)
        .otherwise(F.col("unit_label"))
    )
    out = series_coverage(rows.withColumn("unit", unit), ["code", "unit"], ["code"])
    return out.select(
        "code", "unit", "first_year", "last_year", "n_years", "missing_years",
        "min_value", "min_year", "max_value", "max_year",
    )


def total_cells(rows: DataFrame) -> DataFrame:
    """Rows whose labels at every inner dimension (not territory, time or
    unit of measure) are the total."""
    return rows.where("at_total")


def locality_coverage(obs_cells: DataFrame, classified: DataFrame, code: str) -> DataFrame:
    """Coverage of one locality cube at its totals, one row per locality code.

    Keeps lines whose inner dimensions are all at ``Total`` and whose
    locality label is not the ``TOTAL`` of the locality dimension.
    """
    cells = current_lines(obs_cells.where(F.col("code") == code))
    rows = total_cells(unit_year_columns(cells, classified, unit_pos="locality_dim")).where("year is not null")
    rows = rows.where(~L.is_exact_total(F.col("unit_label")))
    siruta = F.regexp_extract(F.coalesce(L.strip(F.col("unit_label")), F.lit("")), r"^([0-9]+)", 1)
    rows = rows.withColumn("siruta", F.when(siruta != "", siruta.try_cast("long")))
    out = series_coverage(rows, ["code", "siruta"], ["code"])
    return out.select(
        "siruta", "first_year", "last_year", "n_years", "missing_years",
        "min_value", "min_year", "max_value", "max_year",
    )


def county_series_totals(obs_cells: DataFrame, classified: DataFrame, code: str) -> DataFrame:
    """Yearly figures of each county of a locality cube, read from its stored
    county totals (inner dimensions at ``Total``, locality at ``TOTAL``).

    Totals are selected, never summed from localities. If a county and year
    still hold several rows, the latest landed one wins.
    """
    cells = current_lines(obs_cells.where(F.col("code") == code))
    rows = total_cells(unit_year_columns(cells, classified, unit_pos="locality_dim", keep_labels=True)).where("year is not null")
    rows = rows.where(L.is_exact_total(F.col("unit_label")) & F.col("territory_dim").isNotNull())
    county_pos = _county_position(classified, code)
    rows = rows.join(county_pos, "code", "inner").withColumn("county", label_at("county_dim"))
    return rows.groupBy("county", "year").agg(
        F.max_by("value", F.struct("landed_at", "slice_id", "line_no")).alias("value")
    ).select("county", F.col("year").cast("int").alias("year"), "value")


def _county_position(classified: DataFrame, code: str) -> DataFrame:
    """The first territorial dimension of ``code`` that does not hold localities."""
    return (
        classified.where((F.col("code") == code) & F.col("is_territorial") & ~F.col("is_locality"))
        .groupBy("code")
        .agg(F.min("dim_index").alias("county_dim"))
    )


def catalog_coverage(obs_cells: DataFrame, classified: DataFrame) -> DataFrame:
    """Per indicator with territory and time: units, years, and how many
    units hold every one of the indicator's years (null values count).

    Lines are reduced once to distinct ``(code, unit, year)``, which is saved; the year
    count of each indicator is an aggregate of it, joined back per unit."""
    rows = unit_year_cells(obs_cells, classified, unit_pos="place_dim").where(F.col("place_dim").isNotNull())
    unit_years = saved(rows.select("code", "unit_label", "year").distinct())
    years = unit_years.groupBy("code").agg(F.count_distinct("year").alias("n_years"))
    per_unit = unit_years.groupBy("code", "unit_label").agg(F.count("*").alias("_years")).join(years, "code")
    out = per_unit.groupBy("code").agg(
        F.count("*").alias("n_units"),
        F.first("n_years").alias("n_years"),
        F.count_if(F.col("_years") == F.col("n_years")).alias("full"),
    )
    return out.select("code", "n_units", "n_years", "full", (F.col("n_units") - F.col("full")).alias("with_gaps"))
