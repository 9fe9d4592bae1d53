"""The registry: one record per indicator, built, merged, sized and sampled.

A record summarises what an indicator is (dimensions, levels, flags, size,
family) so that search and sizing never need its metadata again. Records are
built for the whole catalogue in one grouped job and merged incrementally with
the previously saved registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparsecube.functions import labels as L
from sparsecube.operators.dimensions import indicator_levels, territorial_options
from sparsecube.vocabulary import DEFAULT, Vocabulary

# Cells one request may ask for; bigger cubes are fetched in slices.
MAX_CELLS = 100_000
# The registry layout this code reads and writes.
REGISTRY_VERSION = 3


def cell_product(counts: Column) -> Column:
    """The exact product of an array of option counts as a long (1 when empty);
    an overflow gives null rather than a wrong number."""
    return F.aggregate(counts, F.lit(1).cast("long"), lambda acc, n: F.try_multiply(acc, n.cast("long")))


def family_of(error: Column, n_dims: Column, has_localities: Column, territorial: Column, has_caen: Column) -> Column:
    """The registry family, first match: alt, judet_localitate,
    teritorial_caen, teritorial_simplu, neteritorial."""
    return (
        F.when(error | (F.coalesce(n_dims, F.lit(0)) == 0), "alt")
        .when(has_localities, "judet_localitate")
        .when(territorial & has_caen, "teritorial_caen")
        .when(territorial, "teritorial_simplu")
        .otherwise("neteritorial")
    )


def declared_territory(classified: DataFrame, vocab: Vocabulary = DEFAULT) -> Column:
    """Territorial by the service's flags or by words in the label (no vote)."""
    by_flag = F.coalesce(F.col("dim_code").isin(*[F.col(k) for k in vocab.territory_keys]), F.lit(False))
    by_label = F.lit(False)
    for hint in vocab.territory_hints:
        by_label = by_label | F.col("folded_label").contains(hint)
    return by_flag | by_label


def registry_records(indicator_list: DataFrame, docs: DataFrame, classified: DataFrame, gazetteer: DataFrame,
                     vocab: Vocabulary = DEFAULT) -> DataFrame:
    """One full registry record per catalogued code, from current metadata.

    Codes without usable metadata become ``error`` records of family ``alt``.
    """
    per_dim = classified.select(
        "*",
        declared_territory(classified, vocab).alias("_declared"),
        F.lower(F.coalesce(F.col("label"), F.lit(""))).contains(vocab.sex_hint).alias("_sex"),
    )
    dims = per_dim.groupBy("code").agg(
        F.bool_or("is_locality").alias("has_localities"),
        F.bool_or("is_caen").alias("has_caen"),
        F.bool_or("_sex").alias("has_sex"),
        F.bool_or("_declared").alias("_territorial"),
        F.array_sort(F.collect_list(F.struct(
            "dim_index", "label", "role", "n_options", "is_locality"
        ))).alias("dims"),
    )
    levels = indicator_levels(territorial_options(classified, gazetteer, vocab), vocab).select(
        "code", "levels", "finest_level"
    )
    d = F.col("doc")
    meta = docs.select(
        "code",
        F.coalesce(d["matrixName"], F.lit("")).alias("_mname"),
        F.coalesce(d["details"]["matSiruta"] != 0, F.lit(False)).alias("has_siruta"),
        F.coalesce(F.size(d["dimensionsMap"]), F.lit(0)).alias("n_dims"),
        d["ultimaActualizare"].alias("last_updated"),
        F.coalesce(d["periodicitati"], F.array().cast("array<string>")).alias("periodicity"),
        F.when(F.size(d["ancestors"]) >= 2, L.clean_html(F.try_element_at(d["ancestors"], F.lit(2))["name"]))
        .alias("domain"),
        F.col("fetched_at"),
        F.lit(True).alias("_ok"),
    )
    listed = indicator_list.select("code", F.col("name").alias("_lname"))
    rec = listed.join(meta, "code", "left").join(dims, "code", "left").join(levels, "code", "left")
    error = F.col("_ok").isNull()
    counts = F.transform(F.coalesce(F.col("dims"), F.array()), lambda x: x["n_options"])
    total_cells = F.when(F.coalesce(F.col("n_dims"), F.lit(0)) == 0, F.lit(0).cast("long")).otherwise(
        cell_product(counts)
    )
    has_loc = F.coalesce(F.col("has_localities"), F.lit(False))
    has_caen = F.coalesce(F.col("has_caen"), F.lit(False))
    territorial = F.coalesce(F.col("_territorial"), F.lit(False))
    return rec.select(
        "code",
        F.when(error, F.lit("error")).otherwise(F.lit("ok")).alias("status"),
        family_of(error, F.col("n_dims"), has_loc, territorial, has_caen).alias("family"),
        F.coalesce(F.col("_mname"), F.col("_lname")).alias("name"),
        has_loc.alias("has_localities"),
        has_caen.alias("has_caen"),
        F.coalesce(F.col("has_sex"), F.lit(False)).alias("has_sex"),
        F.coalesce(F.col("has_siruta"), F.lit(False)).alias("has_siruta"),
        total_cells.alias("total_cells"),
        "domain",
        "last_updated",
        F.coalesce(F.col("periodicity"), F.array().cast("array<string>")).alias("periodicity"),
        F.coalesce(F.col("levels"), F.array().cast("array<string>")).alias("levels"),
        "finest_level",
        "dims",
        F.coalesce(F.col("n_dims"), F.lit(0)).cast("int").alias("n_dims"),
        "fetched_at",
    )


def build_registry(records: DataFrame) -> DataFrame:
    """The registry's summary columns, one row per catalogued code."""
    return records.select(
        "code", "status", "family", "has_localities", "has_caen", "has_sex", "has_siruta", "total_cells", "domain"
    )


def classify_families(registry: DataFrame) -> DataFrame:
    """Recompute each saved record's family and flag records whose saved
    family disagrees."""
    error = F.col("status") != "ok"
    empty = F.coalesce(F.col("total_cells"), F.lit(0)) == 0
    territorial = F.coalesce(F.size("levels"), F.lit(0)) > 0
    family = (
        F.when(error | empty, "alt")
        .when(F.coalesce(F.col("has_localities"), F.lit(False)), "judet_localitate")
        .when(territorial & F.coalesce(F.col("has_caen"), F.lit(False)), "teritorial_caen")
        .when(territorial, "teritorial_simplu")
        .otherwise("neteritorial")
    )
    return registry.select(
        "code", family.alias("family"),
        (~F.col("family").eqNullSafe(family)).alias("changed"),
    )


VALIDATION_FIELDS = ("validation", "validated_at", "validated_version", "slice_cells")


def carry_validation(fresh: DataFrame, saved: DataFrame) -> DataFrame:
    """A rebuilt record keeps its saved validation fields only when its
    ``last_updated`` is unchanged (null equals null); otherwise they are null."""
    old = saved.select(
        "code", F.col("last_updated").alias("_old_lu"), F.lit(True).alias("_saved"), *VALIDATION_FIELDS
    )
    joined = fresh.join(old, "code", "left")
    keep = F.col("_saved").isNotNull() & F.col("_old_lu").eqNullSafe(F.col("last_updated"))
    cols = [F.when(keep, F.col(c)).alias(c) for c in VALIDATION_FIELDS]
    return joined.select(*[c for c in fresh.columns if c not in VALIDATION_FIELDS], *cols)


def merge_registry(saved: DataFrame, listed: DataFrame, records: DataFrame, refresh: bool = False) -> DataFrame:
    """Upsert the saved registry with freshly built records.

    Saved ``ok`` records stay (``saved``); listed codes that are new or failed
    are rebuilt (``rebuilt``); codes that left the catalogue stay (``kept``).
    With ``refresh`` every listed code is rebuilt. Validation is carried only
    while ``last_updated`` is unchanged. The merge is a pure function of its
    inputs, so rerunning it gives the same registry.
    """
    s = saved.select(
        "code", F.col("status").alias("s_status"), F.col("family").alias("s_family"),
        F.col("last_updated").alias("s_lu"), F.col("validation").alias("s_validation"), F.lit(True).alias("_saved"),
    )
    lst = listed.select(F.upper(L.strip(F.col("code"))).alias("code")).distinct().withColumn("_listed", F.lit(True))
    r = records.select(
        "code", F.col("status").alias("r_status"), F.col("family").alias("r_family"),
        F.col("last_updated").alias("r_lu"),
    )
    allc = s.join(lst, "code", "full").join(r, "code", "left")
    saved_ok = F.coalesce(F.col("s_status") == "ok", F.lit(False))
    listed_c = F.coalesce(F.col("_listed"), F.lit(False))
    source = (
        F.when(~listed_c, "kept")
        .when(saved_ok & F.lit(not refresh), "saved")
        .otherwise("rebuilt")
    )
    rebuilt = source == "rebuilt"
    r_error = F.coalesce(F.col("r_status") != "ok", F.lit(True))
    status = F.when(~rebuilt, F.col("s_status")).when(r_error, F.lit("error: no usable metadata")).otherwise("ok")
    family = F.when(~rebuilt, F.col("s_family")).when(r_error, F.lit("alt")).otherwise(F.col("r_family"))
    last_updated = F.when(~rebuilt, F.col("s_lu")).otherwise(F.when(~r_error, F.col("r_lu")))
    out = allc.select("code", source.alias("source"), status.alias("status"), family.alias("family"),
                      last_updated.alias("last_updated"), "s_lu", "s_validation", "_saved")
    carried = F.when(F.col("_saved").isNotNull() & F.col("s_lu").eqNullSafe(F.col("last_updated")), F.col("s_validation"))
    return out.select("code", "source", "status", "family", "last_updated", carried.alias("validation"))


def size_profile(levels: DataFrame, classified: DataFrame, max_cells: int = MAX_CELLS) -> DataFrame:
    """Per indicator with dimensions, listed in the catalogue or not: cell count, default level, whether it is
    ready for tidy output, how it would be split under the cell budget and
    into how many slices."""
    dims = classified.groupBy("code").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("dim_index"), F.col("n_options"), F.col("label"), F.col("is_territorial"), F.col("role")
        ))).alias("_d"),
        F.bool_or("is_locality").alias("_loc"),
        F.bool_or(F.col("role").isin("teritoriu", "timp")).alias("tidy_ready"),
    )
    rec = dims.join(levels.select("code", "finest_level"), "code", "left")
    counts = F.transform("_d", lambda x: x["n_options"])
    cells = cell_product(counts)
    biggest = F.aggregate(counts, F.lit(0), lambda acc, n: F.greatest(acc, n))
    largest = F.try_element_at(F.filter("_d", lambda x: x["n_options"] == biggest), F.lit(1))
    terr = F.filter("_d", lambda x: x["is_territorial"])
    terr_max = F.aggregate(F.transform(terr, lambda x: x["n_options"]), F.lit(0), lambda acc, n: F.greatest(acc, n))
    terr_largest = F.try_element_at(F.filter(terr, lambda x: x["n_options"] == terr_max), F.lit(1))
    county = F.try_element_at(F.filter(terr, lambda x: x["dim_index"] != terr_largest["dim_index"]), F.lit(1))
    n = largest["n_options"].cast("long")
    per_option = F.greatest(F.lit(1).cast("long"), F.floor(cells / F.greatest(n, F.lit(1))).cast("long"))
    per_request = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(max_cells) / per_option).cast("long"))
    split_slices = F.ceil(n / per_request).cast("long")
    by_county = F.col("_loc") & (F.size(terr) >= 2)
    split = (
        F.when(cells <= max_cells, F.lit("single"))
        .when(by_county, F.lit("by_county"))
        .otherwise(F.concat(F.lit("split:"), F.coalesce(largest["label"], F.lit(""))))
    )
    slices = (
        F.when(cells <= max_cells, F.lit(1).cast("long"))
        .when(by_county, county["n_options"].cast("long"))
        .otherwise(split_slices)
    )
    return rec.select(
        "code", cells.alias("cells"), F.col("finest_level").alias("default_level"),
        F.coalesce(F.col("tidy_ready"), F.lit(False)).alias("tidy_ready"), split.alias("split"), slices.alias("slices"),
    )


def validation_report(registry: DataFrame) -> DataFrame:
    """Count and codes per saved validation verdict (``unvalidated`` when
    null), plus the records with localities but no locality codes."""
    verdicts = registry.select("code", F.coalesce(F.col("validation"), F.lit("unvalidated")).alias("verdict"))
    gap = registry.where(F.col("has_localities") & ~F.col("has_siruta")).select(
        "code", F.lit("localities_without_siruta").alias("verdict")
    )
    rows = verdicts.unionByName(gap)
    return rows.groupBy("verdict").agg(
        F.count("*").alias("n"), F.array_join(F.array_sort(F.collect_list("code")), ",").alias("codes")
    )


def catalog_census(registry: DataFrame, max_cells: int = MAX_CELLS) -> DataFrame:
    """Records per family, per domain and in all, with their share of the
    registry and counts of locality codes, large cubes, alt and failures."""
    agg = registry.groupingSets([["family"], ["domain"], []], "family", "domain").agg(
        F.count("*").alias("n"),
        F.count_if(F.coalesce(F.col("has_siruta"), F.lit(False))).alias("with_siruta"),
        F.count_if(F.coalesce(F.col("total_cells") > max_cells, F.lit(False))).alias("over_limit"),
        F.count_if(F.coalesce(F.col("family") == "alt", F.lit(False))).alias("alt"),
        F.count_if(F.coalesce(F.col("status") != "ok", F.lit(True))).alias("failed"),
        F.grouping_id().alias("_gid"),
    )
    grouping = F.when(F.col("_gid") == 1, "family").when(F.col("_gid") == 2, "domain").otherwise("all")
    # one row per family and domain plus the total, so a whole-result window is small
    out = agg.withColumn("_all", F.max(F.when(F.col("_gid") == 3, F.col("n"))).over(Window.partitionBy()))
    return out.select(
        grouping.alias("grouping"), "family", "domain", "n",
        (F.lit(100.0) * F.col("n") / F.col("_all")).alias("pct"),
        "with_siruta", "over_limit", "alt", "failed",
    )


def catalog_facets(registry: DataFrame) -> DataFrame:
    """The values each search filter accepts, with how many ``ok`` records
    carry each, plus the totals of records and of domains."""
    ok = registry.where(F.col("status") == "ok")
    levels = ok.select(F.lit("level").alias("facet"), F.explode(F.array_distinct("levels")).alias("value"))
    domains = ok.select(F.lit("domain").alias("facet"), F.col("domain").alias("value"))
    pers = ok.select(F.lit("periodicity").alias("facet"), F.explode(F.array_distinct("periodicity")).alias("value"))
    facets = levels.unionByName(domains).unionByName(pers).groupBy("facet", "value").agg(F.count("*").alias("n"))
    totals = ok.agg(F.count("*").alias("indicators"), F.count_distinct("domain").alias("domains"))
    total_rows = totals.select(
        F.lit("total").alias("facet"),
        F.explode(F.array(
            F.struct(F.lit("indicators").alias("value"), F.col("indicators").alias("n")),
            F.struct(F.lit("domains").alias("value"), F.col("domains").alias("n")),
        )).alias("t"),
    ).select("facet", "t.value", "t.n")
    return facets.unionByName(total_rows)


def registry_snapshot_rows(registry: DataFrame, version: int = REGISTRY_VERSION) -> DataFrame:
    """The records a snapshot load accepts: those written at ``version``."""
    return registry.where(F.col("registry_version") == version)
