"""Catalogue jobs: ingest metadata, infer dimensions, search and registry.

Each function takes ``(spark, root)``, reads the landed tables under
``root`` and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsecube.functions import labels as L
from sparsecube.operators import catalog as C
from sparsecube.operators import dimensions as D
from sparsecube.operators import hierarchy as H
from sparsecube.operators import registry as G
from sparsecube.operators import select as S
from sparsecube.plans.inputs import classified, documents, gazetteer, table
from sparsecube.sinks import tables as T
from sparsecube.sinks.storage import fresh_dir, read_current, write_version
from sparsecube.sources import metadata as M


# ---------------------------------------------------------------- ingestion

def ingest_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The published catalogue with trimmed codes and published positions,
    written as the catalogue table (under ``out``, else a fresh folder)."""
    rows = C.ingest_catalog(table(spark, root, "indicator_list"))
    return T.write_table(rows, out or fresh_dir(spark, "catalog"))


def ingest_indicators(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One indicator record per current metadata document, written as the
    indicators table; codes whose fetches all failed or do not parse are
    written, with the reason, to the ``quarantine`` table beside it."""
    base = (out or fresh_dir(spark, "indicators")).rstrip("/")
    T.write_table(M.failed_fetches(table(spark, root, "indicator_meta")), f"{base}/quarantine")
    return T.write_table(M.indicator_rows(documents(spark, root)), f"{base}/indicators")


def metadata_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Codes whose metadata fetches all failed or do not parse, with why."""
    return M.failed_fetches(table(spark, root, "indicator_meta"))


def ingest_dimensions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per dimension of every current document, written as the
    dimensions table."""
    rows = M.dimension_rows(documents(spark, root)).select("code", "dim_index", "dim_code", "label", "n_options")
    return T.write_table(rows, out or fresh_dir(spark, "dimensions"))


def ingest_options(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per option of every dimension, in published order, written as
    the options table."""
    opts = M.option_rows(M.dimension_rows(documents(spark, root)))
    rows = opts.select("code", "dim_index", "option_pos", "option_id", "label", "offset", "parent_id")
    return T.write_table(rows, out or fresh_dir(spark, "options"))


def ingest_domain_tree(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Top domains with cleaned names in name order, written as the nodes table."""
    return T.write_table(C.ingest_domain_tree(table(spark, root, "domain_nodes")), out or fresh_dir(spark, "nodes"))


# ---------------------------------------------------------------- labels

def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Folded, matching and total flags for every option label."""
    return C.normalize_labels(documents(spark, root))


def clean_names(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned breadcrumb and domain of every indicator."""
    return C.clean_names(documents(spark, root))


def column_mapping(spark: SparkSession, root: str) -> DataFrame:
    """A unique SQL identifier for every dimension and the value column."""
    return C.column_mapping(documents(spark, root))


def summarize_indicators(spark: SparkSession, root: str) -> DataFrame:
    """First sentence, units and note years of every indicator."""
    return C.summarize_indicators(documents(spark, root))


def _observed_labels(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "obs_cells").select(F.explode("labels").alias("label")).distinct()


def parse_territories(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct observed label split as a place label."""
    parsed = D.with_places(_observed_labels(spark, root), "label", D.gazetteer_keys(gazetteer(spark, root)))
    return parsed.select("label", "place.siruta", "place.level", "place.type", "place.name")


def parse_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct observed label with the year it names."""
    return _observed_labels(spark, root).select("label", L.year_of(F.col("label")).alias("year"))


# ---------------------------------------------------------------- dimensions

def infer_roles(spark: SparkSession, root: str) -> DataFrame:
    """The role of every dimension of the catalogue."""
    return D.roles(classified(spark, root))


def detect_localities(spark: SparkSession, root: str) -> DataFrame:
    """Whether each territorial dimension really holds localities."""
    return D.localities(classified(spark, root))


def territorial_levels(spark: SparkSession, root: str) -> DataFrame:
    """Territorial levels per indicator, coarse to fine, and the finest."""
    return D.territorial_levels(classified(spark, root), gazetteer(spark, root))


def territory_columns(spark: SparkSession, root: str) -> DataFrame:
    """The finest territorial dimension and the derived columns it justifies."""
    return D.territory_columns(classified(spark, root), gazetteer(spark, root))


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return H.parent_edges(M.option_rows(M.dimension_rows(documents(spark, root))))


def depth_from_parents(spark: SparkSession, root: str) -> DataFrame:
    """Depth by parent hops, with cycles flagged."""
    return H.depth_from_parents(_edges(spark, root))


def depth_from_indentation(spark: SparkSession, root: str) -> DataFrame:
    """Depth by label indentation for dimensions without parent links."""
    return H.depth_from_indentation(_edges(spark, root))


def select_kind(spark: SparkSession, root: str) -> DataFrame:
    """Groups, leaves and totals of every dimension, one row per option and kind."""
    depths = H.option_depths(documents(spark, root))
    parts = [H.select_kind(depths, k) for k in ("groups", "leaves", "total")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def profile_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Role, sizes and first labels of groups, leaves and totals per dimension."""
    docs = documents(spark, root)
    return H.profile_dimensions(H.option_depths(docs), classified(spark, root))


def list_options(spark: SparkSession, root: str) -> DataFrame:
    """The first ten options of every dimension, labels untrimmed."""
    return H.list_options(documents(spark, root), limit=10)


def dimension_aliases(spark: SparkSession, root: str) -> DataFrame:
    """A short alias per dimension."""
    return S.dimension_aliases(classified(spark, root))


def resolve_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Resolve, for every indicator, the first word of each dimension label and
    the words for territories, levels and roles, strictly and leniently."""
    cls = classified(spark, root)
    words = cls.select("code", F.split(L.strip(F.coalesce("label", F.lit(""))), r"\s+")[0].alias("key"))
    roles = cls.select("code", F.explode(F.array(*map(F.lit, S.LOOKUP_WORDS))).alias("key"))
    keys = words.unionByName(roles).where(F.col("key") != "").distinct()
    return S.resolve_dimensions(cls, gazetteer(spark, root), keys)


# ---------------------------------------------------------------- levels and options

def _terr(spark: SparkSession, root: str):
    cls = classified(spark, root)
    return cls, D.territorial_options(cls, gazetteer(spark, root))


def filter_levels(spark: SparkSession, root: str) -> DataFrame:
    """County-level options of every mixed territorial dimension."""
    cls, terr = _terr(spark, root)
    return S.filter_levels(cls, terr, wanted=("judet",))


def filter_paired_levels(spark: SparkSession, root: str) -> DataFrame:
    """Options of paired county and locality dimensions, localities wanted."""
    cls, terr = _terr(spark, root)
    return S.filter_paired_levels(cls, terr, want_localities=True)


def probe_slice(spark: SparkSession, root: str) -> DataFrame:
    """A small probe slice of every indicator."""
    return S.probe_slice(classified(spark, root))


def selection_size(spark: SparkSession, root: str) -> DataFrame:
    """Options kept, cells and levels left out, per indicator and level."""
    cls, terr = _terr(spark, root)
    return S.selection_size(cls, terr)


def indicator_extent(spark: SparkSession, root: str) -> DataFrame:
    """Units per level and the period span of every indicator."""
    cls, terr = _terr(spark, root)
    return S.indicator_extent(cls, terr)


def localities_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Locality options paired with their county options."""
    return S.localities_by_county(classified(spark, root))


def territory_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One row per locality code across the catalogue."""
    return S.territory_lookup(classified(spark, root), gazetteer(spark, root))


def indicator_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per indicator with current metadata: what it measures (name,
    breadcrumb, first sentence of the definition, units), how often and how
    fresh (periodicity, last update), where it reaches (territorial levels,
    finest real level) and when (period count, first and last year, and the
    note years inside that span, which hint at series breaks).

    Every part is a catalogue-wide job joined on ``code``; all of it is
    metadata, one row per indicator.
    """
    docs = documents(spark, root)
    cls, terr = _terr(spark, root)
    base = M.indicator_rows(docs).select("code", "name", "periodicity", "last_updated", "updated_on")
    names = C.clean_names(docs)
    summary = C.summarize_indicators(docs)
    levels = D.territorial_levels(cls, gazetteer(spark, root)).select("code", "levels", "finest_level")
    span = S.indicator_extent(cls, terr).groupBy("code").agg(
        F.max("n_periods").alias("n_periods"), F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    out = base.join(names, "code", "left").join(summary, "code", "left").join(levels, "code", "left").join(
        span, "code", "left"
    )
    years = F.filter(
        F.transform(F.split(F.col("note_years"), ","), lambda y: y.try_cast("int")),
        lambda y: y.isNotNull() & y.between(F.col("first_year"), F.col("last_year")),
    )
    return out.select(
        "code", "name", "breadcrumb", "domain", "first_sentence", "units", "periodicity", "last_updated",
        "updated_on", F.coalesce(F.col("levels"), F.lit("")).alias("levels"), "finest_level", "n_periods",
        "first_year", "last_year",
        F.array_join(F.transform(years, lambda y: y.cast("string")), ",").alias("break_years"),
    )


# ---------------------------------------------------------------- search

def find(spark: SparkSession, root: str) -> DataFrame:
    """Word search for ``populatia`` in catalogue order."""
    return C.find(table(spark, root, "indicator_list"), "populatia")


def search(spark: SparkSession, root: str) -> DataFrame:
    """Indicators matching ``a`` that reach county level."""
    return C.search(table(spark, root, "indicator_list"), table(spark, root, "registry_prev"), "a", level="judet")


def recent(spark: SparkSession, root: str) -> DataFrame:
    """The 15 most recently updated indicators."""
    return C.recent(table(spark, root, "indicator_list"), M.indicator_rows(documents(spark, root)), 15)


def related_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Up to 25 indicators under the same parent node, for every indicator."""
    return C.related_indicators(documents(spark, root), table(spark, root, "indicator_list"), 25)


# ---------------------------------------------------------------- registry

def registry_records(spark: SparkSession, root: str) -> DataFrame:
    """Full registry records of every catalogued code."""
    return G.registry_records(
        table(spark, root, "indicator_list"), documents(spark, root), classified(spark, root), gazetteer(spark, root)
    )


def build_registry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One registry record per catalogued indicator, failed codes as
    ``error`` records, written as a new version of the registry table."""
    base = out or fresh_dir(spark, "registry")
    write_version(registry_records(spark, root), base)
    return G.build_registry(read_current(spark, base))


def classify_families(spark: SparkSession, root: str) -> DataFrame:
    """The family of every saved registry record, recomputed."""
    return G.classify_families(table(spark, root, "registry_prev"))


def carry_validation(spark: SparkSession, root: str) -> DataFrame:
    """Saved validation kept for records whose metadata date is unchanged."""
    fresh = documents(spark, root).select("code", F.col("doc.ultimaActualizare").alias("last_updated"))
    return G.carry_validation(fresh, table(spark, root, "registry_prev"))


def merge_registry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The saved registry upserted with freshly built records.

    The merge is written as a new version of the table at ``out``; readers
    take the newest committed version, so a run stopped mid-write leaves the
    previous registry in force and a rerun writes the same rows again.
    """
    merged = G.merge_registry(
        table(spark, root, "registry_prev"), table(spark, root, "indicator_list"), registry_records(spark, root)
    )
    base = out or fresh_dir(spark, "merged-registry")
    write_version(merged, base)
    return read_current(spark, base).select(*merged.columns)


def size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cells, default level and split plan of every indicator."""
    dims = classified(spark, root)
    levels = D.indicator_levels(D.territorial_options(dims, gazetteer(spark, root)))
    return G.size_profile(levels, dims)


def stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    """A seeded sample of 15 ok records by family."""
    return G.stratified_sample(table(spark, root, "registry_prev"), n=15, seed=42)


def catalog_census(spark: SparkSession, root: str) -> DataFrame:
    """Registry counts per family, per domain and in all."""
    return G.catalog_census(table(spark, root, "registry_prev"))


def catalog_facets(spark: SparkSession, root: str) -> DataFrame:
    """The values each search filter accepts."""
    return G.catalog_facets(table(spark, root, "registry_prev"))


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and codes per saved validation verdict."""
    return G.validation_report(table(spark, root, "registry_prev"))


def locate_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The dimension of every indicator that a territory, level or role stands for."""
    return S.locate_dimensions(classified(spark, root), gazetteer(spark, root))


def selection_preview(spark: SparkSession, root: str) -> DataFrame:
    """What a selection of parents and totals keeps of every indicator, and its cells."""
    return S.selection_preview(H.option_depths(documents(spark, root)), classified(spark, root))
