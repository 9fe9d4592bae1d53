"""Metadata documents as indicator, dimension and option tables.

Each indicator's metadata lands as one JSON document per fetch. The current
document of a code is its latest fetch that succeeded and parses as a JSON
object; every metadata job starts from it. Parsing uses one fixed schema, so
the whole catalogue is read in a single pass with no schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DETAIL_KEYS = (
    "nomJud", "nomLoc", "matRegJ", "matTime", "matCaen1", "matCaen2",
    "matSiruta", "matMaxDim", "matUMSpec",
)

OPTION_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("nomItemId", T.LongType()),
    T.StructField("offset", T.IntegerType()),
    T.StructField("parentId", T.LongType()),
])

DIMENSION_SCHEMA = T.StructType([
    T.StructField("dimCode", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("options", T.ArrayType(OPTION_SCHEMA)),
])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("matrixName", T.StringType()),
    T.StructField("definitie", T.StringType()),
    T.StructField("metodologie", T.StringType()),
    T.StructField("observatii", T.StringType()),
    T.StructField("ultimaActualizare", T.StringType()),
    T.StructField("periodicitati", T.ArrayType(T.StringType())),
    T.StructField("surseDeDate", T.ArrayType(T.StructType([
        T.StructField("nume", T.StringType()),
        T.StructField("tip", T.StringType()),
        T.StructField("linkNumber", T.LongType()),
        T.StructField("codTip", T.LongType()),
    ]))),
    T.StructField("ancestors", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("code", T.StringType()),
    ]))),
    T.StructField("details", T.StructType([T.StructField(k, T.LongType()) for k in DETAIL_KEYS])),
    T.StructField("dimensionsMap", T.ArrayType(DIMENSION_SCHEMA)),
])


def is_usable(body) -> F.Column:
    """A fetch body that parses as a JSON object."""
    return F.json_object_keys(body).isNotNull()


def current_documents(indicator_meta: DataFrame) -> DataFrame:
    """One row per code: ``code, fetched_at, doc`` of its current document.

    The current document is the latest fetch with status 200 whose body parses
    as a JSON object. Copies of one fetch are alike, so any one of them wins.
    """
    usable = indicator_meta.where((F.col("http_status") == 200) & is_usable(F.col("body")))
    latest = Window.partitionBy("code").orderBy(F.col("fetched_at").desc())
    return (
        usable.select("code", "fetched_at", "body")
        .withColumn("_rn", F.row_number().over(latest))
        .where("_rn = 1")
        .select("code", "fetched_at", F.from_json("body", DOCUMENT_SCHEMA).alias("doc"))
    )


def failed_fetches(indicator_meta: DataFrame) -> DataFrame:
    """Codes with no usable fetch, with the reason of their latest attempt.

    These are quarantined: no indicator, dimension or option rows come from
    them, and the registry records them as errors.
    """
    attempts = indicator_meta.select(
        "code", "fetched_at",
        F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(~is_usable(F.col("body")), F.lit("unparsable"))
        .alias("reason"),
    )
    per_code = attempts.groupBy("code").agg(
        F.count_if(F.col("reason").isNull()).alias("_good"),
        F.count("*").alias("attempts"),
        F.max_by("reason", "fetched_at").alias("reason"),
        F.max("fetched_at").alias("last_attempt"),
    )
    return per_code.where("_good = 0").drop("_good")


def detail(key: str) -> F.Column:
    """A details flag of the current document; 0 and null both mean unset."""
    v = F.col(f"doc.details.{key}")
    return F.when(v != 0, v)


def dimension_rows(docs: DataFrame) -> DataFrame:
    """One row per dimension: position, service code, label, option array and
    the details flags the role rules need."""
    flags = [detail(k).alias(k) for k in DETAIL_KEYS]
    return docs.select(
        "code", *flags,
        F.posexplode(F.col("doc.dimensionsMap")).alias("dim_index", "dim"),
    ).select(
        "code",
        F.col("dim_index").cast("int").alias("dim_index"),
        F.col("dim.dimCode").alias("dim_code"),
        F.col("dim.label").alias("label"),
        F.coalesce(F.size(F.col("dim.options")), F.lit(0)).cast("int").alias("n_options"),
        F.col("dim.options").alias("options"),
        *DETAIL_KEYS,
    )


def option_rows(dims: DataFrame, *extra: str) -> DataFrame:
    """One row per option of ``dims``: published position, id, label, offset
    and parent (null when 0). ``extra`` dimension columns are carried along."""
    return dims.select(
        "code", "dim_index", *extra,
        F.posexplode(F.col("options")).alias("option_pos", "opt"),
    ).select(
        "code", "dim_index", *extra,
        F.col("option_pos").cast("int").alias("option_pos"),
        F.col("opt.nomItemId").alias("option_id"),
        F.col("opt.label").alias("label"),
        F.col("opt.offset").alias("offset"),
        F.when(F.col("opt.parentId") != 0, F.col("opt.parentId")).alias("parent_id"),
    )


def indicator_rows(docs: DataFrame) -> DataFrame:
    """One indicator record per current document."""
    d = F.col("doc")
    ancestors = d["ancestors"]
    return docs.select(
        "code",
        F.coalesce(d["matrixName"], F.lit("")).alias("name"),
        F.coalesce(d["definitie"], F.lit("")).alias("definition"),
        F.coalesce(d["metodologie"], F.lit("")).alias("methodology"),
        F.coalesce(d["observatii"], F.lit("")).alias("notes"),
        d["ultimaActualizare"].alias("last_updated"),
        with_parsed_date(d["ultimaActualizare"]).alias("updated_on"),
        F.coalesce(d["periodicitati"], F.array().cast("array<string>")).alias("periodicity"),
        F.coalesce(F.size(d["dimensionsMap"]), F.lit(0)).cast("int").alias("n_dims"),
        F.coalesce(F.size(F.filter(ancestors, lambda a: a["code"].isNotNull() & (a["code"] != ""))), F.lit(0))
        .cast("int").alias("n_ancestors"),
        F.coalesce(d["details"]["matSiruta"] != 0, F.lit(False)).alias("has_siruta"),
    )


def with_parsed_date(c) -> F.Column:
    """A ``dd-mm-yyyy`` text as a date; impossible or malformed dates are null."""
    return F.try_to_date(c, "d-M-yyyy")


__all__ = [
    "DOCUMENT_SCHEMA", "DETAIL_KEYS", "current_documents", "failed_fetches", "detail",
    "dimension_rows", "option_rows", "indicator_rows", "with_parsed_date",
]
