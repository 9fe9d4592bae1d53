"""Sinks: CSV exports, published tables, the registry snapshot, the cell
table and resumable slices.

Every writer is a distributed Spark write; nothing is gathered on the driver.
Writers that other runs depend on are idempotent: rerunning them with the
same input leaves the same data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparsecube.functions import labels as L
from sparsecube.operators.cells import dealt_by
from sparsecube.operators.registry import REGISTRY_VERSION
from sparsecube.sinks.storage import exists, read_current, saved, write_version
from sparsecube.sources.tables import bounded_broadcast

# How many files a task may write at once; 0 makes it sort its rows by partition.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

BOM = "﻿"


# ---------------------------------------------------------------- plain tables

def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                max_records_per_file: int = 5_000_000, open_files: int | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, replacing what was there,
    and return the table read back with the input's column order.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so rerunning a load over the same input
    rewrites the same partitions with the same rows. A task sorts its rows by
    partition first; if it has no more than ``open_files`` partitions, it writes
    them side by side instead, in the order the rows have.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    before = spark.conf.get(OPEN_FILES)
    try:
        spark.conf.set(OPEN_FILES, before if open_files is None else open_files)
        writer.parquet(path)
    finally:
        spark.conf.set(OPEN_FILES, before)
    # a partitioned table without rows has no file to take the schema from
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# ---------------------------------------------------------------- CSV

def export_csv(tidy: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write a tidy result as ``;``-separated CSV with a header and a UTF-8
    byte order mark, straight from the executors. ``single_file`` gathers it
    into one file, which only suits small results."""
    first = tidy.columns[0]
    out = tidy.withColumnRenamed(first, BOM + first)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(sep=";", header=True, encoding="UTF-8").csv(path)
    spark = tidy.sparkSession
    return spark.read.options(sep=";", header=True, encoding="UTF-8").csv(path)


# ---------------------------------------------------------------- one indicator's table

DERIVED_TYPES = {"_siruta": T.LongType(), "_nivel": T.StringType(), "_tip": T.StringType(),
                 "_nume": T.StringType(), "_an": T.IntegerType()}


def publish_table(tidy: DataFrame, idents: dict[str, str], path: str, table: str, table_comment: str = "",
                  unit_comment: str | None = None) -> DataFrame:
    """Load one indicator's tidy observations as its own table.

    Columns get the safe identifiers of ``idents`` (derived columns take their
    dimension's identifier plus the suffix, at most 63 characters) and derived
    columns are typed. The session's catalogue lists it as ``table``, with its
    own comment and those of its columns; the files lie at ``path``. The table
    is partitioned by year and sorted by locality code inside each partition,
    so the two common filters prune files.
    """
    cols, year_col, siruta_col = [], None, None
    for c in tidy.columns:
        target, dtype = idents.get(c), None
        for suffix, t in DERIVED_TYPES.items():
            base = c[: -len(suffix)]
            if c.endswith(suffix) and base in idents:
                target, dtype = (idents[base] + suffix)[:63], t
                break
        target = target or c
        expr = F.col(f"`{c}`")
        if dtype is not None:
            expr = expr.cast(dtype)
        meta = {"comment": f"{c}" + (f" ({unit_comment})" if unit_comment and c == "Valoare" else "")}
        cols.append(expr.alias(target, metadata=meta))
        if c.endswith("_an") and year_col is None:
            year_col = target
        if c.endswith("_siruta") and siruta_col is None:
            siruta_col = target
    out = tidy.select(*cols)
    writer_df = out.sortWithinPartitions(siruta_col) if siruta_col else out
    writer = writer_df.write.mode("overwrite").format("parquet").option("path", path)
    if year_col:
        writer = writer.partitionBy(year_col)
    writer.saveAsTable(f"`{table}`")
    comment = table_comment.replace("\\", "\\\\").replace("'", "\\'")
    tidy.sparkSession.sql(f"COMMENT ON TABLE `{table}` IS '{comment}'")
    return tidy.sparkSession.table(f"`{table}`")


# ---------------------------------------------------------------- registry snapshot

SNAPSHOT_COLUMNS = ("code", "registry_version", "name", "family", "status", "last_updated", "validation")


def save_registry(registry: DataFrame, base: str, version: int = REGISTRY_VERSION) -> str:
    """Save the registry as a new snapshot version, ordered by code."""
    rows = registry if "registry_version" in registry.columns else registry.withColumn(
        "registry_version", F.lit(version)
    )
    return write_version(rows.orderBy("code"), base)


def load_registry(spark: SparkSession, base: str, version: int = REGISTRY_VERSION,
                  schema: T.StructType | None = None) -> tuple[DataFrame | None, DataFrame | None]:
    """Load the newest snapshot: ``(records, set_aside)``.

    Records of another layout version are set aside instead of loaded. A
    missing snapshot is no error: with a ``schema`` it loads as two tables of
    it without rows, else as ``(None, None)``.
    """
    current = read_current(spark, base)
    if current is None:
        if schema is None:
            return None, None
        current = spark.createDataFrame([], schema)
    return current.where(F.col("registry_version") == version), current.where(
        F.col("registry_version") != version
    )


# ---------------------------------------------------------------- catalogue tables

def publish_catalog(records: DataFrame, classified: DataFrame, territory: DataFrame, base: str) -> dict[str, str]:
    """Write the catalogue tables ``indicators``, ``dimensions`` and
    ``territory`` under ``base`` after checking their keys are unique."""
    indicators = records.select(
        "code", "name", "domain", "family", "periodicity", "last_updated", "total_cells", "has_siruta"
    )
    dimensions = classified.select(
        "code", F.col("dim_index").alias("position"), "label", "role", "n_options"
    )
    tables = {"indicators": (indicators, ["code"]), "dimensions": (dimensions, ["code", "position"]),
              "territory": (territory, ["siruta"])}
    paths = {}
    for name, (df, key) in tables.items():
        dup = df.groupBy(*key).count().where("count > 1").limit(1).count()
        if dup:
            raise ValueError(f"{name}: key {key} is not unique")
        path = f"{base.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


# ---------------------------------------------------------------- cells and slices

# Consecutive slices stored together under one partition of the cell table.
# A slice is one landing (at most a request's cell budget), so a block stays
# around a gigabyte whatever the size of its indicator.
SLICE_BLOCK = 64


def slice_block(slice_id) -> F.Column:
    """The block of consecutive slices a slice is stored in."""
    col = F.col(slice_id) if isinstance(slice_id, str) else slice_id
    return F.floor(col / F.lit(SLICE_BLOCK)).cast("int")


def write_cells(cells: DataFrame, path: str) -> DataFrame:
    """Write the cell table partitioned by whether labels are wrong, by code and by block of
    consecutive slices, replacing only the partitions present in ``cells``
    (dynamic partition overwrite): a rerun over the same input rewrites the
    same partitions with the same rows, and an upsert of a few slices
    rewrites their blocks, never a whole large indicator.

    ``cells`` should have each slice in one task, which then writes one file
    of it, however many slices a block or an indicator has."""
    blocked = cells.withColumn("slice_block", slice_block("slice_id"))
    return write_table(blocked, path, partition_by=["wrong_labels", "code", "slice_block"]).select(*cells.columns)


def selection_hash(code, selection_text, last_updated) -> F.Column:
    """The identity of a selection: 16 hex digits over the code, the selection
    and the metadata date, so a changed cube never reuses old slices."""
    return F.substring(F.sha2(F.concat_ws("|", code, selection_text, F.coalesce(last_updated, F.lit(""))), 256), 1, 16)


def write_slices(rows: DataFrame, slice_col: str, options: DataFrame, selection_text: str, last_updated: str | None, code: str,
                 out_path: str, manifest_path: str, bad: F.Column | None = None,
                 max_records_per_file: int = 1_000_000) -> DataFrame:
    """Save an extract as resumable slices and record each in a manifest.

    There is one slice for each option of the dimension in ``slice_col`` (a county or the
    largest dimension), numbered by its ``option_id`` in ``options``, so options that come
    or go elsewhere change no other slice. Labels that no option has share slice -1. A slice holding a ``bad`` row is recorded as an error
    and not written; the others go on. Slices already done for the same
    selection are skipped, and new ones are written with dynamic partition
    overwrite, so a rerun after a stop writes only what is missing. The
    manifest is appended after the data commit.
    """
    spark = rows.sparkSession
    h = selection_hash(F.lit(code), F.lit(selection_text), F.lit(last_updated))
    numbered = options.groupBy(L.match_key("label").alias("_k")).agg(F.min("option_id").cast("long").alias("slice_id"))
    tagged = rows.join(bounded_broadcast(numbered), L.match_key(F.col(f"`{slice_col}`")) == F.col("_k"), "left").drop("_k")
    tagged = tagged.withColumn("slice_id", F.coalesce("slice_id", F.lit(-1)))
    tagged = tagged.withColumn("selection_hash", h).withColumn("_bad", bad if bad is not None else F.lit(False))
    per_slice = tagged.groupBy("selection_hash", "slice_id").agg(
        F.count("*").alias("n_rows"), F.bool_or("_bad").alias("_bad")
    )
    done = None
    if exists(spark, manifest_path):
        done = spark.read.parquet(manifest_path).where("status = 'ok'").select("selection_hash", "slice_id")
    todo = per_slice if done is None else per_slice.join(done, ["selection_hash", "slice_id"], "left_anti")
    good = todo.where(~F.col("_bad")).select("selection_hash", "slice_id")
    data = tagged.join(bounded_broadcast(good), ["selection_hash", "slice_id"], "left_semi").drop("_bad")
    (data.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("selection_hash", "slice_id").parquet(out_path))
    entries = todo.select(
        F.lit(code).alias("code"), "selection_hash", "slice_id",
        F.when(F.col("_bad"), F.lit("error")).otherwise(F.lit("ok")).alias("status"),
        F.when(~F.col("_bad"), F.col("n_rows")).alias("n_rows"),
        F.when(F.col("_bad"), F.lit("slice holds rows set aside")).alias("error"),
        F.current_timestamp().alias("logged_at"),
    )
    entries.write.mode("append").parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path)
    if manifest.where("status = 'ok'").limit(1).count() == 0 and manifest.limit(1).count() > 0:
        raise RuntimeError("every slice failed")
    return manifest


def save_slices(slices: DataFrame, lines: DataFrame, docs: DataFrame, base: str) -> DataFrame:
    """Save every slice of every indicator under ``base`` and return the manifest of all.

    ``slices`` and ``lines`` come from ``operators.slices.sliced_lines``. A slice's identity
    holds its place in the cut and the date of the metadata. Slices that the manifest has as
    ``ok`` with that identity are skipped. One with a line of a wrong label count is recorded as
    an ``error`` and left out; the others go on. The manifest follows the data, so slices of a
    stopped run are written again.
    """
    spark, manifest = slices.sparkSession, f"{base}/manifest"
    shape = docs.select("code", F.size("doc.dimensionsMap").alias("n_dims"), F.col("doc.ultimaActualizare").alias("last_updated"))
    cut = F.concat_ws(":", F.coalesce("split_dim", F.lit(-1)), "first_pos", F.coalesce("n_options", F.lit(-1)))
    slices = slices.join(bounded_broadcast(shape), "code").withColumn("selection_hash", selection_hash(F.col("code"), cut, F.col("last_updated")))
    slices = saved(slices)
    wanted, done = slices.select("selection_hash"), read_manifest(spark, manifest)
    if done is not None:
        slices = slices.join(done.where("status = 'ok'").select("selection_hash"), "selection_hash", "left_anti")
    due = bounded_broadcast(slices.select("code", "first_pos", "selection_hash", "n_dims"))
    lines = lines.join(due, ["code", "first_pos"])
    wrong = F.size("labels") != F.col("n_dims")
    counts = lines.groupBy("selection_hash").agg(F.count("*").alias("n_rows"), F.count_if(wrong).alias("n_wrong"))
    entries = slices.join(counts, "selection_hash", "left").select(
        "selection_hash", "code", "split_dim", "first_pos", "n_options", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.when(F.col("n_wrong") > 0, "error").otherwise("ok").alias("status"), F.current_timestamp().alias("logged_at"),
    )
    entries = saved(entries)
    good = bounded_broadcast(entries.where("status = 'ok'").select("selection_hash"))
    n_lines = entries.agg(F.sum("n_rows")).first()[0] or 0
    data = dealt_by(lines.join(good, "selection_hash", "left_semi").drop("n_dims"), "code", "first_pos", n_lines=n_lines)
    data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("code", "first_pos", "selection_hash").parquet(f"{base}/lines")
    entries.write.mode("append").parquet(manifest)
    latest = Window.partitionBy("selection_hash").orderBy(F.col("logged_at").desc())
    recorded = read_manifest(spark, manifest).join(wanted, "selection_hash", "left_semi")
    return recorded.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").drop("_rn")


def read_manifest(spark: SparkSession, path: str) -> DataFrame | None:
    """The manifest at ``path``, or ``None`` before the first slice."""
    return spark.read.parquet(path) if exists(spark, f"{path}/_SUCCESS") else None


__all__ = ["save_slices", "SLICE_BLOCK", "slice_block", "write_table", "export_csv", "publish_table", "save_registry", "load_registry", "publish_catalog", "write_cells",
           "write_slices", "selection_hash"]
