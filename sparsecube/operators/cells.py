"""Landed observation lines as a clean, typed cell table.

Lines land slice by slice and some land twice, either as exact copies or as a
later re-landing. The cell table keeps, for each ``(code, slice_id,
line_no)``, one copy of the latest landing, parses the raw value without ever
turning a missing figure into zero, and sets aside lines whose label count
does not match their indicator's dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparsecube.functions import labels as L
from sparsecube.functions.repeats import bitmap, with_mark
from sparsecube.sources.tables import bounded_broadcast

LINE_KEY = ("code", "slice_id", "line_no")

# About so many lines, with their labels, can be sorted in the memory of one task.
LINES_IN_MEMORY = 2_000_000


def dealt_by(lines: DataFrame, *key: str, n_lines: int | None = None) -> DataFrame:
    """``lines`` shuffled by ``key`` into as many parts as it takes to sort each in memory.

    ``n_lines`` saves counting them. Small tables have the session's number of parts.
    """
    parts = -(-(lines.count() if n_lines is None else n_lines) // LINES_IN_MEMORY)
    usual = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(parts, *key) if parts > usual else lines.repartition(*key)


def latest_lines(obs_cells: DataFrame, key=LINE_KEY) -> DataFrame:
    """One row per line key: a copy of its latest landing.

    Rows equal in key and ``landed_at`` are copies, so any one is kept. The
    window is partitioned on the full line key, which spreads even the
    largest indicator over all tasks.
    """
    latest = Window.partitionBy(*key).orderBy(F.col("landed_at").desc())
    return obs_cells.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").drop("_rn")


def relanded_lines(obs_cells: DataFrame) -> DataFrame:
    """A bitmap of the lines that landed more than once.

    Lines are counted in blocks of 64, a bit for each, so nearly all is added up before the
    shuffle. The bits seen an even number of times are the lines that landed twice; if these
    don't explain all rows of a block, some line landed more often and the whole block counts.
    """
    bit = F.expr("shiftleft(1L, CAST(line_no & 63 AS INT))")
    blocks = obs_cells.groupBy("code", "slice_id", F.shiftright("line_no", 6).alias("block")).agg(
        F.count("*").alias("n"), F.bit_or(bit).alias("seen"), F.bit_xor(bit).alias("odd")
    )
    twice = F.col("seen").bitwiseXOR(F.col("odd"))
    extra = F.col("n") - F.bit_count("seen")
    again = blocks.where(extra > 0).withColumn("again", F.when(extra == F.bit_count(twice), twice).otherwise(F.col("seen")))
    lines = again.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(63)))).where(F.getbit("again", F.col("at")) == 1)
    return bitmap(lines.select(F.xxhash64("code", "slice_id", (F.col("block") * 64 + F.col("at")).cast("long"))))


def current_lines(obs_cells: DataFrame) -> DataFrame:
    """The rows of :func:`latest_lines` for a stored table, which is read three times.

    Only lines that landed more than once are shuffled and sorted, so a task's memory
    doesn't grow with the table.
    """
    marked = with_mark(obs_cells, F.xxhash64("code", "slice_id", F.col("line_no").cast("long")), relanded_lines(obs_cells))
    again = F.col("_again") | F.col("line_no").isNull()
    return marked.where(~again).drop("_again").unionAll(latest_lines(marked.where(again).drop("_again")))


def latest_by_slice(obs_cells: DataFrame) -> DataFrame:
    """The rows of :func:`latest_lines`, each slice's in one task: a table written by slice needs no other shuffle."""
    return latest_lines(obs_cells.repartition("code", "slice_id"))


def dimension_counts(docs: DataFrame) -> DataFrame:
    """``code, n_dims`` of each current document, checked small and broadcast."""
    counts = docs.select("code", F.coalesce(F.size("doc.dimensionsMap"), F.lit(0)).cast("int").alias("n_dims"))
    return bounded_broadcast(counts)


def with_label_check(cells: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``wrong_labels``: the label count differs from the code's dimension
    count, or the code has no current metadata."""
    joined = cells.join(dimension_counts(docs), "code", "left")
    wrong = F.col("n_dims").isNull() | (F.size("labels") != F.col("n_dims"))
    return joined.withColumn("wrong_labels", wrong).drop("n_dims")


def checked_lines(obs_cells: DataFrame, docs: DataFrame) -> DataFrame:
    """The latest landing of every line, typed, with ``wrong_labels``; lines with wrong labels keep their ``value_text``."""
    return with_label_check(latest_by_slice(obs_cells), docs).select(
        "code", "slice_id", "line_no", "labels",
        L.parse_value(F.col("value_text")).alias("value"),
        L.is_marker(F.col("value_text")).alias("is_marker"),
        "landed_at", "wrong_labels", F.when(F.col("wrong_labels"), F.col("value_text")).alias("value_text"),
    )


def good_lines(checked: DataFrame) -> DataFrame:
    """The typed cell table: the lines of ``checked`` that have a label for every dimension."""
    return checked.where(~F.col("wrong_labels")).drop("wrong_labels", "value_text")


def quarantined_lines(checked: DataFrame) -> DataFrame:
    """The lines of ``checked`` set aside because of a wrong label count."""
    return checked.where("wrong_labels").select(
        "code", "slice_id", "line_no", "labels", "value_text", "landed_at",
        F.lit("wrong_label_count").alias("reason"),
    )


def quarantine_report(obs_cells: DataFrame, docs: DataFrame) -> DataFrame:
    """Per code with any set-aside line, over all landed rows: wrong label
    count, marker value, blank value and null value. A row with wrong labels
    counts only there."""
    checked = with_label_check(obs_cells, docs)
    t = L.strip(F.col("value_text"))
    ok = ~F.col("wrong_labels")
    agg = checked.groupBy("code").agg(
        F.count_if("wrong_labels").alias("wrong_labels"),
        F.count_if(ok & L.is_marker(F.col("value_text"))).alias("marker"),
        F.count_if(ok & (t == "")).alias("blank"),
        F.count_if(ok & F.col("value_text").isNull()).alias("null_value"),
    )
    return agg.where("wrong_labels + marker + blank + null_value > 0")


def consolidate_slices(obs_cells: DataFrame) -> DataFrame:
    """Every landed row of every slice, in one long table, no de-duplication."""
    return obs_cells.select(
        "code", "slice_id", "line_no", "labels", L.parse_value(F.col("value_text")).alias("value"), "landed_at"
    )


def late_lines(obs_cells: DataFrame, slice_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed lines of slices that the landing log knows, and of those that it doesn't: they landed late."""
    logged = bounded_broadcast(slice_log.select("code", "slice_id").distinct())
    lines = consolidate_slices(obs_cells)
    return (lines.join(logged, ["code", "slice_id"], how) for how in ("left_semi", "left_anti"))
