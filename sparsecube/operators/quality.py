"""Data-quality jobs: response triage, reconciliation, landing checks, verdicts.

Every check returns rows grouped by indicator code, so one run checks the
whole catalogue. Response bodies are split into lines and fields with array
functions inside each row; observation-scale checks are grouped aggregates
with map-side combining, and lookups against small per-indicator tables go
through size-checked broadcasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparsecube.functions import labels as L
from sparsecube.functions.repeats import bitmap, with_mark
from sparsecube.operators.cells import LINE_KEY, dealt_by, latest_lines
from sparsecube.sources.tables import bounded_broadcast
from sparsecube.vocabulary import DEFAULT, Vocabulary


# ---------------------------------------------------------------- responses

def _split_body(body: Column) -> tuple[Column, Column, Column]:
    """``(header_fields, data_lines, blank)`` of a CSV response body.

    Lines split on line feeds after trailing blank lines are dropped; the
    first line is the header; fields are split on commas.
    """
    text = F.regexp_replace(F.coalesce(body, F.lit("")), r"[\s]+$", "")
    lines = F.split(text, "\n", -1)
    header = F.split(F.element_at(lines, 1), ",", -1)
    data = F.slice(lines, 2, 1 << 30)
    blank = L.strip(F.coalesce(body, F.lit(""))) == ""
    return header, data, blank


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Every response row with ``verdict``, ``cause``, ``n_lines`` and the
    parsed ``lines`` (an array of ``(line_no, labels, value)``) when it parses.

    Verdicts, first match: ``empty_body``, ``no_rows``, ``wrong_columns``,
    ``non_numeric``, ``good``.
    """
    header, data, blank = _split_body(F.col("body"))
    n_head = F.size(header)
    counts = F.transform(data, lambda ln: F.size(F.split(ln, ",", -1)))
    lasts = F.transform(data, lambda ln: L.strip(F.try_element_at(F.split(ln, ",", -1), F.lit(-1))))
    bad_values = F.filter(lasts, lambda v: ~v.rlike(L.DECIMAL_PATTERN))
    wrong = F.exists(counts, lambda c: c != n_head)
    fewer = F.exists(counts, lambda c: c < n_head)
    n_lines = F.when(blank, F.lit(0)).otherwise(F.size(data))
    verdict = (
        F.when(blank, "empty_body")
        .when(F.size(data) == 0, "no_rows")
        .when(wrong, "wrong_columns")
        .when(F.size(bad_values) > 0, "non_numeric")
        .otherwise("good")
    )
    cause = (
        F.when(blank | (F.size(data) == 0), F.lit(None).cast("string"))
        .when(wrong, F.when(fewer, F.lit("newline_in_label")).otherwise(F.lit("unrecognised")))
        .when(F.size(bad_values) > 0, F.array_join(F.slice(F.array_sort(F.array_distinct(bad_values)), 1, 3), ","))
    )
    rows = F.transform(
        data,
        lambda ln, i: F.struct(
            (i + 1).cast("int").alias("line_no"),
            F.transform(
                F.slice(F.split(ln, ",", -1), 1, F.size(F.split(ln, ",", -1)) - 1),
                lambda f: F.regexp_replace(f, r"^ +", ""),
            ).alias("labels"),
            L.strip(F.try_element_at(F.split(ln, ",", -1), F.lit(-1))).try_cast("double").alias("value"),
        ),
    )
    return responses.select(
        "code", "slice_id", "fetched_at",
        verdict.alias("verdict"), cause.alias("cause"), n_lines.cast("int").alias("n_lines"),
        F.when(verdict == "good", rows).alias("lines"), "body",
    )


def triage_responses(responses: DataFrame) -> DataFrame:
    """A verdict and cause for every landed response ``body``; ``usable`` is false for bodies to set aside."""
    return parsed_responses(responses).select(
        "code", "slice_id", "fetched_at", "verdict", "cause", "n_lines", "body", (F.col("verdict") == "good").alias("usable")
    )


def read_observations(responses: DataFrame) -> DataFrame:
    """Long observation rows of every response body that parses; names come
    from no header, and a header-only body gives no rows."""
    parsed = parsed_responses(responses).where(F.col("verdict") == "good")
    return parsed.select("code", "slice_id", "fetched_at", F.explode("lines").alias("r")).select(
        "code", "slice_id", "fetched_at", "r.line_no", "r.labels", "r.value"
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """Per code, the response row of its latest fetch."""
    w = Window.partitionBy("code").orderBy(F.col("fetched_at").desc(), F.col("slice_id"))
    return responses.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


# ---------------------------------------------------------------- reconciliation

def reconcile(probe_rows: DataFrame, obs_cells: DataFrame) -> DataFrame:
    """Compare probe rows ``(code, labels, value)`` with the latest landed cells.

    Per code: distinct probed keys, keys with no landed cell, keys with more
    than one, and keys whose single cell has a different or missing value.
    """
    keys = probe_rows.groupBy("code", "labels").agg(F.collect_set("value").alias("_probe_values"))
    small = bounded_broadcast(keys.select("code", "labels"))
    lines = obs_cells.select("code", "slice_id", "line_no", "labels", "value_text", "landed_at")
    # Only lines that ever landed with a probed label array can match, so only they are
    # de-duplicated; the latest landing of each is then matched again, as it decides.
    touched = bounded_broadcast(lines.join(small, ["code", "labels"], "left_semi").select(*LINE_KEY).distinct())
    cells = latest_lines(lines.join(touched, list(LINE_KEY), "left_semi"))
    hits = cells.join(small, ["code", "labels"], "left_semi").groupBy("code", "labels").agg(
        F.count("*").alias("_n"), F.first(L.parse_value(F.col("value_text"))).alias("_cell_value")
    )
    joined = keys.join(hits, ["code", "labels"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    differs = F.col("_cell_value").isNull() | F.exists(
        "_probe_values", lambda v: ~v.eqNullSafe(F.col("_cell_value"))
    )
    out = joined.groupBy("code").agg(
        F.count("*").alias("probed"),
        F.count_if(n == 0).alias("missing"),
        F.count_if(n > 1).alias("repeated"),
        F.count_if((n == 1) & differs).alias("changed"),
    )
    return out.withColumn("ok", (F.col("missing") + F.col("repeated") + F.col("changed")) == 0)


def reconcile_cells(responses: DataFrame, obs_cells: DataFrame) -> DataFrame:
    """Every parsing probe response against the landed cells, per code."""
    probes = read_observations(responses).select("code", "labels", "value")
    return reconcile(probes, obs_cells)


# ---------------------------------------------------------------- landing checks

def check_completeness(slice_log: DataFrame, obs_cells: DataFrame) -> DataFrame:
    """Slices the landing log expects against slices holding cells, per code."""
    expected = slice_log.select("code", "slice_id").distinct().withColumn("_e", F.lit(True))
    present = obs_cells.select("code", "slice_id").distinct().withColumn("_p", F.lit(True))
    both = expected.join(present, ["code", "slice_id"], "full")
    per_code = both.groupBy("code").agg(
        F.count_if(F.col("_e").isNotNull()).alias("n_expected"),
        F.count_if(F.col("_e").isNotNull() & F.col("_p").isNotNull()).alias("n_present"),
        F.count_if(F.col("_e").isNull()).alias("n_unlogged"),
        F.array_sort(F.collect_list(F.when(F.col("_e").isNotNull() & F.col("_p").isNull(), F.col("slice_id"))))
        .alias("_missing"),
    )
    out = per_code.where(F.col("n_expected") > 0)
    return out.select(
        "code", "n_expected", "n_present", "n_unlogged",
        F.array_join(F.transform("_missing", lambda x: x.cast("string")), ",").alias("missing"),
        (F.size("_missing") == 0).alias("complete"),
    )


def check_row_conservation(slice_log: DataFrame, obs_cells: DataFrame) -> DataFrame:
    """Landed rows against the rows the log reported for successful slices."""
    ok = slice_log.where(F.col("status") == "ok")
    w = Window.partitionBy("code", "selection_hash", "slice_id").orderBy(F.col("logged_at").desc())
    latest = ok.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    reported = latest.groupBy("code").agg(F.sum("n_rows").alias("reported"))
    ok_slices = ok.select("code", "slice_id").distinct()
    landed = obs_cells.select("code", "slice_id").join(
        bounded_broadcast(ok_slices), ["code", "slice_id"], "left_semi"
    ).groupBy("code").agg(F.count("*").alias("landed"))
    out = reported.join(landed, "code", "left")
    landed_n = F.coalesce(F.col("landed"), F.lit(0)).cast("long")
    return out.select(
        "code", F.col("reported").cast("long").alias("reported"), landed_n.alias("landed"),
        F.coalesce(F.col("reported") == landed_n, F.lit(False)).alias("ok"),
    )


def check_duplicate_keys(obs_cells: DataFrame) -> DataFrame:
    """Rows beyond the first per combination of dimension labels, per code;
    values, slices and landing times play no part.

    Combinations are counted by their hash first, in as many parts as it takes to
    hold each in memory. Only the labels of those whose hash comes again are
    shuffled and compared."""
    key = F.xxhash64("code", "labels")
    hashes = dealt_by(obs_cells.select(key.alias("key")), "key", n_lines=obs_cells.count())
    again = hashes.groupBy("key").count().where("count > 1").select("key")
    repeated = with_mark(obs_cells.select("code", "labels"), key, bitmap(again)).where("_again")
    duplicates = repeated.groupBy("code", "labels").count().groupBy("code").agg(F.sum(F.col("count") - 1).alias("duplicates"))
    counts = obs_cells.groupBy("code").agg(F.count("*").alias("n_rows"), F.lit(0).cast("long").alias("duplicates"))
    both = counts.unionByName(duplicates.withColumn("n_rows", F.lit(0).cast("long")))
    return both.groupBy("code").agg(F.sum("n_rows").alias("n_rows"), F.sum("duplicates").alias("duplicates"))


def pending_slices(slice_log: DataFrame, obs_cells: DataFrame) -> DataFrame:
    """Logged slices a restarted landing still has to fetch: never logged as
    ``ok``, or logged ``ok`` with no cells."""
    present = obs_cells.select("code", "slice_id").distinct().withColumn("_has_cells", F.lit(True))
    per_slice = slice_log.groupBy("code", "selection_hash", "slice_id").agg(
        F.count("*").alias("attempts"), F.bool_or(F.col("status") == "ok").alias("_ok")
    )
    joined = per_slice.join(present, ["code", "slice_id"], "left")
    done = F.col("_ok") & F.col("_has_cells").isNotNull()
    return joined.where(~done).select(
        "code", "selection_hash", "slice_id",
        F.when(~F.col("_ok"), F.lit("failed")).otherwise(F.lit("no_cells")).alias("reason"),
        "attempts",
    )


# ---------------------------------------------------------------- content checks

def locality_positions(classified: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """``code, loc_dim`` for indicators that claim locality codes and have a
    dimension flagged as the locality nomenclature."""
    flagged = classified.where(
        F.col("matSiruta").isNotNull() & F.coalesce(F.col("dim_code") == F.col(vocab.locality_key), F.lit(False))
    )
    return flagged.groupBy("code").agg(F.min("dim_index").alias("loc_dim"))


def check_locality_codes(obs_cells: DataFrame, classified: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Indicators that claim locality codes must show one on some non-total
    locality label."""
    pos = bounded_broadcast(locality_positions(classified, vocab))
    rows = obs_cells.select("code", "labels").join(pos, "code", "inner")
    label = L.strip(F.try_element_at(F.col("labels"), F.col("loc_dim") + 1))
    non_total = label.isNotNull() & ~L.is_exact_total(label, vocab)
    with_code = non_total & label.rlike(r"(?U)^[0-9]+\s")
    agg = rows.groupBy("code").agg(
        F.count_if(non_total).alias("non_total"), F.count_if(with_code).alias("with_code")
    )
    out = pos.select("code").join(agg, "code", "left")
    return out.select(
        "code",
        F.coalesce(F.col("non_total"), F.lit(0)).alias("non_total"),
        F.coalesce(F.col("with_code"), F.lit(0)).alias("with_code"),
        (F.coalesce(F.col("with_code"), F.lit(0)) > 0).alias("ok"),
    )


def person_count_codes(docs: DataFrame, classified: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Indicators counting persons where a negative figure is an error: a unit
    label names persons and neither the name nor any label names a balance."""
    lower = F.lower(F.coalesce(F.col("label"), F.lit("")))
    folded = F.col("folded_label")
    balance = F.lit(False)
    for w in vocab.balance_words:
        balance = balance | folded.contains(w)
    per_code = classified.groupBy("code").agg(
        F.bool_or(lower.startswith("um") & lower.contains(vocab.persons_word)).alias("_persons"),
        F.bool_or(balance).alias("_balance_label"),
    )
    name_folded = L.fold(F.col("doc.matrixName"), vocab)
    name_balance = F.lit(False)
    for w in vocab.balance_words:
        name_balance = name_balance | name_folded.contains(w)
    names = docs.select("code", name_balance.alias("_balance_name"))
    out = per_code.join(names, "code")
    return out.where(F.col("_persons") & ~F.col("_balance_label") & ~F.col("_balance_name")).select("code")


def check_negative_counts(obs_cells: DataFrame, docs: DataFrame, classified: DataFrame,
                          vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Negative values in person counts that are not balances, per code."""
    checked = bounded_broadcast(person_count_codes(docs, classified, vocab))
    rows = obs_cells.select("code", "value_text").join(checked, "code", "left_semi")
    neg = rows.groupBy("code").agg(F.count_if(L.parse_value(F.col("value_text")) < 0).alias("negatives"))
    out = checked.join(neg, "code", "left")
    n = F.coalesce(F.col("negatives"), F.lit(0)).cast("long")
    return out.select("code", n.alias("negatives"), (n == 0).alias("ok"))


def validate_catalog(responses: DataFrame, obs_cells: DataFrame, docs: DataFrame, classified: DataFrame,
                     vocab: Vocabulary = DEFAULT) -> DataFrame:
    """A verdict for every probed indicator from its latest probe response and
    its landed cells.

    First match: ``error`` (blank body), ``needs_review`` (does not parse),
    ``empty`` (no data lines), ``error`` (no locality codes, a negative
    person count, or a probe/cell mismatch), else ``ok``.
    """
    latest = parsed_responses(latest_responses(responses))
    probes = latest.where(F.col("verdict") == "good").select("code", F.explode("lines").alias("r")).select(
        "code", "r.labels", "r.value"
    )
    rec = reconcile(probes, obs_cells).select("code", F.col("ok").alias("_rec_ok"))
    loc = check_locality_codes(obs_cells, classified, vocab).select("code", F.col("ok").alias("_loc_ok"))
    neg = check_negative_counts(obs_cells, docs, classified, vocab).select("code", F.col("ok").alias("_neg_ok"))
    j = latest.join(loc, "code", "left").join(neg, "code", "left").join(rec, "code", "left")
    verdict_reason = (
        F.when(F.col("verdict") == "empty_body", F.struct(F.lit("error").alias("v"), F.lit("empty_body").alias("r")))
        .when(F.col("verdict").isin("wrong_columns", "non_numeric"),
              F.struct(F.lit("needs_review").alias("v"), F.lit("unparsable").alias("r")))
        .when(F.col("verdict") == "no_rows", F.struct(F.lit("empty").alias("v"), F.lit("no_rows").alias("r")))
        .when(~F.coalesce(F.col("_loc_ok"), F.lit(True)), F.struct(F.lit("error").alias("v"), F.lit("no_siruta").alias("r")))
        .when(~F.coalesce(F.col("_neg_ok"), F.lit(True)), F.struct(F.lit("error").alias("v"), F.lit("negative").alias("r")))
        .when(~F.coalesce(F.col("_rec_ok"), F.lit(True)), F.struct(F.lit("error").alias("v"), F.lit("mismatch").alias("r")))
        .otherwise(F.struct(F.lit("ok").alias("v"), F.lit(None).cast("string").alias("r")))
    )
    return j.select(
        "code", verdict_reason["v"].alias("verdict"), verdict_reason["r"].alias("reason"),
        F.col("n_lines").cast("long").alias("slice_cells"),
    )


def record_validation(registry: DataFrame, verdicts: DataFrame, version: str) -> DataFrame:
    """Registry records with their new verdicts, the time of these and the version that gave them."""
    new = verdicts.select("code", F.struct("verdict", "slice_cells", "judged_at").alias("new"))
    hit = F.col("new").isNotNull()
    columns = {"validation": F.col("new.verdict"), "validated_at": F.col("new.judged_at"), "validated_version": F.lit(version), "slice_cells": F.col("new.slice_cells")}
    joined = registry.join(new, "code", "left")
    return joined.select(*(F.when(hit, columns[c]).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in registry.columns))


def refresh_plan(indicator_list: DataFrame, docs: DataFrame, registry: DataFrame, pending: DataFrame) -> DataFrame:
    """Which indicators must land again, and why: one row for each listed or saved code.

    First match: ``gone`` from the list, ``no_metadata``, ``new``, ``failed`` when saved,
    ``updated`` since, ``incomplete`` (``pending`` names slices of it), ``current``.
    """
    listed = indicator_list.select("code", F.lit(True).alias("listed")).distinct()
    saved = registry.select("code", F.col("last_updated").alias("saved_updated"), F.col("status").alias("saved_status"), F.lit(True).alias("saved"))
    current = docs.select("code", F.col("doc.ultimaActualizare").alias("last_updated"), F.lit(True).alias("described"))
    slices = pending.groupBy("code").agg(F.count("*").alias("pending"))
    rows = listed.join(saved, "code", "full").join(current, "code", "left").join(slices, "code", "left")
    n = F.coalesce("pending", F.lit(0))
    reason = (
        F.when(F.col("listed").isNull(), "gone").when(F.col("described").isNull(), "no_metadata").when(F.col("saved").isNull(), "new")
        .when(~F.col("saved_status").eqNullSafe("ok"), "failed").when(~F.col("last_updated").eqNullSafe(F.col("saved_updated")), "updated")
        .when(n > 0, "incomplete").otherwise("current")
    )
    return rows.select(
        "code", reason.alias("reason"), reason.isin("new", "failed", "updated", "incomplete").alias("land"), "last_updated", "saved_updated", n.alias("pending")
    )


def audit_standardization(obs_cells: DataFrame, classified: DataFrame, gazetteer: DataFrame,
                          vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Per indicator, whether its derived territory and year columns would be
    useful: ``empty_derived`` (a year column all null), ``all_unknown`` (a level
    column all ``necunoscut``) and ``nothing_added`` (no territory nor time).

    Works on the distinct observed labels per dimension, so its cost is the
    label vocabulary, not the number of cells.
    """
    from sparsecube.operators.dimensions import gazetteer_keys, with_places

    labels = obs_cells.select("code", F.posexplode("labels").alias("dim_index", "label")).distinct()
    dims = classified.select("code", "dim_index", "role", "is_locality")
    j = labels.join(bounded_broadcast(dims), ["code", "dim_index"], "inner")
    parsed = with_places(j, "label", gazetteer_keys(gazetteer, vocab), vocab=vocab)
    level = F.when(F.col("is_locality"), F.lit("localitate")).otherwise(F.col("place.level"))
    per_dim = parsed.groupBy("code", "dim_index", "role").agg(
        F.bool_and(level == "necunoscut").alias("_unknown"),
        F.bool_and(L.year_of(F.col("label")).isNull()).alias("_no_year"),
    )
    per_code = per_dim.groupBy("code").agg(
        F.bool_or((F.col("role") == "timp") & F.col("_no_year")).alias("empty_derived"),
        F.bool_or((F.col("role") == "teritoriu") & F.col("_unknown")).alias("all_unknown"),
        (~F.bool_or(F.col("role").isin("teritoriu", "timp"))).alias("nothing_added"),
    )
    return per_code.select("code", "empty_derived", "all_unknown", "nothing_added")
