"""One indicator as a cube: select options, pick a territorial level, filter
its observations, and make them tidy, wide or spot-checked.

The option side (metadata of one indicator) is small and is the only thing
the driver looks at, to fix the output schema: the names of the dimension
columns and which derived columns are worth adding. The observation side
stays distributed: kept options become broadcast semi-joins on the observed
labels, and every derived column is a native expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparsecube.functions import labels as L
from sparsecube.functions.ranking import seeded_key
from sparsecube.operators.cells import current_lines, latest_lines
from sparsecube.operators.dimensions import gazetteer_keys, territorial_options, with_places
from sparsecube.operators.hierarchy import kind_flags, option_depths
from sparsecube.sources.metadata import dimension_rows
from sparsecube.sources.tables import bounded_broadcast
from sparsecube.vocabulary import DEFAULT, Vocabulary

KINDS = ("groups", "leaves", "total")
VALUE = "Valoare"


@dataclass(frozen=True)
class Dim:
    index: int
    label: str
    column: str
    role: str
    is_territorial: bool
    is_locality: bool
    is_nomloc: bool
    is_time: bool
    n_options: int


def cube_dimensions(classified: DataFrame, code: str, vocab: Vocabulary = DEFAULT) -> list[Dim]:
    """The dimensions of one indicator, in order (a handful of rows)."""
    rows = (
        classified.where(F.col("code") == code)
        .select(
            "dim_index", "label", "role", "is_territorial", "is_locality", "n_options",
            F.coalesce(F.col("dim_code") == F.col(vocab.locality_key), F.lit(False)).alias("nomloc"),
            "is_time",
        )
        .orderBy("dim_index")
        .collect()
    )
    dims, seen = [], set()
    for r in rows:
        name = (r["label"] or "").strip() or f"dim_{r['dim_index']}"
        base, k = name, 2
        while name in seen or name == VALUE:
            name, k = f"{base} ({k})", k + 1
        seen.add(name)
        dims.append(Dim(r["dim_index"], r["label"], name, r["role"], r["is_territorial"], r["is_locality"],
                        r["nomloc"], r["is_time"], r["n_options"]))
    return dims


def cube_options(docs: DataFrame, classified: DataFrame, gazetteer: DataFrame, code: str,
                 vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Every option of one indicator with depth, kind flags, level and match key."""
    one = docs.where(F.col("code") == code)
    depths = kind_flags(option_depths(one))
    terr = territorial_options(classified.where(F.col("code") == code), gazetteer, vocab).select(
        "code", "dim_index", "option_pos", "level", F.col("place.level").alias("place_level")
    )
    options = depths.join(terr, ["code", "dim_index", "option_pos"], "left").withColumn(
        "match_key", L.match_key(F.col("label"))
    )
    # one indicator's options, read by several checks and the final plan: keep them after first use
    return options.persist(StorageLevel.MEMORY_AND_DISK)


def resolve_strict(dims: list[Dim], key) -> Dim:
    """The dimension a filter key names: its index, an exact label ignoring
    case and outer space, else the only label containing it."""
    if isinstance(key, int) and not isinstance(key, bool):
        for d in dims:
            if d.index == key:
                return d
        raise KeyError(f"no dimension {key}")
    k = str(key).strip().lower()
    exact = [d for d in dims if (d.label or "").strip().lower() == k]
    if len(exact) == 1:
        return exact[0]
    if len(exact) > 1:
        raise KeyError(f"dimension {key!r} is ambiguous")
    sub = [d for d in dims if k in (d.label or "").lower()]
    if len(sub) == 1:
        return sub[0]
    raise KeyError(f"dimension {key!r} is {'ambiguous' if sub else 'unknown'}")


def choose_options(options: DataFrame, dim: Dim, spec) -> DataFrame:
    """Options of ``dim`` kept by ``spec``: a kind keyword (``groups``,
    ``leaves``, ``total``), a ``Column`` or SQL predicate over the option
    columns, or ids and labels (a scalar is a list of one)."""
    opts = options.where(F.col("dim_index") == dim.index)
    if isinstance(spec, str) and spec in KINDS:
        if spec == "total":
            return opts.where("is_total")
        if int(opts.agg(F.max("n_depths")).first()[0] or 0) < 2:
            raise ValueError(f"dimension {dim.label!r} is flat; {spec!r} needs a hierarchy")
        return opts.where("is_group" if spec == "groups" else "is_leaf")
    if isinstance(spec, Column):
        return opts.where(spec)
    items = spec if isinstance(spec, (list, tuple, set)) else [spec]
    if not items:
        raise ValueError(f"empty selection for dimension {dim.label!r}")
    if any(isinstance(x, bool) for x in items):
        raise TypeError("a boolean is not an option id")
    ids = [x for x in items if isinstance(x, int)]
    names = [str(x).strip() for x in items if not isinstance(x, int)]
    return opts.where(F.col("option_id").isin(ids) | L.strip(F.col("label")).isin(names))


def check_requested(options: DataFrame, dim: Dim, spec) -> None:
    """Raise when a requested id or label is unknown or a label is ambiguous."""
    if isinstance(spec, (Column,)) or (isinstance(spec, str) and spec in KINDS):
        return
    items = spec if isinstance(spec, (list, tuple, set)) else [spec]
    opts = options.where(F.col("dim_index") == dim.index)
    ids = [x for x in items if isinstance(x, int) and not isinstance(x, bool)]
    names = [str(x).strip() for x in items if not isinstance(x, int)]
    if ids:
        found = {r[0] for r in opts.where(F.col("option_id").isin(ids)).select("option_id").distinct().collect()}
        missing = [i for i in ids if i not in found]
        if missing:
            raise KeyError(f"unknown option ids {missing} in {dim.label!r}")
    if names:
        counts = dict(
            opts.where(L.strip(F.col("label")).isin(names))
            .groupBy(L.strip(F.col("label")).alias("l")).count().collect()
        )
        unknown = [n for n in names if n not in counts]
        if unknown:
            raise KeyError(f"unknown option labels {unknown} in {dim.label!r}")
        twice = [n for n in names if counts.get(n, 0) > 1]
        if twice:
            raise KeyError(f"ambiguous option labels {twice} in {dim.label!r}")


def wanted_levels(dims: list[Dim], finest: str | None, level="finest", levels=None) -> list[str] | None:
    """Which territorial levels to keep: a named level goes in front of
    ``levels``; ``None`` keeps everything; ``"finest"`` is the finest real
    level, and keeps everything when there is none or when the indicator has
    two or more territorial dimensions."""
    if level == "finest":
        explicit = list(levels or [])
        if explicit:
            return explicit
        n_terr = sum(d.is_territorial for d in dims)
        if finest is None or n_terr >= 2:
            return None
        return [finest]
    if level is None and not levels:
        return None
    out = ([level] if level else []) + [x for x in (levels or []) if x != level]
    return out or None


def level_selection(options: DataFrame, dims: list[Dim], wanted: list[str]) -> dict[int, DataFrame]:
    """Kept options per territorial dimension for the wanted levels.

    A locality dimension keeps its localities when ``localitate`` is wanted; the
    other territorial dimensions then stay whole, as lines pair a locality with
    its real county. Otherwise a dimension keeps the options of the wanted levels,
    else its totals, else everything; a locality dimension has no other level.
    """
    territorial = [d for d in dims if d.is_territorial]
    by_locality = "localitate" in wanted and any(d.is_locality for d in territorial)
    out = {}
    for d in territorial:
        opts = options.where(F.col("dim_index") == d.index)
        if by_locality:
            if d.is_locality:
                out[d.index] = opts.where(~L.is_exact_total(F.col("label")))
            continue
        fit = F.when(F.lit(not d.is_locality) & F.col("place_level").isin(*wanted), 2).when(
            L.is_exact_total(F.col("label")) if d.is_locality else F.col("is_total"), 1
        ).otherwise(0)
        best = F.max("_fit").over(Window.partitionBy("dim_index"))  # the options of one dimension
        out[d.index] = opts.withColumn("_fit", fit).withColumn("_best", best).where("_fit = _best").drop("_fit", "_best")
    return out


def check_distinguishable(options: DataFrame, kept: dict[int, DataFrame]) -> None:
    """Raise when a kept option and another one of its dimension have the same
    match key: observation lines carry labels, not option ids, so they can't tell
    the two apart."""
    at = ["dim_index", "option_pos"]
    for index, chosen in kept.items():
        of_dim = options.where(F.col("dim_index") == index)
        others = of_dim.join(chosen.select(*at), at, "left_anti").select("match_key")
        shared = [r[0] for r in chosen.join(others, "match_key", "left_semi").select("label").limit(5).collect()]
        if shared:
            raise ValueError(f"lines can't tell the selected options {shared} from others of dimension {index}")


def filter_cells(cells: DataFrame, kept: dict[int, DataFrame]) -> DataFrame:
    """Keep the cells whose label in each restricted dimension matches a kept
    option's match key: one broadcast semi-join per restricted dimension."""
    out = cells
    for index, opts in sorted(kept.items()):
        keys = bounded_broadcast(opts.select(F.col("match_key").alias(f"_k{index}")).distinct())
        label_key = L.match_key(F.try_element_at(F.col("labels"), F.lit(index + 1)))
        out = out.join(keys, label_key == F.col(f"_k{index}"), "left_semi")
    return out


def to_facts(cells: DataFrame, dims: list[Dim]) -> DataFrame:
    """Cells as facts: one string column per dimension, then ``Valoare``."""
    cols = [F.try_element_at(F.col("labels"), F.lit(d.index + 1)).alias(d.column) for d in dims]
    return cells.select(*cols, L.parse_value(F.col("value_text")).alias(VALUE))


def standardize(facts: DataFrame, dims: list[Dim], gazetteer: DataFrame, prune: bool = True,
                vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Append ``_siruta, _nivel, _tip, _nume`` per territorial dimension and
    ``_an`` per time dimension, in dimension order, without touching rows or
    original columns.

    ``_nivel`` and ``_an`` always appear; ``_siruta`` and ``_tip`` only when
    some row fills them and ``_nume`` only when some name differs from its
    label (one small aggregate decides). County names are found through a
    broadcast join with the gazetteer.
    """
    gaz = gazetteer_keys(gazetteer, vocab)
    out = facts
    derived: list[tuple[str, Column]] = []
    for d in dims:
        c = F.col(f"`{d.column}`")
        if d.is_territorial:
            key = f"_g{d.index}"
            g = gaz.withColumnRenamed("_gkey", key)
            out = out.join(g, L.gazetteer_key(c, vocab) == F.col(key), "left")
            place = L.place_parts(c, F.col(key).isNotNull(), vocab)
            derived += [
                (f"{d.column}_siruta", place["siruta"]),
                (f"{d.column}_nivel", F.when(c.isNotNull(), place["level"])),
                (f"{d.column}_tip", place["type"]),
                (f"{d.column}_nume", place["name"]),
            ]
        elif d.role == "timp" or d.is_time:
            derived.append((f"{d.column}_an", L.year_of(c)))
    out = out.select(*[F.col(f"`{x}`") for x in facts.columns], *[e.alias(n) for n, e in derived])
    if not prune:
        return out
    optional = [n for n, _ in derived if n.endswith(("_siruta", "_tip", "_nume"))]
    if not optional:
        return out
    checks = []
    for n in optional:
        if n.endswith("_nume"):
            base = n[: -len("_nume")]
            checks.append(F.bool_or(F.col(f"`{n}`") != L.strip(F.col(f"`{base}`"))).alias(n))
        else:
            checks.append(F.bool_or(F.col(f"`{n}`").isNotNull()).alias(n))
    keep = out.agg(*checks).first().asDict()
    drop = [n for n in optional if not keep.get(n)]
    return out.drop(*drop)


def extract(obs_cells: DataFrame, docs: DataFrame, classified: DataFrame, gazetteer: DataFrame, code: str,
            level: str | None = "finest", levels=None, select: dict | None = None, tidy: bool = True,
            vocab: Vocabulary = DEFAULT, options: DataFrame | None = None) -> DataFrame:
    """Observations of one indicator after option selection and a territorial
    level, with derived territory and year columns unless ``tidy`` is off.

    Selections on different dimensions combine with AND; a level the
    selection leaves no option for is an error. ``options`` may pass in the
    indicator's :func:`cube_options` when the caller already has them.
    """
    dims = cube_dimensions(classified, code, vocab)
    if not dims:
        raise KeyError(f"{code} has no dimensions or no usable metadata")
    if options is None:
        options = cube_options(docs, classified, gazetteer, code, vocab)
    finest = _finest(options)
    kept: dict[int, DataFrame] = {}
    seen = set()
    for key, spec in (select or {}).items():
        d = resolve_strict(dims, key)
        if d.index in seen:
            raise KeyError(f"dimension {d.label!r} is selected twice")
        seen.add(d.index)
        check_requested(options, d, spec)
        chosen = choose_options(options, d, spec)
        if chosen.limit(1).count() == 0:
            raise ValueError(f"the selection keeps no option of {d.label!r}")
        kept[d.index] = chosen
    wanted = wanted_levels(dims, finest, level, levels)
    if wanted:
        # the levels are checked after the selection: a selected dimension offers only its chosen options
        offered = options.where(~F.col("dim_index").isin(list(kept))) if kept else options
        for chosen in kept.values():
            offered = offered.unionByName(chosen.select(*options.columns))
        present = {r[0] for r in offered.where(F.col("level").isNotNull()).select("level").distinct().collect()}
        missing = [w for w in wanted if w not in present]
        if missing:
            raise ValueError(f"{code} has no options at level(s) {missing}")
        for index, opts in level_selection(options, dims, wanted).items():
            kept[index] = opts if index not in kept else kept[index].join(
                opts.select("option_pos"), "option_pos", "left_semi"
            )
    check_distinguishable(options, kept)
    # the latest landing of each line, and only lines with one label per dimension
    cells = current_lines(obs_cells.where(F.col("code") == code)).where(F.size("labels") == len(dims))
    facts = to_facts(filter_cells(cells, kept), dims)
    return standardize(facts, dims, gazetteer, vocab=vocab) if tidy else facts


def _finest(options: DataFrame) -> str | None:
    levels = {r[0] for r in options.where(F.col("level").isNotNull()).select("level").distinct().collect()}
    for lv in reversed(DEFAULT.levels):
        if lv in levels and lv != "necunoscut":
            return lv
    return None


def recommended_selection(options: DataFrame, dims: list[Dim]) -> dict:
    """Among activity and other dimensions, the hierarchy with most options
    takes ``groups``; every other one with a total takes ``total``."""
    inner = [d for d in dims if d.role in ("alt", "caen")]
    stats = {
        r["dim_index"]: r
        for r in options.groupBy("dim_index").agg(
            F.max("n_depths").alias("n_depths"), F.count_if("is_total").alias("n_totals"), F.count("*").alias("n")
        ).collect()
    }
    hier = [d for d in inner if (stats.get(d.index) and stats[d.index]["n_depths"] >= 2)]
    biggest = max(hier, key=lambda d: (stats[d.index]["n"], -d.index)) if hier else None
    select = {}
    for d in inner:
        if biggest is not None and d.index == biggest.index:
            select[d.index] = "groups"
        elif stats.get(d.index) and stats[d.index]["n_totals"] > 0:
            select[d.index] = "total"
    return select


def recommended_extract(obs_cells: DataFrame, docs: DataFrame, classified: DataFrame, gazetteer: DataFrame,
                        code: str, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """A ready slice of one indicator: its largest hierarchy at ``groups``,
    other dimensions at their total, and the finest level named explicitly."""
    dims = cube_dimensions(classified, code, vocab)
    options = cube_options(docs, classified, gazetteer, code, vocab)
    select = recommended_selection(options, dims)
    finest = _finest(options)
    return extract(obs_cells, docs, classified, gazetteer, code, level=finest, select=select, vocab=vocab,
                   options=options)


def check_selection(extracted: DataFrame, dims: list[Dim], selected: dict[int, int]) -> DataFrame:
    """Per selected dimension: distinct labels delivered against options
    selected. More means the filter was lost; fewer means it cut too deep or
    there is no data."""
    spark = extracted.sparkSession
    counts = extracted.agg(*[
        F.count_distinct(F.col(f"`{d.column}`")).alias(str(d.index)) for d in dims if d.index in selected
    ]).first()
    rows = []
    for d in dims:
        if d.index not in selected:
            continue
        got, want = int(counts[str(d.index)]), int(selected[d.index])
        verdict = "ok" if got == want else ("filter_lost" if got > want else "cut_or_missing")
        rows.append((d.index, d.label, want, got, verdict))
    return spark.createDataFrame(
        rows, "dim_index int, label string, selected bigint, delivered bigint, verdict string"
    )


def year_column(frame: DataFrame) -> str:
    """The first ``_an`` column of a tidy frame; a frame without one is refused."""
    for c in frame.columns:
        if c.endswith("_an"):
            return c
    raise ValueError("the frame has no year column; extract it with tidy=True")


def wide(tidy: DataFrame, dims: list[Dim], value: str = VALUE) -> DataFrame:
    """One column per year, indexed by the original dimensions less the time
    label and any constant unit column; gaps stay null.

    Refuses a frame without a year column, an unknown value column, an empty
    index, and duplicate (index, year) pairs, which a pivot would hide.
    """
    year = year_column(tidy)
    if value not in tidy.columns:
        raise ValueError(f"unknown value column {value!r}")
    time_cols = {d.column for d in dims if d.role == "timp" or d.is_time}
    unit_cols = [d.column for d in dims if d.role == "um"]
    constant = set()
    if unit_cols:
        n = tidy.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(c) for c in unit_cols]).first().asDict()
        constant = {c for c in unit_cols if n[c] <= 1}
    index = [d.column for d in dims if d.column not in time_cols and d.column not in constant]
    if not index:
        raise ValueError("the index is empty")
    dup = tidy.groupBy(*[F.col(f"`{c}`") for c in index], F.col(f"`{year}`")).count().where("count > 1")
    if dup.limit(1).count():
        raise ValueError("duplicate index and year; select options first")
    years = [r[0] for r in tidy.select(year).distinct().where(F.col(year).isNotNull()).orderBy(year).collect()]
    return tidy.groupBy(*[F.col(f"`{c}`") for c in index]).pivot(year, years).agg(F.first(F.col(f"`{value}`")))


def unit_column(dims: list[Dim]) -> Dim:
    """The unit of a series: the flagged locality dimension, else the first
    territorial one; an indicator without territory is refused."""
    for d in dims:
        if d.is_nomloc:
            return d
    for d in dims:
        if d.is_territorial:
            return d
    raise ValueError("the indicator has no territorial dimension")


def sample_units(obs_cells: DataFrame, classified: DataFrame, code: str, n: int = 5, seed=42,
                 vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Up to ``n`` distinct units of one indicator that have a numeric value,
    the lowest md5 of ``"<seed>:<unit>"`` first; having none is an error."""
    dims = cube_dimensions(classified, code, vocab)
    u = unit_column(dims)
    cells = obs_cells.where((F.col("code") == code) & L.is_decimal(F.col("value_text")))
    units = cells.select(F.try_element_at(F.col("labels"), F.lit(u.index + 1)).alias("unit")).where(
        F.col("unit").isNotNull()
    ).distinct()
    picked = units.orderBy(seeded_key(seed, F.col("unit")), F.col("unit")).limit(n)
    if picked.limit(1).count() == 0:
        raise ValueError(f"{code} has no unit with a value")
    return picked


def spot_check(tidy: DataFrame, dims: list[Dim], units: DataFrame, options: DataFrame | None = None) -> DataFrame:
    """For each sampled unit, pin every inner dimension in turn, among the
    valued rows still left, to its first total (else its first label), and
    return the pins with the series by year, flagged when a year holds more
    than one row.

    "First" follows the published option order when the indicator's
    :func:`cube_options` are passed (labels are matched on their match key),
    else the label text.
    """
    u = unit_column(dims)
    year = year_column(tidy)
    rows = tidy.where(F.col(VALUE).isNotNull()).join(
        units.withColumnRenamed("unit", u.column), u.column, "left_semi"
    )
    inner = [d for d in dims if not d.is_territorial and d.role not in ("timp", "um") and not d.is_time]
    per_unit = Window.partitionBy(F.col(f"`{u.column}`"))  # the lines of a few sampled units, shuffled once for all pins
    pins = []
    for d in inner:
        c = F.col(f"`{d.column}`")
        order = [(~L.is_total(c)).alias("t")]
        if options is not None:
            positions = options.where(F.col("dim_index") == d.index).groupBy(
                F.col("match_key").alias("_mk")
            ).agg(F.min("option_pos").alias("_pos"))
            rows = rows.join(bounded_broadcast(positions), L.match_key(c) == F.col("_mk"), "left").drop("_mk")
            order.append(F.coalesce(F.col("_pos"), F.lit(1 << 30)).alias("p"))
        order.append(c.alias("l"))
        rows = rows.withColumn("_pin", F.min(F.struct(*order)).over(per_unit)["l"]).where(c == F.col("_pin")).drop("_pin", "_pos")
        pins.append(F.concat(F.lit(d.column + "="), c))
    pinned = rows.withColumn("pins", F.concat_ws("; ", *pins) if pins else F.lit(""))
    out = pinned.select(
        F.col(f"`{u.column}`").alias("unit"), "pins", F.col(f"`{year}`").alias("year"), F.col(VALUE).alias("value"),
        (F.count("*").over(per_unit) > F.size(F.collect_set(F.col(f"`{year}`")).over(per_unit))).alias("flagged"),
    )
    return out


def sample_cells(registry: DataFrame, obs_cells: DataFrame, n: int = 10, seed=42) -> DataFrame:
    """For ``n`` seeded indicators validated ``ok``: the middle row of the
    lowest slice they landed, as joined labels and value."""
    picks = registry.where(F.col("validation") == "ok").select("code").orderBy(
        seeded_key(seed, F.col("code")), F.col("code")
    ).limit(n)
    cells = obs_cells.join(bounded_broadcast(picks), "code", "left_semi")
    first_slice = cells.groupBy("code").agg(F.min("slice_id").alias("slice_id"))
    rows = latest_lines(cells.join(first_slice, ["code", "slice_id"], "left_semi"))
    w = Window.partitionBy("code")
    ranked = rows.select(
        "*", F.row_number().over(w.orderBy("line_no")).alias("_rn"), F.count("*").over(w).alias("_n")
    )
    mid = ranked.where(F.col("_rn") == F.floor(F.col("_n") / 2) + 1)
    return mid.select(
        "code", "line_no", F.array_join("labels", " | ").alias("labels"),
        L.parse_value(F.col("value_text")).alias("value"),
    )


def flag_series_breaks(obs_cells: DataFrame, docs: DataFrame, classified: DataFrame) -> DataFrame:
    """Per indicator, the years its notes mention that fall inside the years
    its observations cover: hints of a break in the series."""
    from sparsecube.operators.catalog import note_years
    from sparsecube.operators.layout import broadcast_layout, label_at

    layout = broadcast_layout(classified).select("code", "time_dim").where(F.col("time_dim").isNotNull())
    labels = obs_cells.select("code", "labels").join(layout, "code").select(
        "code", label_at("time_dim").alias("_t")
    ).distinct()
    span = labels.groupBy("code").agg(
        F.min(L.year_of(F.col("_t"))).alias("first_year"), F.max(L.year_of(F.col("_t"))).alias("last_year")
    )
    notes = note_years(docs)
    inside = notes.join(span, "code").where(F.col("year").between(F.col("first_year"), F.col("last_year")))
    return inside.groupBy("code", "first_year", "last_year").agg(
        F.array_join(F.transform(F.array_sort(F.collect_set("year")), lambda y: y.cast("string")), ",")
        .alias("break_years")
    ).select("code", "first_year", "last_year", "break_years")


__all__ = [
    "Dim", "cube_dimensions", "cube_options", "extract", "recommended_extract", "standardize", "wide",
    "spot_check", "sample_units", "sample_cells", "check_selection", "flag_series_breaks", "to_facts",
    "filter_cells", "choose_options", "resolve_strict", "dimension_rows",
]
