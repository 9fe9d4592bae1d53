"""Column expressions over labels and raw values.

Every function here takes and returns a ``Column`` and compiles to native
Spark expressions, so it runs inside whole-stage code generation on any
number of rows. Nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparsecube.vocabulary import DEFAULT, Vocabulary

# An optionally signed decimal number, the only text that becomes a figure.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The same for a text without any outer white space, as nearly all figures are.
PLAIN_DECIMAL = DECIMAL_PATTERN.removesuffix("$") + r"\z"
# The first standalone run of four digits in a period label.
YEAR_PATTERN = r"(?U)(?<!\w)(\d{4})(?!\w)"
# A locality label: its code, white space, then the rest.
LOCALITY_PATTERN = r"(?U)^([0-9]+)\s+(.*)$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove outer white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", "")


def fold(c, vocab: Vocabulary = DEFAULT) -> Column:
    """Lower case with diacritics folded to plain letters; null becomes ``""``."""
    return F.translate(F.lower(F.coalesce(_c(c), F.lit(""))), vocab.fold_from, vocab.fold_to)


def match_key(c) -> Column:
    """The key observed labels and published options are matched on.

    The service turns commas into spaces and drops indentation and outer
    space, so commas become spaces, white-space runs collapse, the ends are
    trimmed and the text is lower-cased. Diacritics are kept.
    """
    spaced = F.regexp_replace(F.regexp_replace(_c(c), ",", " "), r"(?U)\s+", " ")
    return F.lower(strip(spaced))


def is_total(c, vocab: Vocabulary = DEFAULT) -> Column:
    """The aggregate option of a dimension: the trimmed label starts with TOTAL."""
    return F.coalesce(F.upper(strip(_c(c))).startswith(vocab.total_prefix), F.lit(False))


def is_exact_total(c, vocab: Vocabulary = DEFAULT) -> Column:
    """The trimmed label is exactly TOTAL, in any case."""
    return F.coalesce(F.upper(strip(_c(c))) == vocab.total_prefix, F.lit(False))


def year_of(c) -> Column:
    """The year a period label names: its first standalone four-digit number."""
    found = F.regexp_extract(F.coalesce(_c(c), F.lit("")), YEAR_PATTERN, 1)
    return F.when(found != "", found.try_cast("int"))


def is_decimal(c) -> Column:
    """Whether a text, trimmed, is an optionally signed decimal number."""
    return F.coalesce(strip(_c(c)).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_value(c) -> Column:
    """A raw value as a figure: the trimmed text as a double when it is a number.

    Markers such as ``c`` or ``:``, blanks and nulls give null: a missing
    figure is never turned into zero, and a measured ``0`` stays ``0.0``.
    Only a text that isn't a number as it stands is trimmed, which is slow.
    """
    text = _c(c)
    trimmed = F.when(is_decimal(text), strip(text).try_cast("double"))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double")).otherwise(trimmed)


def is_marker(c) -> Column:
    """A raw value that is present but not a number, such as ``c`` or ``:``."""
    text = _c(c)
    t = strip(text)
    marker = F.coalesce((t != "") & ~t.rlike(DECIMAL_PATTERN), F.lit(False))
    return F.when(text.rlike(PLAIN_DECIMAL), F.lit(False)).otherwise(marker)


def leading_code(c) -> Column:
    """The numeric first word of a label, as a long, else null."""
    head = F.regexp_extract(F.coalesce(strip(_c(c)), F.lit("")), r"(?U)^(\S+)", 1)
    return F.when(head.rlike(r"^[0-9]+$"), head.try_cast("long"))


def place_parts(c, in_gazetteer: Column, vocab: Vocabulary = DEFAULT) -> Column:
    """Split a place label into ``struct(siruta, level, type, name)``.

    ``in_gazetteer`` tells whether the folded label is a known county name; it
    comes from a join with the gazetteer table. A label with a leading code is
    a locality whose type comes from its prefix; otherwise its level comes from
    the aggregate prefixes, the national spellings and the gazetteer.
    """
    text = F.coalesce(strip(_c(c)), F.lit(""))
    is_loc = text.rlike(LOCALITY_PATTERN)
    siruta = F.regexp_extract(text, LOCALITY_PATTERN, 1).try_cast("long")
    rest = strip(F.regexp_extract(text, LOCALITY_PATTERN, 2))
    upper_rest = F.upper(rest)
    type_expr = None
    name_expr = None
    for prefix, kind in vocab.settlement_prefixes:
        hit = upper_rest.startswith(prefix + " ")
        cut = strip(F.substring(rest, len(prefix) + 1, 1 << 30))
        type_expr = (F.when(hit, F.lit(kind)) if type_expr is None else type_expr.when(hit, F.lit(kind)))
        name_expr = (F.when(hit, cut) if name_expr is None else name_expr.when(hit, cut))
    type_expr = type_expr.otherwise(F.lit(vocab.default_settlement))
    name_expr = name_expr.otherwise(rest)
    upper = F.upper(text)
    folded = fold(text, vocab)
    level = (
        F.when(upper.startswith(vocab.total_prefix) | folded.isin(*vocab.national_labels), "national")
        .when(upper.startswith(vocab.macroregion_prefix), "macroregiune")
        .when(upper.startswith(vocab.region_prefix), "regiune")
        .when(F.coalesce(in_gazetteer, F.lit(False)), "judet")
        .otherwise("necunoscut")
    )
    return F.struct(
        F.when(is_loc, siruta).alias("siruta"),
        F.when(is_loc, F.lit("localitate")).otherwise(level).alias("level"),
        F.when(is_loc, type_expr).alias("type"),
        F.when(is_loc, name_expr).otherwise(text).alias("name"),
    )


def gazetteer_key(c, vocab: Vocabulary = DEFAULT) -> Column:
    """The folded, trimmed form a county name is looked up by."""
    return fold(strip(_c(c)), vocab)


def level_rank(c, vocab: Vocabulary = DEFAULT) -> Column:
    """Position of a level in the coarse-to-fine order, from 1."""
    return F.array_position(F.array(*[F.lit(x) for x in vocab.levels]), _c(c)).cast("int")


def order_levels(levels_array: Column, vocab: Vocabulary = DEFAULT) -> Column:
    """A set of levels as an array in coarse-to-fine order."""
    order = F.array(*[F.lit(x) for x in vocab.levels])
    return F.filter(order, lambda lv: F.array_contains(levels_array, lv))


def finest_real_level(ordered_levels: Column) -> Column:
    """The last level of a coarse-to-fine array that is not ``necunoscut``."""
    real = F.filter(ordered_levels, lambda lv: lv != "necunoscut")
    return F.when(F.size(real) > 0, F.try_element_at(real, F.lit(-1)))


def clean_html(c) -> Column:
    """Clean a name that may hold HTML.

    In order: decode entities; drop anchor elements with their text; drop
    other tags; drop empty ``()`` and ``[]``; collapse white space; strip
    spaces, semicolons, commas and hyphens from both ends.
    """
    text = F.coalesce(_c(c), F.lit(""))
    text = unescape_entities(text)
    text = F.regexp_replace(text, r"(?is)<a\b[^>]*>.*?</a>", " ")
    text = F.regexp_replace(text, r"<[^>]+>", " ")
    text = F.regexp_replace(text, r"\(\s*\)|\[\s*\]", " ")
    text = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.regexp_replace(text, r"^[ ;,\-]+|[ ;,\-]+$", "")


# Entity names that HTML 4 lacks: the apostrophe and letters of the statistics office's language.
NAMED_ENTITIES = (
    ("&apos;", "'"), ("&abreve;", "ă"), ("&Abreve;", "Ă"), ("&scedil;", "ş"), ("&Scedil;", "Ş"),
    ("&tcedil;", "ţ"), ("&Tcedil;", "Ţ"), ("&scommaaccent;", "ș"), ("&tcommaaccent;", "ț"),
)


def unescape_entities(c) -> Column:
    """Decode HTML entities once: the names HTML 4 lacks, then the others and numeric ones
    through the JVM's HTML decoder, so that an escaped entity stays text."""
    text = _c(c)
    for entity, char in NAMED_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    decoded = F.call_function(
        "reflect", F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), text
    )
    return F.coalesce(decoded, text)
