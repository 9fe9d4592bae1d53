"""The words the engine reads meaning from.

Statistics offices label their cubes in their own language. Everything the
engine infers from a label (what a dimension is, which option is a total, what
kind of place an option names) comes from the word lists below, kept in one
replaceable object so another office's vocabulary can be swapped in without
touching any job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Territorial levels, coarse to fine; "necunoscut" (unknown) is last and never a
# level one asks for.
LEVELS = ("national", "macroregiune", "regiune", "judet", "localitate", "necunoscut")

# Dimension roles: territory, time, economic activity, unit of measure, other.
ROLES = ("teritoriu", "timp", "caen", "um", "alt")

# Registry families, in the order they are tested.
FAMILIES = ("alt", "judet_localitate", "teritorial_caen", "teritorial_simplu", "neteritorial")


@dataclass(frozen=True)
class Vocabulary:
    # Lower-case letters with diacritics and the plain letters they fold to.
    fold_from: str = "ăâîșşțţ"
    fold_to: str = "aaisstt"
    # Folded labels that name the whole country without starting with TOTAL.
    national_labels: tuple[str, ...] = ("nivel national", "total national")
    # Label prefixes (upper case) of aggregate territorial levels.
    macroregion_prefix: str = "MACROREGIUNEA"
    region_prefix: str = "REGIUNEA"
    total_prefix: str = "TOTAL"
    # Settlement-type prefixes of locality labels, longest first, with the type.
    settlement_prefixes: tuple[tuple[str, str], ...] = (
        ("MUNICIPIUL", "municipiu"),
        ("ORASUL", "oras"),
        ("ORAS", "oras"),
        ("SECTORUL", "sector"),
        ("SECTOR", "sector"),
        ("COMUNA", "comuna"),
    )
    # A locality label without a type prefix names a commune.
    default_settlement: str = "comuna"
    # Folded words in a dimension label that mark it territorial.
    territory_hints: tuple[str, ...] = ("judet", "localit", "macroregiun", "regiun")
    # Folded word in a dimension label that marks an activity classification.
    caen_hint: str = "caen"
    # Lower-case prefix of a unit-of-measure dimension label.
    unit_prefix: str = "um:"
    # Word in a unit label that marks a count of persons.
    persons_word: str = "persoane"
    # Folded words of balance indicators, where a negative count is legitimate.
    balance_words: tuple[str, ...] = ("spor", "sold", "migrat", "crestere", "variatia", "diferenta")
    # Word in a dimension label that marks a breakdown by sex.
    sex_hint: str = "sex"
    # Service codes in the details block that mark a dimension's role.
    territory_keys: tuple[str, ...] = ("nomJud", "nomLoc", "matRegJ")
    locality_key: str = "nomLoc"
    time_key: str = "matTime"
    caen_keys: tuple[str, ...] = ("matCaen1", "matCaen2")
    # How many non-TOTAL options are sampled to judge a dimension.
    sample_size: int = 20
    levels: tuple[str, ...] = field(default=LEVELS)


DEFAULT = Vocabulary()
