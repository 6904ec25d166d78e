"""Reading the substances out of a free-text product name such as 'Zorvex (Examplamide HCl) 20 mg tablets, lot 4F2'."""

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    translate,
    upper,
    when,
    zip_with,
)

# Strength units. Uppercasing converts the micro sign to a Greek capital mu.
UNITS = (
    "G",
    "IU",
    "L",
    "MCG",
    "MEQ",
    "MG",
    "ML",
    "MMOL",
    "UG",
    "UNITS?",
    "\N{GREEK CAPITAL LETTER MU}G",
)

# Dosage forms, routes and release modifiers. The last entry is the Japanese character for tablet.
DOSAGE_FORMS = (
    "CAPS?",
    "CAPSULES?",
    "CHEWABLE",
    "CR",
    "CREAM",
    "DROPS",
    "ER",
    "FORTE",
    "GEL",
    "INFUSION",
    "INHALER",
    "INJECTION",
    "IV",
    "NASAL",
    "OINTMENT",
    "ORAL",
    "PATCH",
    "PATCHES",
    "POWDER",
    "RETARD",
    "SOLUTION",
    "SPRAY",
    "SR",
    "SUSPENSION",
    "SYRUP",
    "TABLETS?",
    "TABS?",
    "TOPICAL",
    "TRANSDERMAL",
    "XL",
    "XR",
    "錠",
)

# Salt-forming metals. At the start of a name, as in 'MAGNESIUM SULFATE', the metal is the active substance.
METALS = ("CALCIUM", "FERROUS", "LITHIUM", "MAGNESIUM", "POTASSIUM", "SODIUM", "ZINC")

# Salt-forming anions.
ANIONS = (
    "ACETATE",
    "BESYLATE",
    "BITARTRATE",
    "CITRATE",
    "FUMARATE",
    "HCL",
    "HYDROBROMIDE",
    "HYDROCHLORIDE",
    "MALEATE",
    "MESYLATE",
    "PHOSPHATE",
    "SUCCINATE",
    "SULFATE",
    "SULPHATE",
    "TARTRATE",
)

# Ester-forming groups. An acid that follows one, as in 'DIMETHYL FUMARATE', is part of the substance name.
ESTER_GROUPS = ("AMYL", "BENZYL", "BUTYL", "ETHYL", "GLYCERYL", "PROPYL")

# Placeholders that reporters use when the drug name is unknown.
PLACEHOLDERS = ("GENERIC", "NOS", "UNK", "UNKNOWN", "UNSPECIFIED")

# Accented uppercase Latin letters and their unaccented equivalents.
ACCENTED = "".join(
    c
    for c in map(chr, range(0xC0, 0x180))
    if c.isupper() and unicodedata.normalize("NFD", c) != c
)
UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in ACCENTED)


def _whole_word_pattern(alternatives: Iterable[str]) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(alternatives)})(?!\p{{L}})"


LOT_NUMBER_PATTERN = r"(?i)[ ,]?\b(?:LOT|BATCH)\b\W*+(?:NO\b\W*+)?[\w-]*+"
QUANTITY_PATTERN = r"(?<![\p{L}\p{N}])[0-9]++(?:[.,][0-9]++)?"

# Matches a leading label such as 'MIX:', or quoted text. A colon in a ratio is not a label delimiter.
ANNOTATION_PATTERN = r'\A[^:]*+(?:(?<![0-9]):|:(?![0-9]))|"[^"]*+"'

# Applied in order. In the output, substances are separated by ';' and brand names precede parentheses.
CLEANING_RULES = (
    (
        rf"{QUANTITY_PATTERN} *+(?:%|{_whole_word_pattern(UNITS)})(?:/(?:{QUANTITY_PATTERN})? *+{_whole_word_pattern([*UNITS, 'DAY', 'DOSE', 'HR?', 'KG'])})*+",
        " ",
    ),
    # Keep numbers hyphenated to a word, as in 'INTERLEUKIN-2', because they are part of the name.
    (
        rf"{_whole_word_pattern(DOSAGE_FORMS + PLACEHOLDERS)}|(?<!\p{{L}}-){QUANTITY_PATTERN}(?![\p{{L}}\p{{N}}-])",
        " ",
    ),
    (
        rf",(?= *+{_whole_word_pattern(ANIONS)})|(?<!\p{{L}})(?:W/O|WITHOUT)\b[^;()]*+",
        " ",
    ),
    (rf"(?<!\p{{L}})W/|[/\\+&,]|{_whole_word_pattern(['AND', 'WITH'])}", ";"),
    (r"[^\p{L}\p{N};()]+", " "),
    (
        rf"(?<=[\p{{L}}\p{{N}}])(?<!{'|'.join(METALS + ESTER_GROUPS)})(?: {_whole_word_pattern(METALS + ANIONS)})++",
        "",
    ),
    (r"\([ ;]*+\)", " "),
    (r" *([;()]) *", "$1"),
)
PRODUCT_PATTERN = r"([^;()]++)(?:\(([^()]*+)\))?"


def strip_lot_number(name: Column) -> Column:
    """Remove the lot number from a product name."""
    return regexp_replace(name, LOT_NUMBER_PATTERN, "")


def normalize_drug_name(name: Column) -> Column:
    """Uppercase a drug name and strip accents, annotations, strengths, dosage forms and salts.

    Example output: 'ZORVEX(EXAMPLAMIDE);OTHER'.
    """
    return _clean_name(regexp_replace(name, ANNOTATION_PATTERN, " "))


def normalize_annotation(name: Column) -> Column:
    """Normalize a name's label or first quoted text, which may contain the substance. Return '' if there is none."""
    return _clean_name(regexp_extract(name, ANNOTATION_PATTERN, 0))


def parse_products(text: Column) -> Column:
    """Parse `normalize_drug_name` output into distinct structs of `name` and parenthesized `contents` (or null)."""

    def build_product(name: Column, parenthetical: Column) -> Column:
        contents = when(
            parenthetical != "", array_remove(split(parenthetical, ";"), "")
        )
        return struct(name.alias("name"), contents.alias("contents"))

    names, parentheticals = (
        regexp_extract_all(text, lit(PRODUCT_PATTERN), group) for group in (1, 2)
    )
    return array_distinct(zip_with(names, parentheticals, build_product))


def _clean_name(name: Column) -> Column:
    text = translate(upper(name), ACCENTED, UNACCENTED)
    for pattern, replacement in CLEANING_RULES:
        text = regexp_replace(text, pattern, replacement)
    return btrim(text, lit(" ;"))
