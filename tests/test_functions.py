"""Unit tests for column functions. Product names and malformed JSON are synthetic."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, coalesce, col, flatten, transform

from casesift.execution import create_literal_df
from casesift.functions import casts, codes, dates, documents, drug_names, numbers, text
from casesift.schemas import TEXT, nullable_struct
from casesift.vocabulary import WATCHLIST
from tests.support import parse_utc_timestamp


def assert_column_mapping(spark, column_fn, cases, data_type="string"):
    """Assert that `column_fn` maps each key of `cases` to its expected value."""
    input_df = create_literal_df(
        spark, [(value,) for value in cases], f"value {data_type}"
    )
    results = (
        input_df.select(column_fn(col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )
    assert dict(zip(cases, results)) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_age_in_years_parses_only_decimal_numbers(spark, settings, ansi):
    valid = {
        ".5": 0.5,
        "5.": 5.0,
        "+30": 30.0,
        "-2": -2.0,
        "1e2": 100.0,
        " 45 ": 45.0,
        "1e999": float("inf"),
    }
    invalid = [
        "6d",
        "67f",
        "NaN",
        "Infinity",
        "4,5",
        "0x10",
        "",
        ".",
        "e2",
        "45\n",
        "\t45",
        "٤٥",
        None,
    ]
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert_column_mapping(spark, casts.age_in_years, valid | dict.fromkeys(invalid))


def test_compact_date_parses_only_valid_eight_digit_dates(spark):
    invalid = [
        "20230229",
        "202301",
        "2023-01-15",
        "00000000",
        "00000101",
        "202301011",
        "20230101\n",
        "",
        None,
    ]
    valid = {"20200229": date(2020, 2, 29), "00010101": date(1, 1, 1)}
    assert_column_mapping(spark, casts.compact_date, valid | dict.fromkeys(invalid))


def test_numeric_codes_are_digits_only_and_finite(spark):
    assert_column_mapping(
        spark,
        casts.numeric_code,
        {
            "05": 5.0,
            "9" * 400: 1.7976931348623157e308,
            "1.0": None,
            " 1": None,
            "": None,
        },
    )


def test_encode_sex_requires_exact_match(spark):
    assert_column_mapping(
        spark,
        codes.encode_sex,
        {"1": 1, "M": 1, "2": 0, "F": 0, "m": -1, "0": -1, "": -1, None: -1},
    )


def test_watchlist_matches_substrings_and_is_accent_sensitive(spark):
    cases = {
        "Apomorphine": True,
        "x warfarin 5mg": True,
        "WÁRFARIN": False,
        "INSULIN": False,
        "": False,
        None: False,
    }
    assert_column_mapping(spark, lambda name: text.on_watchlist(name, WATCHLIST), cases)


def test_watchlist_matches_terms_literally_and_may_be_empty(spark):
    terms = text.normalize_watchlist(["a.c", "(", ""])
    assert_column_mapping(
        spark,
        lambda name: text.matching_substrings(name, terms),
        {"A.C (": ["(", "A.C"], "ABC": []},
    )
    assert_column_mapping(
        spark, lambda name: text.on_watchlist(name, []), {"ASPIRIN": False}
    )
    assert_column_mapping(
        spark, lambda name: text.matching_substrings(name, []), {"ASPIRIN": []}
    )


def test_normalized_name_keeps_unicode_letters_and_numbers(spark):
    assert_column_mapping(
        spark,
        text.normalized_name,
        {" é-x\t5 mg.\n": "É X 5 MG", "straße 錠": "STRASSE 錠", "...": ""},
    )


def test_utc_date_uses_utc_day_boundaries(spark):
    cases = {
        parse_utc_timestamp("2026-02-01T00:00"): date(2026, 2, 1),
        parse_utc_timestamp("1969-12-31T23:59:59.5"): date(1969, 12, 31),
    }
    assert_column_mapping(spark, dates.utc_date, cases, "timestamp")


def test_ceil_div_is_exact_beyond_float_precision(spark):
    assert_column_mapping(
        spark,
        lambda value: numbers.ceil_div(value, 10),
        {0: 0, 10: 1, 11: 2, 10**18 + 1: 10**17 + 1},
        "long",
    )


def test_parse_json_array_at_requires_single_well_formed_object(spark):
    invalid = [
        "",
        "null",
        "[]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'r': []}",
        '{"r": [{}',
        '{"x": NaN}',
        '{"x": 1,}',
    ]
    missing_array = ["{}", ' {"r": null}\n', '{"r": {"a": "1"}}', '{"r": "[{}]"}']
    mixed_types = {
        '{"r": [{"a": 1}, "text", null, {"a": "\\u00e9"}]}': [
            {"a": "1"},
            {"a": None},
            None,
            {"a": "é"},
        ]
    }
    cases = (
        dict.fromkeys([*invalid, None]) | dict.fromkeys(missing_array, []) | mixed_types
    )
    assert_column_mapping(
        spark,
        lambda document: documents.parse_json_array_at(
            document, ["r"], nullable_struct(a=TEXT)
        ),
        cases,
    )


def test_parse_json_array_wraps_single_object_and_tolerates_invalid_elements(spark):
    cases = {
        '{"a": "x"}': [{"a": "x"}],
        "{}": [{"a": None}],
        '[3, {"a": "y"}]': [{"a": None}, {"a": "y"}],
        "3": None,
    }
    assert_column_mapping(
        spark,
        lambda entries: documents.parse_json_array(entries, nullable_struct(a=TEXT)),
        cases,
    )


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("rax"), children, max_size=3),
    max_leaves=8,
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(value=JSON_VALUES)
def test_json_validation_matches_python_parser_on_corrupted_documents(spark, value):
    def is_object(candidate):
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    valid_json = json.dumps({"x": value, "r": [{"a": value}, value]})
    positions = range(len(valid_json))
    candidates = [
        valid_json,
        *[valid_json[:i] for i in positions],
        *[valid_json[:i] + valid_json[i + 1 :] for i in positions],
    ]
    cases = {candidate: is_object(candidate) for candidate in candidates}
    assert_column_mapping(
        spark,
        lambda document: documents.parse_json_array_at(
            document, ["r"], nullable_struct(a=TEXT)
        ).isNotNull(),
        cases,
    )


def test_extracts_ingredients_from_product_names(spark):
    cases = {
        "Zorvex (Examplamide HCl) 20 mg tablets, lot 4F2": ["EXAMPLAMIDE"],
        'alphazol  "forte" LOT 27AB13': ["ALPHAZOL"],
        "Älphazöl 50 µg 錠": ["ALPHAZOL"],
        "ALPHAZOL SODIUM 2.5MG/5 ML ORAL SOLUTION": ["ALPHAZOL"],
        "ALPHAZOL\\BETAMIDE AND GAMMAVIR/ALPHAZOL": [
            "ALPHAZOL",
            "BETAMIDE",
            "GAMMAVIR",
        ],
        "MIX: ALPHAZOL 865 MG; BETAMIDE 3%": ["ALPHAZOL", "BETAMIDE"],
        "DUOVEX (ALPHAZOL + BETAMIDE) WITH SOLOVEX (GAMMAVIR)": [
            "ALPHAZOL",
            "BETAMIDE",
            "GAMMAVIR",
        ],
        "ZORVEX (ALPHAZOL) LOT 5B8F6C": ["ALPHAZOL"],
        "ALPHAZOL (10 MG)": ["ALPHAZOL"],
        "MAGNESIUM SULFATE INJECTION": ["MAGNESIUM SULFATE"],
        "VITAMIN B12": ["VITAMIN B12"],
        "CAMELOT \n": ["CAMELOT"],
        "10 MG.": [],
        "": [],
    }

    def extract_ingredients(name):
        products = drug_names.parse_products(
            drug_names.normalize_drug_name(drug_names.strip_lot_number(name))
        )
        return flatten(
            transform(
                products,
                lambda product: coalesce(product["contents"], array(product["name"])),
            )
        )

    assert_column_mapping(spark, extract_ingredients, cases)
