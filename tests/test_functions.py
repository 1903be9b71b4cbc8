"""Tests for column expressions. All email addresses and phone numbers are synthetic."""

import unicodedata
from datetime import date
from decimal import Decimal

from shopstrata.functions import text
from shopstrata.functions.dates import month_ends, strict_date
from shopstrata.functions.money import cents, total
from shopstrata.functions.segments import register_segment_function, segment
from tests.support import make_df, collect_rows


def assert_maps_values(spark, column_fn, expected: dict, input_type: str = "string"):
    input_df = make_df(spark, f"given {input_type}", [(value,) for value in expected])
    assert dict(collect_rows(input_df.select("given", column_fn("given")))) == expected


def test_text_normalization_ignores_only_case_accents_and_trailing_spaces(spark):
    expected = {
        "Évry": "evry",
        unicodedata.normalize("NFD", "ÉVRY"): "evry",
        "evry   ": "evry",
        " evry": " evry",
        "evry\t": "evry\t",
        "St-Ouen": "st-ouen",
        "Đà Nẵng": "đa nang",
        "İZMİR": "izmir",
        "ΒΌΛΟΣ": "βολοσ",
        "東京": "東京",
        None: None,
    }
    assert_maps_values(spark, text.folded, expected)


def test_search_term_trims_only_leading_and_trailing_whitespace(spark):
    products = [
        ("Acme", "Fig  soap"),
        (None, "\tsoap "),
        ("", "soap"),
        ("　Acme ", "oil\n"),
        (None, " "),
    ]
    terms = make_df(spark, "brand string, product_name string", products).select(
        text.search_term()
    )
    assert [term for (term,) in collect_rows(terms)] == [
        "Acme Fig  soap",
        "soap",
        "soap",
        "Acme  oil",
        "",
    ]


def test_tokens_are_distinct_alphanumeric_sequences(spark):
    assert_maps_values(
        spark,
        text.tokens,
        {"Rosé, ROSÉ_rose 5ml": ["5ml", "rose", "rosé"], "?!": [], None: None},
    )


def test_email_normalization_ignores_case_and_plus_tags(spark):
    assert_maps_values(
        spark, text.mailbox, {" Al+a+b@X.test ": "al@x.test", "a+b": "a+b", "  ": None}
    )


def test_placeholder_phone_numbers_are_null(spark):
    assert_maps_values(
        spark,
        text.phone_number,
        {"(01) 02-03": "010203", "00 00": None, "n/a": None, "١٢": None, None: None},
    )


def test_strict_date_requires_valid_date_in_exact_format(spark):
    invalid_inputs = [
        "2025-02-29",
        "2026-1-5",
        "2026-01-05 ",
        "2026-01-05\n",
        "0999-12-31",
        "",
        None,
    ]
    valid_cases = {"2024-02-29": date(2024, 2, 29), "1000-01-01": date(1000, 1, 1)}
    assert_maps_values(spark, strict_date, dict.fromkeys(invalid_inputs) | valid_cases)


def test_month_ends_handles_leap_years():
    assert month_ends(2024)[:3] == [
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]


def test_money_sum_is_exact_beyond_double_precision(spark):
    amounts = make_df(
        spark,
        "amount decimal(18,2)",
        [(Decimal("999999999999999.98"),), (Decimal("0.01"),)],
    )
    assert collect_rows(amounts.select(total(cents("amount")))) == [
        (Decimal("999999999999999.99"),)
    ]


def test_segment_lower_bounds_are_inclusive(spark):
    labels = {
        13: "Champions",
        12: "Loyaux",
        10: "Loyaux",
        9: "Potentiels",
        7: "Potentiels",
    }
    labels |= {6: "A risque", 5: "A risque", 4: "Inactifs", None: "Inactifs"}
    assert_maps_values(spark, segment, labels, "int")


def test_segment_sql_function_can_be_replaced_and_used_in_views(spark):
    register_segment_function(spark, "tier")
    register_segment_function(spark, "tier", [("It's gold", 9), ("Rest", None)])
    spark.sql(
        "CREATE OR REPLACE TEMPORARY VIEW tiers AS SELECT tier(9) AS high, tier(NULL) AS unknown"
    )
    assert collect_rows(spark.table("tiers")) == [("It's gold", "Rest")]
