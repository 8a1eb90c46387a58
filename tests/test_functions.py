"""Tests for column and SQL functions, using synthetic and often deliberately malformed strings."""

from __future__ import annotations

from datetime import date
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, bit_count, bit_or, col, expr

from starreel.functions import sql
from starreel.functions.bitsets import bitset_mask, bitset_word_index
from starreel.functions.dates import (
    calendar_attributes,
    month_index,
    month_start,
    parse_date,
)
from starreel.functions.lists import item_keys
from starreel.functions.numbers import rounded_ratio
from starreel.functions.text import (
    fingerprint,
    fold,
    fold_value,
    default_if_empty,
    strip_leading_commas,
)
from starreel.functions.titles import audience, leading_number, minutes, title_format
from tests.support.tables import collect_rows


def evaluate_expression(spark, expression, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_rows(df, "text", expression))


CASES = {
    fold: {
        "ÉCOLE Ñu": "ecole nu",
        "ЖЁЛТЫЙ": "желтыи",
        "ΟΔΌΣ": "οδοσ",
        "İzmir": "izmir",
        "Zoe\u0308": "zoe",
        "Nguyễn": "nguyen",
        " 星 🎬 ": " 星 🎬 ",
        "": "",
        None: None,
    },
    strip_leading_commas: {
        ", Spain": "Spain",
        "  ,,  Spain, ": "Spain,",
        ", , Spain": ", Spain",
        "\tSpain": "\tSpain",
        " , ": "",
    },
    item_keys: {
        "Spain, FRANCE ,spáin,, Unknown": ["spain", "france"],
        " , ": [],
        "\tChad": ["\tchad"],
        None: None,
    },
    parse_date: {
        "March 4, 2019": date(2019, 3, 4),
        "  mARCH 04, 2019 ": date(2019, 3, 4),
        "February 29, 2020": date(2020, 2, 29),
        "February 29, 2019": None,
        "Mar 4, 2019": None,
        "March 4,2019": None,
        "March 004, 2019": None,
        "March 4, 0000": None,
        "March 4, +12019": None,
        "March 4, 2019\n": None,
        "": None,
        None: None,
    },
    leading_number: {
        "3 Seasons": 3,
        "  007": 7,
        "-5": 0,
        "\t5": 0,
        "": 0,
        "9" * 40: 2**63 - 1,
        None: None,
    },
    minutes: {"95min": 95, " 95 MÍN": 95, "about 95 min": 0, "95": None, None: None},
    title_format: {"MÓVIE": "Movie", "tv show": "TV Show", "Movie ": None, None: None},
    audience: {
        "nc-17": "adult",
        "PG": "teen",
        "TV-Y7": "children",
        "PG ": None,
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    assert (
        evaluate_expression(spark, function("text"), CASES[function]) == CASES[function]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(st.characters(max_codepoint=0x52F)), min_size=50, max_size=100))
def test_fold_is_consistent_across_column_sql_and_python(spark, texts):
    sql.register_functions(spark)
    fold_variants = array(fold("text"), fold(col("text")), expr("fold_text(text)"))
    assert evaluate_expression(spark, fold_variants, texts) == {
        text: [fold_value(text)] * 3 for text in texts
    }


def test_default_if_empty_preserves_whitespace(spark):
    expected = {None: "UR", "": "UR", " ": " ", "PG": "PG"}
    assert (
        evaluate_expression(spark, default_if_empty("text", "UR"), expected) == expected
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a,b", "c"), ("a", "b,c")]
    df = spark.createDataFrame(pairs, "x string, y string")
    assert df.select(fingerprint("x", "y")).distinct().count() == len(pairs)


def test_calendar_attributes_use_full_month_and_day_names(spark):
    date_df = spark.createDataFrame([(date(2020, 9, 30),)], "day date")
    calendar_df = date_df.select(
        *calendar_attributes("day").values(), month_start(month_index("day"))
    )
    assert collect_rows(calendar_df) == [
        (2020, 9, "September", 3, "Wednesday", date(2020, 9, 1))
    ]


def test_ratios_are_rounded_half_up_exactly(spark):
    pairs = [(1, 8), (201, 200), (1, 3), (0, 5), (10**15 - 1, 8 * 10**15), (2**40, 7)]
    df = spark.createDataFrame([*pairs, (1, 0)], "a bigint, b bigint")
    expected = [(floor(Fraction(100 * a, b) + Fraction(1, 2)) / 100,) for a, b in pairs]
    assert collect_rows(df, rounded_ratio(col("a"), col("b"), 2)) == [
        *expected,
        (None,),
    ]


def test_bitsets_count_distinct_ids(spark):
    ids = [-(2**63), -65, -64, -1, 0, 0, 63, 63, 64, 2**63 - 1]
    df = spark.createDataFrame([(n,) for n in ids], "id bigint")
    bit_counts_df = df.groupBy(bitset_word_index("id")).agg(
        bit_count(bit_or(bitset_mask("id"))).alias("ids")
    )
    assert sum(row.ids for row in bit_counts_df.collect()) == len(set(ids))


def test_duration_segments_in_sql(spark):
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {sql.SEGMENT_FUNCTION}(a INT) RETURN 0"
    )
    sql.register_functions(spark)
    expected = [
        ("tv shów", "30 min", "Serie de TV"),
        ("TV Show", None, "Serie de TV"),
        ("Movie", "89 min", "Película Corta (<90 min)"),
        ("Movie", "about 95 min", "Película Corta (<90 min)"),
        ("MOVIE", "90MIN", "Película Estándar (90-120 min)"),
        ("Movie", " 120 min", "Película Estándar (90-120 min)"),
        ("Movie", "121 min", "Película Larga (>120 min)"),
        ("Movie", "9" * 40 + " min", "Película Larga (>120 min)"),
        ("Movie", "95", "Desconocido"),
        ("Movie", None, "Desconocido"),
        ("Movie ", "95 min", "Desconocido"),
        (None, "95 min", "Desconocido"),
    ]
    df = spark.createDataFrame(expected, "tipo string, duration string, label string")
    assert (
        collect_rows(df, "tipo", "duration", sql.duration_segment("tipo", "duration"))
        == expected
    )
