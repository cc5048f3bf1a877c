import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe.functions import odds, seasons
from matchframe.functions.numbers import gapless_sql, to_number
from matchframe.functions.significance import two_sided_tail_probability


def assert_function_outputs(
    spark, column_fn, cases: dict, input_type: str = "string"
) -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"x {input_type}"
    ).coalesce(1)
    assert dict(input_df.select("x", column_fn(F.col("x"))).collect()) == cases


def test_to_number_parses_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["", ".", "-", "nan", "1e3", "1d", " 1", "1\n", "1.2.3", "٣", None]
    )
    assert_function_outputs(
        spark, to_number, {"+.5": 0.5, "5.": 5.0, "-007": -7.0, **invalid_cases}
    )


def test_converts_american_odds_to_decimal_odds(spark):
    assert_function_outputs(
        spark,
        odds.decimal_odds,
        {150.0: 2.5, -200.0: 1.5, 0.0: None, None: None},
        "double",
    )


def test_extracts_season_from_id(spark):
    cases = {"22021": "2021-22", "0022200445": "2022-23", "0029900001": "1999-00"}
    assert_function_outputs(
        spark, seasons.season_of_id, {**cases, **dict.fromkeys(["2021", "2202x", None])}
    )


def test_parses_spread_quotes(spark):
    cases = {
        "-3½-110,+7-105,PK-110": [-3.5, 7.0, 0.0],
        " +½-105 ,+2-1000": [0.5, 2.0],
        "-,,OFF,n/a,[],1234,3 -110": [],
        None: None,
    }
    assert_function_outputs(spark, odds.spread_quotes, cases)


def test_extreme_quote_is_negative_only_if_all_quotes_are_negative(spark):
    cases = {"-150,-,-170": -170.0, "-110,+105": 110.0, "-,-,0": None}
    assert_function_outputs(
        spark, lambda text: odds.extreme_quote(odds.moneyline_quotes(text)), cases
    )
    cases = {"-3½-110,-4-110": -4.0, "-1-110,PK-110": 1.0}
    assert_function_outputs(
        spark, lambda text: odds.extreme_quote(odds.spread_quotes(text)), cases
    )


def test_extracts_alternating_away_and_home_cells(spark):
    assert_function_outputs(
        spark,
        lambda text: odds.extract_side_cells(text, "away"),
        {"25\n30\n-\n22": "25,-", "\n\n": ","},
    )
    assert_function_outputs(
        spark,
        lambda text: odds.extract_side_cells(text, "home"),
        {"1\n2\n3": "2", "1": "", None: None},
    )


def test_season_labels(spark):
    cases = {"1999": "1999-00", "2021": "2021-22", "2021-22": "2021-22", "21": "21"}
    assert_function_outputs(spark, seasons.as_season_label, cases)
    cases = {date(2024, 7, 31): "2023-24", date(2024, 8, 1): "2024-25"}
    assert_function_outputs(spark, seasons.season_of, cases, "date")


def test_gapless_sql_rejects_null_arrays_and_null_elements(spark):
    arrays = ["array(1D, 2D)", "array(1D, NULL)", "CAST(NULL AS array<double>)"]
    assert spark.range(1).selectExpr(*map(gapless_sql, arrays)).first() == (
        True,
        False,
        False,
    )


@pytest.mark.parametrize("t", [0.0, 0.3, -1.96, 7.0, 1e4])
def test_t_distribution_p_values_match_closed_forms(t):
    expected = [
        1 - 2 / math.pi * math.atan(abs(t)),
        1 - abs(t) / math.sqrt(2 + t * t),
        math.erfc(abs(t) / math.sqrt(2)),
    ]
    p_values = two_sided_tail_probability(np.full(3, t), np.array([1.0, 2.0, 1e14]))
    np.testing.assert_allclose(p_values, expected, atol=1e-12)


def test_t_distribution_p_value_edge_cases():
    p_values = two_sided_tail_probability(
        np.array([np.inf, np.nan, 1.0]), np.array([5.0, 5.0, 0.0])
    )
    np.testing.assert_array_equal(p_values, [0, np.nan, np.nan])
