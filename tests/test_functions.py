from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from ledgerloom.functions import numeric, parsing, statistics, text
from tests.building import column, make_df


def apply(spark, expression, values, data_type="string"):
    return column(
        make_df(spark, f"x {data_type}", [(value,) for value in values]).select(
            expression.alias("y")
        ),
        "y",
    )


def assert_maps(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, expression, cases, data_type))) == cases


def test_parse_amount_accepts_only_plain_decimals(spark):
    valid_cases = {
        " 2.5 ": 2.5,
        "+.5": 0.5,
        "-3.": -3.0,
        "0" * 30 + "7": 7.0,
        "9" * 15: 1e15 - 1,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "-",
        "1e3",
        "NaN",
        "Infinity",
        "3,50",
        "1.2.3",
        "2d",
        "\t2",
        "2\n",
        "1" + "0" * 15,
    ]
    assert_maps(
        spark, parsing.parse_amount("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_whole_amount_rejects_nonzero_fraction(spark):
    cases = {
        "2": 2,
        "2.0": 2,
        "-4.": -4,
        ".0": 0,
        "1.5": None,
        "2." + "0" * 30 + "1": None,
    }
    assert_maps(spark, parsing.parse_whole_amount("x"), cases)


def test_date_parsers_require_valid_dates_in_exact_format(spark):
    invalid_inputs = [
        "2023-02-29",
        "2024-1-05",
        "2024-01-05 10:00",
        "0000-01-01",
        "31/12/2023",
        None,
    ]
    assert_maps(
        spark,
        parsing.parse_date("x"),
        {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs),
    )
    assert_maps(
        spark,
        parsing.parse_compact_date("x"),
        {"20240229": date(2024, 2, 29), "20241301": None, "": None},
    )


def test_parse_prefixed_id_skips_any_four_character_prefix(spark):
    cases = {
        "TXN_0042": 42,
        "txn-7": 7,
        "TXN_": None,
        "TXN_R1": None,
        "TXN_-1": None,
        "TXN_" + "1" * 19: None,
    }
    assert_maps(spark, parsing.parse_prefixed_id("x"), cases)


def test_parse_percent_rounds_half_away_from_zero(spark):
    cases = {
        "12.5%": "0.125",
        "100%": "1",
        " 7 ": "0.07",
        "0.005%": "0.0001",
        "-0.005": "-0.0001",
        "%5%": "0.05",
    }
    cases |= {
        "0.004" + "9" * 60: "0",
        "0" * 60 + "1": "0.01",
        "9999999.99": "99999.9999",
    }
    invalid_cases = dict.fromkeys(
        [None, "", "%", "n/a", "1e2", "9999999.995", "9" * 60]
    )
    assert_maps(
        spark,
        parsing.parse_percent("x"),
        {raw: Decimal(expected) for raw, expected in cases.items()} | invalid_cases,
    )


def test_clip_preserves_nulls(spark):
    assert_maps(
        spark, numeric.clip("x", -2, 9), {-3: -2, 4: 4, 12: 9, None: None}, "int"
    )


def test_rounded_percent_rounds_half_to_even(spark):
    pairs = [
        (count, total)
        for count in range(-12, 13)
        for total in (1, 3, 7, 128, 640, 3200, 16000, 80000)
    ]
    df = make_df(spark, "n bigint, total bigint", pairs)
    rates_df = df.select(
        numeric.rounded_percent(col("n"), col("total"), 4).alias("rate")
    )
    assert column(rates_df, "rate") == [
        float(round(Fraction(100 * count, total), 4)) for count, total in pairs
    ]


def test_row_statistics_skip_nulls(spark):
    df = make_df(spark, "a int, b double", [(1, 4.0), (None, 4.0), (None, None)])
    summary_df = df.select(numeric.row_sum(["a", "b"]), numeric.row_mean(["a", "b"]))
    assert list(map(tuple, summary_df.collect())) == [
        (5.0, 2.5),
        (4.0, 4.0),
        (0.0, None),
    ]


def test_argmax_label_returns_first_label_on_ties(spark):
    df = make_df(
        spark,
        "a double, b double, c double",
        [(0.4, 0.4, 0.2), (0.1, None, 0.5), (None, 0.9, 0.1)],
    )
    label_expr = numeric.argmax_label({"A": "a", "B": "b", "C": "c"})
    assert column(df.select(label_expr.alias("label")), "label") == ["A", "C", None]


def test_money_sums_are_exact_in_any_order(spark):
    amounts = [(1e12,), *[(0.1,)] * 1000, (0.002,), (0.003,), (None,), (-1e12,)]
    for n_partitions in (1, 7):
        assert (
            make_df(spark, "x double", amounts)
            .repartition(n_partitions)
            .agg(numeric.money_sum("x"))
            .first()[0]
            == 100.01
        )


@pytest.mark.parametrize(
    "values, expected",
    [([1, 2, 4, 8, 20], 2.6125), ([0.1] * 5, 0.0), ([1, 2, 4], None)],
)
def test_kurtosis_is_bias_corrected(spark, values, expected):
    assert apply(spark, statistics.excess_kurtosis("x"), values, "double") == [
        pytest.approx(expected)
    ]


def test_correlation_with_a_constant_is_null(spark):
    df = make_df(
        spark,
        "x double, y double, z double",
        [(1, 0.1, 6), (2, 0.1, 4), (3, 0.1, 2), (None, 9, 9)],
    )
    assert tuple(
        df.agg(statistics.pearson("x", "y"), statistics.pearson("x", "z")).first()
    ) == (None, -1.0)


def test_p_values_match_the_t_distribution(spark):
    df = make_df(
        spark,
        "r double, n bigint",
        [(0.5, 10), (0.0, 5), (-1.0, 5), (0.001, 10**7), (None, 9), (0.5, 2)],
    )
    p_values = column(
        df.select(statistics.correlation_p_value("r", "n").alias("p")), "p"
    )
    assert p_values == pytest.approx(
        [0.141113, 1.0, 0.0, 0.001565, None, None], abs=1e-6
    )


def test_normalize_whitespace_matches_python_split(spark):
    all_characters = "x".join(chr(code_point) for code_point in range(1, 0x3100))
    assert apply(spark, text.normalize_whitespace(col("x")), [all_characters]) == [
        " ".join(all_characters.split())
    ]


def test_word_count_counts_space_separated_tokens(spark):
    assert_maps(spark, text.word_count("x"), {"": 0, "one": 1, "é \U0001f4c8 three": 3})


def test_count_terms_matches_each_term_literally_and_independently(spark):
    terms = ["aa", "ease", "increase", "a.", "(x)", "é", "\\e", '"']
    passage = 'aaaaa increase, ease a. ab (x) été \\e "'
    assert apply(spark, text.count_terms("x", terms), [passage]) == [
        sum(map(passage.count, terms))
    ]
    assert apply(spark, text.count_terms("x", terms, whole_words=True), [passage]) == [
        6
    ]
    assert apply(spark, text.count_terms("x", []), [passage]) == [0]
