from __future__ import annotations

import datetime as dt
import hashlib
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, when
from support import arrow_table, settings_of

from tillhouse.functions import conversions, dates, keys, money
from tillhouse.functions.statistics import correlation


def evaluate(spark, expression, dtype: str, values) -> list:
    """Evaluate the expression with ``values`` as column ``x`` and collect the results."""
    df = spark.createDataFrame(
        arrow_table({"x": dtype}, [{"x": value} for value in values])
    )
    return df.select(expression).toArrow().column(0).to_pylist()


def round_to_cents(amount: Decimal) -> float:
    return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


CONVERSIONS = {
    "int": {
        **dict.fromkeys(["12", " 12 ", "12.7", "12.", "+012"], 12),
        **{"-12.7": -12, ".5": 0, "-2147483648": -(2**31)},
        **dict.fromkeys(
            ["1e3", "abc", "", " ", ".", "-", "3000000000", "1,200", "12\n", None]
        ),
    },
    "bigint": {"3000000000.9": 3_000_000_000, "9223372036854775808": None},
    "double": {
        **{" 1.5 ": 1.5, "15.26e0": 15.26, "-.5E1": -5.0, "3.": 3.0},
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999", "1d", "0x1p3", "12,50", "$19.99", "1.2.3"]
        ),
    },
    "date": {
        **dict.fromkeys(["1/2/2021", "01/02/2021"], dt.date(2021, 1, 2)),
        **dict.fromkeys(
            [
                "2/30/2021",
                "13/1/2021",
                "2021-01-02",
                "1/2/21",
                " 1/2/2021",
                "1/2/2021 x",
            ]
        ),
        **dict.fromkeys(["1/2/0000", "1/2/+12345"]),
        "12/31/1994": dt.date(1994, 12, 31),
    },
}


@pytest.mark.parametrize("kind", CONVERSIONS)
@pytest.mark.parametrize(
    "session",
    [
        {
            "spark.sql.ansi.enabled": "true",
            "spark.sql.legacy.timeParserPolicy": "EXCEPTION",
        },
        # Pacific/Kiritimati skipped 1994-12-31.
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    ],
)
def test_string_conversion_is_independent_of_session_config(spark, kind, session):
    cases = CONVERSIONS[kind]
    with settings_of(spark, session):
        converted = evaluate(spark, conversions.convert("x", kind), "string", cases)
    assert dict(zip(cases, converted)) == cases


def test_to_date_supports_custom_format(spark):
    parsed = evaluate(
        spark, conversions.to_date("x", "dd.MM.yyyy"), "string", ["02.01.2021", "x"]
    )
    assert parsed == [dt.date(2021, 1, 2), None]


amounts = st.one_of(
    st.integers(-(10**13), 10**13).map(lambda thousandths: thousandths / 1000),
    st.sampled_from([1.005, 2.675, -0.005, 0.1 + 0.2, 1e9, 1e15, None]),
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(amounts, min_size=1, max_size=12))
def test_sums_and_means_are_exact(spark, values):
    exact = [Decimal(repr(value)) for value in values if value is not None]
    with localcontext() as context:
        context.prec = 80
        expected = (
            [round_to_cents(sum(exact)), round_to_cents(sum(exact) / len(exact))]
            if exact
            else [None, None]
        )
    assert evaluate(
        spark, array(money.total("x"), money.mean("x")), "double", values
    ) == [expected]


def test_sum_is_rounded_only_after_aggregation(spark):
    assert evaluate(spark, money.total("x"), "double", [0.004, 0.004]) == [0.01]


def test_overpayment_is_exact(spark):
    overpayment = money.overpayment(lit(3.0), "x", lit(3))
    assert evaluate(spark, overpayment, "double", [1.0, 0.1, 1.005, 2e9, None]) == [
        *(0.0, 2.7, -0.02, -5999999997.0, None)
    ]


def test_surrogate_key_skips_nulls_but_not_empty_strings(spark):
    key = keys.surrogate_key(lit("é"), "x", lit("b"))
    assert evaluate(spark, key, "string", [None, ""]) == [
        sha256("é||b"),
        sha256("é||||b"),
    ]
    assert evaluate(spark, keys.surrogate_key("x"), "string", [None]) == [sha256("")]


def test_canonical_key_normalizes_strings_and_preserves_field_positions(spark):
    key = keys.canonical_key("x", lit(None).cast("string"))
    assert set(evaluate(spark, key, "string", [" É", "é ", "é"])) == {sha256("2:é0:")}


def test_calendar_functions(spark):
    sunday = [dt.date(2023, 12, 31)]
    assert evaluate(spark, dates.date_key("x"), "date", [*sunday, None]) == [
        20231231,
        None,
    ]
    assert evaluate(spark, dates.week_start("x"), "date", sunday) == [
        dt.date(2023, 12, 25)
    ]
    month_start = dates.month_start(dates.month_number("x"))
    assert evaluate(spark, month_start, "date", sunday) == [dt.date(2023, 12, 1)]


def test_utc_date_ignores_the_session_time_zone(spark):
    timestamps = [
        dt.datetime(year, 12, 31, 23, 59, tzinfo=dt.timezone.utc)
        for year in (1960, 2024)
    ]
    with settings_of(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        utc_dates = evaluate(spark, dates.utc_date("x"), "timestamp", timestamps)
    assert utc_dates == [timestamp.date() for timestamp in timestamps]


def test_correlation_is_zero_where_undefined(spark):
    df = spark.range(0, 1000, numPartitions=7)
    constant_corr = correlation(lit(4.1), "id")
    single_pair_corr = correlation(when(col("id") == 5, col("id")), "id")
    negative_corr = correlation(-col("id"), "id")
    assert df.agg(constant_corr, single_pair_corr, negative_corr).first() == (
        0.0,
        0.0,
        pytest.approx(-1.0),
    )
