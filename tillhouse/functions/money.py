"""Exact arithmetic on monetary amounts stored as doubles.

Floating-point sums are order-dependent, so the same report could differ by a cent between runs.
These functions treat each double as its printed decimal value, sum exactly, and round once at
the end. Amounts must stay below 1e19; sums ignore NaN and infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, rint, try_divide, when

from tillhouse.functions import ColumnOrName, as_column

_EXACT_DECIMAL_TYPE = "decimal(37,18)"
_FAST_PATH_LIMIT = 1e9


def _to_cents(amount: Column) -> tuple[Column, Column]:
    """Return the amount in rounded cents, and whether it is exact and below the fast-path limit."""
    cents = rint(amount * 100)
    return cents, (F.abs(amount) < _FAST_PATH_LIMIT) & (cents / 100 == amount)


def exact_sum(amount: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Return the unrounded decimal sum of a group or window, or null if all values are null.

    Nearly all amounts are whole cents and are summed as integers. This fast path is five times
    as fast as the high-precision decimal sum used for the remaining amounts.
    """
    amount = as_column(amount)
    cents, is_exact = _to_cents(amount)
    sums = F.sum(when(is_exact, cents.cast("bigint"))), F.sum(
        when(~is_exact, amount.cast(_EXACT_DECIMAL_TYPE))
    )
    cents_sum, fallback_sum = sums if over is None else (agg.over(over) for agg in sums)
    fast_path_sum = (cents_sum.cast("decimal(19,0)") / 100).cast(_EXACT_DECIMAL_TYPE)
    fallback_sum = fallback_sum.cast(_EXACT_DECIMAL_TYPE)
    return coalesce(fast_path_sum + fallback_sum, fast_path_sum, fallback_sum)


def round_money(amount: ColumnOrName) -> Column:
    """Round to two decimal places, with ties away from zero, and return a double."""
    return F.round(amount, 2).cast("double")


def total(amount: ColumnOrName) -> Column:
    """Return the exact sum of a group's amounts, rounded to cents."""
    return round_money(exact_sum(amount))


def mean(amount: ColumnOrName) -> Column:
    """Return the exact mean of a group's non-null amounts, rounded to cents."""
    return average_amount(exact_sum(amount), F.count(amount))


def average_amount(exact_total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an exact sum by a count and round to cents; return null if the count is zero."""
    return round_money(try_divide(exact_total, count))


def times(amount: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Return the exact decimal product of an amount below 1e14 and an integer below 1e13."""
    amount = as_column(amount)
    quantity = as_column(quantity).cast("decimal(13,0)")
    # The amount is limited to precision 24. Doubles have 17 digits, so large ones need less scale.
    high_scale_product = (amount.cast("decimal(24,18)") * quantity).cast(
        _EXACT_DECIMAL_TYPE
    )
    low_scale_product = (amount.cast("decimal(24,10)") * quantity).cast(
        _EXACT_DECIMAL_TYPE
    )
    return when(F.abs(amount) < 1e6, high_scale_product).otherwise(low_scale_product)


def overpayment(
    paid: ColumnOrName, price: ColumnOrName, quantity: ColumnOrName
) -> Column:
    """Return ``paid - price * quantity``, computed exactly and rounded to cents."""
    paid = as_column(paid)
    price = as_column(price)
    quantity = as_column(quantity)
    paid_cents, paid_is_exact = _to_cents(paid)
    price_cents, price_is_exact = _to_cents(price)
    fast_path_diff = (paid_cents - price_cents * quantity) / 100
    fallback_diff = round_money(paid.cast(_EXACT_DECIMAL_TYPE) - times(price, quantity))
    return when(paid_is_exact & price_is_exact, fast_path_diff).otherwise(fallback_diff)
