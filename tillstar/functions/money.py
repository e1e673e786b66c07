"""Exact decimal arithmetic on monetary amounts, with no floating-point conversions."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.parsing import AMOUNT_TYPE

TOTAL_TYPE = "decimal(22,2)"

# Exclusive upper bounds of the storage types decimal(10,2), decimal(12,2) and int.
PRICE_LIMIT = 10**8
LINE_TOTAL_LIMIT = 10**10
QUANTITY_LIMIT = 2**31


def unit_price(line_total: Column, quantity: Column) -> Column:
    """Return the line total per unit, rounded half up to cents, or 0 if quantity is 0 or null."""
    half_cents = F.call_function("div", (line_total * 200).cast("bigint"), quantity)
    return (F.when(quantity != 0, half_cents).otherwise(0) * Decimal("0.005")).cast(
        AMOUNT_TYPE
    )


def as_total(amount: Column | str) -> Column:
    """Cast an amount to the type used for all reported totals, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 for empty input."""
    return as_total(F.sum(amount))


def sum_stored_amount(column: str) -> Column:
    """Sum a stored price or line total, nearly twice as fast as `total` on a full fact table scan.

    Spark would sum these as BigDecimal values. When summed separately, the integer and fractional
    parts each fit in 64 bits for any total below 9 * 10^18.
    """
    cents = f"CAST({column} - CAST(bigint({column}) AS decimal(12,2)) AS decimal(8,2))"
    return as_total(F.expr(f"sum(bigint({column})) + sum({cents})"))


def truncated_mean(amount_sum: Column, count: Column) -> Column:
    """Return the mean truncated toward zero at six decimals (`avg` rounds); 0 for empty input."""
    millionths = F.call_function(
        "div", as_total(amount_sum) * 10**6, F.greatest(count, F.lit(1))
    )
    return (millionths * Decimal("0.000001")).cast("decimal(18,6)")
