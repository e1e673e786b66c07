"""Parse numbers and dates from raw strings. Unparseable values become null.

Spark's casts are too lenient for a warehouse: they accept `1e3` as an amount and `2026-09` as a
date. Each cast is therefore guarded by a strict format check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"

_INTEGER_PATTERN = r"\A\s*+[+-]?\d++(?:\.0++)?\s*+\z"
_AMOUNT_PATTERN = r"\A\s*+[+-]?\d++(?:\.\d++)?\s*+\z"
_ISO_DATE_PATTERN = r"\A\s*+(?!0000)\d{4}-\d\d-\d\d\s*+\z"
_COMPACT_DATE_PATTERN = r"\A\s*+(?!0000)(\d{4})(\d\d)(\d\d)\s*+\z"
_MONTH_FIRST_DATE_PATTERN = r"\A\s*+(\d\d?)/(\d\d?)/(?!0000)(\d{4})\s*+\z"


def read_integer(text: Column) -> Column:
    """Parse a 64-bit integer in a format such as `7`, `+7`, `007` or `7.0`."""
    number = text.try_cast("bigint")
    # Fast path: nearly all values are in canonical form, which is far cheaper to check than a regex.
    is_canonical = (
        text.between("0", ":") & ~text.contains(".") & (number.cast("string") == text)
    )
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(is_canonical, number).when(text.rlike(_INTEGER_PATTERN), integer_part)


def read_amount(text: Column) -> Column:
    """Parse a plain decimal number, rounding exactly to cents (half away from zero)."""
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))


def read_date(text: Column) -> Column:
    """Parse a valid date in `yyyy-MM-dd`, `yyyyMMdd` or `M/d/yyyy` format."""
    return (
        F.when(text.rlike(_ISO_DATE_PATTERN), text)
        .when(
            text.rlike(_COMPACT_DATE_PATTERN),
            F.regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3"),
        )
        .when(
            text.rlike(_MONTH_FIRST_DATE_PATTERN),
            F.regexp_replace(text, _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2"),
        )
        .try_cast("date")
    )
