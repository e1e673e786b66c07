"""Column expressions and naming helpers shared by the corpus operators."""

import string
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # `lower` is many times faster than `translate` and is equivalent for pure ASCII text.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Generate temporary column names that do not collide with the columns of `df`."""
    existing_names = {name.lower() for name in df.columns}
    candidates = (
        [f"_{base_name}_{suffix}" for base_name in base_names] for suffix in count()
    )
    return next(names for names in candidates if existing_names.isdisjoint(names))
