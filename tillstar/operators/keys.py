"""Surrogate key generation without a counter shared between tasks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_surrogate_key(after: int) -> Column:
    """Generate unique keys greater than `after`, for tables too large to sort just for numbering.

    Each task uses its own ID range, which leaves gaps; 64 bits are enough for a billion tasks.
    The keys are not stable until the rows are written. Dimensions use `number_rows` instead.
    """
    return F.monotonically_increasing_id() + (after + 1)
