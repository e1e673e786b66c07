"""The warehouse date dimension. Date keys are consecutive, so date lookups need no join."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUNDAY, SATURDAY = 1, 7


def week_of_year(day: Column) -> Column:
    """Return the week number (1 to 54). Weeks start on Sunday and week 1 contains 1 January."""
    first_week_offset = F.dayofweek(F.trunc(day, "year")) - SUNDAY
    return F.ceil((F.dayofyear(day) + first_week_offset) / 7).cast("int")


def seconds_since_year_one(moment: Column | str) -> Column:
    """Return the exact wall-clock seconds from 0001-01-01 to a `timestamp_ntz` value.

    Spark's `timestampdiff` and casts would apply the session time zone, including daylight saving.
    """
    epoch = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return F.try_subtract(moment, epoch).cast("decimal(18,6)")


@dataclass(frozen=True)
class Calendar:
    """The valid date range for sales. Keys are relative to `first_day`, so it must not change."""

    first_day: date = date(2023, 1, 1)
    last_day: date = date(2026, 12, 31)

    def key(self, day: date) -> int:
        return (day - self.first_day).days + 1

    def key_of(self, day: Column) -> Column:
        return F.datediff(day, F.lit(self.first_day)) + 1

    def day_of(self, date_key: Column) -> Column:
        return F.date_add(F.lit(self.first_day), date_key - 1)

    def covers(self, date_key: Column) -> Column:
        return date_key.between(1, self.key(self.last_day))

    def describe(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `date_key` is in range and add the date attribute columns."""
        return df.filter(self.covers(F.col("date_key"))).withColumns(self._attributes)

    def annotate(self, df: DataFrame) -> DataFrame:
        """Add the date attribute columns, keeping out-of-range rows with null attributes."""
        in_range = self.covers(F.col("date_key"))
        attributes = self._attributes.items()
        return df.withColumns(
            {name: F.when(in_range, value) for name, value in attributes}
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension, with one row per day."""
        keys_df = spark.range(1, self.key(self.last_day) + 1, numPartitions=1)
        return self.describe(keys_df.select(F.col("id").cast("int").alias("date_key")))

    @cached_property
    def _attributes(self) -> dict[str, Column]:
        day = self.day_of(F.col("date_key"))
        return {
            "calendar_date": day,
            "year": F.year(day),
            "quarter": F.quarter(day),
            "month": F.month(day),
            "month_name": F.date_format(day, "MMMM"),
            "day": F.dayofmonth(day),
            "weekday": F.dayofweek(day),
            "weekday_name": F.date_format(day, "EEEE"),
            "week": week_of_year(day),
            "is_weekend": F.dayofweek(day).isin(SATURDAY, SUNDAY),
        }


DEFAULT_CALENDAR = Calendar()
