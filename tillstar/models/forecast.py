"""Daily revenue forecast per category, modelled as trend * month factor * weekday factor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.reports.trends import daily_revenue, fill_date_gaps
from tillstar.warehouse.star import StarSnapshot

BASELINE_DAYS = 28

_FITTING_PASSES = 2
# Smooth each seasonal factor towards 1 with this many average days to stabilise sparse categories.
_PRIOR_DAYS = 3


def forecast_revenue(star: StarSnapshot, cut_off_key: int, end_key: int) -> DataFrame:
    """Return forecast, flat baseline and actual revenue after `cut_off_key`, through `end_key`.

    The three components are fitted by backfitting: each in turn, with the other two held fixed.
    All fitting uses windows within a category, so it needs only one shuffle of the daily totals.
    """
    is_training = F.col("date_key") <= cut_off_key
    daily_df = daily_revenue(star)
    known_categories_df = daily_df.join(
        daily_df.filter(is_training), "category_key", "semi"
    )
    series_df = star.calendar.describe(
        fill_date_gaps(known_categories_df, (1, end_key))
    )

    category_window = Window.partitionBy("category_key")
    day = F.col("date_key")
    revenue = F.col("revenue").cast("double")
    first_sale_day = F.min(F.when(is_training & (revenue != 0), day)).over(
        category_window
    )
    recent_revenue = F.when(
        is_training & (day > cut_off_key - BASELINE_DAYS), F.col("revenue")
    )
    fitted_df = series_df.withColumns(
        {
            "observed": F.when(
                is_training & (day >= first_sale_day), F.greatest(revenue, F.lit(0.0))
            ),
            "baseline": F.sum(recent_revenue).over(category_window).cast("double")
            / BASELINE_DAYS,
            "month_factor": F.lit(1.0),
            "weekday_factor": F.lit(1.0),
        }
    ).withColumn("level", F.avg("observed").over(category_window))
    for _ in range(_FITTING_PASSES):
        fitted_df = _fit_trend(fitted_df)
        fitted_df = _fit_factor(fitted_df, "weekday", given="month")
        fitted_df = _fit_factor(fitted_df, "month", given="weekday")

    return fitted_df.filter(~is_training).selectExpr(
        "category_key",
        "calendar_date",
        "revenue AS actual",
        "baseline",
        "trend * month_factor * weekday_factor AS forecast",
    )


def _fit_trend(df: DataFrame) -> DataFrame:
    """Fit a linear trend to the seasonally adjusted observations and clip it at zero."""
    window = Window.partitionBy("category_key")
    day = F.col("date_key").cast("double")
    adjusted = F.try_divide("observed", F.col("month_factor") * F.col("weekday_factor"))
    slope = F.regr_slope(adjusted, day).over(window)
    trend = F.regr_intercept(adjusted, day).over(window) + slope * day
    return df.withColumn("trend", F.greatest(F.coalesce(trend, "level"), F.lit(0.0)))


def _fit_factor(df: DataFrame, period: str, given: str) -> DataFrame:
    """Fit the seasonal factor for `period` as the smoothed ratio of observed to expected revenue.

    Expected revenue is the trend multiplied by the factor of the `given` period.
    """
    window = Window.partitionBy("category_key", period)
    expected = F.when(
        F.isnotnull("observed"), F.col("trend") * F.col(f"{given}_factor")
    )
    prior = _PRIOR_DAYS * F.col("level")
    ratio = F.try_divide(
        F.sum("observed").over(window) + prior, F.sum(expected).over(window) + prior
    )
    return df.withColumn(f"{period}_factor", F.coalesce(ratio, F.lit(1.0)))
