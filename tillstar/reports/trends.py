"""Revenue trends. Window partitions hold one category's dates, so the calendar caps their size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import as_total, sum_stored_amount, total
from tillstar.storage.scratch import materialize
from tillstar.warehouse.star import StarSnapshot


def daily_revenue(star: StarSnapshot) -> DataFrame:
    """Aggregate `revenue` per `category_key` and `date_key` in a single scan of the fact table."""
    facts_df = star.facts.filter(star.calendar.covers(F.col("date_key")))
    grouped = facts_df.groupBy("category_key", "date_key")
    return materialize(grouped.agg(sum_stored_amount("line_total").alias("revenue")))


def fill_date_gaps(
    daily_df: DataFrame, key_range: tuple[int, int] | None = None
) -> DataFrame:
    """Zero-fill each category's missing dates in `key_range` (default: min to max `date_key`)."""
    start_key, end_key = (
        key_range or daily_df.agg(F.min("date_key"), F.max("date_key")).first()
    )
    if start_key is None:
        return daily_df
    date_keys = F.explode(F.sequence(F.lit(start_key), F.lit(end_key))).alias(
        "date_key"
    )
    date_spine_df = (
        daily_df.select("category_key").distinct().select("category_key", date_keys)
    )
    filled_df = date_spine_df.join(daily_df, ["category_key", "date_key"], "left")
    return filled_df.withColumn("revenue", as_total("revenue"))


def compute_moving_averages(star: StarSnapshot) -> DataFrame:
    """Compute 7- and 28-day means from the exact running total, so rounding cannot accumulate."""
    window = Window.partitionBy("category_key").orderBy("date_key")
    running_total = F.col("running_revenue")
    day_number = F.row_number().over(window)
    moving_avgs = []
    for window_days in (7, 28):
        rolling_sum = running_total - F.lag(running_total, window_days, 0).over(window)
        moving_avg = rolling_sum.cast("double") / F.least(
            day_number, F.lit(window_days)
        )
        moving_avgs.append(moving_avg.alias(f"mean_{window_days}d"))
    daily_df = fill_date_gaps(daily_revenue(star)).withColumn(
        "running_revenue", as_total(F.sum("revenue").over(window))
    )
    calendar_date = star.calendar.day_of(F.col("date_key")).alias("calendar_date")
    return daily_df.select(
        "category_key", calendar_date, "revenue", *moving_avgs, running_total
    )


def compute_monthly_growth(star: StarSnapshot) -> DataFrame:
    """Compute monthly growth, filling empty months so fixed lags reach the prior month and year."""
    categories_df = star.categories.select("category_key", "category_name")
    daily_df = fill_date_gaps(
        daily_revenue(star).join(categories_df, "category_key", "semi")
    )
    monthly_df = (
        star.calendar.describe(daily_df.join(categories_df, "category_key"))
        .groupBy("category_name", "year", "month")
        .agg(total("revenue").alias("revenue"))
    )
    category_window = Window.partitionBy("category_name").orderBy("year", "month")
    ytd_window = Window.partitionBy("category_name", "year").orderBy("month")
    prior_year_revenue = F.lag("revenue", 12).over(category_window)
    yoy_growth = (F.col("revenue") - prior_year_revenue).cast(
        "double"
    ) / prior_year_revenue.cast("double")
    return monthly_df.withColumns(
        {
            "previous_month_revenue": F.lag("revenue").over(category_window),
            "previous_year_revenue": prior_year_revenue,
            "yoy_growth": F.when(prior_year_revenue > 0, yoy_growth),
            "ytd_revenue": as_total(F.sum("revenue").over(ytd_window)),
        }
    )


def compute_seasonality(star: StarSnapshot) -> DataFrame:
    """Compute a seasonal index from daily means, so month length and frequency do not bias it."""
    monthly_df = (
        star.calendar.describe(fill_date_gaps(daily_revenue(star)))
        .groupBy("category_key", "month")
        .agg(F.count("*").cast("int").alias("days"), total("revenue").alias("revenue"))
    )
    window = Window.partitionBy("category_key")
    overall_daily_avg = F.sum("revenue").over(window).cast("double") / F.sum(
        "days"
    ).over(window)
    month_daily_avg = F.col("revenue").cast("double") / F.col("days")
    return monthly_df.withColumn(
        "seasonal_index",
        F.when(overall_daily_avg > 0, month_daily_avg / overall_daily_avg),
    )
