"""Dashboard panels and other standard sales reports. Each order line counts as one sale."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import sum_stored_amount, total, truncated_mean
from tillstar.functions.text import fold
from tillstar.operators.frames import union_all
from tillstar.storage.scratch import materialize
from tillstar.warehouse.star import StarSnapshot

# Dashboard labels for the two day types.
WEEKEND = "Fin de Semana"
WORKING_DAY = "Día Laboral"

TOP_N = 10

_DIMENSION_KEYS = ("date_key", "category_key", "customer_key", "product_key")
_KPI_COLUMNS = (
    "line_count",
    "customers",
    "products",
    "units",
    "revenue",
    "avg_line_total",
)


class SalesReports:
    """Sales reports over one snapshot of the star schema.

    Facts are pre-aggregated by dimension key before any join. This avoids shuffling raw fact rows
    and prevents skew from customers or products with very many sales.
    """

    def __init__(self, star: StarSnapshot, single_scan: bool = False):
        """If `single_scan` is set, eagerly aggregate the facts in one scan shared by all reports."""
        self._star = star
        self._totals = None
        if single_scan:
            grouped = star.facts.groupingSets(
                [[key] for key in _DIMENSION_KEYS], *_DIMENSION_KEYS
            )
            self._totals = materialize(grouped.agg(*_fact_aggregates()))

    def summary(self) -> DataFrame:
        """Return the overall KPIs as a single row, even if the fact table is empty."""
        customer_totals_df = self._by("customer_key").agg(
            F.count("*").alias("customers"), *_rollup_aggregates()
        )
        product_count_df = self._by("product_key").agg(F.count("*").alias("products"))
        summary_df = union_all([customer_totals_df, product_count_df]).agg(
            F.sum("customers").alias("customers"),
            F.sum("products").alias("products"),
            *_report_metrics(),
        )
        return summary_df.select(
            "line_count", "customers", "products", "revenue", "avg_line_total", "units"
        )

    def months(self) -> DataFrame:
        months_df = self._by_calendar("year", "month", "month_name")
        labelled_df = months_df.withColumn(
            "period", F.concat_ws(" ", "month_name", "year")
        )
        return labelled_df.orderBy("year", "month")

    def quarters(self) -> DataFrame:
        quarters_df = self._by_calendar("year", "quarter")
        labelled_df = quarters_df.withColumn(
            "period", F.format_string("Q%d %d", "quarter", "year")
        )
        return labelled_df.orderBy("year", "quarter")

    def day_types(self) -> DataFrame:
        label = F.when(F.col("is_weekend"), WEEKEND).otherwise(WORKING_DAY)
        return self._by_calendar("is_weekend").withColumn("day_type", label)

    def categories(self) -> DataFrame:
        """Return every category that has sales, ranked by revenue."""
        joined_df = self._by("category_key").join(self._star.categories, "category_key")
        totals_df = joined_df.groupBy("category_name").agg(*_report_metrics())
        return _add_rank(totals_df, [F.desc("revenue"), "category_name"])

    def top_customers(
        self, group_cols: Sequence[str] = ("full_name", "country"), top_n: int = TOP_N
    ) -> DataFrame:
        """Return the top customers by revenue, combining those that match on all `group_cols`."""
        return self._top(
            self._star.customers, "customer_key", group_cols, "revenue", top_n
        )

    def top_products(
        self,
        group_cols: Sequence[str] = ("product_name", "category"),
        top_n: int = TOP_N,
    ) -> DataFrame:
        """Return the top products by units sold, combining those that match on all `group_cols`."""
        return self._top(self._star.products, "product_key", group_cols, "units", top_n)

    def panels(self) -> DataFrame:
        """Union the seven dashboard panels into one DataFrame, each with the metrics it displays."""
        line_metrics = ("line_count", "revenue")
        unit_metrics = ("units", "revenue")
        category_metrics = (*line_metrics, "avg_line_total")
        summary_df = self.summary().withColumns(
            {"name": F.lit("total"), "rank_no": F.lit(1)}
        )
        months_df = _add_rank(self.months(), ["year", "month"])
        quarters_df = _add_rank(self.quarters(), ["year", "quarter"])
        day_types_df = _add_rank(self.day_types(), ["day_type"])
        panels = [
            _build_panel("kpi_summary", summary_df, _KPI_COLUMNS, "name"),
            _build_panel("sales_by_month", months_df, line_metrics, "period"),
            _build_panel(
                "sales_by_category",
                self.categories(),
                category_metrics,
                "category_name",
            ),
            _build_panel(
                "top_customers",
                self.top_customers(),
                line_metrics,
                "full_name",
                "country",
            ),
            _build_panel("sales_by_quarter", quarters_df, line_metrics, "period"),
            _build_panel(
                "top_products",
                self.top_products(),
                unit_metrics,
                "product_name",
                "category",
            ),
            _build_panel("sales_by_day_type", day_types_df, line_metrics, "day_type"),
        ]
        return union_all(panels)

    def _by(self, key: str) -> DataFrame:
        if self._totals is None:
            return self._star.facts.groupBy(key).agg(*_fact_aggregates())
        return self._totals.filter(F.isnotnull(key)).drop(
            *(set(_DIMENSION_KEYS) - {key})
        )

    def _by_calendar(self, *attributes: str) -> DataFrame:
        calendar = self._star.calendar
        # There is at most one row per calendar day, so one partition is enough to group and sort.
        daily_df = (
            self._by("date_key")
            .filter(calendar.covers(F.col("date_key")))
            .repartition(1)
        )
        return calendar.describe(daily_df).groupBy(*attributes).agg(*_report_metrics())

    def _top(
        self,
        dim_df: DataFrame,
        key: str,
        group_cols: Sequence[str],
        measure: str,
        top_n: int,
    ) -> DataFrame:
        """Return the top groups. Strings group and sort normalized, and display their minimum value."""
        string_cols = {name for name, dtype in dim_df.dtypes if dtype == "string"}
        group_keys = {
            f"by_{name}": fold(name) if name in string_cols else F.col(name)
            for name in group_cols
        }
        joined_df = (
            self._by(key)
            .join(dim_df.select(key, *group_cols), key)
            .withColumns(group_keys)
        )
        totals_df = joined_df.groupBy(*group_keys).agg(
            *(F.min(name).alias(name) for name in group_cols), *_rollup_aggregates()
        )
        order_by = [F.desc(measure), *group_keys]
        return _add_rank(totals_df.orderBy(*order_by).limit(top_n), order_by).drop(
            *group_keys
        )


@cache
def _fact_aggregates() -> tuple[Column, ...]:
    return (
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        sum_stored_amount("line_total").alias("revenue"),
        sum_stored_amount("unit_price").alias("price_sum"),
    )


@cache
def _rollup_aggregates() -> tuple[Column, ...]:
    """Return expressions that roll up the output of `_fact_aggregates` to a coarser grain."""
    counts = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("line_count", "units")
    )
    return (*counts, *(total(name).alias(name) for name in ("revenue", "price_sum")))


@cache
def _report_metrics() -> tuple[Column, ...]:
    """Return `_rollup_aggregates` plus the averages derived from them."""
    line_count = F.sum("line_count")
    return (
        *_rollup_aggregates(),
        truncated_mean(F.sum("revenue"), line_count).alias("avg_line_total"),
        truncated_mean(F.sum("price_sum"), line_count).alias("avg_unit_price"),
    )


def _add_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `rank_no` to a final report, which is small enough for an unpartitioned window."""
    ranked_df = df.withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))
    return ranked_df.orderBy("rank_no")


def _build_panel(
    name: str,
    report_df: DataFrame,
    metric_cols: Sequence[str],
    label_col: str,
    detail_expr: str = "NULL",
) -> DataFrame:
    return report_df.selectExpr(
        f"'{name}' AS panel",
        "rank_no AS row_no",
        f"{label_col} AS label",
        f"string({detail_expr}) AS detail",
        *metric_cols,
    )
