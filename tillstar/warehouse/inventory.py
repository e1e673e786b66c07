"""Month-end inventory snapshots per product. The star schema does not store stock levels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.operators.frames import last_per_key
from tillstar.storage.scratch import materialize
from tillstar.storage.tables import Load, Table

SNAPSHOT_SCHEMA = """product_id bigint, snapshot_date date, row_id bigint, stock bigint,
    price decimal(18,2), stock_value decimal(38,2), age_days int, stock_change bigint"""


class InventorySnapshots:
    """Periodic snapshot table with one row per product for every month since its first record.

    Each snapshot holds the product's latest record as of month end, forward-filled indefinitely.
    The latest month is open and is rewritten on every update. Earlier months are closed and are
    never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark, path, f"{SNAPSHOT_SCHEMA}, received_at timestamp_ntz, open_in string"
        )

    def update(self, products: DataFrame, load: Load) -> None:
        """Update the snapshots through the month of the latest valid row in `products`.

        Only the rows since the last update are needed. Rows received in closed months are ignored.
        """
        stock_records = products.select(
            "product_id", "row_id", "stock", "price", "received_at"
        )
        stored_df = self._current()
        (open_month,) = (
            stored_df.filter("open_in IS NOT NULL").agg(F.max("snapshot_date")).first()
        )
        if open_month is None:
            snapshots = build_month_end_snapshots(stock_records)
        else:
            # Include the last closed month, which is needed to compute stock_change.
            recent_df = stored_df.filter(
                F.col("snapshot_date") >= F.add_months(F.lit(open_month), -1)
            )
            new_df = stock_records.filter(F.last_day("received_at") >= open_month)
            combined_df = new_df.unionByName(recent_df.select(*new_df.columns))
            snapshots = build_month_end_snapshots(combined_df).filter(
                F.col("snapshot_date") >= open_month
            )
        self._table.write(
            snapshots.withColumn("open_in", F.when(F.col("is_last"), load.name)), load
        )

    def read(self) -> DataFrame:
        return self._current().drop("received_at", "open_in")

    def _current(self) -> DataFrame:
        latest_load = list(self._table.loads())[-1:]
        return self._table.read().filter(
            F.isnull("open_in") | F.col("open_in").isin(latest_load)
        )


def build_month_end_snapshots(stock_records: DataFrame) -> DataFrame:
    """Build forward-filled month-end snapshots; `is_last` flags the rows of the latest month.

    Records are first deduplicated by product and month, so each window partition holds at most one
    row per month.
    """
    with_month = stock_records.withColumn(
        "month", F.trunc(F.to_date("received_at"), "month")
    )
    monthly_df = materialize(
        last_per_key(with_month, ["product_id", "month"], "received_at", "row_id")
    )
    last_month = F.lit(monthly_df.agg(F.max("month")).first()[0]).cast("date")
    product_window = Window.partitionBy("product_id").orderBy("month")
    end_month = F.coalesce(
        F.add_months(F.lead("month").over(product_window), -1), last_month
    )
    stock_change = F.col("stock") - F.lag("stock").over(product_window)
    intervals_df = monthly_df.withColumns({"until": end_month, "change": stock_change})
    month_offsets = F.sequence(F.lit(0), F.months_between("until", "month").cast("int"))
    snapshot_date = F.last_day(F.add_months("month", "months_on"))
    return intervals_df.withColumn("months_on", F.explode(month_offsets)).withColumns(
        {
            "snapshot_date": snapshot_date,
            "stock_value": F.col("stock").cast("decimal(19,0)") * F.col("price"),
            "age_days": F.datediff(snapshot_date, F.to_date("received_at")),
            "stock_change": F.when(F.col("months_on") == 0, F.col("change")).otherwise(
                0
            ),
            "is_last": snapshot_date == F.last_day(last_month),
        }
    )
