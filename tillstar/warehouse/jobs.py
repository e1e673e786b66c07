"""Load and maintenance jobs for the star schema, run on a copy of a data directory's tables.

The copy is stored at `target`, or in scratch space by default. Rerunning a job with the same
`target` resumes from its previous output.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.datasets import SCHEMAS, read_table, table_path
from tillstar.functions.money import TOTAL_TYPE, sum_stored_amount
from tillstar.normalized.offers import accepted_lines
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import first_per_key, local_frame, union_all
from tillstar.operators.joins import prune_by_keys
from tillstar.quality.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    Feed,
    read_feeds,
    filter_stageable_rows,
    filter_valid_rows,
    validate_feeds,
    materialize_feeds,
)
from tillstar.staging.batches import BatchStore
from tillstar.staging.corrections import FIX_OUTCOMES
from tillstar.storage import files
from tillstar.storage.scratch import new_scratch_path
from tillstar.storage.tables import Load, SnapshotTable, Table, publish
from tillstar.warehouse import changes, integrity, loader, maintenance
from tillstar.warehouse.contents import compute_monthly_totals, compute_star_stats
from tillstar.warehouse.dimensions import (
    CUSTOMER,
    PRODUCT,
    Dimension,
    insert_categories,
)
from tillstar.warehouse.facts import append_facts, append_rejects, with_source_ids
from tillstar.warehouse.inventory import InventorySnapshots
from tillstar.warehouse.loader import DataError, LoadStep, load_pending
from tillstar.warehouse.mart import YearMonths, SalesMart
from tillstar.warehouse.people import MergedCustomers
from tillstar.warehouse.star import Warehouse, highest_keys, read_star

log = logging.getLogger(__name__)

_RUN_SCHEMA = f"""committed boolean, categories bigint, customers bigint, products bigint,
    facts bigint, revenue {TOTAL_TYPE}, unit_price_sum {TOTAL_TYPE}"""


def dim_date(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Populate the date dimension and return each day with its fact count to expose gaps."""
    warehouse = _init_warehouse(spark, data_dir, target)
    warehouse.fill_calendar()
    counts = (
        warehouse.facts.read().groupBy("date_key").agg(F.count("*").alias("line_count"))
    )
    return (
        warehouse.dates.read()
        .join(counts, "date_key", "left")
        .fillna({"line_count": 0})
    )


def dim_category(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new categories from the product feed and return the inserted rows."""
    warehouse = _init_warehouse(spark, data_dir, target)
    load = Load()
    table = warehouse.categories
    max_keys = warehouse.highest_copied_keys()
    insert_categories(_staged(spark, data_dir, PRODUCTS), table, load, max_keys)
    return table.read_loads([load.name]).select(
        "category_name", "category_key", "description"
    )


def dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert and return the first version of each new customer; quarantine other versions."""
    warehouse = _init_warehouse(spark, data_dir, target)
    inserted = _insert_dimension_rows(
        CUSTOMER, _staged(spark, data_dir, CUSTOMERS), warehouse.customers, warehouse
    )
    return inserted.select(
        "customer_id", "customer_key", *CUSTOMER.attributes, "active"
    )


def dim_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert and return the first version of each new product; quarantine other versions."""
    warehouse = _init_warehouse(spark, data_dir, target)
    inserted = _insert_dimension_rows(
        PRODUCT, _staged(spark, data_dir, PRODUCTS), warehouse.products, warehouse
    )
    return inserted.select("product_id", "product_key", *PRODUCT.attributes, "status")


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new customer and product IDs that arrive with conflicting attributes."""
    return union_all(
        dimension.conflicts(staged, existing)
        .withColumnRenamed(dimension.id, "source_id")
        .select(F.lit(dimension.entity).alias("entity"), "*")
        for dimension, staged, existing in _read_dimension_inputs(spark, data_dir)
    )


def fact_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load dimensions, then facts, for all batches in one run and return the inserted facts."""
    warehouse = _init_warehouse(spark, data_dir, target)
    run = Load()
    append_facts(warehouse, _match_all_lines(warehouse, data_dir, run), run)
    return with_source_ids(warehouse, warehouse.facts.read_loads([run.name])).select(
        "line_row_id",
        "order_row_id",
        "fact_key",
        "order_id",
        "customer_id",
        "product_id",
        "date_key",
        "category",
        "quantity",
        "unit_price",
        "line_total",
        "order_status",
    )


def fact_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the order lines that `fact_sales` rejects, with reason and amount."""
    warehouse = _init_warehouse(spark, data_dir, target)
    run = Load()
    append_rejects(warehouse, _match_all_lines(warehouse, data_dir, run), run)
    return warehouse.fact_rejects.read_loads([run.name]).drop("batch_id", "loaded_at")


def load_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate, stage and load all feeds in one run; return totals by month and category."""
    warehouse = _init_warehouse(spark, data_dir, target)
    valid, invalid = validate_feeds(read_feeds(spark, data_dir))
    loader.load_delivery(warehouse, valid, Load(), invalid)
    return compute_monthly_totals(warehouse.star())


def incremental_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage and load incrementally, processing each batch once; return the inserted facts."""
    warehouse = _init_warehouse(spark, data_dir, target)
    loader.load_batches(warehouse, read_feeds(spark, data_dir))
    return with_source_ids(warehouse, warehouse.facts.read_loads()).select(
        "line_row_id",
        "order_row_id",
        "batch_id",
        "order_id",
        "customer_id",
        "product_id",
        "date_key",
        "quantity",
        "line_total",
    )


def load_warehouse_all_or_nothing(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each batch in strict mode; return each run's outcome and the resulting table stats.

    A run with a data error loads nothing, and its rows stay pending until they are corrected. The
    offending rows are written to the star schema's quarantine table.
    """
    warehouse = _init_warehouse(spark, data_dir, target)
    outcomes, stats = [], None
    for batch_id in BatchStore(
        warehouse.staging, read_feeds(spark, data_dir)
    ).stage_in_turn():
        committed = _try_strict_run(partial(load_pending, warehouse, strict=True))
        stats = _collect_star_stats(warehouse) if committed or stats is None else stats
        outcomes.append((batch_id, committed, *stats))
    return local_frame(spark, outcomes, f"batch_id int, {_RUN_SCHEMA}").drop(
        "unit_price_sum"
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Unblock strict loading by applying manual corrections instead of skipping bad rows.

    After all batches are staged, each round of corrections is applied and all pending rows are
    retried in one strict run. Returns one row per round with its fix counts by outcome, whether
    the run committed, and the resulting table stats.
    """
    warehouse = _init_warehouse(spark, data_dir, target)
    blocked = False
    for _ in BatchStore(warehouse.staging, read_feeds(spark, data_dir)).stage_in_turn():
        # Skip runs after a failure: the bad rows are still pending and would fail them too.
        blocked = blocked or not _try_strict_run(
            partial(load_pending, warehouse, strict=True)
        )

    fixes = {
        feed.entity: read_table(spark, data_dir, f"fix_{feed.entity}") for feed in FEEDS
    }
    rounds = union_all(df.select("round_no") for df in fixes.values()).distinct()
    outcomes, stats = [], None
    for (round_no,) in sorted(rounds.collect()):
        round_fixes = {
            entity: df.filter(F.col("round_no") == round_no)
            for entity, df in fixes.items()
        }
        delivery = Load(f"fixes-{round_no}")
        committed = _try_strict_run(
            partial(loader.load_corrections, warehouse, round_fixes, delivery)
        )
        stats = _collect_star_stats(warehouse) if committed or stats is None else stats
        fix_log = warehouse.staging.fixes.read_loads([delivery.name])
        counts = fix_log.agg(
            *(F.count_if(F.col("outcome") == outcome) for outcome in FIX_OUTCOMES)
        ).first()
        outcomes.append((round_no, *counts, committed, *stats))
    counts_schema = ", ".join(f"{outcome} bigint" for outcome in FIX_OUTCOMES)
    return local_frame(spark, outcomes, f"round_no int, {counts_schema}, {_RUN_SCHEMA}")


def incremental_load_restart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Simulate a failure after each step of the last run, restart it, and return table stats.

    Each restart reopens the warehouse, so recovery relies only on persisted state.
    """
    warehouse = _init_warehouse(spark, data_dir, target)
    batches = BatchStore(warehouse.staging, read_feeds(spark, data_dir))
    for batch_id in batches.stage_in_turn():
        for last_step in LoadStep if batch_id == batches.ids[-1] else ():
            with suppress(InterruptedError):
                load_pending(
                    Warehouse(spark, warehouse.path),
                    after=partial(_simulate_failure_at, last_step),
                )
        load_pending(Warehouse(spark, warehouse.path))
    initial_counts = compute_star_stats(read_star(spark, data_dir)).selectExpr(
        "table_name", "row_count AS stored"
    )
    return (
        compute_star_stats(warehouse.star(), count_keys=True)
        .join(initial_counts, "table_name")
        .selectExpr(
            "table_name",
            "row_count",
            "row_count - stored AS rows_added",
            "distinct_keys",
            f"CAST(amount AS {TOTAL_TYPE}) AS amount",
        )
    )


def late_line_recovery(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load incrementally, then recover lines whose order or dimensions came in another batch."""
    warehouse = _init_warehouse(spark, data_dir, target)
    loader.load_batches(warehouse, read_feeds(spark, data_dir))
    return maintenance.recover_lines(warehouse, Load()).selectExpr(
        "order_id",
        "product_id",
        "line_row_id",
        "order_row_id",
        "customer_id",
        "date_key",
        "int(quantity) AS quantity",
        "CAST(total_price AS decimal(12,2)) AS line_total",
        "cause",
    )


def customer_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the customer dimension (SCD Type 1) and return the merge action for each ID."""
    path = files.join(target or new_scratch_path(spark, "upsert"), "current_customers")
    table = SnapshotTable(spark, path, SCHEMAS["dw_customer"])
    load = Load()
    table.start_from(table_path(data_dir, "dw_customer"))
    max_keys = highest_keys(read_table(spark, data_dir, "dw_fact"))
    changes.upsert_customers(_staged(spark, data_dir, CUSTOMERS), table, load, max_keys)
    existing_by_id = table.read(without=load).groupBy("customer_id")
    existing_keys = existing_by_id.agg(F.min("customer_key").alias("stored_key"))
    action = (
        F.when(F.isnull("stored_key"), "inserted")
        .when(F.col("loaded_at") == load.loaded_at, "updated")
        .otherwise("unchanged")
    )
    merged = first_per_key(table.read(), ["customer_id"], "customer_key")
    return merged.join(existing_keys, "customer_id", "left").select(
        "customer_id",
        "customer_key",
        "stored_key",
        action.alias("action"),
        *CUSTOMER.attributes,
    )


def customer_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every version of each customer with its validity period (SCD Type 2)."""
    existing = read_table(spark, data_dir, "dw_customer")
    versions = changes.build_customer_history(
        _staged(spark, data_dir, CUSTOMERS), existing
    )
    return publish(
        versions, target or new_scratch_path(spark, "history"), "customer_history"
    )


def ignored_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stale attribute values in the insert-only dimensions."""
    return union_all(
        changes.find_stale_attributes(*inputs)
        for inputs in _read_dimension_inputs(spark, data_dir)
    )


def ignored_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report existing facts whose status, quantity or total changed in a later delivery."""
    orders, lines = (_staged(spark, data_dir, feed) for feed in (ORDERS, ORDER_LINES))
    return changes.find_stale_facts(read_star(spark, data_dir), orders, lines)


def duplicate_fact_cleanup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write deduplicated facts, archive the duplicates, and report the overstated totals."""
    output_dir = target or new_scratch_path(spark, "cleanup")
    schema = SCHEMAS["dw_fact"]
    facts = SnapshotTable(spark, files.join(output_dir, "clean_facts"), schema)
    facts.start_from(table_path(data_dir, "dw_fact"))
    archive_schema = f"{schema}, kept_fact_key bigint"
    archive = Table(
        spark, files.join(output_dir, "removed_facts"), archive_schema, sparse=True
    )
    return maintenance.clean_facts(facts, archive)


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge duplicate customers into master records and reassign their facts.

    Returns each remaining customer with the number of rows merged into it, the number of facts
    reassigned to it, and its resulting line count and revenue.
    """
    merged = MergedCustomers(
        spark, target or new_scratch_path(spark, "merge")
    ).start_from(data_dir)
    merged.merge()
    merge_stats = (
        merged.retired.read()
        .groupBy(F.col("survivor_key").alias("customer_key"))
        .agg(
            F.count("*").alias("merged_rows"), F.sum("facts_moved").alias("facts_moved")
        )
    )
    sales = (
        merged.facts.read()
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("line_count"),
            sum_stored_amount("line_total").alias("revenue"),
        )
    )
    customers = merged.customers.read().select(
        "customer_key", "customer_id", *CUSTOMER.attributes
    )
    joined = customers.join(merge_stats, "customer_key", "left").join(
        sales, "customer_key", "left"
    )
    return joined.fillna(0)


def inventory_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Snapshot each product's month-end stock and stock value, which the star schema omits."""
    path = files.join(target or new_scratch_path(spark, "inventory"), "inventory")
    inventory = InventorySnapshots(spark, path)
    inventory.update(PRODUCTS.valid(PRODUCTS.read(spark, data_dir)), Load())
    return inventory.read()


def publish_sales_mart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    months: YearMonths | None = None,
) -> DataFrame:
    """Publish the facts and their dimensions as one denormalized table, partitioned by month."""
    mart = SalesMart(
        spark, files.join(target or new_scratch_path(spark, "mart"), "sales_mart")
    )
    mart.publish(read_star(spark, data_dir), months)
    return mart.read()


def monthly_summary_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cuts: Sequence[datetime] = (datetime(2025, 1, 1), datetime(2025, 12, 1)),
) -> DataFrame:
    """Build the monthly summary incrementally, splitting the facts by load time at `cuts`.

    The last load is merged twice to simulate a scheduler retry; the merge is idempotent.
    """
    path = files.join(target or new_scratch_path(spark, "summary"), "monthly_summary")
    summary = maintenance.MonthlySummary(spark, path)
    facts = read_table(spark, data_dir, "dw_fact")
    periods = list(pairwise([None, *cuts, None]))
    for start, end in [*periods, periods[-1]]:
        load = Load(f"from-{start:%Y%m%dT%H%M%S}" if start else "first")
        summary.merge(facts.filter(_loaded_between(start, end)), load)
    return summary.table.read()


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys in the feeds and facts, and why each parent row is missing."""
    feed_orphans = integrity.find_feed_orphans(read_feeds(spark, data_dir))
    return feed_orphans.unionByName(
        integrity.find_fact_orphans(read_star(spark, data_dir))
    )


def reconcile_normalized_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that would differ between the normalized and star schema loads."""
    warehouse = _init_warehouse(spark, data_dir, None)
    new_facts = _match_all_lines(warehouse, data_dir, Load()).filter("reason IS NULL")
    valid = materialize_feeds(filter_valid_rows(read_feeds(spark, data_dir)))
    existing_facts = prune_by_keys(
        warehouse.facts.read(), valid["order_lines"], "order_id"
    )
    return integrity.reconcile_orders(accepted_lines(valid), new_facts, existing_facts)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's source lines and amount, step by step, to the loadable facts."""
    warehouse = _init_warehouse(spark, data_dir, None)
    matched = _match_all_lines(warehouse, data_dir, Load())
    return integrity.build_revenue_bridge(ORDER_LINES.read(spark, data_dir), matched)


def _init_warehouse(
    spark: SparkSession, data_dir: str, target: str | None
) -> Warehouse:
    return Warehouse(spark, target or new_scratch_path(spark, "warehouse")).start_from(
        data_dir
    )


def _staged(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return feed.staged(feed.read(spark, data_dir))


def _read_dimension_inputs(
    spark: SparkSession, data_dir: str
) -> list[tuple[Dimension, DataFrame, DataFrame]]:
    return [
        (
            CUSTOMER,
            _staged(spark, data_dir, CUSTOMERS),
            read_table(spark, data_dir, "dw_customer"),
        ),
        (
            PRODUCT,
            _staged(spark, data_dir, PRODUCTS),
            read_table(spark, data_dir, "dw_product"),
        ),
    ]


def _insert_dimension_rows(
    dimension: Dimension, staged: DataFrame, table: Table, warehouse: Warehouse
) -> DataFrame:
    load = Load()
    dimension.insert_new(staged, table, load, warehouse.highest_copied_keys())
    warehouse.quarantine.write(dimension.refused(staged, table, load), load)
    return table.read_loads([load.name])


def _match_all_lines(warehouse: Warehouse, data_dir: str, run: Load) -> DataFrame:
    staged = materialize_feeds(
        filter_stageable_rows(read_feeds(warehouse.spark, data_dir))
    )
    loader.load_dimensions(warehouse, staged, run)
    return loader.match_lines(warehouse, staged, run)


def _try_strict_run(load_fn: Callable[[], object]) -> bool:
    try:
        load_fn()
    except DataError as error:
        log.warning("%s; see the star's quarantine", error)
        return False
    return True


def _collect_star_stats(warehouse: Warehouse) -> list:
    """Return the three dimension row counts, the fact count, revenue and unit price sum."""
    *dimensions, facts = warehouse.star().tables().values()
    totals = facts.agg(
        F.count("*"), sum_stored_amount("line_total"), sum_stored_amount("unit_price")
    )
    *dimension_counts, fact_totals = run_concurrently(
        warehouse.spark, *(df.count for df in dimensions), totals.first
    )
    return [*dimension_counts, *fact_totals]


def _simulate_failure_at(last_step: LoadStep, step: LoadStep) -> None:
    if step is last_step:
        raise InterruptedError(f"rehearsed stop after the {step.value}")


def _loaded_between(start: datetime | None, end: datetime | None) -> Column:
    def loaded_before(cutoff: datetime) -> Column:
        return F.col("loaded_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")

    return (~loaded_before(start) if start else F.lit(True)) & (
        loaded_before(end) if end else F.lit(True)
    )
