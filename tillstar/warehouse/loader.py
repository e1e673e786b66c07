"""Load pending staging rows into the warehouse's dimension and fact tables.

A run's name is derived from the deliveries it processes. After a failure, the restarted run finds
the same pending deliveries and gets the same name, so it writes only the missing output.
"""

import hashlib
import logging
from collections.abc import Callable, Mapping
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.concurrency import background, run_concurrently
from tillstar.operators.frames import union_all
from tillstar.operators.joins import lookup_join
from tillstar.quality.feeds import (
    ORDERS,
    VALID_ORDER_DATE_RULE,
    FeedFrames,
    with_order_day,
)
from tillstar.quality.quarantine import build_record_map
from tillstar.quality.rules import apply_rules
from tillstar.staging.batches import BatchStore
from tillstar.staging.corrections import apply_fixes
from tillstar.storage.scratch import materialize, scratch_scope
from tillstar.storage.tables import Load, Table
from tillstar.warehouse.dimensions import (
    CUSTOMER,
    PRODUCT,
    Dimension,
    insert_categories,
)
from tillstar.warehouse.facts import FactMatcher, write_matched
from tillstar.warehouse.star import Warehouse

log = logging.getLogger(__name__)


class LoadStep(Enum):
    DIMENSIONS = "dimensions"
    FACTS = "facts"


class DataError(Exception):
    """Raised when a strict run finds fatal errors. `offending` holds the rows and reasons."""

    def __init__(self, deliveries: list[str], offending: DataFrame):
        super().__init__(
            f"nothing was loaded: there are data errors in {', '.join(deliveries)}"
        )
        self.offending = offending


def load_pending(
    warehouse: Warehouse,
    strict: bool = False,
    after: Callable[[LoadStep], None] = lambda step: None,
) -> Load | None:
    """Load all pending deliveries in one run and mark them processed, even if rows are rejected.

    Rejected rows are recorded with their reasons. A `strict` run checks for data errors first and
    raises `DataError` before modifying any dimension or fact table. The `after` callback is
    invoked after each step. Returns the run, or None if nothing was pending.
    """
    spark = warehouse.spark
    deliveries = warehouse.staging.pending_deliveries()
    if not deliveries:
        return None
    run = Load("run-" + hashlib.sha256(" ".join(deliveries).encode()).hexdigest()[:16])
    staged = warehouse.staging.feed_rows(deliveries)
    with scratch_scope(spark):
        staged = _materialize_corrected_feeds(
            warehouse, staged, "customers", "products", "orders"
        )
        if strict:
            error_load = run.part("errors")
            warehouse.quarantine.write(
                find_data_errors(warehouse, staged, run), error_load
            )
            offending = warehouse.quarantine.read_loads([error_load.name])
            if not offending.isEmpty():
                raise DataError(deliveries, offending)
        load_dimensions(warehouse, staged, run)
        after(LoadStep.DIMENSIONS)
        staged = _materialize_corrected_feeds(warehouse, staged, "order_lines")
        steps = (load_facts, quarantine_dimension_rows)
        run_concurrently(
            spark, *(partial(step, warehouse, staged, run) for step in steps)
        )
        after(LoadStep.FACTS)
    warehouse.staging.mark_processed(deliveries)
    log.info("%s loaded %s", run.name, ", ".join(deliveries))
    return run


def load_delivery(
    warehouse: Warehouse,
    valid: Mapping[str, DataFrame],
    delivery: Load,
    invalid: DataFrame | None = None,
    strict: bool = False,
) -> None:
    """Stage and load one delivery.

    Deliveries left pending by an interrupted run are loaded first. They may include an earlier
    copy of this delivery, and two copies in one run would fan out the join and duplicate facts.
    """
    load_pending(warehouse, strict)
    warehouse.staging.stage(valid, delivery, invalid)
    load_pending(warehouse, strict)


def load_dimensions(warehouse: Warehouse, staged: FeedFrames, run: Load) -> None:
    """Concurrently insert new dates, categories, customers and products."""
    with background(warehouse.spark) as submit:
        submit(warehouse.fill_calendar)
        max_keys = warehouse.highest_copied_keys()
        submit(
            insert_categories, staged["products"], warehouse.categories, run, max_keys
        )
        for dimension, staged_df, table in _get_dimension_inputs(warehouse, staged):
            submit(dimension.insert_new, staged_df, table, run, max_keys)


def quarantine_dimension_rows(
    warehouse: Warehouse, staged: FeedFrames, run: Load
) -> None:
    inputs = _get_dimension_inputs(warehouse, staged)
    rejected = union_all(
        dimension.refused(df, table, run) for dimension, df, table in inputs
    )
    warehouse.quarantine.write(rejected, run)


def match_lines(warehouse: Warehouse, staged: FeedFrames, run: Load) -> DataFrame:
    matcher = FactMatcher(staged["orders"], warehouse.star())
    return matcher.match(staged["order_lines"], warehouse.facts.read(without=run))


def load_facts(warehouse: Warehouse, staged: FeedFrames, run: Load) -> None:
    if not (warehouse.facts.has(run) and warehouse.fact_rejects.has(run)):
        write_matched(warehouse, match_lines(warehouse, staged, run), run)


def find_data_errors(warehouse: Warehouse, staged: FeedFrames, run: Load) -> DataFrame:
    """Return the rows that fail a strict run.

    These are all rows of a new ID with conflicting versions, new customers whose full name is too
    long, and orders with an unparseable date. A product whose price is too high is dropped without
    failing the run.
    """
    invalid_orders = apply_rules(
        with_order_day(staged["orders"]), [VALID_ORDER_DATE_RULE]
    ).failed
    error_dfs = [ORDERS.turn_away(invalid_orders, build_record_map(ORDERS.names))]
    for dimension, staged_df, table in _get_dimension_inputs(warehouse, staged):
        existing = table.read(without=run)
        candidates, invalid = dimension.candidates(staged_df, existing)
        conflict_ids = dimension.conflicts(staged_df, existing).select(dimension.id)
        conflicting = lookup_join(
            candidates, conflict_ids, [dimension.id], "row_id", "semi"
        )
        fatal = invalid if dimension is CUSTOMER else invalid.filter(F.lit(False))
        error_dfs.append(dimension.turn_away(fatal, conflicting))
    return union_all(error_dfs)


def load_batches(warehouse: Warehouse, raw_feeds: FeedFrames) -> None:
    """Load each batch in its own run. For previously loaded batches, load only new rows."""
    for _ in BatchStore(warehouse.staging, raw_feeds).stage_in_turn():
        load_pending(warehouse)


def load_corrections(warehouse: Warehouse, fixes: FeedFrames, delivery: Load) -> None:
    """Apply `fixes` to staged and quarantined rows, then load all pending rows in strict mode.

    If the load raises `DataError`, the fixes are not rolled back and more can be applied. The
    outcome of each fix is recorded in the staging area's `fixes` table.
    """
    with scratch_scope(warehouse.spark):
        apply_fixes(warehouse.staging, fixes, delivery)
    load_pending(warehouse, strict=True)


def _materialize_corrected_feeds(
    warehouse: Warehouse, staged: FeedFrames, *entities: str
) -> FeedFrames:
    """Materialize the given feeds with fixes applied, to avoid repeating that join in each step."""
    if not warehouse.staging.fixes.loads():
        return staged
    tasks = (partial(materialize, staged[entity]) for entity in entities)
    return {
        **staged,
        **dict(zip(entities, run_concurrently(warehouse.spark, *tasks), strict=True)),
    }


def _get_dimension_inputs(
    warehouse: Warehouse, staged: FeedFrames
) -> list[tuple[Dimension, DataFrame, Table]]:
    return [
        (CUSTOMER, staged["customers"], warehouse.customers),
        (PRODUCT, staged["products"], warehouse.products),
    ]
