"""Constraint checks and deduplication for the normalised tables.

For each key, the first row that satisfies all constraints is kept.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import LINE_TOTAL_LIMIT, PRICE_LIMIT, QUANTITY_LIMIT
from tillstar.functions.text import strip
from tillstar.operators.frames import evaluate_once, first_per_key
from tillstar.operators.joins import HotKeys, skew_join, prune_by_keys_if_large
from tillstar.quality.feeds import (
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    VALID_ORDER_DATE_RULE,
    Feed,
    FeedFrames,
    with_order_day,
)
from tillstar.quality.rules import Rule, all_rules_pass, below, apply_rules, max_length
from tillstar.storage.scratch import materialize

# Column constraints of the normalised tables. `phone` has a lower length limit than in staging.
CATEGORY_RULES = [
    Rule("category", "missing", "category_name != ''"),
    Rule("category", "too_long", "length(category_name) <= 100"),
]
COLUMN_RULES = {
    CUSTOMERS: [
        max_length("first_name", 100),
        max_length("last_name", 100),
        max_length("email", 200),
        max_length("phone", 50),
        max_length("city", 100),
        max_length("country", 100),
        max_length("segment", 50),
    ],
    PRODUCTS: [
        max_length("product_name", 200),
        *CATEGORY_RULES,
        below("price", PRICE_LIMIT),
        below("stock", QUANTITY_LIMIT),
    ],
    ORDERS: [VALID_ORDER_DATE_RULE, max_length("status", 50)],
    ORDER_LINES: [
        below("quantity", QUANTITY_LIMIT),
        below("total_price", LINE_TOTAL_LIMIT),
        below("unit_price", PRICE_LIMIT),
    ],
}


def prepare(feed: Feed, valid_df: DataFrame) -> DataFrame:
    """Add the derived columns that are validated and stored in place of the raw text fields."""
    if feed is PRODUCTS:
        trimmed_df = evaluate_once(valid_df, {"category_name": strip("category")})
        return trimmed_df.withColumn("folded_name", F.lower("category_name"))
    return with_order_day(valid_df) if feed is ORDERS else valid_df


def find_violations(feed: Feed, valid_df: DataFrame) -> DataFrame:
    """Return one row per column constraint violation in `valid_df`."""
    failed_df = apply_rules(prepare(feed, valid_df), COLUMN_RULES[feed]).failed
    return failed_df.select(
        F.lit(feed.table).alias("feed"), "row_id", F.inline_outer("reasons")
    )


@dataclass(frozen=True)
class Offer:
    """Candidate rows from a feed, with the primary key and constraints of their target table."""

    feed: Feed
    rows: DataFrame
    key: tuple[str, ...]
    rules: list[Rule]

    def winners(self) -> DataFrame:
        passed_df = self.rows.filter(all_rules_pass(self.rules))
        return first_per_key(passed_df, self.key, "row_id")

    def materialized(self) -> "Offer":
        """Return a copy with materialized rows, so repeated reads skip the foreign key joins."""
        return replace(self, rows=materialize(self.rows))


def prepare_customers(customers_df: DataFrame) -> Offer:
    return _offer(CUSTOMERS, customers_df, ("customer_id",))


def prepare_categories(products_df: DataFrame) -> Offer:
    """Build category candidates from all products with a category, including rejected products."""
    categorized_df = prepare(PRODUCTS, products_df).filter("category_name != ''")
    return Offer(PRODUCTS, categorized_df, ("folded_name",), CATEGORY_RULES)


def prepare_products(products_df: DataFrame) -> Offer:
    return _offer(PRODUCTS, products_df, ("product_id",))


def prepare_orders(orders_df: DataFrame, customers_df: DataFrame) -> Offer:
    return _offer(ORDERS, orders_df, ("order_id",), customer_id=customers_df)


def prepare_order_lines(
    lines_df: DataFrame, orders_df: DataFrame, products_df: DataFrame
) -> Offer:
    key = ("order_id", "product_id")
    return _offer(
        ORDER_LINES, lines_df, key, product_id=products_df, order_id=orders_df
    )


def accepted_parents(valid_feeds: FeedFrames) -> FeedFrames:
    """Return the customers, products and orders that a load into empty tables would insert."""
    customers_df = prepare_customers(valid_feeds["customers"]).winners()
    return {
        "customers": customers_df,
        "products": prepare_products(valid_feeds["products"]).winners(),
        "orders": prepare_orders(valid_feeds["orders"], customers_df).winners(),
    }


def accepted_lines(valid_feeds: FeedFrames) -> DataFrame:
    """Return the order lines that a load into empty tables would insert."""
    parents = accepted_parents(valid_feeds)
    return prepare_order_lines(
        valid_feeds["order_lines"], parents["orders"], parents["products"]
    ).winners()


def _offer(
    feed: Feed, valid_df: DataFrame, key: tuple[str, ...], **parents: DataFrame
) -> Offer:
    """Build an `Offer`. `parents` maps each foreign key column to the table it references."""
    df = prepare(feed, valid_df)
    rules = list(COLUMN_RULES[feed])
    for foreign_key, parent_df in parents.items():
        pruned_df = prune_by_keys_if_large(parent_df, valid_df, foreign_key)
        parent_keys_df = pruned_df.selectExpr(
            foreign_key, f"true AS knows_{foreign_key}"
        )
        df = skew_join(
            df, parent_keys_df, HotKeys(valid_df, [foreign_key], ["row_id"]), "left"
        )
        rules.append(Rule(foreign_key, "unknown_parent", f"knows_{foreign_key}"))
    return Offer(feed, df, key, rules)
