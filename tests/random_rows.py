"""Generate a small random dataset with low-cardinality values to force collisions.

IDs repeat within and across tables, batch order differs from read order, and stored facts reference
dimension rows that do not exist.
"""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests import builders

BATCHES = (-1, 0, 7)
CATEGORIES = (
    "Toys",
    "toys ",
    "Música",
    "Musica",
    "New",
    " new",
    "\xa0New",
    "Extra\t",
    "",
)
DATES = (
    "2026-11-05",
    "20261003",
    "10/2/2026",
    " 2025-12-30 ",
    "2027-01-01",
    "2026-13-01",
)
NAMES = ("Ana", "ana ", "ANA", "Éva", "eva", " ", "x" * 100)
STATUSES = ("Cancelled", "cancelled ", "Shipped", "")


def write_random_rows(output_dir: Path, seed: int) -> str:
    rng = Random(seed)
    choice, randrange = rng.choice, rng.randrange

    def maybe_corrupt(text: str) -> str | None:
        return text if rng.random() < 0.95 else choice([None, "", "x" * 201])

    def random_number(limit: int) -> str | None:
        return maybe_corrupt(
            choice(["{}"] * 10 + [" {}\t", "0{}", "+{}.0", "{}.5"]).format(
                randrange(limit)
            )
        )

    def random_amount() -> str | None:
        return maybe_corrupt(
            choice(
                [f"{randrange(200)}.{randrange(1000)}"] * 20
                + ["0", "99999999.995", "-1"]
            )
        )

    def generate_feed(count: int, make_row) -> list[dict]:
        return [
            make_row()
            | {"row_id": row_id, "batch_id": choice(BATCHES)}
            | {"received_at": builders.NOON + timedelta(days=randrange(40))}
            for row_id in rng.sample(range(-count, count), count)
        ]

    def make_customer() -> dict:
        text_fields = {
            field: maybe_corrupt(choice(NAMES))
            for field in ("first_name", "last_name", "phone")
        }
        return builders.customer(random_number(40), **text_fields)

    def make_product() -> dict:
        return builders.product(
            random_number(25),
            category=maybe_corrupt(choice(CATEGORIES)),
            price=random_amount(),
        )

    def make_order() -> dict:
        return builders.order(
            random_number(90),
            random_number(40),
            order_date=choice(DATES),
            status=choice(STATUSES),
        )

    def make_order_line() -> dict:
        return builders.line(
            random_number(90),
            random_number(25),
            quantity=random_number(9),
            total_price=random_amount(),
        )

    def make_fact() -> dict:
        keys = {
            "customer_key": randrange(30),
            "product_key": randrange(20),
            "category_key": randrange(7),
        }
        measures = {"quantity": randrange(-1, 5), "unit_price": Decimal(randrange(30))}
        order_fields = {
            "date_key": randrange(-20, 1500),
            "order_status": choice(STATUSES),
        }
        return builders.fact_row(
            randrange(60, 200),
            str(randrange(-20, 90)),
            **keys,
            **measures,
            **order_fields,
        )

    return builders.write_data_dir(
        output_dir,
        feed_customers=generate_feed(150, make_customer),
        feed_products=generate_feed(100, make_product),
        feed_orders=generate_feed(200, make_order),
        feed_order_lines=generate_feed(1200, make_order_line),
        dw_category=[
            builders.stored_category(name) for name in ("Toys", "TOYS", "Música")
        ],
        dw_customer=[
            builders.stored_customer(randrange(25), full_name=choice(NAMES))
            for _ in range(25)
        ],
        dw_product=[
            builders.stored_product(randrange(14), category=name) for name in CATEGORIES
        ],
        dw_fact=[make_fact() for _ in range(900)],
    )
