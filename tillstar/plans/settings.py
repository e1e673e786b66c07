"""Configuration for a full run: sources, output location and error handling."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from tillstar.functions.calendar import Calendar
from tillstar.quality.api import RESOURCES
from tillstar.sources.database import Database
from tillstar.sources.http import RetryPolicy


@dataclass(frozen=True)
class RunSettings:
    """Settings for a full ETL run. Sources that are not configured are skipped.

    The REST API is called at `api_base_url`, unless `api_responses` points to a Parquet table of
    previously landed responses. Queries in `query_folder` run against `database` if set, otherwise
    against the session catalog. `csv_routes` maps file names to feeds, overriding name-based
    routing.

    With `strict`, a data error blocks the entire delivery from loading into the star schema. An
    order line's unit price is its total divided by its quantity, unless `delivered_unit_price` is
    set and the line has its own `unit_price` or `Price`. If `derive_unit_price` is false, all fact
    rows get a unit price of 0.
    """

    target: str
    csv_folder: str | None = None
    csv_routes: Mapping[str, str | None] = field(default_factory=dict)
    api_base_url: str | None = None
    api_endpoints: tuple[str, ...] = tuple(resource.endpoint for resource in RESOURCES)
    api_responses: str | None = None
    retry: RetryPolicy = RetryPolicy()
    query_folder: str | None = None
    database: Database | None = None
    calendar: Calendar | None = None
    strict: bool = False
    derive_unit_price: bool = True
    delivered_unit_price: bool = False

    def __post_init__(self) -> None:
        if self.delivered_unit_price and not self.derive_unit_price:
            raise ValueError(
                "delivered_unit_price needs derive_unit_price, for lines that have none"
            )

    @classmethod
    def from_json(cls, text: str) -> "RunSettings":
        """Parse settings from JSON keyed by field name, with nested objects for nested settings."""
        parsers = {
            "api_endpoints": tuple,
            "retry": lambda config: RetryPolicy(**config),
            "database": lambda config: Database(**config),
            "calendar": lambda config: Calendar(
                **{
                    name: date.fromisoformat(iso_date)
                    for name, iso_date in config.items()
                }
            ),
        }
        values = {
            name: value for name, value in json.loads(text).items() if value is not None
        }
        nested = {
            name: parse(values[name])
            for name, parse in parsers.items()
            if name in values
        }
        return cls(**values | nested)
