"""Column expressions: lenient and strict text parsers, money and calendar measures."""

from cellarstar.functions.measures import (
    CAPACITY_BY_PRESENTATION,
    MONEY,
    PERCENT,
    capacity_ml,
    invoice_discount,
    invoice_net,
    is_weekend,
    line_gross,
    line_litres,
    month_start,
    to_money,
)
from cellarstar.functions.parsing import (
    FEED_TIMESTAMP_LAYOUTS,
    PERSON_DATE_LAYOUTS,
    collation_key,
    min_collated,
    recode_region,
    region_name,
    strict_integer,
    strict_us_day,
    try_date,
    try_decimal,
    try_integer,
    try_timestamp,
)

__all__ = [
    "CAPACITY_BY_PRESENTATION",
    "FEED_TIMESTAMP_LAYOUTS",
    "MONEY",
    "PERCENT",
    "PERSON_DATE_LAYOUTS",
    "capacity_ml",
    "collation_key",
    "invoice_discount",
    "invoice_net",
    "is_weekend",
    "line_gross",
    "line_litres",
    "min_collated",
    "month_start",
    "recode_region",
    "region_name",
    "strict_integer",
    "strict_us_day",
    "to_money",
    "try_date",
    "try_decimal",
    "try_integer",
    "try_timestamp",
]
