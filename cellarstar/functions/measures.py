"""Money, volume and calendar expressions shared by the sales and stock jobs.

All money stays decimal: Python ``Decimal`` literals keep the arithmetic exact,
and every result is rounded half away from zero to cents before it is narrowed
to ``decimal(18,2)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
WIDE_MONEY = "decimal(28,2)"
PERCENT = "decimal(5,2)"

# Millilitres per presentation, matched on the trimmed upper-case text.
CAPACITY_BY_PRESENTATION = {
    "1 LITER": 1000,
    "2 LITER": 2000,
    "670 CM3": 670,
    "330 CM3 CAN": 330,
    "500 CM3 CAN": 500,
}


def to_money(value: Column) -> Column:
    """Round half away from zero to cents and narrow to ``decimal(18,2)``."""
    return F.round(value, 2).cast(MONEY)


def capacity_ml(presentation: Column, mapping: dict[str, int] | None = None) -> Column:
    """Millilitres of a presentation; unknown or NULL text gives 0."""
    mapping = CAPACITY_BY_PRESENTATION if mapping is None else mapping
    key = F.upper(F.trim(presentation))
    out = None
    for text, ml in mapping.items():
        out = F.when(key == text, F.lit(ml)) if out is None else out.when(key == text, F.lit(ml))
    return out.otherwise(F.lit(0)).cast("int") if out is not None else F.lit(0).cast("int")


def line_gross(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price, in cents."""
    return to_money(quantity.cast("decimal(20,0)") * unit_price)


def line_litres(quantity: Column, capacity: Column) -> Column:
    """Quantity times millilitres over 1000; a missing capacity counts as 0."""
    ml = F.coalesce(capacity, F.lit(0)).cast("decimal(10,0)")
    return to_money(quantity.cast("decimal(20,0)") * ml * F.lit(Decimal("0.001")))


def invoice_discount(total: Column, pct: Column) -> Column:
    """Discount of an invoice total at ``pct`` percent, rounded on its own."""
    return to_money(total * pct * F.lit(Decimal("0.01")))


def invoice_net(total: Column, pct: Column) -> Column:
    """Net of an invoice total at ``pct`` percent, rounded on its own.

    Never total minus discount: the two are rounded separately, so together they
    can exceed the total by a cent.
    """
    return to_money(total * (F.lit(Decimal("100")) - pct) * F.lit(Decimal("0.01")))


def proportion(amount: Column, part: Column, whole: Column) -> Column:
    """``amount * part / whole`` in cents, rounded half away from zero once; NULL if ``whole`` is 0.

    Integer arithmetic, since a decimal quotient would be rounded before it is cut to cents.
    """
    cents = (amount * 100).cast("decimal(30,0)") * part.cast("decimal(19,0)")
    whole = F.nullif(whole, F.lit(0)).cast("decimal(19,0)")
    doubled, divisor = F.abs(cents) * 2 + F.abs(whole), F.abs(whole) * 2
    size = (doubled - doubled % divisor) / divisor
    signed = F.when((cents < 0) != (whole < 0), -size).otherwise(size)
    return (signed.cast("decimal(28,0)") * F.lit(Decimal("0.01"))).cast(WIDE_MONEY)


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def is_weekend(day: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(day).isin(1, 7)
