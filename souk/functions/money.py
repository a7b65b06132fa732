"""Money arithmetic in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
DEFAULT_COMMISSION_RATE = "15.00"
# Hours a seller's earning is held in escrow after the payment is verified.
HOLD_HOURS = 192


def commission(subtotal: Column, rate: Column) -> Column:
    """subtotal x rate percent, rounded half up to cents (rate NULL means 15.00)."""
    pct = F.coalesce(rate, F.lit(DEFAULT_COMMISSION_RATE).cast("decimal(5,2)"))
    return F.round(subtotal * pct * F.lit(0.01).cast("decimal(3,2)"), 2).cast(MONEY)


def minor_units(amount: Column) -> Column:
    """Naira to kobo: exact on a two-place decimal."""
    return (amount * 100).cast("long")


def hold_until(verified_at: Column, hours: int = HOLD_HOURS) -> Column:
    return verified_at + F.make_dt_interval(F.lit(0), F.lit(hours))


def total(c: Column) -> Column:
    """Sum that is 0.00 on no rows."""
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")
