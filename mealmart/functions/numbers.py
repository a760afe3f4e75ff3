"""Exact decimal arithmetic for means, ratios and order amounts.

``avg`` uses doubles and can round ties incorrectly, so every mean here is a decimal sum divided
by a count and rounded once with HALF_UP (ties away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from mealmart.functions import ColumnOrName, as_column
from mealmart.policy import TAX_RATE
from mealmart.schema import MONEY_SUM


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` to 20 decimal places, or null if the denominator is 0."""
    return try_divide(as_column(numerator).cast(MONEY_SUM), denominator)


def mean(
    total: ColumnOrName, count: ColumnOrName, places: int = 4, digits: int = 14
) -> Column:
    return F.round(safe_divide(total, count), places).cast(
        f"decimal({digits},{places})"
    )


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a ratio from 0 to 1, rounded to four decimal places."""
    return mean(numerator, denominator, places=4, digits=5)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage from 0 to 100, rounded to two decimal places."""
    return mean(as_column(numerator) * 100, denominator, places=2, digits=5)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def coalesce_zero(value: ColumnOrName, data_type) -> Column:
    """Replace null with a typed 0, avoiding the decimal widening caused by an integer literal."""
    return coalesce(as_column(value).cast(data_type), lit(0).cast(data_type))


def compute_tax(subtotal: ColumnOrName) -> Column:
    return F.round(as_column(subtotal) * lit(TAX_RATE), 2).cast(MONEY_SUM)


def compute_order_amounts(
    subtotal: ColumnOrName, delivery_fee: ColumnOrName
) -> dict[str, Column]:
    """Return the subtotal, tax and total for an order whose line items sum to ``subtotal``."""
    subtotal = as_column(subtotal).cast(MONEY_SUM)
    total = F.round(subtotal * lit(1 + TAX_RATE) + as_column(delivery_fee), 2)
    return {
        "subtotal": subtotal,
        "tax": compute_tax(subtotal),
        "total": total.cast(MONEY_SUM),
    }
