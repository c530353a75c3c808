"""Trade measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gross_amount(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Quantity times price as a double; NULL when either is NULL.

    The value is unrounded and positive for buys and sells alike.  Amounts are
    in the security's own currency, so totals must be grouped by currency.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast("double") * p.cast("double")).cast("double")


def signed_quantity(trade_type: str = "trade_type", quantity: str = "quantity") -> Column:
    """Quantity for ``BUY``, minus quantity for ``SELL``, NULL otherwise.

    Matching is exact: ``buy`` or `` SELL`` are neither.
    """
    t = F.col(trade_type)
    q = F.col(quantity)
    return F.when(t == "BUY", q).when(t == "SELL", -q)
