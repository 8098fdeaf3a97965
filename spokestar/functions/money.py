"""Exact money arithmetic on ``decimal(10,2)`` line values.

Decimal arithmetic keeps products exact before the single rounding, which is
half away from zero; any NULL operand gives NULL.  A result too large for
``decimal(10,2)`` raises under ANSI mode, failing the load that computes it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"


def line_sales_sql(list_price: str = "list_price", quantity: str = "quantity",
                   discount: str = "discount") -> str:
    """``round(list_price * quantity * (1 - discount), 2)`` as ``decimal(10,2)``."""
    return (f"cast(round({list_price} * cast({quantity} AS decimal(10,0)) * (1BD - {discount}), 2) "
            f"AS {MONEY})")


def line_amount_unrounded_sql(quantity: str = "quantity", list_price: str = "list_price",
                              discount: str = "discount") -> str:
    """The exact ``quantity*list_price - discount*quantity*list_price``."""
    gross = f"(cast({quantity} AS decimal(10,0)) * {list_price})"
    return f"({gross} - {discount} * {gross})"


def line_amount_sql(quantity: str = "quantity", list_price: str = "list_price",
                    discount: str = "discount") -> str:
    """The fact table's ``total_amount``: the exact formula rounded to cents."""
    return f"cast(round({line_amount_unrounded_sql(quantity, list_price, discount)}, 2) AS {MONEY})"


def line_sales(list_price: str = "list_price", quantity: str = "quantity",
               discount: str = "discount") -> Column:
    """Column form of :func:`line_sales_sql`."""
    return F.expr(line_sales_sql(list_price, quantity, discount))


def line_amount(quantity: str = "quantity", list_price: str = "list_price",
                discount: str = "discount") -> Column:
    """Column form of :func:`line_amount_sql`; equals :func:`line_sales` for every input."""
    return F.expr(line_amount_sql(quantity, list_price, discount))
