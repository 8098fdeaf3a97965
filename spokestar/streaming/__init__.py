"""Structured Streaming jobs over arriving orders and order lines."""

from spokestar.streaming.order_lines import (order_context, read_order_line_stream,
                                             run_monthly_store_sales_stream,
                                             run_order_line_staging_stream, staged_order_line_stream)
from spokestar.streaming.sales import run_sales_stream

__all__ = [
    "order_context",
    "read_order_line_stream",
    "run_monthly_store_sales_stream",
    "run_order_line_staging_stream",
    "run_sales_stream",
    "staged_order_line_stream",
]
