"""Clean, validate and summarize raw order data with Spark."""

from ordermill.operators.clean import clean_orders
from ordermill.operators.normalize import normalize_orders
from ordermill.operators.summarize import daily_revenue
from ordermill.operators.validate import valid_orders
from ordermill.plans.refresh import RunCounts, full_refresh, full_refresh_from_files
from ordermill.rules import ROUND_LAST, STANDARD, STRICT, Rules

__all__ = [
    "ROUND_LAST",
    "STANDARD",
    "STRICT",
    "Rules",
    "RunCounts",
    "clean_orders",
    "daily_revenue",
    "full_refresh",
    "full_refresh_from_files",
    "normalize_orders",
    "valid_orders",
]
