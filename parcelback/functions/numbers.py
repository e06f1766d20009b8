"""Numeric expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelback.config import Smoothing


def smoothed_rate(returns: str, orders: str, smoothing: Smoothing) -> Column:
    """Compute the smoothed return rate: (returns + strength * prior) / (orders + strength)."""
    return (F.col(returns) + smoothing.strength * smoothing.prior) / (
        F.col(orders) + smoothing.strength
    )


def count_distinct_with_null(column: str) -> Column:
    """Count distinct values, including null."""
    return F.count_distinct(F.struct(column))
