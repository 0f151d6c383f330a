"""Column expressions shared by the plans."""

from tillroll.functions.time import (
    days_between,
    latest_then_lowest,
    lowest_id_of,
    seconds_between,
    whole_days_between,
)
from tillroll.functions.numbers import safe_ratio, depth_from_rounded_rate, depth_from_rate

__all__ = [
    "days_between",
    "whole_days_between",
    "seconds_between",
    "latest_then_lowest",
    "lowest_id_of",
    "safe_ratio",
    "depth_from_rounded_rate",
    "depth_from_rate",
]
