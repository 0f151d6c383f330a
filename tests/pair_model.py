"""Measures per customer and product group, computed one purchase at a time."""

from __future__ import annotations
from datetime import timedelta

DAY = timedelta(days=1)
PAIR = ("customer_id", "group_id")


def _whole_days(start, end) -> int:
    return int((end - start) / DAY)


SPAN = ("first_group_purchase_date", "last_group_purchase_date", "group_purchase", "group_frequency")
