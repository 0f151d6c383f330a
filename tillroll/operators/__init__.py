"""Distributed building blocks that Spark has no single operator for."""

from tillroll.operators.ranking import global_row_number, row_number_within
from tillroll.operators.selection import rows_at, up_to
from tillroll.operators.spread import spread, tasks_for
from tillroll.operators.timeline import next_later_time, preceding_weight, timeline_position

__all__ = ["global_row_number", "row_number_within", "rows_at", "up_to", "spread", "tasks_for", "preceding_weight", "next_later_time", "timeline_position"]
