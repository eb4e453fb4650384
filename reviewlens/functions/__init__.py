"""Column expressions: field parsing, exact rounding and activity buckets."""

from reviewlens.functions.buckets import ACTIVITY_EDGES, activity_bucket
from reviewlens.functions.parse import calendar_date, decimal_number, whole_number
from reviewlens.functions.rounding import half_up, mean_half_up, mean_of_doubles_half_up

__all__ = [
    "ACTIVITY_EDGES",
    "activity_bucket",
    "calendar_date",
    "decimal_number",
    "half_up",
    "mean_half_up",
    "mean_of_doubles_half_up",
    "whole_number",
]
