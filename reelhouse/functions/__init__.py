"""Column expressions shared by the jobs."""

from reelhouse.functions.text import fold, rate_word, review_title
from reelhouse.functions.times import (
    compact_date,
    hour_start,
    month_start,
    text_date,
    wall_clock,
    week_start,
    whole_seconds,
)

__all__ = [
    "compact_date",
    "fold",
    "hour_start",
    "month_start",
    "rate_word",
    "review_title",
    "text_date",
    "wall_clock",
    "week_start",
    "whole_seconds",
]
