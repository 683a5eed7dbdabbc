"""Derive open and closed periods for shops, or any other entity, from their activity dates."""

from tradespan.functions.dates import DateRange
from tradespan.operators import (
    activity_gaps,
    attach_periods,
    closed_periods,
    collapse_to_scd2,
    entities_with_closures,
    gap_labelled_runs,
    open_at_quarter_start,
    quarter_calendar,
    status_as_of,
    status_history,
    status_streaks,
    status_timeline,
)

__all__ = [
    "DateRange",
    "activity_gaps",
    "attach_periods",
    "closed_periods",
    "collapse_to_scd2",
    "entities_with_closures",
    "gap_labelled_runs",
    "open_at_quarter_start",
    "quarter_calendar",
    "status_as_of",
    "status_history",
    "status_streaks",
    "status_timeline",
]
