"""DataFrame operators with configurable key and date columns. The default entity is a shop."""

from tradespan.operators.asof import (
    attach_periods,
    entities_with_closures,
    in_force,
    open_at_quarter_start,
    periods_on,
    status_as_of,
)
from tradespan.operators.blocks import (
    active_days_within,
    amend_blocks,
    check_threshold,
    dated_rows,
    day_blocks,
    last_active_before,
    unite_blocks,
    unpack_days,
    with_previous_day,
)
from tradespan.operators.calendars import (
    by_quarter,
    counts_on,
    daily_counts,
    quarter_calendar,
    totals_on,
)
from tradespan.operators.changes import compare_periods, compare_versions
from tradespan.operators.gaps import (
    activity_facts,
    activity_gaps,
    closed_periods,
    day_gaps,
)
from tradespan.operators.graph import connected_components, follow_links
from tradespan.operators.history import (
    adaptive_history,
    block_history,
    daily_states,
    gap_labelled_runs,
    status_history,
)
from tradespan.operators.intervals import (
    as_intervals,
    clip,
    join_adjacent,
    merge_spans,
    overlaps,
    resolve_overlaps,
    stack_intervals,
)
from tradespan.operators.quantiles import quantile, ranked_histogram
from tradespan.operators.sampling import Sample, sample_entities
from tradespan.operators.skew import (
    Lookup,
    lookup_join,
    max_before,
    repeat_rows,
    salted_join,
)
from tradespan.operators.spells import (
    activity_spells,
    extend_history,
    history_as_of,
    history_builds,
    spell_periods,
)
from tradespan.operators.timeline import (
    collapse_to_scd2,
    latest_rows,
    status_changes,
    status_streaks,
    status_timeline,
)

__all__ = [
    "Lookup",
    "Sample",
    "active_days_within",
    "activity_facts",
    "activity_gaps",
    "activity_spells",
    "adaptive_history",
    "amend_blocks",
    "as_intervals",
    "attach_periods",
    "block_history",
    "by_quarter",
    "check_threshold",
    "clip",
    "closed_periods",
    "collapse_to_scd2",
    "compare_periods",
    "compare_versions",
    "connected_components",
    "counts_on",
    "daily_counts",
    "daily_states",
    "dated_rows",
    "day_blocks",
    "day_gaps",
    "entities_with_closures",
    "extend_history",
    "follow_links",
    "gap_labelled_runs",
    "history_as_of",
    "history_builds",
    "in_force",
    "join_adjacent",
    "last_active_before",
    "latest_rows",
    "lookup_join",
    "max_before",
    "merge_spans",
    "open_at_quarter_start",
    "overlaps",
    "periods_on",
    "quantile",
    "quarter_calendar",
    "ranked_histogram",
    "repeat_rows",
    "resolve_overlaps",
    "salted_join",
    "sample_entities",
    "spell_periods",
    "stack_intervals",
    "status_as_of",
    "status_changes",
    "status_history",
    "status_streaks",
    "status_timeline",
    "totals_on",
    "unite_blocks",
    "unpack_days",
    "with_previous_day",
]
