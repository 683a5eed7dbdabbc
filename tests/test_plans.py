"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tradespan.jobs import JOBS

# Operators that compare all pairs of rows or serialize rows to Python workers.
FORBIDDEN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture
def plan_of(spark, awkward_source, capsys):
    """Return a function that runs a job, checks for forbidden operators and returns the final AQE plan."""

    def get_final_plan(name):
        result_df = JOBS[name](spark, awkward_source)
        result_df.collect()
        result_df.explain()
        plan = capsys.readouterr().out
        assert not FORBIDDEN_OPERATORS.search(plan)
        return plan.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


def test_dimension_prunes_columns_and_aggregates_before_shuffle(plan_of):
    plan = plan_of("shop_dimension_from_table")
    first_stage = plan.split("Exchange")[-1]
    assert "ReadSchema: struct<shop_id:bigint,trans_date:date>" in first_stage
    assert "PushedFilters: [IsNotNull(shop_id), IsNotNull(trans_date)]" in first_stage
    assert "partial_bit_or" in first_stage
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize(
    "name",
    [
        "activity_gaps",
        "shops_open_at_quarter_start",
        "status_history_adaptive_threshold",
        "dimension_bitemporal",
        "quarter_counts_restated",
        "open_shops_daily",
        "rolling_active_shops",
        "shop_cohort_retention",
        "shop_quarter_uptime",
        "closure_threshold_sweep",
    ],
)
def test_activity_log_is_scanned_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["status_as_of", "declared_status_counts", "overlapping_closure_pairs"]
)
def test_range_conditions_become_equi_joins(plan_of, name):
    assert re.search("BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin", plan_of(name))


def test_audit_scans_periods_once(plan_of):
    plan = plan_of("period_table_audit")
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        3,
        0,
    )


def test_top_n_limit_is_applied_per_partition_first(plan_of):
    assert "TakeOrderedAndProject" in plan_of("dimension_preview")
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of("longest_closures_per_region")
    )


def test_as_of_filter_is_pushed_down_to_scan(plan_of):
    assert "LessThanOrEqual(trans_date,2022-12-31)" in plan_of(
        "status_history_trailing_closure"
    )


@pytest.mark.parametrize("name", ["open_shops_area_totals", "activity_quality_profile"])
def test_shop_register_is_not_broadcast_when_broadcast_is_disabled(
    plan_of, setting, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [("activity_receipt_reconciliation", 2), ("reopening_recovery", 3)],
)
def test_activity_log_is_scanned_and_shuffled_once_when_broadcast_is_disabled(
    plan_of, setting, name, n_shuffles
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(name)
    # One shuffle per join side; reopening_recovery needs a third to aggregate a few rows per closure.
    assert (plan.count("Exchange"), len(re.findall("FileScan.*loaded_at", plan))) == (
        n_shuffles,
        1,
    )
