"""Plan checks: the refresh and history plans stay in the JVM, and no plan funnels rows into one
partition."""

import contextlib
import io

import pytest

from quartercast.plans import jobs

PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "PythonMapInArrow", "FlatMapCoGroupsInPandas")


def single_partition_exchanges_carry_rows(plan: str) -> list[str]:
    """Single-partition exchanges whose input is not a keyless partial aggregate.

    A global count or sum sends one partial row per task to one partition,
    which is fine; anything else there would funnel rows into one task.
    """
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("HashAggregate(keys=[]" in child and "partial_" in child):
                bad.append(line.strip())
    return bad


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", ["rolling_quarter", "pending_gate", "merge_windows",
                                  "quarter_history", "recomputed_quarter_history"])
def test_plan_has_no_python_stage_or_single_partition(spark, data_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert not [s for s in PYTHON_STAGES if s in plan], plan
    assert not single_partition_exchanges_carry_rows(plan), plan


@pytest.mark.parametrize("name", ["weekly_forecast", "predict_with_weights"])
def test_forecasts_take_one_python_stage_and_no_single_partition(spark, data_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert sum(plan.count(stage) for stage in PYTHON_STAGES) == 1, plan
    assert not single_partition_exchanges_carry_rows(plan), plan


def test_sale_line_scan_is_pruned_and_filtered(spark, data_root):
    plan = physical_plan(jobs.daily_sales(spark, f"{data_root}/sf0.01"))
    scan = [line for line in plan.splitlines() if "product_sales" in line][0]
    assert "GreaterThan(final_price,0.00)" in scan
    assert "ReadSchema: struct<order_key:bigint,final_price:decimal(18,2)>" in scan
