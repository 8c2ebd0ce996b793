"""Physical-plan checks: scans are pruned and filtered, row-level work stays partitioned and JVM-side."""

import pytest
from tipwise.plans import features, reports, series_reports
from tipwise.plans.tables import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["order_basket_stats", "order_dept_tip_rate", "order_aisle_tip_rate",
                                  "user_product_tip_prob", "order_dept_tip_rate_strict", "user_basket_stats",
                                  "conform_lines", "tip_rate_by_weekday"])
def test_row_level_reports_have_no_single_partition_exchange(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feature_table_has_no_python_evaluation(spark, sf001):
    plan = _plan(features.feature_table(Inputs(spark, sf001)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_order_scan_prunes_columns_and_pushes_null_filters(spark, sf001):
    plan = _plan(reports.tip_rate_by_hour(spark, sf001))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(order_date)" in plan
    lines_plan = _plan(reports.department_monthly_tip_rate(spark, sf001))
    scan = [s for s in lines_plan.split("\n") if "basket_lines" in s and "FileScan" in s][0]
    assert "product_name" not in scan and "aisle:" not in scan


@pytest.mark.parametrize("report", [reports.department_monthly_tip_rate, series_reports.department_trend_fits])
def test_lines_join_orders_once_for_their_departments(spark, sf001, report):
    joins = [s for s in _plan(report(spark, sf001)).split("\n") if "Join" in s and "LeftSemi" not in s]
    assert len(joins) == 2  # orders with labels, and the result with departments
