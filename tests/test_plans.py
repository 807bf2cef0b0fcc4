"""Plan checks: built-in expressions only, no single-partition sort of rows, pushed-down scans."""

from __future__ import annotations

import os

import pytest

from lapsekit.operators import features as fx
from lapsekit.plans.customers import clean_purchases


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator under each single-partition exchange."""
    lines = plan.splitlines()
    return [lines[i + 1].strip() for i, line in enumerate(lines) if "Exchange SinglePartition" in line and i + 1 < len(lines)]


def _bounded(child: str) -> bool:
    """A single partition is fine for partial aggregates (one row per task)
    and for the per-bucket totals of the rank helper (one row per bucket)."""
    return "HashAggregate(keys=[]" in child or "_bucket" in child


@pytest.fixture(scope="module")
def tx(spark, data_root):
    return clean_purchases(spark, os.path.join(data_root, "sf0.001"))


@pytest.mark.parametrize(
    "build",
    [
        lambda tx: fx.feature_matrix(tx),
        lambda tx: fx.purchase_gaps(tx),
        lambda tx: fx.churn_labels(tx),
    ],
)
def test_row_level_work_stays_in_the_jvm_and_partitioned(tx, build):
    plan = _plan(build(tx))
    assert "EvalPython" not in plan
    for child in _single_partition_inputs(plan):
        assert _bounded(child), child


def test_scan_prunes_columns_and_pushes_filters(tx):
    plan = _plan(fx.row_aggregates(tx))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(transaction_date), IsNotNull(amount)" in plan
    assert "ingested_at" not in plan and "category" not in plan
