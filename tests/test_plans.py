"""Physical plans of the jobs: everything stays in the JVM, and no window gathers a whole table."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tillroll import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Jobs whose only unpartitioned windows run over at most k rows after a limit,
# or over one row per value range.
SMALL_GLOBAL_WINDOWS = {"top_products_by_revenue", "revenue_ranking"}

JOBS = [
    "clean_customers",
    "clean_products",
    "clean_transactions",
    "loaded_transactions",
    "customer_revenue_exact_cents",
    "revenue_by_category",
    "revenue_by_customer_month",
    "product_revenue_summary",
    "top_products_by_revenue",
    "top_customers_per_category",
    "first_purchase_cohorts",
    "orphan_cause_breakdown",
    "raw_quality_profile",
    "stage_row_counts",
    "category_revenue_share_by_month",
    "arrival_lag_distribution",
    "revenue_by_domain_month",
    "email_domain_customer_counts",
    "customer_purchase_counts",
    "orphan_transactions",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_and_partitions_windows(spark, tiny_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, tiny_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    # A window spec that starts with a sort order (or with the frame) has no partition key.
    unpartitioned = re.findall(r"windowspecdefinition\((?:[^,()]* (?:ASC|DESC)|specifiedwindowframe)", plan)
    if name in SMALL_GLOBAL_WINDOWS:
        assert unpartitioned
    else:
        assert not unpartitioned, unpartitioned[:1]


def test_keep_first_trims_before_the_shuffle(spark, tiny_dir):
    plan = plan_text(jobs.clean_transactions(spark, tiny_dir))
    assert "WindowGroupLimit" in plan and ", Partial" in plan
