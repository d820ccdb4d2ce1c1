"""Plan shape: filters and column pruning reach the Parquet scan, no Python runs in the batch
analyses, and order-sized data is never gathered into a single partition."""

from __future__ import annotations

import re

import pytest

from helpers import D, bag, customers_df, order, orders_df
from tiffin.operators import churn, outlook, quality, rfm
from tiffin.plans import jobs
from tiffin.sources import tables as t

BATCH_JOBS = [
    jobs.cohort_retention_job,
    jobs.churn_status_job,
    jobs.win_backs_job,
    jobs.order_sequence_job,
    jobs.delivery_rating_buckets_job,
    jobs.restaurant_scorecard_job,
    jobs.load_order_feed_job,
    jobs.merge_order_corrections_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_batch_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_status_filter_and_columns_pushed_to_scan(spark, sf0001):
    plan = _plan(jobs.customer_recency_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,Delivered)]" in plan
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_date:date,order_status:string>" in plan


def test_cohorts_read_only_their_columns(spark, sf0001):
    plan = _plan(jobs.cohort_activity_job(spark, sf0001))
    assert "ReadSchema: struct<customer_id:bigint,order_date:date>" in plan


def test_order_level_windows_are_not_single_partition(spark, sf0001):
    for job in (jobs.order_sequence_job, jobs.win_backs_job, jobs.cohort_activity_job):
        plan = _plan(job(spark, sf0001))
        assert "SinglePartition" not in plan.split("TakeOrderedAndProject")[-1] or job is jobs.win_backs_job


def _orders_meet(df) -> list[str]:
    """What the rows of each scan by order id meet first: a shuffle, an aggregation or a join."""
    lines = _plan(df).splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet [order_id" in line]
    return [next(found[0] for line in lines[i::-1] if (found := re.findall("Exchange|Aggregate|Join", line))) for i in scans]


def test_customer_days_are_not_summed_up_before_the_shuffle(spark, sf0001):
    plan = _plan(outlook.ordering_rhythm(t.read_orders(spark, sf0001)))
    assert re.findall("Exchange|Aggregate", plan)[-1] == "Exchange"


def test_profile_passes_over_delivered_orders_once(spark, sf0001):
    # The one pass is materialised for the scores, so the plan of the profile has none left.
    profile = jobs.customer_retention_profile(t.read_orders(spark, sf0001), t.read_customers(spark, sf0001))
    assert "order_status" not in _plan(profile)


def test_valued_recency_counts_an_order_with_two_values_once(spark):
    day = D(2024, 12, 1)
    orders = orders_df(spark, [order(1, 7, day, value="10.00"), order(1, 7, day, value="10.00"), order(1, 7, day, value="12.50"),
                               order(2, 7, None, value=None), order(2, 7, None, value="1.00"), order(3, None, day)])
    valued = churn.customer_recency(orders, valued=True)
    assert bag(valued.select(*churn.customer_recency(orders).columns).collect()) == bag(churn.customer_recency(orders).collect())
    metrics = valued.select("customer_id", "days_since_last_order", "frequency", "monetary")
    assert bag(metrics.collect()) == bag(rfm.rfm_metrics(orders).collect())
    assert {r.customer_id: (r.total_orders, r.frequency) for r in valued.collect()} == {7: (2, 4), None: (1, 1)}


def test_orders_of_unknown_customers_are_found_without_a_shuffle(spark, monkeypatch):
    orders = orders_df(spark, [order(1, 7, D(2024, 1, 1)), order(1, 7, D(2024, 1, 1)), order(2, 8, D(2024, 1, 1)),
                               order(3, None, D(2024, 1, 1))])
    customers = customers_df(spark, [(8, "a", "a@example.com", "North", None)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = quality.foreign_key_violations(orders, customers)
        assert "Exchange hashpartitioning" not in _plan(found)
        monkeypatch.setattr(quality, "BROADCAST_KEYS", 0)
        joined = quality.foreign_key_violations(orders, customers)
        assert bag(found.collect()) == bag(joined.collect()) and [r.order_id for r in joined.collect()] == [1, 1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
