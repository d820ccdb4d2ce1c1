"""Approximate queries stay within their stated error against the exact answers."""

from __future__ import annotations

import math
from tiffin.operators import cohorts
from tiffin.sources import tables as t


def test_approx_cohort_retention(spark, sf001):
    orders = t.read_orders(spark, sf001)
    exact = {(r.cohort_month, r.month_number): r for r in cohorts.cohort_retention(orders).collect()}
    est = {(r.cohort_month, r.month_number): r for r in cohorts.approx_cohort_retention(orders).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k].active_customers - exact[k].active_customers) / exact[k].active_customers
              for k in exact]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)
    assert all(abs(est[k].retention_pct - float(exact[k].retention_pct)) <= 5 for k in exact)
