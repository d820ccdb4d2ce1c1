"""What to expect of customers: retention of young cohorts, the chance that a customer is still one, and
which experiences make customers slip.

The models are fitted on counts of equal cases, which Spark computes.  Only sums of a fixed number of
terms reach the driver.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.exprs import CANCELLED, DEFAULT_AS_OF, DELAYED, DELIVERED, LOW_RATING, as_date
from tiffin.operators.base import dealt_by
from tiffin.operators.cohorts import cohort_activity
from tiffin.operators.dispatch import SLOW_MINS
from tiffin.operators.lifetimes import SLIPPING_DAYS
from tiffin.session import materialize

FORECAST_MONTHS = 6


def cohort_retention_forecast(orders: DataFrame, as_of=DEFAULT_AS_OF, months: int = FORECAST_MONTHS) -> DataFrame:
    """Expected active customers of each cohort in its months, up to ``months``, that ``as_of`` cuts short.

    A cohort's last complete month is carried on by the growth from month to month of all older
    cohorts together.  Incomplete months are not used.
    """
    cutoff = F.year(as_date(as_of)) * 12 + F.month(as_date(as_of))
    start = F.substring("cohort_month", 1, 4).cast("int") * 12 + F.substring("cohort_month", 6, 2).cast("int")
    activity = materialize(
        cohort_activity(orders).withColumn("last_complete_month", cutoff - start - 2).where("last_complete_month >= 0")
    )
    month, last, active = F.col("month_number"), F.col("last_complete_month"), F.col("active_customers")
    # Each count is the start of the step to the next month, and the end of the step before.
    none = F.lit(None).cast("bigint")
    steps = F.array(
        F.struct(month.alias("step"), F.when(month < last, active).alias("before"), none.alias("after")),
        F.struct((month - 1).alias("step"), none.alias("before"), F.when(month <= last, active).alias("after")),
    )
    growth = activity.select(F.inline(steps)).groupBy("step").agg(
        F.coalesce(F.try_divide(F.sum("after"), F.sum("before")), F.lit(0.0)).alias("growth")
    )
    cohorts = activity.groupBy("cohort_month", "last_complete_month").agg(
        F.max("cohort_size").alias("cohort_size"),
        F.coalesce(F.max(F.when(month == last, active)), F.lit(0)).alias("active"),
    ).where(last < months)
    ahead = cohorts.withColumn("step", F.explode(F.sequence(last, F.lit(months - 1)))).join(growth, "step", "left")
    so_far = (
        Window.partitionBy("cohort_month").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expected = F.col("active") * F.product(F.coalesce("growth", F.lit(0.0))).over(so_far)
    return ahead.withColumn("expected_active", expected).select(
        "cohort_month",
        (F.col("step") + 1).cast("int").alias("month_number"),
        "cohort_size",
        last.cast("int").alias("last_complete_month"),
        "expected_active",
        (F.col("expected_active") * 100 / F.col("cohort_size")).alias("expected_retention_pct"),
    )


# --- chance that a customer is still one ----------------------------------------------------


def ordering_rhythm(orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer: delivered days after the first, days from first to last, and from first to ``as_of``."""
    rows = orders.where(
        (F.col("order_status") == DELIVERED) & F.col("customer_id").isNotNull() & (F.col("order_date") < as_date(as_of))
    ).select("customer_id", "order_date")
    days = dealt_by(rows, "customer_id", "order_date").distinct()
    return days.groupBy("customer_id").agg(
        (F.count("*") - 1).cast("int").alias("repeat_days"),
        F.datediff(F.max("order_date"), F.min("order_date")).alias("active_span"),
        F.datediff(as_date(as_of), F.min("order_date")).alias("observed_span"),
    )


def _log_odds_left(r: float, alpha: float, a: float, b: float) -> Column:
    """Logarithm of the odds that a customer left after the last order; minus infinity without repeats."""
    x = F.col("repeat_days")
    pause = F.log(F.lit(alpha) + F.col("observed_span")) - F.log(F.lit(alpha) + F.col("active_span"))
    return F.when(x > 0, math.log(a) - F.log(F.lit(b) - 1 + x) + (F.lit(r) + x) * pause).otherwise(-math.inf)


def _spans_fit(spans: DataFrame, p: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of the spans at ``p`` = (r, alpha, a, b), with its gradient and Hessian.

    One pass over the distinct spans, 15 sums.
    """
    r, alpha, a, b = map(float, p)
    x, n = F.col("repeat_days"), F.col("customers")
    stay, leave = F.lit(alpha) + F.col("observed_span"), F.lit(alpha) + F.col("active_span")
    odds = F.col("odds")
    rows = spans.withColumn("odds", _log_odds_left(r, alpha, a, b)).select(
        n.alias("n"), (1 / (1 + F.exp(-odds))).alias("w"), (F.lit(r) + x).alias("rx"), stay.alias("s"), leave.alias("l"),
        # The logarithm of 1 + e^odds, which may be too large for a number itself.
        (r * math.log(alpha) - (F.lit(r) + x) * F.log(stay)
         + F.greatest(odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(odds)))).alias("value"),
        F.when(x > 0, 1 / (F.lit(b) - 1 + x)).otherwise(0.0).alias("q"),
    )
    w = F.col("w")
    stayed = [-F.log("s"), -F.col("rx") / F.col("s"), F.lit(0.0), F.lit(0.0)]
    gone = [-F.log("l"), -F.col("rx") / F.col("l"), F.lit(1 / a), -F.col("q")]
    curves = {
        (0, 1): 1 / alpha - (1 - w) / F.col("s") - w / F.col("l"),
        (1, 1): -r / alpha**2 + (1 - w) * F.col("rx") / F.pow("s", F.lit(2)) + w * F.col("rx") / F.pow("l", F.lit(2)),
        (2, 2): -w / a**2,
        (3, 3): w * F.col("q") * F.col("q"),
    }
    base = [math.log(alpha), r / alpha, 0.0, 0.0]
    terms = {"value": F.col("value")}
    for i in range(4):
        terms[f"g{i}"] = F.lit(base[i]) + (1 - w) * stayed[i] + w * gone[i]
        for j in range(i, 4):
            bend = w * (1 - w) * (gone[i] - stayed[i]) * (gone[j] - stayed[j])
            terms[f"h{i}{j}"] = bend + curves.get((i, j), F.lit(0.0))
    sums = rows.agg(*[F.sum(F.col("n") * term).alias(name) for name, term in terms.items()]).first()
    hessian = np.array([[sums[f"h{min(i, j)}{max(i, j)}"] for j in range(4)] for i in range(4)])
    return sums["value"], np.array([sums[f"g{i}"] for i in range(4)]), hessian


def _repeats_fit(more_than: np.ndarray, p: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The part of the log-likelihood that depends on numbers of repeats alone, and its derivatives.

    ``more_than[i]`` customers have more than ``i`` repeats; gamma functions reduce to sums over them.
    """
    r, _, a, b = p
    i = np.arange(len(more_than))
    value = more_than @ (np.log(r + i) + np.log(b + i) - np.log(a + b + i))
    first = [more_than @ (1 / (c + i)) for c in (r, b, a + b)]
    second = [more_than @ (1 / (c + i) ** 2) for c in (r, b, a + b)]
    gradient = np.array([first[0], 0, -first[2], first[1] - first[2]])
    hessian = np.diag([-second[0], 0, 0, -second[1]])
    hessian[2:, 2:] += second[2]
    return value, gradient, hessian


def fit_ordering_rhythm(rhythm: DataFrame, tolerance: float = 1e-11, max_steps: int = 200) -> tuple[float, ...]:
    """Maximum-likelihood parameters (r, alpha, a, b) of the BG/NBD model for all customers together.

    Customers order at their own steady rate until they leave, which they may do after each order.
    Newton steps in the logarithms of the parameters, damped until the likelihood rises, end once a
    step promises less than ``tolerance`` per customer.  Spans are whole days, so their distinct
    combinations are far fewer than customers.
    """
    spans = materialize(
        rhythm.groupBy("repeat_days", "active_span", "observed_span").agg(F.count("*").alias("customers"))
    )
    # One row per number of repeats, which the number of days bounds.
    repeats = spans.groupBy("repeat_days").agg(F.sum("customers").alias("customers")).collect()
    if not repeats:
        return 1.0, 1.0, 1.0, 1.0
    counts = np.zeros(max(row.repeat_days for row in repeats) + 1)
    for row in repeats:
        counts[row.repeat_days] = row.customers
    customers, more_than = counts.sum(), counts.sum() - np.cumsum(counts)

    def fit(logs: np.ndarray):
        p = np.exp(logs)
        parts = zip(_spans_fit(spans, p), _repeats_fit(more_than, p))
        value, gradient, hessian = (left + right for left, right in parts)
        return value / customers, p * gradient / customers, (np.diag(p * gradient) + np.outer(p, p) * hessian) / customers

    logs, damping = np.log([1.0, 30.0, 1.0, 3.0]), 1e-3
    value, gradient, hessian = fit(logs)
    for _ in range(max_steps):
        scales, axes = np.linalg.eigh(-hessian)
        along = axes.T @ gradient
        step = axes @ (along / (np.abs(scales) + damping))
        step *= min(1.0, 2.0 / np.abs(step).max()) if step.any() else 1.0
        if gradient @ step < tolerance:
            break
        tried = np.clip(logs + step, -20, 20)
        new = fit(tried)
        if new[0] >= value - 1e-13 * abs(value):
            logs, (value, gradient, hessian), damping = tried, new, damping / 10
        else:
            damping = max(damping, 1e-9) * 10
    return tuple(map(float, np.exp(logs)))


def customer_alive_probability(orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Chance that each customer with a delivered order before ``as_of`` is still a customer.

    The same pause means more for a customer who used to order every week than for an occasional one.
    """
    rhythm = ordering_rhythm(orders, as_of)
    odds = _log_odds_left(*fit_ordering_rhythm(rhythm))
    return rhythm.withColumn("alive_probability", 1 / (1 + F.exp(odds)))


# --- what makes customers slip --------------------------------------------------------------

FACTORS = ("slow_delivery", "low_rating", "unrated", "first_order", "after_failure")


def slipping_cases(orders: DataFrame, last_day="2024-11-01") -> DataFrame:
    """Delivered orders up to ``last_day``, counted by the five factors and by whether the customer slipped.

    A customer has slipped who has no delivered order in the ``SLIPPING_DAYS`` days after.  Windows run
    over a customer's days, not orders, and at most 48 rows come out.
    """
    rows = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select(
        "order_id", "customer_id", "order_date", "order_status", "delivery_time_mins", "rating"
    ).distinct()
    is_delivered = F.coalesce(F.col("order_status") == DELIVERED, F.lit(False))
    slow = F.coalesce(F.col("delivery_time_mins") >= SLOW_MINS, F.lit(True))
    low = F.col("rating") < F.lit(Decimal(LOW_RATING))
    opinion = {
        (0, 0): ~low,
        (1, 0): low,
        (0, 1): F.col("rating").isNull(),
    }
    kinds = {
        (late, *rated): is_delivered & (slow if late else ~slow) & test
        for late in (0, 1) for rated, test in opinion.items()
    }
    days = rows.groupBy("customer_id", "order_date").agg(
        F.max(is_delivered).alias("delivered"),
        F.max(F.coalesce(F.col("order_status").isin(CANCELLED, DELAYED), F.lit(False))).alias("failed"),
        *[F.count_if(test).alias("n{}{}{}".format(*kind)) for kind, test in kinds.items()],
    )
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    delivered_on = F.when(F.col("delivered"), F.col("order_date"))
    following = F.min(delivered_on).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    earlier = F.min(delivered_on).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    history = days.withColumns({
        "slipped": F.coalesce(F.datediff(following, "order_date") > SLIPPING_DAYS, F.lit(True)).cast("int"),
        "first_order": earlier.isNull().cast("int"),
        "after_failure": F.coalesce(F.lag("failed").over(by_day), F.lit(False)).cast("int"),
    }).where(F.col("delivered") & (F.col("order_date") <= as_date(last_day)))
    cells = F.array(*[
        F.struct(*[F.lit(v).alias(name) for name, v in zip(FACTORS, kind)], F.col("n{}{}{}".format(*kind)).alias("orders"))
        for kind in kinds
    ])
    return (
        history.select("slipped", "first_order", "after_failure", F.inline(cells)).where("orders > 0")
        .groupBy(*FACTORS, "slipped").agg(F.sum("orders").alias("orders"))
    )


def logistic_coefficients(cases: np.ndarray, slipped: np.ndarray, total: np.ndarray, steps: int = 30) -> list[float | None]:
    """Unpenalised maximum-likelihood coefficients of a logistic regression on grouped cases.

    ``None`` stands for a coefficient without a unique finite value: its column depends on others, or it
    still grows after ``steps`` Newton steps because it separates the outcomes.
    """
    if not len(cases):
        return [None] * cases.shape[1]

    def likelihood(beta: np.ndarray) -> float:
        z = cases @ beta
        return float(slipped @ z - total @ np.logaddexp(0, z))

    beta, moved = np.zeros(cases.shape[1]), np.zeros(cases.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(cases @ beta)))
        # Scaled by the square roots of the weights, the least-squares solution is the Newton step.
        root = np.sqrt(np.maximum(total * p * (1 - p), 1e-300))
        moved = np.linalg.lstsq(cases * root[:, None], (slipped - total * p) / root, rcond=1e-12)[0]
        while likelihood(beta + moved) < likelihood(beta) - 1e-9 * total.sum() and np.abs(moved).max() > 1e-12:
            moved = moved / 2
        beta = beta + moved
    unique = np.diag(np.linalg.pinv(cases) @ cases) > 1 - 1e-9
    return [float(b) if u and abs(m) < 1e-6 else None for b, u, m in zip(beta, unique, moved)]


def churn_drivers(orders: DataFrame, last_day="2024-11-01") -> DataFrame:
    """How much each experience raises the odds that a customer slips, the others held equal."""
    counted = slipping_cases(orders, last_day).collect()
    groups: dict[tuple[int, ...], list[int]] = {}
    for row in counted:
        group = groups.setdefault(tuple(row[name] for name in FACTORS), [0, 0])
        group[0] += row.orders * row.slipped
        group[1] += row.orders
    cases = np.array([(1, *key) for key in groups], dtype=float).reshape(-1, 1 + len(FACTORS))
    slipped, total = np.array(list(groups.values()), dtype=float).reshape(-1, 2).T
    coefficients = logistic_coefficients(cases, slipped, total)[1:]
    rows = [
        (name, int(total @ cases[:, i]), int(slipped @ cases[:, i]), None if c is None else math.exp(c))
        for i, (name, c) in enumerate(zip(FACTORS, coefficients), start=1)
    ]
    return orders.sparkSession.createDataFrame(
        rows, "factor string, orders bigint, slipped_orders bigint, odds_ratio double"
    )
