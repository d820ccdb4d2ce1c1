"""Column expressions shared by the analyses.

All ratios are computed in exact decimal arithmetic and rounded once, halves away from zero
(Spark's ``round`` is HALF_UP on decimals).  Doubles never enter a reported percentage or mean:
``23 * 100 / 80`` must give 28.8, which binary floating point gets wrong.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELIVERED = "Delivered"
CANCELLED = "Cancelled"
DELAYED = "Delayed"

DEFAULT_AS_OF = dt.date(2025, 1, 1)

_COUNT = T.DecimalType(20, 0)

# Upper edges (inclusive, in minutes) of the first four delivery-time buckets; the fifth is open.
DELIVERY_EDGES = (25, 35, 45, 55)
# Bucket labels of the detailed delivery report, fastest first.
DELIVERY_LABELS_LONG = (
    "≤25 mins (Lightning Fast)",
    "26–35 mins (Fast)",
    "36–45 mins (Acceptable)",
    "46–55 mins (Slow)",
    "55+ mins (Very Slow)",
)
# Bucket labels of the low-rating report and the per-area and per-cuisine splits, fastest first.
DELIVERY_LABELS_SHORT = ("≤25 mins", "26–35 mins", "36–45 mins", "46–55 mins", "55+ mins")

# Ratings strictly below this value count as low.
LOW_RATING = "3.5"

# Upper limits (inclusive, in days since the last delivered order) of Active, At Risk and Lapsing.
CHURN_LIMITS = (30, 60, 120)
# Churn classes in report order.
CHURN_CLASSES = ("Active", "At Risk", "Lapsing", "Churned")
# The same classes with the status badge shown in the per-customer churn table.
CHURN_BADGES = ("🟢 Active", "🟡 At Risk", "🟠 Lapsing", "🔴 Churned")


def delivered_mask() -> Column:
    """True for orders whose status is exactly ``Delivered``."""
    return F.col("order_status") == DELIVERED


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def count_decimal(c: Column) -> Column:
    """An integer count as a decimal, so that division stays exact."""
    return c.cast(_COUNT)


def exact_ratio(num: Column, den: Column, scale: int, precision: int) -> Column:
    """``num / den`` rounded once to ``scale`` places; NULL when ``den`` is 0 or NULL.

    Integer operands are widened to decimals first.  Spark's decimal division keeps at least
    14 fractional digits here, far more than needed to decide a half at ``scale`` places for
    any denominator below 10**12.
    """
    q = F.try_divide(num, den)
    return F.round(q, scale).cast(T.DecimalType(precision, scale))


def pct(part: Column, whole: Column, scale: int = 1, precision: int = 5) -> Column:
    """``part * 100 / whole`` for integer counts, exact, rounded once."""
    hundred = F.lit(100).cast(T.DecimalType(3, 0))
    return exact_ratio(count_decimal(part) * hundred, count_decimal(whole), scale, precision)


def exact_mean(total: Column, n: Column, scale: int, precision: int) -> Column:
    """Mean as ``sum / count`` of non-NULL values, exact, rounded once.

    Spark's decimal ``avg`` rounds to four extra places before the final rounding, which can
    move a result across a half; dividing the exact sum avoids that.
    """
    return exact_ratio(total, count_decimal(n), scale, precision)


def mean_of(col: str, scale: int, precision: int) -> Column:
    """Aggregate: exact mean of the non-NULL values of ``col``."""
    c = F.col(col)
    total = F.sum(c)
    return exact_mean(total, F.count(c), scale, precision)


def completed_months(start: Column, end: Column) -> Column:
    """Whole months from ``start`` to ``end`` (``end >= start``).

    A month is complete once the day of month is reached again, so 2023-01-15 to 2023-02-14 is 0
    and 2023-01-31 to 2023-02-28 is also 0.
    """
    return (
        (F.year(end) - F.year(start)) * 12
        + F.month(end)
        - F.month(start)
        - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)
    ).cast(T.IntegerType())


def month_label(d: Column) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    return F.date_format(d, "yyyy-MM")


def delivery_bucket(
    minutes: Column,
    labels: tuple[str, ...] = DELIVERY_LABELS_SHORT,
    edges: tuple[int, ...] = DELIVERY_EDGES,
) -> Column:
    """Label of a delivery time: the first bucket whose upper edge it does not exceed.

    NULL minutes fall through to the last (slowest) bucket.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label per edge plus one for the open bucket")
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(minutes <= edge, label) if expr is None else expr.when(minutes <= edge, label)
    return expr.otherwise(labels[-1])


def churn_class(
    days: Column,
    limits: tuple[int, ...] = CHURN_LIMITS,
    labels: tuple[str, ...] = CHURN_CLASSES,
) -> Column:
    """Churn class from days since the last delivered order; NULL days count as the last class."""
    if len(labels) != len(limits) + 1:
        raise ValueError("need one label per limit plus one for the open class")
    expr = None
    for limit, label in zip(limits, labels):
        expr = F.when(days <= limit, label) if expr is None else expr.when(days <= limit, label)
    return expr.otherwise(labels[-1])


def class_order(c: Column, labels: tuple[str, ...] = CHURN_CLASSES) -> Column:
    """Position (from 1) of a label in ``labels``; 0 when absent.  Used to sort report rows."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), c)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def fold_text(c: Column) -> Column:
    """Text with leading and trailing white space removed and lower-cased; NULL stays NULL."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def count_distinct_with_null(c: Column) -> Column:
    """Aggregate: distinct values of ``c``, counting NULL once as a value of its own."""
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))
