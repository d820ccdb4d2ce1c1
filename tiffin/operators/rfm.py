"""Recency-frequency-monetary (RFM) scoring and segments.

Over delivered orders, each customer gets recency (days from the last order to ``as_of``),
frequency (distinct delivered orders) and monetary value (their exact sum).  Each metric is cut
into quintiles by position, exactly as ``NTILE(5)`` would, with ties broken by customer id:
recency descending (the most recent get 5), frequency and monetary ascending.  The scores are
computed by the distributed exact tiles of :mod:`tiffin.functions.tiles`, never in one task.

Scoring uses every customer with a delivered order (the NULL-id customer too); joins to the
customers table come afterwards, so they never change a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.exprs import DEFAULT_AS_OF, as_date, exact_mean, pct
from tiffin.functions.tiles import exact_ntile
from tiffin.operators.base import delivered_distinct
from tiffin.session import materialize

TILES = 5

# Segment rules, first match wins: (label, condition on r, f and m scores).  The sixth rule can
# never fire because the fifth already takes every row it would match; it is kept so that the
# rule order, and so every label, stays as specified.
SEGMENT_RULES = (
    ("Champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("Loyal Customers", "r >= 3 AND f >= 3 AND m >= 3"),
    ("New Customers", "r >= 4 AND f <= 2"),
    ("Potential Loyalists", "r >= 3 AND f >= 3 AND m <= 2"),
    ("At Risk", "r <= 2 AND f >= 3 AND m >= 3"),
    ("Cannot Lose Them", "r <= 2 AND f >= 4 AND m >= 4"),
    ("Lost / Churned", "r <= 2 AND f <= 2"),
    ("Promising", "r = 3 AND f <= 2"),
)
FALLBACK_SEGMENT = "Need Attention"
CHURNED_SEGMENT = "Lost / Churned"


def rfm_metrics(orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer over distinct delivered orders.

    ``as_of`` is not a filter; the NULL-id customer is one row.
    """
    rows = delivered_distinct(orders, "customer_id", "order_date", "order_value")
    agg = rows.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count("*").alias("frequency"),
        F.sum("order_value").alias("monetary"),
    )
    return agg.select(
        "customer_id",
        F.datediff(as_date(as_of), F.col("_last")).alias("recency_days"),
        "frequency",
        F.col("monetary").cast(T.DecimalType(18, 2)).alias("monetary"),
    )


def score_metrics(metrics: DataFrame, tiles: int = TILES, **tile_options) -> DataFrame:
    """Quintile scores, their code and total for a per-customer metrics table.

    The table is materialised once (reliable checkpoint) because the exact tiles read it
    several times.  Further columns of it are kept.
    """
    base = materialize(metrics)
    n = base.count()
    scored = exact_ntile(
        base, [("recency_days", True), ("customer_id", False)], tiles, "r_score", n, **tile_options
    )
    scored = exact_ntile(
        scored, [("frequency", False), ("customer_id", False)], tiles, "f_score", n, **tile_options
    )
    scored = exact_ntile(
        scored, [("monetary", False), ("customer_id", False)], tiles, "m_score", n, **tile_options
    )
    return scored.select(
        *metrics.columns,
        "r_score",
        "f_score",
        "m_score",
        F.concat(
            F.col("r_score").cast("string"),
            F.col("f_score").cast("string"),
            F.col("m_score").cast("string"),
        ).alias("rfm_code"),
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast(T.IntegerType()).alias(
            "rfm_total"
        ),
    )


def rfm_scores(orders: DataFrame, as_of=DEFAULT_AS_OF, **tile_options) -> DataFrame:
    """RFM metrics with their quintile scores, ``rfm_code`` (e.g. ``'545'``) and ``rfm_total``
    (3 to 15), over every customer with a delivered order."""
    return score_metrics(rfm_metrics(orders, as_of), **tile_options)


def with_segments(scores: DataFrame) -> DataFrame:
    """Add ``rfm_segment`` to a scores table."""
    names = {"r": "r_score", "f": "f_score", "m": "m_score"}
    seg = None
    for label, condition in SEGMENT_RULES:
        cond = F.expr(" ".join(names.get(tok, tok) for tok in condition.split(" ")))
        seg = F.when(cond, label) if seg is None else seg.when(cond, label)
    return scores.withColumn("rfm_segment", seg.otherwise(FALLBACK_SEGMENT))


def rfm_segments(orders: DataFrame, as_of=DEFAULT_AS_OF, **tile_options) -> DataFrame:
    """Scores with the segment label from the ordered rules."""
    return with_segments(rfm_scores(orders, as_of, **tile_options))


def segments_from_recency(recency: DataFrame, **tile_options) -> DataFrame:
    """Scores and segment labels from valued :func:`tiffin.operators.churn.customer_recency` rows, with
    their ``total_orders``."""
    metrics = recency.select(
        "customer_id", F.col("days_since_last_order").alias("recency_days"), "frequency", "monetary", "total_orders"
    )
    return with_segments(score_metrics(metrics, **tile_options))


def customers_from_segments(segments: DataFrame, customers: DataFrame) -> DataFrame:
    known = segments.join(customers.select("customer_id", "username", "city_area"), "customer_id")
    return known.select(
        "customer_id",
        "username",
        "city_area",
        "recency_days",
        "frequency",
        F.round("monetary", 0).cast(T.DecimalType(18, 0)).alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        "rfm_code",
        "rfm_total",
        "rfm_segment",
    ).orderBy(F.col("rfm_total").desc(), F.col("customer_id"))


def rfm_customers(
    orders: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF, **tile_options
) -> DataFrame:
    """The RFM table of known customers with username and area, monetary shown in whole units.
    Sorted by ``rfm_total`` descending, then customer id."""
    return customers_from_segments(rfm_segments(orders, as_of, **tile_options), customers)


def summary_from_segments(segments: DataFrame) -> DataFrame:
    counts = segments.groupBy("rfm_segment").agg(
        F.count("*").alias("customer_count"),
        F.sum("monetary").alias("_m"),
        F.count("monetary").alias("_mn"),
        F.sum("frequency").alias("_f"),
        F.count("frequency").alias("_fn"),
        F.sum("recency_days").alias("_r"),
        F.count("recency_days").alias("_rn"),
    )
    total = F.sum("customer_count").over(Window.partitionBy())
    out = counts.select(
        "rfm_segment",
        "customer_count",
        pct(F.col("customer_count"), total).alias("pct_of_customers"),
        exact_mean(F.col("_m"), F.col("_mn"), 0, 18).alias("avg_revenue"),
        exact_mean(F.col("_f").cast(T.DecimalType(20, 0)), F.col("_fn"), 1, 10).alias("avg_orders"),
        exact_mean(F.col("_r").cast(T.DecimalType(20, 0)), F.col("_rn"), 0, 10).alias(
            "avg_days_since_last_order"
        ),
    )
    return out.orderBy(F.col("avg_revenue").desc_nulls_last(), F.col("rfm_segment"))


def rfm_segment_summary(orders: DataFrame, as_of=DEFAULT_AS_OF, **tile_options) -> DataFrame:
    """Per non-empty segment: customers, their share, and mean revenue, orders and days since
    the last order (means over customers).  Sorted by mean revenue, largest first."""
    return summary_from_segments(rfm_segments(orders, as_of, **tile_options))


def area_churn_from_scores(scores: DataFrame, customers: DataFrame) -> DataFrame:
    known = scores.join(customers.select("customer_id", "city_area"), "customer_id")
    churned = (F.col("r_score") <= 2) & (F.col("f_score") <= 2)
    counts = known.groupBy("city_area").agg(
        F.count("*").alias("total_customers"), F.count_if(churned).alias("churned_count")
    )
    return counts.select(
        "city_area",
        "total_customers",
        "churned_count",
        pct(F.col("churned_count"), F.col("total_customers")).alias("churn_pct"),
    ).orderBy(F.col("churn_pct").desc_nulls_last(), F.col("city_area").asc_nulls_first())


def area_churn(
    orders: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF, **tile_options
) -> DataFrame:
    """Per area of known scored customers: the share whose recency and frequency scores are
    both 2 or lower.  Sorted by that share, highest first, then area."""
    return area_churn_from_scores(rfm_scores(orders, as_of, **tile_options), customers)


def rfm_segments_by_area(
    orders: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF, **tile_options
) -> DataFrame:
    """Known customers per area and segment, with the segment's share of the area."""
    segs = rfm_segments(orders, as_of, **tile_options)
    known = segs.join(customers.select("customer_id", "city_area"), "customer_id")
    counts = known.groupBy("city_area", "rfm_segment").agg(F.count("*").alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("city_area"))
    return counts.select(
        "city_area", "rfm_segment", "customers", pct(F.col("customers"), total).alias("pct_of_area")
    )


def segments_before(orders: DataFrame, cutoff, **tile_options) -> DataFrame:
    """Segments scored at ``cutoff`` from delivered orders dated before it."""
    seen = orders.where(F.col("order_date") < as_date(cutoff))
    return rfm_segments(seen, cutoff, **tile_options)


NO_SEGMENT = "None"


def rfm_segment_migration(
    orders: DataFrame,
    before=dt.date(2024, 7, 1),
    after=dt.date(2025, 1, 1),
    **tile_options,
) -> DataFrame:
    """Customers moving between segments from the ``before`` scoring to the ``after`` scoring,
    each over orders dated before its day; a customer missing from a scoring is ``None`` there.
    The two scorings are joined with a full outer join on a NULL-safe customer key."""
    a = segments_before(orders, before, **tile_options).select(
        F.struct("customer_id").alias("_k"), F.col("rfm_segment").alias("_from")
    )
    b = segments_before(orders, after, **tile_options).select(
        F.struct("customer_id").alias("_k"), F.col("rfm_segment").alias("_to")
    )
    moved = a.join(b, "_k", "full").select(
        F.coalesce("_from", F.lit(NO_SEGMENT)).alias("from_segment"),
        F.coalesce("_to", F.lit(NO_SEGMENT)).alias("to_segment"),
    )
    return moved.groupBy("from_segment", "to_segment").agg(F.count("*").alias("customers"))


# Reference SQL (DuckDB) stating what the RFM queries return.  DuckDB's NTILE runs in one
# process; it is the plain statement of the tiles that the distributed version reproduces.

_SCORES_CTE = """
WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_date, order_value FROM food_orders
  WHERE order_status = 'Delivered'
),
m AS (
  SELECT customer_id,
         CAST(date_diff('day', max(order_date), DATE '2025-01-01') AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(sum(order_value) AS DECIMAL(18, 2)) AS monetary
  FROM d GROUP BY customer_id
),
t AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id ASC NULLS FIRST) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS m_score
  FROM m
),
scores AS (
  SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
         CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
         CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total
  FROM t
),
segments AS (
  SELECT *, CASE
      WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
      WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
      WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
      WHEN r_score >= 3 AND f_score >= 3 AND m_score <= 2 THEN 'Potential Loyalists'
      WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'At Risk'
      WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'Cannot Lose Them'
      WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost / Churned'
      WHEN r_score = 3 AND f_score <= 2 THEN 'Promising'
      ELSE 'Need Attention' END AS rfm_segment
  FROM scores
)
"""

RFM_METRICS_SQL = _SCORES_CTE + "SELECT customer_id, recency_days, frequency, monetary FROM m"

RFM_SCORES_SQL = _SCORES_CTE + "SELECT * FROM scores"

RFM_SEGMENTS_SQL = _SCORES_CTE + "SELECT * FROM segments"

RFM_CUSTOMERS_SQL = _SCORES_CTE + """
SELECT s.customer_id, c.username, c.city_area, s.recency_days, s.frequency,
       CAST(round(s.monetary, 0) AS DECIMAL(18, 0)) AS monetary, s.r_score, s.f_score, s.m_score,
       s.rfm_code, s.rfm_total, s.rfm_segment
FROM segments AS s JOIN diners AS c ON c.customer_id = s.customer_id
ORDER BY s.rfm_total DESC, s.customer_id
"""

RFM_SEGMENT_SUMMARY_SQL = _SCORES_CTE + """
, g AS (
  SELECT rfm_segment, count(*) AS customer_count,
         CAST(sum(monetary) * 100 AS HUGEINT) AS cents, count(monetary) AS n_m,
         CAST(sum(frequency) AS HUGEINT) AS f, count(frequency) AS n_f,
         CAST(sum(recency_days) AS HUGEINT) AS r, count(recency_days) AS n_r
  FROM segments GROUP BY rfm_segment
)
SELECT rfm_segment, customer_count,
       CAST(CAST((2000 * customer_count + sum(customer_count) OVER ())
                 // (2 * sum(customer_count) OVER ()) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(5, 1))
         AS pct_of_customers,
       CAST((2 * cents + 100 * n_m) // (200 * n_m) AS DECIMAL(18, 0)) AS avg_revenue,
       CAST(CAST((20 * f + n_f) // (2 * n_f) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(10, 1)) AS avg_orders,
       CAST(sign(r) * ((2 * abs(r) + n_r) // (2 * n_r)) AS DECIMAL(10, 0)) AS avg_days_since_last_order
FROM g ORDER BY avg_revenue DESC NULLS LAST, rfm_segment
"""

AREA_CHURN_SQL = _SCORES_CTE + """
, g AS (
  SELECT c.city_area, count(*) AS total_customers,
         count(*) FILTER (WHERE s.r_score <= 2 AND s.f_score <= 2) AS churned_count
  FROM scores AS s JOIN diners AS c ON c.customer_id = s.customer_id GROUP BY c.city_area
)
SELECT city_area, total_customers, churned_count,
       CAST(CAST((2000 * churned_count + total_customers) // (2 * total_customers) AS DECIMAL(38, 0))
            * 0.1 AS DECIMAL(5, 1)) AS churn_pct
FROM g ORDER BY churn_pct DESC NULLS LAST, city_area ASC NULLS FIRST
"""

RFM_SEGMENTS_BY_AREA_SQL = _SCORES_CTE + """
, g AS (
  SELECT c.city_area, s.rfm_segment, count(*) AS customers
  FROM segments AS s JOIN diners AS c ON c.customer_id = s.customer_id GROUP BY 1, 2
)
SELECT city_area, rfm_segment, customers,
       CAST(CAST((2000 * customers + sum(customers) OVER (PARTITION BY city_area))
                 // (2 * sum(customers) OVER (PARTITION BY city_area)) AS DECIMAL(38, 0)) * 0.1
            AS DECIMAL(5, 1)) AS pct_of_area
FROM g
"""

SEGMENT_BY_COHORT_SQL = _SCORES_CTE + """
, f AS (
  SELECT customer_id, strftime(min(order_date), '%Y-%m') AS cohort_month FROM food_orders
  WHERE customer_id IS NOT NULL GROUP BY customer_id
),
g AS (
  SELECT f.cohort_month, coalesce(s.rfm_segment, 'Unscored') AS rfm_segment, count(*) AS customers
  FROM f LEFT JOIN segments AS s ON s.customer_id = f.customer_id GROUP BY 1, 2
)
SELECT cohort_month, rfm_segment, customers,
       CAST(CAST((2000 * customers + sum(customers) OVER (PARTITION BY cohort_month))
                 // (2 * sum(customers) OVER (PARTITION BY cohort_month)) AS DECIMAL(38, 0)) * 0.1
            AS DECIMAL(5, 1)) AS pct_of_cohort
FROM g
"""

CUSTOMER_RETENTION_PROFILE_SQL = _SCORES_CTE + """
, f AS (
  SELECT customer_id, strftime(min(order_date), '%Y-%m') AS cohort_month FROM food_orders
  GROUP BY customer_id
),
rec AS (
  SELECT customer_id, count(*) AS delivered,
         date_diff('day', max(order_date), DATE '2025-01-01') AS days
  FROM (SELECT DISTINCT order_id, customer_id, order_date FROM food_orders
        WHERE order_status = 'Delivered')
  GROUP BY customer_id
)
SELECT c.customer_id, f.cohort_month,
       CASE WHEN rec.customer_id IS NULL THEN NULL
            WHEN rec.days <= 30 THEN 'Active' WHEN rec.days <= 60 THEN 'At Risk'
            WHEN rec.days <= 120 THEN 'Lapsing' ELSE 'Churned' END AS churn_status,
       s.rfm_segment, coalesce(rec.delivered, 0) AS delivered_orders
FROM diners AS c
LEFT JOIN f ON f.customer_id = c.customer_id
LEFT JOIN rec ON rec.customer_id = c.customer_id
LEFT JOIN segments AS s ON s.customer_id = c.customer_id
"""
