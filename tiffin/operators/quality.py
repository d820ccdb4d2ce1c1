"""Integrity audits over loaded tables: keys, references, row counts, spellings, name links.

Spark enforces no constraints, so the keys and references a relational schema would guard are
checked here as queries that list the offending rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.exprs import (
    CANCELLED,
    DELAYED,
    DELIVERED,
    count_decimal,
    exact_ratio,
    fold_text,
)
from tiffin.session import materialize

# Missing keys that fit in every executor's memory.
BROADCAST_KEYS = 2_000_000

EXPECTED_STATUSES = (DELIVERED, CANCELLED, DELAYED)


def primary_key_violations(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Key values that are NULL or held by more than one row, with how many rows hold them.

    One aggregation with map-side partial counts; all NULL keys form one row.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("records"))
    return counts.where((F.col("records") > 1) | F.col(key).isNull())


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``key`` matches no ``parent`` row, repeats included.

    The distinct keys that ``parent`` lacks are found first.  Up to ``BROADCAST_KEYS`` of them are sent
    to all tasks, so that rows are only read, never shuffled; more are joined as usual.
    """
    rows = child.where(F.col(key).isNotNull())
    missing = materialize(rows.select(key).distinct().join(parent.select(key), key, "left_anti"))
    if missing.count() <= BROADCAST_KEYS:
        missing = F.broadcast(missing)
    return rows.join(missing, key, "left_semi").select(*child.columns)


def table_row_counts(customers: DataFrame, restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Row count of each of the three tables, every row counted."""

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count("*").alias("records")).select(
            F.lit(name).alias("tbl"), "records"
        )

    return (
        count(customers, "customers")
        .unionByName(count(restaurants, "restaurants"))
        .unionByName(count(orders, "orders"))
    )


def status_spelling_audit(orders: DataFrame) -> DataFrame:
    """Order status values other than the three expected spellings (NULL included), with row
    counts and the trimmed lower-case form that shows which status each resembles."""
    odd = orders.where(
        F.col("order_status").isNull() | ~F.col("order_status").isin(*EXPECTED_STATUSES)
    )
    return odd.groupBy("order_status").agg(F.count("*").alias("rows")).withColumn(
        "folded_status", fold_text(F.col("order_status"))
    )


def order_restaurant_links(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Each distinct restaurant name written on orders, its order rows, and how many listed
    restaurants carry exactly that name or the same name after trimming and lower-casing.

    Both sides are aggregated to one row per name before joining, so a chain that holds a large
    share of all orders is a single row in the join.
    """
    names = (
        orders.where(F.col("restaurant_name").isNotNull())
        .groupBy("restaurant_name")
        .agg(F.count("*").alias("order_rows"))
    )
    listed = restaurants.where(F.col("restaurant_name").isNotNull())
    exact = listed.groupBy("restaurant_name").agg(F.count("*").alias("exact_matches"))
    folded = listed.groupBy(fold_text(F.col("restaurant_name")).alias("_folded")).agg(
        F.count("*").alias("folded_matches")
    )
    linked = names.join(exact, "restaurant_name", "left").join(
        folded, fold_text(F.col("restaurant_name")) == F.col("_folded"), "left"
    )
    return linked.select(
        "restaurant_name",
        "order_rows",
        F.coalesce("exact_matches", F.lit(0)).cast("bigint").alias("exact_matches"),
        F.coalesce("folded_matches", F.lit(0)).cast("bigint").alias("folded_matches"),
    )


def listed_vs_observed_rating(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Per listed restaurant name: branches, mean listed rating, rated delivered orders with
    exactly that name, their mean rating, and the gap between the two means (from the
    unrounded means), all exact and rounded once to 2 places."""
    listed = (
        restaurants.where(F.col("restaurant_name").isNotNull())
        .groupBy("restaurant_name")
        .agg(
            F.count("*").alias("branches"),
            F.sum("avg_rating").alias("_ls"),
            F.count("avg_rating").alias("_ln"),
        )
    )
    observed = (
        orders.where((F.col("order_status") == DELIVERED) & F.col("rating").isNotNull())
        .select("order_id", "restaurant_name", "rating", "order_status")
        .distinct()
        .groupBy("restaurant_name")
        .agg(F.count("*").alias("rated_orders"), F.sum("rating").alias("_os"))
    )
    joined = listed.join(observed, "restaurant_name", "left")
    listed_mean = F.try_divide(F.col("_ls"), count_decimal(F.col("_ln")))
    observed_mean = F.try_divide(F.col("_os"), count_decimal(F.col("rated_orders")))
    return joined.select(
        "restaurant_name",
        "branches",
        exact_ratio(F.col("_ls"), count_decimal(F.col("_ln")), 2, 4).alias("listed_rating"),
        F.coalesce("rated_orders", F.lit(0)).cast("bigint").alias("rated_orders"),
        exact_ratio(F.col("_os"), count_decimal(F.col("rated_orders")), 2, 3).alias(
            "observed_rating"
        ),
        F.round(observed_mean - listed_mean, 2).cast("decimal(5,2)").alias("rating_gap"),
    )


# Reference SQL (DuckDB) stating what the audits return.

PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT order_id, count(*) AS records FROM food_orders GROUP BY order_id
HAVING count(*) > 1 OR order_id IS NULL
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT o.* FROM food_orders AS o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM diners AS c WHERE c.customer_id = o.customer_id)
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'customers' AS tbl, count(*) AS records FROM diners
UNION ALL SELECT 'restaurants', count(*) FROM eateries
UNION ALL SELECT 'orders', count(*) FROM food_orders
"""

STATUS_SPELLING_AUDIT_SQL = """
SELECT order_status, count(*) AS rows,
       lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) AS folded_status
FROM food_orders
WHERE order_status IS NULL OR order_status NOT IN ('Delivered', 'Cancelled', 'Delayed')
GROUP BY order_status
"""

ORDER_RESTAURANT_LINKS_SQL = """
WITH n AS (
  SELECT restaurant_name, count(*) AS order_rows FROM food_orders
  WHERE restaurant_name IS NOT NULL GROUP BY restaurant_name
),
e AS (
  SELECT restaurant_name, count(*) AS k FROM eateries
  WHERE restaurant_name IS NOT NULL GROUP BY restaurant_name
),
f AS (
  SELECT lower(regexp_replace(restaurant_name, '^\\s+|\\s+$', '', 'g')) AS folded, count(*) AS k
  FROM eateries WHERE restaurant_name IS NOT NULL GROUP BY 1
)
SELECT n.restaurant_name, n.order_rows, coalesce(e.k, 0) AS exact_matches,
       coalesce(f.k, 0) AS folded_matches
FROM n LEFT JOIN e USING (restaurant_name)
LEFT JOIN f ON f.folded = lower(regexp_replace(n.restaurant_name, '^\\s+|\\s+$', '', 'g'))
"""

LISTED_VS_OBSERVED_RATING_SQL = """
WITH l AS (
  SELECT restaurant_name, count(*) AS branches,
         CAST(sum(avg_rating) * 10 AS HUGEINT) AS lt, count(avg_rating) AS ln
  FROM eateries WHERE restaurant_name IS NOT NULL GROUP BY restaurant_name
),
o AS (
  SELECT restaurant_name, count(*) AS rated_orders, CAST(sum(rating) * 10 AS HUGEINT) AS ot
  FROM (SELECT DISTINCT order_id, restaurant_name, rating, order_status FROM food_orders
        WHERE order_status = 'Delivered' AND rating IS NOT NULL)
  GROUP BY restaurant_name
),
j AS (
  SELECT l.restaurant_name, l.branches, l.lt, l.ln, o.rated_orders, o.ot,
         o.ot * l.ln - l.lt * o.rated_orders AS gap_num, o.rated_orders * l.ln AS gap_den
  FROM l LEFT JOIN o USING (restaurant_name)
)
SELECT restaurant_name, branches,
       CAST(CAST((20 * lt + ln) // (2 * ln) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(4, 2)) AS listed_rating,
       coalesce(rated_orders, 0) AS rated_orders,
       CAST(CAST((20 * ot + rated_orders) // (2 * rated_orders) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(3, 2)) AS observed_rating,
       CAST(CAST(sign(gap_num) * ((20 * abs(gap_num) + gap_den) // (2 * gap_den)) AS DECIMAL(38, 0))
            * 0.01 AS DECIMAL(5, 2)) AS rating_gap
FROM j
"""
