"""Runnable jobs: read the tables under a folder, run one analysis, return its DataFrame.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet table per name
(``food_orders``, ``diners``, ``eateries`` and the raw feeds ``order_feed``, ``diner_feed``,
``eatery_feed``).  Jobs that write tables take a ``namespace`` too; they write through
:func:`tiffin.sources.catalog.replace_table`, so reruns replace their tables atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators import (
    churn,
    cohorts,
    delivery,
    dispatch,
    history,
    lifetimes,
    merges,
    outlook,
    quality,
    restaurants,
    rfm,
    trends,
)
from tiffin.sources import feeds
from tiffin.sources import tables as t
from tiffin.sources.csv_files import csv_lines
from tiffin.sources.catalog import DEFAULT_NAMESPACE, replace_table
from tiffin.session import materialize

# --- cohorts -----------------------------------------------------------------------------


def cohort_assignment_job(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_assignment(t.read_orders(spark, root))


def order_month_offsets_job(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.order_month_offsets(t.read_orders(spark, root))


def cohort_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_activity(t.read_orders(spark, root))


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_retention(t.read_orders(spark, root))


def worst_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.worst_cohorts(t.read_orders(spark, root))


def cohort_retention_by_area_job(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_retention_by_area(
        t.read_orders(spark, root), t.read_customers(spark, root)
    )


def monthly_active_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.monthly_active_customers(t.read_orders(spark, root))


def cohort_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_revenue(t.read_orders(spark, root))


def approx_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.approx_cohort_retention(t.read_orders(spark, root))


def cohort_report(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Retention grid and worst cohorts, both written; returns the grid as written.

    The activity grid is computed once from one read of the orders and materialised; both
    tables derive from it.
    """
    activity = materialize(cohorts.cohort_activity(t.read_orders(spark, root)))
    grid = replace_table(
        cohorts.retention_from_activity(activity), f"{namespace}.cohort_retention"
    )
    replace_table(cohorts.worst_from_activity(activity), f"{namespace}.worst_cohorts")
    return grid.orderBy("cohort_month", "month_number")


# --- churn -------------------------------------------------------------------------------


def order_sequence_job(spark: SparkSession, root: str) -> DataFrame:
    return churn.order_sequence(t.read_orders(spark, root))


def order_gap_events_job(spark: SparkSession, root: str) -> DataFrame:
    return churn.order_gap_events(t.read_orders(spark, root))


def customer_recency_job(spark: SparkSession, root: str) -> DataFrame:
    return churn.customer_recency(t.read_orders(spark, root))


def churn_status_job(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_status(t.read_orders(spark, root), t.read_customers(spark, root))


def churn_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_summary(t.read_orders(spark, root))


def win_backs_job(spark: SparkSession, root: str) -> DataFrame:
    return churn.win_backs(t.read_orders(spark, root))


def gap_length_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return churn.gap_length_distribution(t.read_orders(spark, root))


def churn_status_by_area_job(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_status_by_area(t.read_orders(spark, root), t.read_customers(spark, root))


def churn_status_history_job(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_status_history(t.read_orders(spark, root))


def first_order_experience_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return churn.first_order_experience_retention(t.read_orders(spark, root))


def rating_band_churn_job(spark: SparkSession, root: str) -> DataFrame:
    return churn.rating_band_churn(t.read_orders(spark, root))


def cancellation_churn_link_job(spark: SparkSession, root: str) -> DataFrame:
    return churn.cancellation_churn_link(t.read_orders(spark, root))


def restaurant_churn_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    return churn.restaurant_churn_exposure(t.read_orders(spark, root))


def area_delivery_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    return churn.area_delivery_buckets(t.read_orders(spark, root), t.read_customers(spark, root))


def churn_report(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Churn classes per customer, the class summary and the top win-backs, all written;
    returns the per-customer table as written.

    The distinct delivered orders are read once and materialised; all three derive from them.
    """
    orders = t.read_orders(spark, root)
    base = materialize(
        orders.where(F.col("order_status") == "Delivered")
        .select("order_id", "customer_id", "order_date", "order_status")
        .distinct()
    )
    status = replace_table(
        churn.churn_status(base, t.read_customers(spark, root)), f"{namespace}.churn_status"
    )
    replace_table(churn.churn_summary(base), f"{namespace}.churn_summary")
    replace_table(churn.win_backs(base), f"{namespace}.win_backs")
    return status.orderBy(F.col("days_since_last_order").desc(), "customer_id")


# --- delivery and restaurants ------------------------------------------------------------


def delivery_rating_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_rating_buckets(t.read_orders(spark, root))


def delivery_low_rating_share_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_low_rating_share(t.read_orders(spark, root))


def delivery_buckets_by_cuisine_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_buckets_by_cuisine(t.read_orders(spark, root))


def delivery_rating_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_rating_correlation(t.read_orders(spark, root))


def restaurant_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return restaurants.restaurant_stats(t.read_orders(spark, root))


def restaurant_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return restaurants.restaurant_scorecard(t.read_orders(spark, root))


def top_restaurants_job(spark: SparkSession, root: str) -> DataFrame:
    return restaurants.top_restaurants(t.read_orders(spark, root))


def repeat_customers_by_restaurant_job(spark: SparkSession, root: str) -> DataFrame:
    return restaurants.repeat_customers_by_restaurant(t.read_orders(spark, root))


def restaurant_rating_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.restaurant_rating_trend(t.read_orders(spark, root))


def restaurant_new_customer_share_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.restaurant_new_customer_share(t.read_orders(spark, root))


def weekday_order_pattern_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.weekday_order_pattern(t.read_orders(spark, root), t.read_customers(spark, root))


def delivery_restaurant_report(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Both delivery bucket reports, the scorecard and the top five, all written; returns the
    scorecard as written.  The restaurant measures are computed once and materialised."""
    orders = t.read_orders(spark, root)
    stats = materialize(restaurants.restaurant_stats(orders))
    card = restaurants.scorecard_from_stats(stats)
    written = replace_table(card, f"{namespace}.restaurant_scorecard")
    replace_table(delivery.delivery_rating_buckets(orders), f"{namespace}.delivery_rating_buckets")
    replace_table(
        delivery.delivery_low_rating_share(orders), f"{namespace}.delivery_low_rating_share"
    )
    replace_table(restaurants.top_from_scorecard(card), f"{namespace}.top_restaurants")
    return written.orderBy(F.col("avg_rating").desc_nulls_last(), "restaurant_name", "cuisine_type")


# --- RFM ---------------------------------------------------------------------------------


def rfm_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_metrics(t.read_orders(spark, root))


def rfm_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_scores(t.read_orders(spark, root))


def rfm_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_segments(t.read_orders(spark, root))


def rfm_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_customers(t.read_orders(spark, root), t.read_customers(spark, root))


def rfm_segment_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_segment_summary(t.read_orders(spark, root))


def area_churn_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm.area_churn(t.read_orders(spark, root), t.read_customers(spark, root))


def rfm_segments_by_area_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_segments_by_area(t.read_orders(spark, root), t.read_customers(spark, root))


def rfm_segment_migration_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_segment_migration(t.read_orders(spark, root))


def customer_lifetime_value_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.customer_lifetime_value(t.read_orders(spark, root))


def reorder_interval_by_segment_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.reorder_interval_by_segment(t.read_orders(spark, root))


def new_vs_returning_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.new_vs_returning_revenue(t.read_orders(spark, root))


def area_delivery_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.area_delivery_trend(t.read_orders(spark, root), t.read_customers(spark, root))


def cuisine_switching_job(spark: SparkSession, root: str) -> DataFrame:
    return trends.cuisine_switching(t.read_orders(spark, root))


def rfm_report(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The RFM customer table, segment summary and area churn, all from one scoring, all
    written; returns the customer table as written."""
    segments = materialize(rfm.rfm_segments(t.read_orders(spark, root)))
    customers = t.read_customers(spark, root)
    table = replace_table(
        rfm.customers_from_segments(segments, customers), f"{namespace}.rfm_customers"
    )
    replace_table(rfm.summary_from_segments(segments), f"{namespace}.rfm_segment_summary")
    replace_table(rfm.area_churn_from_scores(segments, customers), f"{namespace}.area_churn")
    return table.orderBy(F.col("rfm_total").desc(), "customer_id")


# --- profiles ----------------------------------------------------------------------------


def segment_by_cohort(orders: DataFrame) -> DataFrame:
    """Customers per first-order cohort and current RFM segment (``Unscored`` without a
    delivered order), with the segment's share of the cohort."""
    from pyspark.sql import Window

    from tiffin.functions.exprs import pct

    first = cohorts.cohort_assignment(orders).where(F.col("customer_id").isNotNull())
    segs = rfm.rfm_segments(orders).select("customer_id", "rfm_segment")
    joined = first.join(segs, "customer_id", "left").select(
        "cohort_month", F.coalesce("rfm_segment", F.lit("Unscored")).alias("rfm_segment")
    )
    counts = joined.groupBy("cohort_month", "rfm_segment").agg(F.count("*").alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "rfm_segment", "customers", pct(F.col("customers"), total).alias("pct_of_cohort")
    )


def segment_by_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    return segment_by_cohort(t.read_orders(spark, root))


def customer_retention_profile(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per known customer: cohort month, churn class, RFM segment and delivered order
    count (0, with NULL class and segment, when nothing was delivered).

    Class, count and segment come from one pass over the delivered orders."""
    from tiffin.functions.exprs import churn_class

    first = cohorts.cohort_assignment(orders).select("customer_id", "cohort_month")
    segs = rfm.segments_from_recency(churn.customer_recency(orders, valued=True)).select(
        "customer_id",
        churn_class(F.col("recency_days")).alias("churn_status"),
        F.col("total_orders").alias("_delivered"),
        "rfm_segment",
    )
    return (
        customers.select("customer_id")
        .join(first, "customer_id", "left")
        .join(segs, "customer_id", "left")
        .select(
            "customer_id",
            "cohort_month",
            "churn_status",
            "rfm_segment",
            F.coalesce("_delivered", F.lit(0)).cast("bigint").alias("delivered_orders"),
        )
    )


def customer_retention_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_retention_profile(t.read_orders(spark, root), t.read_customers(spark, root))


# --- lifetimes and history ---------------------------------------------------------------


def customer_survival_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return lifetimes.customer_survival_curve(t.read_orders(spark, root))


def churn_diagnosis_job(spark: SparkSession, root: str) -> DataFrame:
    return lifetimes.churn_diagnosis(t.read_orders(spark, root), t.read_customers(spark, root))


def rating_drop_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery.rating_drop_threshold(t.read_orders(spark, root))


def customer_history_job(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Versions of all customer records, written as a table and read back."""
    versions = history.customer_history(t.read_customers(spark, root), t.read_customer_feed(spark, root))
    return replace_table(versions, f"{namespace}.customer_history")


def order_area_at_time_job(spark: SparkSession, root: str) -> DataFrame:
    versions = history.customer_history(t.read_customers(spark, root), t.read_customer_feed(spark, root))
    return history.order_area_at_time(t.read_orders(spark, root), versions)


def retention_campaign_list_job(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """The contact list, written as a table and read back."""
    contacts = cohorts.retention_campaign_list(t.read_orders(spark, root), t.read_customers(spark, root))
    return replace_table(contacts, f"{namespace}.retention_campaign")


def churn_by_person_job(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Write which person holds each account and each person's churn class; return the latter."""
    from tiffin.operators import identity

    accounts = identity.account_persons(t.read_customers(spark, root), t.read_table(spark, root, t.GUEST_ACCOUNTS))
    persons = replace_table(accounts, f"{namespace}.account_persons")
    return replace_table(identity.churn_by_person(t.read_orders(spark, root), persons), f"{namespace}.churn_by_person")


def delivery_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_timeline(t.read_table(spark, root, t.DELIVERY_LOG))


def delivery_hours_report(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Write the delivery timeline and, from it, delivery minutes and ratings by hour; return the latter."""
    timeline = replace_table(delivery_timeline_job(spark, root), f"{namespace}.delivery_timeline")
    hours = dispatch.delivery_hours(timeline, t.read_orders(spark, root))
    return replace_table(hours, f"{namespace}.delivery_hours").orderBy("hour")


def delivery_load_peaks_job(spark: SparkSession, root: str) -> DataFrame:
    return dispatch.delivery_load_peaks(
        delivery_timeline_job(spark, root), t.read_orders(spark, root), t.read_customers(spark, root)
    )


def cohort_retention_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return outlook.cohort_retention_forecast(t.read_orders(spark, root))


def customer_alive_probability_job(spark: SparkSession, root: str) -> DataFrame:
    return outlook.customer_alive_probability(t.read_orders(spark, root))


def churn_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    return outlook.churn_drivers(t.read_orders(spark, root))


def revenue_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    orders = t.read_orders(spark, root)
    columns = ["order_id", "order_date", "order_value", "order_status"]
    return merges.revenue_restatement(
        orders, merges.merge_order_corrections(orders, t.read_order_feed(spark, root), columns)
    )


# --- quality -----------------------------------------------------------------------------


def primary_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.primary_key_violations(t.read_orders(spark, root), "order_id")


def foreign_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.foreign_key_violations(
        t.read_orders(spark, root), t.read_customers(spark, root), "customer_id"
    )


def table_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_row_counts(
        t.read_customers(spark, root), t.read_restaurants(spark, root), t.read_orders(spark, root)
    )


def status_spelling_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.status_spelling_audit(t.read_orders(spark, root))


def order_restaurant_links_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_restaurant_links(
        t.read_orders(spark, root), t.read_restaurants(spark, root)
    )


def listed_vs_observed_rating_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.listed_vs_observed_rating(
        t.read_restaurants(spark, root), t.read_orders(spark, root)
    )


# --- feeds, merges and setup -------------------------------------------------------------


def _load(lines: DataFrame, rules, name: str, namespace: str) -> DataFrame:
    """Write the table ``name`` and its rejected lines; return the table as read back."""
    parsed = materialize(feeds.parse_lines(lines, rules))
    replace_table(feeds.rejected_from(parsed, name), f"{namespace}.{name}_quarantine")
    return replace_table(feeds.load_from(parsed, rules), f"{namespace}.{name}")


def load_order_feed_job(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    return _load(t.read_order_feed(spark, root), feeds.ORDER_RULES, feeds.SOURCE_ORDERS, namespace)


def load_customer_feed_job(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    lines = t.read_customer_feed(spark, root)
    return _load(lines, feeds.CUSTOMER_RULES, feeds.SOURCE_CUSTOMERS, namespace)


def load_restaurant_feed_job(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    lines = t.read_restaurant_feed(spark, root)
    return _load(lines, feeds.RESTAURANT_RULES, feeds.SOURCE_RESTAURANTS, namespace)


def load_csv_files(
    spark: SparkSession, customers: str, restaurants: str, orders: str,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Load three CSV paths into the customers, restaurants and orders tables, each with its
    rejected lines beside it, and return the orders table."""
    for path, rules, name in (
        (customers, feeds.CUSTOMER_RULES, feeds.SOURCE_CUSTOMERS),
        (restaurants, feeds.RESTAURANT_RULES, feeds.SOURCE_RESTAURANTS),
        (orders, feeds.ORDER_RULES, feeds.SOURCE_ORDERS),
    ):
        loaded = _load(csv_lines(spark, path, rules), rules, name, namespace)
    return loaded


def quarantine_bad_feed_lines_job(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    bad = feeds.quarantine_bad_feed_lines(
        t.read_order_feed(spark, root),
        t.read_customer_feed(spark, root),
        t.read_restaurant_feed(spark, root),
    )
    return replace_table(bad, f"{namespace}.quarantine")


def column_type_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return feeds.column_type_violations(t.read_order_feed(spark, root))


def feed_arrival_lateness_job(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_arrival_lateness(t.read_order_feed(spark, root))


def merge_order_corrections_job(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    merged = merges.merge_order_corrections(
        t.read_orders(spark, root), t.read_order_feed(spark, root)
    )
    return replace_table(merged, f"{namespace}.orders_merged")


def merge_customer_updates_job(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    merged = merges.merge_customer_updates(
        t.read_customers(spark, root), t.read_customer_feed(spark, root)
    )
    return replace_table(merged, f"{namespace}.customers_merged")


def orphan_orders_after_customer_merge_job(spark: SparkSession, root: str) -> DataFrame:
    return merges.orphan_orders_after_customer_merge(
        t.read_orders(spark, root), t.read_customers(spark, root), t.read_customer_feed(spark, root)
    )


def replace_orders_table_job(
    spark: SparkSession, root: str, target: str = f"{DEFAULT_NAMESPACE}.orders_copy"
) -> DataFrame:
    """Write the orders table to ``target`` (replacing it) and return it as read back."""
    return replace_table(t.read_orders(spark, root), target)


def load_and_count(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Setup: load the three feeds into typed tables, replace them, write the quarantine, and
    return the row count of each written table."""
    order_lines = t.read_order_feed(spark, root)
    customer_lines = t.read_customer_feed(spark, root)
    restaurant_lines = t.read_restaurant_feed(spark, root)
    written = {
        "customers": replace_table(
            feeds.load_customer_feed(customer_lines), f"{namespace}.customers"
        ),
        "restaurants": replace_table(
            feeds.load_restaurant_feed(restaurant_lines), f"{namespace}.restaurants"
        ),
        "orders": replace_table(feeds.load_order_feed(order_lines), f"{namespace}.orders"),
    }
    replace_table(
        feeds.quarantine_bad_feed_lines(order_lines, customer_lines, restaurant_lines),
        f"{namespace}.quarantine",
    )
    return quality.table_row_counts(
        written["customers"], written["restaurants"], written["orders"]
    )


# --- approximate, identity and models ----------------------------------------------------


def approx_rfm_scores_job(spark: SparkSession, root: str) -> DataFrame:
    from tiffin.operators import approx

    return approx.approx_rfm_scores(t.read_orders(spark, root))


def approx_restaurant_delivery_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    from tiffin.operators import approx

    return approx.approx_restaurant_delivery_percentiles(t.read_orders(spark, root))


def approx_unique_customers_per_restaurant_job(spark: SparkSession, root: str) -> DataFrame:
    from tiffin.operators import approx

    return approx.approx_unique_customers_per_restaurant(t.read_orders(spark, root))


def duplicate_customer_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    from tiffin.operators import identity

    return identity.duplicate_customer_resolution(t.read_customers(spark, root))


def rfm_kmeans_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    from tiffin.operators import models

    return models.rfm_kmeans_clusters(t.read_orders(spark, root))


def churn_propensity_model_job(spark: SparkSession, root: str) -> DataFrame:
    from tiffin.operators import models

    return models.churn_propensity_model(t.read_orders(spark, root), t.read_customers(spark, root))
