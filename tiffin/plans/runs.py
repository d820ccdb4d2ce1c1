"""Whole runs that write to the catalog: setup from the raw feeds with all four analyses, and the
nightly refresh of the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.exprs import churn_class
from tiffin.operators import churn, cohorts, delivery, merges, restaurants, rfm
from tiffin.plans import jobs
from tiffin.session import materialize
from tiffin.sources import tables as t
from tiffin.sources.catalog import DEFAULT_NAMESPACE, point_to_version, replace_table, write_version


def retention_analytics_run(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Load the three feeds into typed tables, then write every result set of the cohort,
    churn, delivery-and-restaurant and RFM analyses computed from the loaded tables.

    Returns one row per written result set with its table name and row count.  Each analysis
    reads the freshly written tables, so a rerun replaces every table with the same content.
    """
    counts = jobs.load_and_count(spark, root, namespace).collect()
    orders = spark.table(f"`{namespace}`.`orders`")
    customers = spark.table(f"`{namespace}`.`customers`")

    written: list[tuple[str, str, int]] = [
        ("setup", f"{namespace}.{r['tbl']}", r["records"]) for r in counts
    ]

    def write(analysis: str, df: DataFrame, name: str) -> None:
        table = replace_table(df, f"{namespace}.{name}")
        written.append((analysis, f"{namespace}.{name}", table.count()))

    activity = materialize(cohorts.cohort_activity(orders))
    write("cohorts", cohorts.retention_from_activity(activity), "cohort_retention")
    write("cohorts", cohorts.worst_from_activity(activity), "worst_cohorts")

    write("churn", churn.churn_status(orders, customers), "churn_status")
    write("churn", churn.churn_summary(orders), "churn_summary")
    write("churn", churn.win_backs(orders), "win_backs")

    write("delivery", delivery.delivery_rating_buckets(orders), "delivery_rating_buckets")
    write("delivery", delivery.delivery_low_rating_share(orders), "delivery_low_rating_share")
    stats = materialize(restaurants.restaurant_stats(orders))
    card = restaurants.scorecard_from_stats(stats)
    write("restaurants", card, "restaurant_scorecard")
    write("restaurants", restaurants.top_from_scorecard(card), "top_restaurants")

    segments = materialize(rfm.rfm_segments(orders))
    write("rfm", rfm.customers_from_segments(segments, customers), "rfm_customers")
    write("rfm", rfm.summary_from_segments(segments), "rfm_segment_summary")
    write("rfm", rfm.area_churn_from_scores(segments, customers), "area_churn")

    return spark.createDataFrame(written, "analysis string, table_name string, records bigint").select(
        "analysis", "table_name", F.col("records").cast("bigint")
    )


def nightly_retention_refresh(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Apply the customer and order feeds to the loaded tables and rebuild each customer's profile.

    The profile also has the churn class from before the update, so that changes can be seen.  Returns
    it as written.  All three tables are written first and only then take effect, one right after the
    other.  A run that stops before that leaves the old tables; the inputs are never changed, so a rerun
    always leaves the same three tables.
    """
    orders, customers = t.read_orders(spark, root), t.read_customers(spark, root)
    versions = {
        "nightly_customers": write_version(
            merges.merge_customer_updates(customers, t.read_customer_feed(spark, root)),
            f"{namespace}.nightly_customers",
        ),
        "nightly_orders": write_version(
            merges.merge_order_corrections(orders, t.read_order_feed(spark, root)), f"{namespace}.nightly_orders"
        ),
    }
    new_customers, new_orders = (spark.read.parquet(folder) for folder in versions.values())
    before = churn.customer_recency(orders).select(
        "customer_id", churn_class(F.col("days_since_last_order")).alias("previous_churn_status")
    )
    profile = (
        jobs.customer_retention_profile(new_orders, new_customers)
        .join(new_customers.select("customer_id", "city_area"), "customer_id")
        .join(before, "customer_id", "left")
        .select(
            "customer_id", "city_area", "cohort_month", "churn_status", "previous_churn_status",
            "rfm_segment", "delivered_orders",
        )
    )
    versions["nightly_profile"] = write_version(profile, f"{namespace}.nightly_profile")
    for name, folder in versions.items():
        written = point_to_version(spark, f"{namespace}.{name}", folder)
    return written
