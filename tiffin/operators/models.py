"""Models over per-customer RFM features, trained and applied with Spark ML.

* :func:`rfm_kmeans_clusters` groups customers into five clusters on standardised recency,
  frequency and monetary value.  Spark ML's k-means (k-means|| start) does the bulk of the
  work; a few exact Lloyd steps then run until the assignment no longer changes, so every
  centroid is exactly the mean of its members and every customer sits with its nearest
  centroid.  Each step is one pass over the customers plus a five-row collect.
* :func:`churn_propensity_model` scores each known customer's chance of placing no delivered
  order in the next six months with a logistic regression on RFM, tenure and area.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.exprs import as_date
from tiffin.operators.base import delivered_distinct
from tiffin.operators.rfm import rfm_metrics
from tiffin.session import materialize

CLUSTERS = 5
FEATURES = ("z_recency", "z_frequency", "z_monetary")


def standardized_rfm(orders: DataFrame, as_of=dt.date(2025, 1, 1)) -> DataFrame:
    """RFM metrics of customers with an id as z-scores (population standard deviation; 0 when
    a metric does not vary)."""
    m = rfm_metrics(orders, as_of).where(F.col("customer_id").isNotNull())
    m = m.select(
        "customer_id",
        F.col("recency_days").cast("double").alias("r"),
        F.col("frequency").cast("double").alias("f"),
        F.col("monetary").cast("double").alias("m"),
    )
    stats = m.agg(
        *[F.avg(c).alias(f"mu_{c}") for c in "rfm"],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in "rfm"],
    ).first()

    def z(c: str) -> Column:
        sd = stats[f"sd_{c}"] or 0.0
        if sd == 0:
            return F.lit(0.0)
        return (F.coalesce(F.col(c), F.lit(stats[f"mu_{c}"])) - F.lit(stats[f"mu_{c}"])) / F.lit(sd)

    return m.select(
        "customer_id",
        z("r").alias(FEATURES[0]),
        z("f").alias(FEATURES[1]),
        z("m").alias(FEATURES[2]),
    )


def _nearest(centers: list[list[float]]) -> Column:
    dists = [
        sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(FEATURES)) for c in centers
    ]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    return best


def _refine(points: DataFrame, centers: list[list[float]]):
    """Exact Lloyd steps from ``centers`` until no customer changes cluster.

    Each step lowers the total distance, so no assignment comes back and the steps end.
    """
    assigned = materialize(points.withColumn("cluster", _nearest(centers)))
    while True:
        rows = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
        means = {r["cluster"]: [r[f] for f in FEATURES] for r in rows}
        if len(means) < len(centers):
            # An emptied cluster restarts at the point farthest from its own centroid.
            own = [
                F.element_at(F.array(*[F.lit(c[i]) for c in centers]), F.col("cluster") + 1)
                for i in range(len(FEATURES))
            ]
            far = assigned.orderBy(
                sum((F.col(f) - own[i]) ** 2 for i, f in enumerate(FEATURES)).desc()
            ).first()
            for j in range(len(centers)):
                if j not in means:
                    means[j] = [far[f] for f in FEATURES]
        new_centers = [means[j] for j in range(len(centers))]
        reassigned = materialize(points.withColumn("cluster", _nearest(new_centers)))
        before = assigned.select("customer_id", F.col("cluster").alias("_before"))
        moved = (
            reassigned.join(before, "customer_id")
            .where(F.col("cluster") != F.col("_before"))
            .limit(1)
            .count()
        )
        assigned, centers = reassigned, new_centers
        if moved == 0:
            return assigned, centers


def rfm_kmeans_clusters(orders: DataFrame, k: int = CLUSTERS, seed: int = 11) -> DataFrame:
    """Cluster (0 to ``k - 1``) of every customer with an id, on standardised RFM."""
    points = materialize(standardized_rfm(orders))
    distinct_points = points.select(*FEATURES).distinct().limit(k).count()
    k_eff = min(k, distinct_points) if distinct_points else 1
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(points)
    model = KMeans(k=k_eff, seed=seed, maxIter=50, tol=0.0, featuresCol="_features").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned, _ = _refine(points, centers)
    return assigned.select("customer_id", F.col("cluster").cast("int").alias("cluster"))


# Cut-off dates: train on what was known mid-2024 and whether customers ordered in the next
# six months; score everyone as of the start of 2025.
TRAIN_CUTOFF = dt.date(2024, 7, 1)
TRAIN_HORIZON_END = dt.date(2024, 12, 31)
SCORE_CUTOFF = dt.date(2025, 1, 1)
# Category used for customers without an area.
NO_AREA = "(no area)"


def propensity_features(orders: DataFrame, customers: DataFrame, cutoff) -> DataFrame:
    """Per known customer with a delivered order dated before ``cutoff``: recency, frequency,
    monetary value and tenure at the cutoff, and their area."""
    c = as_date(cutoff)
    rows = delivered_distinct(orders, "customer_id", "order_date", "order_value").where(
        F.col("order_date") < c
    )
    per = rows.groupBy("customer_id").agg(
        F.datediff(c, F.max("order_date")).cast("double").alias("recency"),
        F.count("*").cast("double").alias("frequency"),
        F.coalesce(F.sum("order_value"), F.lit(0)).cast("double").alias("monetary"),
        F.datediff(c, F.min("order_date")).cast("double").alias("tenure"),
    )
    known = per.join(customers.select("customer_id", "city_area"), "customer_id")
    return known.select(
        "customer_id",
        F.log1p("recency").alias("log_recency"),
        F.log1p("frequency").alias("log_frequency"),
        F.log1p(F.greatest("monetary", F.lit(0.0))).alias("log_monetary"),
        F.log1p("tenure").alias("log_tenure"),
        (F.col("frequency") / (F.col("tenure") + 30.0)).alias("order_rate"),
        F.when(F.trim(F.col("city_area")) == "", F.lit(NO_AREA))
        .otherwise(F.coalesce("city_area", F.lit(NO_AREA)))
        .alias("area"),
    )


def churn_labels(orders: DataFrame, features: DataFrame, cutoff, horizon_end) -> DataFrame:
    """Label 1 for customers with no delivered order from ``cutoff`` to ``horizon_end``."""
    active = (
        delivered_distinct(orders, "customer_id", "order_date")
        .where(F.col("order_date").between(as_date(cutoff), as_date(horizon_end)))
        .select("customer_id")
        .distinct()
        .withColumn("_active", F.lit(1))
    )
    return features.join(active, "customer_id", "left").withColumn(
        "label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)
    ).drop("_active")


def _pipeline() -> Pipeline:
    numeric = ["log_recency", "log_frequency", "log_monetary", "log_tenure", "order_rate"]
    return Pipeline(
        stages=[
            StringIndexer(inputCol="area", outputCol="_area_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_area_ix"], outputCols=["_area_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=numeric, outputCol="_numeric"),
            StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True),
            VectorAssembler(inputCols=["_scaled", "_area_vec"], outputCol="features"),
            LogisticRegression(maxIter=100, regParam=0.001, labelCol="label"),
        ]
    )


def train_churn_model(orders: DataFrame, customers: DataFrame, cutoff=TRAIN_CUTOFF,
                      horizon_end=TRAIN_HORIZON_END):
    """Fit the churn pipeline on features at ``cutoff`` and labels up to ``horizon_end``."""
    train = churn_labels(orders, propensity_features(orders, customers, cutoff), cutoff, horizon_end)
    return _pipeline().fit(materialize(train)), train


def churn_propensity_model(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Chance (0 to 1) that each known customer with a delivered order makes no delivered order
    in the next six months, as of the start of 2025."""
    model, _ = train_churn_model(orders, customers)
    scored = model.transform(propensity_features(orders, customers, SCORE_CUTOFF))
    return scored.select(
        "customer_id", vector_to_array("probability")[1].alias("churn_probability")
    )
