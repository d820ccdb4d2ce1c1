"""Model queries: k-means reaches a true fixed point; the churn model ranks well."""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tiffin.operators import models
from tiffin.sources import tables as t


def test_kmeans_is_a_fixed_point(spark, sf001):
    orders = t.read_orders(spark, sf001)
    clusters = models.rfm_kmeans_clusters(orders)
    points = models.standardized_rfm(orders)
    pdf = points.join(clusters, "customer_id").toPandas()
    assert sorted(pdf["cluster"].unique()) == [0, 1, 2, 3, 4]
    x = pdf[list(models.FEATURES)].to_numpy()
    centers = np.stack([x[pdf["cluster"] == k].mean(axis=0) for k in range(5)])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), pdf["cluster"].to_numpy()]
    assert (own <= d.min(axis=1) + 1e-9).all()


def test_churn_model_quality_and_range(spark, sf001):
    orders, customers = t.read_orders(spark, sf001), t.read_customers(spark, sf001)
    model, train = models.train_churn_model(orders, customers)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(train))
    assert auc >= 0.70
    scored = models.churn_propensity_model(orders, customers)
    probs = [r.churn_probability for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
