"""Resolving customer records that belong to one person.

Two records are linked when their trimmed, lower-cased emails match or their usernames do;
persons are the connected groups of that link graph, followed to any depth.

The graph is never built pairwise (a shared address held by millions of records would give
trillions of pairs).  Each key group contributes a star instead: every member is linked to the
group's smallest id, found by an aggregation.  Stars have the same connected groups as the
full pairwise graph.  Groups are then found by min-label propagation with pointer jumping:
each round, a record takes the smallest label among itself and its neighbours, then the label of
that label.  Labels only shrink and always name a record of the same group, so at the fixed
point every record carries its group's smallest id.  Each round is a join and an aggregation
(partial aggregation keeps a hub cheap), and labels are checkpointed every round so lineage
stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.exprs import CHURN_CLASSES, DEFAULT_AS_OF, as_date, churn_class, fold_text
from tiffin.operators.churn import customer_recency
from tiffin.session import materialize


def _star_edges(records: DataFrame, key_col: str) -> DataFrame:
    keyed = records.select("customer_id", fold_text(F.col(key_col)).alias("_key")).where(
        F.col("_key").isNotNull() & (F.col("_key") != "")
    )
    hubs = keyed.groupBy("_key").agg(F.min("customer_id").alias("_hub"))
    return (
        keyed.join(hubs, "_key")
        .where(F.col("customer_id") != F.col("_hub"))
        .select(F.col("customer_id").alias("src"), F.col("_hub").alias("dst"))
    )


def person_links(records: DataFrame, keys: tuple[str, ...] = ("email", "username")) -> DataFrame:
    """Undirected star edges (both directions) linking records that share a folded key."""
    edges = None
    for k in keys:
        e = _star_edges(records, k)
        edges = e if edges is None else edges.unionByName(e)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected group, for ``nodes(id)`` and ``edges(src,
    dst)`` (both directions present).  Runs until no label changes."""
    edges = materialize(edges)
    labels = materialize(nodes.select("id", F.col("id").alias("label")))
    while True:
        incoming = edges.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label", F.lit(None).alias("before")
        )
        best = (
            labels.withColumn("before", F.col("label")).unionByName(incoming)
            .groupBy("id").agg(F.min("label").alias("label"), F.max("before").alias("before"))
        )
        pointers = labels.select(F.col("id").alias("label"), F.col("label").alias("_jump"))
        moved = materialize(
            best.join(pointers, "label", "left").select(
                "id", F.least("label", F.coalesce("_jump", "label")).alias("label"), "before"
            )
        )
        labels = moved.select("id", "label")
        if moved.where(F.col("label") != F.col("before")).isEmpty():
            return labels


def duplicate_customer_resolution(customers: DataFrame) -> DataFrame:
    """One row per customer record: the person it belongs to (smallest id of its group) and the
    number of records in that group (1 when unlinked)."""
    records = customers.select("customer_id", "email", "username")
    labels = connected_labels(
        records.select(F.col("customer_id").alias("id")), person_links(records)
    )
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("customer_id"), F.col("label").alias("person_id"), "group_size"
    )


def account_persons(*accounts: DataFrame) -> DataFrame:
    """The person behind each customer id of one or more account tables: (customer_id, person_id).

    An id in several tables is one account with the records of all.
    """
    records = [table.select("customer_id", "email", "username") for table in accounts]
    everyone = records[0]
    for more in records[1:]:
        everyone = everyone.unionByName(more)
    ids = everyone.select(F.col("customer_id").alias("id")).distinct()
    return connected_labels(ids, person_links(everyone)).toDF("customer_id", "person_id")


def churn_by_person(orders: DataFrame, persons: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn class per person with delivered orders, by the latest order of all their accounts.

    ``wrongly_churned`` counts accounts that look churned by themselves while the person still orders
    elsewhere.
    """
    recency = customer_recency(orders, as_of)
    own = churn_class(F.col("days_since_last_order")) == CHURN_CLASSES[-1]
    per_account = persons.join(recency, "customer_id", "left").withColumn(
        "churned", F.col("total_orders").isNotNull() & own
    )
    people = per_account.groupBy("person_id").agg(
        F.count("*").alias("accounts"), F.max("last_order_date").alias("last_order_date"),
        F.sum("total_orders").alias("total_orders"), F.count_if("churned").alias("churned"),
    ).where("total_orders IS NOT NULL")
    status = churn_class(F.datediff(as_date(as_of), F.col("last_order_date")))
    return people.withColumn("churn_status", status).select(
        "person_id", "accounts", "last_order_date", "total_orders", "churn_status",
        F.when(F.col("churn_status") != CHURN_CLASSES[-1], F.col("churned")).otherwise(0).alias("wrongly_churned"),
    )
