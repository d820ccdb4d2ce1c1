"""Alerts for orders that stay open too long, while the delivery log arrives as a stream.

The state store keeps each order's distinct event times, so events may come late, twice and in any
order.  Time is that of the latest event seen.  After each micro-batch three folders get a part named
by the batch, which a replayed batch overwrites:

* ``pending``: orders whose alert is not due yet.  An alert becomes due because other orders' events move
  time on, so the next batch looks at these again.  They are the orders placed within the limit.
* ``clock``: the latest event time, in microseconds.
* ``alerts``: the orders that are due an alert, as far as the batch touched them or they became due.  A late
  event that disproves an alert adds a row that withdraws it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.dispatch import SLOW_MINS
from tiffin.sources import tables as t
from tiffin.streaming.order_streams import state_location

LOG_SCHEMA = "order_id bigint, event string, event_at timestamp"
_PENDING = (
    "order_id bigint, placed_at timestamp, ends array<timestamp>, pick_ups array<timestamp>, latest timestamp, "
    "alert_at timestamp"
)
_CLOCK = "clock bigint"
_ALERTS = "order_id bigint, placed_at timestamp, alert_at timestamp, stage string, ended_at timestamp, raised boolean"


def _order_states(log: DataFrame, limit_mins: int) -> DataFrame:
    """Per order: placing, when its alert is due, its end and pick-up times, and its latest event."""
    def times(*kinds: str) -> F.Column:
        return F.when(F.col("event").isin(*kinds), F.col("event_at"))

    events = log.where(
        F.col("event").isin("placed", "picked_up", "delivered", "cancelled") & F.col("event_at").isNotNull()
    )
    return events.groupBy("order_id").agg(
        F.min(times("placed")).alias("placed_at"),
        F.collect_set(times("delivered", "cancelled")).alias("ends"),
        F.collect_set(times("picked_up")).alias("pick_ups"),
        F.max("event_at").alias("latest"),
    ).withColumn("alert_at", F.col("placed_at") + F.expr(f"INTERVAL {int(limit_mins)} MINUTES"))


def _alert_rows(due: DataFrame) -> DataFrame:
    def in_time(name: str) -> F.Column:
        return F.exists(name, lambda at: (at >= F.col("placed_at")) & (at < F.col("alert_at")))

    return due.select(
        "order_id",
        "placed_at",
        "alert_at",
        F.when(in_time("pick_ups"), "picked_up").otherwise("placed").alias("stage"),
        F.array_min(F.filter("ends", lambda at: at >= F.col("alert_at"))).alias("ended_at"),
        (~in_time("ends")).alias("raised"),
    )


def watch_slow_deliveries(
    spark: SparkSession,
    folder: str,
    limit_mins: int = SLOW_MINS,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> str:
    """Run the alert stream over the log files that have landed in ``folder``; returns its state folder.

    A later call goes on where this one stopped.
    """
    location = location or state_location(spark, "slow_deliveries", f"{folder}|{limit_mins}")
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    states = _order_states(reader.parquet(folder), limit_mins)

    def part(name: str, batch_id: int) -> str:
        return f"{location}/{name}/batch={batch_id:012d}"

    # Empty parts before the first batch, which reads them as it does those of any batch before it.
    for name, schema in {"pending": _PENDING, "clock": _CLOCK, "alerts": _ALERTS}.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(part(name, -1))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        read = batch.sparkSession.read
        touched = batch.persist()
        earlier = read.schema(_CLOCK).parquet(part("clock", batch_id - 1))
        clock = touched.select(F.unix_micros(F.max("latest")).alias("clock")).unionByName(earlier)
        clock.agg(F.max("clock").alias("clock")).write.mode("overwrite").parquet(part("clock", batch_id))
        before, now = (
            F.timestamp_micros(F.lit(row.clock if row else None).cast("long"))
            for row in (earlier.first(), read.schema(_CLOCK).parquet(part("clock", batch_id)).first())
        )
        waiting = read.schema(_PENDING).parquet(part("pending", batch_id - 1))
        current = touched.unionByName(waiting.join(touched.select("order_id"), "order_id", "left_anti"))
        current.where(F.col("alert_at") > now).write.mode("overwrite").parquet(part("pending", batch_id))
        # Events can only move an order's alert to an earlier time, so one due later than the last batch's
        # time was never raised and needs no withdrawal.
        alerts = _alert_rows(current.where(F.col("alert_at") <= now))
        alerts = alerts.where(F.col("raised") | (F.col("alert_at") <= before))
        alerts.write.mode("overwrite").parquet(part("alerts", batch_id))
        touched.unpersist()

    query = (
        states.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{location}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return location


def read_slow_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """The alerts that stand: the latest row of each order, unless it withdraws the alert."""
    parts = spark.read.schema(f"{_ALERTS}, batch bigint").parquet(f"{location}/alerts")
    latest = parts.groupBy("order_id").agg(
        F.max_by(F.struct("placed_at", "alert_at", "stage", "ended_at", "raised"), "batch").alias("alert")
    )
    return latest.where("alert.raised").select(
        "order_id", "alert.placed_at", "alert.alert_at", "alert.stage", "alert.ended_at"
    )


def slow_delivery_alerts_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Alerts after everything in the delivery log has been taken in."""
    folder = f"{root.rstrip('/')}/{t.DELIVERY_LOG}[.]parquet"
    return read_slow_deliveries(spark, watch_slow_deliveries(spark, folder))
