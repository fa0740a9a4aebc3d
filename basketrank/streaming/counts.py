"""Running counts of order events arriving as a stream.

Both are plain streaming aggregations: Spark keeps the per-key state in its
state store and emits the updated rows of each batch, which are written to
per-batch folders (a replayed batch replaces its own output). Distinct
consumers per product come from a streaming de-duplication of (product,
consumer) pairs followed by a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from basketrank.operators.ratings import filter_valid
from basketrank.streaming.batches import latest_per_key, read_batches, write_batch


def _start(stream: DataFrame, sink, checkpoint: str, mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


def consumer_totals_query(events: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Per consumer: valid events and the largest ``seq``, kept current as events arrive."""
    totals = filter_valid(events).groupBy(
        F.col("baseConsumer.consumerId").alias("consumerId")).agg(
        F.count(F.lit(1)).alias("n_c"), F.max("seq").alias("last_seq"))
    return _start(totals, lambda df, batch_id: write_batch(df, out, batch_id), checkpoint,
                  "update", available_now)


def consumer_totals(spark: SparkSession, out: str) -> DataFrame:
    """The current totals: each consumer's newest update."""
    updates = read_batches(spark, out)
    if updates is None:
        return spark.createDataFrame([], "consumerId int, n_c bigint, last_seq bigint")
    return latest_per_key(updates, ["consumerId"]).select("consumerId", "n_c", "last_seq")


def _valid_keys(events: DataFrame) -> DataFrame:
    return filter_valid(events).select(
        "seq", "productId", F.col("baseConsumer.consumerId").alias("consumerId"),
        F.col("orderElementChangeType").eqNullSafe("DELETION").alias("deleted"))


def product_activity_query(events: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> list[StreamingQuery]:
    """Per product: valid events, deletions, distinct consumers and the largest ``seq``.

    Two streaming queries over the same source, each with its own checkpoint:
    event counts per product, and consumers per product counted after a
    streaming de-duplication of (product, consumer) pairs. Both keep their
    state in the state store, keyed and partitioned by product.
    """
    valid = _valid_keys(events)
    activity = valid.groupBy("productId").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.col("deleted").cast("bigint")).alias("n_deletions"),
        F.max("seq").alias("last_seq"))
    consumers = (valid.dropDuplicates(["productId", "consumerId"]).groupBy("productId")
                 .agg(F.count(F.lit(1)).alias("n_consumers")))
    return [
        _start(activity, lambda df, batch_id: write_batch(df, f"{out}/events", batch_id),
               f"{checkpoint}/events", "update", available_now),
        _start(consumers, lambda df, batch_id: write_batch(df, f"{out}/consumers", batch_id),
               f"{checkpoint}/consumers", "update", available_now),
    ]


def product_activity(spark: SparkSession, out: str) -> DataFrame:
    """The current product activity: the newest update of each product from both queries."""
    events = read_batches(spark, f"{out}/events")
    consumers = read_batches(spark, f"{out}/consumers")
    if events is None or consumers is None:
        return spark.createDataFrame([], "productId bigint, n_events bigint, n_deletions bigint,"
                                         " n_consumers bigint, last_seq bigint")
    return (latest_per_key(events, ["productId"])
            .join(latest_per_key(consumers, ["productId"]), "productId")
            .select("productId", "n_events", F.col("n_deletions").cast("bigint"),
                    "n_consumers", "last_seq"))
