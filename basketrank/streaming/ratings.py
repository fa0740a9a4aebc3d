"""Rating order events that arrive as a stream.

A rating depends on counts over the whole month, so every new batch can change earlier
ratings. A micro-batch therefore only stores its events and its count deltas per
(consumer, product) and per consumer; its cost depends on its own size. Ratings are
computed when they are read, from the stored events and the summed counts: those of the
month so far, equal to the batch job's once all events have come. All tables are
per-batch folders, so a batch replayed after a restart counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from basketrank.functions.rating import is_deletion
from basketrank.operators import ratings as R
from basketrank.streaming.batches import read_batches, write_batch


#: Product counts are kept per so many order numbers; a window should sort about WINDOW_ROWS.
COUNT_WIDTH, WINDOW_ROWS = 1 << 16, 1 << 20


def _store_batch(out: str, order: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        events = write_batch(batch, f"{out}/events", batch_id)
        valid = R.filter_valid(batch.sparkSession.read.parquet(events)).select(
            F.col("baseConsumer.consumerId").alias("consumerId"), "productId",
            F.floor(F.col(order) / COUNT_WIDTH).alias("stretch"))
        write_batch(valid.groupBy("consumerId", "productId").agg(
            F.count(F.lit(1)).alias("n_cp")), f"{out}/pairs", batch_id)
        write_batch(valid.groupBy("consumerId").agg(F.count(F.lit(1)).alias("n_c")),
                    f"{out}/consumers", batch_id)
        write_batch(valid.groupBy("productId", "stretch").agg(F.count(F.lit(1)).alias("n_p")),
                    f"{out}/products", batch_id)
    return run


def fitting_width(spark: SparkSession, out: str) -> int:
    """Order numbers per block of the running maximum, from the stored counts per product."""
    busiest = (read_batches(spark, f"{out}/products").groupBy("productId", "stretch").agg(F.sum("n_p").alias("n"))
               .agg(F.max("n")).first()[0])
    return COUNT_WIDTH * max(1, WINDOW_ROWS // (busiest or 1))


def rating_query(events: DataFrame, out: str, checkpoint: str,
                 available_now: bool = True, order: str = "seq") -> StreamingQuery:
    """Starts storing the order-event stream ``events`` and its counts in ``out``."""
    writer = (events.writeStream.foreachBatch(_store_batch(out, order))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_ratings(spark: SparkSession, out: str, order_by: Sequence[str] = ("seq",),
                    block_width: int | None = None) -> DataFrame | None:
    """The ratings of all events that came so far; ``None`` before the first batch."""
    events = read_batches(spark, f"{out}/events")
    if events is None:
        return None
    month = R.filter_valid(events.drop("batch"))
    pairs = read_batches(spark, f"{out}/pairs").groupBy("consumerId", "productId").agg(F.sum("n_cp").alias("n_cp"))
    totals = read_batches(spark, f"{out}/consumers").groupBy("consumerId").agg(F.sum("n_c").alias("n_c"))
    counted = (month.withColumn("consumerId", F.col("baseConsumer.consumerId")).withColumn("deleted", is_deletion())
               .join(pairs.join(totals, "consumerId"), ["consumerId", "productId"]))
    scored = R.with_rating(R.with_product_max_preference(
        R.with_absolute_preference(counted), order_by, "running", block_width or fitting_width(spark, out)))
    return R.apply_rating(scored).select(*month.columns)
