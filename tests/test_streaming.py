"""Streaming jobs: results equal the batch jobs, restarts neither lose nor repeat data."""

import os

from pyspark.sql import functions as F

from basketrank.operators import ratings as R
from basketrank.sources.logs import scan_month_logs
from basketrank.sources.tables import read_table
from basketrank.streaming import counts, ratings
from basketrank.streaming.logs import ingested_lines, start_month_log_stream
from table_checks import rows_of, sf_dir


def _land(spark, base, waves=3):
    """Writes order events to a landing folder in seq waves; yields after each wave."""
    events = read_table(spark, sf_dir("sf0.01"), "order_events")
    step = 13220 // waves + 1
    for wave in range(waves):
        part = events.where((F.col("seq") >= wave * step) & (F.col("seq") < (wave + 1) * step))
        part.coalesce(1).write.mode("append").parquet(f"{base}/landing")
        yield spark.readStream.schema(events.schema).option("maxFilesPerTrigger", "1") \
            .parquet(f"{base}/landing")


def test_consumer_totals_stream(spark, scratch_dir):
    for stream in _land(spark, scratch_dir):
        counts.consumer_totals_query(stream, f"{scratch_dir}/out",
                                     f"{scratch_dir}/ck").awaitTermination()
    got = counts.consumer_totals(spark, f"{scratch_dir}/out")
    events = read_table(spark, sf_dir("sf0.01"), "order_events")
    want = R.filter_valid(events).groupBy(F.col("baseConsumer.consumerId").alias("consumerId")) \
        .agg(F.count(F.lit(1)).alias("n_c"), F.max("seq").alias("last_seq"))
    assert rows_of(got) == rows_of(want)


def test_product_activity_stream(spark, scratch_dir):
    for stream in _land(spark, scratch_dir):
        for query in counts.product_activity_query(stream, f"{scratch_dir}/out",
                                                   f"{scratch_dir}/ck"):
            query.awaitTermination()
    got = counts.product_activity(spark, f"{scratch_dir}/out")
    valid = R.filter_valid(read_table(spark, sf_dir("sf0.01"), "order_events"))
    want = valid.groupBy("productId").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("orderElementChangeType") == "DELETION", 1)).alias("n_deletions"),
        F.countDistinct("baseConsumer.consumerId").alias("n_consumers"),
        F.max("seq").alias("last_seq"))
    assert rows_of(got) == rows_of(want)


def test_rating_stream_ends_at_batch_ratings(spark, scratch_dir):
    for stream in _land(spark, scratch_dir, waves=2):
        ratings.rating_query(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    got = ratings.current_ratings(spark, f"{scratch_dir}/out", block_width=997)
    want = R.rate_transactions(read_table(spark, sf_dir("sf0.01"), "order_events"))
    assert rows_of(got) == rows_of(want)


def test_log_stream_equals_batch_scan(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tree")
    month = os.path.join(root, "Logs/v1/2019/03")
    os.makedirs(month)
    # Made-up log files landing one at a time.
    files = {"d1/a.log": "a1\na2\n", "d2/b.txt": "b1\r\nb2\r\n", "_hidden.log": "h\n",
             "c.log": "c1\n\nc3\n"}
    for wave, (name, text) in enumerate(files.items()):
        path = os.path.join(month, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(text)
        start_month_log_stream(spark, root, "1903", f"{scratch_dir}/out",
                               f"{scratch_dir}/ck").awaitTermination()
    start_month_log_stream(spark, root, "1903", f"{scratch_dir}/out",
                           f"{scratch_dir}/ck").awaitTermination()
    got = rows_of(ingested_lines(spark, f"{scratch_dir}/out"))
    assert got == rows_of(scan_month_logs(spark, root, "1903"))
    assert len(got) == 7
