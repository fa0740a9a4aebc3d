"""How results are stored and joined, where that decides over memory and disk."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from basketrank.operators.ratings import rate_transactions
from basketrank.schema import GENERAL_COLLECTION, RECOMMENDATION_SCHEMA, TRANSACTION_SCHEMA
from basketrank.session import materialize
from basketrank.sources.documents import read_collection, write_recommendations


def events(spark, n=3):
    empty = {f.name: None for f in TRANSACTION_SCHEMA.fields}
    rows = [empty | {"eventId": str(i), "productId": 5, "baseConsumer": {"consumerId": i}} for i in range(n)]
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA).withColumn("seq", F.col("eventId").cast("bigint"))


def test_large_rows_are_stored_in_small_groups(spark):
    numbers = F.transform(F.sequence(F.lit(1), F.lit(400_000)), lambda i: F.xxhash64(i, "id"))
    stored = materialize(spark.range(0, 20, 1, 1).select("id", numbers.alias("x")), large_rows=True)
    file = pq.ParquetFile(stored.inputFiles()[0].removeprefix("file://"))
    assert max(file.metadata.row_group(i).num_rows for i in range(file.num_row_groups)) <= 6
    assert stored.agg(F.sum(F.size("x"))).first()[0] == 20 * 400_000


def test_whole_events_are_not_sorted_to_get_their_ratings(spark):
    rated = rate_transactions(events(spark), ["seq"], unique_order=True)
    assert "ShuffledHashJoin" in rated._jdf.queryExecution().executedPlan().toString()
    assert rated.count() == 3


def test_json_documents_are_compressed(spark, scratch_dir):
    docs = spark.createDataFrame([{"collection": GENERAL_COLLECTION, "consumerId": 1, "timestamp": "t",
                                   "recommendations": [{"productId": 2, "rating": 3.0}]}], RECOMMENDATION_SCHEMA)
    write_recommendations(docs, GENERAL_COLLECTION, scratch_dir, "json")
    stored = read_collection(spark, scratch_dir, GENERAL_COLLECTION, "json")
    assert all(file.endswith(".json.gz") for file in stored.inputFiles())
    assert stored.first().recommendations[0].productId == 2
