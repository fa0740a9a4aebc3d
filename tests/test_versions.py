"""Rewritten tables and logs: nothing is deleted, and unfinished versions are never read."""

import os

import pytest

from basketrank.operators.documents import upsert_latest
from basketrank.schema import DOCUMENT_COLUMNS, RECOMMENDATION_SCHEMA
from basketrank.sources.documents import read_collection, write_recommendations
from basketrank.sources.versions import newest_version, newest_versions, next_version
from basketrank.streaming.batches import read_batches, write_batch


def _documents(spark, consumers, timestamp):
    rows = [{"collection": "userGeneralRecommendations", "consumerId": c, "timestamp": timestamp,
             "recommendations": [{"productId": c, "rating": 1.0}]} for c in consumers]
    return spark.createDataFrame(rows, RECOMMENDATION_SCHEMA).select(*DOCUMENT_COLUMNS)


def test_unfinished_version_is_skipped(spark, scratch_dir):
    table = f"{scratch_dir}/a table"
    with pytest.raises(FileNotFoundError):
        newest_version(spark, table)
    for n in range(11):
        spark.range(n).write.parquet(next_version(spark, table))
    os.makedirs(f"{table}/version=12")  # as a crash during a write leaves it
    assert spark.read.parquet(newest_version(spark, table)).count() == 10
    assert next_version(spark, table).endswith("/version=13")


def test_upsert_keeps_the_table_until_the_merge_is_written(spark, scratch_dir):
    table = f"{scratch_dir}/latest"
    upsert_latest(spark, table, _documents(spark, [1, 2], "2024-01-01 00:00:00"))
    before = spark.read.parquet(newest_version(spark, table))
    batch = _documents(spark, [2, 3], "2024-01-02 00:00:00")
    for _ in range(2):
        merged = upsert_latest(spark, table, batch)
        assert sorted((r.consumerId, r.timestamp[8:10]) for r in merged.collect()) == [
            (1, "01"), (2, "02"), (3, "02")]
    assert before.count() == 2


def test_repeated_run_and_batch_count_once(spark, scratch_dir):
    docs = _documents(spark, [1, 2, 3], "2024-01-01 00:00:00")
    for format in ("parquet", "json"):
        target = f"{scratch_dir}/{format}"
        assert read_collection(spark, target, "userGeneralRecommendations", format) is None
        for run_id in ("ra", "rb", "rb"):
            write_recommendations(docs, "userGeneralRecommendations", target, format, run_id=run_id)
        assert read_collection(spark, target, "userGeneralRecommendations", format).count() == 6
        assert read_collection(spark, target, "userGeneralRecommendations", format, "rb").count() == 3
    table = f"{scratch_dir}/batches"
    assert read_batches(spark, table) is None
    for batch_id, n in ((0, 5), (1, 2), (1, 3)):
        write_batch(spark.range(n), table, batch_id)
    assert read_batches(spark, table).count() == 8
    assert read_batches(spark, table, before=1).count() == 5
    assert len(newest_versions(spark, f"{table}/batch=*")) == 2
