"""Labels, gaps, small id limits and odd names, with expected values written by hand."""

import os

import pytest
from pyspark.sql import functions as F

from basketrank.operators.ratings import rate_events, with_order_block
from basketrank.operators.recommend import fit_factors
from basketrank.plans.report_jobs import document_count_forecast
from basketrank.sources.documents import read_collection, write_recommendations
from basketrank.sources.logs import compact_month_logs, month_log_positions, scan_month_logs

ENTRY = [(7, 1.5)]
DOCS = ("collection string, consumerId int, recommendations array<struct<productId: bigint, rating: float>>, "
        "weekDay bigint, timeOfDay string, organizationId bigint, timestamp string")


def test_label_with_line_separator_stays_json(spark):
    import json
    from basketrank.operators.documents import to_documents
    label = "a b"
    docs = spark.createDataFrame([("userTimeOfDayRecommendations", 1, ENTRY, None, label, None, "2024-01-01 00:00:00.0")], DOCS)
    doc = json.loads(to_documents(docs).first().doc)
    assert doc["timeOfDay"] == label and doc["consumerId"] == 1


def test_positions_count_lines_across_gaps(spark, scratch_dir):
    lines = spark.createDataFrame([("a", 1, "x"), ("a", 5, "y"), ("b", 2, "z")], "file_path string, line_no bigint, line string")
    compact_month_logs(lines, f"{scratch_dir}/log")
    assert sorted(tuple(r) for r in month_log_positions(spark, f"{scratch_dir}/log").collect()) == [(1, "x"), (2, "y"), (3, "z")]


def test_folder_names_are_read_back_as_written(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "Logs/v1/2024/01/a b+c%20d")
    os.makedirs(folder)
    with open(os.path.join(folder, "x.log"), "w") as file:
        file.write("line\n")
    assert [tuple(r) for r in scan_month_logs(spark, scratch_dir, "2401").collect()] == [
        ("Logs/v1/2024/01/a b+c%20d/x.log", 1, "line")]


def test_forecast_lists_empty_collections(spark, scratch_dir):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "order_events.parquet")
    spark.read.parquet(source).limit(0).write.parquet(f"{scratch_dir}/order_events.parquet")
    rows = document_count_forecast(spark, scratch_dir).collect()
    assert sorted((r.collection, r.n_documents, r.n_entries) for r in rows) == [
        ("userGeneralRecommendations", 0, 0), ("userOrganizationRecommendations", 0, 0),
        ("userTimeOfDayRecommendations", 0, 0), ("userWeekDayRecommendations", 0, 0)]


def test_json_documents_hold_only_their_own_fields(spark, scratch_dir):
    docs = spark.createDataFrame([("userWeekDayRecommendations", 1, ENTRY, 5, None, None, "t")], DOCS)
    write_recommendations(docs, "userWeekDayRecommendations", scratch_dir, "json")
    text = spark.read.text(f"{scratch_dir}/recommendationDB/userWeekDayRecommendations").first().value
    assert text == '{"consumerId":1,"recommendations":[{"productId":7,"rating":1.5}],"weekDay":5,"timestamp":"t"}'
    assert read_collection(spark, scratch_dir, "userWeekDayRecommendations", "json").first().weekDay == 5


def test_small_id_limit_covers_every_segment(spark):
    rows = [(s, c, (c * s) % 7, float(1 + (c + s) % 5)) for s in range(1, 7) for c in range(12)]
    frame = spark.createDataFrame(rows, "organizationId bigint, consumerId int, productId bigint, rating double")
    users, items = fit_factors(frame, ["organizationId"], most_ids=30)
    assert {(r.organizationId, r.consumerId) for r in users.collect()} == {(r[0], r[1]) for r in rows}
    assert {(r.organizationId, r.productId) for r in items.collect()} == {(r[0], r[2]) for r in rows}
    with pytest.raises(ValueError, match="more than 10"):
        fit_factors(frame, ["organizationId"], most_ids=10)


def test_blocks_span_many_small_files(spark):
    events = spark.range(400).select(
        F.format_string("f%04d", "id").alias("file_path"), F.lit(1).cast("bigint").alias("line_no"),
        F.struct((F.col("id") % 9).cast("int").alias("consumerId"), F.lit(0).alias("rating")).alias("baseConsumer"),
        F.lit(3).cast("bigint").alias("productId"), F.when(F.col("id") % 5 == 0, "DELETION").alias("orderElementChangeType"))
    assert with_order_block(events, ["file_path", "line_no"], 100).select("_block").distinct().count() == 4
    by_file = rate_events(events, ["file_path", "line_no"], block_width=100)
    one_block = rate_events(events.withColumn("seq", F.substring("file_path", 2, 4).cast("int")), ["seq"])
    pick = lambda df: sorted((r.file_path, r.rating) for r in df.collect())
    assert pick(by_file) == pick(one_block)
