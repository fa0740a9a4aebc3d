"""Every stage of the corpus pipeline on its own odd input."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_handle_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [(None, None, None, None, None), (None, "text", "en", None, 4), (-1, "", "en", "s", 0),
            (-2, "same words", None, "s", 10), (-2, "same words", None, "s", 10)]
    docs = docs.union(spark.createDataFrame(rows, docs.schema))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
        out = stage(spark, docs, folder)
        assert out.count() > 50
        if stage is not corpus_pipeline.encode_texts:
            assert out.columns == docs.columns
    once = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert once.where("doc_id = -2").count() == 1 and once.where("doc_id IS NULL").count() == 2
    assert corpus_pipeline.redact_secrets(spark, docs, folder).count() == docs.count()


def test_an_id_on_two_texts_loses_neither(spark):
    # Made-up texts of ten words each, without shared shingles.
    a, b = (" ".join(f"{x}{i}" for i in range(10)) for x in "ab")
    rows = [(1, a), (2, a), (2, b), (2, b), (3, a + " a10"), (None, b), (None, "c")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    found = {(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()}
    assert {t for _, t in found} >= {b, "c"} and (None, b) in found and (None, "c") in found
    assert len([t for i, t in found if i is not None and t.startswith("a")]) == 1
    assert len(found) == 4


def test_columns_may_have_any_name_and_texts_any_length(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    long = spark.createDataFrame([(-5, "many words and lines\n" * 60_000, "en", "web", 1), (-6, "x" * 2_000_000, "en", "web", 1)],
                                 docs.schema)
    docs = docs.union(long)
    names = ["finish", "row", "copies", "pass", "time", "doc", "row_id", "again", "count", "kept", "component_id", "size",
             "taken", "target", "source_size", "_row", "_copies", "_pass", "_time", "score", "ids", "value"]
    for _, stage in corpus_pipeline.STAGES:
        wide = docs.select("*", *(F.lit(i).alias(name) for i, name in enumerate(names)))
        found = stage(spark, wide, folder)
        plain = stage(spark, docs, folder)
        assert found.count() == plain.count() > 50
        if stage is not corpus_pipeline.encode_texts:
            assert found.columns == wide.columns
            assert {r.value for r in found.select("value").distinct().collect()} == {len(names) - 1}
