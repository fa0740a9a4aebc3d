"""Language and quality models: held-out accuracy and odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from basketrank.llm import languages, quality

ODD = [(None, None, None), (1, "", "en"), (2, "123 !?", "en"), (3, "a", None), (4, "x" * 300000, "fr"), (4, "x", "fr")]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture()
def odd(spark):
    """Odd rows with a column whose name the operators use inside."""
    return spark.createDataFrame(ODD, "doc_id bigint, text string, lang string").withColumn("lettered", F.lit(1))


def test_held_out_languages(spark, folder):
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = languages.document_languages(spark, folder).join(truth, "doc_id").where("held_out AND lang IS NOT NULL")
    right, total = rows.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right / total > 0.95


def test_languages_of_odd_texts(spark, odd, folder):
    model = languages.fit_languages(spark.read.parquet(f"{folder}/documents.parquet"))
    rows = languages.predict_languages(odd, model).collect()
    assert len(rows) == len(ODD)
    assert [r.lang_pred == "und" for r in rows] == [True, True, True, False, False, False]
    assert all(0 <= r.score <= 1 for r in rows)
    assert languages.predict_languages(odd.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark, odd):
    model = languages.fit_languages(odd.where("doc_id IS NULL"))
    assert {r.lang_pred for r in languages.predict_languages(odd, model).collect()} == {"und"}


def test_held_out_quality(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out")
    right, total = rows.agg(F.sum((F.col("quality") == F.col("predicted")).cast("int")), F.count("*")).first()
    assert total > 50 and right / total > 0.95


def test_quality_of_odd_texts(spark, odd):
    labels = spark.createDataFrame([(1, 0), (2, 0), (4, 1), (4, 1), (None, 1), (9, None)], "doc_id bigint, quality int")
    score = quality.quality_scorer(quality.learn_quality(odd, labels))
    assert all(0 <= r[0] <= 1 for r in odd.select(score("text")).collect())
    one_class = quality.quality_scorer(quality.learn_quality(odd, labels.where("quality = 1")))
    assert all(r[0] > 0.9 for r in odd.select(one_class("text")).collect())
    assert odd.limit(0).select(score("text")).collect() == []
