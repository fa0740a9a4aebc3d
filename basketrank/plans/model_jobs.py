"""Model jobs: ALS fits and published top-10 lists from rated order events."""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketrank.functions.timestamps import format_run_ts
from basketrank.operators import recommend as M
from basketrank.operators.topk import top_k
from basketrank.operators.ratings import filter_valid
from basketrank.plans.rating_jobs import rated_order_events
from basketrank.schema import DOCUMENT_COLUMNS, FAMILIES, GENERAL_COLLECTION, TOP_K
from basketrank.session import materialize, work_dir
from basketrank.sources.documents import read_collection, write_recommendations
from basketrank.sources.rated_log import decode_lines, parse_rated_lines
from basketrank.sources.tables import read_table

log = logging.getLogger(__name__)
FAMILY_ORDER = ("weekDay", "timeOfDay", "organizationId", None)


def run_concurrently(tasks, max_workers: int = len(FAMILY_ORDER)):
    """Runs independent Spark jobs from several threads and returns results in order.

    The four families share no data after the interactions are materialised, so
    their fits and scoring are submitted together and fill the cluster instead
    of waiting for each other's small stages.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def publish_family(rated: DataFrame, family: str | None, target: str, run_ts: str | None = None,
                   k: int = TOP_K, settings: M.AlsSettings = M.AlsSettings(),
                   format: str = "parquet", run_id: str | None = None) -> DataFrame:
    """Fits one family's models, appends its documents and returns what was appended."""
    started = time.time()
    collection = GENERAL_COLLECTION if family is None else FAMILIES[family][2]
    docs = M.tag_recommendations(M.recommend_family(rated, family, k, settings), family, run_ts)
    if format == "parquet":
        run_id = write_recommendations(docs, collection, target, format, run_id=run_id)
        docs = read_collection(rated.sparkSession, target, collection, run_id=run_id).select(*DOCUMENT_COLUMNS)
    else:
        docs = materialize(docs)
        write_recommendations(docs, collection, target, format, run_id=run_id)
    segments = F.lit(0) if family is None else F.countDistinct(family)
    sizes = docs.agg(F.count(F.lit(1)).alias("docs"), segments.alias("segments")).first()
    log.info("%s: %d documents, %d segments in %.1f s", collection, sizes.docs,
             sizes.segments, time.time() - started)
    return docs


def _family_job(spark: SparkSession, folder: str, family: str | None) -> DataFrame:
    rated = rated_order_events(spark, folder)
    docs = publish_family(rated, family, work_dir(spark, "published"))
    keep = ([] if family is None else [family]) + ["consumerId", "recommendations", "timestamp"]
    return docs.select(*keep)


def recommend_general(spark: SparkSession, folder: str) -> DataFrame:
    """One model over all rated order events; a top-10 list per consumer, published."""
    return _family_job(spark, folder, None)


def recommend_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """A separate model per weekday; a list per consumer active that weekday, published."""
    return _family_job(spark, folder, "weekDay")


def recommend_by_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """A separate model per time-of-day label (exact text), published."""
    return _family_job(spark, folder, "timeOfDay")


def recommend_by_organization(spark: SparkSession, folder: str) -> DataFrame:
    """A separate model per organization, lists of that organization's products, published."""
    return _family_job(spark, folder, "organizationId")


def _general_factors(spark: SparkSession, folder: str):
    rated = rated_order_events(spark, folder)
    inter = materialize(M.family_interactions(rated, None))
    return M.fit_factors(inter)


def fit_als(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer and product factor vectors of the general model."""
    factors = _general_factors(spark, folder)
    if factors is None:
        return spark.createDataFrame([], "kind string, id bigint, features array<float>")
    users, items = factors
    return (users.select(F.lit("consumer").alias("kind"), F.col("consumerId").cast("bigint")
                         .alias("id"), "features")
            .unionByName(items.select(F.lit("product").alias("kind"),
                                      F.col("productId").alias("id"), "features")))


def recommend_top_k(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k best products per consumer from the general model's factors."""
    factors = _general_factors(spark, folder)
    if factors is None:
        return spark.createDataFrame(
            [], "consumerId int, recommendations array<struct<productId:bigint,rating:float>>")
    users, items = factors
    return top_k(materialize(users), materialize(items), k)


def explode_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The general lists, one row per (consumer, rank)."""
    rated = rated_order_events(spark, folder)
    return M.explode_recommendations(M.recommend_family(rated, None))


def holdout_rmse(spark: SparkSession, folder: str, seed: int = 42,
                 test_share: float = 0.2) -> DataFrame:
    """Fits the general model on a seeded 80% split and scores the held-out 20%.

    Test rows whose consumer or product is unknown to the training part cannot be
    scored; they are counted in ``n_unscored``. ``rmse`` and ``mae`` are over the
    scored rows; ``mean_rating_rmse`` is the error of predicting the training
    mean for the same rows, the bar a useful model should clear.
    """
    rated = rated_order_events(spark, folder)
    inter = materialize(M.split_by_key(
        rated.select("seq", F.col("baseConsumer.consumerId").alias("consumerId"), "productId",
                     F.col("baseConsumer.rating").alias("rating")), ["seq"], seed, test_share))
    train = inter.where(F.col("split") == "train")
    test = inter.where(F.col("split") == "test")
    factors = M.fit_factors(train.select("consumerId", "productId", "rating"))
    if factors is None:
        return test.agg(F.count(F.lit(1)).alias("n_test"), F.lit(0).cast("bigint").alias("n_scored"),
                        F.count(F.lit(1)).alias("n_unscored"),
                        *(F.lit(None).cast("double").alias(c) for c in ("rmse", "mae", "mean_rating_rmse")))
    users, items = factors
    scored = (test.join(users.withColumnRenamed("features", "uf"), "consumerId", "left")
              .join(items.withColumnRenamed("features", "itf"), "productId", "left"))
    pred = F.aggregate(F.zip_with("uf", "itf", lambda a, b: a * b), F.lit(0.0),
                       lambda acc, x: acc + x)
    scored = scored.withColumn("prediction", F.when(F.col("uf").isNotNull() &
                                                    F.col("itf").isNotNull(), pred))
    train_mean = train.select(F.avg("rating")).scalar()
    scored_rows = F.col("prediction").isNotNull()
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count("prediction").alias("n_scored"),
        (F.count(F.lit(1)) - F.count("prediction")).alias("n_unscored"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"),
        F.avg(F.abs(F.col("prediction") - F.col("rating"))).alias("mae"),
        F.sqrt(F.avg(F.when(scored_rows, F.pow(train_mean - F.col("rating"), 2))))
        .alias("mean_rating_rmse"))


def _rated_log_rows(spark: SparkSession, folder: str, file_name: str = "2312ratings.log"
                    ) -> DataFrame:
    lines = decode_lines(read_table(spark, folder, "rated_lines")
                         .where(F.col("file_path") == file_name))
    return parse_rated_lines(lines)


def build_models(rated: DataFrame, target: str, run_ts: str | None = None,
                 k: int = TOP_K, settings: M.AlsSettings = M.AlsSettings(),
                 format: str = "parquet", run_id: str | None = None) -> DataFrame:
    """The model stage: four families fitted and appended; returns all published rows.

    ``rated`` holds rated order events whose stored ratings are used as they are;
    rows without a consumer or product are left out. Empty input publishes
    empty collections.
    """
    ts = format_run_ts(run_ts)
    usable = materialize(filter_valid(rated).select(
        "baseConsumer", "eventDateBlock", "organizationId", "productId"))
    published = run_concurrently(
        [lambda f=family: publish_family(usable, f, target, ts, k, settings, format, run_id)
         for family in FAMILY_ORDER])
    out = published[0]
    for docs in published[1:]:
        out = out.unionByName(docs)
    return out.select(*DOCUMENT_COLUMNS)


def build_month_models(spark: SparkSession, folder: str) -> DataFrame:
    """The model stage over the older rated log ``2312ratings.log``, published to files."""
    return build_models(_rated_log_rows(spark, folder), work_dir(spark, "published"))


def publish_to_document_store(spark: SparkSession, folder: str, format: str = "json",
                              target: str | None = None) -> DataFrame:
    """One run's four families inserted into the document store ``recommendationDB``.

    ``format="mongodb"`` inserts through the MongoDB Spark connector with write
    concern ``majority`` (connection from ``spark.mongodb.write.connection.uri``);
    the default writes the same documents as JSON-lines
    collections under ``target`` (a work folder when not given).
    """
    rated = rated_order_events(spark, folder)
    target = target or work_dir(spark, "document-store")
    return build_models(rated, target, format=format)


__all__ = ["publish_to_document_store", "publish_family", "recommend_general", "recommend_by_weekday",
           "recommend_by_time_of_day", "recommend_by_organization", "fit_als",
           "recommend_top_k", "explode_recommendations", "holdout_rmse", "build_models",
           "build_month_models"]
