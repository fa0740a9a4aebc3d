"""Taking consumers out of stored rows while all other rows keep their exact content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

KEPT, ERASED, UNREADABLE = "kept", "erased", "unreadable"


def write_without(rows: DataFrame, part: str, consumers: Column | DataFrame, path: str) -> None:
    """Writes a store anew without the rows of some consumers.

    ``rows`` has the store's own columns, the consumer in ``_consumer`` (null: nobody's row,
    it stays) and ``_reason``, why a row cannot be read (null: it can). ``consumers`` is a
    condition on ``_consumer``, or a table with a ``consumerId`` column. The store is read
    once and written once: the folder ``rows=kept`` has the rows that stay,
    ``rows=unreadable`` those that stay but could not be judged, with the reason. Of an
    erased row nothing is written but its ``part``, to count it.
    """
    if isinstance(consumers, DataFrame):
        named = consumers.select(F.col("consumerId").alias("_consumer"), F.lit(True).alias("_hit")).distinct()
        rows, hit = rows.join(named, "_consumer", "left"), F.col("_hit")
    else:
        hit = consumers
    own = [c for c in rows.columns if c not in ("_consumer", "_reason", "_hit")]
    fate = (F.when(F.col("_reason").isNotNull(), UNREADABLE).when(F.coalesce(hit, F.lit(False)), ERASED)
            .otherwise(KEPT))
    marked = rows.withColumn("rows", fate)
    stays = F.col("rows") != ERASED
    marked.select(*(F.col(c) if c == part else F.when(stays, F.col(c)).alias(c) for c in own),
                  F.col("_reason").alias("reason"), "rows").write.partitionBy("rows").parquet(path)


def remaining_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a store written by :func:`write_without`, those that cannot be read included."""
    return spark.read.parquet(path).where(F.col("rows") != ERASED).drop("rows", "reason")


def erasure_report(spark: SparkSession, path: str, part: str) -> DataFrame:
    """``part, n_rows, n_erased, n_unreadable`` for every part of the store."""
    return spark.read.parquet(path).groupBy(F.col(part).alias("part")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("rows") == ERASED).alias("n_erased"),
        F.count_if(F.col("rows") == UNREADABLE).alias("n_unreadable"))
