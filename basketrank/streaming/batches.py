"""Idempotent per-batch tables for ``foreachBatch`` sinks.

Every micro-batch writes its output to ``<table>/batch=<id>``. A batch that is replayed
after a restart adds a newer version of it, and readers combine the newest finished
version of each batch, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketrank.sources.versions import newest_versions, next_version


def write_batch(df: DataFrame, table: str, batch_id: int) -> str:
    """Stores the output of one batch and returns its folder."""
    path = next_version(df.sparkSession, f"{table}/batch={batch_id}")
    df.write.parquet(path)
    return path


def read_batches(spark: SparkSession, table: str, before: int | None = None
                 ) -> DataFrame | None:
    """All batches of ``table`` (those with id below ``before`` when given), or ``None``."""
    paths = newest_versions(spark, f"{table}/batch=*")
    if not paths:
        return None
    df = spark.read.option("basePath", table).parquet(*paths).drop("version")
    return df.where(F.col("batch") < before) if before is not None else df


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest update (highest batch) of every key, from an update-mode sink."""
    values = [c for c in updates.columns if c not in keys and c != "batch"]
    best = F.max_by(F.struct(*values), F.col("batch")).alias("_v")
    return updates.groupBy(*keys).agg(best).select(*keys, "_v.*")
