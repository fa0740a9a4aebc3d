"""Dense 32-bit surrogate ids for keys of any type.

ALS takes int ids, while product ids are 64-bit and segment models need one id
per (segment, key). Ids are assigned without a single-task window: distinct keys
are hashed into buckets, ranked inside their bucket, and offset by the sizes of
earlier buckets (a table with one row per bucket). The result is deterministic
and dense (0 .. n-1), so it fits in an int for up to 2^31 keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def dense_ids(keys: DataFrame, key_cols: Sequence[str], id_col: str = "id",
              buckets: int | None = None) -> DataFrame:
    """Distinct ``key_cols`` of ``keys`` with a dense int ``id_col``."""
    key_cols = list(key_cols)
    if buckets is None:
        buckets = max(1, int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    distinct = keys.select(*key_cols).distinct().withColumn(
        "_bucket", F.pmod(F.xxhash64(*key_cols), F.lit(buckets)))
    ranked = distinct.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*key_cols)))
    sizes = distinct.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("_size").over(earlier),
                                                F.lit(0)).alias("_start"))
    ids = (F.col("_start") + F.col("_rank") - 1)
    return (ranked.join(F.broadcast(starts), "_bucket")
            .select(*key_cols, F.when(ids < F.lit(1 << 31), ids).cast("int").alias(id_col)))
