"""Global positions without funnelling rows through one task.

``running_offsets`` gives each row the sum of ``size`` over all rows before it in
``order_by`` order. Rows are range-partitioned on the order and tagged with
their range (written once, so the tag is fixed); each range computes local
prefixes in parallel, and only one total per range (a table with one row per
partition, so of known size) is prefix-summed and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from basketrank.session import materialize


def running_offsets(df: DataFrame, order_by: Sequence[str], size: str,
                    out: str = "offset", partitions: int | None = None) -> DataFrame:
    """Adds ``out`` = sum of ``size`` over rows strictly before this one in order."""
    order_by = list(order_by)
    if partitions is None:
        partitions = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Range bounds come from a sample whose seed changes with every execution, so
    # the range of each row is written once and both uses below read that copy.
    ranged = materialize(df.repartitionByRange(partitions, *order_by).withColumn(
        "_ro_range", F.spark_partition_id()))
    before_in_range = Window.partitionBy("_ro_range").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_ro_local", F.coalesce(F.sum(size).over(before_in_range), F.lit(0)))
    totals = ranged.groupBy("_ro_range").agg(F.sum(size).alias("_ro_size"))
    earlier = Window.orderBy("_ro_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_ro_range", F.coalesce(F.sum("_ro_size").over(earlier),
                                                F.lit(0)).alias("_ro_start"))
    return (local.join(F.broadcast(starts), "_ro_range")
            .withColumn(out, (F.col("_ro_start") + F.col("_ro_local")).cast("bigint"))
            .drop("_ro_range", "_ro_start", "_ro_local"))
