"""Segment families: weekday, time-of-day label and organization.

Each family has its own models and documents. A row whose segment field is null
(or whose ``eventDateBlock`` is null) is left out of that family only. Labels are
compared exactly, case and spaces included.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, functions as F

from basketrank.schema import FAMILIES


def segment_column(family: str) -> Column:
    """The family's segment value, typed as its document tag (bigint or string)."""
    field, dtype, _ = FAMILIES[family]
    return F.col(field).cast(dtype)


def slice_segment(rated: DataFrame, family: str, value: Any) -> DataFrame:
    """Rows whose segment field equals ``value`` exactly; null fields never match."""
    field, dtype, _ = FAMILIES[family]
    return rated.where(F.col(field) == F.lit(value).cast(dtype))


def family_values(df: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per (row, family) with a non-null segment: ``family, value`` as text.

    A single pass over ``df`` serves all three families.
    """
    entries = [F.struct(F.lit(name).alias("family"),
                        F.col(field).cast("string").alias("value"))
               for name, (field, _, _) in FAMILIES.items()]
    return (df.select(*keep, F.explode(F.array(*entries)).alias("_seg"))
            .select(*keep, "_seg.family", "_seg.value")
            .where(F.col("value").isNotNull()))


def distinct_segments(rated: DataFrame) -> DataFrame:
    """``family, value, n_rows`` for every segment present."""
    return family_values(rated).groupBy("family", "value").agg(
        F.count(F.lit(1)).alias("n_rows"))


def segment_profile(valid: DataFrame) -> DataFrame:
    """Per segment: events, distinct consumers, products and pairs, and deletions."""
    rows = family_values(valid.select(
        "eventDateBlock", "organizationId", F.col("baseConsumer.consumerId").alias("consumerId"),
        "productId", F.col("orderElementChangeType").eqNullSafe("DELETION").alias("deleted")),
        keep=["consumerId", "productId", "deleted"])
    pairs = rows.groupBy("family", "value", "consumerId", "productId").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("deleted").cast("bigint")).alias("_deleted"))
    return pairs.groupBy("family", "value").agg(
        F.sum("_n").alias("n_events"),
        F.countDistinct("consumerId").alias("n_consumers"),
        F.countDistinct("productId").alias("n_products"),
        F.sum("_deleted").alias("n_deletions"), F.count(F.lit(1)).alias("n_pairs"))


def run_summary(valid: DataFrame) -> DataFrame:
    """``family, n``: consumers (one general document each) and segments per family.

    One scan and one aggregate; segments are distinct non-null values, labels
    compared exactly.
    """
    counts = valid.agg(
        F.countDistinct("baseConsumer.consumerId").alias("general"),
        *[F.countDistinct(F.col(field)).alias(name) for name, (field, _, _) in FAMILIES.items()])
    entries = [F.struct(F.lit("general").alias("family"), F.col("general").alias("n"))]
    entries += [F.struct(F.lit(name).alias("family"), F.col(name).alias("n")) for name in FAMILIES]
    return counts.select(F.explode(F.array(*entries)).alias("s")).select(
        "s.family", F.col("s.n").cast("bigint").alias("n"))
