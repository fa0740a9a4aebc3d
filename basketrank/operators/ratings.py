"""The rating stage: from valid order events to a 1-5 rating per event.

Plan shape (two shuffles of whole rows, the rest on aggregates):

1. ``filter_valid``: consumer struct present and a product named; pushed to the scan.
2. Pair counts ``n_cp`` (partial + final hash aggregate), consumer totals ``n_c``
   summed from the pairs, joined back to the rows on (consumer, product).
3. The product's maximum preference. Rows are cut into *order blocks* (the order
   key divided by ``block_width``); a window per (product, block) gives the
   running maximum inside a block and a small table of block maxima gives the
   maximum of all earlier blocks. A product that holds a large share of all rows
   is therefore spread over many tasks instead of one sorted partition, and the
   result is exact. The block table is joined on (product, block), the same key
   the window is partitioned by, so the window adds no exchange.
4. The float32 rating and the rewritten ``baseConsumer.rating``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from basketrank.operators.ordering import running_offsets
from basketrank.functions.rating import (absolute_preference, is_deletion,
                                         relative_preference, scale_rating)

CONSUMER = "baseConsumer.consumerId"
PRODUCT = "productId"
CHANGE_TYPE = "orderElementChangeType"
DEFAULT_BLOCK_WIDTH = 1 << 22


def filter_valid(tx: DataFrame) -> DataFrame:
    """Rows that can be rated: a ``baseConsumer`` struct and ``productId <> 0``.

    Consumer 0 (an empty struct) and negative ids are ordinary consumers.
    """
    return tx.where(F.col("baseConsumer").isNotNull() & (F.col(PRODUCT) != 0))


def _with_keys(valid: DataFrame) -> DataFrame:
    cols = valid.columns
    out = valid
    if "consumerId" not in cols:
        out = out.withColumn("consumerId", F.col(CONSUMER))
    if "deleted" not in cols:
        out = out.withColumn("deleted", is_deletion(CHANGE_TYPE))
    return out


def consumer_product_counts(tx: DataFrame) -> DataFrame:
    """``(consumerId, productId, n_cp)``: valid events per pair, deletions and repeats counted."""
    valid = _with_keys(filter_valid(tx))
    return valid.groupBy("consumerId", PRODUCT).agg(F.count(F.lit(1)).alias("n_cp"))


def consumer_totals(tx: DataFrame) -> DataFrame:
    """``(consumerId, n_c)``: valid events per consumer, counted from the pair counts."""
    return (consumer_product_counts(tx).groupBy("consumerId")
            .agg(F.sum("n_cp").cast("bigint").alias("n_c")))


def _pair_stats(valid: DataFrame) -> DataFrame:
    pairs = valid.groupBy("consumerId", PRODUCT).agg(F.count(F.lit(1)).alias("n_cp"))
    totals = pairs.groupBy("consumerId").agg(F.sum("n_cp").cast("bigint").alias("n_c"))
    return pairs.join(totals, "consumerId")


def attach_counts(tx: DataFrame, assume_valid: bool = False) -> DataFrame:
    """Every valid event with its consumer's ``n_c`` and its pair's ``n_cp``.

    Adds ``consumerId`` and ``deleted`` as top-level columns. Row count is unchanged.
    """
    valid = _with_keys(tx if assume_valid else filter_valid(tx))
    return valid.join(_pair_stats(valid), ["consumerId", PRODUCT])


def with_absolute_preference(counted: DataFrame) -> DataFrame:
    """Adds ``ap = ln(n_cp / n_c + 1)``."""
    return counted.withColumn("ap", absolute_preference("n_cp", "n_c"))


def with_order_block(df: DataFrame, order_by: Sequence[str], block_width: int) -> DataFrame:
    """Adds ``_block``: contiguous blocks of the order, monotone in it.

    The first numeric order column is divided by ``block_width``. Columns before it, such
    as a file path, start where the rows of the value before end, so that a block spans
    many small files; that takes one row per distinct value.
    """
    numeric = [i for i, name in enumerate(order_by)
               if dict(df.dtypes)[name] in ("bigint", "int", "smallint", "tinyint")]
    if not numeric:
        return df.withColumn("_block", F.struct(*order_by))
    leading, number = list(order_by[:numeric[0]]), order_by[numeric[0]]
    if not leading:
        return df.withColumn("_block", F.floor(F.col(number) / F.lit(block_width)))
    ranges = df.groupBy(*leading).agg(F.min(number).alias("_from"),
                                      (F.max(number) - F.min(number) + 1).alias("_width"))
    ranges = running_offsets(ranges, leading, "_width", out="_start").select(*leading, "_from", "_start")
    place = F.col("_start") + F.col(number) - F.col("_from")
    return df.join(ranges, leading).withColumn("_block", F.floor(place / F.lit(block_width))).drop("_start", "_from")


def with_product_max_preference(pref: DataFrame, order_by: Sequence[str] = ("seq",),
                                mode: str = "running",
                                block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Adds ``max_ap``: the product's largest non-deletion ``ap``.

    ``mode="running"`` takes events at or before the row in ``order_by`` order (rows
    with equal order values see each other); ``mode="global"`` takes the whole
    input. ``max_ap`` is null when no non-deletion event qualifies.
    """
    if mode not in ("running", "global"):
        raise ValueError(f"mode must be 'running' or 'global', not {mode!r}")
    order_by = list(order_by)
    names = ["_block"]
    keyed = with_order_block(pref, order_by, block_width)
    kept_ap = F.when(~F.col("deleted"), F.col("ap"))
    blocks = keyed.groupBy(PRODUCT, *names).agg(F.max(kept_ap).alias("_block_max"))
    if mode == "global":
        blocks = blocks.withColumn(
            "_outside", F.max("_block_max").over(Window.partitionBy(PRODUCT)))
        joined = keyed.join(blocks.select(PRODUCT, *names, "_outside"), [PRODUCT, *names])
        return joined.withColumnRenamed("_outside", "max_ap").drop(*names)
    earlier = Window.partitionBy(PRODUCT).orderBy(*names).rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_earlier", F.max("_block_max").over(earlier))
    joined = keyed.join(blocks.select(PRODUCT, *names, "_earlier"), [PRODUCT, *names])
    within = Window.partitionBy(PRODUCT, *names).orderBy(*order_by)
    return (joined.withColumn("max_ap", F.greatest(F.max(kept_ap).over(within),
                                                   F.col("_earlier")))
            .drop("_earlier", *names))


def with_rating(pref: DataFrame) -> DataFrame:
    """Adds ``rp`` (null for deletions) and the int ``rating``."""
    return (pref.withColumn("rp", F.when(~F.col("deleted"),
                                         relative_preference("ap", "max_ap")))
            .withColumn("rating", scale_rating("rp", "deleted")))


def apply_rating(df: DataFrame, rating: str = "rating") -> DataFrame:
    """Stores ``rating`` in ``baseConsumer.rating``; input ratings never survive."""
    return df.withColumn("baseConsumer",
                         F.col("baseConsumer").withField("rating", F.col(rating).cast("int")))


def rate_events(tx: DataFrame, order_by: Sequence[str] = ("seq",), mode: str = "running",
                block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Valid events with ``consumerId, deleted, n_c, n_cp, ap, max_ap, rp, rating`` added."""
    counted = attach_counts(tx)
    pref = with_absolute_preference(counted)
    return with_rating(with_product_max_preference(pref, order_by, mode, block_width))


def rate_transactions(tx: DataFrame, order_by: Sequence[str] = ("seq",),
                      mode: str = "running", block_width: int = DEFAULT_BLOCK_WIDTH,
                      unique_order: bool = False) -> DataFrame:
    """The parse stage's rating: one rated row per valid event, all input columns kept.

    Only ``baseConsumer.rating`` changes. The result does not depend on how the
    input is partitioned.

    With ``unique_order=True`` (the order columns identify a row, as ``seq`` or
    ``(file_path, line_no)`` do) the rating is computed on a narrow projection
    (order key, consumer, product, change type) and joined back to the whole
    rows once, so wide rows cross the network once instead of twice and are never sorted.
    """
    if not unique_order:
        return apply_rating(rate_events(tx, order_by, mode, block_width)).select(*tx.columns)
    valid = filter_valid(tx)
    narrow = valid.select(*order_by, F.struct(F.col(CONSUMER).alias("consumerId"))
                          .alias("baseConsumer"), PRODUCT, CHANGE_TYPE)
    ratings = rate_events(narrow, order_by, mode, block_width).select(
        *order_by, F.col("rating").alias("_rating"))
    # Looked up in a hash table of the narrow ratings, the whole rows need no sorting.
    return apply_rating(valid.join(ratings.hint("shuffle_hash"), list(order_by)), "_rating").select(*tx.columns)


def interactions(rated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``consumerId, rating, productId`` per rated row; no dedup and no averaging."""
    return rated.select(*keep, F.col(CONSUMER).alias("consumerId"),
                        F.col("baseConsumer.rating").alias("rating"), F.col(PRODUCT))


__all__ = ["filter_valid", "consumer_totals", "consumer_product_counts", "attach_counts",
           "with_absolute_preference", "with_product_max_preference", "with_rating",
           "apply_rating", "rate_events", "rate_transactions", "interactions"]
