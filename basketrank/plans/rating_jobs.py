"""Rating jobs over the ``order_events`` table of a data folder.

Each job takes ``(spark, folder)`` and returns a DataFrame; the module-level SQL
constants state the same results in plain SQL over the stored tables and are
used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketrank.operators import ratings as R
from basketrank.operators.recommend import split_by_key
from basketrank.operators.segments import distinct_segments as _distinct_segments
from basketrank.operators.segments import slice_segment
from basketrank.schema import TRANSACTION_FIELDS
from basketrank.session import work_dir
from basketrank.sources.rated_log import read_rated_log, write_rated_log
from basketrank.sources.tables import read_table
from basketrank.sources.versions import next_version

ORDER_COLUMNS = ["seq", *TRANSACTION_FIELDS]


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_events")


def valid_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Order events that can be rated, unchanged."""
    return R.filter_valid(_events(spark, folder))


def consumer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events per consumer."""
    return R.consumer_totals(_events(spark, folder))


def consumer_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events per (consumer, product)."""
    return R.consumer_product_counts(_events(spark, folder))


def attach_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid event with its consumer total and pair count."""
    return R.attach_counts(_events(spark, folder)).select(
        "seq", "consumerId", "productId", "n_c", "n_cp")


def absolute_preference(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid event's ``ap = ln(n_cp / n_c + 1)``."""
    counted = R.attach_counts(_events(spark, folder))
    return R.with_absolute_preference(counted).select(
        "seq", "consumerId", "productId", "deleted", "ap")


def _max_preference(spark, folder, mode):
    pref = R.with_absolute_preference(R.attach_counts(_events(spark, folder)))
    return R.with_product_max_preference(pref, ["seq"], mode).select(
        "seq", "productId", "ap", "max_ap")


def product_max_preference_running(spark: SparkSession, folder: str) -> DataFrame:
    """Largest non-deletion ``ap`` of the product so far, in ``seq`` order."""
    return _max_preference(spark, folder, "running")


def product_max_preference_global(spark: SparkSession, folder: str) -> DataFrame:
    """Largest non-deletion ``ap`` of the product over the whole input."""
    return _max_preference(spark, folder, "global")


def scale_rating(spark: SparkSession, folder: str) -> DataFrame:
    """``rp`` and the float32 rating of every valid event (running mode)."""
    return R.rate_events(_events(spark, folder)).select("seq", "deleted", "rp", "rating")


def apply_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid event's consumer record with the derived rating stored."""
    return R.apply_rating(R.rate_events(_events(spark, folder))).select("seq", "baseConsumer")


def rated_order_events(spark: SparkSession, folder: str, mode: str = "running") -> DataFrame:
    """All rated order events (all columns, ``baseConsumer.rating`` replaced)."""
    return R.rate_transactions(_events(spark, folder), ["seq"], mode, unique_order=True)


def rate_order_events(spark: SparkSession, folder: str, log_path: str | None = None
                      ) -> DataFrame:
    """Rates every valid order event (running mode) and writes the rated log, replacing an earlier one.

    The rated rows are computed once and written as a Parquet table next to the
    JSON-lines log; the log and the returned rows both come from that table.
    """
    base = log_path or work_dir(spark, "rated")
    table = next_version(spark, f"{base}/rated.parquet")
    rated_order_events(spark, folder).write.parquet(table)
    stored = spark.read.parquet(table)
    write_rated_log(stored, f"{base}/ratings.log")
    return stored


def rate_order_events_global(spark: SparkSession, folder: str) -> DataFrame:
    """Rates every valid order event against the product's overall maximum."""
    return rated_order_events(spark, folder, "global")


def write_rated_log_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the rated events as a JSON-lines log and reads back what was written."""
    path = f"{work_dir(spark, 'rated-log')}/ratings.log"
    write_rated_log(rated_order_events(spark, folder), path)
    return read_rated_log(spark, path)


def project_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """``seq, consumerId, rating, productId`` per rated event."""
    return R.interactions(rated_order_events(spark, folder), keep=["seq"])


def segment_slice(spark: SparkSession, folder: str, family: str = "weekDay",
                  value=5) -> DataFrame:
    """Rated events of one segment (default weekday 5)."""
    return slice_segment(rated_order_events(spark, folder), family, value)


def distinct_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays, time-of-day labels and organizations among rated events."""
    return _distinct_segments(R.filter_valid(_events(spark, folder)))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rated events per (mode, rating 1..5), deletions shown apart; all ten rows."""
    events = _events(spark, folder)
    both = (R.rate_events(events, ["seq"], "running").select(
        F.lit("running").alias("mode"), "rating", "deleted")
        .unionByName(R.rate_events(events, ["seq"], "global").select(
            F.lit("global").alias("mode"), "rating", "deleted")))
    counts = both.groupBy("mode", "rating").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("deleted").cast("bigint")).alias("n_deletions"))
    spark_ = events.sparkSession
    grid = spark_.createDataFrame([(m, r) for m in ("running", "global") for r in range(1, 6)],
                                  "mode string, rating int")
    return (grid.join(counts, ["mode", "rating"], "left")
            .select("mode", "rating", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("n_deletions", F.lit(0)).cast("bigint").alias("n_deletions")))


def rating_mode_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose running and global ratings differ."""
    scored = R.rate_events(_events(spark, folder), ["seq"], "running")
    pref = scored.select("seq", "productId", "ap", "deleted", "max_ap",
                         F.col("rating").alias("running"))
    glob = R.with_product_max_preference(pref.drop("max_ap"), ["seq"], "global")
    rated = R.with_rating(glob)
    return (rated.where(F.col("running") != F.col("rating"))
            .select("seq", "productId", "running", F.col("rating").alias("global")))


def consumer_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer: rated events, counts per rating value, mean rating, products."""
    scored = R.rate_events(_events(spark, folder))
    return scored.groupBy("consumerId").agg(
        F.count(F.lit(1)).alias("n_events"),
        *[F.count(F.when(F.col("rating") == r, 1)).alias(f"n_{r}") for r in range(1, 6)],
        F.avg("rating").cast("double").alias("mean_rating"),
        F.countDistinct("productId").alias("n_products"))


def split_interactions(spark: SparkSession, folder: str, seed: int = 42,
                       test_share: float = 0.2) -> DataFrame:
    """Rated interactions with ``split`` = train or test, reproducible for a seed."""
    inter = R.interactions(rated_order_events(spark, folder), keep=["seq"])
    return split_by_key(inter, ["seq"], seed, test_share).select(
        "seq", "consumerId", "productId", "rating", "split")


# Expected results as SQL (DuckDB) over the stored tables, for the tests.
VALID_EVENTS_SQL = """
SELECT * FROM order_events WHERE baseConsumer IS NOT NULL AND productId <> 0
"""

_PREFERENCE_CTE = """
WITH v AS (
  SELECT *, baseConsumer.consumerId AS consumerId_,
         orderElementChangeType IS NOT DISTINCT FROM 'DELETION' AS deleted
  FROM order_events WHERE baseConsumer IS NOT NULL AND productId <> 0
), c AS (
  SELECT *, count(*) OVER (PARTITION BY consumerId_) AS n_c,
         count(*) OVER (PARTITION BY consumerId_, productId) AS n_cp
  FROM v
), a AS (
  SELECT *, ln(CAST(n_cp AS DOUBLE) / n_c + 1) AS ap FROM c
), m AS (
  SELECT *,
    max(CASE WHEN NOT deleted THEN ap END) OVER (PARTITION BY productId ORDER BY seq
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ap,
    max(CASE WHEN NOT deleted THEN ap END) OVER (PARTITION BY productId) AS max_ap_global
  FROM a
), r AS (
  SELECT *,
    CASE WHEN NOT deleted THEN CAST(CAST(ap AS FLOAT) / CAST(max_ap AS FLOAT) AS FLOAT) END AS rp,
    CASE WHEN deleted THEN 1 ELSE CAST(ceil(CAST(CAST(5 AS FLOAT) *
      CAST(CAST(ap AS FLOAT) / CAST(max_ap AS FLOAT) AS FLOAT) AS FLOAT)) AS INT) END AS rating,
    CASE WHEN deleted THEN 1 ELSE CAST(ceil(CAST(CAST(5 AS FLOAT) *
      CAST(CAST(ap AS FLOAT) / CAST(max_ap_global AS FLOAT) AS FLOAT) AS FLOAT)) AS INT) END
      AS rating_global
  FROM m
)
"""

_RATED_COLUMNS = """
seq, eventId, eventType, paymentType, orderId, orderExternalId,
struct_pack(consumerId := baseConsumer.consumerId, consumerPhase := baseConsumer.consumerPhase,
            consumerLoyaltyState := baseConsumer.consumerLoyaltyState,
            consumerLoyaltyChangeState := baseConsumer.consumerLoyaltyChangeState,
            rating := {rating}) AS baseConsumer,
eventDateBlock, organizationId, organizationName, storeId, storeName, storeLocationCity,
campaignId, orderElementType, orderElementChangeType, orderElementName, productId,
productOptionGroupId, price, discount, currency
"""

CONSUMER_TOTALS_SQL = """
SELECT baseConsumer.consumerId AS consumerId, count(*) AS n_c
FROM order_events WHERE baseConsumer IS NOT NULL AND productId <> 0 GROUP BY 1
"""

CONSUMER_PRODUCT_COUNTS_SQL = """
SELECT baseConsumer.consumerId AS consumerId, productId, count(*) AS n_cp
FROM order_events WHERE baseConsumer IS NOT NULL AND productId <> 0 GROUP BY 1, 2
"""

ATTACH_COUNTS_SQL = _PREFERENCE_CTE + """
SELECT seq, consumerId_ AS consumerId, productId, n_c, n_cp FROM r
"""

ABSOLUTE_PREFERENCE_SQL = _PREFERENCE_CTE + """
SELECT seq, consumerId_ AS consumerId, productId, deleted, ap FROM r
"""

MAX_PREFERENCE_RUNNING_SQL = _PREFERENCE_CTE + "SELECT seq, productId, ap, max_ap FROM r"

MAX_PREFERENCE_GLOBAL_SQL = _PREFERENCE_CTE + """
SELECT seq, productId, ap, max_ap_global AS max_ap FROM r
"""

SCALE_RATING_SQL = _PREFERENCE_CTE + "SELECT seq, deleted, rp, rating FROM r"

APPLY_RATING_SQL = _PREFERENCE_CTE + """
SELECT seq, struct_pack(consumerId := baseConsumer.consumerId,
  consumerPhase := baseConsumer.consumerPhase,
  consumerLoyaltyState := baseConsumer.consumerLoyaltyState,
  consumerLoyaltyChangeState := baseConsumer.consumerLoyaltyChangeState,
  rating := rating) AS baseConsumer FROM r
"""

RATED_ORDER_EVENTS_SQL = _PREFERENCE_CTE + "SELECT " + \
    _RATED_COLUMNS.format(rating="rating") + " FROM r"

RATED_ORDER_EVENTS_GLOBAL_SQL = _PREFERENCE_CTE + "SELECT " + \
    _RATED_COLUMNS.format(rating="rating_global") + " FROM r"

PROJECT_INTERACTIONS_SQL = _PREFERENCE_CTE + """
SELECT seq, consumerId_ AS consumerId, rating, productId FROM r
"""

SEGMENT_SLICE_SQL = _PREFERENCE_CTE + "SELECT " + _RATED_COLUMNS.format(rating="rating") + \
    " FROM r WHERE eventDateBlock.weekDay = 5"

DISTINCT_SEGMENTS_SQL = """
WITH v AS (SELECT * FROM order_events WHERE baseConsumer IS NOT NULL AND productId <> 0)
SELECT 'weekDay' AS family, CAST(eventDateBlock.weekDay AS VARCHAR) AS value, count(*) AS n_rows
FROM v WHERE eventDateBlock.weekDay IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'timeOfDay', eventDateBlock.timeOfDay, count(*) FROM v
WHERE eventDateBlock.timeOfDay IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'organizationId', CAST(organizationId AS VARCHAR), count(*) FROM v GROUP BY 1, 2
"""

RATING_HISTOGRAM_SQL = _PREFERENCE_CTE + """
, g AS (SELECT * FROM (VALUES ('running'), ('global')) t(mode),
        (VALUES (1), (2), (3), (4), (5)) s(rating))
SELECT g.mode, g.rating,
  (SELECT count(*) FROM r WHERE (CASE WHEN g.mode = 'running' THEN r.rating
                                      ELSE r.rating_global END) = g.rating) AS n,
  (SELECT count(*) FROM r WHERE r.deleted AND (CASE WHEN g.mode = 'running' THEN r.rating
                                      ELSE r.rating_global END) = g.rating) AS n_deletions
FROM g
"""

RATING_MODE_DIFFERENCES_SQL = _PREFERENCE_CTE + """
SELECT seq, productId, rating AS running, rating_global AS global FROM r
WHERE rating <> rating_global
"""

CONSUMER_RATING_PROFILE_SQL = _PREFERENCE_CTE + """
SELECT consumerId_ AS consumerId, count(*) AS n_events,
  count(*) FILTER (WHERE rating = 1) AS n_1, count(*) FILTER (WHERE rating = 2) AS n_2,
  count(*) FILTER (WHERE rating = 3) AS n_3, count(*) FILTER (WHERE rating = 4) AS n_4,
  count(*) FILTER (WHERE rating = 5) AS n_5, avg(rating) AS mean_rating,
  count(DISTINCT productId) AS n_products
FROM r GROUP BY 1
"""
