"""Profiles, audits and sizing reports over ``order_events``."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from basketrank.operators import ratings as R
from basketrank.operators.ordering import running_offsets
from basketrank.operators.segments import family_values, run_summary as _run_summary
from basketrank.operators.segments import segment_profile as _segment_profile
from basketrank.schema import FAMILIES, GENERAL_COLLECTION, TOP_K
from basketrank.sources.tables import read_table

log = logging.getLogger(__name__)


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return R.filter_valid(read_table(spark, folder, "order_events"))


def _keys(valid: DataFrame) -> DataFrame:
    return valid.select("seq", "eventDateBlock", "organizationId", "productId",
                        F.col("baseConsumer.consumerId").alias("consumerId"),
                        F.col("orderElementChangeType").eqNullSafe("DELETION").alias("deleted"))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """General documents (consumers) and segments per family, in one scan; logs the time."""
    started = time.time()
    summary = _run_summary(_valid(spark, folder))
    for row in summary.collect():
        log.info("%s: %d (%.1f s)", row.family, row.n, time.time() - started)
    return summary


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: events, consumers, products, deletions and pairs."""
    return _segment_profile(_valid(spark, folder))


def document_count_forecast(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Documents and list entries each collection will get, before any model is fitted."""
    keys = _keys(_valid(spark, folder))
    general = keys.select(F.lit("general").alias("family"), F.lit("").alias("value"),
                          "consumerId", "productId")
    rows = general.unionByName(family_values(keys, keep=["consumerId", "productId"]))
    products = rows.groupBy("family", "value").agg(
        F.countDistinct("productId").alias("_products"))
    docs = rows.select("family", "value", "consumerId").distinct()
    per_family = docs.join(products, ["family", "value"]).groupBy("family").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.sum(F.least(F.col("_products"), F.lit(k))).cast("bigint").alias("n_entries"))
    names = F.create_map(F.lit("general"), F.lit(GENERAL_COLLECTION),
                         *[x for name, (_, _, coll) in FAMILIES.items()
                           for x in (F.lit(name), F.lit(coll))])
    # Collections without any document are listed with zeros.
    listed = spark.createDataFrame([(family,) for family in ("general", *FAMILIES)], "family string")
    return listed.join(per_family, "family", "left").select(
        names[F.col("family")].alias("collection"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_documents", "n_entries")))


def segment_model_size(spark: SparkSession, folder: str, block_users: int = 1024,
                       block_items: int = 4096) -> DataFrame:
    """Per family and segment: the size of its model run, before anything is fitted.

    ``n_consumers`` and ``n_products`` are the factor rows, ``user_blocks`` and
    ``item_blocks`` the scoring blocks, ``block_pairs`` the matrix products of
    the top-k step and ``scores`` the consumer-product scores it computes. The
    general model is family ``general`` with an empty value.
    """
    keys = _keys(_valid(spark, folder))
    general = keys.select(F.lit("general").alias("family"), F.lit("").alias("value"),
                          "consumerId", "productId")
    rows = general.unionByName(family_values(keys, keep=["consumerId", "productId"]))
    sizes = rows.groupBy("family", "value").agg(
        F.countDistinct("consumerId").alias("n_consumers"),
        F.countDistinct("productId").alias("n_products"))
    ub = F.ceil(F.col("n_consumers") / F.lit(block_users)).cast("bigint")
    ib = F.ceil(F.col("n_products") / F.lit(block_items)).cast("bigint")
    return sizes.select("family", "value", "n_consumers", "n_products",
                        ub.alias("user_blocks"), ib.alias("item_blocks"),
                        (ub * ib).alias("block_pairs"),
                        (F.col("n_consumers") * F.col("n_products")).alias("scores"))


def deletion_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events and the share of exact deletions per product."""
    keys = _keys(_valid(spark, folder))
    return keys.groupBy("productId").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.col("deleted").cast("bigint")).alias("n_deletions")).withColumn(
        "deletion_share", (F.col("n_deletions") / F.col("n_events")).cast("double"))


def product_event_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked by valid events with their share of all valid events.

    Ranks come from range-partitioned prefix counts, not a single-task window.
    """
    counts = _valid(spark, folder).groupBy("productId").agg(F.count(F.lit(1)).alias("n_events"))
    total = counts.select(F.sum("n_events")).scalar()
    ranked = running_offsets(counts.withColumn("_neg", -F.col("n_events"))
                             .withColumn("_one", F.lit(1)), ["_neg", "productId"], "_one",
                             out="_before")
    return ranked.select("productId", "n_events",
                         (F.col("n_events") / total).cast("double").alias("share"),
                         (F.col("_before") + 1).cast("int").alias("rank"))


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids in two or more rows, with their seq range and whether the copies agree."""
    events = read_table(spark, folder, "order_events")
    # Rows are compared by two 64-bit hashes of their content, so no whole row is shuffled.
    content = [F.to_json(F.struct(*(c for c in events.columns if c != "seq")), {"ignoreNullFields": "false"})]
    hashed = events.where(F.col("eventId").isNotNull()).select(
        "eventId", "seq", F.xxhash64(*content).alias("_a"), F.xxhash64(F.lit(1), *content).alias("_b"))
    return hashed.groupBy("eventId").agg(
        F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        ((F.min("_a") == F.max("_a")) & (F.min("_b") == F.max("_b"))).alias("same_content")).where("copies >= 2")


def segment_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Time-of-day and change-type labels that differ from another only by case or spaces."""
    events = read_table(spark, folder, "order_events")
    labels = events.select(F.explode(F.array(
        F.struct(F.lit("timeOfDay").alias("field"),
                 F.col("eventDateBlock.timeOfDay").alias("label")),
        F.struct(F.lit("orderElementChangeType").alias("field"),
                 F.col("orderElementChangeType").alias("label")))).alias("x")).select("x.*")
    counted = labels.where(F.col("label").isNotNull()).groupBy("field", "label").agg(
        F.count(F.lit(1)).alias("n")).withColumn("canonical", F.upper(F.trim("label")))
    variants = Window.partitionBy("field", "canonical")
    return (counted.withColumn("_variants", F.count(F.lit(1)).over(variants))
            .where(F.col("_variants") > 1).select("field", "label", "canonical", "n"))


def pair_repeat_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many consumer-product pairs have each number of valid events."""
    pairs = R.consumer_product_counts(read_table(spark, folder, "order_events"))
    return pairs.groupBy("n_cp").agg(F.count(F.lit(1)).alias("n_pairs")).withColumn(
        "n_events", F.col("n_cp") * F.col("n_pairs"))


def consumer_segment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer: valid events, segments per family and documents a run will give."""
    keys = _keys(_valid(spark, folder))
    out = keys.groupBy("consumerId").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("eventDateBlock.weekDay").alias("n_weekdays"),
        F.countDistinct("eventDateBlock.timeOfDay").alias("n_times"),
        F.countDistinct("organizationId").alias("n_organizations"))
    return out.withColumn("n_documents", 1 + F.col("n_weekdays") + F.col("n_times")
                          + F.col("n_organizations"))


def approx_distinct_consumers_per_segment(spark: SparkSession, folder: str,
                                          lg_entries: int = 14) -> DataFrame:
    """Distinct consumers per segment from theta sketches (one pass, bounded memory).

    A sketch keeps up to 2**lg_entries hashes, so counts below that are exact and
    larger ones have a relative standard error of about 1/sqrt(2**lg_entries).
    """
    rows = family_values(_keys(_valid(spark, folder)), keep=["consumerId"])
    return rows.groupBy("family", "value").agg(F.theta_sketch_estimate(
        F.theta_sketch_agg("consumerId", lg_entries)).cast("bigint").alias("n_consumers_est"))


def approx_preference_quantiles(spark: SparkSession, folder: str,
                                accuracy: int = 10000) -> DataFrame:
    """Quantiles of ``ap`` (all valid events) and ``rp`` (non-deletions), rank error 1/accuracy."""
    qs = [0.01, 0.1, 0.5, 0.9, 0.99]
    scored = R.rate_events(read_table(spark, folder, "order_events"))
    est = scored.agg(F.percentile_approx("ap", qs, accuracy).alias("ap"),
                     F.percentile_approx(F.col("rp").cast("double"), qs, accuracy).alias("rp"))
    pairs = [F.struct(F.lit(m).alias("measure"), F.lit(q).alias("q"),
                      F.col(m)[i].alias("value")) for m in ("ap", "rp") for i, q in enumerate(qs)]
    return est.select(F.explode(F.array(*pairs)).alias("x")).select(
        "x.measure", F.col("x.q").cast("double").alias("q"), F.col("x.value").cast("double")
        .alias("value"))


def approx_hot_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all valid events, from one scan.

    Per-product counts are combined map-side before the shuffle, so the scan is
    the only pass over the events; the counts are exact, which meets any error bound.
    """
    counts = _valid(spark, folder).groupBy("productId").agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.select(F.sum("n_est")).scalar()
    return counts.where(F.col("n_est") >= total * F.lit(share))


# Expected results as SQL (DuckDB) over the stored tables, for the tests.
_VALID = "(SELECT * FROM order_events WHERE baseConsumer IS NOT NULL AND productId <> 0)"

RUN_SUMMARY_SQL = f"""
SELECT 'general' AS family, count(DISTINCT baseConsumer.consumerId) AS n FROM {_VALID}
UNION ALL SELECT 'weekDay', count(DISTINCT eventDateBlock.weekDay) FROM {_VALID}
UNION ALL SELECT 'timeOfDay', count(DISTINCT eventDateBlock.timeOfDay) FROM {_VALID}
UNION ALL SELECT 'organizationId', count(DISTINCT organizationId) FROM {_VALID}
"""

_SEGMENT_ROWS = f"""
WITH v AS (SELECT *, baseConsumer.consumerId AS cid,
                  orderElementChangeType IS NOT DISTINCT FROM 'DELETION' AS deleted FROM {_VALID}),
s AS (
  SELECT 'weekDay' AS family, CAST(eventDateBlock.weekDay AS VARCHAR) AS value, * FROM v
  WHERE eventDateBlock.weekDay IS NOT NULL
  UNION ALL SELECT 'timeOfDay', eventDateBlock.timeOfDay, * FROM v
  WHERE eventDateBlock.timeOfDay IS NOT NULL
  UNION ALL SELECT 'organizationId', CAST(organizationId AS VARCHAR), * FROM v)
"""

SEGMENT_PROFILE_SQL = _SEGMENT_ROWS + """
SELECT family, value, count(*) AS n_events, count(DISTINCT cid) AS n_consumers,
       count(DISTINCT productId) AS n_products, count(*) FILTER (WHERE deleted) AS n_deletions,
       count(DISTINCT (cid, productId)) AS n_pairs
FROM s GROUP BY 1, 2
"""

DOCUMENT_COUNT_FORECAST_SQL = _SEGMENT_ROWS + """
, g AS (SELECT 'general' AS family, '' AS value, cid, productId FROM v
        UNION ALL SELECT family, value, cid, productId FROM s),
p AS (SELECT family, value, count(DISTINCT productId) AS np FROM g GROUP BY 1, 2),
d AS (SELECT DISTINCT family, value, cid FROM g)
SELECT CASE d.family WHEN 'general' THEN 'userGeneralRecommendations'
                     WHEN 'weekDay' THEN 'userWeekDayRecommendations'
                     WHEN 'timeOfDay' THEN 'userTimeOfDayRecommendations'
                     ELSE 'userOrganizationRecommendations' END AS collection,
       count(*) AS n_documents, sum(least(p.np, 10)) AS n_entries
FROM d JOIN p USING (family, value) GROUP BY 1
"""

SEGMENT_MODEL_SIZE_SQL = _SEGMENT_ROWS + """
, g AS (SELECT 'general' AS family, '' AS value, cid, productId FROM v
        UNION ALL SELECT family, value, cid, productId FROM s),
z AS (SELECT family, value, count(DISTINCT cid) AS n_consumers,
             count(DISTINCT productId) AS n_products FROM g GROUP BY 1, 2)
SELECT family, value, n_consumers, n_products,
       CAST(ceil(n_consumers / 1024) AS BIGINT) AS user_blocks,
       CAST(ceil(n_products / 4096) AS BIGINT) AS item_blocks,
       CAST(ceil(n_consumers / 1024) * ceil(n_products / 4096) AS BIGINT) AS block_pairs,
       n_consumers * n_products AS scores
FROM z
"""

DELETION_RATE_BY_PRODUCT_SQL = f"""
SELECT productId, count(*) AS n_events,
  count(*) FILTER (WHERE orderElementChangeType IS NOT DISTINCT FROM 'DELETION') AS n_deletions,
  count(*) FILTER (WHERE orderElementChangeType IS NOT DISTINCT FROM 'DELETION')
    / count(*) AS deletion_share
FROM {_VALID} GROUP BY 1
"""

PRODUCT_EVENT_SKEW_SQL = f"""
WITH c AS (SELECT productId, count(*) AS n_events FROM {_VALID} GROUP BY 1)
SELECT productId, n_events, n_events / sum(n_events) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n_events DESC, productId) AS INT) AS rank
FROM c
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT eventId, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
  count(DISTINCT (eventType, paymentType, orderId, orderExternalId, baseConsumer,
        eventDateBlock, organizationId, organizationName, storeId, storeName,
        storeLocationCity, campaignId, orderElementType, orderElementChangeType,
        orderElementName, productId, productOptionGroupId, price, discount, currency)) = 1
    AS same_content
FROM order_events WHERE eventId IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

SEGMENT_LABEL_AUDIT_SQL = """
WITH l AS (
  SELECT 'timeOfDay' AS field, eventDateBlock.timeOfDay AS label FROM order_events
  UNION ALL SELECT 'orderElementChangeType', orderElementChangeType FROM order_events),
c AS (SELECT field, label, upper(trim(label)) AS canonical, count(*) AS n FROM l
      WHERE label IS NOT NULL GROUP BY 1, 2)
SELECT field, label, canonical, n FROM c
WHERE (field, canonical) IN (SELECT field, canonical FROM c GROUP BY 1, 2 HAVING count(*) > 1)
"""

PAIR_REPEAT_PROFILE_SQL = f"""
WITH p AS (SELECT baseConsumer.consumerId, productId, count(*) AS n_cp FROM {_VALID}
           GROUP BY 1, 2)
SELECT n_cp, count(*) AS n_pairs, n_cp * count(*) AS n_events FROM p GROUP BY 1
"""

CONSUMER_SEGMENT_COVERAGE_SQL = f"""
SELECT baseConsumer.consumerId AS consumerId, count(*) AS n_events,
  count(DISTINCT eventDateBlock.weekDay) AS n_weekdays,
  count(DISTINCT eventDateBlock.timeOfDay) AS n_times,
  count(DISTINCT organizationId) AS n_organizations,
  1 + count(DISTINCT eventDateBlock.weekDay) + count(DISTINCT eventDateBlock.timeOfDay)
    + count(DISTINCT organizationId) AS n_documents
FROM {_VALID} GROUP BY 1
"""

APPROX_HOT_PRODUCTS_SQL = f"""
WITH c AS (SELECT productId, count(*) AS n_est FROM {_VALID} GROUP BY 1)
SELECT productId, n_est FROM c WHERE n_est >= 0.01 * (SELECT sum(n_est) FROM c)
"""
