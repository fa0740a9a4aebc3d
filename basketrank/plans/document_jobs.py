"""Jobs over stored recommendation documents (``recommendation_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketrank.operators import documents as D
from basketrank.operators.ratings import filter_valid
from basketrank.plans.model_jobs import publish_family
from basketrank.plans.rating_jobs import rated_order_events
from basketrank.schema import DOCUMENT_COLUMNS, GENERAL_COLLECTION
from basketrank.session import work_dir
from basketrank.sources.documents import read_collection, write_recommendations
from basketrank.sources.tables import read_table


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recommendation_docs").select(*DOCUMENT_COLUMNS)


def tag_recommendations(spark: SparkSession, folder: str,
                        run_ts: str = "2024-01-31 23:59:59.5") -> DataFrame:
    """Stored lists re-stamped with their collection's tag and one run timestamp."""
    return D.tag_stored_documents(_docs(spark, folder), run_ts)


def to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored row rendered as one JSON document text."""
    return D.to_documents(_docs(spark, folder))


def latest_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Each identity's newest stored document."""
    return D.latest_documents(_docs(spark, folder))


def upsert_latest_recommendations(spark: SparkSession, folder: str,
                                  split_at: str = "2024-01-05 00:00:00") -> DataFrame:
    """Merges the documents after ``split_at`` into a latest-per-identity table of the rest.

    The table is kept in a work folder. The merge is applied a second time to show that
    it is idempotent, and the table is returned.
    """
    docs = _docs(spark, folder)
    at = F.to_timestamp_ntz(F.lit(split_at))
    table = f"{work_dir(spark, 'latest')}/latest"
    D.upsert_latest(spark, table, docs.where(D.document_time() < at))
    batch = docs.where(D.document_time() >= at)
    D.upsert_latest(spark, table, batch)
    return D.upsert_latest(spark, table, batch)


def dedupe_published_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored rows with how many times each was stored."""
    return D.dedupe_documents(_docs(spark, folder))


def generation_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Publishing runs found from timestamp gaps, counted per collection."""
    return D.generation_inventory(_docs(spark, folder))


def recommendation_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Each identity's newest list compared with the one before it."""
    return D.churn(_docs(spark, folder))


def product_recommendation_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection and product: current lists holding it, first places, mean position."""
    return D.product_frequency(D.latest_documents(_docs(spark, folder)))


def recommendation_list_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with broken lists or tags that do not match the collection."""
    return D.audit_lists(_docs(spark, folder))


def recommended_already_bought(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer: how many products of the current general list were bought this month."""
    latest = D.latest_documents(_docs(spark, folder).where(
        F.col("collection") == GENERAL_COLLECTION))
    return D.already_bought(latest, filter_valid(read_table(spark, folder, "order_events")))


def consumers_without_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Consumers with valid events this month who never got a general document."""
    valid = filter_valid(read_table(spark, folder, "order_events"))
    per_consumer = valid.groupBy(F.col("baseConsumer.consumerId").alias("consumerId")).agg(
        F.count(F.lit(1)).alias("n_events"), F.min("seq").alias("first_seq"))
    served = _docs(spark, folder).where(F.col("collection") == GENERAL_COLLECTION) \
        .select("consumerId")
    return per_consumer.join(served, "consumerId", "left_anti")


def publish_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Appends a new general run to the stored general collection and returns the collection."""
    target = work_dir(spark, "store")
    stored = _docs(spark, folder)
    write_recommendations(stored.where(F.col("collection") == GENERAL_COLLECTION),
                          GENERAL_COLLECTION, target, run_id="stored")
    rated = rated_order_events(spark, folder)
    publish_family(rated, None, target)
    return read_collection(spark, target, GENERAL_COLLECTION).select(*DOCUMENT_COLUMNS)


# Expected results as SQL (DuckDB) over the stored tables, for the tests.
TAG_RECOMMENDATIONS_SQL = """
SELECT collection, consumerId, recommendations,
  CASE WHEN collection = 'userWeekDayRecommendations' THEN weekDay END AS weekDay,
  CASE WHEN collection = 'userTimeOfDayRecommendations' THEN timeOfDay END AS timeOfDay,
  CASE WHEN collection = 'userOrganizationRecommendations' THEN organizationId END
    AS organizationId,
  '2024-01-31 23:59:59.500' AS timestamp
FROM recommendation_docs
"""

_DOC_TIME = "strptime(timestamp, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S'])"

LATEST_RECOMMENDATIONS_SQL = f"""
SELECT DISTINCT collection, consumerId, recommendations, weekDay, timeOfDay, organizationId,
       timestamp
FROM (SELECT *, {_DOC_TIME} AS t,
        max({_DOC_TIME}) OVER (PARTITION BY collection, consumerId, weekDay, timeOfDay,
                               organizationId) AS t_max
      FROM recommendation_docs)
WHERE t = t_max
"""

DEDUPE_PUBLISHED_DOCUMENTS_SQL = """
SELECT collection, consumerId, recommendations, weekDay, timeOfDay, organizationId, timestamp,
       count(*) AS copies
FROM recommendation_docs GROUP BY ALL
"""

CONSUMERS_WITHOUT_RECOMMENDATIONS_SQL = """
SELECT baseConsumer.consumerId AS consumerId, count(*) AS n_events, min(seq) AS first_seq
FROM order_events WHERE baseConsumer IS NOT NULL AND productId <> 0
  AND baseConsumer.consumerId NOT IN (
    SELECT consumerId FROM recommendation_docs
    WHERE collection = 'userGeneralRecommendations')
GROUP BY 1
"""

PRODUCT_RECOMMENDATION_FREQUENCY_SQL = f"""
WITH latest AS ({LATEST_RECOMMENDATIONS_SQL}),
e AS (SELECT collection, unnest(recommendations).productId AS productId,
             generate_subscripts(recommendations, 1) AS pos FROM latest)
SELECT collection, productId, count(*) AS n_lists,
       count(*) FILTER (WHERE pos = 1) AS n_first, avg(pos) AS avg_position
FROM e GROUP BY 1, 2
"""

RECOMMENDED_ALREADY_BOUGHT_SQL = f"""
WITH latest AS (SELECT * FROM ({LATEST_RECOMMENDATIONS_SQL})
                WHERE collection = 'userGeneralRecommendations'),
bought AS (SELECT DISTINCT baseConsumer.consumerId AS consumerId, productId FROM order_events
           WHERE baseConsumer IS NOT NULL AND productId <> 0
             AND orderElementChangeType IS DISTINCT FROM 'DELETION'),
e AS (SELECT consumerId, unnest(recommendations).productId AS productId FROM latest)
SELECT l.consumerId, CAST(len(l.recommendations) AS INT) AS n_recommended,
  CAST((SELECT count(*) FROM e JOIN bought b ON e.consumerId = b.consumerId
        AND e.productId = b.productId WHERE e.consumerId = l.consumerId) AS INT) AS n_bought,
  CASE WHEN len(l.recommendations) > 0 THEN
    (SELECT count(*) FROM e JOIN bought b ON e.consumerId = b.consumerId
     AND e.productId = b.productId WHERE e.consumerId = l.consumerId)
    / len(l.recommendations) END AS share
FROM latest l
"""

GENERATION_INVENTORY_SQL = f"""
WITH t AS (SELECT *, {_DOC_TIME} AS ts FROM recommendation_docs),
o AS (SELECT *, CASE WHEN ts - lag(ts) OVER (ORDER BY ts) > INTERVAL 1 HOUR THEN 1 ELSE 0 END
        AS new_run FROM t),
r AS (SELECT *, sum(new_run) OVER (ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM o),
b AS (SELECT run, arg_min(timestamp, ts) AS run_start, arg_max(timestamp, ts) AS run_end
      FROM r GROUP BY run)
SELECT run_start, run_end, collection, count(*) AS n_documents,
       count(DISTINCT consumerId) AS n_consumers,
       count(DISTINCT (collection, consumerId, weekDay, timeOfDay, organizationId))
         AS n_identities
FROM r JOIN b USING (run) GROUP BY run_start, run_end, collection
"""

RECOMMENDATION_CHURN_SQL = f"""
WITH t AS (SELECT DISTINCT collection, consumerId, weekDay, timeOfDay, organizationId,
                  timestamp, recommendations, {_DOC_TIME} AS ts FROM recommendation_docs),
r AS (SELECT *, dense_rank() OVER (PARTITION BY collection, consumerId, weekDay, timeOfDay,
                                   organizationId ORDER BY ts DESC) AS rk,
             list_transform(recommendations, lambda e: e.productId) AS ids FROM t),
l AS (SELECT * FROM r WHERE rk = 1), p AS (SELECT * FROM r WHERE rk = 2)
SELECT l.collection, l.consumerId, l.weekDay, l.timeOfDay, l.organizationId,
  p.timestamp AS prev_timestamp, l.timestamp,
  CAST(len(p.recommendations) AS INT) AS n_prev, CAST(len(l.recommendations) AS INT) AS n_latest,
  CAST(len(list_intersect(list_distinct(p.ids), list_distinct(l.ids))) AS INT) AS n_common,
  CASE WHEN len(list_distinct(list_concat(p.ids, l.ids))) > 0 THEN
    len(list_intersect(list_distinct(p.ids), list_distinct(l.ids)))
    / len(list_distinct(list_concat(p.ids, l.ids))) END AS jaccard,
  p.ids[1] IS DISTINCT FROM l.ids[1] AS top_changed
FROM l JOIN p ON l.collection = p.collection AND l.consumerId = p.consumerId
  AND l.weekDay IS NOT DISTINCT FROM p.weekDay AND l.timeOfDay IS NOT DISTINCT FROM p.timeOfDay
  AND l.organizationId IS NOT DISTINCT FROM p.organizationId
"""
