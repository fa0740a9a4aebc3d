"""Keeping published recommendation documents.

A document's identity is ``(collection, consumerId, weekDay, timeOfDay,
organizationId)`` with nulls equal to nulls; its time is the ``timestamp`` text
read as a local date-time. Per-identity results use aggregates (``max`` of a
struct led by the time), which combine partially before the shuffle, so an
identity with very many stored generations costs no single large sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from basketrank.functions.json_text import float_text, json_field
from basketrank.functions.timestamps import document_time, format_run_ts
from basketrank.schema import (COLLECTION_TAG, DOCUMENT_COLUMNS, DOCUMENT_IDENTITY,
                               SEGMENT_TAGS, TOP_K)
from basketrank.sources.versions import newest_versions, next_version

__all__ = ["document_time", "tag_stored_documents", "to_documents", "latest_documents",
           "upsert_latest", "dedupe_documents", "generation_inventory", "churn",
           "product_frequency", "audit_lists", "already_bought"]

HOUR_MS = 3_600_000


def _tag_for(collection: Column, tag: str) -> Column:
    owners = [c for c, t in COLLECTION_TAG.items() if t == tag]
    return collection.isin(owners)


def tag_stored_documents(docs: DataFrame, run_ts=None) -> DataFrame:
    """Keeps only the tag that belongs to each row's collection and stamps one run time."""
    ts = format_run_ts(run_ts)
    tags = [F.when(_tag_for(F.col("collection"), t), F.col(t)).alias(t) for t in SEGMENT_TAGS]
    return docs.select("collection", "consumerId", "recommendations", *tags,
                       F.lit(ts).alias("timestamp"))


def to_documents(docs: DataFrame) -> DataFrame:
    """``collection, doc``: each row as compact JSON with keys in document order.

    ``consumerId``, ``recommendations`` (``productId`` then ``rating``, the rating
    as the shortest decimal that reads back to the same float), the non-null tag,
    then ``timestamp``; null tags are left out, non-ASCII text is written as is.
    """
    entries = F.transform("recommendations", lambda e: F.concat(
        F.lit('{"productId":'), F.coalesce(e["productId"].cast("string"), F.lit("null")),
        F.lit(',"rating":'), F.coalesce(float_text(e["rating"]), F.lit("null")), F.lit("}")))
    parts = [F.lit('{"consumerId":'), F.coalesce(F.col("consumerId").cast("string"),
                                                 F.lit("null")),
             F.lit(',"recommendations":['), F.array_join(entries, ","), F.lit("]")]
    for tag in SEGMENT_TAGS:
        parts.append(F.when(F.col(tag).isNotNull(), F.concat(F.lit(","), json_field(tag)))
                     .otherwise(F.lit("")))
    parts += [F.lit(","), json_field("timestamp"), F.lit("}")]
    return docs.select("collection", F.concat(*parts).alias("doc"))


def latest_documents(docs: DataFrame) -> DataFrame:
    """One row per identity: the stored row with the latest time, unchanged."""
    best = F.max(F.struct(document_time().alias("t"), F.col("timestamp"),
                          F.col("recommendations"))).alias("_best")
    return (docs.groupBy(*DOCUMENT_IDENTITY).agg(best)
            .select(*DOCUMENT_IDENTITY, "_best.recommendations", "_best.timestamp")
            .select(*DOCUMENT_COLUMNS))


def upsert_latest(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merges ``batch`` into the latest-per-identity table at ``table``; returns its new rows.

    A stored document is replaced when the batch holds a later one for its
    identity; new identities are inserted. Merging the same batch twice changes
    nothing. The merged rows become a new version of the table beside the old one, so a
    crash during the write leaves the table as it was. The first batch makes the table.
    """
    docs = batch.select(*DOCUMENT_COLUMNS)
    for stored in newest_versions(spark, table):
        docs = docs.unionByName(spark.read.parquet(stored))
    path = next_version(spark, table)
    latest_documents(docs).write.parquet(path)
    return spark.read.parquet(path)


def dedupe_documents(docs: DataFrame) -> DataFrame:
    """Distinct rows (all columns) with ``copies``; different runs are never merged."""
    return docs.groupBy(*DOCUMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _millis(t: Column) -> Column:
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t)


def generation_inventory(docs: DataFrame, gap_ms: int = HOUR_MS) -> DataFrame:
    """Publishing runs: rows sorted by time, a new run after a gap of more than ``gap_ms``.

    No two rows of the same hour bucket can be more than an hour apart, so run
    boundaries are found on a table of hour buckets (one row per busy hour), and
    rows only join their bucket's run number.
    """
    timed = docs.withColumn("_ms", _millis(document_time())).withColumn(
        "_hour", F.floor(F.col("_ms") / F.lit(gap_ms)))
    hours = timed.groupBy("_hour").agg(
        F.min("_ms").alias("_lo"), F.max("_ms").alias("_hi"),
        F.min_by("timestamp", "_ms").alias("_lo_text"),
        F.max_by("timestamp", "_ms").alias("_hi_text"))
    by_hour = Window.orderBy("_hour")
    new_run = F.coalesce((F.col("_lo") - F.lag("_hi").over(by_hour)) > F.lit(gap_ms),
                         F.lit(True))
    hours = hours.withColumn("_new", new_run.cast("int")).withColumn(
        "_run", F.sum("_new").over(by_hour.rowsBetween(Window.unboundedPreceding, 0)))
    runs = hours.groupBy("_run").agg(F.min_by("_lo_text", "_lo").alias("run_start"),
                                     F.max_by("_hi_text", "_hi").alias("run_end"))
    identity = F.struct(*[F.col(c) for c in DOCUMENT_IDENTITY])
    counts = (timed.join(hours.select("_hour", "_run"), "_hour")
              .groupBy("_run", "collection").agg(
                  F.count(F.lit(1)).alias("n_documents"),
                  F.countDistinct("consumerId").alias("n_consumers"),
                  F.count_distinct(identity).alias("n_identities")))
    return counts.join(runs, "_run").select("run_start", "run_end", "collection",
                                            "n_documents", "n_consumers", "n_identities")


def _identity_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on the identity, nulls equal; keeps the left identity columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in DOCUMENT_IDENTITY],
                           *[c for c in right.columns if c not in DOCUMENT_IDENTITY])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in DOCUMENT_IDENTITY]
    return left.join(renamed, cond).drop(*[f"_r_{c}" for c in DOCUMENT_IDENTITY])


def churn(docs: DataFrame) -> DataFrame:
    """Newest list versus the one of the second-latest distinct time, per identity."""
    timed = docs.select(*DOCUMENT_IDENTITY, document_time().alias("t"), "timestamp",
                        "recommendations")
    doc = F.max(F.struct("t", "timestamp", "recommendations"))
    latest = timed.groupBy(*DOCUMENT_IDENTITY).agg(doc.alias("_l"))
    older = _identity_join(timed, latest.select(*DOCUMENT_IDENTITY, F.col("_l.t").alias("_lt")))
    prev = (older.where(F.col("t") < F.col("_lt"))
            .groupBy(*DOCUMENT_IDENTITY).agg(doc.alias("_p")))
    both = _identity_join(latest, prev)
    lp = F.col("_l.recommendations.productId")
    pp = F.col("_p.recommendations.productId")
    common = F.size(F.array_intersect(lp, pp))
    union = F.size(F.array_union(lp, pp))
    return both.select(
        "collection", "consumerId", "weekDay", "timeOfDay", "organizationId",
        F.col("_p.timestamp").alias("prev_timestamp"), F.col("_l.timestamp").alias("timestamp"),
        F.size("_p.recommendations").alias("n_prev"),
        F.size("_l.recommendations").alias("n_latest"),
        common.alias("n_common"),
        F.when(union > 0, common / union).cast("double").alias("jaccard"),
        (~F.try_element_at(pp, F.lit(1)).eqNullSafe(F.try_element_at(lp, F.lit(1))))
        .alias("top_changed"))


def product_frequency(latest: DataFrame) -> DataFrame:
    """Per (collection, product): lists holding it, first places and mean 1-based position."""
    entries = latest.select(*DOCUMENT_IDENTITY,
                            F.posexplode("recommendations").alias("_pos", "_e"))
    per_list = entries.groupBy(*DOCUMENT_IDENTITY, F.col("_e.productId").alias("productId")) \
        .agg((F.min("_pos") + 1).alias("position"))
    return per_list.groupBy("collection", "productId").agg(
        F.count(F.lit(1)).alias("n_lists"),
        F.count(F.when(F.col("position") == 1, 1)).alias("n_first"),
        F.avg("position").cast("double").alias("avg_position"))


def audit_lists(docs: DataFrame, max_len: int = TOP_K) -> DataFrame:
    """Stored rows with at least one broken list property or a tag not matching the collection."""
    r = F.col("recommendations")
    n = F.size(r)
    ids = F.transform(r, lambda e: e["productId"])
    unsorted = F.when(n >= 2, F.exists(F.sequence(F.lit(2), n), lambda i: F.element_at(
        r, i)["rating"] > F.element_at(r, i - 1)["rating"]))
    expected = {c: t for c, t in COLLECTION_TAG.items()}
    known = F.col("collection").isin(list(expected))
    wrong = ~known
    for collection, tag in expected.items():
        others = [t for t in SEGMENT_TAGS if t != tag]
        bad = F.lit(False) if tag is None else F.col(tag).isNull()
        for t in others:
            bad = bad | F.col(t).isNotNull()
        wrong = wrong | ((F.col("collection") == collection) & bad)
    flags = {
        "too_long": n > max_len,
        "empty": n == 0,
        "repeated_product": F.size(F.array_distinct(ids)) < n,
        "unsorted": F.coalesce(unsorted, F.lit(False)),
        "null_entry": F.coalesce(F.exists(r, lambda e: e.isNull() | e["productId"].isNull()
                                          | e["rating"].isNull()), F.lit(False)),
        "wrong_tag": F.coalesce(wrong, F.lit(True)),
    }
    out = docs.select("collection", "consumerId", "timestamp",
                      *[F.coalesce(v, F.lit(False)).alias(k) for k, v in flags.items()])
    any_flag = F.lit(False)
    for k in flags:
        any_flag = any_flag | F.col(k)
    return out.where(any_flag)


def already_bought(latest_general: DataFrame, valid: DataFrame) -> DataFrame:
    """Per consumer with a general list: listed products bought (non-deletion) this month."""
    bought = (valid.where(~F.col("orderElementChangeType").eqNullSafe("DELETION"))
              .select(F.col("baseConsumer.consumerId").alias("consumerId"), "productId")
              .distinct().withColumn("_bought", F.lit(1)))
    listed = latest_general.select("consumerId", F.explode(F.array_distinct(F.transform(
        "recommendations", lambda e: e["productId"]))).alias("productId"))
    hits = (listed.join(bought, ["consumerId", "productId"])
            .groupBy("consumerId").agg(F.count(F.lit(1)).alias("_hits")))
    n_rec = F.size("recommendations")
    return (latest_general.join(hits, "consumerId", "left").select(
        "consumerId", n_rec.cast("int").alias("n_recommended"),
        F.coalesce("_hits", F.lit(0)).cast("int").alias("n_bought"),
        F.when(n_rec > 0, F.coalesce("_hits", F.lit(0)) / n_rec).cast("double").alias("share")))
