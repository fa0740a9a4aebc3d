"""Segment families on hand-made and stored data, and plan properties of the rating."""

from pyspark.sql import functions as F

from basketrank.operators import recommend as M
from basketrank.operators.ratings import rate_transactions
from basketrank.operators.segments import distinct_segments, slice_segment
from basketrank.plans.model_jobs import publish_family
from basketrank.schema import TRANSACTION_SCHEMA
from basketrank.sources.documents import read_collection
from table_checks import duck_rows, sf_dir


def _events(spark, rows):
    """Rated-looking events from (consumer, product, weekDay, timeOfDay, org, has_date)."""
    base = {f.name: None for f in TRANSACTION_SCHEMA.fields}
    out = []
    for c, p, wd, tod, org, dated in rows:
        row = dict(base, productId=p, organizationId=org,
                   baseConsumer={"consumerId": c, "rating": 1 + (c + p) % 5})
        if dated:
            row["eventDateBlock"] = {"weekDay": wd, "timeOfDay": tod}
        out.append(row)
    return spark.createDataFrame(out, TRANSACTION_SCHEMA)


def test_null_dates_and_odd_labels(spark):
    # Made-up events: one without a date block, one with a null label, one label with a quote.
    rated = _events(spark, [(1, 10, 1, "NIGHT", 7, True), (2, 11, 2, None, 7, True),
                            (3, 12, 3, 'LATE "NIGHT"', 8, True), (4, 13, None, None, 8, False)])
    segs = {(r.family, r.value): r.n_rows for r in distinct_segments(rated).collect()}
    assert segs == {("weekDay", "1"): 1, ("weekDay", "2"): 1, ("weekDay", "3"): 1,
                    ("timeOfDay", "NIGHT"): 1, ("timeOfDay", 'LATE "NIGHT"'): 1,
                    ("organizationId", "7"): 2, ("organizationId", "8"): 2}
    assert slice_segment(rated, "timeOfDay", 'LATE "NIGHT"').count() == 1
    assert slice_segment(rated, "timeOfDay", "night").count() == 0
    tod = M.family_interactions(rated, "timeOfDay").collect()
    assert sorted(r.consumerId for r in tod) == [1, 3]
    org = M.family_interactions(rated, "organizationId").collect()
    assert sorted(r.consumerId for r in org) == [1, 2, 3, 4]


def test_three_product_segment_gives_lists_of_three(spark):
    rows = [(c, p, 1, "NIGHT", 5, True) for c in range(1, 6) for p in (100, 200, 300)]
    rows += [(c, p, 2, "NIGHT", 6, True) for c in range(1, 4) for p in range(400, 415)]
    rated = _events(spark, rows)
    recs = M.recommend_family(rated, "organizationId",
                              settings=M.AlsSettings(user_blocks=2, item_blocks=2)).collect()
    sizes = {(r.organizationId, len(r.recommendations)) for r in recs}
    assert sizes == {(5, 3), (6, 10)}


def test_publishing_twice_keeps_two_generations(spark, scratch_dir):
    rated = _events(spark, [(c, p, 1, "NIGHT", 5, True) for c in range(1, 4) for p in (1, 2)])
    first = publish_family(rated, None, scratch_dir, "2024-02-01 00:00:00")
    publish_family(rated, None, scratch_dir, "2024-03-01 00:00:00")
    stored = read_collection(spark, scratch_dir, "userGeneralRecommendations")
    assert stored.count() == 2 * first.count() == 6
    assert {r.timestamp for r in stored.select("timestamp").distinct().collect()} == \
        {"2024-02-01 00:00:00.000", "2024-03-01 00:00:00.000"}


def test_rating_plan_stays_in_the_jvm_and_distributed(spark):
    events = spark.read.parquet(f"{sf_dir('sf0.01')}/order_events.parquet")
    plan = rate_transactions(events, unique_order=True)._jdf.queryExecution() \
        .executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "SinglePartition"):
        assert node not in plan


def test_organization_lists_hold_that_organizations_products(spark):
    from basketrank.plans.model_jobs import recommend_by_organization
    folder = sf_dir("sf0.01")
    docs = recommend_by_organization(spark, folder)
    entries = docs.select("organizationId", "consumerId",
                          F.posexplode("recommendations").alias("pos", "e"))
    got = {(r.organizationId, r.productId) for r in entries.select(
        "organizationId", "e.productId").distinct().collect()}
    bought = set(duck_rows("""
        SELECT DISTINCT CAST(organizationId AS BIGINT), productId FROM order_events
        WHERE baseConsumer IS NOT NULL AND productId <> 0""", folder))
    assert got <= bought
    per_org = dict(duck_rows("""
        SELECT CAST(organizationId AS BIGINT), count(DISTINCT productId) FROM order_events
        WHERE baseConsumer IS NOT NULL AND productId <> 0 GROUP BY 1""", folder))
    doc_keys = duck_rows("""
        SELECT DISTINCT CAST(organizationId AS BIGINT), baseConsumer.consumerId FROM order_events
        WHERE baseConsumer IS NOT NULL AND productId <> 0""", folder)
    rows = docs.collect()
    assert sorted((r.organizationId, r.consumerId) for r in rows) == sorted(doc_keys)
    for r in rows:
        ids = [e.productId for e in r.recommendations]
        assert len(ids) == len(set(ids)) == min(10, per_org[r.organizationId])
        scores = [e.rating for e in r.recommendations]
        assert scores == sorted(scores, reverse=True)
    assert len({r.timestamp for r in rows}) == 1
