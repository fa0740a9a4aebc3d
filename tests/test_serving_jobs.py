"""Baskets, served lists and refreshed consumers against plain loops over the stored rows."""

import numpy as np
import pytest

from basketrank.operators.baskets import ordered_together, pair_counts
from basketrank.operators.explain import explain_lists
from basketrank.operators.refresh import solve_consumers
from basketrank.operators.serving import complete_lists
from basketrank.plans import serving_jobs as S
from basketrank.schema import GENERAL_COLLECTION
from basketrank.sources.documents import read_collection
from plain_events import CASES, LAST_WEEK, consumer, deleted, ratings, table, time_of, top_sellers, valid
from table_checks import sf_dir


def expected_partners(events):
    last, orders, together = {}, {}, {}
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["productId"] and e["orderId"]:
            last[e["orderId"], e["productId"]] = e["orderElementChangeType"] != "DELETION"
    for (order, product), held in last.items():
        if held:
            orders.setdefault(order, set()).add(product)
    for products in orders.values():
        for a in products:
            for b in products - {a}:
                partners = together.setdefault(a, {})
                partners[b] = partners.get(b, 0) + 1
    rows = []
    for a, partners in together.items():
        n = sum(a in products for products in orders.values())
        for rank, b in enumerate(sorted(partners, key=lambda b: (-partners[b], b))[:10], 1):
            rows.append((a, rank, b, partners[b], n, partners[b] / n))
    return sorted(rows)


@pytest.mark.parametrize("scale", CASES)
def test_products_ordered_together(spark, scale):
    assert sorted(map(tuple, S.products_ordered_together(spark, sf_dir(scale)).collect())) == \
        expected_partners(table(scale, "order_events"))


def test_large_orders_are_dealt_out(spark):
    contents = spark.createDataFrame([(1, p) for p in range(60)] + [(2, 5), (2, 7), (3, 5)], "orderId int, productId bigint")
    found = {(r.productId, r.partnerId): r.n_together for r in pair_counts(contents, part=7).collect()}
    assert found == {(a, b): 1 + ({a, b} == {5, 7}) for a in range(60) for b in range(60) if a != b}


def test_no_orders(spark):
    events = spark.read.parquet(f"{sf_dir('odd')}/order_events.parquet").limit(0)
    assert ordered_together(events).collect() == []


@pytest.mark.parametrize("scale", CASES)
def test_complete_lists(spark, scale):
    events, latest = valid(table(scale, "order_events")), {}
    for d in table(scale, "recommendation_docs"):
        if d["collection"] == GENERAL_COLLECTION and not (d["weekDay"] or d["timeOfDay"] or d["organizationId"]):
            day, fraction = (d["timestamp"] + ".0").split(".")[:2]
            made = day, float(f"0.{fraction}")
            if d["consumerId"] not in latest or made > latest[d["consumerId"]][0]:
                latest[d["consumerId"]] = made, [r["productId"] for r in d["recommendations"]]
    expected = []
    for c in {consumer(e) for e in events} | set(latest):
        own = list(dict.fromkeys(p for p in latest.get(c, (0, []))[1] if p is not None))[:10]
        rest = [p for p in top_sellers(events, 20) if p not in own]
        expected.append((c, (own + rest)[:10], len(own)))
    found = S.complete_recommendation_lists(spark, sf_dir(scale))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_lists_leave_out_nulls_and_repeats(spark):
    docs = spark.createDataFrame(
        [(GENERAL_COLLECTION, 1, [(5, 1.0), (None, 1.0), (5, 0.5), (6, 0.1)], None, None, None, "2024-01-01 00:00:00.5")],
        "collection string, consumerId int, recommendations array<struct<productId:bigint,rating:float>>, "
        "weekDay bigint, timeOfDay string, organizationId bigint, timestamp string")
    events = spark.read.parquet(f"{sf_dir('odd')}/order_events.parquet").limit(0)
    assert [tuple(r) for r in complete_lists(docs, events).collect()] == [(1, [5, 6], 2)]


def test_solved_factors_equal_numpy(spark):
    rng = np.random.default_rng(3)
    factors = rng.normal(size=(20, 6)).astype(np.float32)
    rows = [(int(c), int(p), int(r)) for c, p, r in zip(rng.integers(0, 9, 300), rng.integers(0, 25, 300), rng.integers(1, 6, 300))]
    items = spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(factors)], "productId bigint, features array<float>")
    found = solve_consumers(spark.createDataFrame(rows, "consumerId int, productId bigint, rating int"), items, 0.05)
    for r in found.collect():
        y = np.array([factors[p] for c, p, _ in rows if c == r.consumerId and p < 20], float)
        given = np.array([x for c, p, x in rows if c == r.consumerId and p < 20], float)
        assert np.allclose(np.linalg.solve(y.T @ y + 0.05 * len(y) * np.eye(6), y.T @ given), r.features, atol=1e-4)


@pytest.mark.parametrize("scale", CASES)
def test_lists_hold_only_what_is_sold_nearby(spark, scale):
    rows = S.recommend_available_products(spark, sf_dir(scale)).collect()
    items = {r.id: np.array(r.features, float) for r in rows if r.kind == "product"}
    visited, sold = {}, {}
    for e in valid(table(scale, "order_events")):
        if e["storeLocationCity"] is not None:
            visited.setdefault(consumer(e), set()).add(e["storeLocationCity"])
            if not deleted(e):
                sold.setdefault(e["storeLocationCity"], set()).add(e["productId"])
    consumers = [r for r in rows if r.kind == "consumer"]
    assert {r.id for r in consumers} == {consumer(e) for e in valid(table(scale, "order_events"))}
    for r in consumers:
        nearby = set().union(*(sold.get(c, set()) for c in visited.get(r.id, ())))
        scores = {p: float(np.float32(items[p] @ np.array(r.features, float))) for p in nearby}
        best = sorted(nearby, key=lambda p: (-scores[p], p))[:10]
        listed = [e.productId for e in r.recommendations]
        assert len(listed) == len(set(listed)) == len(best) and set(listed) <= nearby
        assert np.allclose([e.rating for e in r.recommendations], [scores[p] for p in best], atol=1e-5)


def test_refreshed_consumers(spark, scratch_dir):
    rows = S.refresh_active_consumers(spark, sf_dir("sf0.001"), target=scratch_dir).collect()
    items = {r.id: np.array(r.features) for r in rows if r.kind == "product"}
    events = sorted(valid(table("sf0.001", "order_events")), key=lambda e: e["seq"])
    earlier = {e["productId"] for e in events if time_of(e) is not None and time_of(e) < LAST_WEEK}
    assert set(items) == earlier
    rated = {}
    for e, rating in zip(events, ratings(events)):
        if e["productId"] in items:
            rated.setdefault(consumer(e), []).append((items[e["productId"]], rating))
    active = {consumer(e) for e in events if (time_of(e) or 0) >= LAST_WEEK}
    fresh = {r.id: r for r in rows if r.kind == "consumer"}
    assert set(fresh) == active & set(rated)
    ids = sorted(items)
    matrix = np.array([items[i] for i in ids])
    for c, r in fresh.items():
        y, given = np.array([f for f, _ in rated[c]]), np.array([x for _, x in rated[c]], float)
        x = np.array(r.features)
        assert np.allclose((y.T @ y + 0.01 * len(y) * np.eye(10)) @ x, y.T @ given, atol=1e-2)
        scores = matrix @ x
        assert [e.productId for e in r.recommendations] == [ids[i] for i in np.lexsort((ids, -scores.astype(np.float32)))[:10]]
    assert read_collection(spark, scratch_dir, GENERAL_COLLECTION).count() == len(fresh)


@pytest.mark.parametrize("scale", CASES)
def test_reasons_add_up_to_the_score(spark, scale):
    rows = S.explain_recommendations(spark, sf_dir(scale)).collect()
    items = {r.id: np.array(r.features, float) for r in rows if r.kind == "product"}
    ids, events, rated = sorted(items), sorted(valid(table(scale, "order_events")), key=lambda e: e["seq"]), {}
    for e, rating in zip(events, ratings(events)):
        rated.setdefault(consumer(e), []).append((e["productId"], rating))
    entries = {}
    for r in rows:
        if r.kind == "consumer":
            entries.setdefault(r.id, {})[r.place] = r
    assert set(entries) == set(rated)
    matrix = np.array([items[i] for i in ids])
    for c, places in entries.items():
        y, given = np.array([items[p] for p, _ in rated[c]]), np.array([x for _, x in rated[c]], float)
        inverse = np.linalg.inv(y.T @ y + 0.01 * len(y) * np.eye(10))
        assert sorted(places) == list(range(1, min(10, len(ids)) + 1))
        best = np.sort(matrix @ inverse @ y.T @ given)[::-1]
        for place, r in places.items():
            parts = {}
            for (p, rating), z in zip(rated[c], y):
                parts[p] = parts.get(p, 0) + rating * (items[r.productId] @ inverse @ z)
            found = {e.productId: e.part for e in r.reasons}
            assert len(found) == len(r.reasons) and set(found) == set(parts)
            assert all(abs(found[p] - parts[p]) < 1e-5 for p in parts)
            assert list(found) == sorted(found, key=lambda p: (-found[p], p))
            assert abs(sum(found.values()) - r.rating) < 1e-3 and abs(best[place - 1] - r.rating) < 1e-3


def test_nothing_to_explain(spark):
    lists = spark.createDataFrame([], "consumerId int, recommendations array<struct<productId:bigint,rating:float>>")
    rated = spark.createDataFrame([(1, 2, 3)], "consumerId int, productId bigint, rating int")
    items = spark.createDataFrame([(2, [1.0, 0.5])], "productId bigint, features array<float>")
    assert explain_lists(lists, rated, items).collect() == explain_lists(lists, rated, items.limit(0)).collect() == []
