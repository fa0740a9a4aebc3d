"""Conversion, the test on the last week and settings against plain loops over the stored rows."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketrank.operators.conversion import lists_at_purchase
from basketrank.operators.ratings import filter_valid
from basketrank.operators.recommend import AlsSettings
from basketrank.operators.reranking import SIGNALS, WEEK, candidates_at, with_chance
from basketrank.operators.tuning import setting_errors
from basketrank.plans import evaluation_jobs as E
from plain_events import CASES, LAST_WEEK, consumer, deleted, ratings, table, time_of, top_sellers, valid
from table_checks import sf_dir

TAGS = ("weekDay", "timeOfDay", "organizationId")


def made_at(text):
    day, _, fraction = text.partition(".")
    local = datetime.datetime.fromisoformat(day + "+00:00").timestamp()
    return int(local) * 1000 + int((fraction + "000")[:3]) - 3_600_000


def expected_places(bought, docs):
    by_consumer = {}
    for d in docs:
        by_consumer.setdefault(d["consumerId"], []).append((made_at(d["timestamp"]), d))
    rows = []
    for seq, c, product, at, *tags in bought:
        best = {}
        for made, d in by_consumer.get(c, []):
            if made <= at and all(d[t] is None or d[t] == value for t, value in zip(TAGS, tags)):
                listed = [r["productId"] for r in d["recommendations"]]
                place = listed.index(product) + 1 if product in listed else 99
                found = made, -place
                best[d["collection"]] = max(best.get(d["collection"], found), found)
        rows += [(seq, name, c, product, made, None if place == -99 else -place) for name, (made, place) in best.items()]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("scale", CASES)
def test_recommendation_conversion(spark, scale):
    bought = [(e["seq"], consumer(e), e["productId"], time_of(e), e["eventDateBlock"]["weekDay"],
               e["eventDateBlock"]["timeOfDay"], e["organizationId"])
              for e in valid(table(scale, "order_events")) if not deleted(e) and time_of(e) is not None]
    found = E.recommendation_conversion(spark, sf_dir(scale)).collect()
    assert sorted(map(tuple, found), key=repr) == expected_places(bought, table(scale, "recommendation_docs"))


def test_tags_are_optional_and_ties_take_the_best_place(spark):
    # Made-up documents of one collection with none, one or two tags, some of them equally late.
    lists = [[1, 2, 3], [3, 2, 2, 1], [9], []]
    docs, n = [], 0
    for day in ("2024-01-01 01:00:00.5", "2024-01-01 01:00:00.50", "2024-01-02 01:00:00.05", "unreadable"):
        for tags in ((None, None, None), (3, None, None), (None, "A", 7), (3, "a", None)):
            n += 1
            docs.append(("c", 1, [(p, 1.0) for p in lists[n % 4]], *tags, day))
    frame = spark.createDataFrame(docs, "collection string, consumerId int, recommendations array<struct<productId:bigint,"
                                        "rating:float>>, weekDay bigint, timeOfDay string, organizationId bigint, timestamp string")
    start = made_at("2024-01-01 01:00:00.5")
    bought = [(i, 1 + (i % 9 == 8), 1 + i % 3, start + (i % 5 - 1) * 43_200_000, 3 if i % 2 else None, "Aa"[i % 4 // 2], 7)
              for i in range(60)]
    purchases = spark.createDataFrame(bought, "seq bigint, consumerId int, productId bigint, bought_at bigint, "
                                              "weekDay bigint, timeOfDay string, organizationId bigint")
    plain = [dict(zip(frame.columns, (*d[:2], [{"productId": p} for p, _ in d[2]], *d[3:]))) for d in docs if d[-1] != "unreadable"]
    assert sorted(map(tuple, lists_at_purchase(purchases, frame).collect()), key=repr) == expected_places(bought, plain)
    assert lists_at_purchase(purchases, frame.limit(0)).collect() == []


@pytest.mark.parametrize("scale", CASES)
def test_backtest(spark, scale):
    events = [e for e in valid(table(scale, "order_events")) if time_of(e) is not None]
    history = [e for e in events if time_of(e) < LAST_WEEK]
    best, bought = set(top_sellers(history, 10)), {}
    for e in events:
        if time_of(e) >= LAST_WEEK and not deleted(e):
            bought.setdefault(consumer(e), set()).add(e["productId"])
    known = {consumer(e) for e in history}
    found = E.backtest_recommendations(spark, sf_dir(scale)).collect()
    assert sorted((r.consumerId, r.n_bought, r.bestseller_hits) for r in found) == sorted(
        (c, len(p), len(p & best)) for c, p in bought.items() if c in known)
    assert all(0 <= r.model_hits <= min(10, r.n_bought) for r in found)


def test_settings_are_compared_on_the_same_rows(spark):
    found = E.tune_model_settings(spark, sf_dir("sf0.001")).collect()
    events = sorted(valid(table("sf0.001", "order_events")), key=lambda e: e["seq"])
    rated = [(e, r) for e, r in zip(events, ratings(events)) if time_of(e) is not None]
    train = [(e, r) for e, r in rated if time_of(e) < LAST_WEEK]
    consumers, products = {consumer(e) for e, _ in train}, {e["productId"] for e, _ in train}
    test = [r for e, r in rated if time_of(e) >= LAST_WEEK and consumer(e) in consumers and e["productId"] in products]
    error = np.sqrt(np.mean((np.mean([r for _, r in train]) - np.array(test)) ** 2))
    assert {(r.rank, r.regularization) for r in found} == {(a, b) for a in (5, 10, 20) for b in (0.01, 0.1, 1.0)}
    assert {(r.n_train, r.n_test, round(r.mean_rmse, 9)) for r in found} == {(len(train), len(test), round(error, 9))}
    assert [r.rmse for r in found if r.best] == [min(r.rmse for r in found)]


def test_errors_equal_those_of_the_fitted_model(spark):
    rng = np.random.default_rng(2)
    rows = [(int(a), int(b), int(r)) for a, b, r in zip(rng.integers(0, 30, 500), rng.integers(0, 20, 500), rng.integers(1, 6, 500))]
    train = spark.createDataFrame(rows[:400], "consumerId int, productId bigint, rating int")
    test = spark.createDataFrame(rows[400:] + [(99, 1, 5), (1, 99, 5)], train.schema)
    settings = [AlsSettings(rank=2, reg_param=5.0), AlsSettings(rank=3, reg_param=0.1)]
    errors = setting_errors(train, test, settings)
    assert (errors.n_train, errors.n_test) == (400, 100)
    # Very strong regularisation leaves predictions near 0, whatever the ids and the seed.
    near_zero = np.sqrt(np.mean([r ** 2 for _, _, r in rows[400:]]))
    assert abs(errors.rmse[0] - near_zero) < 0.05 and errors.rmse[1] < errors.rmse[0]
    nothing = setting_errors(train, test.where("consumerId = 99"), settings)
    assert nothing == (400, 0, [None, None], None)


@pytest.mark.parametrize("scale", CASES)
def test_families_are_compared_in_the_purchase_s_own_segment(spark, scale):
    field = {"userGeneralRecommendations": lambda e: 0, "userWeekDayRecommendations": lambda e: e["eventDateBlock"]["weekDay"],
             "userTimeOfDayRecommendations": lambda e: e["eventDateBlock"]["timeOfDay"],
             "userOrganizationRecommendations": lambda e: e["organizationId"]}
    events = [e for e in valid(table(scale, "order_events")) if time_of(e) is not None]
    known, products = set(), {}
    for e in events:
        for name, segment in field.items():
            if time_of(e) < LAST_WEEK and segment(e) is not None:
                known.add((name, segment(e), consumer(e)))
                products.setdefault((name, segment(e)), set()).add(e["productId"])
    expected = [(e["seq"], name, consumer(e), e["productId"], len(products[name, segment(e)]))
                for e in events for name, segment in field.items()
                if time_of(e) >= LAST_WEEK and not deleted(e) and (name, segment(e), consumer(e)) in known]
    found = E.compare_recommendation_families(spark, sf_dir(scale)).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    by_seq = {e["seq"]: e for e in events}
    for r in found:
        held = r.productId in products[r.collection, field[r.collection](by_seq[r.seq])]
        assert r.place is None and not (held and r.n_products <= 10) or held and 1 <= r.place <= 10


@pytest.mark.parametrize("scale", CASES)
def test_two_stage_recommendations(spark, scale):
    events = [e for e in valid(table(scale, "order_events")) if time_of(e) is not None]
    bought = {(consumer(e), e["productId"]) for e in events
              if LAST_WEEK <= time_of(e) < LAST_WEEK + WEEK and not deleted(e)}
    products = {e["productId"] for e in events if time_of(e) < LAST_WEEK}
    by_consumer = {}
    for r in E.two_stage_recommendations(spark, sf_dir(scale)).collect():
        assert 0 <= r.chance <= 1 and r.bought == ((r.consumerId, r.productId) in bought) and r.productId in products
        by_consumer.setdefault(r.consumerId, []).append(r)
    assert set(by_consumer) == {consumer(e) for e in events if time_of(e) < LAST_WEEK}
    for rows in by_consumer.values():
        every = list(range(1, min(50, len(products)) + 1))
        assert sorted(r.model_place for r in rows) == every and len({r.productId for r in rows}) == len(rows)
        assert [r.place for r in sorted(rows, key=lambda r: (-r.chance, r.model_place))] == every


def test_later_events_change_only_what_was_bought(spark):
    events = filter_valid(spark.read.parquet(f"{sf_dir('sf0.001')}/order_events.parquet"))
    past = events.where(f"eventDateBlock.epochMilli < {LAST_WEEK}")
    every, known = (candidates_at(e, LAST_WEEK, 20).orderBy("consumerId", "productId").toPandas() for e in (events, past))
    assert every.bought.any() and not known.bought.any()
    assert every.drop(columns="bought").equals(known.drop(columns="bought"))


def test_equal_chances_without_anything_to_learn_from(spark):
    row = ", ".join(f"{i / 8} AS {s}" for i, s in enumerate(SIGNALS))
    now = spark.sql(f"SELECT id, {row}, false AS bought FROM range(3)")
    assert {r.chance for r in with_chance(now.limit(0), now).collect()} == {0.0}
    assert {r.chance for r in with_chance(now, now).collect()} == {0.0}
    assert {r.chance for r in with_chance(now.withColumn("bought", F.lit(True)), now).collect()} == {1.0}
