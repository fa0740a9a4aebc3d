"""ALS fitting, exact top-k and the per-segment models."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketrank.operators import recommend as M
from basketrank.operators.ids import dense_ids
from basketrank.operators.topk import top_k
from basketrank.plans.model_jobs import build_models


def _interactions(spark, n=400, seed=3, segments=("a", "b", "c")):
    """Made-up ratings of random consumers and 64-bit product ids in three segments."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        seg = rnd.choice(segments)
        rows.append((seg, rnd.randint(1, 25), 8589934592 + rnd.randint(0, 14) * 7
                     + segments.index(seg) * 1000, rnd.randint(1, 5)))
    return spark.createDataFrame(rows, "seg string, consumerId int, productId bigint, "
                                 "rating int")


def test_dense_ids_are_dense_and_unique(spark):
    keys = spark.range(0, 5000).select((F.col("id") % 997 * 10 ** 10).alias("k"))
    ids = dense_ids(keys, ["k"], "id", buckets=7).collect()
    assert len(ids) == 997
    assert sorted(r.id for r in ids) == list(range(997))
    again = {r.k: r.id for r in dense_ids(keys.repartition(3), ["k"], "id", buckets=7).collect()}
    assert again == {r.k: r.id for r in ids}


def test_consumer_factors_solve_normal_equations(spark):
    inter = _interactions(spark).where(F.col("seg") == "a").drop("seg")
    users, items = M.fit_factors(inter, settings=M.AlsSettings(user_blocks=3, item_blocks=2))
    y = {r.productId: np.array(r.features, dtype=np.float64) for r in items.collect()}
    x = {r.consumerId: np.array(r.features, dtype=np.float64) for r in users.collect()}
    by_user = {}
    for r in inter.collect():
        by_user.setdefault(r.consumerId, []).append((r.productId, r.rating))
    for user, obs in by_user.items():
        ymat = np.stack([y[p] for p, _ in obs])
        lhs = ymat.T @ ymat + 0.01 * len(obs) * np.eye(10)
        rhs = ymat.T @ np.array([float(r) for _, r in obs])
        assert np.max(np.abs(lhs @ x[user] - rhs)) < 1e-4


@pytest.mark.parametrize("per_task", [1 << 25, 500, 40])
def test_top_k_equals_numpy_ranking_with_ties(spark, per_task):
    rnd = np.random.default_rng(5)
    users = [(u, [float(v) for v in rnd.normal(size=3).astype(np.float32)]) for u in range(40)]
    items = [(p, [float(v) for v in rnd.normal(size=3).astype(np.float32)])
             for p in range(1000, 1060)]
    items.append((999, items[0][1]))  # same factors as product 1000: an exact tie
    udf = spark.createDataFrame(users, "consumerId int, features array<float>")
    idf = spark.createDataFrame(items, "productId bigint, features array<float>")
    got = {r.consumerId: [(e.productId, e.rating) for e in r.recommendations]
           for r in top_k(udf, idf, 7, block_users=6, block_items=9,
                          task_scores=per_task).collect()}
    for user, uf in users:
        scores = sorted(((np.float32(np.dot(np.float64(uf), np.float64(f))), p)
                         for p, f in items), key=lambda t: (-t[0], t[1]))[:7]
        assert [p for p, _ in got[user]] == [p for _, p in scores]
        assert np.allclose([s for _, s in got[user]], [s for s, _ in scores])


def test_tasks_follow_the_number_of_scores(spark):
    from basketrank.operators.topk import task_shares
    sizes = spark.createDataFrame([(0, 15_000, 20_000), (1, 10, 40_000_000), (2, 3, 4), (3, 50_000_000, 2), (4, 5, 5)],
                                  "seg int, _nu bigint, _ni bigint")
    shares, partitions, parts = task_shares(sizes, ["seg"], 1 << 25)
    rows = {r.seg: r for r in shares.collect()}
    assert (rows[0]._users, rows[0]._items) == (9, 1)
    assert rows[1]._users == 1 and rows[1]._items == 12 == parts
    assert rows[2]._users == rows[2]._items == rows[4]._users == 1 and rows[3]._users > 300
    assert partitions == -(-sum(r._nu * r._ni for r in rows.values()) // (1 << 25))


def test_tasks_that_copy_factors_follow_the_number_of_copies(spark, monkeypatch):
    from basketrank.operators import topk
    monkeypatch.setattr(topk, "COPIED_KEYS", 500, raising=False)
    sizes = spark.createDataFrame([(0, 2000, 600)], "seg int, _nu bigint, _ni bigint")
    shares, _, _ = topk.task_shares(sizes, ["seg"], 1 << 16)
    items = spark.range(600).select(F.lit(0).alias("seg"), F.col("id").alias("productId"),
                                    F.array(F.lit(1.0).cast("float")).alias("features"))
    copies = topk._dealt(items, shares, ["seg"], "productId", "_items", "_users", 10, True)
    per_task = [r.n for r in copies.groupBy(F.spark_partition_id()).agg(F.sum(F.size("keys")).alias("n")).collect()]
    assert sum(per_task) == 600 * shares.first()._users > 5000
    assert max(per_task) < 5 * 500


def test_segment_models_stay_inside_their_segment(spark):
    inter = _interactions(spark)
    recs = M.recommend(inter, ["seg"], k=10, settings=M.AlsSettings(user_blocks=2,
                                                                      item_blocks=2))
    products = {r.seg: set() for r in inter.select("seg").distinct().collect()}
    for r in inter.collect():
        products[r.seg].add(r.productId)
    pairs = {(r.seg, r.consumerId) for r in inter.collect()}
    rows = recs.collect()
    assert {(r.seg, r.consumerId) for r in rows} == pairs
    for r in rows:
        ids = [e.productId for e in r.recommendations]
        assert len(ids) == min(10, len(products[r.seg])) == len(set(ids))
        assert set(ids) <= products[r.seg]
        scores = [e.rating for e in r.recommendations]
        assert scores == sorted(scores, reverse=True)


def test_empty_input_gives_empty_collections(spark, scratch_dir):
    from basketrank.schema import TRANSACTION_SCHEMA
    empty = spark.createDataFrame([], TRANSACTION_SCHEMA)
    docs = build_models(empty, scratch_dir, run_ts="2024-02-01 00:00:00")
    assert docs.count() == 0
    assert set(docs.columns) >= {"collection", "consumerId", "recommendations", "timestamp"}


def test_split_is_independent_of_partitioning(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "seq")
    a = {r.seq: r.split for r in M.split_by_key(df, ["seq"], 7).collect()}
    b = {r.seq: r.split for r in M.split_by_key(df.repartition(13), ["seq"], 7).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert abs(share - 0.2) < 0.01


def test_holdout_error_is_measured_on_held_out_rows(spark):
    from basketrank.plans.model_jobs import holdout_rmse
    from table_checks import sf_dir
    row = holdout_rmse(spark, sf_dir("sf0.01")).first()
    assert abs(row.n_test / 12553 - 0.2) < 0.02
    assert 0 < row.n_scored <= row.n_test
    assert row.n_unscored == row.n_test - row.n_scored
    assert 0 < row.mae <= row.rmse < 10
    assert row.mean_rating_rmse > 0


def test_fit_als_job_satisfies_normal_equations(spark):
    from basketrank.plans.model_jobs import fit_als
    from basketrank.plans.rating_jobs import project_interactions
    from table_checks import sf_dir
    folder = sf_dir("sf0.01")
    factors = fit_als(spark, folder).collect()
    x = {r.id: np.array(r.features, dtype=np.float64) for r in factors if r.kind == "consumer"}
    y = {r.id: np.array(r.features, dtype=np.float64) for r in factors if r.kind == "product"}
    obs = {}
    for r in project_interactions(spark, folder).collect():
        obs.setdefault(r.consumerId, []).append((r.productId, r.rating))
    assert set(x) == set(obs)
    for user, rows in obs.items():
        ymat = np.stack([y[p] for p, _ in rows])
        lhs = ymat.T @ ymat + 0.01 * len(rows) * np.eye(10)
        rhs = ymat.T @ np.array([float(r) for _, r in rows])
        assert np.max(np.abs(lhs @ x[user] - rhs)) < 1e-4


def test_top_k_job_equals_numpy_ranking_of_fitted_factors(spark):
    from basketrank.plans.model_jobs import fit_als, recommend_top_k
    from table_checks import sf_dir
    folder = sf_dir("sf0.01")
    factors = fit_als(spark, folder).collect()
    users = {r.id: np.array(r.features, dtype=np.float64) for r in factors
             if r.kind == "consumer"}
    ids = np.array(sorted(r.id for r in factors if r.kind == "product"))
    by_id = {r.id: r.features for r in factors if r.kind == "product"}
    items = np.array([by_id[i] for i in ids], dtype=np.float64)
    lists = {r.consumerId: [e.productId for e in r.recommendations]
             for r in recommend_top_k(spark, folder).collect()}
    assert set(lists) == set(users)
    for user, vec in users.items():
        scores = (items @ vec).astype(np.float32)
        order = np.lexsort((ids, -scores))[:10]
        assert lists[user] == list(ids[order])
