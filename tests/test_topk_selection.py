"""The per-block selection of the k best columns against a full stable sort."""

import numpy as np
from hypothesis import given, settings, strategies as st

from basketrank.operators import topk
from basketrank.operators.topk import best_columns, better_lists


@settings(max_examples=200, deadline=None)
@given(rows=st.integers(1, 6), cols=st.integers(1, 40), k=st.integers(1, 50),
       levels=st.integers(1, 5), seed=st.integers(0, 10 ** 6))
def test_best_columns_matches_full_sort(rows, cols, k, levels, seed):
    rng = np.random.default_rng(seed)
    scores = rng.integers(0, levels, size=(rows, cols)).astype(np.float32)
    got = best_columns(scores, k)
    want = np.argsort(-scores, axis=1, kind="stable")[:, :min(k, cols)]
    assert got.shape == want.shape
    assert (got == want).all()


@settings(max_examples=100, deadline=None)
@given(users=st.integers(1, 5), items=st.integers(1, 60), k=st.integers(1, 9), blocks=st.integers(1, 5),
       seed=st.integers(0, 10 ** 6))
def test_lists_over_blocks_match_full_sort(users, items, k, blocks, seed):
    rng = np.random.default_rng(seed)
    scores = rng.integers(0, 6, size=(users, items)) / 3
    lists = np.empty((users, 0), np.int64), np.empty((users, 0), np.float32)
    for keys in np.array_split(rng.permutation(items), blocks):
        keys = np.sort(keys)
        if len(keys):
            lists = better_lists(*lists, keys, scores[:, keys], k)
    want = np.argsort(-scores, axis=1, kind="stable")[:, :min(k, items)]
    assert (lists[0] == want).all()
    assert (lists[1] == np.take_along_axis(scores, want, axis=1).astype(np.float32)).all()


def test_products_too_short_for_full_lists_are_not_scored(monkeypatch):
    rng = np.random.default_rng(5)
    users, items = rng.normal(size=(700, 6)), rng.normal(size=(9000, 6)) * rng.random((9000, 1)) ** 3
    items[:50] = items[50:100]  # equal scores
    keys, seen, whole = rng.permutation(9000), [], topk.better_lists
    monkeypatch.setattr(topk, "better_lists", lambda a, b, new, *rest: seen.append(len(a) * len(new)) or whole(a, b, new, *rest))
    group = topk._Group([])
    group.keys.append(np.arange(700))
    group.features.append(users)
    for start in range(0, 9000, 1000):
        group.score(keys[start:start + 1000], items[start:start + 1000], 5)
    scores = (users @ items.T).astype(np.float32)
    best = np.lexsort((np.broadcast_to(keys, scores.shape), -scores), axis=1)[:, :5]
    assert (group.best[0] == keys[best]).all()
    assert (group.best[1] == np.take_along_axis(scores, best, axis=1)).all()
    assert sum(seen) < scores.size / 2
