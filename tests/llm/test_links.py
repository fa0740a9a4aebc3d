"""Components, vector links and near copies against brute force."""

import random

import numpy as np
import pyarrow as pa

from basketrank.llm.groups import components
from basketrank.llm.near_copies import dart_signatures, group_near_copies
from basketrank.llm.vector_links import Pivots, _index, link_vectors, unit


def reached(ids, links):
    """Smallest id that each id reaches."""
    label = {i: i for i in ids}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_components_of_chains_stars_and_pairs(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(40)]
    rng.shuffle(chain)
    links = chain + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 299), (299, 300)]
    frame = spark.createDataFrame(links + [(None, 5)], "a bigint, b bigint")
    expected = reached({i for link in links for i in link} - {200}, [x for x in links if x[0] != x[1]])
    assert {r.id: r.component for r in components(frame).collect()} == expected
    assert components(frame.limit(0)).collect() == []


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 16))
    points = [*base, *(base[:30] + 0.05 * rng.normal(size=(30, 16))), *(base[0] + 0.2 * rng.normal(size=(90, 16)))]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(900, rows[7][1]), (901, rows[7][1]), (902, rows[3][1][:15] + [0.0]), (903, rows[3][1][:15])]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [1.0, None]), (1004, [float("nan")] * 16),
           (1005, [float("inf")] + [0.0] * 15)]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id bigint, embedding array<double>, copies int")
    unit = np.array([[*v, *[0.0] * (16 - len(v))] for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    ids = [i for i, _ in rows]
    found = {r.vec_id: r for r in link_vectors(frame, block=32).collect()}
    assert len(found) == len(rows) + len(odd)
    truth = dict(zip(ids, linked.sum(axis=1)))
    assert all(found[i].n_links <= truth[i] for i in ids)
    assert sum(found[i].n_links for i in ids) >= 0.97 * linked.sum()
    label = reached(ids, [(ids[a], ids[b]) for a, b in np.argwhere(linked)])
    assert sum(found[i].component_id == label[i] for i in ids) >= 0.97 * len(ids)
    for i, _ in odd:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert link_vectors(frame.limit(0)).collect() == []


def test_similar_vectors_meet_among_any_number_of_pivots():
    rng = np.random.default_rng(8)
    left, away = unit(rng.normal(size=(1000, 64))), rng.normal(size=(1000, 64))
    away = unit(away - (away * left).sum(axis=1, keepdims=True) * left)
    right = 0.901 * left + (1 - 0.901 ** 2) ** 0.5 * away
    rows = pa.RecordBatch.from_pydict({"vec_id": range(2000), "embedding": [*left, *right], "copies": [1] * 2000})
    for pivots in (50, 300, 1000, 4000, 16384):
        [indexed] = _index(unit(rng.normal(size=(pivots, 64))), 64)([rows])
        keys = [set(k) for k in indexed["keys"].to_pylist()]
        assert sum(not a.isdisjoint(b) for a, b in zip(keys[:1000], keys[1000:])) > 970, pivots


def test_darts_agree_as_often_as_the_sets_are_alike():
    rng = np.random.default_rng(6)
    pool = rng.integers(0, 2**63, 900).astype(np.uint64)
    sets = [pool[:600], pool[150:750], pool[:1]]
    row = np.repeat(np.arange(3), [len(s) for s in sets])
    darts = dart_signatures(row, np.concatenate(sets), 4, 4000)
    assert abs((darts[0] == darts[1]).mean() - 450 / 750) < 0.03
    assert (darts[:3] != 0).all() and (darts[3] == 0).all()


def similarity(a, b):
    """Weighted Jaccard similarity of the five-word shingles."""
    def bag(text):
        words = text.encode().split()
        out = {}
        for i in range(max(1, len(words) - 4)):
            key = tuple(words[i:i + 5])
            out[key] = out.get(key, 0) + 1
        return out
    x, y = bag(a), bag(b)
    both = sum(min(n, y.get(k, 0)) for k, n in x.items())
    return both / (sum(x.values()) + sum(y.values()) - both)


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 200))]
        for changes in (0, 0, 1, 1, 2, 3, 8):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += ["one two", "one  two", "one", "again " * 500, "again " * 490]
    rng.shuffle(texts)
    links = [(i, j) for i in range(len(texts)) for j in range(i) if similarity(texts[i], texts[j]) >= 0.8]
    label = reached(range(len(texts)), links)
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(500, None, 0), (501, "", 0), (None, texts[0], 0), (0, texts[0], 0)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, bands int")
    found = group_near_copies(frame, block=8).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert {i: by_id[i].component_id for i in label} == label
    assert by_id[500].kept and by_id[501].component_id == 501
    assert by_id[None].component_id is None and by_id[None].kept
    assert group_near_copies(frame.limit(0)).collect() == []


def test_vectors_that_share_a_direction_keep_their_links(spark):
    rng = np.random.default_rng(9)
    common, own = unit(rng.normal(size=(1, 64))), unit(rng.normal(size=(3000, 64)))
    away = unit(rng.normal(size=(1000, 64)))
    away = unit(away - (away * own[:1000]).sum(axis=1, keepdims=True) * own[:1000])
    points = unit(0.75 ** 0.5 * common + 0.5 * np.concatenate([own, 0.65 * own[:1000] + (1 - 0.65 ** 2) ** 0.5 * away]))
    pivots = Pivots(points[::20], 60, 0.9)
    assert len(pivots.points) == 60 and pivots.near < 30
    linked = points @ points.T >= 0.9
    np.fill_diagonal(linked, False)
    assert linked.sum() > 1500
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r.n_links for r in link_vectors(frame).collect()}
    assert all(found[i] <= n for i, n in enumerate(linked.sum(axis=1)))
    assert sum(found.values()) >= 0.95 * linked.sum()


def test_large_groups_of_near_copies_equal_brute_force(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(3):
        words = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for _ in range(60):  # copies of copies drift apart, so that groups hang together by chains
            words = list(words)
            words[rng.randrange(120)] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    links = [(i, j) for i in range(len(texts)) for j in range(i) if similarity(texts[i], texts[j]) >= 0.8]
    label = reached(range(len(texts)), links)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for block in (5, 1024):
        assert {r.doc_id: r.component_id for r in group_near_copies(frame, block=block).collect()} == label
