"""Exact copies against a plain dictionary of texts, and the filters against their fingerprints."""

import hashlib
import random

import numpy as np

from basketrank.llm.exact_copies import build_filter, find_exact_copies, merge_sorted, read_filter


def test_filters_lose_nothing_when_they_merge():
    rng = np.random.default_rng(3)
    for skip in (0, 4, 12):
        shared = 5 if skip else 0
        rest = rng.integers(0, 1 << (64 - skip) if skip else (1 << 63), 900, dtype=np.uint64)
        pool = rest | np.uint64(shared << (64 - skip) if skip else 0)
        parts = [rng.choice(pool, n) for n in (1, 2, 700, 1500)]
        read = []
        for part in parts:
            values, counts = np.unique(part, return_counts=True)
            read.append(read_filter(build_filter(values, counts, skip), shared, skip))
            assert (read[-1][0] == values).all() and (read[-1][1] == counts).all()
        values, counts = merge_sorted(*(np.concatenate(x) for x in zip(*read)))
        expected = np.unique(np.concatenate(parts), return_counts=True)
        assert (values == expected[0]).all() and (counts == expected[1]).all()


def test_copies_equal_a_dictionary_of_texts(spark):
    rng = random.Random(2)
    texts = ["", None, "a", "A", "a ", " a", "é", "é", "line\r\n", "line\n", "long " * 200_000, "long " * 200_000]
    rows = [(i, rng.choice(texts), i) for i in range(300)] + [(1000 + i, f"alone {i}", 0) for i in range(200)]
    rows += [(7, "twice", 0), (7, "twice", 0), (None, "a", 0), (None, "no id", 0), (None, "no id", 0)]
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    expected = []
    for doc_id, text, _ in rows:
        members = groups[text or ""]
        keep = max((i for i in members if i is not None), default=None)
        expected.append((doc_id, keep, len(members), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, size int").repartition(5)
    found = find_exact_copies(frame)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert find_exact_copies(frame.limit(0)).collect() == []
