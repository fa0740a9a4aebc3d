"""Mixing sources: targets, repeatability and odd rows."""

import re

import pytest

from basketrank.llm.mixing import mix_sources, word_count


def brute_targets(sizes, weights=(1, 2, 3), most=3):
    """Water-filling by repeated redistribution."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, left = {}, float(sum(sizes.values()))
    while True:
        rest = [s for s in order if s not in capped]
        share = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = [s for s in rest if share[s] > most * sizes[s]]
        if not over:
            return {**capped, **share}
        for s in over:
            capped[s] = float(most * sizes[s])
            left -= capped[s]


@pytest.fixture()
def docs(spark):
    rows = [(i, f"s{i % 5}" if i % 7 else None, (i * 37) % 90) for i in range(400)]
    rows += [(1000 + i, "tiny", 2) for i in range(3)] + [(2000, "none", 0)]
    rows += [(5, "s0", 11), (5, "s0", 11), (None, "s1", 4), (3000, "S1", 4000), (3001, "é", 9)]
    return spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")


def test_each_source_meets_its_target(docs):
    mixed = mix_sources(docs).collect()
    sizes = {}
    for r in docs.collect():
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    targets = brute_targets(sizes)
    joined = {(r.doc_id, r.size): r.source for r in docs.collect()}
    taken = dict.fromkeys(sizes, 0)
    for r in mixed:
        source = joined[r.doc_id, r.size]
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert len(mixed) == docs.count()
    for source, words in taken.items():
        assert abs(words - targets[source]) <= 1


def test_documents_come_in_mixing_order(docs):
    finish = [r.finish for r in mix_sources(docs).collect() if r.finish is not None]
    assert finish == sorted(finish)


def test_reruns_agree_for_any_partitioning(docs):
    once = sorted(map(repr, mix_sources(docs).collect()))
    assert once == sorted(map(repr, mix_sources(docs.repartition(7)).collect()))


def test_empty_table(spark, docs):
    assert mix_sources(docs.limit(0)).collect() == []
    assert mix_sources(docs.where("size = 0")).collect()[0].taken == 0


def test_word_count_splits_at_ascii_white_space_only(spark):
    texts = [None, "", " \t\n", "a b\x0bc\x0cd\re", "a b c", "x" * 70000]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    expected = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert [r[0] for r in frame.select(word_count("text")).collect()] == expected
