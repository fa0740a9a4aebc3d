"""Removal of repeated passages against a comparison of all windows."""

import random

import pytest

from basketrank.llm.passages import COVERS, remove_repeated_passages


def brute_force(texts, window):
    """Kept words of each text, found by listing every window."""
    split = [(t or "").encode().split() for t in texts]
    seen = {}
    for words in split:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            seen[key] = seen.get(key, 0) + 1
    kept = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept.append(b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return kept


def made_up_texts():
    """Random words with planted passages around the window length."""
    rng = random.Random(3)
    word = lambda: "w%d" % rng.randrange(4000)
    passages = [[word() for _ in range(n)] for n in (34, 35, 36, 50, 120)]
    texts = []
    for i in range(120):
        words = [word() for _ in range(rng.randrange(0, 90))]
        for p in rng.sample(passages, rng.randrange(0, 3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = p
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    loop = " ".join(["again"] * 60)
    return texts + [texts[3], texts[3], None, "", " \n", loop, "é ü " * 40, "x " * 20000]


@pytest.mark.parametrize("window", [35, 8, 3])
def test_equals_comparison_of_all_windows(spark, window):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: r for r in remove_repeated_passages(docs, window).collect()}
    expected = brute_force(texts, window)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].kept_text == expected[i]
        assert found[i].n_words == len((text or "").encode().split())
        assert found[i].n_removed == found[i].n_words - len(expected[i].encode().split())


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    long = " ".join(f"w{i}" for i in range(40))
    rows = [(1, long, 0), (1, long, 0), (None, "a b", 1), (None, None, 2), (2, long + " end", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, places int")
    kept = sorted((r.doc_id or 0, r.kept_text) for r in remove_repeated_passages(docs).collect())
    assert kept == [(0, ""), (0, "a b"), (1, ""), (1, ""), (2, "end")]
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_covers_reach_every_distance():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
