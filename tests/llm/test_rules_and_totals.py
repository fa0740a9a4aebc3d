"""Quality rules against plain Python counts; token totals under changes and repeated commits."""

import os
import random
import re

import pytest

from basketrank.llm.quality_rules import RULES, judge_quality, rule_weights, text_counts
from basketrank.llm.token_totals import commit_changes, default_rank_file, token_totals


def plain_counts(text):
    words = [w.decode() for w in (text or "").encode().split()]
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(re.findall(r"[#*$%&|<>]{2,}", text or "")),
            sum("A" <= c <= "Z" for c in text or ""), len(lines), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_python(spark):
    rng = random.Random(8)
    texts = [None, "", " \n ", "a", "a a a a", "a b c a b c", "x y x y x y x", "😀 é #1\n😀 é #1\n\n|", "a### ##b # *%", "A" * 100000]
    texts += [" ".join(rng.choice("abcde") for _ in range(rng.randrange(60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, votes int")
    rows = {r.doc_id: tuple(r)[1:] for r in text_counts(docs).collect()}
    assert rows == {i: plain_counts(t) for i, t in enumerate(texts)}
    judged = judge_quality(docs).collect()
    assert len(judged) == len(texts)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in judged)
    assert not any(r.kept and r.base_failed for r in judged)
    assert judge_quality(docs.limit(0)).collect() == []


def test_weights_follow_the_rules_accuracies():
    rng = random.Random(9)
    accuracy = [0.95, 0.9, 0.85, 0.8, 0.75, 0.7, 0.6]
    patterns = {}
    for _ in range(20000):
        good = rng.random() < 0.8
        vote = "".join("0" if rng.random() < 0.2 else "+" if (rng.random() < a) == good else "-" for a in accuracy)
        patterns[vote] = patterns.get(vote, 0) + 1
    weights = [w["+"] - w["-"] for w in rule_weights(patterns)[1]]
    assert len(RULES) == len(weights) and weights == sorted(weights, reverse=True)


def test_totals_follow_changes(spark, scratch_dir):
    ledger, ranks = os.path.join(scratch_dir, "ledger"), default_rank_file()
    schema = "text string, source string, lang string, change string, tokens int"
    commit = lambda batch, rows: commit_changes(spark.createDataFrame(rows, schema), ledger, batch, ranks)
    totals = lambda: {(r.source, r.lang): (r.documents, r.tokens) for r in token_totals(spark, ledger).collect()}
    first = [("one two three", "a", "en", "insert", 0), ("one two", "a", "en", "insert", 0),
             (None, None, None, "insert", 0), ("", "b", "en", "insert", 0)]
    commit("1", first)
    assert totals() == {("a", "en"): (2, 5), (None, None): (1, 0), ("b", "en"): (1, 0)}
    commit("1", first)
    changes = [("one two", "a", "en", "delete", 0), ("one two three", "a", "en", "update_before", 0),
               ("one", "a", "en", "update_after", 0), ("", "b", "en", "delete", 0)]
    commit("2", changes)
    commit("2", changes)
    commit("3", spark.createDataFrame([], schema).collect())
    assert totals() == {("a", "en"): (1, 1), (None, None): (1, 0)}
    with pytest.raises(Exception, match="unknown change"):
        commit("4", [("x", "a", "en", "upsert", 0)])
