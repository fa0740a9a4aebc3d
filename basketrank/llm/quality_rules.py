"""Quality rules as weak supervision: rules vote or abstain, and a model weighs the votes.

No rule must pass on its own. Each rule calls a document good or bad or abstains; the
rules' accuracies are estimated from how they agree over all documents (expectation
maximisation), and a document is kept if it is probably good given all its votes. The
counts and votes are SQL expressions on the text, without Python on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketrank.llm.text_arrays import WORD_PATTERN
from basketrank.session import materialize


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _after(values: Column, n: int = 1) -> Column:
    return F.slice(values, n + 1, F.greatest(F.size(values) - n, F.lit(0)))


def _covered(windows: Column, length: int) -> Column:
    """Number of values in the windows of ``length`` whose hash occurs more than once."""
    def gaps(places: Column) -> Column:
        steps = F.zip_with(places, _after(places), lambda a, b: F.least(F.lit(length), F.coalesce(b - a, F.lit(length))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def places(ordered: Column) -> Column:
        equal = F.filter(F.zip_with(ordered, _after(ordered), lambda a, b: F.struct(
            (a.h == b.h).alias("same"), F.array(a.i, b.i).alias("i"))), lambda p: p.same)
        return let(F.array_sort(F.array_distinct(F.flatten(F.transform(equal, lambda p: p.i)))), gaps)

    numbered = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        let(F.array_sort(numbered), places))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id and counts of each text; a null text counts as empty.

    n_words; word_chars, code points in words; n_symbols, characters of #*$%&|<>;
    n_symbol_runs, two or more of them in a row; n_capitals, A to Z; n_lines, lines with a
    word; n_dup_lines, those equal to an earlier one; n_repeat_words, words in three-word
    windows that the text holds twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    count = lambda pattern: F.regexp_count("_text", F.lit(pattern)).cast("bigint")
    split = docs.select("doc_id", text.alias("_text")).withColumns({
        "_words": F.regexp_extract_all("_text", F.lit(WORD_PATTERN), F.lit(0)),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD_PATTERN))})
    pairs = F.zip_with("_words", _after(F.col("_words")), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, _after(F.col("_words"), 2), lambda a, b: F.xxhash64(a, b))
    hashed = split.withColumn("_windows", F.slice(windows, 1, F.greatest(F.size("_words") - 2, F.lit(0))))
    return hashed.select(
        "doc_id", F.size("_words").cast("bigint").alias("n_words"),
        (F.length("_text") - count(r"[\x20\x09-\x0D]")).alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count(r"[#*$%&|<>]{2,}").alias("n_symbol_runs"), count("[A-Z]").alias("n_capitals"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        _covered(F.col("_windows"), 3).cast("bigint").alias("n_repeat_words"))


#: Conditions for a vote for and against a document; a rule abstains where neither holds.
RULES = {
    "length": ("n_words BETWEEN 80 AND 100000", "n_words < 50"),
    "word_length": ("word_chars BETWEEN 3 * n_words AND 10 * n_words", "NOT word_chars BETWEEN 3 * n_words AND 10 * n_words"),
    "symbols": ("50 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    "symbol_runs": ("50 * n_symbol_runs <= n_words", "10 * n_symbol_runs > n_words"),
    "capitals": ("5 * n_capitals <= word_chars", "5 * n_capitals > 2 * word_chars"),
    "repeated_lines": ("n_lines > 1 AND n_dup_lines = 0", "2 * n_dup_lines > n_lines"),
    "repeated_words": ("20 * n_repeat_words <= n_words", "10 * n_repeat_words > 3 * n_words"),
}


def votes() -> Column:
    """One character per rule: + for good, - for bad, 0 for an abstention."""
    return F.concat(*(F.when(F.expr(good), "+").when(F.expr(bad), "-").otherwise("0")
                      for good, bad in RULES.values()))


def rule_weights(patterns: dict[str, int], rounds: int = 200) -> tuple[float, list[dict[str, float]]]:
    """Log odds of a good document, and what each rule's vote adds to them.

    ``patterns`` counts the documents by their votes: at most three to the power of the
    number of rules. A rule has two accuracies: the share of good documents that it calls
    good, and the share of bad ones that it calls bad. Most bad documents break few rules,
    so a vote against usually weighs more than a vote for. Accuracies are kept in ranges
    in which no rule turns round, and the share of good documents above one half.
    """
    between = lambda x, low, high: min(max(x, low), high)
    prior, good_right, bad_right = 0.8, [0.95] * len(RULES), [0.4] * len(RULES)
    for _ in range(rounds):
        weights = _vote_weights(good_right, bad_right)
        start = math.log(prior / (1 - prior))
        good = {v: 1 / (1 + math.exp(-start - sum(w[x] for w, x in zip(weights, v)))) for v in patterns}
        before = (prior, *good_right, *bad_right)
        n_good, total = sum(n * good[v] for v, n in patterns.items()), sum(patterns.values())
        prior = between((n_good + 8) / (total + 10), 0.5, 0.99)
        for i in range(len(RULES)):
            seen = {(x, is_good): sum(n * (good[v] if is_good else 1 - good[v])
                                      for v, n in patterns.items() if v[i] == x)
                    for x in "+-" for is_good in (True, False)}
            good_right[i] = between((seen["+", True] + 9.5) / (seen["+", True] + seen["-", True] + 10), 0.6, 0.995)
            bad_right[i] = between((seen["-", False] + 4) / (seen["+", False] + seen["-", False] + 10),
                                   1.5 * (1 - good_right[i]), 0.95)
        if max(abs(a - b) for a, b in zip(before, (prior, *good_right, *bad_right))) < 1e-9:
            break
    return math.log(prior / (1 - prior)), _vote_weights(good_right, bad_right)


def _vote_weights(good_right: list[float], bad_right: list[float]) -> list[dict[str, float]]:
    return [{"+": math.log(g / (1 - b)), "-": math.log((1 - g) / b), "0": 0.0}
            for g, b in zip(good_right, bad_right)]


def judge_quality(docs: DataFrame) -> DataFrame:
    """The counts of ``text_counts``, votes, p_good, base_failed and kept for every document.

    ``docs`` has doc_id and text; one row per row. base_failed marks texts of fewer than 50
    words and those of which more than half the words are repetition; they are never kept.
    """
    voted = materialize(text_counts(docs).withColumn("votes", votes()))
    prior, weights = rule_weights({r.votes: r.n for r in voted.groupBy("votes").agg(
        F.count(F.lit(1)).alias("n")).collect()})
    score = F.lit(prior)
    for i, weight in enumerate(weights):
        vote = F.substring("votes", i + 1, 1)
        score = score + F.when(vote == "+", weight["+"]).when(vote == "-", weight["-"]).otherwise(0.0)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (voted.withColumn("p_good", 1 / (1 + F.exp(-score))).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("p_good") >= 0.5)))


def documents_by_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rules' verdict on every document."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "votes", "p_good")
