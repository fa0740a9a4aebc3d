"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed shuffled order, served over and
over (``max_passes`` times at most). A document's virtual finish time is the number of
words that its source has served once it is through, divided by the source's target.
In the order of finish times the sources appear in the wanted proportions from the
first document on. Since the targets add up to the budget, the budget is used up at
virtual time 1: what would finish later is cut off there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from basketrank.llm.text_arrays import WORD_PATTERN
from basketrank.operators.ordering import running_offsets


def word_count(text: str) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple = (1, 2, 3), max_passes: int = 3,
                   budget_share: float = 1.0) -> DataFrame:
    """Words to take of each source: one row per source of ``sizes`` (source, size).

    Sources in code-point order, null last, weigh ``weights``, repeating. They share
    ``budget_share`` of all words by weight; none gets more than ``max_passes`` times its
    size, and what is above goes to the others by weight. Columns: source, source_size,
    target, and _start, the words of all sources before it. One row per source is
    windowed, never one per document.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    earlier = Window.orderBy(F.col("source").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    caps = (totals.withColumn("_start", F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
            .withColumn("_weight", weight.cast("double"))
            .withColumn("_cap", F.col("source_size") * float(max_passes))
            .withColumn("_full_at", F.col("_cap") / F.col("_weight")))
    # Sources reach their caps in the order of cap / weight. The level at which the budget
    # is used up is the first that lies below the next source's cap; later ones are lower.
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * budget_share - full) / open_weight
    levels = caps.withColumn("_level", level)
    reached = F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everything)
    return (levels.withColumn("target", F.least(F.col("_cap"), reached * F.col("_weight")))
            .select("source", "source_size", "target", "_start"))


def mix_sources(docs: DataFrame, weights: tuple = (1, 2, 3), max_passes: int = 3,
                budget_share: float = 1.0, seed: int = 17) -> DataFrame:
    """How many words of each document a mix takes, in the order in which it takes them.

    ``docs`` has doc_id, source and size (words, not null). Returns one row per row of
    ``docs``: doc_id, size, source_size, target, taken (repeats counted) and finish, the
    virtual time at which the document is first through. A source's last document is
    taken in part, so that each source meets its target to the word. Rows are sorted by
    finish time over all partitions. Reruns agree: the shuffled order is a hash of id and
    ``seed``. A null source is a source; documents without words are not taken; repeated
    rows each count as a document; an empty table gives an empty result.
    """
    keyed = docs.select("doc_id", "source", "size",
                        F.xxhash64(F.lit(seed), "doc_id").alias("_shuffled"))
    served = running_offsets(keyed, ["source", "_shuffled", "doc_id", "size"], "size", "_before")
    targets = source_targets(keyed, weights, max_passes, budget_share).withColumnRenamed(
        "source", "_source")
    rows = served.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    before = F.col("_before") - F.col("_start")
    quota = F.round("target").cast("bigint")
    passes = [F.greatest(F.lit(0), F.least(F.col("size"), quota - before - F.col("source_size") * i))
              for i in range(max_passes)]
    finish = F.when(F.col("target") > 0, (before + F.col("size")) / F.col("target"))
    return (rows.select("doc_id", "size", "source_size", "target",
                        sum(passes[1:], passes[0]).cast("bigint").alias("taken"),
                        finish.alias("finish"))
            .orderBy(F.col("finish").asc_nulls_last()))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, with the words that a mix of their sources takes of each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs.select("doc_id", "source", word_count("text").alias("size")))
