"""Groups of linked rows: connected components, and comparing all members of large groups."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from basketrank.functions.shipping import ship_by_value
from basketrank.session import materialize

ship_by_value(__name__)


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, component.

    ``links`` has bigint columns a and b; order and repeats do not matter, null ids and
    links to itself are left out. Each round hangs the neighbours of every id under the
    smallest of them, first the larger ones, then the smaller ones, until nothing moves;
    the number of rounds grows with the logarithm of the longest chain. No id's
    neighbours are ever gathered: each round is two aggregates and joins over the links.
    """
    links = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct())
        state = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(smaller.union(least).distinct())


def in_block_pairs(members: DataFrame, sizes: DataFrame, keys: Sequence[str], id_col: str,
                   block: int) -> DataFrame:
    """Deals the members of each group so that any two of them meet in a bounded set.

    ``sizes`` has ``keys`` and n, the number of members; groups that it does not list are
    left out. A group of more than ``block`` members is cut into blocks by a hash of
    ``id_col``, and each pair of blocks (left < right; left = right for one block with
    itself) becomes a set of its own with about twice ``block`` rows. Adds left, right and
    own, the row's block; a set is not split over partitions and its rows come together.
    """
    keys = list(keys)
    dealt = (members.join(sizes, keys).withColumn("_blocks", F.ceil(F.col("n") / block))
             .withColumn("own", F.pmod(F.xxhash64(id_col), "_blocks").cast("int")))
    return _in_sets(dealt, keys, F.col("_blocks") - 1).drop("n", "_blocks")


def in_blocks_around_guide(members: DataFrame, sizes: DataFrame, keys: Sequence[str], id_col: str,
                           block: int) -> DataFrame:
    """Cuts each group into blocks of about ``block`` members, with one member, the guide, in all.

    ``sizes`` has n and guide, an id of the group. Rows of a block come together, the guide
    first. Adds own, the block; the work grows with the number of members.
    """
    keys, blocks = list(keys), F.ceil(F.col("n") / block)
    guide = F.col(id_col) == F.col("guide")
    dealt = members.join(sizes, keys).withColumn("own", F.explode(
        F.when(guide, F.sequence(F.lit(0), (blocks - 1).cast("int")))
        .otherwise(F.array(F.pmod(F.xxhash64(id_col), blocks).cast("int"))))).withColumn("_later", ~guide)
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(parts, *keys, "own").sortWithinPartitions(*keys, "own", "_later").drop(
        "n", "guide", "_later")


def in_blocks_with_apart(members: DataFrame, sizes: DataFrame, keys: Sequence[str], id_col: str,
                         block: int) -> DataFrame:
    """Like ``in_block_pairs``, but two members meet only if at least one has ``apart`` set.

    ``sizes`` has n_apart and n, the numbers of members with and without it.
    """
    keys, number = list(keys), F.xxhash64(id_col)
    dealt = (members.join(sizes, keys).withColumn("_apart", F.ceil(F.col("n_apart") / block))
             .withColumn("_rest", F.ceil(F.col("n") / block))
             .withColumn("own", F.when(F.col("apart"), F.pmod(number, "_apart"))
                         .otherwise(F.col("_apart") + F.pmod(number, "_rest")).cast("int")))
    last = F.col("_apart") + F.when(F.col("apart"), F.col("_rest")).otherwise(0) - 1
    return _in_sets(dealt, keys, last).drop("n", "n_apart", "_apart", "_rest")


def _in_sets(dealt: DataFrame, keys: list[str], last) -> DataFrame:
    """A copy of each row for every block up to ``last``, brought together by pair of blocks."""
    dealt = (dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), last.cast("int"))))
             .withColumn("left", F.least("own", "_other")).withColumn("right", F.greatest("own", "_other"))
             .drop("_other"))
    parts = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(parts, *keys, "left", "right").sortWithinPartitions(*keys, "left", "right")


def whole_groups(batches, keys: Sequence[str]):
    """Regroups sorted batches: yields tables of whole groups, and where each group starts."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        columns = [table[k].to_numpy() for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if len(change):
            yield table.slice(0, change[-1]), np.concatenate(([0], change[:-1]))
            table = table.slice(change[-1])
        rest = table
    if rest is not None and rest.num_rows:
        yield rest, np.zeros(1, np.int64)


def smallest_reached(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member that each one reaches."""
    label = np.arange(len(linked))
    while True:
        best = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1, initial=len(label)))
        best = best[best]
        if (best == label).all():
            return label
        label = best
