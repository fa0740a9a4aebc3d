"""Exact top-k products per consumer from factor vectors, computed in blocks.

Scoring is consumers x products within a segment. That number of scores is cut into tasks
of about equal work: a task takes a share of the segment's consumers and a share of its
products, small segments are put together in one task, and few consumers with very many
products make as many tasks as many consumers with few products. Every task needs a copy of
its consumers and products, so there are few tasks, and large ones. Inside a task products
come in blocks of bounded size, and every consumer keeps the best ``k`` so far: of a later
block only scores that reach the list are looked at. Only where products were shared out,
the lists of a consumer are merged.

Scores are float32 dot products; ties are broken by ascending product id.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from basketrank.functions.shipping import ship_by_value
from basketrank.session import materialize

ship_by_value(__name__)

#: Scores that a task computes, unless that would make more than MOST_TASKS tasks.
TASK_SCORES, MOST_TASKS = 1 << 29, 1000
#: Consumers of one task, to bound its memory, and of one matrix product.
MOST_USERS, STEP_USERS = 1 << 17, 256
#: Consumers or products that a task copies to the scoring tasks, every copy counted.
COPIED_KEYS = 1 << 19


def _flat(col: pa.ListArray, features: pa.ListArray):
    offsets = col.offsets.to_numpy()
    offsets = offsets - offsets[0]
    keys = col.flatten().to_numpy(zero_copy_only=False)
    flat = features.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rank = flat.size // max(len(keys), 1)
    return offsets, keys, flat.reshape(len(keys), rank) if len(keys) else flat.reshape(0, 0)


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Column indices of the ``k`` largest scores per row, best first, ties by lower column.

    A linear-time partition finds each row's k-th score; everything above it and
    the first columns equal to it are kept, and only those ``k`` are sorted.
    """
    n = scores.shape[1]
    kk = min(k, n)
    kth = np.partition(scores, n - kk, axis=1)[:, n - kk][:, None]
    above = scores > kth
    equal = scores == kth
    room = kk - above.sum(axis=1, keepdims=True)
    keep = above | (equal & (np.cumsum(equal, axis=1) <= room))
    cols = np.nonzero(keep)[1].reshape(-1, kk)
    order = np.argsort(-np.take_along_axis(scores, cols, axis=1), axis=1, kind="stable")
    return np.take_along_axis(cols, order, axis=1)


def lowest(rated: np.ndarray) -> np.ndarray:
    """The scores from which on an item can reach each list; one may be rounded up to the float32 above it."""
    return np.nextafter(rated[:, -1], np.float32(-np.inf)).astype(np.float64)


def better_lists(items: np.ndarray, rated: np.ndarray, item_keys: np.ndarray, scores: np.ndarray, k: int):
    """The lists ``items`` with their scores ``rated``, best first, after new items with ``scores`` came.

    Full lists are only touched where a score reaches their last one.
    """
    if items.shape[1] < k:
        scores = scores.astype(np.float32)
        columns = best_columns(scores, k)
        items = np.hstack([items, item_keys[columns]])
        rated = np.hstack([rated, np.take_along_axis(scores, columns, axis=1)])
        first = np.lexsort((items, -rated), axis=1)[:, :k]
        return np.take_along_axis(items, first, axis=1), np.take_along_axis(rated, first, axis=1)
    least = lowest(rated)
    row, column = np.divmod(np.flatnonzero(scores >= least[:, None]), scores.shape[1])
    rows, n = np.unique(row, return_counts=True)
    owner = np.concatenate([np.repeat(rows, k), row])
    item = np.concatenate([items[rows].ravel(), item_keys[column]])
    score = np.concatenate([rated[rows].ravel(), scores[row, column].astype(np.float32)])
    first = np.lexsort((item, -score, owner))[(np.cumsum(n + k) - n - k)[:, None] + np.arange(k)]
    items[rows], rated[rows] = item[first], score[first]
    return items, rated


class _Group:
    """The consumers of one group and their best items so far."""

    def __init__(self, labels: list[pa.Array]):
        self.labels, self.keys, self.features, self.best, self.seen = labels, [], [], None, 0

    def score(self, item_keys: np.ndarray, features: np.ndarray, k: int) -> None:
        if not len(self.keys):  # keys are dealt by a hash, so a small share may be empty
            return
        if self.best is None:
            self.keys, self.features = np.concatenate(self.keys), np.concatenate(self.features)
            self.best = np.empty((len(self.keys), 0), np.int64), np.empty((len(self.keys), 0), np.float32)
            self.length = np.linalg.norm(self.features, axis=1)
        # No score exceeds the product of both vectors' lengths. Once lists are full, only products
        # long enough to reach a list's last entry are scored, for consumers of similar need together.
        length, users = np.linalg.norm(features, axis=1), np.arange(len(self.keys))
        near = np.full(len(users), len(item_keys))
        if self.best[0].shape[1] < k:
            order = np.argsort(item_keys, kind="stable")
        else:
            order = np.argsort(-length, kind="stable")
            needed = lowest(self.best[1]) / np.maximum(self.length, 1e-300)
            users = np.argsort(needed, kind="stable")
            near = np.searchsorted(-length[order] * (1 + 1e-9), -needed[users], "right")
        item_keys, features = item_keys[order], features[order].T
        # Each step takes as many products as came before it, so few of them reach the lists.
        edges, found = [0], []
        while edges[-1] < len(item_keys):
            edges.append(min(len(item_keys), edges[-1] + max(4 * k, self.seen + edges[-1])))
        self.seen += len(item_keys)
        for start in range(0, len(users), STEP_USERS):
            part, n = users[start:start + STEP_USERS], near[start]
            scores, best = self.features[part] @ features[:, :n], tuple(x[part] for x in self.best)
            for a, b in zip(edges, edges[1:]):
                if a < n:
                    best = better_lists(*best, item_keys[a:min(b, n)], scores[:, a:b], k)
            found.append(best)
        back = np.argsort(users)
        self.best = tuple(np.concatenate(x)[back] for x in zip(*found))

    def lists(self, user_type: pa.DataType, item_type: pa.DataType) -> list[pa.Array]:
        items, scores = self.best
        n, k = items.shape
        entries = pa.StructArray.from_arrays(
            [pa.array(items.ravel(), type=item_type), pa.array(scores.ravel(), type=pa.float32())],
            names=["item", "rating"])
        return [*(x.take(pa.array(np.zeros(n, np.int64))) for x in self.labels),
                pa.array(self.keys, type=user_type),
                pa.ListArray.from_arrays(np.arange(0, n * k + 1, k, dtype=np.int32), entries)]


def _score_groups(k: int, seg: list[str], user_type: pa.DataType, item_type: pa.DataType):
    def run(batches):
        names, group, current = [*seg, "user", "items"], None, None
        for batch in batches:
            offsets, keys, features = _flat(batch.column("keys"), batch.column("features"))
            for i in range(batch.num_rows):
                labels = [batch.column(c).slice(i, 1) for c in seg]
                now = batch.column("_task")[i].as_py()
                if now != current:
                    if group is not None and group.best is not None:
                        yield pa.RecordBatch.from_arrays(group.lists(user_type, item_type), names=names)
                    group, current = _Group(labels), now
                part = slice(offsets[i], offsets[i + 1])
                if batch.column("_item")[i].as_py():
                    group.score(keys[part], features[part], k)
                else:
                    group.keys.append(keys[part])
                    group.features.append(features[part])
        if group is not None and group.best is not None:
            yield pa.RecordBatch.from_arrays(group.lists(user_type, item_type), names=names)
    return run


def task_shares(sizes: DataFrame, seg: list[str], task_scores: int) -> tuple[DataFrame, int, int]:
    """How each segment's scores are cut into tasks.

    ``sizes`` has _nu consumers and _ni products per segment. Adds _users and _items, into
    how many shares they are cut, _task, the number of the segment's first task, and where
    its work begins (_from) and how much a task has (_work), which gives the partition.
    Returns also the number of partitions and the largest number of product shares.
    """
    scores = F.col("_nu").cast("double") * F.col("_ni")
    # Windows over all segments see one row each.
    target = F.greatest(F.lit(float(task_scores)), F.sum(scores).over(Window.partitionBy()) / MOST_TASKS)
    sizes = sizes.withColumn("_target", target)
    target = F.col("_target")
    tasks = F.ceil(scores / target)
    # A share of products costs a copy of the consumers and their lists, a share of consumers a
    # copy of the products; consumers weigh more, since their lists are merged as well.
    items = F.greatest(F.lit(1), F.least(tasks, F.floor(F.sqrt(tasks * F.col("_ni") / (4 * F.col("_nu"))))))
    users = F.greatest(F.ceil(tasks / F.col("_items")), F.ceil(F.col("_nu") / MOST_USERS))
    shares = sizes.withColumn("_items", F.least(items, F.col("_ni")).cast("bigint")).withColumn(
        "_users", F.least(users, F.col("_nu")).cast("bigint"))
    before = Window.orderBy(*seg).rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda x: F.coalesce(F.sum(x).over(before), F.lit(0))
    shares = materialize(shares.select(
        *seg, "_nu", "_ni", "_users", "_items", earlier(F.col("_users") * F.col("_items")).alias("_task"),
        (earlier(scores) / target).alias("_from"), (scores / (F.col("_users") * F.col("_items")) / target).alias("_work")))
    last, parts = shares.agg(F.max(F.col("_from") + F.col("_work") * F.col("_users") * F.col("_items")),
                             F.max("_items")).first()
    return shares, math.ceil(last or 1), parts or 1


def _dealt(rows: DataFrame, shares: DataFrame, seg: list[str], key: str, own: str, other: str, size: int,
           item: bool) -> DataFrame:
    """Blocks of at most about ``size`` rows, each copied to every task that needs it.

    There are more copies than rows, and ever more with growing segments. So the blocks are
    spread over as many tasks as their copies need, about ``COPIED_KEYS`` in each.
    """
    count = "_ni" if item else "_nu"
    blocks = F.col(own) * F.ceil(F.col(count) / (F.col(own) * size))
    copies = shares.agg(F.sum(F.col(count) * F.col(other))).first()[0] or 0
    packed = (rows.join(shares, seg).withColumn("_block", F.pmod(F.xxhash64(key), blocks))
              .repartition(math.ceil(copies / COPIED_KEYS) or 1, "_task", "_block")
              .groupBy(*shares.columns, "_block")
              .agg(F.collect_list(F.struct(F.col(key).cast("bigint").alias("key"), "features")).alias("members")))
    mine, theirs = F.pmod("_block", own), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1))
    # Copied as two flat arrays, which take half the bytes of an array of structs.
    packed = packed.withColumn("keys", F.col("members.key")).withColumn("features", F.flatten("members.features"))
    placed = packed.drop("members").select("*", mine.alias("_mine"), theirs.alias("_theirs"))
    user, share = ("_theirs", "_mine") if item else ("_mine", "_theirs")
    number = F.col(user) * F.col("_items") + F.col(share)
    return placed.select(*seg, (F.col("_task") + number).alias("_task"), F.lit(item).alias("_item"), "keys", "features",
                         F.floor(F.col("_from") + F.col("_work") * (number + 0.5)).cast("int").alias("_partition"))


def top_k(users: DataFrame, items: DataFrame, k: int, segment: Sequence[str] = (),
          user_col: str = "consumerId", item_col: str = "productId",
          block_users: int = 1024, block_items: int = 4096,
          task_scores: int = TASK_SCORES) -> DataFrame:
    """``segment..., user_col, recommendations`` with the ``k`` best items of the segment.

    ``users`` and ``items`` carry the segment columns, their key and ``features``
    (array<float>). ``recommendations`` is ``array<struct<item_col, rating float>>``,
    best first; it holds ``min(k, items of the segment)`` entries.
    """
    seg = list(segment) or ["_all"]
    if not segment:
        users = users.withColumn("_all", F.lit(0))
        items = items.withColumn("_all", F.lit(0))
    n_users = users.groupBy(*seg).agg(F.count(F.lit(1)).alias("_nu"))
    n_items = items.groupBy(*seg).agg(F.count(F.lit(1)).alias("_ni"))
    shares, partitions, parts = task_shares(n_users.join(n_items, seg), seg, task_scores)
    fields = {f.name: f.dataType for f in users.schema.fields}
    item_type = items.schema[item_col].dataType
    rows = _dealt(users, shares, seg, user_col, "_users", "_items", block_users, False).union(
        _dealt(items, shares, seg, item_col, "_items", "_users", block_items, True))
    dealt = rows.repartitionById(partitions, "_partition").sortWithinPartitions("_task", "_item")
    entry = T.StructType([T.StructField("item", item_type), T.StructField("rating", T.FloatType())])
    out_schema = T.StructType([T.StructField(c, fields[c]) for c in seg] + [
        T.StructField("user", fields[user_col]), T.StructField("items", T.ArrayType(entry))])
    arrow = {T.IntegerType(): pa.int32(), T.LongType(): pa.int64()}
    lists = dealt.mapInArrow(_score_groups(k, seg, arrow[fields[user_col]], arrow[item_type]), out_schema)
    if parts > 1:
        by_rank = lambda e: F.struct((-e["rating"]).alias("r"), e["item"].alias("item"))
        merged = F.sort_array(F.transform(F.flatten(F.collect_list("items")), by_rank))
        lists = lists.groupBy(*seg, "user").agg(F.transform(
            F.slice(merged, 1, k), lambda e: F.struct(e["item"].alias("item"), (-e["r"]).alias("rating"))).alias("items"))
    named = f"array<struct<{item_col}: {item_type.simpleString()}, rating: float>>"
    result = lists.select(*seg, F.col("user").alias(user_col), F.col("items").cast(named).alias("recommendations"))
    return result.drop("_all") if not segment else result
