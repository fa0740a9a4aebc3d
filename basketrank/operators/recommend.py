"""Explicit-feedback ALS models and their top-k lists, overall and per segment.

One model per segment is fitted as a single ALS run per family: every
(segment, consumer) and (segment, product) gets its own dense id, so segments
share no ids and the least-squares objective separates exactly into the
per-segment problems. Scoring then joins factors within a segment only; a
model never recommends a product from another segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, functions as F, types as T

from basketrank.functions.timestamps import format_run_ts
from basketrank.operators.ids import dense_ids
from basketrank.operators.ordering import running_offsets
from basketrank.operators.segments import segment_column
from basketrank.operators.topk import top_k
from basketrank.session import materialize
from basketrank.schema import (ALS_MAX_ITER, ALS_RANK, ALS_REG_PARAM,
                               DOCUMENT_COLUMNS, FAMILIES, GENERAL_COLLECTION, SEGMENT_TAGS,
                               TOP_K)

DEFAULT_SEED = 20180101


@dataclass(frozen=True)
class AlsSettings:
    """Model settings; only iterations and regularisation differ from ALS defaults.

    Factor blocks follow the number of consumers or products: ``MIN_BLOCKS``, and one more
    for every ``BLOCK_KEYS`` of them. The same data and seed thus give the same lists on
    clusters of any size.
    """
    rank: int = ALS_RANK
    max_iter: int = ALS_MAX_ITER
    reg_param: float = ALS_REG_PARAM
    seed: int = DEFAULT_SEED
    user_blocks: int | None = None
    item_blocks: int | None = None

    def blocks(self, n_users: int, n_items: int) -> tuple[int, int]:
        return (self.user_blocks or MIN_BLOCKS + n_users // BLOCK_KEYS,
                self.item_blocks or MIN_BLOCKS + n_items // BLOCK_KEYS)


MIN_BLOCKS, BLOCK_KEYS = 8, 500_000
#: ALS takes ids of 31 bits.
MOST_IDS = 1 << 31


def estimator(settings: AlsSettings, n_users: int, n_items: int) -> ALS:
    """Explicit-feedback ALS over the columns _uid, _iid and rating."""
    user_blocks, item_blocks = settings.blocks(n_users, n_items)
    return ALS(rank=settings.rank, maxIter=settings.max_iter, regParam=settings.reg_param,
               implicitPrefs=False, nonnegative=False, seed=settings.seed,
               numUserBlocks=user_blocks, numItemBlocks=item_blocks,
               userCol="_uid", itemCol="_iid", ratingCol="rating")


def family_interactions(rated: DataFrame, family: str | None) -> DataFrame:
    """``[family,] consumerId, productId, rating`` per rated row of the family's segments."""
    base = [F.col("baseConsumer.consumerId").alias("consumerId"), F.col("productId"),
            F.col("baseConsumer.rating").alias("rating")]
    if family is None:
        return rated.select(*base)
    return (rated.select(segment_column(family).alias(family), *base)
            .where(F.col(family).isNotNull()))


def fit_factors(interactions: DataFrame, segment: Sequence[str] = (),
                settings: AlsSettings = AlsSettings(), most_ids: int = MOST_IDS
                ) -> tuple[DataFrame, DataFrame] | None:
    """Fits ALS on every row (repeats are separate observations).

    Returns ``(users, items)`` with the segment columns, ``consumerId`` or
    ``productId`` and ``features``; ``None`` when there is nothing to fit. More than
    ``most_ids`` (segment, consumer) or (segment, product) keys are fitted in several runs
    of whole segments; segments share nothing, so each gets the model it would get alone.
    """
    seg = list(segment)
    user_keys, item_keys = [*seg, "consumerId"], [*seg, "productId"]
    if interactions.isEmpty():
        return None
    with ThreadPoolExecutor(max_workers=2) as pool:
        user_ids = pool.submit(lambda: materialize(dense_ids(interactions, user_keys, "_uid")))
        item_ids = pool.submit(lambda: materialize(dense_ids(interactions, item_keys, "_iid")))
        users, items = user_ids.result(), item_ids.result()
    n_users, n_items = users.count(), items.count()
    if max(n_users, n_items) > most_ids:
        return _fit_in_runs(interactions, users, items, seg, settings, most_ids)
    train = (interactions.join(users, user_keys).join(items, item_keys)
             .select("_uid", "_iid", F.col("rating").cast("float").alias("rating")))
    model = estimator(settings, n_users, n_items).fit(train)
    user_factors = model.userFactors.join(users, model.userFactors["id"] == users["_uid"]) \
        .select(*user_keys, "features")
    item_factors = model.itemFactors.join(items, model.itemFactors["id"] == items["_iid"]) \
        .select(*item_keys, "features")
    return user_factors, item_factors


def _fit_in_runs(interactions: DataFrame, users: DataFrame, items: DataFrame, seg: list[str],
                 settings: AlsSettings, most_ids: int) -> tuple[DataFrame, DataFrame]:
    """Fits runs of segments that hold at most ``most_ids`` keys each."""
    sizes = users.select(*seg, F.lit(1).alias("_u"), F.lit(0).alias("_i")).union(
        items.select(*seg, F.lit(0), F.lit(1))).groupBy(*seg).agg(
        F.greatest(F.sum("_u"), F.sum("_i")).alias("_size")) if seg else None
    if sizes is None or not sizes.where(F.col("_size") > most_ids).isEmpty():
        raise ValueError(f"one model has more than {most_ids} consumers or products")
    # A segment belongs to the run in which it starts. Runs start every half limit, and a
    # segment larger than that has a run of its own.
    half = most_ids // 2
    large = F.col("_size") > half
    small = sizes.withColumn("_counted", F.when(large, 0).otherwise(F.col("_size")))
    placed = running_offsets(small, seg, "_counted", out="_before")
    run = F.when(large, F.to_json(F.struct(*seg))).otherwise(F.floor(F.col("_before") / half).cast("string"))
    runs = materialize(placed.select(*seg, run.alias("_run")))
    fitted = [fit_factors(interactions.join(runs.where(F.col("_run") == r._run), seg).drop("_run"), seg,
                          settings, most_ids) for r in runs.select("_run").distinct().orderBy("_run").collect()]
    return tuple(reduce(DataFrame.unionByName, part) for part in zip(*fitted))


def recommend(interactions: DataFrame, segment: Sequence[str] = (), k: int = TOP_K,
              settings: AlsSettings = AlsSettings()) -> DataFrame:
    """``segment..., consumerId, recommendations`` for every consumer of each segment."""
    seg = list(segment)
    factors = fit_factors(interactions, seg, settings)
    if factors is None:
        spark = interactions.sparkSession
        schema = T.StructType([f for f in interactions.schema.fields if f.name in seg] + [
            T.StructField("consumerId", T.IntegerType()),
            T.StructField("recommendations", T.ArrayType(T.StructType([
                T.StructField("productId", T.LongType()),
                T.StructField("rating", T.FloatType())])))])
        return spark.createDataFrame([], schema)
    users, items = factors
    return top_k(users, items, k, seg)


def tag_recommendations(recs: DataFrame, family: str | None = None,
                        run_ts: str | None = None) -> DataFrame:
    """Document rows: collection, consumerId, list, the family's segment tag, one run timestamp."""
    collection = GENERAL_COLLECTION if family is None else FAMILIES[family][2]
    ts = format_run_ts(run_ts)
    tags = []
    for tag in SEGMENT_TAGS:
        dtype = T.StringType() if tag == "timeOfDay" else T.LongType()
        tags.append((F.col(tag) if tag == family else F.lit(None)).cast(dtype).alias(tag))
    return recs.select(F.lit(collection).alias("collection"), "consumerId", "recommendations",
                       *tags, F.lit(ts).alias("timestamp")).select(*DOCUMENT_COLUMNS)


def recommend_family(rated: DataFrame, family: str | None, k: int = TOP_K,
                     settings: AlsSettings = AlsSettings()) -> DataFrame:
    """Top-k lists of one family (``None`` for the general model) from rated events."""
    inter = materialize(family_interactions(rated, family))
    return recommend(inter, [] if family is None else [family], k, settings)


def explode_recommendations(recs: DataFrame) -> DataFrame:
    """One row per list entry: ``consumerId, rank, productId, score`` (rank 1 = best)."""
    keep = [c for c in recs.columns if c != "recommendations"]
    return recs.select(*keep, F.posexplode("recommendations").alias("_pos", "_e")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_e.productId").alias("productId"), F.col("_e.rating").alias("score"))


def split_by_key(df: DataFrame, key: Sequence[str], seed: int, test_share: float = 0.2
                 ) -> DataFrame:
    """Adds ``split`` ('train' or 'test') from a seeded hash of ``key``.

    The split depends only on the key and the seed, never on partitioning.
    """
    u = F.pmod(F.xxhash64(*[F.col(c) for c in key], F.lit(seed)), F.lit(1 << 30)) / \
        F.lit(float(1 << 30))
    return df.withColumn("split", F.when(u < F.lit(test_share), "test").otherwise("train"))


__all__ = ["AlsSettings", "family_interactions", "fit_factors", "recommend", "tag_recommendations",
           "recommend_family", "explode_recommendations", "split_by_key"]
