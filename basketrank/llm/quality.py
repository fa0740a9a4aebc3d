"""Quality classifier: naive Bayes weights inside a linear support vector machine.

A text is a set of n-gram indicators: byte sequences of three lengths, and sequences of
word shapes, which tell repeated words, capitals and odd endings. Each indicator is scaled
by the log ratio of its frequency in good and bad texts, and a linear hinge-loss model is
fitted to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from basketrank.functions.shipping import ship_by_value
from basketrank.llm.languages import is_held_out
from basketrank.llm.text_arrays import byte_ngrams, mix, slices, window_hashes, word_hashes, words

ship_by_value(__name__)

BITS = 15
THRESHOLD = 0.7


def _shapes(buffer, start, end, first) -> np.ndarray:
    """A small number per word: repeated, capitals, class of the last character, length."""
    letter = np.zeros(256, np.int64)
    letter[65:91] = 1
    capitals = np.concatenate(([0], np.cumsum(letter[buffer])))
    share = (capitals[end] - capitals[start]) / (end - start)
    kind = np.full(256, 3)
    kind[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 0
    kind[[44, 46, 58, 59]] = 1
    kind[48:58] = 2
    hashes = word_hashes(buffer, start, end)
    again = np.zeros(len(start), np.int64)
    again[1:] = hashes[1:] == hashes[:-1]
    again[first[:-1][first[:-1] < len(start)]] = 0
    return (again + 2 * (share > 0.5) + 4 * kind[buffer[end - 1]]
            + 16 * np.minimum((end - start) // 8, 3)).astype(np.uint64)


def indicators(buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which n-grams each text holds: one row per text, one column per hash bucket."""
    n = len(offsets) - 1
    found = np.zeros((n, 1 << BITS), bool)
    flat = found.reshape(-1)
    for length in (1, 2, 3):
        row, bucket = byte_ngrams(buffer, offsets, length, BITS)
        flat[(row << BITS) + bucket] = True
    start, end, first = words(buffer, offsets)
    if len(start):
        shapes = mix(_shapes(buffer, start, end, first) + np.uint64(1))
        row = np.repeat(np.arange(n), np.diff(first))
        for length in (1, 2, 3):
            at, hashes = window_hashes(shapes, first, length)
            flat[(row[at] << BITS) + (hashes >> np.uint64(64 - BITS)).astype(np.int64)] = True
    return found


@dataclass
class QualityModel:
    """Weight of each indicator, and slope and shift from margin to probability."""
    weights: np.ndarray
    slope: float
    shift: float

    def score(self, found: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(found.sum(axis=1), 1))
        return 1 / (1 + np.exp(-(self.slope * margins(found, self.weights) / size + self.shift)))


def margins(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return found.astype(np.float32) @ weights.astype(np.float32)


def dual_coordinate_descent(rows: list[np.ndarray], scale: np.ndarray, sign: np.ndarray,
                            cost: np.ndarray, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Minimises half the squared weights plus the hinge losses times ``cost``.

    ``rows`` lists the indicators of each text; a text's vector is ``scale`` at these
    places, divided by the root of their number. Returns one weight per indicator.
    """
    weights, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    values = [scale[r] / np.sqrt(max(len(r), 1)) for r in rows]
    norms = np.array([v @ v for v in values])
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(np.flatnonzero(norms)):
            slack = sign[i] * (values[i] @ weights[rows[i]]) - 1
            new = min(max(alpha[i] - slack / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * sign[i] * values[i]
                alpha[i] = new
    return weights * scale


def fit_quality(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fits texts given by their indicators; ``good`` is 1 or 0. One class alone decides all."""
    if not len(good) or good.min() == good.max():
        return QualityModel(np.zeros(1 << BITS), 0.0, 4.0 if not len(good) or good[0] else -4.0)
    counts = [np.ones(1 << BITS), np.ones(1 << BITS)]
    for r, g in zip(rows, good):
        counts[g][r] += 1
    totals = np.bincount(good, minlength=2)
    ratio = np.log(counts[1] / (totals[1] + 2)) - np.log(counts[0] / (totals[0] + 2))
    sign = 2.0 * good - 1
    cost = len(good) / (2.0 * totals[good])
    weights = dual_coordinate_descent(rows, ratio, sign, cost)
    # The probability is a logistic curve over margins of texts that the weights did not see.
    seen = np.arange(len(good)) % 4 != 3
    part = weights if good[seen].min() == good[seen].max() else dual_coordinate_descent(
        [r for r, s in zip(rows, seen) if s], ratio, sign[seen], cost[seen])
    margin = np.array([part[r].sum() / np.sqrt(max(len(r), 1)) for r in rows])[~seen]
    slope, shift, target = 1.0, 0.0, good[~seen]
    for _ in range(200 if len(margin) else 0):
        p = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))
        h = p * (1 - p) + 1e-3
        gradient = np.array([((p - target) * margin).sum() + 0.01 * slope, (p - target).sum()])
        hessian = np.array([[(h * margin ** 2).sum() + 0.01, (h * margin).sum()],
                            [(h * margin).sum(), h.sum()]])
        step = np.linalg.solve(hessian, gradient)
        slope, shift = slope - step[0], shift - step[1]
        if abs(step).max() < 1e-6:
            break
    return QualityModel(weights, float(slope), float(shift))


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel:
    """Learns from ``docs`` (doc_id, text) whose ``labels`` (doc_id, quality) are 0 or 1.

    At most about ``per_class`` labelled ids of each class are used, chosen by a hash, so the
    labels sent to all tasks and the indicators sent to the driver are bounded.
    """
    labels = labels.select("doc_id", "quality").where("quality IN (0, 1) AND doc_id IS NOT NULL")
    sizes = {r.quality: r.n for r in labels.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return fit_quality([], np.zeros(0, int))
    share = F.create_map(*(F.lit(x) for q, n in sizes.items() for x in (q, min(1.0, per_class / n))))
    chosen = labels.where(F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1 << 20))
                          < share[F.col("quality")] * (1 << 20)).distinct()

    def featurise(batches):
        for rows, buffer, offsets in slices(batches, max_rows=512):
            found = indicators(buffer, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(2), pa.array([np.flatnonzero(f).astype(np.int32).tobytes() for f in found])],
                names=["doc_id", "quality", "found"])
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(featurise, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                   "quality int, found binary").toArrow()
            .sort_by([("doc_id", "ascending"), ("found", "ascending")]))
    return fit_quality([np.frombuffer(f.as_py(), np.int32) for f in rows["found"]],
                       rows["quality"].to_numpy().astype(int))


def quality_scorer(model: QualityModel):
    """Arrow function from texts to scores, 0 to 1, higher for better texts; null counts as empty."""
    def score(text: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text], names=["text"])
        found = [model.score(indicators(buffer, offsets)) for _, buffer, offsets in slices([batch], max_rows=512)]
        return pa.array(np.concatenate([np.zeros(0), *found]).astype(float))
    return F.arrow_udf(score, T.DoubleType())


def quality_model(spark: SparkSession, sf_dir: str, docs: DataFrame) -> QualityModel:
    """The model of the stored labels over ``docs``, without the held-out documents."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return learn_quality(docs, labels.where(~is_held_out()))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document and the verdict that follows from it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    score = quality_scorer(quality_model(spark, sf_dir, docs))
    return docs.select("doc_id", score("text").alias("score")).select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
