"""Language identification by the nearest of several centroids per language.

A text is a vector of its three-byte sequences, hashed to a fixed number of buckets and
weighted by TF-IDF. Each language has a few centroids, since one language comes in
several kinds of text. A text gets the language of the centroid with the highest cosine,
and is marked as rejected if it is farther from it than almost all texts it was made of.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketrank.functions.shipping import ship_by_value
from basketrank.llm.text_arrays import byte_ngrams, slices

ship_by_value(__name__)

BITS = 12
UNKNOWN = "und"


def gram_counts(buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Occurrences of each bucket per text.

    ASCII letters count in lower case. A run of other ASCII characters counts as one space,
    so that marks around the words have no weight.
    """
    plain = np.arange(256, dtype=np.uint8)
    plain[:128] = 32
    plain[97:123] = plain[65:91] = np.arange(97, 123)
    plain = plain[buffer]
    keep = np.ones(len(plain), bool)
    keep[1:] = (plain[1:] != 32) | (plain[:-1] != 32)
    offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
    row, bucket = byte_ngrams(plain[keep], offsets, 3, BITS)
    n = len(offsets) - 1
    return np.bincount((row << BITS) + bucket, minlength=n << BITS).reshape(n, 1 << BITS)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vectors; a text without any sequence has a zero vector."""
    weighted = np.log1p(counts).astype(np.float32) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Centroids (one row each), their languages, least accepted cosines and the IDF weights."""
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray


def _document_frequencies(batches):
    total, texts = np.zeros(1 << BITS, np.int64), 0
    for rows, buffer, offsets in slices(batches, max_rows=512):
        total += (gram_counts(buffer, offsets) > 0).sum(axis=0)
        texts += rows.num_rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, 1 << BITS)),
                                      pa.array(np.concatenate(([texts], total)))], names=["bucket", "n"])


def _clusters(idf: np.ndarray, per_language: int):
    """Spherical k-means over the sample of one language."""
    def cluster(rows: pa.Table) -> pa.Table:
        sample = rows.sort_by("doc_id").to_batches()
        points = np.concatenate([vectors(gram_counts(b, o), idf)
                                 for _, b, o in slices(sample, max_rows=512)])
        chosen, nearest = [0], points @ points[0]
        while len(chosen) < min(per_language, len(points)):
            chosen.append(int(np.argmin(nearest)))
            nearest = np.maximum(nearest, points @ points[chosen[-1]])
        centroids = points[chosen]
        for _ in range(12):
            owner = np.argmax(points @ centroids.T, axis=1)
            sums = np.stack([points[owner == i].sum(axis=0) if (owner == i).any() else c
                             for i, c in enumerate(centroids)])
            centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        cosine = points @ centroids.T
        owner = np.argmax(cosine, axis=1)
        least = [float(np.quantile(cosine[owner == i, i], 0.01)) if (owner == i).any() else 1.0
                 for i in range(len(centroids))]
        return pa.table({"lang": [rows["lang"][0].as_py()] * len(centroids),
                         "centroid": pa.array(list(centroids.astype(np.float32)), pa.list_(pa.float32())),
                         "least": least})
    return cluster


def fit_languages(labelled: DataFrame, per_language: int = 4, sample: int = 400) -> LanguageModel:
    """Learns from ``labelled`` (doc_id, text, lang); rows without text or lang are left out.

    Document frequencies cover all rows. The centroids of a language come from about
    ``sample`` of its rows, chosen by a hash of their ids. The driver sees one row per
    language and per centroid.
    """
    labelled = labelled.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    counted = labelled.select("text").mapInArrow(_document_frequencies, "bucket bigint, n bigint")
    frequency = np.zeros((1 << BITS) + 1)
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        frequency[r.bucket + 1] = r.n
    idf = np.log((1 + frequency[0]) / (1 + frequency[1:])).astype(np.float32) + np.float32(0.1)
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel(idf, [], np.zeros((0, 1 << BITS), np.float32), np.zeros(0))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    found = chosen.groupBy("lang").applyInArrow(
        _clusters(idf, per_language), "lang string, centroid array<float>, least double")
    # The language of most texts comes first: it gets those without any sequence of three bytes.
    found = sorted(found.collect(), key=lambda r: (-sizes[r.lang], r.lang, r.centroid))
    return LanguageModel(idf, [r.lang for r in found],
                         np.array([r.centroid for r in found], np.float32).reshape(-1, 1 << BITS),
                         np.array([r.least for r in found]))


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (cosine, 0 to 1) and rejected for each row of ``docs``.

    A text that is null or has no letter is `und` with score 0, as is every text if nothing
    was learned. Other texts, however short or odd, get the nearest language; ``rejected``
    tells that it is too far away to be trusted.
    """
    def predict(batches):
        names = np.array([*model.languages, UNKNOWN], object)
        for rows, buffer, offsets in slices(batches, max_rows=512):
            lettered = rows.column(2).to_numpy(zero_copy_only=False)
            best, score = np.full(rows.num_rows, -1), np.zeros(rows.num_rows)
            if model.languages:
                cosine = vectors(gram_counts(buffer, offsets), model.idf) @ model.centroids.T
                best = np.where(lettered, np.argmax(cosine, axis=1), -1)
                score = np.where(lettered, np.clip(cosine.max(axis=1), 0, 1), 0)
            least = np.append(model.least, 2.0)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(names[best], pa.string()), pa.array(score.astype(float)),
                 pa.array(score < least[best])], names=["doc_id", "lang_pred", "score", "rejected"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", has_letter("text").alias("lettered")).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(docs.where(~is_held_out()))
    return predict_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected")
