"""Near-duplicate documents: weighted dart signatures, banded joins and exact comparison.

A document is a multiset of five-word shingles. Every occurrence of a shingle throws
hashed darts, each at a time and at one of the signature's coordinates; a coordinate keeps
the earliest dart. Two documents have the same dart at a coordinate with a probability
equal to their weighted Jaccard similarity, and each document needs only as many darts
as it takes to hit all coordinates. Documents that agree in a whole band of coordinates
form candidate groups, in which the shingles themselves are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketrank.functions.shipping import ship_by_value
from basketrank.llm.groups import components, in_blocks_around_guide, in_blocks_with_apart, whole_groups
from basketrank.llm.text_arrays import mix, slices, window_hashes, word_hashes, words
from basketrank.session import materialize

ship_by_value(__name__)

BANDS, BAND_ROWS = 20, 6
#: Shingles that take as much room in a set as one more document.
ROOM = 2048
_STEP = 0x9E3779B97F4A7C15


def shingles(buffer: np.ndarray, offsets: np.ndarray, length: int):
    """Row and 64-bit hash of every shingle occurrence; a second copy has a hash of its own.

    A text with fewer words than ``length`` has one shingle, one without words none.
    """
    start, end, first = words(buffer, offsets)
    values, n_words = word_hashes(buffer, start, end), np.diff(first)
    row_of = np.repeat(np.arange(len(n_words)), n_words)
    rows, hashes = [], []
    for size in range(1, length + 1):
        if size == length or (n_words == size).any():
            at, found = window_hashes(values, first, size)
            keep = slice(None) if size == length else n_words[row_of[at]] == size
            rows.append(row_of[at][keep])
            hashes.append(found[keep])
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    keyed = hashes ^ mix(rows.astype(np.uint64))
    order = np.argsort(keyed, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = keyed[order][1:] != keyed[order][:-1]
    began = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    copy = np.empty(len(order), np.uint64)
    copy[order] = np.arange(len(order)) - began
    return rows, mix(hashes + copy * np.uint64(_STEP))


def dart_signatures(row: np.ndarray, elements: np.ndarray, n: int, k: int) -> np.ndarray:
    """The earliest dart at each of ``k`` coordinates for ``n`` rows; 0 for rows without elements."""
    size = np.bincount(row, minlength=n)
    until = k * (math.log(k) + 2) / np.maximum(size, 1)
    earliest, darts = np.full(n * k, np.inf), np.zeros(n * k, np.uint64)
    open_rows = size > 0
    while open_rows.any():
        here = open_rows[row]
        owner, element, clock, throw = row[here], elements[here], np.zeros(here.sum()), 0
        while len(owner):
            throw += 1
            dart = mix(element + np.uint64(throw * _STEP % 2 ** 64))
            clock = clock - np.log(((dart >> np.uint64(11)) + 0.5) / 2 ** 53)
            soon = clock <= until[owner]
            owner, element, clock, dart = owner[soon], element[soon], clock[soon], dart[soon]
            place = owner * k + (mix(dart) % np.uint64(k)).astype(np.int64)
            np.minimum.at(earliest, place, clock)
            best = earliest[place] == clock
            darts[place[best]] = dart[best]
        # The few rows with a coordinate that no dart has hit yet throw for twice as long.
        open_rows &= np.isinf(earliest.reshape(n, k)).any(axis=1)
        until = np.where(open_rows, 2 * until, until)
    return darts.reshape(n, k)


def _features(length: int):
    def features(batches):
        for rows, buffer, offsets in slices(batches):
            n = rows.num_rows
            row, elements = shingles(buffer, offsets, length)
            signature = dart_signatures(row, elements, n, BANDS * BAND_ROWS).reshape(n, BANDS, BAND_ROWS)
            band = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (n, 1))
            for i in range(BAND_ROWS):
                band = mix(band * np.uint64(_STEP) + signature[:, :, i])
            size, sums = np.bincount(row, minlength=n), []
            for salt in (1, 2):
                total = np.zeros(n, np.uint64)
                np.add.at(total, row, mix(elements + np.uint64(salt)))
                sums.append(pa.array(total.view(np.int64), mask=size == 0))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *sums, pa.array(size), pa.ListArray.from_arrays(
                    np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), pa.array(band.ravel().view(np.int64)))],
                names=["doc_id", "set_a", "set_b", "size", "bands"])
    return features


def links_among(row: np.ndarray, elements: np.ndarray, n: int, threshold: float) -> np.ndarray:
    """The first member that each of ``n`` texts reaches over similarities of ``threshold`` or more.

    Texts that were reached need not be compared with each other, so a group of near
    copies takes about as many comparisons as it has members.
    """
    _, code = np.unique(elements, return_inverse=True)
    order = np.argsort(row, kind="stable")
    code, size = code[order], np.bincount(row, minlength=n)
    first = np.concatenate(([0], np.cumsum(size)))
    reached, left, present = np.full(n, -1), np.arange(n), np.zeros(len(code) + 1, bool)
    for i in range(n):
        if reached[i] < 0:
            reached[i] = i
            left = left[left != i]
            queue = [i]
            while queue and len(left):
                now = queue.pop()
                own = code[first[now]:first[now + 1]]
                fits = left[(size[left] >= threshold * size[now]) & (threshold * size[left] <= size[now])]
                if not len(fits):
                    continue
                present[own] = True
                begin = np.concatenate(([0], np.cumsum(size[fits])))
                every = np.arange(begin[-1]) + np.repeat(first[fits] - begin[:-1], size[fits])
                common = np.add.reduceat(present[code[every]].astype(np.int64), begin[:-1])
                present[own] = False
                near = fits[common >= threshold * (size[fits] + size[now] - common) - 1e-9]
                reached[near] = i
                left = left[~np.isin(left, near)]
                queue += near.tolist()
    return reached


def _compare(keys: list[str], length: int, threshold: float):
    def compare(batches):
        for table, bounds in whole_groups(batches, keys):
            ids, found = table["doc_id"].to_numpy(), []
            for start, stop in zip(bounds, [*bounds[1:], table.num_rows]):
                rows, elements, done = [], [], 0
                for part, buffer, offsets in slices(table.slice(start, stop - start).to_batches()):
                    row, element = shingles(buffer, offsets, length)
                    rows.append(row + done)
                    elements.append(element)
                    done += part.num_rows
                reached = links_among(np.concatenate(rows), np.concatenate(elements), stop - start, threshold)
                found.append(np.stack([ids[start:stop], ids[start:stop][reached]]))
            a, b = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])
    return compare


def _links(docs: DataFrame, members: DataFrame, length: int, threshold: float, block: int) -> DataFrame:
    """Links (a, b) that join all similar texts of each candidate group.

    ``members`` has id, component (the candidate group), size and near, the number of texts
    that share a band with this one. Large groups are cut into blocks, and the text with the
    most neighbours, the guide, meets every block. Texts that do not reach it there are
    apart: they meet all texts of their group. So a large group of real near copies takes
    about as much work as it has members.
    """
    schema, keys = "a bigint, b bigint", ["component"]
    size = F.greatest(F.lit(1), F.col("size") / ROOM)
    sizes = materialize(members.groupBy("component").agg(
        F.sum(size).alias("n"), F.max_by("id", F.struct("near", "id")).alias("guide")))

    def texts(of: DataFrame) -> DataFrame:
        return docs.join(of.withColumnRenamed("id", "doc_id"), "doc_id")

    links = materialize(in_blocks_around_guide(texts(members.select("id", "component")), sizes, keys, "doc_id", block)
                        .mapInArrow(_compare(["component", "own"], length, threshold), schema))
    large = members.join(sizes.where(F.col("n") > block).drop("n"), "component")
    reached = links.select(F.col("a").alias("id"), F.col("b").alias("guide"), F.lit(False).alias("_apart")).distinct()
    judged = materialize(large.join(reached, ["id", "guide"], "left").select(
        "id", "component", size.alias("size"),
        (F.coalesce("_apart", F.lit(True)) & (F.col("id") != F.col("guide"))).alias("apart")))
    sizes = materialize(judged.groupBy("component").agg(
        F.sum(F.when(F.col("apart"), F.col("size")).otherwise(0)).alias("n_apart"),
        F.sum(F.when(F.col("apart"), 0).otherwise(F.col("size"))).alias("n")).where("n_apart > 0"))
    if sizes.isEmpty():
        return links
    return links.union(in_blocks_with_apart(texts(judged.drop("size")), sizes, keys, "doc_id", block)
                       .mapInArrow(_compare(["component", "left", "right"], length, threshold), schema))


def group_near_copies(docs: DataFrame, threshold: float = 0.8, length: int = 5, block: int = 1024) -> DataFrame:
    """Groups documents whose shingles have a weighted Jaccard similarity of ``threshold`` or more.

    ``docs`` has doc_id (bigint) and text. Returns one row per row: doc_id, component_id
    (the smallest id reached over such links, itself included) and kept (whether that is
    its own). Texts with the same shingles are one class and compared once. Texts that are
    null or have no word, and rows without an id, are on their own; an id that stands for
    several texts joins their groups.
    """
    docs = docs.select("doc_id", "text")
    features = materialize(docs.mapInArrow(
        _features(length), "doc_id bigint, set_a bigint, set_b bigint, size bigint, bands array<bigint>"))
    classes = materialize(features.where("doc_id IS NOT NULL AND set_a IS NOT NULL").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first_id"), F.first("size").alias("size"), F.first("bands").alias("bands")))
    banded = classes.select("first_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first_id").alias("b"), F.max("first_id").alias("_last")).where(
        "b < _last")
    neighbours = materialize(banded.join(shared, "band").select(F.col("first_id").alias("a"), "b").distinct())
    members = materialize(components(neighbours)
                          .join(classes.select(F.col("first_id").alias("id"), "size"), "id")
                          .join(neighbours.groupBy(F.col("b").alias("id")).agg(F.count(F.lit(1)).alias("near")), "id",
                                "left").fillna(0, ["near"]))
    reached = components(_links(docs, members, length, threshold, block)).withColumnRenamed("id", "first_id")
    grouped = classes.select("set_a", "set_b", "first_id").join(reached, "first_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "first_id").alias("component_id"))
    return (features.select("doc_id", "set_a", "set_b").join(grouped, ["set_a", "set_b"], "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def grouped_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return group_near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
