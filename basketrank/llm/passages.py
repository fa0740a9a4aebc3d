"""Removal of passages that occur more than once, found through a difference cover.

A passage is a window of ``window`` consecutive words. Hashing every window of every
document and shuffling the hashes would move many times the text. Instead only shorter
windows, the anchors, are hashed, and only at the positions of a difference cover: a set
of residues modulo a period such that any two positions have an equal distance to a
covered position each. Two equal passages therefore always share an aligned anchor.
Around anchors that occur more than once the full windows are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from basketrank.functions.shipping import ship_by_value
from basketrank.llm.text_arrays import mix, slices, window_hashes, word_hashes, words

ship_by_value(__name__)

#: Perfect difference sets: each residue modulo the period is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}

def _hits(hashes: np.ndarray, row: np.ndarray, at: np.ndarray, rows: pa.RecordBatch,
          **check: np.ndarray) -> pa.RecordBatch:
    """Places (``at`` in ``row``) with their hashes, to be compared with those of other batches.

    A hash that occurs more than once in this batch is known to be repeated. Its places are
    written as -2 - at and gathered by document, and only one row, with place -1, goes to
    the others under the hash: no hash has more rows than there are batches.
    """
    _, first, inverse, count = np.unique(hashes, return_index=True, return_inverse=True,
                                         return_counts=True)
    known, extra = count[inverse] > 1, first[count > 1]
    row_a, row_b = (rows.column(rows.schema.get_field_index(c)).to_numpy()[row] for c in ("row_a", "row_b"))
    hashes = hashes.view(np.int64)
    columns = {"hash": (np.where(known, mix(row_a.astype(np.uint64)).view(np.int64), hashes), hashes[extra])}
    columns |= {name: (np.where(known, 0, values), values[extra]) for name, values in check.items()}
    none = np.zeros(len(extra), np.int64)
    columns |= {"row_a": (row_a, none), "row_b": (row_b, none.astype(np.int32)),
                "at": (np.where(known, -2 - at, at).astype(np.int32), none.astype(np.int32) - 1)}
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in columns.values()],
                                      names=list(columns))


@F.arrow_udf(T.BinaryType())
def _packed(text: pa.Array) -> pa.Array:
    """Compressed texts. They are shuffled once, and that is most of what this job moves."""
    return pa.array([pa.compress(t.as_buffer(), "zstd", asbytes=True) if t.is_valid else None
                     for t in text.cast(pa.binary())], pa.binary())


def _unpack(rows: pa.RecordBatch) -> list[bytes]:
    return [pa.decompress(p, size, "zstd", asbytes=True) if p else b""
            for p, size in zip(rows["packed"].to_pylist(), rows["size"].to_pylist())]


def _anchors(window: int, period: int):
    def anchors(batches):
        covered = np.isin(np.arange(period), COVERS[period])
        for rows, buffer, offsets in slices(batches):
            start, end, first = words(buffer, offsets)
            at, hashes = window_hashes(word_hashes(buffer, start, end), first, window - period + 1)
            row = np.repeat(np.arange(rows.num_rows), np.diff(first))[at]
            place = at - first[row]
            # An anchor counts only if a full window around it fits into the document.
            keep = covered[place % period] & (np.diff(first)[row] >= window)
            yield _hits(hashes[keep], row[keep], place[keep], rows)
    return anchors


def _windows(window: int, period: int):
    def candidate_windows(batches):
        texts = (rows.append_column("text", pa.array(_unpack(rows), pa.large_binary())) for rows in batches)
        for rows, buffer, offsets in slices(texts):
            start, end, first = words(buffer, offsets)
            values = word_hashes(buffer, start, end)
            anchors = rows.column(rows.schema.get_field_index("places"))
            row = np.repeat(np.arange(rows.num_rows), np.diff(anchors.offsets.to_numpy()))
            anchor = first[row] + anchors.flatten().to_numpy()
            # A window holds the anchor if it starts at most period - 1 words before it.
            wanted = np.zeros(len(values) + 1, np.int64)
            np.add.at(wanted, np.maximum(anchor - period + 1, first[row]), 1)
            np.add.at(wanted, anchor + 1, -1)
            wanted = np.cumsum(wanted)[:-1] > 0
            at, hashes = window_hashes(values, first, window)
            check = window_hashes(values ^ np.uint64(0x5851F42D4C957F2D), first, window)[1]
            keep = wanted[at]
            at = at[keep]
            row = np.repeat(np.arange(rows.num_rows), np.diff(first))[at]
            yield _hits(hashes[keep], row, at - first[row], rows,
                        check=(check[keep] >> np.uint64(32)).astype(np.uint32).view(np.int32))
    return candidate_windows


def _repeated_places(hits: DataFrame, *keys: str) -> DataFrame:
    """The places of each document whose ``keys`` also occur elsewhere: row_a, row_b, places."""
    same = Window.partitionBy(*keys)
    return (hits.withColumn("_n", F.count(F.lit(1)).over(same)).withColumn("_known", F.min("at").over(same) < 0)
            .where("(_n > 1 OR _known) AND at <> -1")
            .groupBy("row_a", "row_b").agg(F.collect_set(F.expr("IF(at < 0, -2 - at, at)")).alias("places")))


def _keep_words(window: int):
    def keep_words(batches):
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, places in zip(_unpack(batch), batch["places"]):
                every = text.split()
                if places.is_valid:
                    edges = np.zeros(len(every) + 1, np.int64)
                    starts = places.values.to_numpy()
                    edges[starts] += 1
                    np.subtract.at(edges, starts + window, 1)
                    left = [every[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
                else:
                    left = every
                kept.append(b" ".join(left).decode())
                n_words.append(len(every))
                n_removed.append(len(every) - len(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.string()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64())],
                names=["doc_id", "kept_text", "n_words", "n_removed"])
    return keep_words


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Removes each word covered by a window of words that also starts anywhere else.

    ``docs`` has doc_id (bigint) and text. Returns one row per document: doc_id, kept_text (the
    words left, joined by one space), n_words and n_removed. All copies of a passage go,
    also within one document; windows are judged on the input. Texts that are null, empty
    or shorter than ``window`` words lose nothing; rows with equal id and text count as
    documents of their own.
    """
    period = max(p for p in COVERS if p == 1 or 5 * p <= 3 * window)
    # Rows that agree in id and text have the same passages, so these two identify a row.
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-1)).cast("bigint").alias("row_a"),
                        F.hash("text").alias("row_b"))
    anchors = _repeated_places(keyed.select("text", "row_a", "row_b").mapInArrow(
        _anchors(window, period), "hash bigint, row_a bigint, row_b int, at int"), "hash")
    packed = keyed.select("doc_id", "row_a", "row_b", F.octet_length("text").alias("size"),
                          _packed("text").alias("packed"))
    starts = _repeated_places(packed.join(anchors, ["row_a", "row_b"]).mapInArrow(
        _windows(window, period), "hash bigint, check int, row_a bigint, row_b int, at int"), "hash", "check")
    return (packed.join(starts, ["row_a", "row_b"], "left").select("doc_id", "size", "packed", "places")
            .mapInArrow(_keep_words(window), "doc_id bigint, kept_text string, n_words bigint, n_removed bigint"))


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts and a digest of every document's text without repeated passages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_passages(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
