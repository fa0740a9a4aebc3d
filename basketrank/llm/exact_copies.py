"""Exact copies of texts, found through counting quotient filters.

Each partition puts the 64-bit fingerprints of its texts into counting quotient filters: a
fingerprint's leading bits (its quotient) are told by its place and only the rest (its
remainder) is stored, sorted, with a counter where it came more than once. Nothing is lost
by that, so filters of different partitions merge into the filter of all texts. Texts
whose fingerprint occurs once have no copy. Only the others are compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketrank.functions.shipping import ship_by_value
from basketrank.session import materialize

ship_by_value(__name__)

#: A range of fingerprints has about this many texts, and there are at least 2^LEAST_BITS ranges.
RANGE_TEXTS, LEAST_BITS = 1 << 20, 8
#: A partition with more texts makes several filters.
FILTER_TEXTS = 1 << 22
FILTER = "range int, quotient_bits int, occupied binary, run_ends binary, remainders array<bigint>, counted binary, counters array<bigint>"


def build_filter(fingerprints: np.ndarray, counts: np.ndarray, skip: int) -> dict:
    """A counting quotient filter of sorted, distinct 64-bit fingerprints.

    All of them share their first ``skip`` bits. ``occupied`` has a bit for every quotient,
    set if it has remainders; ``run_ends`` marks the last remainder of each such quotient;
    ``counted`` marks remainders that came more than once, whose counts are in ``counters``.
    """
    bits = min(max(1, int(len(fingerprints)).bit_length()), 63 - skip)
    rest = np.uint64(64 - skip - bits)
    quotient = ((fingerprints >> rest) & np.uint64((1 << bits) - 1)).astype(np.int64)
    occupied = np.zeros(1 << bits, bool)
    occupied[quotient] = True
    counted = counts > 1
    return {"quotient_bits": bits, "occupied": np.packbits(occupied).tobytes(),
            "run_ends": np.packbits(np.append(quotient[1:] != quotient[:-1], True)).tobytes(),
            "remainders": (fingerprints & np.uint64((1 << int(rest)) - 1)).view(np.int64),
            "counted": np.packbits(counted).tobytes(), "counters": counts[counted]}


def read_filter(filter: dict, first_bits: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter, in order, and their counts; ``first_bits`` are the shared ones."""
    remainders = np.asarray(filter["remainders"], np.int64).view(np.uint64)
    n, bits = len(remainders), filter["quotient_bits"]
    flags = lambda name, size: np.unpackbits(np.frombuffer(filter[name], np.uint8), count=size).astype(bool)
    ends = flags("run_ends", n)
    run = np.cumsum(ends) - ends
    quotient = np.flatnonzero(flags("occupied", 1 << bits))[run].astype(np.uint64)
    shared = np.uint64(first_bits << (64 - skip)) if skip else np.uint64(0)
    counts = np.ones(n, np.int64)
    counts[flags("counted", n)] = filter["counters"]
    return shared | (quotient << np.uint64(64 - skip - bits)) | remainders, counts


def merge_sorted(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges sorted runs of fingerprints and adds up the counts of equal ones."""
    order = np.argsort(fingerprints, kind="stable")  # a merge sort: it takes sorted runs as they are
    fingerprints, counts = fingerprints[order], counts[order]
    new = np.ones(len(order), bool)
    new[1:] = fingerprints[1:] != fingerprints[:-1]
    start = np.flatnonzero(new)
    return fingerprints[start], np.add.reduceat(counts, start) if len(start) else counts


def _filters(skip: int):
    def cut(parts):
        values, counts = merge_sorted(np.concatenate(parts), np.ones(sum(map(len, parts)), np.int64))
        ranges = (values >> np.uint64(64 - skip)).astype(np.int64)
        start = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))
        rows = [{"range": int(ranges[a]), **build_filter(values[a:b], counts[a:b], skip)}
                for a, b in zip(start, [*start[1:], len(values)])]
        return pa.RecordBatch.from_pylist(
            [{k: v.tolist() if isinstance(v, np.ndarray) else v for k, v in row.items()} for row in rows],
            pa.schema([("range", pa.int32()), ("quotient_bits", pa.int32()), ("occupied", pa.binary()),
                       ("run_ends", pa.binary()), ("remainders", pa.list_(pa.int64())), ("counted", pa.binary()),
                       ("counters", pa.list_(pa.int64()))]))

    def filters(batches):
        parts, held = [], 0
        for batch in batches:
            parts.append(batch.column(0).to_numpy().view(np.uint64))
            held += len(parts[-1])
            if held >= FILTER_TEXTS:
                yield cut(parts)
                parts, held = [], 0
        if held:
            yield cut(parts)
    return filters


def _repeated(skip: int):
    def merge(table: pa.Table) -> pa.Table:
        read = [read_filter(row, row["range"], skip) for row in table.to_pylist()]
        values, counts = merge_sorted(*(np.concatenate(x) for x in zip(*read)))
        return pa.table({"fingerprint": values[counts > 1].view(np.int64), "n": counts[counts > 1]})
    return merge


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Groups rows with identical texts, of which the one with the largest id stays.

    ``docs`` has doc_id (bigint) and text; a null text counts as empty. Returns one row per
    row: doc_id, keep_id (the id that stays), group_size, kept and text_sha256. A row
    without an id is dropped if a row with an id has its text; texts that only such rows
    have are all kept. Rows that repeat an id and its text are one document: they count in
    the group's size and are kept or dropped together.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = materialize(docs.select("doc_id", F.xxhash64("text").alias("fingerprint"),
                                    F.sha2("text", 256).alias("text_sha256")))
    skip = max(LEAST_BITS, (keyed.count() // RANGE_TEXTS).bit_length())
    merged = (keyed.select("fingerprint").mapInArrow(_filters(skip), FILTER).groupBy("range")
              .applyInArrow(_repeated(skip), "fingerprint bigint, n bigint"))
    repeated = materialize(merged.select(F.col("fingerprint").alias("_repeated")))
    suspects = docs.join(repeated, F.xxhash64("text") == F.col("_repeated"))
    # Grouping by the texts themselves compares them whole; copies in one partition become one row first.
    groups = materialize(suspects.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("size"))
                         .where("size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "size"))
    one = F.col("size").isNull()
    return keyed.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(one, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        (one | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def documents_without_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, each with the one that stays of its exact copies."""
    return find_exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
