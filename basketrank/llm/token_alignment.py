"""Aligning the tokens of two tokenizers over the bytes of each text.

Tokens are rows of sparse matrices, kept by rows: a token's entries are the bytes that it
covers. The product of the first tokenizer's matrix with the transposed one of the second
tells which tokens overlap. Runs of overlapping tokens form groups, the shortest stretches
of text that both tokenizers cut at both ends, and the product of the (token, group)
matrices links every two tokens that share a group.

How many documents link a pair of token ids is counted over the whole corpus. A block of
documents keeps one list of its id pairs, so that a count is looked up once per block.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from basketrank.functions.shipping import ship_by_value
from basketrank.llm.pieces import SPACE_MARK, UNIT
from basketrank.llm.text_arrays import slices
from basketrank.llm.token_totals import SPLIT
from basketrank.session import materialize

ship_by_value(__name__)

#: Id pairs are numbers: the first id times this, plus the second id.
IDS = 1 << 31
#: Bytes of text that are aligned at once, unless one text has more.
PART_BYTES = 1 << 18
DOCUMENT = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
            "n_pairs int")


class Rows(NamedTuple):
    """A sparse matrix: row i has the entries from first[i] to first[i + 1]."""
    first: np.ndarray
    column: np.ndarray
    value: np.ndarray


def row_products(a: Rows, b: Rows) -> Rows:
    """The matrix product: row i sums the rows of ``b`` that the entries of row i of ``a`` name."""
    count = np.diff(b.first)[a.column]
    entry = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(entry)) + np.repeat(b.first[a.column] - np.cumsum(count) + count, count)
    row = np.repeat(np.arange(len(a.first) - 1), np.diff(a.first))[entry]
    column, value = b.column[at], a.value[entry] * b.value[at]
    if ((row[1:] == row[:-1]) & (column[1:] < column[:-1])).any():
        order = np.lexsort((column, row))
        row, column, value = row[order], column[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
    start = np.flatnonzero(new)
    value = np.add.reduceat(value, start) if len(start) else value
    return Rows(np.searchsorted(row[start], np.arange(len(a.first))), column[start], value)


def overlaps(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Rows:
    """Tokens a x tokens b over the same bytes, with the number of bytes that they share."""
    n = int(a_sizes.sum())
    one = np.ones(n, np.int32)
    a_bytes = Rows(np.concatenate(([0], np.cumsum(a_sizes))), np.arange(n), one)
    bytes_b = Rows(np.arange(n + 1), np.repeat(np.arange(len(b_sizes)), b_sizes), one)
    return row_products(a_bytes, bytes_b)


def group_numbers(links: Rows, n_b: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token a and of each token b: a group ends where no overlap goes on."""
    starts = np.ones(len(links.first) - 1, bool)
    starts[1:] = links.column[links.first[1:-1]] > links.column[links.first[1:-1] - 1]
    a_group = np.cumsum(starts) - 1
    b_group = np.zeros(n_b, np.int64)
    b_group[links.column] = np.repeat(a_group, np.diff(links.first))
    return a_group, b_group


def linked_ids(a_ids: np.ndarray, a_group: np.ndarray, b_ids: np.ndarray, b_group: np.ndarray):
    """(group, id pair, links) of all tokens that share a group; equal ids of a group are taken at once."""
    a_key, a_times = np.unique(a_group * IDS + a_ids, return_counts=True)
    b_key, b_times = np.unique(b_group * IDS + b_ids, return_counts=True)
    group = a_key // IDS
    n_groups = int(group[-1]) + 1 if len(group) else 0
    linked = row_products(Rows(np.arange(len(a_key) + 1), group, a_times),
                          Rows(np.searchsorted(b_key // IDS, np.arange(n_groups + 1)), np.arange(len(b_key)), b_times))
    row = np.repeat(np.arange(len(a_key)), np.diff(linked.first))
    return group[row], (a_key % IDS)[row] * IDS + (b_key % IDS)[linked.column], linked.value


class Vocabulary:
    """The bytes of each token id."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens])
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        return self.bytes[np.arange(size.sum()) + np.repeat(self.start[ids] - np.cumsum(size) + size, size)]


def byte_pairs(content: str):
    """(encode, vocabulary) of a byte-level pair tokenizer file; ``encode`` maps texts to their ids.

    Such a file spells bytes as characters: those of Latin-1 that can be seen stand for
    themselves, the others are numbered from U+0100 on. Ids follow the order of merging.
    """
    import tiktoken
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(shown))
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    spec = json.loads(content)
    special = {t["content"] for t in spec["added_tokens"]}
    tokens = {i: bytes(map(byte.__getitem__, t)) for t, i in spec["model"]["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding("pairs", pat_str=SPLIT, mergeable_ranks={t: i for i, t in tokens.items()},
                                 special_tokens={})
    return (lambda texts: [encoding.encode_to_numpy(t) for t in texts],
            Vocabulary([tokens.get(i, b"") for i in range(max(tokens) + 1)]))


def pieces(content: bytes, cached_words: int = 1 << 19):
    """(encode, vocabulary) of a sentencepiece model, which gets a space before each text.

    No piece goes on behind a word's end, so a text's pieces are those of its words. Words
    seen before are looked up; the table is emptied when it holds ``cached_words``.
    """
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    spec = sentencepiece_model_pb2.ModelProto.FromString(content)
    spec.normalizer_spec.add_dummy_prefix = False
    model = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
    spelled = [p.piece.replace(SPACE_MARK, " ") for p in spec.pieces]
    if any(" " in p.lstrip(" ") for p in spelled):
        raise ValueError("a piece has a space behind another character")
    tokens = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.encode() for i, p in enumerate(spelled)]
    seen: dict[bytes, bytes] = {}

    def encode(texts):
        split = [UNIT.findall(b" " + t.encode()) if t else () for t in texts]
        if len(seen) > cached_words:
            seen.clear()
        new = list(set().union(*split).difference(seen))
        ids = model.encode([w.decode() for w in new], num_threads=1)
        seen.update(zip(new, (array("i", i).tobytes() for i in ids)))
        return [np.frombuffer(b"".join(map(seen.__getitem__, units)), np.int32) for units in split]
    return encode, Vocabulary(tokens)


def _flat(encoded: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(encoded).astype(np.int64), np.repeat(np.arange(len(encoded)), [len(x) for x in encoded])


def aligned_tokens(texts: list[str | None], a, b):
    """Ids and text numbers of the tokens a and b of ``texts``, each text with a space before it.

    Leaves out texts that are null or empty or whose tokens do not spell the text.
    """
    texts = [t or "" for t in texts]
    spelled = [b" " + t.encode() for t in texts]
    size = np.array([len(t) for t in spelled])
    sides = []
    for (encode, vocabulary), given in ((a, [" " + t for t in texts]), (b, texts)):
        ids, text = _flat(encode(given))
        sides.append((ids, text, vocabulary))
    sound = size > 1
    for ids, text, vocabulary in sides:
        sound &= np.bincount(text, vocabulary.size[ids], len(size)) == size
        sound &= np.bincount(text, vocabulary.size[ids] == 0, len(size)) == 0
    wanted = np.frombuffer(b"".join(t for t, s in zip(spelled, sound) if s), np.uint8)
    byte_text = np.repeat(np.flatnonzero(sound), size[sound])
    for ids, text, vocabulary in sides:
        wrong = vocabulary.spell(ids[sound[text]]) != wanted
        if wrong.any():
            sound = sound.copy()
            sound[byte_text[wrong]] = False
            return aligned_tokens([t if s else None for t, s in zip(texts, sound)], a, b)
    return [(ids[sound[text]], text[sound[text]]) for ids, text, _ in sides]


def group_digests(a_ids, a_group, b_ids, b_group, text_of_group, n_texts: int) -> list[str]:
    """Per text the SHA-256 of its groups, written ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
    n_groups = len(text_of_group)
    last_a = np.append(a_group[1:] != a_group[:-1], True)[:len(a_group)]
    last_b = np.append(b_group[1:] != b_group[:-1], True)[:len(b_group)]
    before_b = np.searchsorted(b_group, np.arange(n_groups + 1))
    before_a = np.searchsorted(a_group, np.arange(n_groups + 1))
    codes = np.empty(len(a_ids) + len(b_ids), np.int64)
    codes[np.arange(len(a_ids)) + before_b[a_group]] = 3 * a_ids + last_a
    codes[np.arange(len(b_ids)) + before_a[b_group + 1]] = 3 * b_ids + 2 * last_b
    for i in range(len(_WRITTEN) // 3, int(codes.max(initial=0)) // 3 + 1):
        _WRITTEN.extend((f"{i},", f"{i}|", f"{i};"))
    ends = (before_a + before_b)[np.searchsorted(text_of_group, np.arange(n_texts + 1))].tolist()
    codes = codes.tolist()
    return [hashlib.sha256("".join(map(_WRITTEN.__getitem__, codes[start:stop]))[:-1].encode()).hexdigest() if stop > start else ""
            for start, stop in zip(ends, ends[1:])]


#: Each id with a comma, a bar and a semicolon behind it.
_WRITTEN: list[str] = []


def linked_texts(texts: list[str | None], a, b):
    """The tokens and links of ``texts``.

    Returns the columns n_a, n_b, n_groups, n_links and groups_sha256 of the texts, and then
    (text number, id pair, links) of every id pair that a text links, by text and pair.
    """
    (a_ids, a_text), (b_ids, b_text) = aligned_tokens(texts, a, b)
    a_group, b_group = group_numbers(overlaps(a[1].size[a_ids], b[1].size[b_ids]), len(b_ids))
    text_of_group = a_text[np.searchsorted(a_group, np.arange(a_group[-1] + 1 if len(a_group) else 0))]
    group, pair, times = linked_ids(a_ids, a_group, b_ids, b_group)
    text = text_of_group[group]
    order = np.lexsort((pair, text))
    text, pair, times = text[order], pair[order], times[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])
    start = np.flatnonzero(new)
    times = np.add.reduceat(times, start) if len(start) else times
    text, pair = text[start], pair[start]
    count = lambda of, weights=None: np.bincount(of, weights, len(texts)).astype(np.int64)
    digests = np.array(group_digests(a_ids, a_group, b_ids, b_group, text_of_group, len(texts)), object)
    return (count(a_text), count(b_text), count(text_of_group), count(text, times), digests), (text, pair, times)


def _blocks(pair_file: str, piece_file: bytes):
    loaded: list = []

    def blocks(batches):
        if not loaded:
            loaded.extend((byte_pairs(pair_file), pieces(piece_file)))
        number = TaskContext.get().partitionId() << 32
        for rows, _, _ in slices(batches):
            number, done, columns, links = number + 1, 0, [], []
            # Bytes and tokens take many times the memory of their texts, so few texts are aligned at once.
            for part, _, _ in slices([rows], max_bytes=PART_BYTES):
                found, (text, pair, times) = linked_texts(part.column(1).to_pylist(), *loaded)
                columns.append(found)
                links.append((text + done, pair, times))
                done += part.num_rows
            text, pair, times = map(np.concatenate, zip(*links))
            pairs, place = np.unique(pair, return_inverse=True)
            documents = pa.StructArray.from_arrays(
                [rows.column(0).cast(pa.int64()), *(pa.array(np.concatenate(c)) for c in zip(*columns)),
                 pa.array(np.bincount(text, minlength=done).astype(np.int32))],
                names=[c.split()[0] for c in DOCUMENT.split(", ")])
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), whole(documents), whole(pa.array(pairs)),
                 whole(pa.array(np.bincount(place, minlength=len(pairs)).astype(np.int32))),
                 whole(pa.array(place.astype(np.int32))), whole(pa.array(times.astype(np.int32)))],
                names=["block", "documents", "pairs", "n_documents", "place", "times"])
    return blocks


def _sums(batches):
    """Adds up the corpus-wide counts of each document's links."""
    for batch in batches:
        for i in range(batch.num_rows):
            documents, place, times, scores = (batch.column(c)[i].values for c in range(4))
            n = documents.field("n_pairs").to_numpy()
            text = np.repeat(np.arange(len(n)), n)
            count, best = np.zeros(len(scores) if scores is not None else 0, np.int64), None
            best = np.zeros(len(count), bool)
            if len(count):
                at = scores.field("pos").to_numpy()
                count[at] = scores.field("count").to_numpy()
                best[at] = scores.field("best").to_numpy(zero_copy_only=False)
            place, times = place.to_numpy(), times.to_numpy().astype(np.int64)
            sums = [np.zeros(len(n) + 1, np.int64) for _ in range(2)]
            for total, values in zip(sums, (times * best[place], times * count[place])):
                np.add.at(total, text, values)
            yield pa.RecordBatch.from_arrays(
                [documents.field(c) for c in range(6)] + [pa.array(total[:-1]) for total in sums],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"])


def align_tokens(docs: DataFrame, pair_path: str, piece_path: str) -> DataFrame:
    """Links the tokens of a byte-pair tokenizer (a) with those of a piece model (b).

    ``docs`` has doc_id (bigint) and text. Returns one row per row: doc_id, n_a and n_b
    (tokens), n_groups, n_links (pairs of tokens that share a group), n_best (links whose
    id pair is linked in more documents than any other pair of its id a, or as many),
    count_sum (documents that link the pair, over all links) and groups_sha256. Texts that
    are null or empty, or that some tokenizer does not give back to the byte, have no
    tokens: zeros and ''. Repeated rows each count as a document.
    """
    with open(pair_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        blocks = _blocks(a.read(), b.read())
    aligned = materialize(docs.select("doc_id", "text").mapInArrow(
        blocks, f"block bigint, documents array<struct<{DOCUMENT.replace(' ', ': ').replace(',:', ',')}>>, "
                "pairs array<bigint>, n_documents array<int>, place array<int>, times array<int>"), large_rows=True)
    counts = (aligned.select(F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("n_documents").alias("n"))))
              .groupBy("pair").agg(F.sum("n").alias("count")))
    # An id has at most as many pairs as the other tokenizer has ids.
    of_id = Window.partitionBy(F.floor(F.col("pair") / IDS))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(of_id))
    scores = (aligned.select("block", F.posexplode("pairs").alias("pos", "pair")).join(counts, "pair")
              .groupBy("block").agg(F.collect_list(F.struct("pos", "count", "best")).alias("scores")))
    return aligned.join(scores, "block", "left").select("documents", "place", "times", "scores").mapInArrow(
        _sums, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
               "n_best bigint, count_sum bigint")


def aligned_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents, with the links between their byte pairs and their pieces."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
