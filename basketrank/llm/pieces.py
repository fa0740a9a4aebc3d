"""Encoding texts into subword pieces and back, by the most probable segmentation.

A piece model gives each piece a log score; a text is cut into the pieces with the
highest total score (Viterbi search over a double-array trie of all pieces). Spaces belong
to the pieces, so decoding is joining. Characters without a piece become byte pieces, and
so does the character that a model file uses to mark spaces, should a text contain it:
decoding gives back every text exactly.
"""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from basketrank.functions.shipping import ship_by_value

ship_by_value(__name__)

SPACE_MARK = "▁"
#: A word with the spaces before it. No piece has a space behind another character, so
#: the best segmentation of a text is that of its words.
UNIT = re.compile(rb" *[^ ]+| +")
#: Extra cost of a character without a piece, in log score below the rarest piece.
UNKNOWN_PENALTY = 10.0
#: Longer words are searched one by one.
MAX_BATCHED_BYTES = 64


def double_array(entries: dict[bytes, int]):
    """(base, check, value): from state s, byte b leads to base[s] + b if check there is s."""
    children: list[dict[int, int]] = [{}]
    ids = [-1]
    for key, number in entries.items():
        node = 0
        for byte in key:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ids.append(-1)
            node = children[node][byte]
        ids[node] = number
    base, check, value = [0], [0], [-1]
    # Where the search for a place begins, by number of followers: places before it were
    # tried for as many followers and are rarely worth another look.
    begin, waiting, leaves = [1] * 257, [(0, 0)], []
    for node, state in waiting:
        value[state] = ids[node]
        if not children[node]:
            leaves.append(state)
            continue
        steps = sorted(children[node])
        at = max(begin[len(steps)] - steps[0], 1)
        while any(at + b < len(check) and check[at + b] >= 0 for b in steps):
            at += 1
        begin[len(steps)] = at + steps[0]
        more = at + 256 - len(check)
        for column, empty in ((base, 0), (check, -1), (value, -1)):
            column += [empty] * more
        base[state] = at
        for b in steps:
            check[at + b] = state
            waiting.append((children[node][b], at + b))
    for state in leaves:  # nothing follows; the places after the last one stay empty
        base[state] = len(check)
    return tuple(np.array(x + [empty] * 256, np.int32) for x, empty in ((base, 0), (check, -1), (value, -1)))


class PieceModel:
    """Pieces with log scores; encodes and decodes UTF-8 bytes."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int]):
        """``scores`` is -inf for pieces that no text gets; ``byte_ids`` has the 256 byte pieces."""
        self.scores = np.array(scores)
        used = {p.replace(SPACE_MARK, " ").encode(): i for i, p in enumerate(pieces)
                if np.isfinite(scores[i])}
        if any(b" " in p.lstrip(b" ") for p in used):
            raise ValueError("a piece has a space behind another character")
        self.trie = double_array(used)
        self.byte_ids = byte_ids
        self.spelled = [b""] * len(pieces)
        for piece, i in used.items():
            self.spelled[i] = piece
        for byte, i in enumerate(byte_ids):
            self.spelled[i] = bytes([byte])

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Reads a sentencepiece model file with byte pieces.

        Merge-ordered models have ranks in place of log scores. Piece frequencies fall
        about as one over the rank (Zipf's law), which gives their log scores.
        """
        from sentencepiece import sentencepiece_model_pb2
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        normal = [i for i, p in enumerate(model.pieces) if p.type in (1, 4)]
        scores = np.full(len(model.pieces), -np.inf)
        if model.trainer_spec.model_type == 2:
            normal.sort(key=lambda i: -model.pieces[i].score)
            total = sum(1 / (r + 2) for r in range(len(normal)))
            scores[normal] = [-math.log((r + 2) * total) for r in range(len(normal))]
        else:
            scores[normal] = [model.pieces[i].score for i in normal]
        by_name = {p.piece: i for i, p in enumerate(model.pieces) if p.type == 6}
        return cls([p.piece for p in model.pieces], scores.tolist(),
                   [by_name[f"<0x{b:02X}>"] for b in range(256)])

    def segmenter(self):
        """A function from one word's bytes to its piece ids."""
        base, check, value = (x.tolist() for x in self.trie)
        scores, byte_ids = self.scores.tolist(), self.byte_ids
        unknown = min(s for s in scores if s > -math.inf) - UNKNOWN_PENALTY

        def segment(word: bytes) -> list[int]:
            n = len(word)
            best, back = [-math.inf] * (n + 1), [(0, -1)] * (n + 1)
            best[0] = 0.0
            for i in range(n):
                here = best[i]
                if here == -math.inf:
                    continue
                first = word[i]
                char_end = i + (1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4)
                state, j, covered = 0, i, False
                while j < n:
                    to = base[state] + word[j]
                    if check[to] != state:
                        break
                    state, j = to, j + 1
                    piece = value[to]
                    if piece >= 0:
                        covered = covered or j == char_end
                        score = here + scores[piece]
                        if score > best[j]:
                            best[j], back[j] = score, (i, piece)
                if not covered and here + unknown > best[char_end]:
                    best[char_end], back[char_end] = here + unknown, (i, -1)
            ids, j = [], n
            while j:
                i, piece = back[j]
                ids += [piece] if piece >= 0 else [byte_ids[b] for b in reversed(word[i:j])]
                j = i
            return ids[::-1]
        return segment

    def segment_all(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Piece ids of many words, as bytes of 32-bit integers; the search runs for all at once."""
        found = {}
        if any(len(w) > MAX_BATCHED_BYTES for w in words):
            segment = self.segmenter()
            found = {w: np.array(segment(w), np.int32).tobytes() for w in words
                     if len(w) > MAX_BATCHED_BYTES}
        words = sorted((w for w in words if len(w) <= MAX_BATCHED_BYTES), key=len, reverse=True)
        start = 0
        while start < len(words):
            part = words[start:start + (1 << 20) // (len(words[start]) + 1)]
            found.update(zip(part, self._segment_batch(part)))
            start += len(part)
        return found

    def _segment_batch(self, words: list[bytes]) -> list[bytes]:
        """``words`` come longest first. Row i of each table belongs to byte position i."""
        base, check, value = self.trie
        n, longest = len(words), len(words[0])
        text = np.frombuffer(b"".join(w.ljust(longest + 1, b"\0") for w in words), np.uint8)
        text = np.ascontiguousarray(text.reshape(n, longest + 1).T)
        size = np.array([len(w) for w in words])
        lead = np.arange(256)
        width = np.where(lead < 0xC0, 1, np.where(lead < 0xE0, 2, np.where(lead < 0xF0, 3, 4)))
        unknown = self.scores[np.isfinite(self.scores)].min() - UNKNOWN_PENALTY
        best = np.full((longest + 5, n), -np.inf)
        came_from = np.zeros((longest + 5, n), np.int32)
        by_piece = np.full((longest + 5, n), -1, np.int32)
        best[0] = 0
        for i in range(longest):
            every = np.flatnonzero((best[i] > -np.inf) & (size > i))
            char_end = i + width[text[i, every]]
            covered = np.zeros(n, bool)
            word, state, end = every, np.zeros(len(every), np.int32), char_end
            for j in range(i, longest):
                to = base[state] + text[j, word]
                on = (check[to] == state) & (size[word] > j)
                word, state, end = word[on], to[on], end[on]
                if not len(word):
                    break
                piece = value[state]
                hit = piece >= 0
                at, piece = word[hit], piece[hit]
                covered[at[end[hit] == j + 1]] = True
                score = best[i, at] + self.scores[piece]
                better = score > best[j + 1, at]
                at = at[better]
                best[j + 1, at], came_from[j + 1, at], by_piece[j + 1, at] = score[better], i, piece[better]
            bare = ~covered[every]
            at, end = every[bare], char_end[bare]
            better = best[i, at] + unknown > best[end, at]
            at, end = at[better], end[better]
            best[end, at], came_from[end, at], by_piece[end, at] = best[i, at] + unknown, i, -1
        rows, places, ids = [], [], []
        word, end = np.arange(n), size
        while len(word):
            start, piece = came_from[end, word], by_piece[end, word]
            whole = piece >= 0
            rows.append(word[whole])
            places.append(start[whole])
            ids.append(piece[whole])
            for b in range(4):
                cut = ~whole & (start + b < end)
                rows.append(word[cut])
                places.append(start[cut] + b)
                ids.append(np.array(self.byte_ids)[text[start[cut] + b, word[cut]]])
            word, end = word[start > 0], start[start > 0]
        rows, places, ids = map(np.concatenate, (rows, places, ids))
        order = np.lexsort((places, rows))
        packed = ids[order].astype(np.int32).tobytes()
        cuts = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=n)))).tolist()
        return [packed[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])]


def encoder(model: PieceModel, cached_words: int = 1 << 19):
    """Arrow function from texts to piece ids; null stays null, an empty text has no pieces.

    Words seen before are looked up; the table is emptied when it holds ``cached_words``.
    """
    def encode(text: pa.Array) -> pa.Array:
        seen, parts, sizes = {}, [], [0]
        for start in range(0, len(text), 256):
            split = [UNIT.findall(b" " + t.encode()) if t else ()
                     for t in text[start:start + 256].to_pylist()]
            if len(seen) > cached_words:
                seen.clear()
            seen.update(model.segment_all(list(set().union(*split).difference(seen))))
            for units in split:
                parts.append(b"".join(map(seen.__getitem__, units)))
                sizes.append(sizes[-1] + len(parts[-1]) // 4)
        ids = pa.array(np.frombuffer(b"".join(parts), np.int32))
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), ids, mask=text.is_null())
    return F.arrow_udf(encode, T.ArrayType(T.IntegerType()))


def decoder(model: PieceModel):
    """Arrow function from piece ids back to the text."""
    spelled = model.spelled

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([None if x is None else b"".join(map(spelled.__getitem__, x))[1:].decode()
                         for x in (i.values.to_numpy().tolist() if i.is_valid else None for i in ids)],
                        pa.string())
    return F.arrow_udf(decode, T.StringType())


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id, ids, n_pieces, and lossless: whether decoding gives the text back.

    One row per row of ``docs``; for a null text ids, n_pieces and lossless are null.
    """
    encoded = docs.select("doc_id", "text", encoder(model)("text").alias("ids"))
    return encoded.select("doc_id", "ids", F.when(F.col("ids").isNotNull(), F.size("ids")).alias("n_pieces"),
                          (decoder(model)("ids") == F.col("text")).alias("lossless"))


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """All documents as piece ids, each decoded again and compared with its text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_documents(docs, PieceModel.load(model_path or default_model_path()))
