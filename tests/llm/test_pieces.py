"""Piece encoding: exact round trip, and segmentations against a search over all cuts."""

import os
import random
from functools import cache

import numpy as np
import pytest

from basketrank.llm.pieces import PieceModel, default_model_path, double_array, encode_documents

TEXTS = [None, "", " ", "  two  spaces ", "plain words here", "naïve café 東京 😀", "a▁b", "tab\tand\nline\0", "x" * 30000,
         "again again again"]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(default_model_path())


def test_round_trip(spark, model):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, ids int")
    rows = {r.doc_id: r for r in encode_documents(docs, model).collect()}
    assert rows[0].ids is None and rows[1].ids == []
    assert all(r.lossless for i, r in rows.items() if i)
    assert encode_documents(docs.limit(0), model).collect() == []
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    assert encode_documents(spark.read.parquet(path), model).where("NOT lossless").count() == 0


def test_best_of_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "▁ab", "ba", "bab", "é"]
    scores = [-2.0, -3.0, -3.1, -3.5, -3.3, -5.1, -3.9, -4.2, -4.0]
    model = PieceModel(pieces + [f"<{b}>" for b in range(256)], scores + [-float("inf")] * 256,
                       list(range(len(pieces), len(pieces) + 256)))
    known = {p.replace("▁", " "): s for p, s in zip(pieces, scores)}

    @cache
    def best(text):
        if not text:
            return 0.0
        cuts = [known[text[:n]] + best(text[n:]) for n in range(1, 4) if text[:n] in known]
        return max(cuts + ([min(scores) - 10 + best(text[1:])] if text[0] not in known else []))

    words = [" " + "".join(w) for w in np.random.default_rng(2).choice(list("abé") + ["xy"], (300, 7))]
    packed = model.segment_all([w.encode() for w in words] + [b" " + b"ab" * 60])
    single = model.segmenter()
    for word, ids in packed.items():
        assert np.frombuffer(ids, np.int32).tolist() == single(word)
    for word in words:
        ids = single(word.encode())
        assert b"".join(model.spelled[i] for i in ids) == word.encode()
        unknown = sum(c not in known for c in word)
        assert sum(scores[i] for i in ids if i < len(scores)) + unknown * (min(scores) - 10) == pytest.approx(best(word))


def test_double_array_holds_pieces_of_any_bytes():
    rng = random.Random(3)
    entries = {bytes(rng.choices(range(33, 256), k=rng.randint(1, 4))): i for i in range(5000)}
    base, check, value = double_array(entries)
    for key, number in entries.items():
        state = 0
        for byte in key:
            to = base[state] + byte
            assert check[to] == state
            state = to
        assert value[state] == number


def test_a_model_file_with_log_scores_gives_the_ids_of_sentencepiece(scratch_dir):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
    rng, file = random.Random(5), sentencepiece_model_pb2.ModelProto()
    file.trainer_spec.model_type, file.trainer_spec.byte_fallback = 1, True
    file.normalizer_spec.name, file.normalizer_spec.remove_extra_whitespaces = "identity", False
    names = [("<unk>", 2), ("<s>", 3), ("</s>", 3), *((f"<0x{b:02X}>", 6) for b in range(256)), ("▁", 1)]
    names += [(x, 1) for x in "abcdeé"]
    names += [(x, 1) for x in sorted({rng.choice(["", "▁"]) + "".join(rng.choices("abcdeé", k=rng.randint(2, 5)))
                                      for _ in range(400)})]
    for name, kind in names:
        # Such fractions add up exactly in 32 and in 64 bits, so both sides see the same totals.
        file.pieces.add(piece=name, type=kind, score=-rng.randrange(3 << 12, 12 << 12) / (1 << 12) if kind == 1 else 0)
    path = os.path.join(scratch_dir, "own.model")
    with open(path, "wb") as out:
        out.write(file.SerializeToString())
    library, own = SentencePieceProcessor(model_file=path), PieceModel.load(path)
    for _ in range(500):
        word = "".join(rng.choices("abcdeé東", [9, 9, 9, 9, 9, 3, 1], k=rng.randint(1, 30)))
        [ids] = own.segment_all([b" " + word.encode()]).values()
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(word), word
