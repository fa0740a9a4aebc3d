"""The rating formula on hand-made inputs: golden log, float32 rounding, order and splits."""

import math
import random

import pytest
from pyspark.sql import functions as F

from basketrank.functions.rating import scale_rating
from basketrank.operators import ratings as R
from basketrank.sources.transactions import parse_transactions

# A made-up month log: consumer 0 via an empty struct, a case variant of the
# change type, an unknown key, an input rating that must be overwritten, and
# three lines that are not usable (no consumer, product 0, no product).
GOLDEN = [
    '{"eventId":"1","baseConsumer":{"consumerId":1},"productId":10}',
    '{"eventId":"2","baseConsumer":{"consumerId":2},"productId":10}',
    '{"eventId":"3","baseConsumer":{"consumerId":1},"productId":20}',
    '{"eventId":"4","baseConsumer":{"consumerId":3,"rating":99},"productId":10}',
    '{"eventId":"5","baseConsumer":{"consumerId":2},"productId":10,'
    '"orderElementChangeType":"DELETION"}',
    '{"eventId":"6","baseConsumer":{"consumerId":4},"productId":20,'
    '"orderElementChangeType":"DELETION"}',
    '{"eventId":"7","baseConsumer":{"consumerId":1},"productId":20}',
    '{"eventId":"8","baseConsumer":{"consumerId":1},"productId":30,'
    '"orderElementChangeType":"deletion"}',
    '{"eventId":"9","baseConsumer":{"consumerId":3},"productId":20,"unknown":true}',
    '{"eventId":"10","productId":10}',
    '{"eventId":"11","baseConsumer":{"consumerId":1},"productId":0}',
    '{"eventId":"12","baseConsumer":{"consumerId":1}}',
    '{"eventId":"13","baseConsumer":{},"productId":30}',
]

# eventId -> (consumer, product, n_cp, n_c, ap, running rating, global rating)
EXPECTED = {
    "1": (1, 10, 1, 4, 0.223144, 5, 2),
    "2": (2, 10, 2, 2, 0.693147, 5, 5),
    "3": (1, 20, 2, 4, 0.405465, 5, 5),
    "4": (3, 10, 1, 2, 0.405465, 3, 3),
    "5": (2, 10, 2, 2, 0.693147, 1, 1),
    "6": (4, 20, 1, 1, 0.693147, 1, 1),
    "7": (1, 20, 2, 4, 0.405465, 5, 5),
    "8": (1, 30, 1, 4, 0.223144, 5, 2),
    "9": (3, 20, 1, 2, 0.405465, 5, 5),
    "13": (0, 30, 1, 1, 0.693147, 5, 5),
}


@pytest.fixture(scope="module")
def golden(spark):
    lines = spark.createDataFrame([("golden.log", i + 1, line) for i, line in enumerate(GOLDEN)],
                                  "file_path string, line_no bigint, line string")
    return parse_transactions(lines)


@pytest.mark.parametrize("mode,col", [("running", 5), ("global", 6)])
def test_golden_log(golden, mode, col):
    rated = R.rate_events(golden, ["file_path", "line_no"], mode)
    got = {r.eventId: (r.consumerId, r.productId, r.n_cp, r.n_c, round(r.ap, 6), r.rating)
           for r in rated.collect()}
    want = {k: (*v[:5], v[col]) for k, v in EXPECTED.items()}
    assert got == want


def test_rate_transactions_replaces_only_the_rating(golden):
    rated = R.rate_transactions(golden, ["file_path", "line_no"]).collect()
    assert len(rated) == len(EXPECTED)
    by_id = {r.eventId: r for r in rated}
    assert by_id["4"].baseConsumer.rating == 3
    assert by_id["13"].baseConsumer.consumerId == 0
    assert by_id["8"].orderElementChangeType == "deletion"


def test_float32_rounding(spark):
    ap, max_ap = math.log(19 / 71 + 1), math.log(89 / 110 + 1)
    assert math.ceil(5 * (ap / max_ap)) == 3
    df = spark.createDataFrame([(ap, max_ap, False)], "ap double, max_ap double, deleted boolean")
    out = R.with_rating(df).first()
    assert out.rating == 2


def test_product_with_only_deletions(spark):
    df = spark.createDataFrame(
        [(1, 1, 7, "DELETION"), (2, 2, 7, "DELETION"), (3, 1, 8, None)],
        "seq bigint, c int, productId bigint, orderElementChangeType string")
    tx = df.select("seq", F.struct(F.col("c").alias("consumerId")).alias("baseConsumer"),
                   "productId", "orderElementChangeType")
    for mode in ("running", "global"):
        rows = {r.seq: (r.max_ap, r.rating) for r in R.rate_events(tx, ["seq"], mode).collect()}
        assert rows[1] == (None, 1) and rows[2] == (None, 1)
        assert rows[3][1] == 5


def _sequential(rows):
    """Plain-Python running-mode rating, one pass in seq order."""
    import numpy as np
    n_c, n_cp = {}, {}
    for seq, c, p, d in rows:
        n_c[c] = n_c.get(c, 0) + 1
        n_cp[(c, p)] = n_cp.get((c, p), 0) + 1
    best, out = {}, {}
    for seq, c, p, d in sorted(rows):
        ap = math.log(n_cp[(c, p)] / n_c[c] + 1)
        if not d:
            best[p] = max(best.get(p, ap), ap)
            rp = np.float32(np.float32(ap) / np.float32(best[p]))
            out[seq] = int(math.ceil(np.float32(np.float32(5) * rp)))
        else:
            out[seq] = 1
    return out


@pytest.mark.parametrize("partitions,block_width", [(1, 1 << 22), (16, 1 << 22), (7, 5),
                                                    (3, 1)])
def test_matches_sequential_model(spark, partitions, block_width):
    rnd = random.Random(partitions * 31 + block_width)
    rows = [(s, rnd.randint(-2, 12), rnd.choice([1, 2, 3, 8589934593]), rnd.random() < 0.2)
            for s in rnd.sample(range(1, 5000), 600)]
    df = spark.createDataFrame(rows, "seq bigint, c int, productId bigint, d boolean").repartition(
        partitions)
    tx = df.select("seq", F.struct(F.col("c").alias("consumerId")).alias("baseConsumer"),
                   "productId", F.when(F.col("d"), "DELETION").alias("orderElementChangeType"))
    got = {r.seq: r.rating for r in R.rate_events(tx, ["seq"], "running", block_width).collect()}
    assert got == _sequential(rows)


def test_equal_order_values_see_each_other(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 2, 5), (1, 2, 5), (2, 1, 5)],
                               "seq bigint, c int, productId bigint")
    tx = df.select("seq", F.struct(F.col("c").alias("consumerId")).alias("baseConsumer"),
                   "productId", F.lit(None).cast("string").alias("orderElementChangeType"))
    rated = R.rate_events(tx, ["seq"], "running", block_width=1).collect()
    maxima = {r.max_ap for r in rated}
    assert maxima == {math.log(2 / 2 + 1)}


def test_scale_rating_column(spark):
    df = spark.createDataFrame([(0.5, True), (1.0, False), (0.2000001, False)],
                               "rp float, deleted boolean")
    assert [r[0] for r in df.select(scale_rating("rp", "deleted")).collect()] == [1, 5, 2]


def test_narrow_rating_joined_back_equals_whole_rows(golden):
    order = ["file_path", "line_no"]
    whole = R.rate_transactions(golden, order)
    narrow = R.rate_transactions(golden, order, unique_order=True)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, narrow.collect()))
    assert narrow.columns == golden.columns
