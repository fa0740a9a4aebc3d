"""Exact round trips of random order events through the parser and the rated log."""

import json
import random

from basketrank.schema import TRANSACTION_SCHEMA
from basketrank.sources.transactions import parse_transactions
from pyspark.sql import types as T

TEXT = ["", "a", "Malmö", "Kök €", 'quote " and \\ slash', "line\nbreak", "日本", None]


def _random_value(rnd, dtype):
    if isinstance(dtype, T.StructType):
        if rnd.random() < 0.1:
            return None
        return {f.name: _random_value(rnd, f.dataType) for f in dtype.fields}
    if isinstance(dtype, T.StringType):
        return rnd.choice(TEXT)
    if isinstance(dtype, T.IntegerType):
        return rnd.choice([0, 1, -7, 2 ** 31 - 1, -(2 ** 31), rnd.randint(-1000, 1000)])
    return rnd.choice([0, 8589934593, 2 ** 63 - 1, -(2 ** 63), rnd.randint(-10 ** 12, 10 ** 12)])


def _records(n=300, seed=17):
    """Made-up order events with every field drawn at random."""
    rnd = random.Random(seed)
    return [{f.name: _random_value(rnd, f.dataType) for f in TRANSACTION_SCHEMA.fields}
            for _ in range(n)]


def _as_line(rnd, record):
    """JSON text with shuffled keys, some numbers as text and some missing fields."""
    def encode(value):
        if isinstance(value, dict):
            items = list(value.items())
            rnd.shuffle(items)
            return {k: encode(v) for k, v in items if not (v == 0 and rnd.random() < 0.3)}
        if isinstance(value, int) and rnd.random() < 0.2:
            return str(value) + (".0" if rnd.random() < 0.5 else "")
        return value
    return json.dumps(encode(record), ensure_ascii=rnd.random() < 0.5)


def _normal(row):
    return tuple(tuple(v) if hasattr(v, "asDict") else v for v in row)


def test_parser_round_trip(spark):
    rnd = random.Random(5)
    records = _records()
    lines = spark.createDataFrame([("r.log", i, _as_line(rnd, r)) for i, r in
                                   enumerate(records)], "file_path string, line_no bigint, "
                                  "line string")
    parsed = parse_transactions(lines).orderBy("line_no").drop("file_path", "line_no")
    want = spark.createDataFrame(records, TRANSACTION_SCHEMA)
    assert [_normal(r) for r in parsed.collect()] == [_normal(r) for r in want.collect()]
