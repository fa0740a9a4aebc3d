"""Lenient JSON parsing of order-event lines and the reasons lines are set aside."""

import re

import pytest

from basketrank.sources.transactions import (RejectedLinesError, classify_lines, parse_transactions,
                                             quarantine)

# Made-up log lines, one per input form the parser must accept or reject.
ACCEPTED = {
    "plain": ('{"eventId":"a","orderId":7,"productId":5}', {"eventId": "a", "orderId": 7}),
    "int as text": ('{"orderId":"7"}', {"orderId": 7}),
    "int as fractional text": ('{"orderId":"7.0"}', {"orderId": 7}),
    "unquoted keys and comments": ("{eventId:'b', /* note */ \"orderId\":7}",
                                   {"eventId": "b", "orderId": 7}),
    "number in a text field": ('{"eventId":12}', {"eventId": "12"}),
    "boolean in a text field": ('{"eventId":true}', {"eventId": "true"}),
    "object in a text field": ('{"eventId":{"x": 1, "y": [1, 2]}}',
                               {"eventId": '{"x":1,"y":[1,2]}'}),
    "missing numbers are 0": ('{"eventId":"a"}', {"orderId": 0, "productId": 0, "price": 0}),
    "null numbers are 0": ('{"orderId":null}', {"orderId": 0}),
    "null struct stays null": ('{"baseConsumer":null}', {"baseConsumer": None}),
    "empty struct is consumer 0": ('{"baseConsumer":{}}', {"baseConsumer": (0, None, None,
                                                                            None, 0)}),
    "wrong-case key ignored": ('{"EventId":"a"}', {"eventId": None}),
    "duplicate key, last wins": ('{"eventId":"a","eventId":"b"}', {"eventId": "b"}),
    "text after the object": ('{"eventId":"a"} trailing', {"eventId": "a"}),
    "unknown key": ('{"eventId":"a","other":1}', {"eventId": "a"}),
    "64-bit product": ('{"productId":8589934593}', {"productId": 8589934593}),
    "non-ASCII text": ('{"storeName":"Malmö Kök"}', {"storeName": "Malmö Kök"}),
}

REJECTED = {
    "blank": ("", "blank"),
    "spaces": ("   ", "blank"),
    "null": ("null", "null"),
    "truncated": ('{"eventId":"a"', "malformed json"),
    "array": ('[{"eventId":"a"}]', "array"),
    "scalar for a struct": ('{"baseConsumer":5}', "malformed json"),
    "fractional integer": ('{"orderId":7.5}', "bad integer"),
    "out of range integer": ('{"orderId":3000000000}', "bad integer"),
    "out of range long": ('{"productId":99999999999999999999}', "bad integer"),
    "boolean in a number": ('{"orderId":true}', "bad integer"),
    "key=value text": ("eventId=a;orderId=7", "not json"),
    "bare string": ('"text"', "not json"),
}


def _lines(spark, items):
    return spark.createDataFrame([("f.log", i + 1, line) for i, line in enumerate(items)],
                                 "file_path string, line_no bigint, line string")


def _row_value(row, key):
    value = row[key]
    return tuple(value) if hasattr(value, "asDict") else value


@pytest.mark.parametrize("name", list(ACCEPTED))
def test_accepted_forms(spark, name):
    line, expected = ACCEPTED[name]
    rows = parse_transactions(_lines(spark, [line])).collect()
    assert len(rows) == 1
    for key, value in expected.items():
        assert _row_value(rows[0], key) == value


@pytest.mark.parametrize("name", list(REJECTED))
def test_rejected_forms(spark, name):
    line, reason = REJECTED[name]
    lines = _lines(spark, [line])
    assert parse_transactions(lines).count() == 0
    bad = quarantine(lines).collect()
    assert [(b.line, b.reason) for b in bad] == [(line, reason)]


def test_keep_mode_marks_rejected_lines(spark):
    lines = _lines(spark, ['{"eventId":"a"}', "null"])
    rows = sorted(parse_transactions(lines, on_error="keep").collect(), key=lambda r: r.line_no)
    assert rows[0].eventId == "a" and rows[0].corrupt_record is None
    assert rows[1].eventId is None and rows[1].orderId is None and rows[1].corrupt_record == "null"


def test_fail_mode_raises(spark):
    with pytest.raises(RejectedLinesError):
        parse_transactions(_lines(spark, ['{"eventId":"a"}', "[1]"]), on_error="fail")
    assert parse_transactions(_lines(spark, ['{"eventId":"a"}']), on_error="fail").count() == 1


def test_generated_parsing_code_is_short_enough_for_the_jvm_to_compile(spark, capsys):
    lines = spark.range(1).selectExpr("'a' AS file_path", "id AS line_no", "string(id) AS line")
    classify_lines(lines).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000  # longer methods are interpreted on every line


def test_every_spelling_of_a_whole_number(spark):
    good = {"7": 7, '"7"': 7, "7.0": 7, '" 7 "': 7, '"+7"': 7, '"007"': 7, "7e2": 700, "-7": -7, '"-0"': 0,
            "2147483647": 2147483647, "-2147483648": -2147483648, "null": 0}
    bad = ["7.5", "2147483648", "-2147483649", '""', '"x"', "true", "1e30"]
    lines = _lines(spark, [f'{{"orderId":{text}}}' for text in [*good, *bad]])  # made up for the test
    found = classify_lines(lines).orderBy("line_no").collect()
    assert [(r.orderId, r._reason) for r in found[:len(good)]] == [(n, None) for n in good.values()]
    assert [r._reason for r in found[len(good):]] == ["bad integer"] * len(bad)
