"""Typed order-event records from raw JSON-lines text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from basketrank.functions.json_records import parse_json_text, rejection_reason, typed_record, whole_numbers
from basketrank.schema import TRANSACTION_FIELDS


class RejectedLinesError(ValueError):
    """Raised by strict parsing when a line cannot be read as an order event."""


def _parsed(lines: DataFrame, line_col: str) -> DataFrame:
    """Input columns plus typed fields and ``_reason``, with ``from_json`` run once per line.

    The typed row is emitted through a one-element ``inline`` so that later
    filters on ``_reason`` stay above the parse instead of being pushed below it
    (which would repeat the JSON parse for every field the filter mentions).
    """
    with_struct = lines.withColumn("_parsed", parse_json_text(F.col(line_col)))
    with_struct = with_struct.withColumn("_numbers", whole_numbers(F.col("_parsed")))
    typed, bad = typed_record(F.col("_parsed"), F.col("_numbers"))
    reason = rejection_reason(F.col(line_col), F.col("_parsed"), bad)
    projected = with_struct.select(*lines.columns, *typed, reason.alias("_reason"))
    row = F.struct(*[F.col(c) for c in projected.columns])
    return projected.select(F.inline(F.array(row)))


def classify_lines(lines: DataFrame, line_col: str = "line",
                   keep: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """Every line with its typed fields and ``_reason`` (null when readable)."""
    df = _parsed(lines, line_col)
    return df.select(*keep, line_col, *TRANSACTION_FIELDS, "_reason")


def parse_transactions(lines: DataFrame, on_error: str = "drop", line_col: str = "line",
                       keep: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """Order events parsed from ``line_col``, one row per readable line.

    ``on_error``: ``"drop"`` leaves unreadable lines out (see ``quarantine``),
    ``"keep"`` keeps them with null fields and the text in ``corrupt_record``,
    ``"fail"`` raises :class:`RejectedLinesError` if any line is unreadable.
    """
    classified = classify_lines(lines, line_col, keep)
    if on_error == "keep":
        fields = [F.when(F.col("_reason").isNull(), F.col(c)).alias(c) for c in TRANSACTION_FIELDS]
        return classified.select(*keep, *fields,
                                 F.when(F.col("_reason").isNotNull(), F.col(line_col))
                                 .alias("corrupt_record"))
    if on_error == "fail":
        first = classified.where(F.col("_reason").isNotNull()).select(*keep, "_reason").take(1)
        if first:
            raise RejectedLinesError(f"unreadable line: {first[0].asDict()}")
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop', 'keep' or 'fail', not {on_error!r}")
    return classified.where(F.col("_reason").isNull()).select(*keep, *TRANSACTION_FIELDS)


def quarantine(lines: DataFrame, line_col: str = "line",
               keep: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """The unreadable lines with their text and a short ``reason``."""
    return (classify_lines(lines, line_col, keep).where(F.col("_reason").isNotNull())
            .select(*keep, F.col(line_col), F.col("_reason").alias("reason")))
