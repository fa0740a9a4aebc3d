"""JSON text pieces built from columns, without Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_MAX_FLOAT_DIGITS = 9


def float_text(x: Column) -> Column:
    """The shortest decimal text that reads back to the same 32-bit float.

    Candidates with 1..9 significant digits are tried in order and the first one
    that rounds back to ``x`` wins; it is written positionally (``4.25``, ``3.0``)
    for magnitudes between 1e-7 and 1e16, otherwise in exponent form.
    """
    as_double = x.cast("double")
    chosen = None
    for digits in range(_MAX_FLOAT_DIGITS, 0, -1):
        candidate = F.format_string(f"%.{digits - 1}e", as_double)
        fits = candidate.cast("float") == x
        chosen = candidate if chosen is None else F.when(fits, candidate).otherwise(chosen)
    magnitude = F.abs(as_double)
    positional = F.regexp_replace(
        F.regexp_replace(chosen.cast("decimal(38,18)").cast("string"), r"0+$", ""),
        r"\.$", ".0")
    plain = F.when((magnitude >= F.lit(1e-7)) & (magnitude < F.lit(1e16)), positional)
    return (F.when(x.isNull(), F.lit(None))
            .when(F.isnan(x), F.lit("NaN"))
            .when(as_double == 0, F.when(F.signum(as_double) < 0, "-0.0").otherwise("0.0"))
            .otherwise(F.coalesce(plain, chosen)))


def json_field(name: str) -> Column:
    """``"name":<value>`` with the value JSON-encoded by Spark (strings escaped)."""
    text = F.to_json(F.struct(F.col(name)))
    return F.substring(text, F.lit(2), F.length(text) - 2)
