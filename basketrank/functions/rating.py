"""Column expressions of the rating formula.

For each valid event of consumer ``c`` on product ``p``::

    n_c    = valid events of c (deletions and repeats counted)
    n_cp   = valid events of c on p
    ap     = ln(n_cp / n_c + 1)                     double
    max_ap = largest ap of p's non-deletion events  (running or overall)
    rp     = f32(f32(ap) / f32(max_ap))             32-bit float
    rating = 1 for a deletion, else ceil(f32(5 * rp))

All of it is built-in Spark SQL, so it stays inside whole-stage code generation.
"""

from pyspark.sql import Column, functions as F

from basketrank.schema import DELETION, MAX_RATING, MIN_RATING


def is_deletion(change_type: Column | str = "orderElementChangeType") -> Column:
    """True only for the exact text ``DELETION``; case variants and null are not deletions."""
    c = F.col(change_type) if isinstance(change_type, str) else change_type
    return c.eqNullSafe(F.lit(DELETION))


def absolute_preference(n_cp: Column | str = "n_cp", n_c: Column | str = "n_c") -> Column:
    """``ln(n_cp / n_c + 1)`` in double precision, written out rather than as log1p."""
    n_cp = F.col(n_cp) if isinstance(n_cp, str) else n_cp
    n_c = F.col(n_c) if isinstance(n_c, str) else n_c
    return F.log(n_cp.cast("double") / n_c.cast("double") + F.lit(1.0))


def relative_preference(ap: Column | str = "ap", max_ap: Column | str = "max_ap") -> Column:
    """``ap / max_ap`` with both operands and the quotient rounded to 32-bit floats."""
    ap = F.col(ap) if isinstance(ap, str) else ap
    max_ap = F.col(max_ap) if isinstance(max_ap, str) else max_ap
    return (ap.cast("float") / max_ap.cast("float")).cast("float")


def scale_rating(rp: Column | str = "rp", deleted: Column | str = "deleted",
                 max_rating: int = MAX_RATING, min_rating: int = MIN_RATING) -> Column:
    """``ceil(f32(max_rating * rp))`` as int; deletions get ``min_rating``.

    Spark widens float arithmetic to double, so every step is cast back to float;
    because double carries more than twice float's precision, the result equals
    IEEE single-precision arithmetic.
    """
    rp = F.col(rp) if isinstance(rp, str) else rp
    deleted = F.col(deleted) if isinstance(deleted, str) else deleted
    scaled = F.ceil((F.lit(float(max_rating)).cast("float") * rp).cast("float")).cast("int")
    return F.when(deleted, F.lit(min_rating)).otherwise(scaled)
