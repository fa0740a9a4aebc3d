"""Run timestamps of published documents.

Documents carry a string time ``yyyy-MM-dd HH:mm:ss.f`` whose fraction has one to
three digits. It is compared as a local date-time (``timestamp_ntz``), so the
session time zone plays no part.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

RUN_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def format_run_ts(run_ts: _dt.datetime | str | None = None) -> str:
    """One timestamp string for a whole run, with exactly three fraction digits."""
    if run_ts is None:
        run_ts = _dt.datetime.now()
    if isinstance(run_ts, str):
        run_ts = _dt.datetime.fromisoformat(run_ts)
    return run_ts.strftime("%Y-%m-%d %H:%M:%S.") + f"{run_ts.microsecond // 1000:03d}"


DOCUMENT_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(\.\d{1,3})?)$"


def document_time(col: Column | str = "timestamp") -> Column:
    """The stored timestamp text as ``timestamp_ntz`` ('...:44.5' is later than '...:44.45').

    Built from the text's fields, so the session time zone plays no part. Text
    not of the form ``yyyy-MM-dd HH:mm:ss[.f]``, or with out-of-range fields,
    gives null instead of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    part = [F.regexp_extract(c, DOCUMENT_TIME_PATTERN, i) for i in range(1, 7)]
    stamp = F.try_make_timestamp_ntz(*[p.cast("int") for p in part[:5]],
                                     part[5].cast("decimal(16,6)"))
    return F.when(c.rlike(DOCUMENT_TIME_PATTERN), stamp)
