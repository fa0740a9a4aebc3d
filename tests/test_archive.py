"""The event archive: the same rows in whatever order files land, and however runs stop."""

import datetime
import json
import os
import random

import pytest

from basketrank.plans.log_jobs import build_event_archive
from basketrank.sources.archive import COLUMNS, add_to_archive, read_archive
from basketrank.sources.logs import strip_cr
from basketrank.sources.transactions import parse_transactions
from plain_events import CASES
from table_checks import sf_dir


def expected_rows(rows):
    """The first row per event id, and all without one; rows are dictionaries."""
    kept, seen = [], set()
    for r in sorted(rows, key=lambda r: (r["file_path"].encode(), r["line_no"])):
        if not r["eventId"] or r["eventId"] not in seen:
            seen.add(r["eventId"])
            at = (r["eventDateBlock"] or {}).get("epochMilli")
            day = (datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=at + 3_600_000)).date() if at else None
            kept.append({"day": day, **r})
    return sorted((tuple(repr(r[c]) for c in COLUMNS) for r in kept))


def plain(archive):
    rows = [r.asDict(recursive=True) for r in archive.collect()]
    return sorted(tuple(repr(r[c]) for c in COLUMNS) for r in rows)


@pytest.mark.parametrize("scale", CASES)
def test_archive_of_all_months(spark, scale):
    lines = spark.read.parquet(f"{sf_dir(scale)}/log_lines.parquet").where(r"NOT file_path RLIKE '(^|/)[_.]'")
    events = parse_transactions(lines.withColumn("line", strip_cr("line")))
    assert plain(build_event_archive(spark, sf_dir(scale))) == expected_rows([r.asDict(recursive=True) for r in events.collect()])


def test_order_of_landing_and_stopped_runs_do_not_matter(spark, scratch_dir):
    rng, lines = random.Random(6), []
    for file in range(8):  # made-up files that repeat each other's events, some on another day
        for number in range(1, 12):
            event = {"eventId": rng.choice(["", None, *map(str, range(25))]), "productId": file * 100 + number}
            if rng.random() < 0.8:
                event["eventDateBlock"] = {"epochMilli": rng.choice([0, 1704063599999, 1704063600000, 1704150000000])}
            lines.append((f"Logs/v1/2024/01/{file}.log", number, json.dumps(event) if rng.random() < 0.95 else "{cut"))
    frame = spark.createDataFrame(lines, "file_path string, line_no bigint, line string")
    expected = expected_rows([r.asDict(recursive=True) for r in parse_transactions(frame).collect()])
    for attempt, order in enumerate(([range(8)], [[7, 6], [5, 3], [0, 1, 2, 4]])):
        root, landed = f"{scratch_dir}/{attempt}", []
        assert read_archive(spark, root) is None
        for wave in order:
            landed += [f"Logs/v1/2024/01/{i}.log" for i in wave]
            here = frame.where(frame.file_path.isin(landed))
            assert add_to_archive(here, root)
            assert not add_to_archive(here, root)
            # What a run leaves that stops before its commit: its files do not count as taken.
            frame.select("file_path").distinct().write.parquet(f"{root}/files/run={50 + len(landed)}")
            os.makedirs(f"{root}/events/run={50 + len(landed)}/day=2024-01-01")
        assert plain(read_archive(spark, root)) == expected
