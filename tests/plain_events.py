"""Stored tables as plain Python rows, and the rating rule written as a loop over them."""

import math
import os

import numpy as np
import pyarrow.parquet as pq

from table_checks import data_root

LAST_WEEK = 1706140800000
CASES = ("sf0.001", "odd")


def table(scale, name):
    return pq.read_table(os.path.join(data_root(), scale, f"{name}.parquet")).to_pylist()


def valid(events):
    return [e for e in events if e["baseConsumer"] is not None and e["productId"] != 0]


def consumer(event):
    return event["baseConsumer"]["consumerId"]


def deleted(event):
    return event["orderElementChangeType"] == "DELETION"


def time_of(event):
    return (event["eventDateBlock"] or {}).get("epochMilli")


def ratings(events, overall=False):
    """The rating of each valid event, in the order of the list."""
    totals, pairs, best = {}, {}, {}
    for e in events:
        totals[consumer(e)] = totals.get(consumer(e), 0) + 1
        key = consumer(e), e["productId"]
        pairs[key] = pairs.get(key, 0) + 1
    ap = [math.log(pairs[consumer(e), e["productId"]] / totals[consumer(e)] + 1) for e in events]
    if overall:
        for e, a in zip(events, ap):
            if not deleted(e):
                best[e["productId"]] = max(best.get(e["productId"], 0), a)
    out = []
    for e, a in zip(events, ap):
        if deleted(e):
            out.append(1)
            continue
        best[e["productId"]] = max(best.get(e["productId"], 0), a)
        share = np.float32(a) / np.float32(best[e["productId"]])
        out.append(int(math.ceil(np.float32(5) * share)))
    return out


def top_sellers(events, n):
    counts = {}
    for e in events:
        if not deleted(e):
            counts[e["productId"]] = counts.get(e["productId"], 0) + 1
    return sorted(counts, key=lambda p: (-counts[p], p))[:n]
