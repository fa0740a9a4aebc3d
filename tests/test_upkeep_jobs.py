"""Erased consumers and a restated month: what stays is exact, and what changes is right."""

import json

import pytest
from pyspark.sql import functions as F

from basketrank.operators.erasure import remaining_rows, write_without
from basketrank.plans import upkeep_jobs as U
from basketrank.plans.monthly import monthly_document_store_run
from basketrank.sources.documents import stored_documents, write_recommendations
from plain_events import CASES, table
from table_checks import sf_dir


def copies(rows):
    out = {}
    for r in rows:
        out[repr(r)] = out.get(repr(r), 0) + 1
    return out


@pytest.mark.parametrize("scale", CASES)
def test_erased_consumers(spark, scratch_dir, scale):
    report = {(r.store, r.part): r for r in U.erase_consumers(spark, sf_dir(scale), target=scratch_dir).collect()}
    parts = {"log_lines": "file_path", "rated_lines": "file_path", "recommendation_docs": "collection"}
    for store, part in parts.items():
        before = spark.read.parquet(f"{sf_dir(scale)}/{store}.parquet")
        after = remaining_rows(spark, f"{scratch_dir}/{store}")
        assert after.columns == before.columns
        old, new = copies(before.collect()), copies(after.collect())
        assert all(old[k] >= n for k, n in new.items())
        gone = [k for k, n in old.items() for _ in range(n - new.get(k, 0))]
        # In every one of these rows the negative id can be seen in the text.
        assert all("consumerId" in k and "-" in k for k in gone) and (gone or (scale, store) != ("odd", "log_lines"))
        assert sum(r.n_erased for (s, _), r in report.items() if s == store) == len(gone)
        assert {p: r.n_rows for (s, p), r in report.items() if s == store} == {
            r[0]: r[1] for r in before.groupBy(part).count().collect()}
    good = {}
    for r in table(scale, "rated_lines"):
        try:
            record = json.loads(r["raw"].decode("latin-1"))
        except ValueError:
            continue
        erased = record["baseConsumer"] is not None and record["baseConsumer"]["consumerId"] < 0
        n, m = good.get(r["file_path"], (0, 0))
        good[r["file_path"]] = n + 1, m + erased
    for path, (readable, erased) in good.items():
        r = report["rated_lines", path]
        assert (r.n_rows - r.n_unreadable, r.n_erased) == (readable, erased)


def test_erasing_again_and_by_a_table_of_ids(spark, scratch_dir):
    rows = spark.createDataFrame([("p", "a", 1, None), ("p", "b", 2, None), ("q", "b", 2, None), ("q", "c", None, None),
                                  ("q", "?", None, "not json")], "part string, text string, _consumer int, _reason string")
    ids = spark.createDataFrame([(2,), (2,), (None,)], "consumerId int")
    write_without(rows, "part", ids, f"{scratch_dir}/a")
    left = remaining_rows(spark, f"{scratch_dir}/a")
    assert sorted(r.text for r in left.collect()) == ["?", "a", "c"]
    again = left.withColumn("_consumer", F.when(F.col("text") == "a", 1)).withColumn("_reason", F.lit(None).cast("string"))
    write_without(again, "part", F.col("_consumer") == 2, f"{scratch_dir}/b")
    assert sorted(map(tuple, remaining_rows(spark, f"{scratch_dir}/b").collect())) == sorted(map(tuple, left.collect()))


def test_stored_documents_read_back(spark, scratch_dir):
    labels = ['say "hi"', "back\\slash", "kväll 夜 🌙", " MORNING", "line\nbreak", "{}"]
    docs = spark.createDataFrame(
        [("userTimeOfDayRecommendations", i, [(5, 1.5)], None, label, None, "2024-01-31 00:00:00.000") for i, label in enumerate(labels)],
        "collection string, consumerId int, recommendations array<struct<productId:bigint,rating:float>>, "
        "weekDay bigint, timeOfDay string, organizationId bigint, timestamp string")
    for _ in range(2):
        write_recommendations(docs, "userTimeOfDayRecommendations", scratch_dir, "json", run_id="r1")
    found = stored_documents(spark, scratch_dir, "r1").collect()
    assert sorted(r.timeOfDay for r in found) == sorted(labels)
    for r in found:
        document = json.loads(r.document)
        assert set(document) == {"consumerId", "recommendations", "timeOfDay", "timestamp"}
        assert document["timeOfDay"] == labels[r.consumerId] == r.timeOfDay


def test_month_in_the_document_store(spark):
    found = monthly_document_store_run(spark, sf_dir("sf0.001")).collect()
    tags = {"userGeneralRecommendations": None, "userWeekDayRecommendations": "weekDay",
            "userTimeOfDayRecommendations": "timeOfDay", "userOrganizationRecommendations": "organizationId"}
    assert {r.collection for r in found} == set(tags)
    assert len({(r.collection, r.weekDay, r.timeOfDay, r.organizationId, r.consumerId) for r in found}) == len(found)
    for r in found:
        document, tag = json.loads(r.document), tags[r.collection]
        assert set(document) == {"consumerId", "recommendations", "timestamp"} | ({tag} if tag else set())
        assert document["consumerId"] == r.consumerId and (tag is None or document[tag] == r[tag])
        scores = [e["rating"] for e in document["recommendations"]]
        assert scores == sorted(scores, reverse=True) and 0 < len(scores) <= 10
