"""Document, report and log jobs against the reference SQL over the stored tables."""

import json

import numpy as np
import pytest

from basketrank.plans import document_jobs as D
from basketrank.plans import log_jobs as L
from basketrank.plans import report_jobs as P
from table_checks import duck_rows, rows_of, sf_dir

CASES = [
    (D.tag_recommendations, D.TAG_RECOMMENDATIONS_SQL),
    (D.latest_recommendations, D.LATEST_RECOMMENDATIONS_SQL),
    (D.upsert_latest_recommendations, D.LATEST_RECOMMENDATIONS_SQL),
    (D.dedupe_published_documents, D.DEDUPE_PUBLISHED_DOCUMENTS_SQL),
    (D.consumers_without_recommendations, D.CONSUMERS_WITHOUT_RECOMMENDATIONS_SQL),
    (D.product_recommendation_frequency, D.PRODUCT_RECOMMENDATION_FREQUENCY_SQL),
    (D.recommended_already_bought, D.RECOMMENDED_ALREADY_BOUGHT_SQL),
    (D.generation_inventory, D.GENERATION_INVENTORY_SQL),
    (D.recommendation_churn, D.RECOMMENDATION_CHURN_SQL),
    (P.run_summary, P.RUN_SUMMARY_SQL),
    (P.segment_profile, P.SEGMENT_PROFILE_SQL),
    (P.document_count_forecast, P.DOCUMENT_COUNT_FORECAST_SQL),
    (P.segment_model_size, P.SEGMENT_MODEL_SIZE_SQL),
    (P.deletion_rate_by_product, P.DELETION_RATE_BY_PRODUCT_SQL),
    (P.product_event_skew, P.PRODUCT_EVENT_SKEW_SQL),
    (P.duplicate_event_report, P.DUPLICATE_EVENT_REPORT_SQL),
    (P.segment_label_audit, P.SEGMENT_LABEL_AUDIT_SQL),
    (P.pair_repeat_profile, P.PAIR_REPEAT_PROFILE_SQL),
    (P.consumer_segment_coverage, P.CONSUMER_SEGMENT_COVERAGE_SQL),
    (P.approx_hot_products, P.APPROX_HOT_PRODUCTS_SQL),
    (L.scan_month_logs, L.SCAN_MONTH_LOGS_SQL),
    (L.concat_month_logs, L.CONCAT_MONTH_LOGS_SQL),
    (L.rated_log_dedupe, L.RATED_LOG_DEDUPE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    folder = sf_dir(scale)
    assert rows_of(job(spark, folder)) == duck_rows(sql, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_render_round_trip(spark, scale):
    folder = sf_dir(scale)
    docs = D.to_documents(spark, folder).collect()
    stored = spark.read.parquet(f"{folder}/recommendation_docs.parquet").collect()
    assert len(docs) == len(stored)
    for doc, row in zip(docs, stored):
        parsed = json.loads(doc.doc)
        assert doc.collection == row.collection
        assert list(parsed)[:2] == ["consumerId", "recommendations"]
        assert list(parsed)[-1] == "timestamp" and parsed["timestamp"] == row.timestamp
        assert parsed["consumerId"] == row.consumerId
        for entry, want in zip(parsed["recommendations"], row.recommendations):
            assert entry["productId"] == want.productId
            assert np.float32(entry["rating"]) == np.float32(want.rating)
        texts = [t for t in doc.doc.split('"rating":')[1:]]
        for text, want in zip(texts, row.recommendations):
            number = text.split("}")[0]
            shortest = np.format_float_positional(np.float32(want.rating), unique=True)
            assert len(number.lstrip("-")) <= len(shortest.lstrip("-")) + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, scale):
    folder = sf_dir(scale)
    exact = {(r.family, r.value): r.n_consumers
             for r in P.segment_profile(spark, folder).collect()}
    est = {(r.family, r.value): r.n_consumers_est
           for r in P.approx_distinct_consumers_per_segment(spark, folder).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert est[key] == n if n < 100 else abs(est[key] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    from basketrank.operators.ratings import rate_events
    from basketrank.sources.tables import read_table
    folder = sf_dir("sf0.01")
    scored = rate_events(read_table(spark, folder, "order_events")).select("ap", "rp").collect()
    values = {"ap": sorted(r.ap for r in scored),
              "rp": sorted(float(r.rp) for r in scored if r.rp is not None)}
    for r in P.approx_preference_quantiles(spark, folder).collect():
        data = values[r.measure]
        n = len(data)
        lo = sum(1 for v in data if v < r.value)
        hi = sum(1 for v in data if v <= r.value)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_generation_inventory_and_churn(spark):
    folder = sf_dir("odd")
    runs = D.generation_inventory(spark, folder).collect()
    starts = sorted({r.run_start for r in runs})
    assert len(starts) == 3
    total = sum(r.n_documents for r in runs)
    assert total == spark.read.parquet(f"{folder}/recommendation_docs.parquet").count()
    churn = D.recommendation_churn(spark, folder).collect()
    assert churn and all(r.prev_timestamp < r.timestamp or len(r.prev_timestamp) !=
                         len(r.timestamp) for r in churn)
    assert all(0.0 <= r.jaccard <= 1.0 for r in churn if r.jaccard is not None)


def test_list_audit_flags(spark):
    from basketrank.operators.documents import audit_lists
    # Made-up stored documents, each broken in one way.
    rows = [
        ("userGeneralRecommendations", 1, [(1, 3.0), (2, 2.0)], None, None, None, "t"),
        ("userGeneralRecommendations", 2, [], None, None, None, "t"),
        ("userGeneralRecommendations", 3, [(1, 3.0), (1, 2.0)], None, None, None, "t"),
        ("userGeneralRecommendations", 4, [(1, 1.0), (2, 2.0)], None, None, None, "t"),
        ("userGeneralRecommendations", 5, [(1, None)], None, None, None, "t"),
        ("userWeekDayRecommendations", 6, [(1, 1.0)], None, "NIGHT", None, "t"),
        ("userOrganizationRecommendations", 7, [(i, 1.0) for i in range(11)], None, None, 3,
         "t"),
    ]
    df = spark.createDataFrame(rows, "collection string, consumerId int, recommendations "
                               "array<struct<productId:bigint,rating:float>>, weekDay bigint, "
                               "timeOfDay string, organizationId bigint, timestamp string")
    got = {r.consumerId: {k for k in ("too_long", "empty", "repeated_product", "unsorted",
                                      "null_entry", "wrong_tag") if r[k]}
           for r in audit_lists(df).collect()}
    assert got == {2: {"empty"}, 3: {"repeated_product"}, 4: {"unsorted"},
                   5: {"null_entry"}, 6: {"wrong_tag"}, 7: {"too_long"}}


def test_document_time_reads_short_fractions_and_tolerates_bad_text(spark):
    import datetime as dt
    from basketrank.functions.timestamps import document_time
    df = spark.createDataFrame([("2024-01-02 03:00:44.5",), ("2024-01-02 03:00:44.45",),
                                ("2024-01-02 03:00:44",), ("garbage",), ("2024-13-02 03:00:00",)],
                               "timestamp string")
    got = [r[0] for r in df.select(document_time()).collect()]
    base = dt.datetime(2024, 1, 2, 3, 0, 44)
    assert got == [base.replace(microsecond=500000), base.replace(microsecond=450000), base,
                   None, None]


def test_late_events_and_file_inventory_by_brute_force(spark):
    import re
    from basketrank.sources.transactions import parse_transactions, quarantine
    folder = sf_dir("sf0.01")
    rows = spark.read.parquet(f"{folder}/log_lines.parquet").collect()
    hidden = re.compile(r"(^|/)[_.]")
    month = [(r.file_path, r.line_no, re.sub("\r$", "", r.line)) for r in rows
             if r.file_path.startswith("Logs/v1/2024/01/") and not hidden.search(r.file_path)]
    lines = spark.createDataFrame(month, "file_path string, line_no bigint, line string")
    parsed = parse_transactions(lines).collect()
    want_late = sorted((r.file_path, r.line_no) for r in parsed if r.eventDateBlock is not None
                       and (r.eventDateBlock.year, r.eventDateBlock.month) != (2024, 1))
    got_late = sorted((r.file_path, r.line_no) for r in L.late_event_report(spark, folder).collect())
    assert got_late == want_late and got_late
    everything = spark.createDataFrame(
        [(r.file_path, r.line_no, re.sub("\r$", "", r.line)) for r in rows],
        "file_path string, line_no bigint, line string")
    rejected = {}
    for r in quarantine(everything).collect():
        rejected[r.file_path] = rejected.get(r.file_path, 0) + 1
    want = {}
    for r in rows:
        text = re.sub("\r$", "", r.line)
        n, blank = want.get(r.file_path, (0, 0))
        want[r.file_path] = (n + 1, blank + (text == ""))
    got = {r.file_path: r for r in L.log_file_inventory(spark, folder).collect()}
    assert set(got) == set(want)
    for path, (n, blank) in want.items():
        m = re.match(r"^Logs/v1/\d\d(\d\d)/(\d\d)/", path)
        assert (got[path].n_lines, got[path].n_blank) == (n, blank)
        assert got[path].n_rejected == rejected.get(path, 0)
        assert got[path].selected == (path.startswith("Logs/v1/2024/01/")
                                      and not hidden.search(path))
        assert got[path].month == (m.group(1) + m.group(2) if m else None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rated_log_validation_by_brute_force(spark, scale):
    folder = sf_dir(scale)
    rows = spark.read.parquet(f"{folder}/rated_lines.parquet").collect()
    want = {}
    for r in rows:
        n, bad, bad_rating, no_product = want.get(r.file_path, (0, 0, 0, 0))
        try:
            obj = json.loads(bytes(r.raw).decode("latin-1"))
            ok = isinstance(obj, dict)
        except ValueError:
            ok = False
        if ok:
            consumer = obj.get("baseConsumer")
            rating = (consumer or {}).get("rating") or 0
            bad_rating += consumer is None or not 1 <= rating <= 5
            no_product += (obj.get("productId") or 0) == 0
        want[r.file_path] = (n + 1, bad + (not ok), bad_rating, no_product)
    copies = {}
    for r in rows:
        copies[(r.file_path, bytes(r.raw))] = copies.get((r.file_path, bytes(r.raw)), 0) + 1
    got = {r.file_path: r for r in L.rated_log_validation(spark, folder).collect()}
    assert set(got) == set(want)
    for path, (n, bad, bad_rating, no_product) in want.items():
        repeats = n - sum(1 for (p, _) in copies if p == path)
        assert (got[path].n_lines, got[path].n_unreadable, got[path].n_repeats,
                got[path].n_bad_rating, got[path].n_no_product) == \
            (n, bad, repeats, bad_rating, no_product)
