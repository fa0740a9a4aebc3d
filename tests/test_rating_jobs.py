"""Rating jobs against the reference SQL over the stored order events."""

import pytest

from basketrank.plans import rating_jobs as J
from table_checks import duck_rows, rows_of, sf_dir

CASES = [
    (J.valid_transactions, J.VALID_EVENTS_SQL),
    (J.consumer_totals, J.CONSUMER_TOTALS_SQL),
    (J.consumer_product_counts, J.CONSUMER_PRODUCT_COUNTS_SQL),
    (J.attach_counts, J.ATTACH_COUNTS_SQL),
    (J.absolute_preference, J.ABSOLUTE_PREFERENCE_SQL),
    (J.product_max_preference_running, J.MAX_PREFERENCE_RUNNING_SQL),
    (J.product_max_preference_global, J.MAX_PREFERENCE_GLOBAL_SQL),
    (J.scale_rating, J.SCALE_RATING_SQL),
    (J.apply_rating, J.APPLY_RATING_SQL),
    (J.rate_order_events_global, J.RATED_ORDER_EVENTS_GLOBAL_SQL),
    (J.project_interactions, J.PROJECT_INTERACTIONS_SQL),
    (J.segment_slice, J.SEGMENT_SLICE_SQL),
    (J.distinct_segments, J.DISTINCT_SEGMENTS_SQL),
    (J.rating_histogram, J.RATING_HISTOGRAM_SQL),
    (J.rating_mode_differences, J.RATING_MODE_DIFFERENCES_SQL),
    (J.consumer_rating_profile, J.CONSUMER_RATING_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    folder = sf_dir(scale)
    assert rows_of(job(spark, folder)) == duck_rows(sql, folder)


def test_rate_order_events_writes_log(spark, scratch_dir):
    folder = sf_dir("sf0.01")
    got = J.rate_order_events(spark, folder, log_path=scratch_dir)
    assert rows_of(got) == duck_rows(J.RATED_ORDER_EVENTS_SQL, folder)
    log = spark.read.json(f"{scratch_dir}/ratings.log")
    assert log.count() == got.count()
    assert "seq" not in log.columns
