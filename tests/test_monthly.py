"""The monthly run: stages resume after a stop and publish every document once."""

from pyspark.sql import functions as F

from basketrank.plans.log_jobs import month_lines
from basketrank.plans.monthly import run_month
from basketrank.schema import DOCUMENT_IDENTITY
from basketrank.sources.versions import newest_version
from table_checks import sf_dir


def test_resume_publishes_each_document_once(spark, scratch_dir):
    lines = month_lines(spark, sf_dir("sf0.001"))
    partial = run_month(lines, scratch_dir, stop_after="weekDay")
    assert {r.collection for r in partial.select("collection").distinct().collect()} == \
        {"userWeekDayRecommendations"}
    done = run_month(lines, scratch_dir)
    again = run_month(lines, scratch_dir)
    for docs in (done, again):
        assert docs.groupBy(*DOCUMENT_IDENTITY).count().where(F.col("count") > 1).count() == 0
        assert docs.select("collection").distinct().count() == 4
        assert docs.select("timestamp").distinct().count() == 1
    assert done.count() == again.count()
    rated = spark.read.json(f"{scratch_dir}/2401ratings/ratings")
    assert rated.count() > 0 and "seq" not in rated.columns


def test_log_lines_are_read_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        read.add(1)
        return line

    lines = spark.range(200).select(F.lit("Logs/v1/2024/01/01/a.log").alias("file_path"), F.col("id").alias("line_no"),
                                    counted(F.col("id").cast("string")).alias("line"))
    run_month(lines, scratch_dir, stop_after="concat")
    assert read.value == 200
    text = spark.read.text(newest_version(spark, f"{scratch_dir}/2401.log"))
    assert sorted(int(r.value) for r in text.collect()) == list(range(200))
