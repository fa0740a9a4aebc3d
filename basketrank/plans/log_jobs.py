"""Jobs over the raw month log, stored as ``log_lines`` rows (file_path, line_no, line)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketrank.operators import ratings as R
from basketrank.schema import TRANSACTION_FIELDS
from basketrank.session import materialize, work_dir
from basketrank.sources import logs as L
from basketrank.sources.archive import add_to_archive, read_archive
from basketrank.sources.rated_log import (classify_rated_lines, decode_lines,
                                          parse_rated_lines, write_rated_log)
from basketrank.sources.tables import read_table
from basketrank.sources.transactions import classify_lines, parse_transactions, quarantine
from basketrank.sources.versions import next_version

log = logging.getLogger(__name__)
MONTH = "2401"
LINE_ORDER = ["file_path", "line_no"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def month_lines(spark: SparkSession, folder: str, yymm: str = MONTH) -> DataFrame:
    """The month's selected lines; raises when the month folder holds no file."""
    lines = L.select_month_lines(_lines(spark, folder), yymm)
    if lines.isEmpty():
        raise L.MissingMonthError(f"no log files for month {yymm}")
    return lines


def scan_month_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of month 2401, hidden files and other months left out."""
    return month_lines(spark, folder)


def concat_month_logs(spark: SparkSession, folder: str, single_file: bool = False
                      ) -> DataFrame:
    """Writes the month log ``2401.log`` and returns its lines with their positions."""
    path = f"{work_dir(spark, 'month-log')}/{MONTH}.log"
    L.compact_month_logs(month_lines(spark, folder), path, single_file)
    return L.month_log_positions(spark, path)


def parse_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order events of month 2401; unreadable lines go to a quarantine table."""
    lines = month_lines(spark, folder)
    quarantine(lines).write.parquet(f"{work_dir(spark, 'quarantine')}/{MONTH}")
    return parse_transactions(lines, on_error="drop")


def parse_transactions_keep(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of month 2401; unreadable ones carry only ``corrupt_record``."""
    return parse_transactions(month_lines(spark, folder), on_error="keep")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable lines of month 2401 with a short reason."""
    return quarantine(month_lines(spark, folder))


def rate_parsed(parsed: DataFrame, mode: str = "running") -> DataFrame:
    """Rated events of a parsed month log, in (file_path, line_no) order."""
    return R.rate_transactions(parsed, LINE_ORDER, mode, unique_order=True)


def parse_and_rate(lines: DataFrame, out: str, mode: str = "running") -> DataFrame:
    """The parse stage: quarantine, parse, drop unusable, rate and write ``ratings`` log.

    Writes new versions of ``<out>/quarantine`` and ``<out>/ratings`` (JSON lines, nulls
    written, UTF-8) and logs rows read, rejected, dropped and rated.
    """
    classified = materialize(classify_lines(lines))
    classified.where(F.col("_reason").isNotNull()).select(
        *LINE_ORDER, "line", F.col("_reason").alias("reason")).write.parquet(
        next_version(lines.sparkSession, f"{out}/quarantine"))
    parsed = classified.where(F.col("_reason").isNull()).select(*LINE_ORDER, *TRANSACTION_FIELDS)
    rated = materialize(rate_parsed(parsed, mode))
    write_rated_log(rated, f"{out}/ratings")
    counts = classified.agg(F.count(F.lit(1)).alias("read"),
                            F.count("_reason").alias("rejected")).first()
    n_rated = rated.count()
    log.info("read %d, rejected %d, dropped %d, rated %d", counts.read, counts.rejected,
             counts.read - counts.rejected - n_rated, n_rated)
    return rated


def parse_and_rate_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month 2401 parsed, rated and written as the rated log ``2401ratings``."""
    return parse_and_rate(month_lines(spark, folder), f"{work_dir(spark, 'parse')}/{MONTH}")


def build_event_archive(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """All months' logs in one history table, each event once and under its own day.

    The months are added one after another, as they would land. Hidden files are skipped.
    """
    root = root or work_dir(spark, "archive")
    lines = _lines(spark, folder).where(~F.col("file_path").rlike(L.HIDDEN_PATH)).select(
        *LINE_ORDER, L.strip_cr("line").alias("line"))
    month = F.coalesce(L.month_of_path(), F.lit(""))
    for row in lines.select(month.alias("month")).distinct().orderBy("month").collect():
        add_to_archive(lines.where(month == row.month), root)
    archive = read_archive(spark, root)
    if archive is None:
        raise L.MissingMonthError("no log files")
    return archive


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines of the January tree whose own date lies in another month."""
    parsed = parse_transactions(month_lines(spark, folder), on_error="drop")
    year, month = int("20" + MONTH[:2]), int(MONTH[2:])
    return parsed.where(F.col("eventDateBlock").isNotNull() & ~(
        (F.col("eventDateBlock.year") == year) & (F.col("eventDateBlock.month") == month))
    ).select(*LINE_ORDER, "eventId", "eventDateBlock.year", "eventDateBlock.month",
             "eventDateBlock.epochMilli")


def log_file_inventory(spark: SparkSession, folder: str, yymm: str = MONTH) -> DataFrame:
    """Per file of the whole tree: lines, blank and unreadable lines, month, and selection."""
    lines = _lines(spark, folder).select("file_path", "line_no",
                                         L.strip_cr("line").alias("line"))
    classified = classify_lines(lines)
    return classified.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("line") == "", 1)).alias("n_blank"),
        F.count("_reason").alias("n_rejected")).select(
        "file_path", "n_lines", "n_blank", "n_rejected",
        L.is_selected(yymm).alias("selected"), L.month_of_path().alias("month"))


def _rated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return decode_lines(read_table(spark, folder, "rated_lines"))


def read_rated_log(spark: SparkSession, folder: str, view: str = "rated_events") -> DataFrame:
    """The older ISO-8859-1 rated log as typed rated events, exposed to SQL as ``view``."""
    lines = _rated_lines(spark, folder)
    classified = classify_rated_lines(lines)
    unreadable = classified.where(F.col("_reason").isNotNull())
    aside = f"{work_dir(spark, 'rated-log-quarantine')}/lines"
    unreadable.select("file_path", "line", F.col("_reason").alias("reason")).write.parquet(aside)
    log.info("%d unreadable rated-log lines set aside in %s", spark.read.parquet(aside).count(), aside)
    rated = classified.where(F.col("_reason").isNull()).select("file_path", *TRANSACTION_FIELDS)
    rated.createOrReplaceTempView(view)
    return rated


def interactions_from_rated_log(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path, consumerId, rating, productId`` per readable line with a consumer."""
    rated = parse_rated_lines(_rated_lines(spark, folder))
    return rated.where(F.col("baseConsumer").isNotNull()).select(
        "file_path", F.col("baseConsumer.consumerId").alias("consumerId"),
        F.col("baseConsumer.rating").alias("rating"), "productId")


def rated_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per rated-log file: lines, unreadable, repeated, bad ratings and lines without product."""
    classified = classify_rated_lines(_rated_lines(spark, folder), keep=("file_path", "raw"))
    readable = F.col("_reason").isNull()
    rating = F.col("baseConsumer.rating")
    per_file = classified.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~readable, 1)).alias("n_unreadable"),
        F.count(F.when(readable & (F.col("baseConsumer").isNull() | (rating < 1) | (rating > 5)),
                       1)).alias("n_bad_rating"),
        F.count(F.when(readable & (F.col("productId") == 0), 1)).alias("n_no_product"))
    distinct = (read_table(spark, folder, "rated_lines").select("file_path", "raw").distinct()
                .groupBy("file_path").agg(F.count(F.lit(1)).alias("_distinct")))
    return per_file.join(distinct, "file_path").select(
        "file_path", "n_lines", "n_unreadable",
        (F.col("n_lines") - F.col("_distinct")).alias("n_repeats"), "n_bad_rating",
        "n_no_product")


def rated_log_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct (file_path, raw bytes) with the number of copies."""
    return read_table(spark, folder, "rated_lines").groupBy("file_path", "raw").agg(
        F.count(F.lit(1)).alias("copies"))


# Expected results as SQL (DuckDB) over the stored tables, for the tests.
SCAN_MONTH_LOGS_SQL = r"""
SELECT file_path, line_no, regexp_replace(line, '\r$', '') AS line FROM log_lines
WHERE starts_with(file_path, 'Logs/v1/2024/01/') AND NOT regexp_matches(file_path, '(^|/)[_.]')
"""

CONCAT_MONTH_LOGS_SQL = r"""
SELECT row_number() OVER (ORDER BY CAST(file_path AS BLOB), line_no) AS pos,
       regexp_replace(line, '\r$', '') AS line FROM log_lines
WHERE starts_with(file_path, 'Logs/v1/2024/01/') AND NOT regexp_matches(file_path, '(^|/)[_.]')
"""

RATED_LOG_DEDUPE_SQL = """
SELECT file_path, raw, count(*) AS copies FROM rated_lines GROUP BY 1, 2
"""
