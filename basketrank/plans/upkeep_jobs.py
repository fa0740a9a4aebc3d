"""Jobs that correct what is already stored: erasing consumers, restating a closed month."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketrank.operators.erasure import erasure_report, write_without
from basketrank.operators.ratings import filter_valid, rate_transactions
from basketrank.plans.log_jobs import MONTH, month_lines
from basketrank.schema import TRANSACTION_FIELDS
from basketrank.session import materialize, work_dir
from basketrank.sources.logs import strip_cr
from basketrank.sources.rated_log import classify_rated_lines, decode_lines, parse_rated_lines, write_rated_log
from basketrank.sources.tables import read_table
from basketrank.sources.transactions import classify_lines, parse_transactions

log = logging.getLogger(__name__)


def erase_consumers(spark: SparkSession, folder: str, consumers: Column | DataFrame | None = None,
                    target: str | None = None) -> DataFrame:
    """Writes raw logs, rated logs and documents without some consumers, and reports each part.

    ``consumers`` is a condition on ``_consumer`` or a table of ids; test accounts, which
    have negative ids, when not given. The new stores lie in ``target/<store>``, see
    :func:`basketrank.operators.erasure.write_without`; lines that cannot be read stay and
    are listed there for review. The old stores are left for their owner to delete.
    """
    consumers = F.col("_consumer") < 0 if consumers is None else consumers
    target = target or work_dir(spark, "erased")
    lines = read_table(spark, folder, "log_lines")
    raw = read_table(spark, folder, "rated_lines")
    docs = read_table(spark, folder, "recommendation_docs")
    consumer = F.col("baseConsumer.consumerId").alias("_consumer")
    stores = {
        "log_lines": ("file_path", classify_lines(lines.withColumn("_text", strip_cr("line")), "_text", lines.columns)
                      .select(*lines.columns, consumer, "_reason")),
        "rated_lines": ("file_path", classify_rated_lines(decode_lines(raw), raw.columns)
                        .select(*raw.columns, consumer, "_reason")),
        "recommendation_docs": ("collection", docs.select(
            "*", F.col("consumerId").alias("_consumer"), F.lit(None).cast("string").alias("_reason"))),
    }
    reports = []
    for name, (part, rows) in stores.items():
        write_without(rows, part, consumers, f"{target}/{name}")
        reports.append(erasure_report(spark, f"{target}/{name}", part).select(F.lit(name).alias("store"), "*"))
    log.info("stores without the erased rows, and lines to review, are in %s", target)
    return reduce(DataFrame.union, reports)


def restate_month_with_late_events(spark: SparkSession, folder: str, rated_file: str = "2312ratings.log",
                                   year: int = 2023, month: int = 12, target: str | None = None) -> DataFrame:
    """A closed month rated anew with the events that came in the next month's logs.

    Lines that a rerun appended again count once. A late event that the rated log already
    has, by its id, is left out. All ratings use the products' overall maxima, since a rated
    log has no order. The restated log is written to ``target``.
    """
    stored = read_table(spark, folder, "rated_lines").where(F.col("file_path") == rated_file).select("raw").distinct()
    rated = materialize(parse_rated_lines(decode_lines(stored), keep=()))
    late = parse_transactions(month_lines(spark, folder, MONTH), keep=()).where(
        (F.col("eventDateBlock.year") == year) & (F.col("eventDateBlock.month") == month))
    late = late.join(rated.select("eventId").distinct(), "eventId", "left_anti")
    both = filter_valid(rated.select(*TRANSACTION_FIELDS, F.lit("rated").alias("source")).union(
        late.select(*TRANSACTION_FIELDS, F.lit("late"))))
    # Maxima are taken in parts of a product's events first; any fixed way to deal them out will do.
    dealt = materialize(both.withColumn("_old", F.when(F.col("source") == "rated", F.col("baseConsumer.rating"))).withColumn(
        "_deal", F.pmod(F.xxhash64("eventId", "orderId", "baseConsumer"), F.lit(64))))
    restated = materialize(rate_transactions(dealt, ["_deal"], "global", block_width=1))
    write_rated_log(restated, f"{target or work_dir(spark, 'restated')}/{rated_file}")
    found = restated.select("source", "eventId", F.col("baseConsumer.consumerId").alias("consumerId"), "productId",
                            F.col("_old").alias("old_rating"), F.col("baseConsumer.rating").alias("rating"))
    counts = found.agg(F.count_if(F.col("source") == "late"), F.count_if(F.col("old_rating") != F.col("rating"))).first()
    log.info("%d late rows added, %d ratings changed", *counts)
    return found
