"""The whole month, from raw log lines to four published collections, resumable.

Stages run in order and each records a marker under ``<root>/_stages`` when it
has finished; a rerun skips finished stages. The run's id and timestamp are
fixed at the first start, and every family is written to its own generation
folder ``run=<id>``. A stage that is redone adds a newer version of its output, which
the next stages and readers take, so a run that stopped anywhere and was restarted
publishes each document once.

Stages: ``concat`` (month log text and a line table), ``parse`` (quarantine,
typed events, rated log), then one stage per family; the family stages are
independent and run concurrently.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from basketrank.functions.timestamps import format_run_ts
from basketrank.operators.ratings import filter_valid
from basketrank.plans.log_jobs import MONTH, month_lines, parse_and_rate
from basketrank.plans.model_jobs import FAMILY_ORDER, publish_family, run_concurrently
from basketrank.schema import (DOCUMENT_COLUMNS, FAMILIES, GENERAL_COLLECTION,
                               RECOMMENDATION_SCHEMA, SEGMENT_TAGS)
from basketrank.session import materialize, work_dir
from basketrank.sources.documents import read_collection, stored_documents
from basketrank.sources.logs import compact_month_logs
from basketrank.sources.rated_log import read_rated_log
from basketrank.sources.versions import newest_version, next_version

log = logging.getLogger(__name__)
#: What the models of all families read of a rated event.
MODEL_INPUT = ("baseConsumer", "productId", "eventDateBlock", "organizationId")


def _stage_done(spark: SparkSession, root: str, stage: str) -> bool:
    try:
        return spark.read.json(f"{root}/_stages/{stage}").count() > 0
    except AnalysisException:
        return False


def _mark(spark: SparkSession, root: str, stage: str) -> None:
    spark.createDataFrame([(stage,)], "stage string").write.mode("append").json(
        f"{root}/_stages/{stage}")


def _run_info(spark: SparkSession, root: str, run_ts: str | None) -> tuple[str, str]:
    path = f"{root}/_run"
    try:
        row = spark.read.json(path).first()
        if row is not None:
            return row.run_id, row.run_ts
    except AnalysisException:
        pass
    info = (f"r{uuid.uuid4().hex[:15]}", format_run_ts(run_ts))
    spark.createDataFrame([info], "run_id string, run_ts string").write.mode("append") \
        .json(path)
    return info


def run_month(lines: DataFrame, root: str, yymm: str = MONTH, run_ts: str | None = None,
              stop_after: str | None = None, format: str = "parquet") -> DataFrame:
    """Runs (or resumes) the month in ``root`` and returns the run's published documents.

    ``lines`` are the month's ``(file_path, line_no, line)`` rows. ``stop_after``
    ends the run after the named stage, as an interrupted run would. ``format`` names the
    sink: parquet, json, or mongodb, whose documents are not read back.
    """
    spark = lines.sparkSession
    run_id, ts = _run_info(spark, root, run_ts)
    for stage in ("concat", "parse"):
        if _stage_done(spark, root, stage):
            log.info("stage %s already finished", stage)
        elif stage == "concat":
            stored = next_version(spark, f"{root}/{yymm}.lines")
            lines.write.parquet(stored)
            # Sorting reads its input twice, the first time only the columns it sorts by.
            compact_month_logs(spark.read.parquet(stored), f"{root}/{yymm}.log")
            _mark(spark, root, stage)
        else:
            parse_and_rate(spark.read.parquet(newest_version(spark, f"{root}/{yymm}.lines")),
                           f"{root}/{yymm}ratings")
            _mark(spark, root, stage)
        if stage == stop_after:
            return published_run(spark, f"{root}/published", run_id, format)
    families = [f or "general" for f in FAMILY_ORDER]
    if stop_after in families:
        families = families[:families.index(stop_after) + 1]
    pending = [f for f in families if not _stage_done(spark, root, f)]
    if pending:
        log_path = f"{root}/{yymm}ratings/ratings"
        rated = materialize(filter_valid(read_rated_log(spark, log_path)).select(*MODEL_INPUT))
        run_concurrently([lambda f=f: _publish_stage(rated, root, f, ts, run_id, format)
                          for f in pending], max_workers=2)  # two at a time fit a small driver
    return published_run(spark, f"{root}/published", run_id, format)


def _publish_stage(rated: DataFrame, root: str, stage: str, ts: str, run_id: str, format: str) -> None:
    family = None if stage == "general" else stage
    publish_family(rated, family, f"{root}/published", ts, run_id=run_id, format=format)
    _mark(rated.sparkSession, root, stage)


def published_run(spark: SparkSession, target: str, run_id: str, format: str = "parquet") -> DataFrame:
    """The documents one run stored in the four file collections."""
    out = None
    for family in FAMILY_ORDER if format != "mongodb" else ():
        collection = GENERAL_COLLECTION if family is None else FAMILIES[family][2]
        docs = read_collection(spark, target, collection, format, run_id)
        if docs is not None:
            docs = docs.select(*DOCUMENT_COLUMNS)
            out = docs if out is None else out.unionByName(docs)
    if out is None:
        return spark.createDataFrame([], RECOMMENDATION_SCHEMA, SEGMENT_TAGS)
    return out


def monthly_recommendation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Month 2401 from the stored log lines to four published collections.

    The run is stopped after the parse stage and resumed, as a restart after a
    failure would be; the result is the run's published documents.
    """
    root = work_dir(spark, "month-run")
    lines = month_lines(spark, folder)
    run_month(lines, root, stop_after="parse")
    return run_month(lines, root)


def monthly_document_store_run(spark: SparkSession, folder: str, format: str = "json") -> DataFrame:
    """Month 2401 from the stored log lines to JSON documents in ``recommendationDB``.

    Returns the text of each stored document next to its values. With ``format="mongodb"``
    the same documents go to the document database and are not read back.
    """
    root = work_dir(spark, "month-documents")
    run_month(month_lines(spark, folder), root, format=format)
    run_id, _ = _run_info(spark, root, None)
    return stored_documents(spark, f"{root}/published", run_id).select(
        "collection", "consumerId", *SEGMENT_TAGS, "document")
