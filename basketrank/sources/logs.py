"""The raw month log tree: ``<root>/Logs/v1/YYYY/MM/**``.

A month is chosen by folder, never by event time. Files at any depth and with
any extension are read (``.gz`` is decompressed); a path with a folder or file
name starting with ``_`` or ``.`` is an unfinished or hidden file and skipped.
Lines are addressed by ``(file_path, line_no)``, ``file_path`` relative to the
root and ``line_no`` 1-based; a trailing CR is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from basketrank.sources.versions import newest_or_plain, next_version

HIDDEN_PATH = r"(^|/)[_.]"


class MissingMonthError(FileNotFoundError):
    """The month folder of the log tree does not exist."""


def month_folder(yymm: str) -> str:
    """``Logs/v1/20YY/MM/`` for a ``YYMM`` month code."""
    if len(yymm) != 4 or not yymm.isdigit():
        raise ValueError(f"month must be YYMM, not {yymm!r}")
    return f"Logs/v1/20{yymm[:2]}/{yymm[2:]}/"


def month_of_path(path: str = "file_path"):
    """The ``YYMM`` code of a log path's month folder (null outside the tree)."""
    m = F.regexp_extract(F.col(path), r"^Logs/v1/\d\d(\d\d)/(\d\d)/", 1)
    mm = F.regexp_extract(F.col(path), r"^Logs/v1/\d\d(\d\d)/(\d\d)/", 2)
    return F.when(m != "", F.concat(m, mm))


def is_selected(yymm: str, path: str = "file_path"):
    """Whether a month run reads the file: inside the month folder and not hidden."""
    return F.col(path).startswith(month_folder(yymm)) & ~F.col(path).rlike(HIDDEN_PATH)


def strip_cr(line: str = "line"):
    # Most lines hold no CR, and looking for one costs far less than the expression.
    return F.when(F.contains(F.col(line), F.lit("\r")), F.regexp_replace(F.col(line), "\r$", "")).otherwise(F.col(line))


def select_month_lines(lines: DataFrame, yymm: str) -> DataFrame:
    """The month's lines from a table of ``(file_path, line_no, line)`` rows."""
    return (lines.where(is_selected(yymm))
            .select("file_path", "line_no", strip_cr("line").alias("line")))


def scan_month_logs(spark: SparkSession, root: str, yymm: str) -> DataFrame:
    """Reads every line of one month's folder under ``root`` as ``(file_path, line_no, line)``.

    Line numbers are exact even when a large file is split over many tasks: each
    split counts its lines, the counts are prefix-summed per file, and a line's
    number is its split's offset plus its position inside the split.
    """
    folder = month_folder(yymm)
    path = f"{root.rstrip('/')}/{folder}"
    try:
        raw = spark.read.option("recursiveFileLookup", "true").text(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingMonthError(f"no log folder for month {yymm}: {path}") from exc
        raise
    return number_lines(text_rows(raw, folder))


def compact_month_logs(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes the month log ``path``, replacing an earlier one.

    Lines are ordered by file path (byte order), then line number; blank,
    malformed and repeated lines are kept and every line ends with ``\\n``. By
    default the log is a folder of parts in order (a range sort, one part per
    range); ``single_file=True`` writes one file through one task. The log becomes a new
    version beside the earlier ones, which readers take once it is complete.
    """
    ordered = lines.orderBy(F.col("file_path").cast("binary"), "line_no").select("line")
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.option("lineSep", "\n").text(next_version(lines.sparkSession, path))


def _log_rows(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.option("lineSep", "\n").text(newest_or_plain(spark, path))
    return raw.select(plain_path(F.col("_metadata.file_path")).alias("file_path"),
                      F.col("_metadata.file_block_start").alias("_split"),
                      F.monotonically_increasing_id().alias("_row"),
                      F.col("value").alias("line"))


def read_month_log(spark: SparkSession, path: str) -> DataFrame:
    """A month log written by :func:`compact_month_logs` as ``(file_path, line_no, line)``.

    The log is a folder of parts named in order, so ordering by part path and
    line number reproduces the order the log was written in.
    """
    return number_lines(_log_rows(spark, path))


def month_log_positions(spark: SparkSession, path: str) -> DataFrame:
    """``(pos, line)`` of a written month log: each line's 1-based position.

    The lines before each split of the log's parts are summed on a table with one row per
    split; the text itself is read once more and neither sorted nor moved.
    """
    rows = _log_rows(spark, path)
    splits = rows.groupBy("file_path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    # Part numbers have five digits or more, so longer names come later.
    earlier = Window.orderBy(F.length("file_path"), "file_path", "_split").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = splits.select("file_path", "_split", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first"))
                           .alias("_shift"))
    return rows.join(F.broadcast(starts), ["file_path", "_split"]).select(
        (F.col("_row") + F.col("_shift") + 1).alias("pos"), "line")


def number_lines(raw: DataFrame, prefix: str = "") -> DataFrame:
    """``(file_path, line_no, line)`` from text rows with ``file_path``, ``_split``, ``_row``.

    ``_split`` is the byte offset of the row's input split in its file and
    ``_row`` an id increasing by one along the rows of a split. Each split's
    lines are counted, the counts are prefix-summed per file, and a line's
    number is its split's offset plus its place inside the split.
    """
    splits = raw.groupBy("file_path", "_split").agg(F.count(F.lit(1)).alias("_n"),
                                                    F.min("_row").alias("_first"))
    before = Window.partitionBy("file_path").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (raw.join(splits.select("file_path", "_split", "_offset", "_first"),
                     ["file_path", "_split"])
            .select("file_path",
                    (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
                    "line"))


def plain_path(uri: Column) -> Column:
    """A file's path as it was named; Spark reports it with special characters as %XX."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def text_rows(text: DataFrame, folder: str) -> DataFrame:
    """Rows of a text scan with the path relative to the tree root, split and row id."""
    return text.select(
        F.regexp_extract(plain_path(F.input_file_name()), f".*({folder}.*)$", 1).alias("file_path"),
        F.input_file_block_start().alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        strip_cr("value").alias("line")).where(~F.col("file_path").rlike(HIDDEN_PATH))


def stage_new_files(landed: DataFrame, log_root: str, run_id: str | None = None) -> str:
    """First half of an incremental compaction run: stores lines of files not yet taken.

    ``landed`` holds the month's ``(file_path, line_no, line)`` rows of the files
    present now. Lines of files no committed run has taken are written to
    ``<log_root>/lines/run=<run_id>``, a new folder. Nothing is visible before :func:`commit_run`.
    """
    spark = landed.sparkSession
    run_id = run_id or f"r{uuid.uuid4().hex[:15]}"
    taken = taken_files(spark, log_root)
    fresh = landed.join(taken.select("file_path"), "file_path", "left_anti") \
        if taken is not None else landed
    fresh.select("file_path", "line_no", "line").write.parquet(
        f"{log_root}/lines/run={run_id}")
    return run_id


def commit_run(spark: SparkSession, log_root: str, run_id: str) -> None:
    """Second half of a run: records the files of ``run_id`` as taken; repeating it is harmless."""
    staged = spark.read.parquet(f"{log_root}/lines/run={run_id}")
    staged.select("file_path").distinct().write.mode("append").parquet(
        f"{log_root}/taken/run={run_id}")


def compact_new_files(landed: DataFrame, log_root: str) -> str:
    """Adds the lines of newly landed files to the month log at ``log_root``.

    A run that stops before its commit leaves only unreferenced staged lines,
    which readers ignore; the next run takes those files again. Repeating a run
    adds nothing, since every file is taken once.
    """
    run_id = stage_new_files(landed, log_root)
    commit_run(landed.sparkSession, log_root, run_id)
    return run_id


def taken_files(spark: SparkSession, log_root: str) -> DataFrame | None:
    """``(run, file_path)`` of committed runs, or ``None`` before the first commit."""
    try:
        return spark.read.parquet(f"{log_root}/taken")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_compacted_log(spark: SparkSession, log_root: str) -> DataFrame:
    """The month log so far: lines of committed runs only, ``(file_path, line_no, line)``."""
    taken = taken_files(spark, log_root)
    if taken is None:
        return spark.createDataFrame([], "file_path string, line_no bigint, line string")
    lines = spark.read.parquet(f"{log_root}/lines")
    return (lines.join(taken, ["run", "file_path"], "left_semi")
            .select("file_path", "line_no", "line"))
