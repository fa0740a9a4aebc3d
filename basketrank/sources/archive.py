"""The event archive: every order event once, stored under its own day.

Log files are added as they land. An event that several lines tell of is taken from the
first one, by file path and line number, whenever its file comes; so the archive depends
only on the files it has. Each addition writes the days that it changes anew, as one run::

    events/run=<n>/day=<day>   the rows of those days; finishing this write commits the run
    days/run=<n>               which days the run replaced
    files/run=<n>              the files it took
    unreadable/run=<n>         lines that cannot be read, with the reason

A run that stops before its commit is never read, and the next one takes its files again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketrank.schema import TRANSACTION_FIELDS
from basketrank.session import materialize
from basketrank.sources.transactions import classify_lines
from basketrank.sources.versions import matching_paths

#: Local time is one hour ahead of UTC.
LOCAL_OFFSET_MS, DAY_MS = 3_600_000, 86_400_000
PLACE = ["file_path", "line_no"]
COLUMNS = ["day", *PLACE, *TRANSACTION_FIELDS]


def event_day() -> Column:
    """The local date of an event; null if it has no time (0 stands for a missing one)."""
    at = F.col("eventDateBlock.epochMilli")
    return F.when(at != 0, F.date_from_unix_date(F.floor((at + LOCAL_OFFSET_MS) / DAY_MS).cast("int")))


def _runs(spark: SparkSession, root: str, pattern: str) -> list[int]:
    return sorted(int(path.split("/run=")[1].split("/")[0]) for path in matching_paths(spark, f"{root}/{pattern}"))


def _read_runs(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    finished = _runs(spark, root, "events/run=*/_SUCCESS")
    paths = [f"{root}/{table}/run={n}" for n in finished]
    return spark.read.option("basePath", f"{root}/{table}").parquet(*paths) if paths else None


def read_archive(spark: SparkSession, root: str) -> DataFrame | None:
    """All events of the archive, or ``None`` before the first run. A filter on ``day`` reads only those days."""
    days = _read_runs(spark, root, "days")
    if days is None:
        return None
    newest = days.groupBy("day").agg(F.max(F.struct("run", "n")).alias("_r")).where("_r.n > 0").select("day", "_r.run")
    paths = [f"{root}/events/run={r.run}/day={r.day or '__HIVE_DEFAULT_PARTITION__'}" for r in newest.collect()]
    if not paths:
        paths = [f"{root}/events/run={_runs(spark, root, 'events/run=*/_SUCCESS')[-1]}"]
    rows = spark.read.option("basePath", f"{root}/events").parquet(*paths)
    return rows.withColumn("day", F.col("day").cast("date")).select(*COLUMNS)


def add_to_archive(lines: DataFrame, root: str) -> bool:
    """Adds the events of files that the archive does not have; tells whether there were any.

    ``lines`` has the ``(file_path, line_no, line)`` rows of whole files. Rows without an
    event id all stay.
    """
    spark = lines.sparkSession
    files = _read_runs(spark, root, "files")
    if files is not None:
        lines = lines.join(files.select("file_path"), "file_path", "left_anti")
    read = materialize(classify_lines(lines))
    if read.isEmpty():
        return False
    run = max(_runs(spark, root, "*/run=*"), default=0) + 1
    write = lambda rows, table: rows.write.parquet(f"{root}/{table}/run={run}")
    write(read.where(F.col("_reason").isNotNull()).select(*PLACE, "line", F.col("_reason").alias("reason")), "unreadable")
    write(read.select("file_path").distinct(), "files")
    events = read.where(F.col("_reason").isNull()).withColumn("day", event_day()).select(*COLUMNS)
    stored = read_archive(spark, root)

    told = lambda rows, new: rows.where(F.coalesce("eventId", F.lit("")) != "").select(
        "eventId", F.struct(*PLACE).alias("at"), "day", F.lit(new).alias("new"))
    copies = told(events, True)
    if stored is not None:
        copies = copies.union(told(stored, False).join(copies.select("eventId").distinct(), "eventId", "left_semi"))
    first = copies.groupBy("eventId").agg(F.min("at").alias("first"))
    later = materialize(copies.join(first, "eventId").where("at <> first").select("at.*", "day", "new"))
    merged = events.join(later, PLACE, "left_anti")
    changed = merged.select("day").union(later.where("NOT new").select("day")).distinct()
    if stored is not None:
        changed = materialize(changed)
        same_day = F.col("s.day").eqNullSafe(F.col("c.day"))
        merged = merged.union(stored.alias("s").join(changed.alias("c"), same_day, "left_semi").select("s.*")
                              .join(later, PLACE, "left_anti"))
    merged = materialize(merged.select(*COLUMNS))
    sizes = merged.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    write(changed.alias("c").join(sizes.alias("s"), F.col("c.day").eqNullSafe(F.col("s.day")), "left").select(
        F.col("c.day").cast("string").alias("day"), F.coalesce("n", F.lit(0)).alias("n")), "days")
    # A day's rows are neighbours, so it has few files, and a busy day is still written by many tasks.
    (merged.repartitionByRange("day", *PLACE).sortWithinPartitions("day", *PLACE)
     .write.partitionBy("day").parquet(f"{root}/events/run={run}"))
    return True
