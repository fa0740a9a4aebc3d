"""Continuous ingestion of the month log tree with the file stream source.

Files are picked up as they land (each file whole, any order); the source's
checkpoint records which files were taken, so a restarted query neither loses
nor repeats a file. Every micro-batch numbers its lines exactly as the batch
scan does and writes them to its own batch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketrank.sources.logs import month_folder, number_lines, text_rows
from basketrank.streaming.batches import read_batches, write_batch


def start_month_log_stream(spark: SparkSession, root: str, yymm: str, out: str,
                           checkpoint: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts ingesting ``<root>/Logs/v1/20YY/MM`` into ``out`` (one folder per batch)."""
    folder = month_folder(yymm)
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.text(f"{root.rstrip('/')}/{folder}")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        write_batch(number_lines(text_rows(batch, folder)), out, batch_id)

    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_lines(spark: SparkSession, out: str) -> DataFrame:
    """All lines ingested so far: ``(file_path, line_no, line)``."""
    df = read_batches(spark, out)
    if df is None:
        return spark.createDataFrame([], "file_path string, line_no bigint, line string")
    return df.select("file_path", "line_no", "line")
