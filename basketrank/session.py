"""Session helpers: recommended settings and the shared working folder.

Library functions use whatever session they are given. Jobs that must write
intermediate tables put them under the session's checkpoint folder, which on a
cluster is a shared filesystem path (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Parquet settings for rows of megabytes.
LARGE_ROWS = {"parquet.block.size": str(1 << 24), "parquet.page.size.row.check.min": "1",
              "parquet.page.size.row.check.max": "1"}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs are tuned for (used by tests and tools)."""
    builder = SparkSession.builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set under the warehouse folder when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not re.match(r"local(\[|$)", sc.master) and re.match("file:|/", warehouse):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share; "
                             f"{warehouse} is local to each machine")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/basketrank/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Writes ``df`` as a Parquet table in the shared checkpoint folder and reads it back.

    Used where a result feeds several jobs (ids, model fitting, scoring). The
    plan runs once, the copy is columnar and compressed, and because it lives on
    the shared filesystem a lost executor costs no recomputation of its lineage.

    Parquet holds a row group in memory while writing and reading it, and looks at its size
    only every 100 rows. With ``large_rows``, for rows of megabytes, it looks at every row
    and keeps groups small.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/basketrank/tables/{uuid.uuid4().hex}"
    df.write.options(**LARGE_ROWS if large_rows else {}).parquet(path)
    # The copy serves results that are read later, so it goes when the application ends.
    jvm = df.sparkSession.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return df.sparkSession.read.parquet(path)
