"""Comparing Spark rows with DuckDB rows over the stored tables."""

from __future__ import annotations

import math
import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def _norm(value, places=6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=False)
    if isinstance(value, dict):
        return tuple((k, _norm(v, places)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), places)
    return value


def rows_of(df, places=6):
    """Spark rows as sorted, normalised tuples."""
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, folder: str, places=6):
    """Runs ``sql`` in DuckDB with every Parquet table of ``folder`` as a view."""
    import duckdb
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM "
                        f"read_parquet('{os.path.join(folder, name)}')")
    cur = con.execute(sql)
    out = cur.fetchall()
    con.close()
    return sorted((tuple(_norm(v, places) for v in r) for r in out), key=repr)
