"""End-to-end jobs over a folder of stored tables, each ``job(spark, folder)``.

``rating_jobs`` (order events to ratings and interactions), ``model_jobs``
(ALS models and published lists), ``document_jobs`` (stored documents),
``report_jobs`` (profiles, audits, estimates), ``log_jobs`` (the raw month log
and older rated logs) and ``monthly`` (the resumable month run). Constants
ending in ``_SQL`` state the expected results in DuckDB SQL for the tests.
"""
