"""basketrank: turn order-event logs into product recommendations with Spark.

The package gathers a month of JSON-lines order events, parses them into typed
transactions, derives a 1-5 rating for every event from the consumer's buying
behaviour, fits explicit-feedback ALS models (overall and per weekday, time of
day and organization) and publishes each consumer's top-10 product list as a
document. Every step is a DataFrame (or ``pyspark.ml``) transformation that
uses the caller's SparkSession and never collects data to the driver.

Sub-packages:

* ``functions``  - column expressions (rating arithmetic, JSON text, timestamps)
* ``sources``    - table, log-tree, rated-log and document readers and writers
* ``operators``  - DataFrame-in, DataFrame-out building blocks
* ``plans``      - end-to-end jobs over a folder of tables
* ``streaming``  - Structured Streaming versions of ingestion and counting
"""

from basketrank.schema import TRANSACTION_SCHEMA, RECOMMENDATION_SCHEMA

__all__ = ["TRANSACTION_SCHEMA", "RECOMMENDATION_SCHEMA"]
