"""Publishing recommendation documents.

Documents are appended, never replaced, so every run adds a generation told
apart by its ``timestamp``. File targets are ``<target>/recommendationDB/<collection>``
as Parquet or JSON lines. With ``format="mongodb"`` the MongoDB Spark connector
(when on the classpath) inserts into database ``recommendationDB`` with write
concern ``majority``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from basketrank.schema import COLLECTION_TAG, COLLECTIONS, DATABASE, DOCUMENT_COLUMNS, RECOMMENDATION_SCHEMA
from basketrank.sources.versions import newest_versions, next_version


#: Documents of one JSON file.
FILE_DOCUMENTS = 250_000


def collection_path(target: str, collection: str) -> str:
    return f"{target.rstrip('/')}/{DATABASE}/{collection}"


def mongodb_options(collection: str, uri: str | None = None) -> dict[str, str]:
    """Connector options for one collection, majority write acknowledgement."""
    options = {"database": DATABASE, "collection": collection, "writeConcern.w": "majority",
               "operationType": "replace", "idFieldList": "_id"}
    if uri:
        options["connection.uri"] = uri
    return options


def stored_fields(docs: DataFrame, collection: str) -> DataFrame:
    """The fields of a stored document: the consumer, the list, the collection's own tag, the time."""
    tag = COLLECTION_TAG[collection]
    return docs.select("consumerId", "recommendations", *([tag] if tag else []), "timestamp")


def document_id(run_id: str, collection: str) -> Column:
    """One id per run, collection, segment and consumer: a repeated write replaces the document."""
    tag = COLLECTION_TAG[collection]
    parts = [F.lit(run_id), F.lit(collection), *([F.col(tag).cast("string")] if tag else []),
             F.col("consumerId").cast("string")]
    return F.to_json(F.array(*parts))


def write_recommendations(docs: DataFrame, collection: str, target: str,
                          format: str = "parquet", uri: str | None = None,
                          run_id: str | None = None) -> str:
    """Appends ``docs`` to ``collection`` as one generation and returns its run id.

    File collections keep each generation in ``run=<run_id>``. Writing the same run id
    again adds a newer version of that generation, and readers take the newest one, so a
    retried run never counts a document twice while earlier runs stay untouched.
    """
    run_id = run_id or f"r{uuid.uuid4().hex[:15]}"
    rows = docs.select(*[c for c in DOCUMENT_COLUMNS if c in docs.columns])
    if format != "parquet":
        rows = stored_fields(rows, collection)
    if format == "mongodb":
        (rows.withColumn("_id", document_id(run_id, collection)).write.format("mongodb").mode("append")
         .options(**mongodb_options(collection, uri)).save())
        return run_id
    if format not in ("parquet", "json"):
        raise ValueError(f"format must be parquet, json or mongodb, not {format!r}")
    # JSON names every field of every list entry, so it is compressed, in files that one task can read.
    packed = {"compression": "gzip", "maxRecordsPerFile": FILE_DOCUMENTS} if format == "json" else {}
    rows.write.format(format).options(**packed).save(next_version(
        docs.sparkSession, f"{collection_path(target, collection)}/run={run_id}"))
    return run_id


def read_collection(spark: SparkSession, target: str, collection: str,
                    format: str = "parquet", run_id: str = "*") -> DataFrame | None:
    """Stored documents of one file-based collection, of all runs or one; ``None`` without any."""
    path = collection_path(target, collection)
    generations = newest_versions(spark, f"{path}/run={run_id}")
    if not generations:
        return None
    reader = spark.read.option("basePath", path)
    if format == "json":
        reader = reader.schema(T.StructType(RECOMMENDATION_SCHEMA.fields
                                            + [T.StructField("run", T.StringType())]))
    docs = reader.format(format).load(generations).drop("version")
    return docs if format == "parquet" else docs.withColumn("collection", F.lit(collection))


def stored_documents(spark: SparkSession, target: str, run_id: str = "*") -> DataFrame:
    """The documents of all JSON collections: their fields, and ``document``, the text as stored."""
    fields = "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in RECOMMENDATION_SCHEMA.fields
                                  if f.name != "collection") + ">"
    found = []
    for collection in COLLECTIONS:
        for path in newest_versions(spark, f"{collection_path(target, collection)}/run={run_id}"):
            found.append(spark.read.option("lineSep", "\n").text(path).select(
                F.lit(collection).alias("collection"), F.col("value").alias("document")))
    if not found:
        return spark.createDataFrame([], RECOMMENDATION_SCHEMA).withColumn("document", F.lit(""))
    return reduce(DataFrame.union, found).withColumn("_d", F.from_json("document", fields)).select(
        "collection", "_d.*", "document")
