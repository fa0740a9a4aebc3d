"""From raw documents to a mixed, encoded training corpus, in five stages.

Each stage takes all that the one before it kept, does its work on every row and is
written as Parquet before the next one starts, so a lost executor or a restart never
repeats more than one stage. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketrank.llm.mixing import mix_sources, word_count
from basketrank.llm.near_copies import group_near_copies
from basketrank.llm.pieces import PieceModel, default_model_path, encode_documents
from basketrank.llm.quality import THRESHOLD, quality_model, quality_scorer
from basketrank.llm.secrets import without_secrets
from basketrank.session import materialize, work_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the quality classifier accepts; null texts count as empty."""
    score = quality_scorer(quality_model(spark, sf_dir, docs))
    return docs.where(score("text") >= THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id.

    Each row is judged by its own text. Where an id stands for several rows, these are told
    apart by their texts, and exact repeats of a row go. Rows without an id stay, unless
    their text repeats exactly.
    """
    repeated = materialize(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("again")))
    # The row is packed, so that names of its columns never meet those used here.
    rows = docs.select(F.struct("*").alias("doc")).join(repeated, F.col("doc.doc_id") == F.col("again"), "left").select(
        "doc", F.when(F.col("again").isNull(), F.col("doc.doc_id"))
        .otherwise(F.xxhash64("doc.doc_id", "doc.text")).alias("row_id"))
    groups = group_near_copies(rows.select(F.col("row_id").alias("doc_id"), F.col("doc.text").alias("text")))
    copies = groups.where("NOT kept").select(F.col("doc_id").alias("row_id")).distinct()
    kept = rows.join(copies, "row_id", "left_anti").select("doc.*")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps all rows and replaces the secrets in their texts.

    A null or empty text stays as it is, and repeated rows stay repeated.
    """
    return docs.withColumn("text", without_secrets("text")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as the mix of sources asks for, in mixing order.

    Documents are taken whole: the last one of a source if the mix takes at least half of
    it. Documents of sources with more than their share may be left out, and so are those
    without words.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    mix = mix_sources(docs.select(row.alias("doc_id"), "source", word_count("text").alias("size")))
    copies = mix.where("size > 0").select(
        F.col("doc_id").alias("row"), F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"),
        "finish", (F.col("source_size") / F.col("target")).alias("pass"))
    copies = copies.where("copies > 0").dropDuplicates(["row"])
    times = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda i: F.col("finish") + i * F.col("pass"))
    return (docs.select(F.struct("*").alias("doc"), row.alias("row")).join(copies, "row")
            .select("doc", F.explode(times).alias("time")).orderBy("time").select("doc.*"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every row's text, checked by decoding them.

    A null text has null ids, an empty one no ids; repeated rows are encoded each.
    """
    return encode_documents(docs, PieceModel.load(default_model_path()))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_to_weights),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored documents and returns the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
