"""Token totals by source, language and tokenizer version, kept up to date by changes.

The totals are sums, so a change only adds to them: an inserted text counts as plus its
tokens, a deleted one as minus, a revised one as both. Each batch of changes is stored as
one small file of sums. The totals are the sum over all batches; nothing is counted again.
"""

from __future__ import annotations

import base64
import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from basketrank.functions.shipping import ship_by_value
from basketrank.session import work_dir

ship_by_value(__name__)

#: Where a text is cut before byte pairs are merged: contractions, words, numbers, signs, spaces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ("source", "lang", "version")
SIGNS = {"insert": 1, "delete": -1, "update_before": -1, "update_after": 1}


def token_counter(rank_file: str):
    """Arrow function from texts to their number of byte-pair tokens; 0 for null."""
    with open(rank_file, "rb") as file:
        content = file.read()

    def count(text: pa.Array) -> pa.Array:
        import tiktoken
        if not _LOADED:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
            _LOADED.append(tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}))
        return pa.array([len(_LOADED[0].encode_ordinary(t.as_py() or "")) for t in text], pa.int64())
    _LOADED: list = []
    return F.arrow_udf(count, T.LongType())


def commit_changes(changes: DataFrame, ledger: str, batch_id: str, rank_file: str) -> None:
    """Adds the token counts of one batch of changes to the ledger.

    ``changes`` has text, source, lang and change: insert or delete, or for a revised text
    update_before with the old row and update_after with the new one. The sums of a batch
    are one file, which appears as a whole or not at all. Committing a batch again, also
    after a failure or at the same time, has no effect on the totals.
    """
    sign = F.create_map(*(F.lit(x) for pair in SIGNS.items() for x in pair))[F.col("change")]
    known = F.when(sign.isNull(), F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))))
    signed = changes.select(
        "source", "lang", F.lit(os.path.basename(rank_file)).alias("version"),
        F.coalesce(sign, known.cast("int")).alias("documents"), token_counter(rank_file)("text").alias("_n"))
    sums = signed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"),
                                     F.sum(F.col("documents") * F.col("_n")).alias("tokens"))
    sums.coalesce(1).write.parquet(f"{ledger}/batch={batch_id}/attempt={uuid.uuid4().hex}")


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """source, lang, version, documents and tokens over all batches of the ledger."""
    schema = ("source string, lang string, version string, documents bigint, tokens bigint, "
              "batch string, attempt string")
    rows = spark.read.schema(schema).parquet(ledger)
    # Attempts at one batch hold the same sums; one of them counts.
    first = F.min("attempt").over(Window.partitionBy("batch"))
    return (rows.withColumn("_first", first).where("attempt = _first").groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 OR tokens <> 0"))


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_token_totals(spark: SparkSession, sf_dir: str, rank_file: str | None = None) -> DataFrame:
    """Loads all documents into a new ledger as one batch of inserts and returns its totals."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ledger = work_dir(spark, "token-totals")
    commit_changes(docs.withColumn("change", F.lit("insert")), ledger, "documents",
                   rank_file or default_rank_file())
    return token_totals(spark, ledger)
