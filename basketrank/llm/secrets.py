"""Secret scan: three patterns, and a battery of randomness tests for keys of unknown form.

The patterns find assignments to credential names, access key ids and long hexadecimal
strings. Any other long token is read in the smallest encoding that fits it (base 16, 32,
36, 62 or 64) and tested for randomness: uniform use of the alphabet (chi-squared), number of
runs of one character class, and correlation of neighbouring symbols. The first two
give the probability that ordinary text of that length looks as random as the token, so
short tokens need stronger evidence. Over the tokens of one document the share of false
discoveries is controlled (Benjamini-Hochberg).
"""

from __future__ import annotations

import math
import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from basketrank.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()),
                                  T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A key may follow an equals sign, and in URLs its plus signs and slashes are escaped.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]|%2[BbFf]){20,}")

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings with what ordinary text in their symbols looks like (identifiers, paths and
#: compounds): chi-squared distance from uniform use of the alphabet per symbol, and share of
#: neighbours of different character classes. Text in one case changes class only at digits.
ENCODINGS = {
    DIGITS + "abcdef": (0.6, 0.1), DIGITS + "ABCDEF": (0.6, 0.1), UPPER + "234567": (0.4, 0.05),
    UPPER + LOWER + DIGITS: (1.2, 0.3), UPPER + LOWER + DIGITS + "+/": (1.2, 0.3),
    UPPER + LOWER + DIGITS + "-_": (1.2, 0.3), LOWER + "234567": (0.4, 0.05),
    LOWER + DIGITS: (0.25, 0.07), UPPER + DIGITS: (0.25, 0.07)}
ALPHABETS = tuple(ENCODINGS)


def _below(z: float) -> float:
    """Probability that a standard normal variable is below ``z``."""
    return 0.5 * math.erfc(-z / math.sqrt(2))


def text_likelihood(token: str) -> float:
    """Probability that ordinary text of this length looks as random as ``token``."""
    alphabet = min((a for a in ALPHABETS if not set(token) - set(a)), key=len, default=None)
    letters = [c for c in token if c.isalnum()]  # signs part the words of ordinary text
    if alphabet is None or len(letters) < 2:
        return 1.0
    text_distance, text_changes = ENCODINGS[alphabet]
    token, alphabet = letters, alphabet[:62]
    n, bins = len(token), 8
    symbols = [alphabet.index(c) for c in token]
    counts = [0] * bins
    for s in symbols:
        counts[s * bins // len(alphabet)] += 1
    share = [0] * bins
    for s in range(len(alphabet)):
        share[s * bins // len(alphabet)] += 1 / len(alphabet)
    uniform = sum((c - n * p) ** 2 / (n * p) for c, p in zip(counts, share))
    away = text_distance * n
    p_uniform = _below((uniform - (bins - 1 + away)) / math.sqrt(2 * (bins - 1 + 2 * away)))
    kind = [1 if c in UPPER else 2 if c in LOWER else 3 for c in token]
    changes = sum(a != b for a, b in zip(kind, kind[1:]))
    expected = text_changes * (n - 1)
    p_runs = _below((expected - changes) / math.sqrt(expected * (1 - text_changes)))
    mean = sum(symbols) / n
    spread = sum((s - mean) ** 2 for s in symbols)
    serial = sum((a - mean) * (b - mean) for a, b in zip(symbols, symbols[1:])) / (spread or 1)
    if not spread or abs(serial) * math.sqrt(n) > 3:
        return 1.0  # counters, alphabets and patterns, whatever their symbols
    both = max(p_uniform * p_runs, 1e-300)
    return both * (1 - math.log(both))  # Fisher's combination of two probabilities


def scan(text: str, false_share: float = 0.01) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) of one text, by start and then in the order of KINDS."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if max(map(len, text.split()), default=0) >= 20:
        tokens = [m for m in TOKEN.finditer(text)
                  if not any(s < m.end() and m.start() < e for s, e, _ in found)]
        ranked = sorted((text_likelihood(unquote(m[0])), m.start(), m.end()) for m in tokens)
        passed = max((i for i, (p, _, _) in enumerate(ranked, 1)
                      if p <= false_share * i / len(ranked)), default=0)
        found += [(s, e, "random") for _, s, e in ranked[:passed]]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


@F.arrow_udf(SPANS)
def secret_spans(text: pa.Array) -> pa.Array:
    """Spans of all secrets of a text, in code points; none for null and empty texts."""
    return pa.array([[{"kind": k, "start": s, "end": e} for s, e, k in scan(t.as_py() or "")]
                     for t in text],
                    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


@F.arrow_udf(T.StringType())
def without_secrets(text: pa.Array) -> pa.Array:
    """The text with every secret replaced by its kind in angle brackets; null stays null."""
    def redact(t: str | None) -> str | None:
        parts, at = [], 0
        for start, end, kind in scan(t) if t else ():
            if start >= at:
                parts += [t[at:start], f"<{kind}>"]
            at = max(at, end)
        return t if not parts else "".join(parts) + t[at:]
    return pa.array([redact(t.as_py()) for t in text], pa.string())


def spans_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def documents_with_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of all documents: counts by kind, a digest of the pattern matches, all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", secret_spans("text").alias("spans"))
    by_pattern = F.filter("spans", lambda s: s.kind != "random")
    return found.select(
        "doc_id",
        *(F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
          for kind in KINDS[:3]),
        F.sha2(spans_text(by_pattern).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"))
