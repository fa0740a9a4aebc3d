"""Secret scan against plain patterns, and its randomness tests. All keys are made up."""

import random
import re
import string
from urllib.parse import quote

from basketrank.llm.secrets import ALPHABETS, scan, secret_spans, text_likelihood, without_secrets

TEXTS = [
    None, "", "no secrets here", 'password: "hunter22"', "token = abc", "password: token: abcdefgh",
    "API-KEY=1234567 Api_Key='zzzzzzz' apikey:abcdef", "é😀 secret=abcdef12 " + "0a" * 12,
    "AKIA" + "A1" * 8, "AKIA" + "A1" * 7, "f" * 23 + " " + "F" * 30, "ſecret=abcdefgh", "word " * 50000,
]


def plain_spans(text):
    """The patterns as stated: leftmost matches, failing ones dropped."""
    rules = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern, group, least) in enumerate(rules)
             for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
    return [(s, e, kind) for s, _, e, kind in sorted(found)]


def test_pattern_spans():
    for text in filter(None, TEXTS):
        assert [s for s in scan(text) if s[2] != "random"] == plain_spans(text), text


def test_random_keys_are_told_from_words():
    rng = random.Random(1)
    keys = ["".join(rng.choice(ALPHABETS[3]) for _ in range(40)) for _ in range(200)]
    names = ["".join(rng.choice(["get", "User", "profile", "from", "Cache", "byId", "_"]) for _ in range(9))
             for _ in range(200)]
    assert sum(text_likelihood(k) < 0.01 for k in keys) > 190
    assert sum(text_likelihood(n) < 0.01 for n in names) < 5
    assert text_likelihood(string.ascii_letters) == text_likelihood("ab" * 20) == 1
    assert scan(f"see {keys[0]} there") == [(4, 44, "random")]
    assert scan("-" * 30 + " " + "+/" * 15) == []


def test_every_encoding_is_told_from_text():
    rng = random.Random(3)
    words = ("session profile update number cache remote window length default report customer order index "
             "value handler total country payment 2024 17 500 3").split()
    for alphabet in ALPHABETS:
        if len(alphabet) == 16:
            parts = ["facade", "decade", "added", "bead", "2024", "1000", "dead", "beef", "17"]
        elif len(alphabet) < 62:
            parts = [w for w in words if set(w) <= set(alphabet.lower())]
        else:
            parts = [w.capitalize() + alphabet[62:][-1:] for w in words]
        if "A" in alphabet and len(alphabet) < 62:
            parts = [p.upper() for p in parts]
        for n in (24, 32, 40):
            keys = ["".join(rng.choice(alphabet) for _ in range(n)) for _ in range(300)]
            texts = ["".join(rng.choice(parts) for _ in range(20))[:n] for _ in range(300)]
            assert sum(text_likelihood(k) < 0.01 for k in keys) > 255, (alphabet, n)
            assert sum(text_likelihood(t) < 0.01 for t in texts) < 9, (alphabet, n)


def test_keys_after_equals_signs(spark):
    rng = random.Random(2)
    texts, clean = [], []
    for _ in range(40):
        key = "".join(rng.choice(ALPHABETS[4]) for _ in range(43))  # made up for the test
        for before, value, after in (("aws_secret_access_key=", key, "\n"), ("AccountKey=", key, "==;Suffix=net"),
                                     ("https://a.example/b?sig=", quote(key, safe=""), "%3D&v=1"),
                                     ('name="', key, '"')):
            texts.append(before + value + after)
            clean.append(f"{before}<random>{after}")
            assert scan(texts[-1]) == [(len(before), len(before + value), "random")], texts[-1]
    rows = spark.createDataFrame(list(zip(texts, clean)), "text string, clean string")
    assert rows.where(without_secrets("text") != rows.clean).count() == 0


def test_columns_keep_every_row(spark):
    docs = spark.createDataFrame([(t, 1) for t in TEXTS], "text string, spans int")
    rows = docs.select("text", secret_spans("text").alias("found"), without_secrets("text").alias("clean")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert [(s.start, s.end, s.kind) for s in r.found] == (scan(r.text) if r.text else [])
        assert (r.clean == r.text) == (not r.found)
    assert rows[3].clean == '<assign>"'
    assert docs.limit(0).select(without_secrets("text")).collect() == []
