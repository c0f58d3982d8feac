"""The corpus pipeline and the removal of secrets on odd rows."""

from __future__ import annotations

# Texts and secrets below are made up for the test.

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

import corpus_pipeline
from sitepulse.llm import secret_scan

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng: random.Random) -> str:
    words = ["the", "of", "and", "to", "in", "a", "is", "that", "stone", "river", "walks", "under", "grey", "sky", "boat", "morning", "slowly"]
    return ". ".join(" ".join(rng.choices(words, k=12)).capitalize() for _ in range(9)) + "."


def test_all_stages_on_odd_rows(spark):
    rng = random.Random(0)
    good = [_prose(rng) for _ in range(30)]
    secret = good[0] + " password = hunter2hunter2"
    texts = [*good, good[3], good[4] + " Amen.", secret, None, "", "x y", "a | b " * 200]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)] + [(None, good[5], None, None, None), (None,) * 5]
    docs = spark.createDataFrame([(*r, 1, "y") for r in [*rows, rows[7]]], SCHEMA + ", token_ids long, spans string")
    kept = {}
    for name, step in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(step(spark, docs, ""), "stage")
        kept[name] = docs.collect()
    assert len(kept["quality rules"]) == len(good) + 5  # near and exact copies, the secret one, and a repeated row
    assert len(kept["near copies"]) == len(good) and {r.doc_id for r in kept["near copies"]} == set(range(30))
    assert docs.columns == [*SCHEMA.replace(",", "").split(" ")[::2], "token_ids", "spans", "_token_ids"]
    assert all(r._token_ids and r.text for r in kept["tokens"])
    empty = spark.createDataFrame([], SCHEMA)
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, empty, "").count() == 0


def test_secrets_are_cut_out_where_they_were_found(spark):
    """A live secret inside a longer string that stays isn't cut there; overlapping finds share one mask."""
    key = hashlib.sha256(b"x").hexdigest()
    longer = f"q{key}Q"  # copied by many owners as part of an assignment
    texts = [(i, f"see token={longer} here", f"o{i}") for i in range(6)] + [(9, f"token={longer} and secret: {key}!", "o1"), (10, f"só {key[::-1]} é", "o2")]
    clean = {r.doc_id: r.text for r in secret_scan.remove_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()}
    found = {r.doc_id: r for r in secret_scan.scan_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()}
    for doc_id, text, _ in texts:
        want, at = "", 0
        for start, end in sorted((s.start, s.end) for s in found[doc_id].live):
            if start >= at:
                want += text[at:start] + secret_scan.MASK
            at = max(at, end)
        assert clean[doc_id] == want + text[at:]
    assert clean[10] == f"só {secret_scan.MASK} é"


def test_a_text_with_very_many_finds(spark):
    rng = random.Random(2)
    text = " é ".join("%032x" % rng.getrandbits(128) for _ in range(30_000))
    began = time.monotonic()
    spans = spark.createDataFrame([(text,)], "text string").select(secret_scan._spans(F.col("text"), "hex").alias("s")).first().s
    assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer("[0-9a-f]{24,}", text)]
    assert time.monotonic() - began < 30
