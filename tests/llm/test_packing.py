"""Packing: exact ids and places, few sequences, and islands that improve on plain best fit."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sitepulse.llm import packing as P
from sitepulse.llm.byte_tokens import RANKS, token_ids
from sitepulse.llm.corpus import vocabulary_file

ODD = [None, "", " ", "x", "It's\n\n  two  spaces <|endoftext|> \U0001F600 é", "na " * 3000, "a\x1cb \xa0c\x00", "  　x",
       "don'T ١٢ ²½ ͅ", "a" * 300_000, " " * 100_000 + "x", "\n" * 5000, "<|endoftext|>" * 3, "é" * 5000]


def test_ids_equal_the_tokenizer_library():
    known, ranks = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), vocabulary_file(RANKS)
    rng = random.Random(3)
    mixed = ["".join(rng.choices("ab'sé \n\t.,1²　\U0001F600<|", k=60)) for _ in range(400)]
    for text in ODD + mixed:
        assert token_ids(text, ranks).tolist() == known.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("shard_sequences", [P.SHARD_SEQUENCES, 4])
def test_every_id_has_one_place(spark, monkeypatch, shard_sequences):
    monkeypatch.setattr(P, "SHARD_SEQUENCES", shard_sequences)
    rng, size, ranks = random.Random(1), 64, vocabulary_file(RANKS)
    texts = [" ".join(rng.choices(["of", "stone", "é", "walks,"], k=rng.randrange(1, 150))) for _ in range(300)]
    texts += ["of " * 62 + "of", "of " * 63 + "of", *ODD[:9]]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[0])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, row string, shard int").repartition(3)
    pieces = P.staged(P.document_pieces(docs, ranks, size), "pieces")
    out = P.pack(pieces.drop("token_ids"), size).join(pieces.select("row", "token_ids"), "row").collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in out:
        assert len(r.token_ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.piece, r.start, r.token_ids))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= size
    for i, text in enumerate(texts):
        if i not in (0, 5):  # these are there twice
            parts = sorted(documents[i])
            assert b"".join(p[2] for p in parts) == np.append(token_ids(text, ranks), 0).astype("<u4").tobytes()
            assert [p[0] for p in parts] == list(range(len(parts))) and all(len(p[2]) == 4 * size for p in parts[1:])
            assert [p[1] for p in parts] == [0, *np.cumsum([len(p[2]) // 4 for p in parts])[:-1]]
    assert len(documents[5]) == 2 * len(documents[5][:1]) or len(documents[5]) % 2 == 0
    least = -(-sum(r.length for r in out) // size)
    assert len(sequences) <= 1.03 * least + 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert P.pack(P.staged(P.document_pieces(docs, vocabulary_file(RANKS)).drop("token_ids"), "pieces")).collect() == []


def test_islands_improve_on_best_fit():
    """Triplets that fill a bin exactly: plain best fit wastes room."""
    rng, better = np.random.default_rng(0), 0
    for seed in range(5):
        first, second = rng.integers(380, 490, 40), rng.integers(250, 310, 40)
        lengths = np.concatenate([first, second, 1000 - first - second])
        plain = P.best_fit(np.argsort(-lengths).tolist(), lengths.tolist(), [], 1000)
        found = P.evolve(lengths, [], 1000, seed, 200)[0]
        assert sorted(i for items in found for i in items) == list(range(120)) and len(found) >= 40
        assert all(lengths[items].sum() <= 1000 for items in found)
        better += len(plain) - len(found)
    assert better > 0
