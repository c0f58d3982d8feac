"""Alignment of two tokenizers against comparing all pairs of tokens, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sitepulse.llm import alignment as A
from sitepulse.llm.bpe import byte_letters
from sitepulse.llm.byte_tokens import RANKS
from sitepulse.llm.corpus import vocabulary_file


def _texts():
    rng = random.Random(5)
    words = ["stones", "Größe", "walked,", "unbelievably", "12345", "入门", "\U0001F600", "niño's", "x"]
    prose = [" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(40)]
    return prose + prose[:5] + [None, "", " ", "  two  spaces ", "tab\tand\nline", "a▁b", "<|endoftext|> <s> </s> <0x41>", "a\x00b",
                                "é́", "ﬁ", "　wide", "ab" * 3000, "a\r\nb "]


def _plain(rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, A.PIECES))
    letters, out = byte_letters(), []
    for doc_id, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in a]
        b = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            a, b = [], []
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            spans.append([(i, end - len(t), end) for (i, t), end in zip(side, ends, strict=True)])
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, s, _ in side if low <= s < high) for side in spans) for low, high in zip([0, *cuts], cuts, strict=False)]
        out.append((doc_id, len(a), len(b), links, groups))
    counts = Counter(pair for *_, links, _ in out for pair in set(links))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return Counter((d, a, b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), ";".join(groups))
                   for d, a, b, links, groups in out)


@pytest.mark.parametrize("frequent", [A.FREQUENT, 20])
def test_alignment_equals_comparing_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(A, "FREQUENT", frequent)
    texts = _texts()
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, pair string, row int").repartition(3)
    found = A.align_documents(docs, vocabulary_file(RANKS), A.model_file(os.path.join(os.environ["TOKENIZER_DIR"], A.PIECES)))
    assert Counter(tuple(r) for r in found.collect()) == _plain(rows)
    assert found.limit(0).count() == 0


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert A.align_documents(docs, vocabulary_file(RANKS), A.model_file(os.path.join(os.environ["TOKENIZER_DIR"], A.PIECES))).collect() == []


def test_products_equal_dense_ones():
    rng = np.random.default_rng(0)
    left, right = rng.random((9, 7)) < 0.4, rng.random((7, 8)) < 0.4

    def rows(dense):
        return A.Rows(np.append(0, np.cumsum(dense.sum(axis=1))), np.nonzero(dense)[1])

    want = np.nonzero(left.astype(int) @ right)
    assert all(map(np.array_equal, A.product(rows(left), rows(right)), want))
    assert all(map(np.array_equal, A.transposed(rows(left), 7), rows(left.T)))
    first, second = np.array([1, 2, 3, 1, 1]), np.array([3, 2, 1, 2])
    assert list(zip(*map(np.ndarray.tolist, A.shared_groups(first, second)), strict=True)) == [
        (0, 0), (1, 0), (2, 1), (2, 2), (3, 3), (4, 3)]
