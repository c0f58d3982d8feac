"""Byte-pair encoding and decoding with a published vocabulary.

Each word is held as a contiguous array of parts with the merge rank of every adjacent
pair beside it.  The least rank of the word is sought, that boundary is deleted, and the
ranks on either side are looked up again, until no pair has a rank.  Words of a batch are
merged side by side in one flat array, so each step is a few vector operations.

Texts repeat most of their words, so a worker keeps the ids of words it has seen, up to
``CACHED_WORDS``; beyond that it starts anew.  Results do not depend on the cache.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitepulse.llm.corpus import in_slices, missing_from, read_corpus_table, vocabulary_file

VOCABULARY = "byte_bpe_50k.json"
CACHED_WORDS = 600_000
NO_RANK = np.iinfo(np.int64).max
#: A text may be cut before a space that stands between two other characters: no word spans it.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_DOUBLE = re.compile(r"\s\s")


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if it can be seen, else from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """Encoder and decoder for a byte-level vocabulary given as the text of its JSON file."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        ids, merges = parts["model"]["vocab"], parts["model"]["merges"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in merges]
        self.size = 1 + max(ids.values())
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        letters = byte_letters()
        self.space = next(c for c, byte in letters.items() if byte == 32)
        self.of_letter = np.zeros(1 + max(map(ord, letters)), np.int64)
        self.of_letter[[ord(c) for c in letters]] = [ids[c] for c in letters]
        self.words = Tokenizer.from_str(definition).pre_tokenizer
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.spans = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        named = [""] * (1 + max([self.size - 1, *self.special.values()]))
        for name, i in ids.items():
            named[i] = name
        self.bytes = [bytes(letters.get(c, 63) for c in name) for name in named]
        for name, i in self.special.items():
            self.bytes[i] = name.encode()
        self.known: dict[str | tuple[str], bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, or ``NO_RANK``."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def merge(self, parts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, laid end to end, and how many each has; ``parts`` are the ids of their letters."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        ranks = np.full(len(parts), NO_RANK)  # of a part with the next one in its word
        inside = np.flatnonzero(word[1:] == word[:-1])
        ranks[inside] = self.rank(parts[inside], parts[inside + 1])
        done = [(word[:0], parts[:0])]
        while len(parts):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(starts, len(word)))
            least = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            going = least != NO_RANK
            if not going.all():
                done.append((word[~going], parts[~going]))
                word, parts, ranks, least = word[going], parts[going], ranks[going], least[going]
                if not len(parts):
                    break
            hit = np.flatnonzero(ranks == least)
            # In a run such as "aaaa" every other boundary goes, from the left.
            fresh = np.concatenate(([True], np.diff(hit) > 1))
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            parts[hit] = self.merged[ranks[hit]]
            stay = np.ones(len(parts), bool)
            stay[hit + 1] = False
            changed = np.zeros(len(parts), bool)
            changed[hit] = True
            changed[np.maximum(hit - 1, 0)] = True
            before = hit[hit > 1] - 2  # the part before may itself have been merged with the next
            changed[before] = True
            word, parts, ranks, changed = word[stay], parts[stay], ranks[stay], changed[stay]
            at = np.flatnonzero(changed)
            last = (at + 1 >= len(parts)) | (word[np.minimum(at + 1, len(parts) - 1)] != word[at])
            ranks[at] = NO_RANK
            at = at[~last]
            ranks[at] = self.rank(parts[at], parts[at + 1])
        words, ids = (np.concatenate(side) for side in zip(*done, strict=True))
        return ids[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(lengths))

    def split(self, piece: str | tuple[str]) -> list[str]:
        """The words of a piece in the vocabulary's letters."""
        if isinstance(piece, tuple):
            return [word for word, _ in self.words.pre_tokenize_str(piece[0])]
        if piece.isascii() and piece.isalpha():
            return [self.space + piece]
        return [word for word, _ in self.words.pre_tokenize_str(" " + piece)]

    def learn(self, pieces: Iterable[str | tuple[str]]) -> None:
        """Encode pieces of text that are not known yet; a piece in a tuple has no space before it."""
        pieces = list(pieces)
        split = [self.split(piece) for piece in pieces]
        distinct = list(dict.fromkeys(w for words in split for w in words))
        letters = np.frombuffer("".join(distinct).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
        ids, sizes = self.merge(self.of_letter[letters], lengths)
        data, ends = ids.astype("<u4").tobytes(), np.cumsum(sizes * 4).tolist()
        found = {w: data[a:b] for w, a, b in zip(distinct, [0, *ends], ends, strict=False)}
        self.known.update((p, b"".join([found[w] for w in words])) for p, words in zip(pieces, split, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut = []
        for text in texts:
            parts = self.spans.split(text) if self.spans else [text]
            cut.append([(self.special[part],) if i % 2 else part for i, part in enumerate(parts)])
        pieces = [[p if isinstance(p, tuple) else _pieces(p) for p in parts] for parts in cut]
        distinct = set().union(*[p for parts in pieces for p in parts if isinstance(p, list)])
        if missing := missing_from(self.known, distinct, CACHED_WORDS):
            self.learn(missing)
        known = self.known.__getitem__
        return [b"".join([p[0].to_bytes(4, "little") if isinstance(p, tuple) else b"".join(map(known, p))
                          for p in parts]) for parts in pieces]

    def decode(self, ids: bytes) -> str:
        """The text of ids given as by ``encode``; bytes that are not UTF-8 become U+FFFD."""
        named = self.bytes.__getitem__
        return b"".join(map(named, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _pieces(text: str) -> list[str | tuple[str]]:
    first, *rest = _CUT.split(text) if _DOUBLE.search(text) else text.split(" ")
    return [(first,), *rest]


@lru_cache(maxsize=2)
def coder(definition: str) -> BytePairs:
    """One encoder a worker for each vocabulary."""
    return BytePairs(definition)


def _add_columns(docs: DataFrame, given: str, added: dict[str, str], convert: Callable[[list], list[list]]) -> DataFrame:
    """``docs`` with the columns ``added`` (names and types), made from column ``given``; those of the same names are replaced."""
    kept = [c for c in docs.columns if c.lower() not in {name.lower() for name in added}]
    names, made = ([f"{letter}{i}" for i in range(len(n))] for letter, n in (("c", kept), ("made", added)))
    plain = docs.select(F.col(f"`{given}`").alias("given"), *[F.col(f"`{c}`").alias(n) for c, n in zip(kept, names, strict=True)])
    schema = plain.drop("given").schema
    for name, kind in zip(made, added.values(), strict=True):
        schema.add(name, kind)
    kinds = [pa.binary() if kind == "binary" else pa.string() for kind in added.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "given"):
            new = [pa.array(values, kind) for values, kind in zip(convert(part.column(0).to_pylist()), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns[1:], *new], names=[*names, *made])

    return plain.mapInArrow(run, schema).toDF(*kept, *added)


def encode_documents(docs: DataFrame, definition: str, text: str = "text", into: str = "token_ids",
                     decoded: str | None = None) -> DataFrame:
    """``docs`` with the whole text's token ids in binary column ``into`` (unsigned 32-bit, little-endian).

    ``definition`` is the text of a vocabulary file.  Null text counts as empty and has no ids.  If
    ``decoded`` is given, that column gets the text which the ids stand for, in the same pass.
    """
    def convert(texts: list[str | None]) -> list[list]:
        ids = coder(definition).encode([t or "" for t in texts])
        return [ids, list(map(coder(definition).decode, ids))] if decoded else [ids]

    return _add_columns(docs, text, {into: "binary"} | ({decoded: "string"} if decoded else {}), convert)


def decode_documents(docs: DataFrame, definition: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids in binary column ``ids`` stand for in column ``into``; null ids give an empty text."""
    return _add_columns(docs, ids, {into: "string"}, lambda rows: [[coder(definition).decode(r or b"") for r in rows]])


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens, and SHA-256 of its ids and of the text decoded from them."""
    definition = vocabulary_file(VOCABULARY)
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return encode_documents(docs, definition, decoded="text").select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
