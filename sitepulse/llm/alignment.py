"""Aligning the tokens that two tokenizers make of the same text.

Each tokenizer gives an incidence matrix of tokens by text bytes, held as compressed sparse rows.  The product
of one with the transpose of the other links every two tokens that share a byte.  The places where tokens of both
end cut a text into groups, and the product of the token-by-group matrices links all tokens within a group.

Over the corpus, each linked pair of ids has a count: the number of documents in which it is linked.  It tells which
token of the second vocabulary mostly stands for one of the first.  Most links are of few pairs, so tasks look
those up in a table of bounded size; the others are joined to their counts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.llm.byte_tokens import RANKS, encoding
from sitepulse.llm.corpus import in_slices, read_corpus_table, staged, vocabulary_file

PIECES = "piece_bpe_32k.model"
#: Pairs whose counts every task holds, 17 bytes each.
FREQUENT = 1_000_000
#: Distinct pairs that a task counts before it passes them on.
COUNTED_PAIRS = 4_000_000
#: An id pair is stored as one number: the first id times this, plus the second.  Both vocabularies have fewer ids.
SECOND = 1 << 20


class Rows(NamedTuple):
    """A matrix of zeros and ones as compressed sparse rows: the ones of row i are in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Where the product of two matrices isn't zero, by rows and then columns.

    Row by row, the rows of ``right`` that a row of ``left`` names are merged (Gustavson's method).
    """
    row = np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts))
    if len(right.columns) == len(right.starts) - 1 and (np.diff(right.starts) == 1).all():  # one entry a row
        column = right.columns[left.columns]
    else:
        sizes = np.diff(right.starts)[left.columns]
        first = np.repeat(right.starts[left.columns] - np.cumsum(sizes) + sizes, sizes)
        row, column = np.repeat(row, sizes), right.columns[first + np.arange(len(first))]
    if ((row[1:] == row[:-1]) & (column[1:] < column[:-1])).any():
        order = np.lexsort((column, row))
        row, column = row[order], column[order]
    new = np.concatenate(([True], (row[1:] != row[:-1]) | (column[1:] != column[:-1])))[:len(row)]
    return row[new], column[new]


def transposed(matrix: Rows, n_columns: int) -> Rows:
    """The same matrix with rows and columns exchanged."""
    order = np.argsort(matrix.columns, kind="stable")
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    return Rows(np.concatenate(([0], np.cumsum(np.bincount(matrix.columns, minlength=n_columns)))), rows[order])


def token_bytes(lengths: np.ndarray) -> Rows:
    """Tokens by bytes, for tokens that lie end to end."""
    ends = np.cumsum(lengths)
    return Rows(np.concatenate(([0], ends)), np.arange(ends[-1] if len(ends) else 0))


def byte_tokens(lengths: np.ndarray) -> Rows:
    """Bytes by tokens, for tokens that lie end to end: each byte is in one."""
    return Rows(np.arange(int(lengths.sum()) + 1), np.repeat(np.arange(len(lengths)), lengths))


def overlaps(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens (numbers of both sides) that share a byte, from the tokens' lengths over the same bytes."""
    return product(token_bytes(first), byte_tokens(second))


def groups(first: np.ndarray, second: np.ndarray) -> tuple[Rows, Rows]:
    """Tokens by groups for both sides: a group ends where tokens of both end."""
    ends = np.cumsum(first), np.cumsum(second)
    cuts = np.intersect1d(*ends, assume_unique=True)
    return tuple(Rows(np.arange(len(side) + 1), np.searchsorted(cuts, side)) for side in ends)


def shared_groups(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens that are in the same group.  A long group has very many."""
    left, right = groups(first, second)
    return product(left, transposed(right, int(right.columns[-1]) + 1 if len(right.columns) else 0))


class Tokenizers:
    """Both vocabularies: encoders, the bytes of each id and their numbers."""

    def __init__(self, ranks: str, model: str) -> None:
        self.first = encoding(ranks)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=base64.b64decode(model))
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes = ([self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)],
                      [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self.lengths = tuple(np.array(list(map(len, side)), np.int64) for side in self.bytes)

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Ids of each text by both; none for an empty text or one that the second's ids don't give back byte for byte.

        Ids of the first, which works on bytes, always do.
        """
        named, out = self.bytes[1].__getitem__, []
        for text, second in zip(texts, self.second.encode([t or "" for t in texts], num_threads=1), strict=True):
            same = text and b"".join(map(named, second)) == b" " + text.encode()
            out.append((self.first.encode_ordinary(" " + text), second) if same else ([], []))
        return out


@lru_cache(maxsize=2)
def tokenizers(ranks: str, model: str) -> Tokenizers:
    """Both encoders, once a worker."""
    return Tokenizers(ranks, model)


def model_file(path: str) -> str:
    """The bytes of a sentencepiece model as base64 text."""
    with open(path, "rb") as file:
        return base64.b64encode(file.read()).decode()


def encode_both(docs: DataFrame, ranks: str, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Store both tokenizers' ids of the whole texts: ``row`` (a unique number), ``doc_id``, ``first`` and ``second``.

    A text with a space before it is encoded, and special tokens' names in it are plain text.  Null and empty texts have
    no ids, nor have texts that either tokenizer changes.  Ids are little-endian, of 2 bytes if all of the vocabulary fit, else 4.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = plain.drop("text").schema.add("first", "binary").add("second", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(ranks, model)
        kinds = ["<u2" if len(side) <= 1 << 16 else "<u4" for side in both.lengths]
        for batch in in_slices(batches, "text"):
            ids = [[np.array(side, kind).tobytes() for side, kind in zip(pair, kinds, strict=True)] for pair in both.encode(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(side, pa.binary()) for side in zip(*ids, strict=True)]], names=schema.names)

    return staged(plain.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "both-tokens")


class Aligned(NamedTuple):
    """The tokens of some documents laid end to end."""

    ids: tuple[np.ndarray, np.ndarray]
    lengths: tuple[np.ndarray, np.ndarray]
    owners: tuple[np.ndarray, np.ndarray]  # the document of each token
    links: tuple[np.ndarray, np.ndarray]
    pairs: np.ndarray  # the id pair of each link


def align(first: pa.Array, second: pa.Array, both: Tokenizers) -> Aligned:
    """Overlaps of the tokens of a batch: both sides of a document have the same bytes, so documents stay apart."""
    ids, owners = [], []
    for side, size in zip((first, second), both.lengths, strict=True):
        kind = np.dtype("<u2" if len(size) <= 1 << 16 else "<u4")
        rows = side.to_pylist()
        ids.append(np.frombuffer(b"".join(rows), kind).astype(np.int64))
        owners.append(np.repeat(np.arange(len(rows)), [len(row) // kind.itemsize for row in rows]))
    lengths = tuple(size[i] for size, i in zip(both.lengths, ids, strict=True))
    links = overlaps(*lengths)
    return Aligned(tuple(ids), lengths, tuple(owners), links, ids[0][links[0]] * SECOND + ids[1][links[1]])


def pair_counts(tokens: DataFrame, ranks: str, model: str) -> DataFrame:
    """For each id pair that is linked anywhere: ``pair``, ``count`` (documents that hold it linked) and ``best``.

    ``best`` is whether no other pair of the same first id has a higher count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, kept = tokenizers(ranks, model), [np.zeros((0, 2), np.int64)]

        def merged() -> np.ndarray:
            pairs, counts = np.concatenate(kept).T
            distinct, place = np.unique(pairs, return_inverse=True)
            return np.stack([distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)], axis=1)

        for batch in in_slices(batches, "first"):
            found = align(batch.column(0), batch.column(1), both)
            owned = np.unique((found.owners[0][found.links[0]] << 40) + found.pairs)  # once a document
            kept.append(np.stack(np.unique(owned & (1 << 40) - 1, return_counts=True), axis=1))
            if sum(map(len, kept)) > COUNTED_PAIRS:
                kept = [merged()]
                if len(kept[0]) > COUNTED_PAIRS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(side) for side in kept.pop().T], names=["pair", "count"])
                    kept = [np.zeros((0, 2), np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(side) for side in merged().T], names=["pair", "count"])

    counts = tokens.select("first", "second").mapInArrow(run, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.floor(F.col("pair") / SECOND)))  # at most one row for each second id
    return staged(counts.withColumn("best", F.col("count") == highest), "pair-counts")


def marked_ids(n: int) -> pa.Array:
    """Each id below ``n`` as text with each of the marks that may follow it."""
    return pa.array([f"{i}{mark}" for i in range(n) for mark in (",", "|", ";", "")])


def group_texts(found: Aligned, names: pa.Array, n_docs: int) -> tuple[pa.Array, np.ndarray]:
    """Each document's groups as text (ids joined by ``,``, sides by ``|``, groups by ``;``), and how many it has.

    ``names`` are the ``marked_ids``.
    """
    sides = [side.columns for side in groups(*found.lengths)]
    group, ids, owner = np.concatenate(sides), np.concatenate(found.ids), np.concatenate(found.owners)
    place = 2 * group + np.repeat([0, 1], list(map(len, sides)))
    order = np.argsort(place, kind="stable")
    place, ids, owner = place[order], ids[order], owner[order]
    group_ends = np.append(place[1:] // 2 != place[:-1] // 2, True)[:len(place)]
    mark = np.where(group_ends, 2, np.append(place[1:] != place[:-1], True)[:len(place)])
    mark[np.append(owner[1:] != owner[:-1], True)[:len(owner)]] = 3
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=n_docs)))
    parts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names.take(pa.array(4 * ids + mark)))
    return pc.binary_join(parts, ""), np.bincount(owner[group_ends], minlength=n_docs)


def align_documents(docs: DataFrame, ranks: str, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the two tokenizers' tokens of each document fit together.

    Columns: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (overlapping tokens), ``n_best`` (links whose pair
    is the first id's commonest in the corpus), ``count_sum`` (the pairs' counts over all links) and ``groups`` (the ids of each
    group as text).  A document without ids has zeros and an empty text; each row of ``docs`` is a document of its own.
    """
    tokens = encode_both(docs, ranks, model, doc_id, text)
    counts = pair_counts(tokens, ranks, model)
    frequent = counts.orderBy(F.col("count").desc(), "pair").limit(FREQUENT).toArrow().sort_by("pair")
    table = docs.sparkSession.sparkContext.broadcast([frequent.column(i).to_numpy() for i in range(3)])
    sums = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = tokens.select("row", "doc_id").schema
    for name in sums:
        schema.add(name, "long")
    schema.add("groups", "string").add("rare", T.ArrayType(T.LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, (known, count, best) = tokenizers(ranks, model), table.value
        names = marked_ids(max(map(len, both.lengths)))
        for batch in in_slices(batches, "first"):
            found, n = align(batch.column(2), batch.column(3), both), batch.num_rows
            owner = found.owners[0][found.links[0]]
            at = np.minimum(np.searchsorted(known, found.pairs), max(len(known) - 1, 0))
            seen = known[at] == found.pairs if len(known) else np.zeros(0, bool)
            texts, n_groups = group_texts(found, names, n)
            links = np.bincount(owner, minlength=n)
            columns = [*[np.bincount(o, minlength=n) for o in found.owners], n_groups, links,
                       np.bincount(owner[seen & best[at]], minlength=n)]
            total = np.diff(np.append(0, np.cumsum(np.where(seen, count[at], 0)))[np.append(0, np.cumsum(links))])
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(owner[~seen], minlength=n))), pa.int32()), pa.array(found.pairs[~seen]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *[pa.array(c.astype(np.int64)) for c in (*columns, total)],
                 texts, rare], names=schema.names)

    aligned = tokens.select("row", "doc_id", "first", "second").mapInArrow(run, schema)
    if frequent.num_rows < FREQUENT:  # all pairs were at hand
        return aligned.drop("row", "rare")
    aligned = staged(aligned, "aligned")
    rare = aligned.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count(F.lit(1)).alias("links"))
    missing = rare.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links"))).alias("more_best"), F.sum(F.col("links") * F.col("count")).alias("more"))
    return aligned.join(missing, "row", "left").select(
        "doc_id", *sums[:4], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups")


def alignment_digests(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The alignment of all documents, with each one's groups as SHA-256 (empty without tokens)."""
    model = model_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES))
    found = align_documents(read_corpus_table(spark, data_dir), vocabulary_file(RANKS, folder), model)
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return found.withColumn("groups_sha256", digest).drop("groups")
