"""Ranked lexical search over bit-sliced Bloom signatures.

Each document has a Bloom signature of its terms, and signatures are stored bit by bit: one row of
the bitmap holds one signature bit of every document in a block.  The documents that may hold a term are
the AND of the term's few rows.  A term is filed again for each number of occurrences in ``LEVELS`` that it
reaches, so the rows also bound how often it occurs.  The weighted sum of these bounds over a query's terms is
never below the document's score.

A search takes the documents with the highest bounds, scores these exactly, and so learns what the k-th
best document scores at least.  Then every document whose bound reaches that is scored exactly, from its text.

Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.corpus import in_slices, read_corpus_table, staged
from sitepulse.operators.ranking import top_k_per_group

BEST = 10
#: How many times as many documents are scored to learn what the k-th best has at least: a few bounds are far too high.
FIRST_LOOK = 4
#: Numbers of occurrences at which a term is filed again.
LEVELS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 50)
#: Rows of the bitmap for each filed term, and the least signature bits for each.
ROWS, BITS = 6, 12
SLICE_BYTES = 8 << 20
QUERIES_TOGETHER = 256
#: Queries of up to so many terms (24 bytes each) are broadcast; else they are sent to parts of about so many blocks.
BROADCAST_TERMS, BLOCKS_TOGETHER = 500_000, 16
CACHED_TERMS = 1_000_000
#: Stands for a null document id, which comes after all others.
NO_ID = np.iinfo(np.int64).max
SEPARATED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
INDEX = ("ids binary, prints binary, lengths binary, width int, slices binary, terms binary, holders binary, "
         "n_docs long, n_terms long")


def split_terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order and with repeats."""
    return (text or b"").translate(SEPARATED).split()


class _Prints(dict):
    """64-bit hashes of terms, kept for those met before."""

    def __missing__(self, term: bytes) -> int:
        if len(self) > CACHED_TERMS:
            self.clear()
        self[term] = found = xxhash.xxh64_intdigest(term)
        return found


def rows_of(prints: np.ndarray, level: int, width: int) -> np.ndarray:
    """The ``ROWS`` bitmap rows (of ``width``, a power of two times ``BITS``) of each term at a level."""
    mixed = (prints ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    first, step = mixed & np.uint64(0xFFFFFFFF), (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32) | np.uint64(1)
    return ((first[:, None] + step[:, None] * np.arange(ROWS, dtype=np.uint64)) % np.uint64(width)).astype(np.int64)


def signatures(texts: list[bytes | None], known: dict[bytes, int]) -> Iterator[tuple]:
    """Blocks of documents of like size: which they are, their lengths, the bitmap's width and its rows.

    The first block also has the sorted hashes of the terms of all texts and in how many each is.
    """
    rows = list(map(split_terms, texts))
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    prints = np.fromiter(map(known.__getitem__, chain.from_iterable(rows)), np.uint64, int(lengths.sum()))
    order = np.argsort(prints, kind="stable")  # documents stay in order within a term
    prints, owner = prints[order], np.repeat(np.arange(len(rows)), lengths)[order]
    starts = np.flatnonzero(np.concatenate(([True], (prints[1:] != prints[:-1]) | (owner[1:] != owner[:-1]))[:len(prints)]))
    times = np.diff(np.append(starts, len(prints)))
    prints, owner = prints[starts], owner[starts]
    terms, holders = np.unique(prints, return_counts=True)
    filed = sum(np.bincount(owner[times >= level], minlength=len(rows)) for level in LEVELS)
    kinds = np.ceil(np.log2(np.maximum(filed, 8))).astype(np.int64)
    for kind in np.unique(kinds):
        which = np.flatnonzero(kinds == kind)
        width, column = BITS << int(kind), np.full(len(rows), -1)
        column[which] = np.arange(len(which))
        bitmap = np.zeros((width, -(-len(which) // 8) * 8), bool)
        mine = column[owner] >= 0
        for level in LEVELS:
            entries = mine & (times >= level)
            bitmap[rows_of(prints[entries], level, width), column[owner[entries], None]] = True
        yield which, lengths[which], width, np.packbits(bitmap, axis=1), terms, holders
        terms, holders = terms[:0], holders[:0]


def index_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Store an index of the whole texts of all documents; a null text has no terms.

    Each row is a block of documents of like size.  Rows of ``docs`` are told apart by id and text.
    """
    plain = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(int(NO_ID))).alias("key"), F.xxhash64(text).alias("print"),
                        F.col(text).cast("binary").alias("text"))
    names = [column.split(" ")[0] for column in INDEX.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Prints()
        for batch in batches:
            for part in in_slices([batch], "text", SLICE_BYTES):
                keys, prints = (part.column(i).to_numpy() for i in range(2))
                for which, lengths, width, bitmap, terms, holders in signatures(part.column(2).to_pylist(), known):
                    row = [keys[which].tobytes(), prints[which].tobytes(), lengths.tobytes(), width, bitmap.tobytes(),
                           terms.tobytes(), holders.astype(np.int64).tobytes(), int((lengths > 0).sum()), int(lengths.sum())]
                    kinds = [pa.binary()] * 3 + [pa.int32()] + [pa.binary()] * 3 + [pa.int64()] * 2
                    yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

    return staged(plain.mapInArrow(run, INDEX), "search-index")


def _query_terms(queries: DataFrame, item_id: str, text: str) -> DataFrame:
    """``item_id``, ``query`` (hash of the text), ``term``, its hash ``print`` and its ``repeats``, for distinct queries."""
    plain = queries.select(F.col(item_id).alias("item_id"), F.xxhash64(text).alias("query"),
                           F.col(text).cast("binary").alias("text")).distinct()
    schema = plain.drop("text").schema.add("term", "binary").add("print", "long").add("repeats", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(split_terms(text)) for text in batch.column(2).to_pylist()]
            owner = pa.array(np.repeat(np.arange(len(counts)), [len(c) for c in counts]))
            terms = [term for c in counts for term in c]
            prints = np.array([xxhash.xxh64_intdigest(t) for t in terms], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(terms, pa.binary()), pa.array(prints),
                 pa.array([n for c in counts for n in c.values()], pa.int64())], names=schema.names)

    return plain.mapInArrow(run, schema)


def _meet(index: DataFrame, together: DataFrame, groups: int, parts: int) -> DataFrame:
    """Each block of the index beside each group of queries.

    With 0 ``parts``, the queries are few enough to be broadcast.  Otherwise each group goes to every one of ``parts``
    parts of the index, so that no task gets all blocks.
    """
    blocks = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    if not parts:
        return blocks.join(F.broadcast(together), "group")
    everywhere = together.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")).join(everywhere, ["group", "part"])


def _holders(index: DataFrame, terms: DataFrame, groups: int, parts: int) -> DataFrame:
    """In how many documents each of the hashes in ``terms`` (``group``, ``print``) occurs."""
    together = terms.distinct().groupBy("group").agg(F.collect_list("print").alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, holders, wanted in zip(*batch.columns, strict=True):
                have, counts = np.frombuffer(terms.as_py(), np.uint64), np.frombuffer(holders.as_py(), np.int64)
                ask = wanted.values.to_numpy()
                at = np.minimum(np.searchsorted(have, ask.view(np.uint64)), len(have) - 1)
                hit = have[at] == ask.view(np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(ask[hit]), pa.array(counts[at[hit]])], names=["print", "holders"])

    met = _meet(index.where(F.octet_length("terms") > 0).select("ids", "terms", "holders"), together, groups, parts)
    found = met.select("terms", "holders", "wanted").mapInArrow(run, "print long, holders long")
    return found.groupBy("print").agg(F.sum("holders").alias("holders"))


def _gain(times: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of its weight, by its occurrences and the document's relative size."""
    return 1_000_000_000 * times // (1000 * times + 8 * size)


def _sizes(lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    return 25 + 75 * lengths * n_docs // max(n_terms, 1)


def levels_reached(prints: np.ndarray, width: int, slices: np.ndarray) -> np.ndarray:
    """For each term and document, how many of ``LEVELS`` the term's number of occurrences reaches at most."""
    reached = np.zeros((len(prints), slices.shape[1] * 8), np.uint8)
    alive, before = np.arange(len(prints)), None
    for level in LEVELS:
        rows = np.bitwise_and.reduce(slices[rows_of(prints[alive], level, width)], axis=1)
        if before is not None:
            rows &= before
        some = rows.any(axis=1)
        alive, before = alive[some], rows[some]
        if not len(alive):
            break
        reached[alive] += np.unpackbits(before, axis=1)
    return reached


def _candidates(index: DataFrame, queries: DataFrame, groups: int, parts: int, totals: tuple[int, int], most: int) -> DataFrame:
    """Documents to score for each query, with their bounds.

    Those are the ``most`` with the highest bounds of each block, or, where ``queries`` has the score ``least`` and the
    id ``last`` of a document that is k-th best at worst, all that may come before it.
    """
    together = queries.groupBy("group").agg(F.collect_list(F.struct("number", "prints", "weights", "least", "last")).alias("asked"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, prints, lengths, width, slices, asked in zip(*batch.columns, strict=True):
                ids, prints, lengths = (np.frombuffer(column.as_py(), np.int64) for column in (ids, prints, lengths))
                bitmap = np.frombuffer(slices.as_buffer(), np.uint8).reshape(width.as_py(), -1)
                size = _sizes(lengths, *totals)
                highest = [0, *[level - 1 for level in LEVELS[1:]]]
                gains = np.stack([_gain(np.int64(times), size) for times in highest] + [np.full(len(ids), 1_000_000)])
                numbers, hashes, weights, least, last = asked.values.flatten()
                distinct, place = np.unique(hashes.flatten().to_numpy().view(np.uint64), return_inverse=True)
                reached = levels_reached(distinct, width.as_py(), bitmap)[:, :len(ids)]
                ends, weight, columns = np.cumsum(pc.list_value_length(hashes).to_numpy()), weights.flatten().to_numpy(), np.arange(len(ids))
                for i, (number, end) in enumerate(zip(numbers.to_pylist(), ends.tolist(), strict=True)):
                    mine = slice(ends[i - 1] if i else 0, end)
                    bound = weight[mine] @ gains[reached[place[mine]], columns]
                    if least[i].is_valid:
                        lowest, after = least[i].as_py(), last[i].as_py()
                        keep = np.flatnonzero((bound > 0) & ((bound > lowest) | ((bound == lowest) & (ids <= after))))
                    else:
                        keep = np.lexsort((ids, -bound))[:most]
                        keep = keep[bound[keep] > 0]
                    if len(keep):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(keep), number)), pa.array(ids[keep]), pa.array(prints[keep]), pa.array(bound[keep])],
                            names=["number", "key", "print", "bound"])

    blocks = index.select("ids", "prints", "lengths", "width", "slices")
    met = _meet(blocks, together, groups, parts).select("ids", "prints", "lengths", "width", "slices", "asked")
    return met.mapInArrow(run, "number long, key long, print long, bound long")


def _scored(candidates: DataFrame, docs: DataFrame, queries: DataFrame, totals: tuple[int, int]) -> DataFrame:
    """Exact scores of the candidates from the documents' texts."""
    pairs = candidates.select("number", "key", "print").distinct().join(queries.select("number", "terms", "weights"), "number")
    rows = docs.join(pairs, ["key", "print"]).select("number", "key", "doc_id", "text", "terms", "weights")
    schema = rows.select("number", "key", "doc_id").schema.add("score", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text, terms, weights in zip(*batch.columns[3:], strict=True):
                counts = Counter(split_terms(text.as_py()))
                size = int(_sizes(np.int64(counts.total()), *totals))
                scores.append(sum(weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * size))
                                  for term, weight in zip(terms.as_py(), weights.as_py(), strict=True) if term in counts))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(scores, pa.int64())], names=schema.names)

    return rows.mapInArrow(run, schema).where("score > 0")


def search(index: DataFrame, docs: DataFrame, queries: DataFrame, k: int = BEST, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``index`` is that of ``docs``.  Only documents with a score above 0 count; equal scores go by ascending id,
    null ids last.  Repeated rows of ``docs`` are documents of their own; repeated queries are answered once.
    A query without terms, as one of null text, has no result.
    """
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(int(NO_ID))).alias("key"), F.xxhash64(text).alias("print"),
                        F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    n_docs, n_terms, blocks = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0)), F.count("*")).first()
    totals = (n_docs, n_terms)
    groups = max(1, -(-queries.count() // QUERIES_TOGETHER))
    number = F.xxhash64("item_id", "query")
    terms = staged(_query_terms(queries, item_id, query_text).withColumns(
        {"number": number, "group": F.pmod(F.xxhash64("print"), F.lit(groups)).cast("int")}), "query-terms")
    parts = 0 if groups == 1 and terms.count() <= BROADCAST_TERMS else -(-blocks // BLOCKS_TOGETHER) or 1
    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("holders") + 1))).cast("long") * F.col("repeats")
    weighted = terms.join(_holders(index, terms.select("group", "print"), groups, parts), "print").withColumn("weight", weight)
    entries = F.collect_list(F.struct("print", "weight", "term")).alias("entries")
    asked = weighted.groupBy("item_id", "query", "number").agg(entries).select(
        "item_id", "number", F.pmod("number", F.lit(groups)).cast("int").alias("group"), F.col("entries.print").alias("prints"),
        F.col("entries.weight").alias("weights"), F.col("entries.term").alias("terms"))
    asked = staged(asked, "queries")
    none = F.lit(None).cast("long")
    order = [F.col("bound").desc(), F.col("key")]
    look = FIRST_LOOK * k
    high = top_k_per_group(_candidates(index, asked.withColumns({"least": none, "last": none}), groups, parts, totals, look),
                           ["number"], order, look, ["key", "print"])
    first = _scored(high, texts, asked, totals)
    best = [F.col("score").desc(), F.col("key")]
    kth = top_k_per_group(first, ["number"], best, k, ["key"]).where(F.col("rank") == k)
    limits = asked.join(kth.select("number", F.col("score").alias("least"), F.col("key").alias("last")), "number", "left")
    limits = limits.withColumns({"least": F.coalesce("least", F.lit(0)), "last": F.coalesce("last", F.lit(int(NO_ID)))})
    scored = _scored(staged(_candidates(index, limits, groups, parts, totals, k), "candidates"), texts, asked, totals)
    ranked = top_k_per_group(scored, ["number"], best, k, ["key"])
    return ranked.join(asked.select("number", "item_id"), "number").select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    docs = read_corpus_table(spark, data_dir)
    return search(index_documents(docs), docs, read_corpus_table(spark, data_dir, "benchmark"))
