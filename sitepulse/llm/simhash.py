"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint holds, for each bit, whether most of its word shingles'
hashes have it set; near copies differ in few bits.  To find all fingerprints within
``radius`` bits without comparing all pairs, each is filed in ``2**(radius + 1) - 1``
tables under some of its bits.  The masks that choose those bits are structured, not
random: whatever ``radius`` bits two fingerprints differ in, at least one mask avoids them
all, so every such pair meets in some table.

Only distinct fingerprints are compared, so exact copies cost nothing.  Where very many
distinct ones meet under one mask, the same masks are laid over the bits that are left,
again and again, so the work does not grow with the square of a group.
Links are reduced to one link a fingerprint before Spark joins them into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.components import connected_components
from sitepulse.llm.corpus import free_names, read_corpus_table, staged

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
#: Groups up to this size are compared pair by pair in one vectorised pass.
SMALL_GROUP = 32
#: Groups up to this size are walked from neighbour to neighbour; larger ones are split further if they are spread out.
WALKED_GROUP = 20_000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as an unsigned number; 0 without words.

    A-Z is lower-cased and words are split at ASCII white space.  A text of fewer words
    is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest, n = xxhash.xxh64_intdigest, len(words) - shingle_words + 1
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(
        starts[:n].tolist(), ends[shingle_words - 1:].tolist(), strict=True)), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 15):  # bounds memory for very long texts
        block = hashes[i:i + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, columns: list[str], text: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The given columns of ``docs`` and ``fingerprint`` (its bits as a signed long)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(0)]
            prints = pa.array(np.array(found, np.uint64).view(np.int64), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], prints], names=[*columns, "fingerprint"])

    given = docs.select(F.col(text).cast("binary").alias("_text"), *columns)
    schema = docs.select(*columns).schema.add("fingerprint", "long")
    return given.mapInArrow(run, schema)


def covering_masks(places: list[int], radius: int) -> np.ndarray:
    """Masks over the bits at ``places``; any ``radius`` of these avoid at least one mask.

    Each place gets a non-zero code of ``radius + 1`` bits, and a mask holds the places whose
    code shares an odd number of bits with the mask's number.  ``radius`` codes cannot span all
    numbers, so some number is even with them all.  Codes of one bit come first: then no mask is
    empty, even over few places.
    """
    order = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    codes = [order[i % len(order)] for i in range(len(places))]
    return np.array([sum(1 << place for place, code in zip(places, codes, strict=True) if (code & number).bit_count() % 2)
                     for number in range(1, 2 ** (radius + 1))], np.uint64)


def links_within(prints: np.ndarray, groups: np.ndarray, free: list[list[int]], which: np.ndarray,
                 radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of fingerprints of one group that differ in at most ``radius`` bits.

    ``groups`` is sorted; ``free[which[i]]`` are the bits in which members of ``i``'s group may differ.
    """
    if not len(prints):
        return []
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    sizes = np.diff(np.append(starts, len(groups)))
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    found = []
    p, g = prints[small], groups[small]
    for lag in range(1, int(sizes[sizes <= SMALL_GROUP].max(initial=0))):
        near = (g[lag:] == g[:-lag]) & (np.bitwise_count(p[lag:] ^ p[:-lag]) <= radius)
        found.append((p[lag:][near], p[:-lag][near]))
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        found += dense_links(prints[start:start + size], free[which[start]], radius)
    return found


def dense_links(prints: np.ndarray, places: list[int], radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The same for one large group.

    A group of moderate size, or one that mostly lies close together, is walked from neighbour to
    neighbour.  In others the covering masks are laid over the bits left at ``places``.
    """
    close = (np.bitwise_count(prints ^ prints[0]) <= 2 * radius).mean() > 0.5
    if len(prints) <= WALKED_GROUP or close or len(places) <= 2 * radius:
        return [walk(prints, radius)]
    found = []
    for mask in covering_masks(places, radius):
        keys = prints & mask
        order = np.argsort(keys, kind="stable")
        left = [place for place in places if not int(mask) >> place & 1]
        links = links_within(prints[order], keys[order], [left], np.zeros(len(prints), np.int8), radius)
        found += [forest(links)]
    return found


def walk(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint to the first one of those it is joined with.

    Those reached are compared only with those not reached yet, so a close group takes few steps.
    """
    left, nodes, roots = prints, [prints[:0]], [prints[:0]]
    while len(left):
        root, left = left[0], left[1:]
        edge = np.array([root])
        while len(edge) and len(left):
            near = np.zeros(len(left), bool)
            for one in edge[:16]:
                near |= np.bitwise_count(left ^ one) <= radius
            edge = np.concatenate((edge[16:], left[near]))
            nodes.append(left[near])
            roots.append(np.full(near.sum(), root))
            left = left[~near]
    return np.concatenate(nodes), np.concatenate(roots)


def forest(links: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints, each to the smallest one it is joined with."""
    if not links:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    a, b = (np.concatenate(side) for side in zip(*links, strict=True))
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            break
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(a, b)``: links that join exactly the fingerprints within ``radius`` bits, directly or by others.

    ``prints`` holds distinct values in its column ``fingerprint``.
    """
    masks = covering_masks(list(range(BITS)), radius)
    free = [[place for place in range(BITS) if not int(mask) >> place & 1] for mask in masks]
    filed = prints.select("fingerprint", F.posexplode(F.array(*[F.lit(int(m)) for m in masks.view(np.int64)])).alias("t", "mask"))
    filed = filed.select(F.col("t").cast("short").alias("t"), "fingerprint", F.xxhash64(
        "t", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key")).repartition("key").select("t", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy().view(np.uint64)) for b in batches]
        if not parts:
            return
        table, values = (np.concatenate(side) for side in zip(*parts, strict=True))
        keys = values & masks[table]
        order = np.lexsort((keys, table))
        table, keys, values = table[order], keys[order], values[order]
        group = np.cumsum(np.concatenate(([False], (table[1:] != table[:-1]) | (keys[1:] != keys[:-1]))))
        a, b = forest(links_within(values, group, free, table, radius))
        for i in range(0, len(a), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(x[i:i + (1 << 16)].view(np.int64)) for x in (a, b)], names=["a", "b"])

    return filed.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row: the group of near copies it is in.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and groups are
    what links connect; ``component_id`` is the smallest id of the group.  Null and blank texts
    have fingerprint 0 and are linked like others.  Repeated rows each appear.  Null ids are
    passed over when the smallest id is sought; a group without any other id has a null one.
    """
    prints = staged(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                      ["doc_id"], "text", shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, radius))
    joined = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(joined.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest id of each group stays.

    Rows are told apart by 128-bit hashes of id and text.  Of rows equal in both, one stays.
    """
    name, order = free_names(docs, "text_hash", "nth")
    key = F.struct(F.xxhash64(F.col(doc_id), F.col(text)), F.xxhash64(F.lit(1), F.col(doc_id), F.col(text)))
    keyed = docs.withColumn(name, key)
    narrow = keyed.select(F.struct(F.col(doc_id).isNull().alias("none"), F.col(doc_id).alias("id"),
                                   F.col(name).alias("hash")).alias("doc_id"), F.col(text).alias("text"))
    kept = near_duplicates(narrow).where(F.col("doc_id") == F.col("component_id")).select(
        F.col("doc_id.hash").alias(name)).distinct()
    found = keyed.join(staged(kept, "kept-documents"), name, "left_semi")
    return found.dropDuplicates([name]).drop(name, order)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of near copies of every document."""
    found = near_duplicates(read_corpus_table(spark, data_dir))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
