"""Packing documents into as few training sequences as possible, by a grouping genetic algorithm.

Texts are encoded and only those longer than a sequence are cut.  Pieces are dealt at random over shards
of about ``SHARD_SEQUENCES`` sequences, and each shard is packed on several islands.  An island keeps a
few packings.  It makes a new one by putting the well-filled sequences of one packing whole into another,
removing sequences that hold any of the same pieces, and placing the pieces so displaced where they fit best.
Before that, one or two displaced pieces are exchanged for slightly shorter ones of a sequence that has room.
After each epoch every island's best packing moves on to the next island of its shard.

One sequence of a shard, the emptiest, is usually far from full.  The pieces of these are packed again
together, so the waste does not grow with the number of shards.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.byte_tokens import RANKS, token_ids
from sitepulse.llm.corpus import in_slices, read_corpus_table, staged, vocabulary_file

SEQUENCE = 2048
END_ID = 0
SHARD_SEQUENCES = 512
ISLANDS, EPOCHS, GENERATIONS, PACKINGS = 2, 2, 30, 5
#: So many displaced pieces are tried for an exchange, with bins of no more pieces than that.
EXCHANGED = 24
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, token_ids binary"
STATE = "shard long, island int, rows binary, lengths binary, packings array<binary>, sequences int"


def best_fit(order: list[int], lengths: list[int], bins: list[list[int]], size: int) -> list[list[int]]:
    """Place pieces one by one into the fullest of ``bins`` with room, or a new one; ``bins`` is changed and returned."""
    room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms = 0  # bit n is set if a bin has room for exactly n tokens
    for b, items in enumerate(bins):
        free = size - sum([lengths[i] for i in items])
        room[free].append(b)
        open_rooms |= 1 << free
    for i in order:
        length = lengths[i]
        if fits := open_rooms >> length:
            free = length + (fits & -fits).bit_length() - 1
            b = room[free].pop()
            if not room[free]:
                open_rooms ^= 1 << free
            bins[b].append(i)
        else:
            free, b = size, len(bins)
            bins.append([i])
        free -= length
        if not room[free]:
            open_rooms |= 1 << free
        room[free].append(b)
    return bins


def exchange(bins: list[list[int]], displaced: list[int], lengths: list[int], size: int) -> list[int]:
    """Fill ``bins`` further by exchanging one or two of their pieces for displaced ones that are longer in sum.

    ``bins`` is changed; the pieces that are now displaced are returned.  They are shorter, so they fit more easily.
    Only the ``EXCHANGED`` longest are tried, which bounds the work; the others stay displaced.
    """
    displaced = sorted(displaced, key=lambda i: -lengths[i])
    tried, rest = displaced[:EXCHANGED], displaced[EXCHANGED:]

    def choices(items: list[int]) -> list[tuple[int, tuple[int, ...]]]:
        return sorted([(lengths[i], (i,)) for i in items] + [(lengths[i] + lengths[j], (i, j)) for i, j in combinations(items, 2)])

    offers = choices(tried)
    for b, items in enumerate(bins):
        free, best = size - sum([lengths[i] for i in items]), (0, (), ())
        if not free or len(items) > EXCHANGED:
            continue
        for held, out in choices(items):
            at = bisect_right(offers, (held + free, (len(lengths),))) - 1
            if at >= 0 and offers[at][0] - held > best[0]:
                best = (offers[at][0] - held, out, offers[at][1])
        gain, out, into = best
        if gain:
            bins[b] = [i for i in items if i not in out] + list(into)
            tried = [i for i in tried if i not in into] + list(out)
            offers = choices(tried)
    return sorted(tried + rest, key=lambda i: -lengths[i])


def fitness(bins: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer bins are better, then fuller full ones: the least value is the fittest."""
    return len(bins), -sum([sum([lengths[i] for i in items]) ** 2 for items in bins])


def cross(receiver: list[list[int]], donor: list[list[int]], lengths: list[int], size: int, rng: random.Random) -> list[list[int]]:
    """A packing with some of the fullest bins of ``donor`` and what stays of ``receiver``."""
    by_fill = sorted(donor, key=lambda items: sum([lengths[i] for i in items]), reverse=True)
    given = rng.sample(by_fill[:max(1, len(by_fill) // 2)], max(1, len(by_fill) // 16))
    taken = {i for items in given for i in items}
    kept, displaced = [], []
    emptiest = min(receiver, key=lambda items: sum([lengths[i] for i in items]))
    for items in receiver:
        if items is emptiest or not taken.isdisjoint(items):
            displaced += [i for i in items if i not in taken]
        else:
            kept.append(list(items))
    rng.shuffle(kept)
    displaced = exchange(kept, displaced, lengths, size)
    return best_fit(displaced, lengths, [list(items) for items in given] + kept, size)


def least_bins(lengths: np.ndarray, size: int) -> int:
    """No packing has fewer bins: that many are needed for all tokens, and one for each piece over half a bin."""
    return max(-(-int(lengths.sum()) // size), int((2 * lengths > size).sum()))


def evolve(lengths: np.ndarray, packings: list[list[list[int]]], size: int, seed: int, generations: int = GENERATIONS) -> list[list[list[int]]]:
    """Some generations of an island: its packings, the best first.  It ends early when no better one can exist."""
    rng, sizes, least = random.Random(seed), lengths.tolist(), least_bins(lengths, size)
    if not packings:
        order = np.argsort(-lengths, kind="stable").tolist()
        packings = [best_fit(order, sizes, [], size)]
    scored = sorted(((fitness(bins, sizes), bins) for bins in packings), key=lambda s: s[0])
    while scored[0][0][0] > least and len(scored) < PACKINGS:
        order = sorted(range(len(sizes)), key=lambda i: -sizes[i] * rng.uniform(0.8, 1))
        bins = best_fit(order, sizes, [], size)
        scored = sorted([*scored, (fitness(bins, sizes), bins)], key=lambda s: s[0])
    for _ in range(generations):
        if scored[0][0][0] <= least:
            break
        one, other = rng.sample(range(len(scored)), 2)
        child = cross(scored[one][1], scored[other][1], sizes, size, rng)
        scored = sorted([*scored, (fitness(child, sizes), child)], key=lambda s: s[0])[:PACKINGS]
    return [bins for _, bins in scored]


def _stored(bins: list[list[int]], n: int) -> bytes:
    """For each piece the number of its bin."""
    place = np.empty(n, "<i4")
    for b, items in enumerate(bins):
        place[items] = b
    return place.tobytes()


def _restored(place: bytes) -> list[list[int]]:
    numbers = np.frombuffer(place, "<i4")
    order = np.argsort(numbers, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]


def _epoch(state: DataFrame, size: int, epoch: int, shards: int) -> DataFrame:
    """The islands after some generations.  They are small but take long, so they are dealt out by number, not by size."""
    tasks = min(ISLANDS * shards, max(state.sparkSession.sparkContext.defaultParallelism, shards // 32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], np.int64)
                packings = evolve(lengths, [_restored(p) for p in row["packings"]], size, hash((row["shard"], row["island"], epoch)))
                row |= {"packings": [_stored(bins, len(lengths)) for bins in packings], "sequences": len(packings[0])}
                yield pa.RecordBatch.from_pylist([row], schema=batch.schema)

    return staged(state.repartition(tasks, "shard", "island").mapInArrow(run, STATE), "packings")


def _pack(pieces: DataFrame, size: int, shards: int) -> DataFrame:
    """``row``, ``sequence_id``, ``offset`` and ``loose`` (in the emptiest sequence of its shard) of pieces (``row``, ``length``)."""
    dealt = pieces.groupBy(F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard")).agg(
        F.sort_array(F.collect_list(F.struct("row", "length"))).alias("pieces"))

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, held in zip(*batch.columns, strict=True):
                rows, lengths = (side.to_numpy().astype(np.int64).tobytes() for side in held.values.flatten())
                yield pa.RecordBatch.from_pylist([
                    {"shard": shard.as_py(), "island": i, "rows": rows, "lengths": lengths, "packings": [], "sequences": 0}
                    for i in range(ISLANDS)], schema=pa.schema([
                        ("shard", pa.int64()), ("island", pa.int32()), ("rows", pa.binary()), ("lengths", pa.binary()),
                        ("packings", pa.list_(pa.binary())), ("sequences", pa.int32())]))

    state = _epoch(dealt.mapInArrow(start, STATE), size, 0, shards)
    for epoch in range(1, EPOCHS):
        elite = state.select("shard", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).cast("int").alias("island"),
                             F.slice("packings", 1, 1).alias("elite"))
        moved = state.join(elite, ["shard", "island"]).withColumn("packings", F.concat("elite", "packings"))
        state = _epoch(moved.select(*[field.split(" ")[0] for field in STATE.split(", ")]), size, epoch, shards)
    best = state.groupBy("shard").agg(F.min_by(F.struct("rows", "lengths", F.get("packings", F.lit(0)).alias("place")),
                                               F.struct("sequences", "island")).alias("best")).select("best.*")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, lengths, place in zip(*batch.columns, strict=True):
                rows, lengths = np.frombuffer(rows.as_py(), np.int64), np.frombuffer(lengths.as_py(), np.int64)
                number = np.frombuffer(place.as_py(), "<i4")
                order = np.argsort(number, kind="stable")  # rows ascend, so a bin's first is its least
                ends, bins = np.cumsum(lengths[order]), number[order]
                first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
                held = np.diff(np.append(first, len(bins)))
                before, fill = (ends - lengths[order])[first], np.add.reduceat(lengths[order], first)
                loose = np.arange(len(first)) == np.argmin(fill)
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows[order]), pa.array(np.repeat(rows[order][first], held)),
                    pa.array(ends - lengths[order] - np.repeat(before, held)), pa.array(np.repeat(loose, held))],
                    names=["row", "sequence_id", "offset", "loose"])

    return best.mapInArrow(places, "row long, sequence_id long, offset long, loose boolean")


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` (at least ``row``, a unique number, and ``length``, from 1 to ``size``) with their ``sequence_id`` and ``offset``.

    A sequence is named after its least ``row``.  Pieces that fill one are not packed.
    """
    whole = pieces.where(F.col("length") == size).select("row", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    todo = pieces.where(F.col("length") < size).select("row", F.col("length").cast("long"))
    while True:
        tokens = todo.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
        shards = max(1, -(-tokens // (size * SHARD_SEQUENCES)))
        packed = staged(_pack(todo, size, shards), "packed")
        whole = whole.unionByName((packed.where("NOT loose") if shards > 1 else packed).drop("loose"))
        if shards == 1:
            return pieces.join(whole, "row")
        todo = packed.where("loose").select("row").join(todo, "row")


def document_pieces(docs: DataFrame, ranks: str, size: int = SEQUENCE, end_id: int = END_ID, doc_id: str = "doc_id",
                    text: str = "text", with_ids: bool = True) -> DataFrame:
    """The whole texts' ids with ``end_id`` after each, in pieces of at most ``size``: only a longer text is cut, its first piece is short.

    Columns: ``row`` (a unique number), ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``, ``ids_crc32`` and
    ``token_ids`` (unsigned 32-bit, little-endian; null without ``with_ids``).  Null text is empty.  Every row of ``docs`` is a document, whatever its id.
    Store the pieces before packing them, so that ``row`` stays the same if a task is run again.
    """
    names = [column.split(" ")[0] for column in PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            owner, rows = [], []
            for i, value in enumerate(batch.column(1)):
                ids = np.append(token_ids(value.as_py(), ranks), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                owner += [i] * (len(cuts) - 1)
                rows += [(n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            piece, start, length, data = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(map(zlib.crc32, data), pa.int64()), pa.array(data if with_ids else [None] * len(data), pa.binary())], names=names)

    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return plain.mapInArrow(run, PIECES).withColumn("row", F.monotonically_increasing_id())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's pieces lie in the packed sequences."""
    pieces = document_pieces(read_corpus_table(spark, data_dir), vocabulary_file(RANKS), with_ids=False)
    return pack(staged(pieces.drop("token_ids"), "pieces")).drop("row")
