"""Log probability and perplexity of texts under a hierarchical Pitman-Yor model.

The model is a tree of Chinese restaurants.  There is one for each preceding word, where every
token of the training texts that follows it is a customer and the tables serve words.  They
share a parent without context: each of their tables is a customer there.  A new table's word
in the parent is spelled by the restaurants below, so each table there sends its letters down
as customers.  There is one letter restaurant for each pair of preceding bytes; those that end
in the same byte share the restaurant of that byte as their parent, and all of these share one
without context, whose new tables draw any byte alike.

Words that were not learned count as one outcome, whose probability is that of a new table
with any such word.  So after each word, the probabilities of the known words and this one sum
to one.  A text's first word follows the end of a text.

Who sits where is sampled: in each sweep the customers of a dish are seated again, given all
others.  Later sweeps' predictive probabilities are averaged.  Seats are drawn by hashes, so a
sweep needs nothing but the counts, and a lost task gives the same seats when run again.

Words and pairs of words are counted and looked up by Spark; in pairs, 64-bit hashes stand for
the words.  Both are dealt into parts by hash, and a part's values travel as packed arrays.  Each
part of the pairs asks the parts of the words for what it needs, seats its customers and sends
back how many tables they took.  Parts are stored in buckets and read where they lie, so only
answers and seats are shuffled in a sweep.  A pair seen once has one table in every sweep, so
sweeps read repeated pairs only; what these leave of a word's count are its single ones.  Only the
counts of byte triples come to the driver, at most 257 to the third power of them, however large
the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.corpus import in_slices, read_corpus_table
from sitepulse.session import work_dir

BURN_IN = 2
SAMPLES = 3
SEED = 11
#: A byte, or 256: the end of a word as a letter, its start as a context.
SYMBOLS = 257
LETTER_DISCOUNT = 0.5
CONCENTRATION = 1.0
SLICE_BYTES = 8 << 20
#: Pairs of words in the texts that are counted together.
GROUP_PAIRS = 1 << 21
#: Turns in which texts meet their values, if there is more than one group: shuffle files then hold one turn's share.
TURNS = 2
#: Distinct words of all slices for each part of the vocabulary, which has fewer as slices share words.
GROUP_WORDS = 1 << 18
#: Customers of one dish that draw together, and the customers a table up to which all of them draw.
DRAWN, DRAWN_A_TABLE = 1 << 16, 40
#: Dishes up to which plain numbers are faster than arrays.
FEW_DISHES = 40
STEP = 0x9E3779B97F4A7C15
#: Packed rows are read one by one, as a batch of them may not fit in memory, and shuffle files go once a job is done.
#: A task that writes buckets has read a single one and writes to the same, so its rows need no sorting before that.
PACKED_JOBS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.parquet.enableVectorizedReader": "false",
               "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20), "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
               "spark.sql.maxConcurrentOutputFileWriters": "1"}
#: Parts that share a bucket, on average, and Spark's own limit on the buckets of a table.
BUCKET_PARTS, MOST_BUCKETS = 3, 100_000
#: A task's writer holds a few packed rows, not the hundred after which it would first look at their size.
WRITTEN = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}
#: A part of the vocabulary as one row of packed columns; each word's symbols end with an end symbol.  ``chances`` are
#: its probabilities without context after the last sweeps and ``tables`` those in its restaurant, a row for each sweep.
#: ``asked`` are the places of the words that the parts of the pairs in ``askers`` want, those of each up to ``ends``.
_PACKED = {"letters": np.uint16, "keys": np.uint64, "counts": np.int64, "customers": np.float64, "spelling": np.float64,
           "chances": np.float64, "tables": np.float64, "askers": np.int64, "asked": np.int32, "ends": np.int64}
_SUMS = ("once", "twice", "total", "known")
_WORDS = ", ".join(["part long", *[f"{name} binary" for name in _PACKED], *[f"{name} double" for name in _SUMS]])
_SLICE = ("doc_ids array<long>, learned array<boolean>, lengths array<int>, tokens binary, words array<binary>, "
          "counts array<long>")
_SCORES = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


@contextmanager
def packed_jobs(spark: SparkSession) -> Iterator[None]:
    """Run jobs over packed rows with the settings that these need."""
    before = {name: spark.conf.get(name, None) for name in PACKED_JOBS}
    for name, value in PACKED_JOBS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def bucketed_name(path: str) -> str:
    """The catalog's name for the table with buckets at ``path``: its folder, which is new in each run, and its own name."""
    return "spark_catalog.default." + "_".join(path.split("/")[-2:]).replace("-", "_")


def stored(df: DataFrame, path: str, mode: str = "errorifexists", parts: int = 0) -> DataFrame:
    """``df`` written as Parquet and read back; Spark then drops the shuffle files that it was made from.

    With ``parts``, the number of parts in its column ``part``, it is stored in buckets by part.  Grouping it by part
    then needs no shuffle.  Spark knows of buckets from its catalog only, which lists the table until ``drop_own``.
    """
    with packed_jobs(df.sparkSession):
        writer = df.write.mode(mode).options(compression="zstd", **WRITTEN)
        if parts:
            writer.bucketBy(buckets(parts), "part").saveAsTable(bucketed_name(path), format="parquet", path=path)
            return df.sparkSession.table(bucketed_name(path))
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def buckets(parts: int) -> int:
    """The number of buckets that ``stored`` deals so many parts into."""
    return min(1 + parts // BUCKET_PARTS, MOST_BUCKETS)


def by_part(df: DataFrame, parts: int, tasks: int = 1) -> DataFrame:
    """``df`` dealt out as the buckets of ``stored`` are, with so many ``tasks`` for each bucket."""
    return df.repartition(tasks * buckets(parts), "part")


def drop_own(spark: SparkSession, path: str) -> None:
    """Remove a table that this run wrote and no longer reads."""
    spark.sql(f"DROP TABLE IF EXISTS {bucketed_name(path)}")
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    table.getFileSystem(spark._jsc.hadoopConfiguration()).delete(table, True)


def tokenize(docs: DataFrame, learn: Column, doc_id: str, text: str) -> DataFrame:
    """Slices of the documents, one row each: their distinct words, and texts as numbers of words.

    A-Z is lower-cased and words are split at ASCII white space.  The last word, an empty one,
    stands for the end that each document has.  The counts are those in documents to learn from.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learned"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    names = [column.split(" ")[0] for column in _SLICE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "text", SLICE_BYTES):
            split = pc.ascii_split_whitespace(pc.ascii_lower(part.column(2)))
            row, words = pc.list_parent_indices(split), pc.list_flatten(split)
            some = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves empty ones
            row, words = row.filter(some).to_numpy(), words.filter(some).dictionary_encode()
            distinct = pa.concat_arrays([words.dictionary.cast(pa.binary()), pa.array([b""], pa.binary())])
            lengths = np.bincount(row, minlength=len(part)) + 1
            tokens, inside = np.full(lengths.sum(), len(distinct) - 1, np.int64), np.ones(lengths.sum(), bool)
            inside[np.cumsum(lengths) - 1] = False
            tokens[inside] = words.indices.to_numpy()
            taught = np.repeat(part.column(1).to_numpy(zero_copy_only=False), lengths)
            number = lambda values, kind: _whole(pa.array(values.astype(kind)))
            yield pa.RecordBatch.from_arrays([
                _whole(part.column(0)), _whole(part.column(1)), number(lengths, np.int32),
                pa.array([pa.compress(tokens.astype("<i4").tobytes(), "zstd", asbytes=True)], pa.binary()), _whole(distinct),
                number(np.bincount(tokens[taught], minlength=len(distinct)), np.int64)], names=names)

    return plain.mapInArrow(run, _SLICE).withColumn("slice", F.monotonically_increasing_id())


def _whole(values: pa.Array) -> pa.Array:
    """A list column of one row that holds all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def pairs_in(packed: bytes, lengths: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A slice's distinct pairs of words, as the words before and the words after, and the pair of each token."""
    tokens = np.frombuffer(pa.decompress(packed, 4 * int(lengths.sum()), "zstd"), "<i4")
    before = np.concatenate(([words - 1], tokens[:-1]))
    pairs, which = np.unique(before * np.int64(words) + tokens, return_inverse=True)
    return pairs // words, pairs % words, which


def word_keys() -> Column:
    """The 64-bit hashes of a slice's words."""
    return F.transform("words", lambda word: F.xxhash64(word)).alias("keys")


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes."""
    with np.errstate(over="ignore"):
        return context * np.uint64(0x9E3779B97F4A7C15) + word


def in_groups(keys: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts hashes into their groups, and where each group starts and ends in it."""
    group = ((keys >> np.uint64(20)) % np.uint64(groups)).astype(np.min_scalar_type(groups))
    order = np.argsort(group, kind="stable")
    return order, np.searchsorted(group[order], np.arange(groups + 1, dtype=group.dtype))


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary rows that hold the values between the bounds."""
    values = np.ascontiguousarray(values)
    places = (bounds * (values.strides[0] if len(values) else 0)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(places), pa.py_buffer(values)]).cast(pa.binary())


def _unpacked(rows: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), kind)


def count_pairs(slices: DataFrame, groups: int) -> DataFrame:
    """How often each pair of words was learned, in two kinds of rows with values packed into binary columns.

    Rows without a ``slice`` hold all pairs of a part that were learned more than once: ``contexts``, ``followers``
    and ``counts``.  The others hold the ``places`` of a slice's pairs in one ``part``, in the order of ``in_groups``:
    0 for a pair not learned, 1 for one learned once, and from 2 on the repeated ones.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                keys, learned, lengths = (batch.column(name)[i].values.to_numpy(zero_copy_only=False) for name in ("keys", "learned", "lengths"))
                keys = keys.view(np.uint64)
                contexts, followers, which = pairs_in(batch.column("tokens")[i].as_buffer(), lengths, len(keys))
                taught = np.repeat(learned, lengths)
                counts = np.bincount(which[taught], minlength=len(contexts)).astype(np.int32)
                del which, taught
                context, word = keys[contexts], keys[followers]
                order, bounds = in_groups(pair_keys(context, word), groups)
                rows = pa.RecordBatch.from_arrays([
                    pa.array(np.full(groups, batch.column("slice")[i].as_py())), pa.array(np.arange(groups)), _packed(context[order], bounds),
                    _packed(word[order], bounds), _packed(counts[order], bounds)], names=["slice", "part", "contexts", "followers", "counts"])
                yield rows.filter(pa.array(np.diff(bounds) > 0))

    def count(rows: pa.Table) -> pa.Table:
        context, word = (_unpacked(rows[name], np.uint64) for name in ("contexts", "followers"))
        _, first, which = np.unique(pair_keys(context, word), return_index=True, return_inverse=True)
        totals = np.bincount(which, _unpacked(rows["counts"], np.int32)).astype(np.int64)
        bounds = np.concatenate(([0], np.cumsum(pc.binary_length(rows["counts"]).to_numpy() // 4)))
        again = totals > 1
        places = np.where(again, np.cumsum(again) + 1, totals).astype(np.int32)
        last = lambda values: pa.array([None] * len(rows) + [values.tobytes()], pa.binary())
        return pa.table([pa.array([*rows["slice"].to_pylist(), None], pa.int64()), pa.array([rows["part"][0].as_py()] * (len(rows) + 1), pa.int64()),
                         last(context[first[again]]), last(word[first[again]]), last(totals[again]),
                         pa.concat_arrays([_packed(places[which], bounds), pa.nulls(1, pa.binary())])],
                        names=["slice", "part", "contexts", "followers", "counts", "places"])

    schema = "slice long, part long, contexts binary, followers binary, counts binary"
    dealt = slices.select("slice", word_keys(), "learned", "lengths", "tokens").mapInArrow(deal, schema)
    return by_part(dealt, groups, BUCKET_PARTS).groupBy("part").applyInArrow(count, f"{schema}, places binary")


def repeated_pairs(counted: DataFrame) -> DataFrame:
    """``context, word, count`` for the pairs learned more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row[name], np.int64)) for name in ("contexts", "followers", "counts")],
                                                 names=["context", "word", "count"])

    return counted.where("slice IS NULL").select("contexts", "followers", "counts").mapInArrow(run, "context long, word long, count long")


def questions(asker: int, keys: np.ndarray, parts: int) -> pa.RecordBatch:
    """The words that ``asker`` wants to know about, a row for each part of the vocabulary that has some."""
    order, bounds = in_groups(keys, parts)
    rows = pa.RecordBatch.from_arrays([pa.array(np.full(parts, asker)), pa.array(np.arange(parts)), _packed(keys[order], bounds)],
                                      names=["asker", "part", "wanted"])
    return rows.filter(pa.array(np.diff(bounds) > 0))


def uniform(keys: np.ndarray, step: int) -> np.ndarray:
    """A number in [0, 1) for each key and step, by a mixing hash."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((step * STEP) & (2**64 - 1))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, keys: np.ndarray, sweep: int) -> np.ndarray:
    """The tables that customers of each dish take when they sit down one after another.

    ``pull`` is the weight of a new table for the dish: what new tables weigh in the restaurant
    by the parent's probability of the dish.  The chance of a new table falls with each customer
    who joins an old one.  So those before the next new table are skipped by today's chance, and
    the one found opens it with what is left of that chance: as if each had drawn.
    """
    tables = (customers > 0).astype(np.float64)
    seated = tables.copy()
    large = np.flatnonzero(customers > 512)  # those with many tables for their customers leave few to skip
    weight = np.maximum(pull[large], 1e-300)
    busy = large[weight * np.log1p(customers[large] / weight) * DRAWN_A_TABLE > customers[large]]
    for i in busy.tolist():
        tables[i] = drawn_tables(int(customers[i]), float(pull[i]), discount, keys[i], sweep << 40)
    left = customers > 1
    left[busy] = False
    going, step = np.flatnonzero(left), sweep << 40
    while len(going) > FEW_DISHES:
        weight, key, there = pull[going], keys[going], tables[going]
        chance = np.maximum(weight / (weight + seated[going] - discount * there), 1e-300)
        with np.errstate(divide="ignore"):
            now = seated[going] + np.floor(np.log1p(-uniform(key, step)) / np.log1p(-chance))
        opens = uniform(key, step + 1) * chance < weight / (weight + now - discount * there)
        tables[going] += opens & (now < customers[going])
        seated[going] = now + 1
        going, step = going[now + 1 < customers[going]], step + 2
    for i in going.tolist():
        tables[i] += more_tables(float(customers[i]), float(pull[i]), discount, keys[i], float(seated[i]), float(tables[i]), step)
    return tables


def drawn_tables(customers: int, weight: float, discount: float, key: np.uint64, step: int) -> int:
    """The tables of one dish if each customer draws.

    Who opens a table depends on the tables opened before, so the draws are judged again until nothing changes.
    """
    tables = 1
    for start in range(1, customers, DRAWN):
        seated = np.arange(start, min(start + DRAWN, customers))
        with np.errstate(over="ignore"):
            draws = uniform(key + seated.astype(np.uint64) * np.uint64(STEP), step)
        opens, before = None, np.full(len(seated), tables)
        while True:
            now = draws * (weight + seated - discount * before) < weight
            if opens is not None and (now == opens).all():
                break
            opens, before = now, tables + np.cumsum(now) - now
        tables += int(opens.sum())
    return tables


def more_tables(customers: float, weight: float, discount: float, key: np.uint64, seated: float, tables: float, step: int) -> int:
    """The same for one dish that has customers seated: the tables that the others open."""
    opened = 0
    while True:
        with np.errstate(over="ignore"):
            keys = key + np.arange(step, step + 512, dtype=np.uint64) * np.uint64(STEP)
        draws = uniform(keys, 0).tolist()
        for skip, keep in zip(draws[::2], draws[1::2], strict=True):
            chance = max(weight / (weight + seated - discount * (tables + opened)), 1e-300)
            if chance < 1:
                seated += math.log1p(-skip) / math.log1p(-chance) // 1
            if seated >= customers:
                return opened
            opened += keep * chance < weight / (weight + seated - discount * (tables + opened))
            seated += 1
            if seated >= customers:
                return opened
        step += 512


@dataclass
class Spelling:
    """Probabilities of the next byte: one row for each pair of preceding bytes that has been seen."""

    place: np.ndarray  # of each pair in the rows; the parent's rows follow
    rows: np.ndarray

    def log_probability(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability; ``data`` holds words with an end symbol each, up to ``ends``."""
        steps = np.log(self.rows[self.place[contexts(data, ends)], data])
        return np.add.reduceat(steps, np.concatenate(([0], ends[:-1]))) if len(ends) else np.empty(0)


def spelled(words: pa.ChunkedArray) -> np.ndarray:
    """All words' bytes with an end symbol after each."""
    ends = np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 1)
    data = np.full(ends[-1] if len(ends) else 0, SYMBOLS - 1, np.uint16)
    inside = np.ones(len(data), bool)
    inside[ends - 1] = False
    data[inside] = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    return data


def with_ends(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spelled words, and where each one's end symbol is passed."""
    return letters.astype(np.int64), np.flatnonzero(letters == SYMBOLS - 1) + 1


def contexts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of the two symbols before each; a word's first letter follows two starts."""
    one = np.concatenate(([SYMBOLS - 1], data))[:len(data)]
    two = np.concatenate(([SYMBOLS - 1] * 2, data))[:len(data)]
    two[ends[:-1]] = SYMBOLS - 1
    return two * SYMBOLS + one


def letter_customers(before: np.ndarray, data: np.ndarray, sent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct triples of two symbols ``before`` and the one after them, and the customers sent to each."""
    seen = np.flatnonzero(np.bincount(before, minlength=SYMBOLS**2))
    place = np.zeros(SYMBOLS**2, np.int64)
    place[seen] = np.arange(len(seen))
    sums = np.bincount(place[before] * SYMBOLS + data, sent, len(seen) * SYMBOLS)
    some = np.flatnonzero(sums)
    return seen[some // SYMBOLS] * SYMBOLS + some % SYMBOLS, sums[some]


class Letters:
    """The letter restaurants: what they have learned and how their customers sit."""

    def __init__(self) -> None:
        self.tables: list[np.ndarray] = []
        self.levels: list[np.ndarray] = []  # the last sweep's probabilities, without context first

    def sweep(self, pairs: np.ndarray, letters: np.ndarray, customers: np.ndarray, number: int) -> Spelling:
        """Seat all customers of the pair restaurants, then those their tables send to the parents.

        Every sweep has the same pairs and letters, as each word has a table in all of them.
        """
        seen, row = np.unique(pairs, return_inverse=True)
        counts = [np.zeros((1, SYMBOLS)), np.zeros((SYMBOLS, SYMBOLS)), np.zeros((len(seen), SYMBOLS))]
        counts[2][row, letters] = customers
        parents = [np.zeros(1, np.int64), np.zeros(SYMBOLS, np.int64), seen % SYMBOLS]
        tables = [np.zeros(0)] * 3
        for level in (2, 1, 0):  # a parent's customers are its children's tables
            count = counts[level]
            before = self.tables[level] if self.tables else np.minimum(count, 1)
            above = self.levels[level - 1][parents[level]] if level and self.levels else 1 / SYMBOLS
            pull = (CONCENTRATION + LETTER_DISCOUNT * before.sum(axis=1, keepdims=True)) * above
            keys = np.arange(count.size, dtype=np.uint64) + np.uint64((level + 1) << 40)
            tables[level] = seat(count.ravel(), np.broadcast_to(pull, count.shape).ravel(), LETTER_DISCOUNT, keys, number).reshape(count.shape)
            if level:
                np.add.at(counts[level - 1], parents[level], tables[level])
        self.tables = tables
        self.levels = self.predict(counts, parents)
        place = len(seen) + np.arange(SYMBOLS * SYMBOLS) % SYMBOLS
        place[seen] = np.arange(len(seen))
        return Spelling(place.astype(np.int32), np.concatenate((self.levels[2], self.levels[1])))

    def predict(self, counts: list[np.ndarray], parents: list[np.ndarray]) -> list[np.ndarray]:
        """Each restaurant's predictive probabilities, from the one without context on."""
        above, found = np.full((1, SYMBOLS), 1 / SYMBOLS), []
        for count, tables, parent in zip(counts, self.tables, parents, strict=True):
            new = CONCENTRATION + LETTER_DISCOUNT * tables.sum(axis=1, keepdims=True)
            above = (count - LETTER_DISCOUNT * tables + new * above[parent]) / (CONCENTRATION + count.sum(axis=1, keepdims=True))
            found.append(above)
        return found


def word_tables(words: dict[str, np.ndarray], discount: float, before: float, sweep: int) -> np.ndarray:
    """Tables of each word in the top restaurant in this sweep, which had ``before`` tables."""
    return seat(words["customers"], (CONCENTRATION + discount * before) * np.exp(words["spelling"]), discount, words["keys"], sweep)


def pair_tables(keys: np.ndarray, counts: np.ndarray, chances: np.ndarray, tables: np.ndarray, discount: float, sweep: int) -> np.ndarray:
    """Tables of each pair's word in the restaurant of the word before it, in this sweep.

    ``chances`` are the parent's probabilities of the words and ``tables`` those in the restaurants, before it.
    """
    return seat(counts, (CONCENTRATION + discount * tables) * chances, discount, keys, sweep)


def discount_of(once: int, twice: int) -> float:
    """The discount that the numbers of dishes with one and with two customers suggest."""
    return min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)


def packed_words(part: int, words: dict[str, np.ndarray]) -> pa.RecordBatch:
    """The row of one part of the vocabulary, with sums over its words."""
    customers = words["customers"]
    sums = [(customers == 1).sum(), (customers == 2).sum(), customers.sum(), words["chances"][-1].sum()]
    return pa.RecordBatch.from_arrays(
        [pa.array([part]), *[pa.array([words[name].astype(kind, copy=False).tobytes()], pa.binary()) for name, kind in _PACKED.items()],
         *[pa.array([float(value)]) for value in sums]], names=["part", *_PACKED, *_SUMS])


def unpacked_words(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """The parts of the vocabulary in the rows, ``chances`` and ``tables`` with a row for each sweep."""
    for i in range(len(rows)):
        words = {name: np.frombuffer(rows[name][i].as_buffer(), kind) for name, kind in _PACKED.items()}
        for name in ("chances", "tables"):
            words[name] = words[name].reshape(-1, len(words["keys"]))
        yield rows["part"][i].as_py(), words


def vocabulary(learned: DataFrame, counted: DataFrame, distinct: int, parts: int) -> DataFrame:
    """The parts of the vocabulary before the first sweep, from a table of ``word, key, count`` with counts above 0."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield questions(row["part"], np.unique(np.frombuffer(row["followers"] + row["contexts"], np.uint64)), parts)

    def pack(rows: pa.Table, asks: pa.Table) -> pa.Table:
        order = np.argsort(rows["key"].to_numpy().view(np.uint64))
        rows, asks = rows.take(order), asks.sort_by("asker")
        keys, counts = rows["key"].to_numpy().view(np.uint64), rows["count"].to_numpy()
        nothing = np.zeros((1, len(keys)))
        return pa.Table.from_batches([packed_words(rows["part"][0].as_py(), {
            "letters": spelled(rows["word"]), "keys": keys, "counts": counts, "customers": counts,
            "spelling": np.full(len(keys), -np.log(distinct)), "chances": nothing, "tables": nothing, "askers": asks["asker"].to_numpy(),
            "asked": np.searchsorted(keys, _unpacked(asks["wanted"], np.uint64)), "ends": np.cumsum(pc.binary_length(asks["wanted"]).to_numpy() // 8)})])

    asks = counted.where("slice IS NULL").select("part", "contexts", "followers").mapInArrow(ask, "asker long, part long, wanted binary")
    dealt = learned.withColumn("part", F.shiftrightunsigned("key", 20) % parts)
    return by_part(dealt, parts).groupBy("part").cogroup(by_part(asks, parts).groupBy("part")).applyInArrow(pack, _WORDS)


def answers(words: DataFrame, sweeps: slice) -> DataFrame:
    """What each part of the pairs asked for: its words' chances and tables after these of the sweeps kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in unpacked_words(batch):
                values = np.concatenate([found["chances"][sweeps], found["tables"][sweeps]]).T[found["asked"]]
                askers = pa.array(found["askers"])
                yield pa.RecordBatch.from_arrays([askers, pa.array(np.full(len(askers), part)), _packed(values, np.concatenate(([0], found["ends"])))],
                                                 names=["asker", "from", "values"])

    return words.mapInArrow(run, "asker long, from long, values binary")


@dataclass
class Pairs:
    """The repeated pairs in one part, with the chances of their words and the tables after the words before them."""

    keys: np.ndarray  # of the distinct words in them
    which: np.ndarray  # the followers' places in these, then those of the contexts
    hashes: np.ndarray
    counts: np.ndarray
    chances: np.ndarray  # a column for each sweep
    tables: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table, found: pa.Table, parts: int, sweeps: int) -> Pairs:
        rows = rows.filter(pc.is_valid(rows["contexts"]))
        contexts, followers = (_unpacked(rows[name], np.uint64) for name in ("contexts", "followers"))
        keys, which = np.unique(np.concatenate([followers, contexts]), return_inverse=True)
        values = np.empty((len(keys), 2 * sweeps))
        values[in_groups(keys, parts)[0]] = _unpacked(found.sort_by("from")["values"], np.float64).reshape(-1, 2 * sweeps)
        n = len(contexts)
        return cls(keys, which, pair_keys(contexts, followers), _unpacked(rows["counts"]), values[which[:n], :sweeps], values[which[n:], sweeps:])

    def seated(self, column: int, discount: float, sweep: int) -> np.ndarray:
        """The tables of each pair in this sweep."""
        return pair_tables(self.hashes, self.counts, self.chances[:, column], self.tables[:, column], discount, sweep)


def fit(words: DataFrame, counted: DataFrame, distinct: int, parts: int, pair_discount: float, folder: str) -> tuple[DataFrame, list[float]]:
    """The vocabulary after the last sweep, and a new word's probability in each of the sweeps to average.

    The vocabulary then holds ``chances`` and ``tables`` from before the first sweep to average and after each.
    Each sweep's tables are written below ``folder`` and removed once the next ones are there.  So are its seats, for
    the pairs' shuffle files to be gone before those of the words are written.
    """
    letters, before, unknown = Letters(), float(distinct), []
    repeated = counted.where("slice IS NULL").select("part", "contexts", "followers", "counts")
    for number in range(BURN_IN + SAMPLES):
        recent = max(1, number - BURN_IN + 1)

        def sit(rows: pa.Table, found: pa.Table) -> pa.Table:
            pairs = Pairs.read(rows, found, parts, 1)
            fewer = pairs.seated(0, pair_discount, number) - pairs.counts  # tables than customers; all others of a word sit alone
            n = len(fewer)
            sums = np.column_stack([np.bincount(part, fewer, len(pairs.keys)) for part in (pairs.which[:n], pairs.which[n:])])
            order, bounds = in_groups(pairs.keys, parts)
            return pa.table([pa.array(np.full(parts, rows["part"][0].as_py())), pa.array(np.arange(parts)), _packed(sums[order], bounds)],
                            names=["asker", "part", "sums"]).filter(pa.array(np.diff(bounds) > 0))

        def arrive(rows: pa.Table, seats: pa.Table) -> pa.Table:
            (part, found), = unpacked_words(rows)
            sums = _unpacked(seats.sort_by("asker")["sums"], np.float64).reshape(-1, 2)
            customers, opened = (found["counts"] + np.bincount(found["asked"], sums[:, i], len(found["keys"])) for i in (0, 1))
            return pa.Table.from_batches([packed_words(part, found | {
                "customers": customers, "tables": np.vstack([found["tables"][-recent:], opened])})])

        asked = answers(words, slice(-1, None)).groupBy("asker")
        seats = stored(repeated.groupBy("part").cogroup(asked).applyInArrow(sit, "asker long, part long, sums binary"), f"{folder}/seats-{number}")
        guests = stored(words.groupBy("part").cogroup(seats.groupBy("part")).applyInArrow(arrive, _WORDS), f"{folder}/guests-{number}", "errorifexists", parts)
        drop_own(counted.sparkSession, f"{folder}/seats-{number}")
        once, twice, total = guests.agg(F.sum("once"), F.sum("twice"), F.sum("total")).first()
        if not number:
            discount = discount_of(once, twice)

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            triples, sums = np.empty(0, np.int64), np.empty(0)
            for batch in batches:
                for _, found in unpacked_words(batch):
                    data, ends = with_ends(found["letters"])
                    sent = np.repeat(word_tables(found, discount, before, number), np.diff(ends, prepend=0))
                    some, customers = letter_customers(contexts(data, ends), data, sent)
                    triples, which = np.unique(np.concatenate([triples, some]), return_inverse=True)
                    sums = np.bincount(which, np.concatenate([sums, customers]))
            yield pa.RecordBatch.from_arrays([pa.array(triples), pa.array(sums)], names=["triple", "customers"])

        rows = guests.mapInArrow(send, "triple long, customers double")
        with packed_jobs(counted.sparkSession):
            found = rows.groupBy("triple").agg(F.sum("customers").alias("customers")).orderBy("triple").toArrow()  # at most SYMBOLS**3 rows
        triples, customers = found["triple"].to_numpy(), found["customers"].to_numpy()
        tables = float(customers[triples % SYMBOLS == SYMBOLS - 1].sum())  # each table's word ends once
        spelling = letters.sweep(triples // SYMBOLS, triples % SYMBOLS, customers, number)

        def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, found in unpacked_words(batch):
                    after = spelling.log_probability(*with_ends(found["letters"]))
                    new = (CONCENTRATION + discount * tables) * np.exp(after)
                    chance = (found["customers"] - discount * word_tables(found, discount, before, number) + new) / (CONCENTRATION + total)
                    yield packed_words(part, found | {"spelling": after, "chances": np.vstack([found["chances"][-recent:], chance])})

        words, before = stored(guests.mapInArrow(price, _WORDS), f"{folder}/words-{number}", "errorifexists", parts), tables
        drop_own(counted.sparkSession, f"{folder}/guests-{number}")
        drop_own(counted.sparkSession, f"{folder}/words-{number - 1}" if number else f"{folder}/vocabulary")
        if number >= BURN_IN:
            # What the known words leave of one is that of all others.
            unknown.append(max(1 - words.agg(F.sum("known")).first()[0], 0.0))
    return words, unknown


def word_values(slices: DataFrame, words: DataFrame, parts: int, unknown: list[float]) -> DataFrame:
    """For the words of each slice, in the order of ``in_groups``, their counts and the chances and tables after each sweep to average."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield questions(batch.column(0)[i].as_py(), batch.column(1)[i].values.to_numpy().view(np.uint64), parts)

    def tell(rows: pa.Table, asks: pa.Table) -> pa.Table:
        keys, counts = np.empty(0, np.uint64), np.zeros(1, np.int64)
        values = np.array([[*unknown, *[0.0] * SAMPLES]], np.float32)  # the last row is that of words not learned
        for _, found in unpacked_words(rows):
            keys, counts = found["keys"], np.append(found["counts"], 0)
            values = np.concatenate([np.concatenate([found["chances"][-SAMPLES:], found["tables"][-SAMPLES:]]).T.astype(np.float32), values])
        wanted, bounds = _unpacked(asks["wanted"], np.uint64), np.concatenate(([0], np.cumsum(pc.binary_length(asks["wanted"]).to_numpy() // 8)))
        place = np.searchsorted(keys, wanted)
        place[np.append(keys, np.uint64(0))[place] != wanted] = len(keys)
        return pa.table([asks["asker"], asks["part"], _packed(values[place], bounds), _packed(counts[place], bounds)],
                        names=["slice", "part", "values", "counts"])

    asks = slices.select("slice", word_keys()).mapInArrow(ask, "asker long, part long, wanted binary")
    return words.groupBy("part").cogroup(asks.groupBy("part")).applyInArrow(tell, "slice long, part long, values binary, counts binary")


def pair_masses(counted: DataFrame, words: DataFrame, parts: int, discount: float) -> DataFrame:
    """For the pairs of each slice, in the order of ``in_groups``, the customers that their discounted tables leave, on average."""
    def weigh(rows: pa.Table, found: pa.Table) -> pa.Table:
        pairs = Pairs.read(rows, found, parts, SAMPLES)
        taken = sum(pairs.seated(i, discount, BURN_IN + i) for i in range(SAMPLES)) / SAMPLES
        mass = np.concatenate([[0, 1 - discount], pairs.counts - discount * taken]).astype(np.float32)
        rows = rows.filter(pc.is_valid(rows["places"]))
        bounds = np.concatenate(([0], np.cumsum(pc.binary_length(rows["places"]).to_numpy() // 4)))
        return pa.table([rows["slice"], rows["part"], _packed(mass[_unpacked(rows["places"], np.int32)], bounds)], names=["slice", "part", "mass"])

    found = answers(words, slice(SAMPLES))  # those before each sweep to average
    return counted.groupBy("part").cogroup(found.groupBy("asker")).applyInArrow(weigh, "slice long, part long, mass binary")


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all rows of ``docs`` by a model of those for which ``learn`` holds.

    Gives ``doc_id, learned, n_tokens, n_known, base_score, score, train_tokens``; scores are log10
    probabilities of the whole text, ``base_score`` by counts with one added.  A document's end counts as a
    token.  Null text counts as empty.  With nothing to learn from, every text has probability one.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "language-model")
    slices = stored(tokenize(docs, learn, doc_id, text), f"{folder}/slices")
    size = lambda value: F.coalesce(F.sum(value.cast("long")), F.lit(0))
    added = lambda name: F.aggregate(name, F.lit(0).cast("long"), lambda a, b: a + b)
    with packed_jobs(spark):
        tokens, entries, total = slices.agg(size(added("lengths")), size(F.size("words")), size(added("counts"))).first()
    groups, parts, discount = 1 + tokens // GROUP_PAIRS, 1 + entries // GROUP_WORDS, 0.0
    if total:
        # Counting pairs takes the most room, so the other tables are written after it.
        counted = stored(count_pairs(slices, groups), f"{folder}/pair-counts", "errorifexists", groups)
        each = slices.select(F.explode(F.arrays_zip("words", "counts")).alias("entry")).select(
            F.col("entry.words").alias("word"), F.col("entry.counts").alias("count"))
        learned = stored(each.where("count > 0").groupBy("word").agg(F.sum("count").alias("count")).withColumn("key", F.xxhash64("word")), f"{folder}/learned")
        distinct = learned.count()
        with packed_jobs(spark):
            several, twice = repeated_pairs(counted).agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") == 2)).first()
        discount = discount_of(total - several, twice)
        words = stored(vocabulary(learned, counted, distinct, parts), f"{folder}/vocabulary", "errorifexists", parts)
        drop_own(spark, f"{folder}/learned")
        words, unknown = fit(words, counted, distinct, parts, discount, folder)
        masses = stored(pair_masses(counted, words, parts, discount), f"{folder}/masses")
        drop_own(spark, f"{folder}/pair-counts")
        values = stored(word_values(slices, words, parts, unknown), f"{folder}/values")
        drop_own(spark, f"{folder}/words-{BURN_IN + SAMPLES - 1}")
        found = values.unionByName(masses, allowMissingColumns=True)

    def add_up(texts: pa.Table, found: pa.Table) -> pa.Table:
        column = lambda name: texts[name].combine_chunks().flatten()
        lengths, keys = column("lengths").to_numpy(), column("keys").to_numpy().view(np.uint64)
        contexts, followers, tokens = pairs_in(texts["tokens"][0].as_buffer(), lengths, len(keys))
        found, values, count = found.sort_by("part"), np.empty((len(keys), 2 * SAMPLES)), np.empty(len(keys), np.int64)
        of_word = found.filter(pc.is_valid(found["values"]))
        order = in_groups(keys, parts)[0]
        values[order], count[order] = _unpacked(of_word["values"], np.float32).reshape(-1, 2 * SAMPLES), _unpacked(of_word["counts"])
        chance, guests = np.empty(len(contexts)), CONCENTRATION + count[contexts]
        chance[in_groups(pair_keys(keys[contexts], keys[followers]), groups)[0]] = _unpacked(found.filter(pc.is_valid(found["mass"]))["mass"], np.float32)
        for i in range(SAMPLES):
            chance += values[followers, i] * (CONCENTRATION + discount * values[contexts, SAMPLES + i]) / SAMPLES
        score = np.log10(np.maximum(chance / guests, np.finfo(float).tiny))
        base = np.log10((count + 1) / (total + distinct + 1))
        row, after = np.repeat(np.arange(len(lengths)), lengths), followers[tokens]
        sums = [np.bincount(row, value, len(lengths)) for value in ((count > 0)[after], base[after], score[tokens])]
        return pa.table([column("doc_ids"), column("learned"), pa.array(lengths.astype(np.int64)),
                         pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                        names=[field.split(" ")[0] for field in _SCORES.split(", ")])

    if total:
        turns = min(TURNS, groups)
        for turn in range(turns):
            now = F.pmod(F.xxhash64("slice"), F.lit(turns)) == turn
            texts = slices.where(now).select(F.col("slice").alias("text_slice"), word_keys(), "doc_ids", "learned", "lengths", "tokens")
            scores = stored(texts.groupBy("text_slice").cogroup(found.where(now).groupBy("slice")).applyInArrow(add_up, _SCORES), f"{folder}/scores", "append")
        for name in ("slices", "masses", "values"):
            drop_own(spark, f"{folder}/{name}")
    else:
        scores = slices.select(F.explode(F.arrays_zip("doc_ids", "learned", "lengths")).alias("doc")).selectExpr(
            "doc.doc_ids AS doc_id", "doc.learned", "CAST(doc.lengths AS long) AS n_tokens", "0L AS n_known", "0D AS base_score", "0D AS score")
    return scores.withColumn("train_tokens", F.lit(total).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability and perplexity of every document; a seventh of the documents is held out from learning."""
    share = F.crc32(F.col("doc_id").cast("string")) % 7
    scores = score_texts(read_corpus_table(spark, data_dir), share != 2)
    return scores.select("doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score",
                         F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
