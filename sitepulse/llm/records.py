"""Token ids in length-delimited binary record files, with a separate index of offsets.

Each document is one record, framed as follows (all numbers little-endian)::

    length of the data       8 bytes
    masked CRC-32C of these  4 bytes
    data: token ids          2 bytes each, or 4 if the vocabulary has more than 65,536 ids
    masked CRC-32C of it     4 bytes

This is the framing of TFRecord files, so common readers open them.  A file cut short or
damaged is noticed when it is read.  The index says where each record lies, so training can
read records in any order.

A task writes its file under a new name and reports its records; only what Spark commits to
the index counts.  So a task that is run again leaves at most an unused file behind.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitepulse.llm.bpe import byte_letters
from sitepulse.llm.corpus import in_slices, missing_from, read_corpus_table, staged, vocabulary_file
from sitepulse.session import work_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
CACHED_WORDS = 500_000
#: CRC-32C's polynomial with its bits reversed, and the constant that masks a checksum.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8
FRAME = 16
INDEX = "doc_id long, part int, file string, offset long, length long, first_token long, n_tokens long"


@cache
def _shift(level: int) -> np.ndarray:
    """Tables that move a CRC-32C register past ``2**level`` zero bytes: one row for each half of its bits."""
    halves = np.stack([np.arange(1 << 16, dtype=np.uint32), np.arange(1 << 16, dtype=np.uint32) << 16])
    if level:
        return _move(_move(halves, _shift(level - 1)), _shift(level - 1))
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, (byte >> 1) ^ np.uint32(POLYNOMIAL), byte >> 1)
    return byte[halves & 255] ^ (halves >> 8)


def _move(register: np.ndarray, tables: np.ndarray) -> np.ndarray:
    halves = np.ascontiguousarray(register).view("<u2")
    return tables[0].take(halves[..., ::2]) ^ tables[1].take(halves[..., 1::2])


def masked_crc32c(rows: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each row.

    Zeros before the data leave an empty register as it is, so rows are padded on the left to a
    common power of two, and halves are joined until one register a row is left.
    """
    out = np.zeros(len(rows), np.uint32)
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    levels = np.array([max(2, int(n - 1).bit_length()) if n else 2 for n in sizes], np.int64)
    for level in np.unique(levels):
        which = np.flatnonzero(levels == level)
        data = np.zeros((len(which), 1 << level), np.uint8)
        for row, i in zip(data, which, strict=True):
            if rows[i]:
                row[-len(rows[i]):] = np.frombuffer(rows[i], np.uint8)
        parts = _move(data.view("<u4").astype(np.uint32), _shift(2))
        for step in range(2, level):
            parts = _move(parts[:, ::2], _shift(step)) ^ parts[:, 1::2]
        out[which] = parts[:, 0]
    start = np.full(len(rows), 0xFFFFFFFF, np.uint32)  # the register's first value, moved past the data
    for bit in range(int(sizes.max(initial=0)).bit_length()):
        start = np.where(sizes >> bit & 1, _move(start, _shift(bit)), start)
    crc = ~(out ^ start)
    return (crc >> 15 | crc << 17) + np.uint32(MASK_DELTA)


#: How the default vocabulary splits text, and the same for small letters up to U+00FF, which Python's ``re`` does faster.
_WORDS = json.dumps(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WESTERN_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff]+|[0-9\xb2\xb3\xb9\xbc-\xbe]"
                 r"|[^\x09-\x0d\x20\x85\xa0a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff0-9\xb2\xb3\xb9\xbc-\xbe]+")
_WESTERN_LETTERS = re.compile("[a-z\xdf-\xf6\xf8-\xff]+")
LETTERS = {byte: letter for letter, byte in byte_letters().items()}


def in_letters(word: str) -> str:
    """A word in the vocabulary's letters, one for each byte."""
    return word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(LETTERS)


def is_western(text: str) -> bool:
    """Whether a text has no character beyond U+00FF and nothing that could be a special token."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return "<|" not in text


class ManyWords:
    """Ids of many new words in one call, for words of small letters up to U+00FF in a vocabulary that marks word ends.

    The words are written one after the other in ASCII, a word's last letter by another character than the same
    letter elsewhere.  So each pair of letters merges as in its own word, and ids that hold a last letter end a word.
    """

    END = "</w>"

    def __init__(self, definition: str) -> None:
        ids = json.loads(definition)["model"]["vocab"]
        letters = [*"abcdefghijklmnopqrstuvwxyz", *sorted({LETTERS[b] for c in "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ" for b in c.encode()})]
        codes = [chr(i) for i in range(33, 33 + 2 * len(letters))]
        self.inner = str.maketrans(dict(zip(letters, codes, strict=False)))
        self.last = dict(zip(letters, codes[len(letters):], strict=True))
        ends, tokens = set(self.last.values()), {}
        for token, i in ids.items():
            word = token.removesuffix(self.END)
            if word and all(letter in self.last for letter in word):
                tokens[((word[:-1].translate(self.inner) + self.last[word[-1]]) if word != token else word.translate(self.inner)).encode()] = i
        self.is_end = np.zeros(1 + max(ids.values()), bool)
        self.is_end[[i for token, i in tokens.items() if chr(token[-1]) in ends]] = True
        split = "[^{0}]*[{0}]".format("".join(map(re.escape, sorted(ends))))
        self.coder = tiktoken.Encoding("words", pat_str=split, mergeable_ranks=tokens, special_tokens={})

    def encode(self, words: list[str], kind: str) -> list[bytes]:
        """The ids of each word, which is given in the vocabulary's letters."""
        ids = np.array(self.coder.encode_ordinary("".join([w[:-1].translate(self.inner) + self.last[w[-1]] for w in words])), np.int64)
        data, width = ids.astype(kind).tobytes(), np.dtype(kind).itemsize
        ends = ((np.flatnonzero(self.is_end[ids]) + 1) * width).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class WordIds:
    """Encodes texts with a vocabulary whose words never span white space, keeping the ids of known ones.

    The tokenizer's own steps are used one by one, so that a word met in many pieces of text
    (before a comma, in capitals) is merged once.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.normalizer, self.splitter, self.model = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, self.tokenizer.model
        self.western = re.compile(WESTERN_WORDS) if _WORDS in definition else None
        self.many = ManyWords(definition) if self.western else None
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = id_type(definition)
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.plain: dict[str, bytes] = {}

    def pack(self, *ids: int) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.kind == '<u2' else 'I'}", *ids)

    def word(self, word: str) -> bytes:
        """The ids of a word in the vocabulary's letters."""
        if (found := self.words.get(word)) is None:
            found = self.words[word] = self.pack(*[t.id for t in self.model.tokenize(word)])
        return found

    def piece(self, piece: str) -> bytes:
        """The ids of a piece of text without spaces."""
        if piece.isascii() and piece.isalpha():
            return self.word(piece.lower())
        if "<|" in piece and any(special in piece for special in self.special):
            return self.pack(*self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if self.western and max(piece, default="") <= "\xff":  # has no other form to be brought to
            return b"".join([self.word(in_letters(w)) for w in self.western.findall(piece.lower())])
        return b"".join([self.word(w) for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(piece))])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        western = [i for i, text in enumerate(texts) if self.western and is_western(text)]
        found = dict(zip(western, self.encode_western([texts[i] for i in western]), strict=True))
        others = self.encode_others([text for i, text in enumerate(texts) if i not in found])
        rest = iter(others)
        return [found[i] if i in found else next(rest) for i in range(len(texts))]

    def encode_western(self, texts: list[str]) -> list[bytes]:
        """The ids of texts that ``is_western`` holds for: these have no other form, so their words can be taken from them as they are."""
        rows = [self.western.findall(text.lower()) for text in texts]
        missing = missing_from(self.plain, set().union(*rows), CACHED_WORDS)
        new = [word for word in missing if _WESTERN_LETTERS.fullmatch(word)]
        self.plain.update(zip(new, self.many.encode(list(map(in_letters, new)), self.kind), strict=True))
        self.plain.update((word, self.word(in_letters(word))) for word in missing.difference(new))
        known = self.plain.__getitem__
        return [b"".join(map(known, row)) for row in rows]

    def encode_others(self, texts: list[str]) -> list[bytes]:
        """The ids of any texts, piece by piece."""
        pieces = [text.split(" ") for text in texts]
        missing = missing_from(self.known, set().union(*pieces), CACHED_WORDS)
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        self.known.update((piece, self.piece(piece)) for piece in missing)
        known = self.known.__getitem__
        return [b"".join(map(known, row)) for row in pieces]


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """One encoder a worker for each vocabulary."""
    return WordIds(definition)


@lru_cache(maxsize=2)
def id_type(definition: str) -> str:
    """How an id is stored: two bytes if every id of the vocabulary fits."""
    return "<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "<u4"


def frame(rows: list[bytes]) -> list[bytes]:
    """Each row as a record."""
    lengths = [len(row).to_bytes(8, "little") for row in rows]
    sums = masked_crc32c(lengths + rows).astype("<u4")
    return [b"".join((n, a.tobytes(), row, b.tobytes()))
            for n, row, a, b in zip(lengths, rows, sums[:len(rows)], sums[len(rows):], strict=True)]


def unframe(records: list[bytes]) -> list[bytes]:
    """The data of each record; a wrong length or checksum is an error."""
    rows = [record[12:-4] for record in records]
    if frame(rows) != records:
        raise ValueError("a record's length or checksum is wrong: the file is damaged")
    return rows


def write_records(docs: DataFrame, folder: str, definition: str, doc_id: str = "doc_id", text: str = "text",
                  end_id: int = END_ID) -> DataFrame:
    """Write the whole texts' token ids as record files below ``folder``, in ascending order of id.

    ``folder`` must be on storage that all executors share, at a path or URI that Arrow's file
    systems open.  Each document ends with ``end_id``; null or empty text has that id alone.  Null ids
    come first.  Rows that share an id are ordered by their text's hash.  Returns the index, which
    is stored too: ``doc_id``, ``part`` and ``file``, ``offset`` and ``length`` of the record with its frame,
    ``first_token`` (ids before it in the file) and ``n_tokens``.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    names = [column.split(" ")[0] for column in INDEX.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = word_ids(definition), TaskContext.get().partitionId()
        end, width = np.array([end_id], coder.kind).tobytes(), np.dtype(coder.kind).itemsize
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"part-{part:05d}-{uuid.uuid4().hex[:12]}.tfrecord"
        offset = first = 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in in_slices(batches, "text"):
                rows = [ids + end for ids in coder.encode(batch.column(1).to_pylist())]
                out.write(b"".join(frame(rows)))
                lengths, tokens = (np.fromiter((len(row) for row in rows), np.int64, len(rows)) // n for n in (1, width))
                lengths += FRAME
                many = len(rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(np.full(many, part, np.int32)), pa.array([name] * many),
                    pa.array(offset + np.cumsum(lengths) - lengths), pa.array(lengths),
                    pa.array(first + np.cumsum(tokens) - tokens), pa.array(tokens)], names=names)
                offset, first = offset + int(lengths.sum()), first + int(tokens.sum())

    return staged(plain.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, INDEX), "record-index")


def read_records(index: DataFrame, folder: str, definition: str) -> DataFrame:
    """``index`` with the ids of its records in binary column ``token_ids`` (unsigned 32-bit, little-endian).

    Rows may be any part of the index in any order.  Records that follow each other are read together.
    """
    names = [*index.columns, "token_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        kind, name, file = id_type(definition), None, None
        for batch in batches:
            files, offsets, lengths = (batch.column(names.index(n)).to_pylist() for n in ("file", "offset", "length"))
            start = 0
            while start < len(files):
                end = start + 1
                while (end < len(files) and files[end] == files[start] and offsets[end] == offsets[end - 1] + lengths[end - 1]
                       and offsets[end] + lengths[end] - offsets[start] <= 8 << 20):
                    end += 1
                if files[start] != name:
                    if file:
                        file.close()
                    name, file = files[start], store.open_input_file(f"{path}/{files[start]}")
                data = file.read_at(offsets[end - 1] + lengths[end - 1] - offsets[start], offsets[start])
                places = [(offsets[i] - offsets[start], lengths[i]) for i in range(start, end)]
                rows = unframe([data[at:at + length] for at, length in places])
                ids = pa.array([np.frombuffer(row, kind).astype("<u4").tobytes() for row in rows], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns, ids], names=names)
                start = end
        if file:
            file.close()

    return index.mapInArrow(run, index.select("*").schema.add("token_ids", "binary"))


def with_start(index: DataFrame) -> DataFrame:
    """``index`` with ``start``: the ids of all records before this one, over all files."""
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row a file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return index.join(starts, "part").withColumn("start", F.col("start") + F.col("first_token"))


def record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as records, read them back, and give each one's place, length and checksum."""
    definition, folder = vocabulary_file(VOCABULARY), work_dir(spark, "records")
    index = write_records(read_corpus_table(spark, data_dir), folder, definition)
    return read_records(with_start(index), folder, definition).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"), "file", "offset")
