"""Language of a text by compression.

A text compresses best beside text of its own language.  For each language, a sample of
labelled text serves as a raw-content dictionary for zstandard; the dictionary that gives
the smallest result names the language.  Where the next one is nearly as small, the answer
is marked as not sure.

Long texts are compressed in pieces, each on its own: otherwise a piece would be coded by
what came before it in the text, whatever the dictionary.  All pieces count.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.corpus import free_names, in_slices, read_corpus_table

#: A dictionary is made of this many passages of this many characters: a fixed size, whatever the corpus.
PASSAGES = 40
PASSAGE_CHARACTERS = 600
PIECE_BYTES = 2_000
LEVEL = 6
#: The next language's result must be larger by this share for a sure answer.
MIN_MARGIN = 0.02
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_NO_WORDS = (string.punctuation + string.digits).encode()


def folded(text: str) -> bytes:
    """The text in small letters without ASCII digits and punctuation, which tell no language."""
    return text.lower().encode("utf-8", "replace").translate(None, _NO_WORDS)


def learn_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary of sample text for each language of the labelled rows.

    From each language, ``PASSAGES`` documents are drawn by a hash of their id, and from each a
    passage at a hashed place.  Rows without text or language are passed over.  The language with
    most rows comes first; it wins ties.
    """
    draw = F.xxhash64(F.lit("language"), F.col(doc_id).cast("string"))
    rows = docs.where(F.length(text) > 0).select(F.col(lang).alias("lang"), F.col(text).alias("text"), draw.alias("draw"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    start = F.pmod("draw", F.greatest(F.length("text") - PASSAGE_CHARACTERS, F.lit(1))).cast("int") + 1
    chosen = rows.where(F.col("lang").isNotNull()).withColumn("nth", nth).where(F.col("nth") <= PASSAGES)
    passages = chosen.select("lang", "nth", F.substring("text", start, F.lit(PASSAGE_CHARACTERS)).alias("text"))
    rows_by_language = rows.where(F.col("lang").isNotNull()).groupBy("lang").count().orderBy(F.desc("count"), "lang")
    samples: dict[str, list[str]] = {row.lang: [] for row in rows_by_language.collect()}
    for row in passages.orderBy("lang", "nth").collect():
        samples[row.lang].append(row.text)
    return {name: folded("\n".join(texts)) for name, texts in samples.items()}


@lru_cache(maxsize=4)
def _compressors(samples: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    found = []
    for name, sample in samples:
        known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        found.append((name, zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)))
    return found


def nearest_language(text: str | None, samples: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """The language and the margin to the next one (0 to 1, and 1 if only one is known)."""
    if not text or not samples or not _LETTER.search(text):
        return UNKNOWN, 0.0
    data = folded(text)
    pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    sizes = sorted((sum(len(c.compress(piece)) for piece in pieces), i) for i, (_, c) in enumerate(_compressors(samples)))
    return samples[sizes[0][1]][0], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identify_languages(docs: DataFrame, samples: dict[str, bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the margin to the next language, 0 to 1) and ``sure``.

    Null text and text without a letter are ``und`` with score 0 and not sure.  Names that are
    taken get underscores before them.
    """
    known = tuple(samples.items())
    added = free_names(docs, "lang_pred", "score", "sure")
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.select(F.col(text).alias("given"), *[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names, strict=True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "given"):
            found, scores = zip(*[nearest_language(t, known) for t in batch.column(0).to_pylist()], strict=True)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*names, "lang_pred", "score"])

    schema = plain.drop("given").schema.add("lang_pred", "string").add("score", "double")
    return plain.mapInArrow(run, schema).withColumn("sure", F.col("score") >= MIN_MARGIN).toDF(*docs.columns, *added)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents is held out from learning."""
    share = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read_corpus_table(spark, data_dir)
    samples = learn_languages(docs.where(share != 0))
    held_out = F.coalesce(share == 0, F.lit(False)).alias("held_out")
    return identify_languages(docs.select("doc_id", held_out, "text"), samples).drop("text")
