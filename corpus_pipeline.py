"""Prepare documents for training: rules, near copies, secrets, mix of sources, tokens.

``STAGES`` lists the steps in order.  Each takes the session, the documents its predecessor kept
and the folder of the input tables, and returns documents with the same columns; the last one
adds their token ids.  ``run`` writes each step's result below the shared checkpoint folder
and reads it back, so a lost executor costs no more than the step at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import bpe, mixture, quality, secret_scan, simhash
from sitepulse.llm.corpus import free_names, read_corpus_table, staged, vocabulary_file


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    return simhash.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace live-looking secrets in the texts, and count the characters anew."""
    return secret_scan.remove_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the target weights of their sources, in random order."""
    return mixture.mix_sources(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add token ids as ``token_ids`` (with underscores before it if there is such a column), and give as text what these decode to."""
    ids, = free_names(docs, "token_ids")
    return bpe.encode_documents(docs, vocabulary_file(bpe.VOCABULARY), into=ids, decoded="text").select(*docs.columns, ids)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_text),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mix of sources", mix),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All steps over the table ``documents`` of a folder."""
    docs = read_corpus_table(spark, data_dir)
    for name, step in STAGES:
        docs = staged(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
