"""Helpers shared by the corpus operators: reading tables, free column names, staged tables."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from sitepulse import session
from sitepulse.sources.tables import table_path

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Stores a table below the shared checkpoint folder and reads it back.
staged = session.staged


def read_corpus_table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Table ``name`` of the folder ``data_dir``, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The given names, each with underscores put before it until ``df`` has no such column.

    Column names are compared without regard to case, as Spark does.
    """
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def in_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column``, a text or binary one, holds about ``most_bytes`` in each; a longer row stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def missing_from(known: dict, wanted: set, most: int) -> set:
    """What of ``wanted`` is to be added to the cache ``known``, which is emptied first if it would exceed ``most``."""
    missing = wanted - known.keys()
    if len(known) + len(missing) > most:
        known.clear()
        return wanted
    return missing


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
