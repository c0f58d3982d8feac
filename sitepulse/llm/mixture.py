"""Mixing sources to target weights by Poisson replication.

A training mix wants given shares of each source, whatever their sizes.  The
target repetition rate of a source is its share of the mix over its share of the
corpus.  Every document of a source appears a Poisson-distributed number of times
with that rate as the mean: a hash of the document and the seed gives a uniform
number, and the inverse of the distribution turns it into a count.  A rate above
``MAX_MEAN`` is met exactly as the sum of several such draws with equal parts of it.
So the draw needs no coordination, can be repeated exactly, and each document's count
is independent of every other document.

The copies are then dealt over all partitions by a hash and ordered by another one
within each: a global shuffle in one exchange.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.corpus import free_names, read_corpus_table, staged

#: Sources are weighted by their size to this power: 1 keeps their shares, 0 makes them equal.
TEMPERATURE = 0.7
SEED = 17
#: The largest mean of a single Poisson draw; larger rates are sums of draws.
MAX_MEAN = 16.0


def source_sizes(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """``(source, size)``: characters of each source, null being a source of its own."""
    return docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.char_length(text), F.lit(0))).cast("double").alias("size"))


def temperature_weights(sizes: DataFrame, power: float = TEMPERATURE) -> DataFrame:
    """``(source, weight)``: size to the given power, which lifts small sources."""
    return sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """``(source, rate)``: how often each document of a source is wanted on average.

    The mix holds ``epochs`` times the corpus's characters, split by ``weights`` (any positive
    scale).  A source without a weight gets rate 0; one without text gets ``epochs``.
    """
    weighted = sizes.alias("s").join(
        weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left"
    ).select("s.source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    size, weight = weighted.agg(F.sum("size"), F.sum("weight")).first()  # two numbers
    if not size or not weight:
        return weighted.select("source", F.when(F.col("size") > 0, 0.0).otherwise(F.lit(epochs)).alias("rate"))
    rate = F.col("weight") / F.lit(weight) * F.lit(size * epochs) / F.col("size")
    return weighted.select("source", F.when(F.col("size") > 0, rate).otherwise(F.lit(epochs)).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... for a mean of at most ``MAX_MEAN``.

    The array is long enough for the rest to be below the resolution of a double.
    """
    longest = math.ceil(MAX_MEAN + 12 * math.sqrt(MAX_MEAN) + 40)
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(longest)), start, add, lambda state: state["sums"])


def uniform(hashed: Column) -> Column:
    """A number in [0, 1) from a 64-bit hash."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def poisson_count(steps: Column, draws: Column, hashed: Column) -> Column:
    """The sum of ``draws`` Poisson draws with the cumulative probabilities ``steps``, each from a hash of its own."""
    def count(number: Column) -> Column:
        return F.size(F.filter(steps, lambda below: below <= number))

    further = F.aggregate(F.sequence(F.lit(2), draws), F.lit(0), lambda n, i: n + count(uniform(F.xxhash64(hashed, i))))
    return count(uniform(hashed)) + F.when(draws > 1, further).otherwise(0)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = SEED,
                source: str = "source", text: str = "text", doc_id: str = "doc_id",
                copy_column: str | None = None) -> DataFrame:
    """``docs`` with each row repeated to meet the target weights, in a global random order.

    ``weights`` is ``(source, weight)``; without it, sizes to the power ``TEMPERATURE``.
    All columns are kept.  ``copy_column`` names an added column that numbers a document's
    copies from 1.  A document's count depends on its id, text and the seed, so identical
    rows get the same count.  Null ids, texts and sources take part like others; an empty
    table gives an empty result.
    """
    sizes = staged(source_sizes(docs, source, text), "source-sizes")
    rates = repetition_rates(sizes, temperature_weights(sizes) if weights is None else weights, epochs)
    name, steps, draws, copy = free_names(docs, "mix_source", "mix_steps", "mix_draws", copy_column or "mix_copy")
    # One row a source; written first, so its true size decides whether it is broadcast.
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / MAX_MEAN)).cast("int")
    table = staged(rates.select(F.col("source").alias(name), poisson_steps(F.col("rate") / parts).alias(steps),
                                parts.alias(draws)), "source-rates")
    joined = docs.join(table, F.col(source).eqNullSafe(F.col(name)), "left")
    drawn = joined.withColumn(name, F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)))
    times = poisson_count(F.col(steps), F.col(draws), F.col(name))
    copies = drawn.withColumn(copy, times).where(F.col(copy) > 0).withColumn(
        copy, F.explode(F.sequence(F.lit(1), F.col(copy)))).drop(name, steps, draws)
    place = lambda salt: F.xxhash64(F.lit(seed + salt), F.col(doc_id), F.col(text), F.col(copy))
    spread = copies.withColumn(name, place(1)).repartition(name).sortWithinPartitions(name).drop(name)
    return spread if copy_column else spread.drop(copy)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents as a training mix with small sources lifted; ``copy`` numbers repeats."""
    return mix_sources(read_corpus_table(spark, data_dir), copy_column="copy")
