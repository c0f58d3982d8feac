"""Quality rules: distance of a document's letters and common words from those of known languages.

Clean prose of one language uses kinds of characters and common words in much the same
shares everywhere.  A document is compared with reference shares by the Jensen-Shannon
distance (0 for equal shares, 1 for nothing in common), and the nearest language counts.
Tables, symbol noise, shouted text and word salad lie far from every language.

The shares of common words are unsteady in short texts, by about one over the root of the
number of words.  So the distance allowed for them falls with the length in the same way.
Prose of a language that has no reference here uses none of the common words, but its characters are
as usual: a text whose characters lie close to those of running text passes whatever its words.
Base rules come first: too few words, or mostly repeated passages.

Everything is one column expression of built-in functions, so a filter on it is a single
pass over the text without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.corpus import WORD, read_corpus_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_CHARACTER_DISTANCE = 0.25
#: Up to this character distance a text may be in any language.
PLAIN_CHARACTER_DISTANCE = 0.14
#: The common-word distance allowed for endless text, and what is added to it, over the root of the number of words.
#: Even the shortest text that passes the base rules needs some common words: without any, the distance is 0.296.
MAX_COMMON_WORD_DISTANCE = 0.18
COMMON_WORD_UNSTEADINESS = 0.8

#: Usual shares of some kinds of characters in running text; lower-case letters and stops are the rest.
CHARACTER_SHARES = {"spaces": 0.15, "capitals": 0.025, "digits": 0.005, "symbols": 0.001}

#: Usual shares of common words among all words of a text.
COMMON_WORDS = {
    "en": {"the": .055, "of": .035, "and": .025, "to": .02, "in": .02, "a": .018, "is": .012, "that": .01, "it": .008, "for": .008},
    "de": {"der": .035, "die": .03, "und": .025, "in": .018, "den": .01, "von": .01, "zu": .01, "das": .01, "mit": .009, "sich": .008},
    "fr": {"de": .05, "la": .03, "le": .025, "et": .022, "les": .02, "des": .018, "en": .014, "un": .01, "que": .01, "pour": .008},
    "es": {"de": .055, "la": .035, "que": .028, "el": .025, "en": .025, "y": .022, "a": .018, "los": .015, "las": .01, "por": .009},
}

_SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    return F.filter(F.split(text, _SPACE + "+"), lambda w: w != "")


def jensen_shannon(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance of an array of shares from a reference with as many entries."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def _with_rest(shares: list[float]) -> list[float]:
    return [*shares, 1 - sum(shares)]


def with_rest(shares: Column) -> Column:
    """The shares with what is missing to 1 as a last entry."""
    return let(shares, lambda s: F.concat(
        s, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(s, F.lit(0.0), lambda a, b: a + b)))))


def character_distance(counts: dict[str, Column], length: Column) -> Column:
    """Distance of the text's kinds of characters from those of running text; 0 for empty text."""
    shares = F.array(*[counts[kind] / length for kind in CHARACTER_SHARES])
    return F.when(length > 0, jensen_shannon(with_rest(shares), _with_rest(list(CHARACTER_SHARES.values())))).otherwise(0.0)


def common_word_distance(words: Column) -> Column:
    """Distance of the shares of common words from those of the nearest language."""
    common = list(dict.fromkeys(w for usual in COMMON_WORDS.values() for w in usual))

    def nearest(spaced: Column) -> Column:
        # A word's count is what removing it with its spaces takes away, by its length.
        share = [(F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(f" {w} ")))) / (len(w) + 2)
                 / F.size(words) for w in common]
        return let(F.array(*share), lambda s: F.least(*[
            jensen_shannon(with_rest(F.array(*[s[common.index(w)] for w in usual])), _with_rest(list(usual.values())))
            for usual in COMMON_WORDS.values()]))

    short = F.filter(words, lambda w: F.octet_length(w) <= max(map(len, common)))
    return let(F.concat(F.lit(" "), F.lower(F.array_join(short, "  ")), F.lit(" ")), nearest)


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Half a hash and the place, in one number each, are sorted; numbers with a neighbour of the
    same half hash are the few windows that may be repeated.  Those are sorted by the whole
    hash, and each repeated one covers its three words, or as far as the next one.
    """
    def whole(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def candidates(s: Column) -> Column:
        same = lambda x, j: F.coalesce(F.shiftright(F.get(s, j), 32) == F.shiftright(x, 32), F.lit(False))
        return F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: let(
            x.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"), lambda i: F.struct(whole(i).alias("h"), i.alias("i"))))

    def places(s: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(step, F.lit(0), lambda a, b: a + b)

    packed = F.transform(F.slice(words, 1, F.size(words) - 2), lambda first, i: F.shiftleft(
        F.xxhash64(first, F.get(words, i + 1), F.get(words, i + 2)), 32).bitwiseOR(i.cast("long")))
    repeated = let(F.sort_array(packed), candidates)
    return F.when(F.size(words) > 3, let(let(F.array_sort(repeated), places), covered)).otherwise(0)


def quality(text: Column) -> Column:
    """A struct of measures and the verdict ``kept`` for a whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``character_distance``, ``common_word_distance``
    (null for a text of fewer than ``MIN_WORDS`` words) and ``kept``.  Null text counts as empty;
    empty text has no words and fails the base rules.
    """
    def judged(words: Column, body: Column) -> Column:
        counts = {"spaces": _SPACE, "capitals": r"\p{Lu}", "digits": "[0-9]", "symbols": r"[#*$%&|<>]"}
        return let(F.struct(F.char_length(body).alias("length"), *[
            F.regexp_count(body, F.lit(pattern)).alias(kind) for kind, pattern in counts.items()]),
            lambda c: let(measures(words, body, c), verdict))

    def measures(words: Column, body: Column, c: Column) -> Column:
        lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (c["length"] - c["spaces"]).cast("long").alias("word_chars"),
            c["symbols"].cast("long").alias("n_symbols"),
            let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            character_distance({k: c[k] for k in CHARACTER_SHARES}, c["length"]).alias("character_distance"),
            F.when(F.size(words) >= MIN_WORDS, common_word_distance(words)).alias("common_word_distance"))

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        allowed = MAX_COMMON_WORD_DISTANCE + COMMON_WORD_UNSTEADINESS / F.sqrt(m["n_words"])
        near = (m["character_distance"] <= MAX_CHARACTER_DISTANCE) & (
            (F.coalesce(m["common_word_distance"], F.lit(0.0)) <= allowed)
            | (m["character_distance"] <= PLAIN_CHARACTER_DISTANCE))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        return F.struct(*[m[n].alias(n) for n in names], failed.alias("base_failed"), (~failed & near).alias("kept"),
                        m["character_distance"].alias("character_distance"),
                        m["common_word_distance"].alias("common_word_distance"))

    return let(F.coalesce(text, F.lit("")), lambda body: let(words_of(body), lambda words: judged(words, body)))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with all their columns, repeated rows included."""
    return docs.where(quality(F.col(text))["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, one row each."""
    return read_corpus_table(spark, data_dir).select("doc_id", F.inline(F.array(quality(F.col("text")))))
