"""Secrets in texts, told apart from widely copied examples by who owns them.

A key that a tutorial shows turns up with many owners; a live one stays with its owner.  So
candidates are counted over the whole corpus, by distinct repositories and owners: one that
``EXAMPLE_OWNERS`` owners share is an example, the others look live.  The number of repositories
does not change this verdict, as an owner may well use one live key in many places.  It is given
beside the owners, so that a string one owner repeats everywhere can be told from one found once.

Assignments to names such as ``password``, cloud access keys and long hexadecimal strings are
always reported.  Other long strings that mix capitals, small letters and digits are reported
only if they look live by the count.

All is done with built-in functions.  Only found strings are shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.corpus import read_corpus_table, staged
from sitepulse.llm.quality import let

#: In this many owners' texts, a string is an example.
EXAMPLE_OWNERS = 4
MASK = "[secret removed]"
#: Numbers that are summed in one block.
SUMMED = 256

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
#: Kinds in the order in which spans with the same start are listed, with their patterns.
KINDS = {
    "assign": ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "mixed": "[A-Za-z0-9+/_=-]{24,}",
}
BASE_KINDS = ("assign", "access", "hex")
_SPAN = "array<struct<start:long,place:int,end:long,kind:string,found:string,digest:string>>"


def running_sums(sizes: Column) -> Column:
    """The sums of the first, the first two and so on of an array of numbers.

    Adding to an array copies it, so sums are taken in blocks, and those of the blocks before are added.
    """
    def sums(values: Column) -> Column:
        return F.aggregate(values, F.array().cast("array<long>"), lambda done, size: F.concat(
            done, F.array(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + size)))

    blocks = let(sizes, lambda all_sizes: F.transform(F.sequence(F.lit(0), F.floor(F.size(all_sizes) / SUMMED).cast("int")),
                                                      lambda i: F.slice(all_sizes, i * SUMMED + 1, F.lit(SUMMED))))
    return let(F.transform(blocks, sums), lambda each: let(
        sums(F.transform(each, lambda block: F.coalesce(F.get(block, F.size(block) - 1), F.lit(0)))),
        lambda before: F.flatten(F.transform(each, lambda block, i: F.transform(
            block, lambda end: end + F.coalesce(F.get(before, i - 1), F.lit(0)))))))


def _spans(text: Column, kind: str) -> Column:
    """All matches of one kind from left to right, not overlapping, with their places in code points."""
    pattern, place = KINDS[kind], list(KINDS).index(kind)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies between matches gives their places.
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found, lambda gap, match: F.struct(
        F.char_length(gap).cast("long").alias("gap"), F.char_length(match).cast("long").alias("length"), match.alias("match")))
    ends = running_sums(F.transform(steps, lambda step: step["gap"] + step["length"]))
    secret = (lambda match: F.regexp_extract(match, pattern, 2)) if kind == "assign" else (lambda match: match)
    spans = F.zip_with(ends, steps, lambda end, step: F.struct(
        (end - step["length"]).alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"),
        step["match"].alias("found"), F.md5(secret(step["match"]).cast("binary")).alias("digest")))
    if kind == "assign":
        spans = F.filter(spans, lambda s: F.char_length(secret(s["found"])) >= 6)
    if kind == "mixed":
        spans = F.filter(spans, lambda s: s["found"].rlike("[A-Z]") & s["found"].rlike("[a-z]") & s["found"].rlike("[0-9].*[0-9].*[0-9]"))
    return F.when(text.rlike(pattern), spans).otherwise(F.array()).cast(_SPAN)


def find_candidates(text: Column) -> Column:
    """Candidates of all kinds in a whole text, by start: ``start``, ``end`` (exclusive), ``kind``, ``found`` text, ``digest``.

    Null text has none.  Mixed strings that overlap another kind's span are left out.
    """
    body = F.coalesce(text, F.lit(""))
    base = F.concat(*[_spans(body, kind) for kind in BASE_KINDS])
    return F.transform(F.array(base), lambda known: F.array_sort(F.concat(known, F.filter(
        _spans(body, "mixed"), lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))))))[0]


def count_owners(candidates: DataFrame) -> DataFrame:
    """``digest, repositories, owners``: in how many distinct ones each of ``(digest, repository, owner)`` occurs.

    Null is a repository or an owner of its own.  Repeats are dropped before each shuffle.
    """
    repositories = candidates.select("digest", "owner", "repository").distinct()
    owners = repositories.groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("digest").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def with_counts(found: DataFrame, repository: str, owner: str, spans: str) -> DataFrame:
    """``found`` with the fields ``repositories`` and ``owners`` added to its candidates in column ``spans``.

    ``found`` must be a stored table with a column ``row`` of distinct numbers.
    """
    each = found.select("row", F.col(repository).alias("repository"), F.col(owner).alias("owner"),
                        F.explode(F.col(f"{spans}.digest")).alias("digest"))
    shared = count_owners(each).where("repositories > 1")  # all others have one of each
    copied = each.join(shared, "digest").groupBy(F.col("row").alias("copied_row")).agg(
        F.collect_set(F.struct("digest", "repositories", "owners")).alias("copied_counts"))

    def counted(span: Column) -> Column:
        count = F.get(F.filter("copied_counts", lambda c: c["digest"] == span["digest"]), F.lit(0))
        return span.withField("repositories", F.coalesce(count["repositories"], F.lit(1).cast("long"))).withField(
            "owners", F.coalesce(count["owners"], F.lit(1).cast("long")))

    return found.join(copied, F.col("row") == F.col("copied_row"), "left").withColumn(
        spans, F.transform(spans, counted)).drop("copied_row", "copied_counts")


def looks_live(span: Column) -> Column:
    """Whether a counted candidate is not among the widely copied ones."""
    return span["owners"] < EXAMPLE_OWNERS


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """``doc_id, spans, live`` for every row: what was found in its text, and which of it looks live.

    ``spans`` holds the candidates of the base kinds and the live ones of other kinds, by start.  Each has the
    numbers of distinct ``repositories`` (document ids) and ``owners`` it was found in.
    """
    found = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                               F.col(owner).alias("owner"), find_candidates(F.col(text)).alias("all")), "secret-candidates")
    judged = with_counts(found, "doc_id", "owner", "all")
    live = F.filter("all", looks_live)
    shown = F.filter("all", lambda s: s["kind"].isin(*BASE_KINDS) | looks_live(s))
    return judged.select("doc_id", shown.alias("spans"), live.alias("live"))


def remove_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """``docs`` with live-looking secrets in its texts replaced by ``MASK``; widely copied examples stay.

    All rows and columns stay, and texts without candidates are untouched.  Texts are searched once: they are stored
    with what was found in them.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = lambda name: names[[c.lower() for c in docs.columns].index(name.lower())]
    plain = docs.toDF(*names)
    marked = staged(plain.withColumns({"spans": find_candidates(F.col(at(text))), "row": F.monotonically_increasing_id()}), "secret-documents")
    judged = with_counts(marked.where(F.size("spans") > 0), at(doc_id), at(owner), "spans")
    cleaned = judged.withColumn(at(text), without_spans(F.col(at(text)), F.filter("spans", looks_live)))
    return marked.where(F.size("spans") == 0).select(*names).unionByName(cleaned.select(*names)).toDF(*docs.columns)


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` with ``MASK`` in place of each span; ``spans`` are sorted by start, and overlapping ones share a mask."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("kept"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        apart = (span["start"] >= done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(done["kept"], F.array(between))).otherwise(done["kept"]).alias("kept"))

    rest = lambda done: F.array_join(F.concat(done["kept"], F.array(F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text)))), MASK)
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was found in each document: counts by kind, places, how many look live, and each one's repositories and owners."""
    found = scan_secrets(read_corpus_table(spark, data_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
                        F.size("live").cast("long").alias("n_live"),
                        F.col("spans.repositories").alias("repositories"), F.col("spans.owners").alias("owners"))
