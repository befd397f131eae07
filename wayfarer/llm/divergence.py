"""Quality rules on whole documents: simple counts, and how far a document's character classes and
common words lie from those of its language.

Everything is computed with DataFrame functions. Per document it takes one pass over the text and
no shuffle; only the histograms of the languages are summed over all documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.corpus import read_table, unused_name
from wayfarer.session import materialize

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Shorter documents have histograms too coarse to compare.
MIN_COMPARED_WORDS = 60
# Jensen-Shannon distances (0 to 1) beyond which a document is unlike its language.
MAX_CLASS_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.3

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"

# Characters that a document's histogram tells apart; all others share one more class.
CHARACTER_CLASSES = ["\\p{Ll}", "\\p{Lu}", "\\p{Nd}", "[.,;:]", "\\s"]

# The most common short words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on this are or from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur",
    "es": "de la que el en y a los se del las un por con no una su para es al",
}
BINS = len(COMMON_WORDS["en"].split())


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, also where a lambda refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that the text has twice or more."""

    def hashed(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.size(w) - WINDOW + 1), lambda _, i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))))

    def places(hashes: Column) -> Column:
        numbered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        twice = lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["hash"] == x["hash"]) | (F.get(s, i + 1)["hash"] == x["hash"]))
        return F.sort_array(F.transform(bound(numbered, twice), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        each = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(each, F.lit(0), lambda a, b: a + b)

    found = bound(hashed(words), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), bound(places(h), covered)).otherwise(0))
    return F.when(F.size(words) > WINDOW, found).otherwise(0).cast("long")


def removed(text: Column, pattern: str) -> Column:
    """How many characters of a class a text has."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def measured(docs: DataFrame, into: str) -> DataFrame:
    """Add a struct column ``into`` with each document's counts and histograms. A null text is empty."""
    text, words, common = (unused_name(n, docs) for n in ("whole_text", "all_words", "common_words"))
    lines = F.filter(F.split(F.col(text), "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    every_common = sorted({w for listed in COMMON_WORDS.values() for w in listed.split()})
    of_language = F.lit(None).cast("array<string>")
    for lang, listed in COMMON_WORDS.items():
        of_language = F.when(F.col("lang") == lang, F.array(*map(F.lit, listed.split()))).otherwise(of_language)
    # Common words stand between spaces of their own, so that one replacement finds them all.
    bins = F.transform(of_language, lambda w: (F.length(F.col(common)) - F.length(F.replace(F.col(common), F.concat(F.lit(" "), w, F.lit(" ")), F.lit("")))) / (F.length(w) + 2))
    classes = [removed(F.col(text), c).cast("double") for c in CHARACTER_CLASSES]
    return (
        docs.withColumn(text, F.coalesce(F.col("text"), F.lit("")))
        .withColumn(words, words_of(F.col(text)))
        .withColumn(common, F.concat(F.lit(" "), F.array_join(F.filter(F.col(words), lambda w: w.isin(every_common)), "  "), F.lit(" ")))
        .withColumn(
            into,
            F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(F.col(words), "")).cast("long").alias("word_chars"),
                removed(F.col(text), SYMBOLS).cast("long").alias("n_symbols"),
                bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                repeated_words(F.col(words)).alias("n_repeat_words"),
                with_rest(F.array(*classes), F.length(text)).alias("classes"),
                with_rest(bins, F.size(words)).alias("common"),
            ),
        )
        .drop(text, words, common)
    )


def with_rest(counts: Column, total: Column) -> Column:
    """Counts with one more for what they leave of the total."""
    return bound(counts, lambda c: F.concat(c, F.array(total - F.aggregate(c, F.lit(0.0), lambda a, b: a + b))))


def failed(counts: str) -> Column:
    """The simple rules: too few words, or too many of them in repeated passages."""
    return (F.col(f"{counts}.n_words") < MIN_WORDS) | (100 * F.col(f"{counts}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{counts}.n_words"))


def language_histograms(measures: DataFrame, counts: str) -> DataFrame:
    """Summed histograms of each known language, over all documents that pass the simple rules."""
    total = lambda name, n: F.array(*(F.sum(F.col(f"{counts}.{name}")[i]) for i in range(n)))
    passing = measures.where(F.col("lang").isin([*COMMON_WORDS]) & ~failed(counts))
    return passing.groupBy(F.col("lang").alias("known_lang")).agg(total("classes", len(CHARACTER_CLASSES) + 1).alias("known_classes"), total("common", BINS + 1).alias("known_common"))


def jensen_shannon(a: Column, b: Column) -> Column:
    """The Jensen-Shannon distance of two histograms of counts: 0 if alike, 1 if disjoint."""
    share = lambda h: bound(h, lambda x: bound(F.aggregate(x, F.lit(0.0), lambda s, v: s + v), lambda n: F.transform(x, lambda v: v / F.greatest(n, F.lit(1e-300)))))
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    parts = F.zip_with(share(a), share(b), lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda s, v: s + v)))


def judged(docs: DataFrame, into: str, keep_text: bool = True) -> DataFrame:
    """Add a struct column ``into``: counts, distances, ``base_failed`` and ``kept``.

    A document is kept if it passes the simple rules and, with ``MIN_COMPARED_WORDS`` words or
    more in a known language, lies near that language in both histograms. Documents of other or
    no language are judged by the simple rules alone.
    """
    measures = materialize(measured(docs, into) if keep_text else measured(docs, into).drop("text"))
    known = F.broadcast(language_histograms(measures, into))  # one row per listed language
    joined = measures.join(known, measures.lang == known.known_lang, "left")
    compared = (F.col(f"{into}.n_words") >= MIN_COMPARED_WORDS) & F.col("known_lang").isNotNull()
    distance = lambda name: F.when(compared, jensen_shannon(F.col(f"{into}.{name}"), F.col(f"known_{name}")))
    fields = [F.col(f"{into}.{n}") for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    far = F.struct(*fields, failed(into).alias("base_failed"), distance("classes").alias("class_distance"), distance("common").alias("word_distance"))
    near = lambda name, most: F.coalesce(F.col(f"{into}.{name}") <= most, F.lit(True))
    kept = ~F.col(f"{into}.base_failed") & near("class_distance", MAX_CLASS_DISTANCE) & near("word_distance", MAX_WORD_DISTANCE)
    return joined.select(*(c for c in measures.columns if c != into), far.alias(into)).withColumn(into, F.col(into).withField("kept", kept))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, distances and verdict."""
    return judged(docs.select("doc_id", "lang", "text"), "found", keep_text=False).select("doc_id", "found.*")


def quality_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
