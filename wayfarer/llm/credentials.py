"""Secrets in documents: fixed patterns, and random-looking strings found by Markov models.

Character Markov models, one of ordinary words and one of random strings for each alphabet that keys
are written in, score each long token by its largest log-likelihood ratio. The random samples are
hashed numbers. The ordinary ones are common words, the short words of all different texts and, once
those tell them apart, the long tokens that are not random: keys in the texts thus never count as
ordinary, however many there are. Values that the fixed patterns find train nothing, as words often
follow a name like "token". Everything is computed with DataFrame functions; a model is a table of a
few thousand numbers.

A text can hold any number of secrets. Arrays that grow match by match would take time in proportion
to the square of that number, so matches are added up in runs, and then the runs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.corpus import read_table, unused_name
from wayfarer.session import materialize

KINDS = ["assign", "access", "hex", "random"]
_NAMES = ["password", "passwd", "secret", "token"]
_NAMED = "|".join("".join(f"[{c}{c.upper()}]" for c in name) for name in _NAMES)
# A name, a sign and a value. Values of under six characters are dropped after matching.
ASSIGNED = f"""(?:{_NAMED}|[aA][pP][iI]_?[kK][eE][yY])["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_KEY = "[0-9a-f]{24,}"
# Runs of the characters that keys are written in, long enough to be judged.
MIN_TOKEN = 20
TOKEN = f"[A-Za-z0-9+/_=-]{{{MIN_TOKEN},}}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
# Mean natural log-likelihood ratio per character from which a token counts as random.
MIN_RATIO = 0.7
# The part of each model that is spread evenly over all pairs. It keeps unseen ones possible, and as
# a share it weighs the same in small and large corpora.
EVEN_SHARE = 0.2
# What to leave out of base64 text to get random strings of each usual alphabet.
LEFT_OUT = {"base64": "=", "base62": "[+/=]", "hex": "[^0-9a-f]", "upper hex": "[^0-9A-F]", "base36": "[^0-9a-z]", "upper base36": "[^0-9A-Z]"}
RANDOM_SAMPLES = 4000
# Whole words too short to be judged.
WORD = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{2,19}(?![A-Za-z0-9+/_=-])"
# Ordinary words for texts that have few different ones of their own.
COMMON = """
the and that have for not with you this but his from they say her she will one all would there their what out about who
get which when make can like time just him know take people into year your good some could them see other than then now
look only come its over think also back after use two how our work first well way even new want because any these give
day most us information available service system program number public development government community management
user_name file_name get_value set_value is_empty to_string max_size min_length last_index default_options error_message
http/www/index/html usr/local/lib/python src/main/java home/user/data/files content-type text-align background-color
getElement setProperty createObject updateStatus handleRequest isEnabled requestHandler stringBuilder listView dataSource
connection configuration application controller component parameter attribute reference collection document response
client server process thread buffer stream channel session context module package function method class object array
test_case example_test version_2 2024-01-15 2023-12-31 1999 2000 2010 10000 12345 100 id=1 page=2 name=value type=text
---------- ========== __________ ////////// ++++++++++ 0000000000
"""
REPLACEMENT = "[secret]"
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
# Elements that are added up one by one.
RUN = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def in_runs(values: Column) -> Column:
    """An array as an array of runs of ``RUN`` elements, the last one shorter."""

    def cut(known: Column) -> Column:
        first = F.filter(F.sequence(F.lit(0), F.floor(F.size(known) / RUN).cast("int")), lambda n: n * RUN < F.size(known))
        return F.transform(first, lambda n: F.slice(known, n * RUN + 1, RUN))

    return let(values, cut)


def matches(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """The leftmost non-overlapping matches as structs (start, kind, end, value), in code points.

    Splitting a text at a pattern gives what stands between its matches, so the lengths of both
    add up to the positions. Matches whose ``group`` is shorter than ``least`` are then dropped.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("between"), whole.alias("match"), value.alias("value"))
    none = F.array().cast(SPANS)

    def add(so_far: Column, part: Column) -> Column:
        at = so_far["end"] + F.length(part["between"])
        end = at + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(at.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), part["value"].alias("value"))
        longer = F.when(F.length(part["value"]) >= least, F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"])
        return F.struct(end.alias("end"), longer.alias("found"))

    start = F.struct(F.lit(0).alias("end"), none.alias("found"))
    sums = F.transform(in_runs(parts), lambda run: F.aggregate(run, start, add))
    # Each run's spans count from its own beginning, which is where the runs before it end.
    begun = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts"))
    starts = lambda of: F.aggregate(of, begun, lambda x, run: F.struct((x["end"] + run["end"]).alias("end"), F.concat(x["starts"], F.array(x["end"])).alias("starts")))["starts"]
    moved = lambda s, by: F.struct((s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["end"] + by).alias("end"), s["value"].alias("value"))
    placed = let(sums, lambda of: F.flatten(F.zip_with(of, starts(of), lambda run, by: F.transform(run["found"], lambda s: moved(s, by)))))
    return F.when(text.rlike(pattern), placed).otherwise(none)


def reach(spans: Column) -> Column:
    """Where the last of some spans ends."""
    return F.array_max(F.transform(spans, lambda s: s["end"]))


def remaining(token: Column, runs: Column) -> Column:
    """The parts of a long token that ordered spans, given in runs with where those begin and end,
    leave; only parts that are long enough to be judged."""
    part = lambda start, end: F.struct(start.alias("start"), token["kind"].alias("kind"), end.alias("end"), F.substring(token["value"], start - token["start"] + 1, end - start).alias("value"))
    longer = lambda parts, start, end: F.when(end - start >= MIN_TOKEN, F.concat(parts, F.array(part(start, end)))).otherwise(parts)
    add = lambda so_far, span: F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), longer(so_far["parts"], so_far["at"], span["start"]).alias("parts"))
    meets = lambda s: (s["start"] < token["end"]) & (token["start"] < s["end"])
    within = F.flatten(F.transform(F.filter(runs, meets), lambda run: F.filter(run["spans"], meets)))
    start = F.struct(token["start"].alias("at"), F.array().cast(SPANS).alias("parts"))
    return F.aggregate(within, start, add, lambda x: longer(x["parts"], x["at"], token["end"]))


def candidates(docs: DataFrame, base: str, tokens: str) -> DataFrame:
    """Add the spans of the fixed patterns, in order, and the long tokens or what those leave of them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = [matches(text, "assign", ASSIGNED, 1, MIN_ASSIGNED), matches(text, "access", ACCESS_KEY), matches(text, "hex", HEX_KEY)]
    long = matches(text, "random", TOKEN)
    runs = F.transform(in_runs(F.col(base)), lambda run: F.struct(run[0]["start"].alias("start"), reach(run).alias("end"), run.alias("spans")))
    apart = let(runs, lambda of: F.flatten(F.transform(long, lambda t: remaining(t, of))))
    return docs.withColumn(base, F.sort_array(F.concat(*found))).withColumn(tokens, F.when(F.size(base) > 0, apart).otherwise(long))


def pair_counts(samples: DataFrame, *by: str) -> dict[tuple, int]:
    """How often each pair of neighbouring characters occurs in the samples' values, for each ``by``."""
    samples = samples.groupBy(*by, "value").agg(F.count("*").alias("times"))
    characters = F.split("value", "")
    pairs = F.zip_with(characters, F.slice(characters, 2, F.length("value")), lambda a, b: F.concat(a, b))
    rows = samples.select(*by, "times", F.explode(pairs).alias("pair")).where("pair is not null").groupBy(*by, "pair").agg(F.sum("times").alias("times"))
    return {tuple(r)[:-1]: r["times"] for r in rows.collect()}  # at most the alphabet's pairs for each ``by``


def log_chances(counts: dict[str, float]) -> list[float]:
    """For each pair of the alphabet, the log-likelihood of its second character after the first."""
    out = []
    for a in ALPHABET:
        seen = [counts.get(a + b, 0) for b in ALPHABET]
        total = sum(seen)
        out += [log((1 - EVEN_SHARE) * n / total + EVEN_SHARE / len(ALPHABET)) if total else -log(len(ALPHABET)) for n in seen]
    return out


def random_models(spark: SparkSession) -> list[list[float]]:
    """A model of random strings for each alphabet, trained on hashed numbers."""
    text = F.base64(F.unhex(F.sha2(F.col("id").cast("string").cast("binary"), 512)))
    kinds = [F.struct(F.lit(name).alias("name"), F.regexp_replace(text, left_out, "").alias("value")) for name, left_out in LEFT_OUT.items()]
    kinds.append(F.struct(F.lit("base64url").alias("name"), F.translate(text, "+/=", "-_").alias("value")))
    counts = pair_counts(spark.range(RANDOM_SAMPLES).select(F.inline(F.array(*kinds))), "name")
    return [log_chances({pair: n for (of, pair), n in counts.items() if of == name}) for name in [*LEFT_OUT, "base64url"]]


def ordinary_model(counts: dict[tuple, int]) -> list[float]:
    """The model of ordinary words, which may also be written in capitals.

    The common words weigh at least as much as all given ones: texts that repeat a few words teach no others.
    """
    common = Counter(a + b for word in COMMON.split() for a, b in zip(word, word[1:]))
    weight = max(1.0, sum(counts.values()) / common.total())
    both = Counter({pair: n * weight for pair, n in common.items()})
    for (pair,), n in counts.items():
        both[pair] += n
    capitals = Counter()
    for pair, n in both.items():
        if pair != pair.upper():
            capitals[pair.upper()] += n
    return log_chances(both + capitals)


def randomness(token: Column, models: list[list[float]], ordinary: list[float]) -> Column:
    """The mean log-likelihood ratio over a token's pairs of characters, for the alphabet where it is largest."""
    tables = [F.split(F.lit(",".join(f"{r - o:.4f}" for r, o in zip(model, ordinary))), ",").cast("array<double>") for model in models]

    def add(so_far: Column, character: Column) -> Column:
        place = F.instr(F.lit(ALPHABET), character) - 1
        pair = so_far["place"] * len(ALPHABET) + place
        sums = [(so_far[f"sum{k}"] + F.coalesce(F.get(table, pair), F.lit(0.0))).alias(f"sum{k}") for k, table in enumerate(tables)]
        return F.struct(place.alias("place"), *sums)

    start = F.struct(F.lit(None).cast("int").alias("place"), *[F.lit(0.0).alias(f"sum{k}") for k in range(len(tables))])
    largest = lambda x: F.greatest(*[x[f"sum{k}"] for k in range(len(tables))])
    return F.aggregate(F.split(token, ""), start, add, largest) / (F.length(token) - 1)


def short_words(docs: DataFrame) -> DataFrame:
    """The words too short to be judged of all texts; a text counts once, however many copies it has."""
    return docs.select("text").distinct().select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("value"))


def trained(docs: DataFrame, found: DataFrame, tokens: str) -> Callable[[Column], Column]:
    """Whether a token is random, by models trained on the short words and long tokens of all texts."""
    models = random_models(found.sparkSession)
    words = pair_counts(short_words(docs))
    first = ordinary_model(words)
    long = found.select(F.explode(F.col(tokens)["value"]).alias("value"))
    long = pair_counts(long.where(randomness(F.col("value"), models, first) < MIN_RATIO))
    ordinary = ordinary_model(Counter(words) + Counter(long))
    return lambda token: randomness(token, models, ordinary) >= MIN_RATIO


def with_secrets(docs: DataFrame, base: str, spans: str, keep_text: bool = True) -> DataFrame:
    """Add ``base``, the spans of the fixed patterns, and ``spans``, those and the random tokens.

    Both are arrays of (start, kind, end, value) in order, kinds as numbers of ``KINDS``. Null and
    empty texts have none. The model of ordinary words is trained on the given documents.
    """
    tokens = unused_name("tokens", docs)
    found = candidates(docs, base, tokens)
    found = materialize(found if keep_text else found.drop("text"))
    is_random = trained(docs, found, tokens)
    random = F.filter(tokens, lambda t: is_random(t["value"]))
    return found.withColumn(spans, F.sort_array(F.concat(base, random))).drop(tokens)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each fixed kind, a digest of their places, and all spans."""
    found = with_secrets(docs.select("doc_id", "text"), "base", "spans", keep_text=False)
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with the value of each span replaced; overlapping values are replaced together."""

    def replace(run: Column, part: Column, first: Column) -> Column:
        """A run's part of the text, which begins at ``first``, up to the end of its last span."""

        def add(so_far: Column, span: Column) -> Column:
            start, at = span["end"] - F.length(span["value"]), so_far["at"]
            before = F.when(start >= at, F.concat(F.substring(part, at - first + 1, start - at), F.lit(REPLACEMENT))).otherwise("")
            return F.struct(F.greatest(at, span["end"]).alias("at"), F.concat(so_far["out"], before).alias("out"))

        return F.aggregate(run, F.struct(first.alias("at"), F.lit("").alias("out")), add)["out"]

    def add_run(so_far: Column, run: Column) -> Column:
        at, end = so_far["at"], F.greatest(so_far["at"], reach(run))
        out = let(F.substring(text, at + 1, end - at), lambda part: replace(run, part, at))
        return F.struct(end.alias("at"), F.concat(so_far["out"], F.array(out)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    end = lambda x: F.concat(F.array_join(x["out"], ""), F.substring(text, x["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(in_runs(spans), start, add_run, end)).otherwise(text)


def secret_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_spans(read_table(spark, data_dir, "documents"))
