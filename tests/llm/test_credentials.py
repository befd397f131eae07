"""Secret spans against plain regular expressions. All credentials are made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from wayfarer.llm.credentials import pair_counts, redacted, secret_spans, short_words, with_secrets

ASSIGNED = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
HEX = "0123456789abcdef" * 2


def plain(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_spans_digests_and_random_strings(spark):
    draw = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    random_key = lambda: "".join(draw.choices(letters, k=40))
    word = lambda: "".join(draw.choice(["An", "ter", "ing", "Con", "ment", "al", "by", "Quick", "fox", "jump", "Sized", "view", "2024", "-", "_"]) for _ in range(12))
    key = random_key()
    texts = [None, "", f"{HEX}", f"🙂 é PassWord: '{HEX}' x", "password:token:abcdefgh", "secret=token=abcdef", "AKIAAKIA" + "Z9" * 8, "AKIA" + "Q" * 15, f"api-key=1 apikey = {key}.", f"my {key} here"]
    texts += [" ".join(word() for _ in range(50)) + f" token={random_key()}" for _ in range(40)]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, spans string")
    for r in secret_spans(docs).collect():
        expected = plain(texts[r.doc_id] or "")
        assert ",".join(s for s in r.spans.split(",") if not s.startswith("random")) == expected
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert r.n_hex == expected.count("hex") and r.n_assign == expected.count("assign") and r.n_access == expected.count("access")
        assert ("random" in r.spans) == (r.doc_id == 9)
    clean = with_secrets(docs, "base", "found").select("doc_id", redacted(F.col("text"), F.col("found")).alias("text"))
    clean = {r.doc_id: r.text for r in clean.collect()}
    assert clean[0] is None and clean[3] == "🙂 é PassWord: '[secret]' x" and clean[9] == "my [secret] here"
    assert secret_spans(docs.limit(0)).count() == 0


def test_bare_keys_of_any_alphabet_are_found_where_named_secrets_are_hex(spark):
    draw = random.Random(5)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = [lower + lower.upper() + digits, lower + lower.upper() + digits + "+/", lower + digits, lower.upper() + digits]
    keys = ["".join(draw.choices(alphabet, k=40)) for alphabet in alphabets for _ in range(25)]
    names = ["getCustomerAddressFromOrder", "MAXIMUM_NUMBER_OF_RESULTS", "usr/share/common/documents", "the-history-of-the-village"]
    named = [f"The meeting was moved to Monday. password={''.join(draw.choices(digits + 'abcdef', k=40))}" for _ in range(100)]
    texts = [f"Please use {value} for this." for value in keys + names]
    for times in (1, 30):  # the size of the corpus around them changes nothing
        docs = spark.createDataFrame(list(enumerate(texts + named * times)), "doc_id long, text string")
        found = {r.doc_id for r in secret_spans(docs).where("spans like '%random%'").collect()}
        assert all(len(found & set(range(n, n + 25))) >= 23 for n in range(0, 100, 25))
        assert max(found) < len(keys)


def test_keys_joined_to_other_secrets_are_found(spark):
    draw = random.Random(3)
    key = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=40))
    access, one, two = "AKIA" + "Q7" * 8, key(), key()
    texts = [f"é {access}/{one} x", f"{HEX}/{one}", f"{one}-{HEX}-{two} x", f"{HEX}/short", f"{HEX}/the_name_of_the_document"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in secret_spans(docs).collect()}
    assert spans == {0: "access:2:22,random:22:63", 1: "hex:0:32,random:32:73", 2: "random:0:41,hex:41:73,random:73:114", 3: "hex:0:32", 4: "hex:0:32"}
    clean = with_secrets(docs, "base", "found").select("doc_id", redacted(F.col("text"), F.col("found")).alias("text"))
    assert {r.doc_id: r.text for r in clean.collect()}[0] == "é [secret][secret] x"


def test_texts_with_very_many_secrets(spark):
    pieces = ["é token=abcdef ", f"{HEX}, ", "AKIA" + "Q7" * 8 + "/and/a/path/of/some/length ", "password: AKIA" + "Q7" * 8 + " "]
    texts = ["".join(pieces[n % 4] for n in range(size)) for size in (255, 256, 257, 513)] + [pieces[0] * 100_000, pieces[2] * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for r in secret_spans(docs).collect():
        assert ",".join(s for s in r.spans.split(",") if not s.startswith("random")) == plain(texts[r.doc_id])
    clean = with_secrets(docs, "base", "found").select("doc_id", redacted(F.col("text"), F.filter("found", lambda s: s["kind"] < 3)).alias("text"))
    for r in clean.collect():
        named = re.sub(r"(token=|password: )[A-Za-z0-9]+", r"\1[secret]", texts[r.doc_id])
        assert r.text == re.sub(r"AKIA[A-Z0-9]+|[0-9a-f]{24,}", "[secret]", named)


def test_every_different_text_teaches_its_words_once(spark):
    texts = [f"word {n}" for n in range(1000, 4000)]
    docs = spark.createDataFrame([(text,) for text in [*texts, None, *texts[:500]]], "text string")
    assert pair_counts(short_words(docs))["wo",] == len(texts)
