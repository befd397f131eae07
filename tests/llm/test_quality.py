"""Resampling and quality rules on texts that are made up for the test."""

import random
import re
from collections import Counter

import numpy as np

from wayfarer.llm.divergence import quality_verdicts
from wayfarer.llm.resampling import best_cut, kth_largest, resampled_documents

COMMON = "the of and to in a is that for it as was with".split()


def prose(draw, words=200):
    return " ".join(draw.choice(COMMON) if draw.random() < 0.5 else "".join(draw.choices("aeinorst", k=7)) for _ in range(words)) + "."


def junk(draw, words=200):
    return " ".join("".join(draw.choices("aeinorst", k=7)) + draw.choice(["***", "$$$", "&&&"]) for _ in range(words))


def counts(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force_and_verdicts_part_good_from_bad(spark):
    draw = random.Random(5)
    texts = [None, "", "  \n ", "a b", "a a a a a a a", "x\n\nx\n \nx y", "é\xa0ü " * 30, "1 2 3 4 5 6 1 2 3 4 5 7 2 3 4 5 6 8", "word " * 100_000]
    good, bad = [prose(draw) for _ in range(60)], [junk(draw) for _ in range(6)]
    rows = [(n, t, "en" if n % 7 else None, n) for n, t in enumerate(texts)] + [(100 + n, t, "en", 0) for n, t in enumerate(good)] + [(200 + n, t, "en", 0) for n, t in enumerate(bad)]
    found = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")).collect()}
    for n, text, *_ in rows:
        r = found[n]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert all(found[100 + n].kept for n in range(60)) and not any(found[200 + n].kept for n in range(6))


def test_resampling_finds_unlabelled_junk_and_keeps_clean_texts(spark):
    draw = random.Random(6)
    rows = [(n, junk(draw) if n % 10 == 0 else prose(draw), 0) for n in range(400)] + [(1000, None, 0), (1001, "", 0), (None, "made up", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    labels = spark.createDataFrame([(n, int(n % 10 > 0), 0) for n in range(200)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.kept for r in resampled_documents(docs, labels).collect()}
    assert len(found) == 403
    assert not any(found[n] for n in range(0, 400, 10))
    assert sum(found[n] for n in range(400) if n % 10) >= 355
    assert all(r.kept for r in resampled_documents(docs, labels.limit(0)).collect())
    assert resampled_documents(docs.limit(0), labels).count() == 0


def test_the_kth_largest_and_the_cut(spark):
    values = [float(n % 997) for n in range(30_000)] + [1e9, -1e9]
    scores = spark.createDataFrame([(v,) for v in values], "score double")
    for k in (1, 2, 500, 29_000, len(values)):
        assert kth_largest(scores, "score", k) == sorted(values, reverse=True)[k - 1]
    assert -1 < best_cut(np.array([-9.0, -1.0, 0.0, 5.0]), np.array([False, False, True, True])) < 0
