"""Ranked search against scores computed document by document."""

import re
from collections import Counter
from math import log
from random import Random

import pytest

from wayfarer.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, nearest=20):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item_id, text in set(items):
        scored = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * n_docs // max(1, length)
            score = sum(int(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        out |= {(item_id, rank, None if nameless else doc_id, -score) for rank, (score, nameless, doc_id) in enumerate(sorted(scored)[:nearest], 1)}
    return out


def made_documents(n):
    draw, words = Random(3), ["a", "Bee", "see", "Ärger", "1st", "日本", "x_y", "it's", "É", "\x7fz"]
    docs = [(i, " ".join(draw.choices(words, range(10, 0, -1), k=draw.randrange(12)))) for i in range(n)]
    # Copies under other ids, one text in many rows, and one very long text.
    docs += [(n + i, text.upper() if text.isascii() else text) for i, (_, text) in enumerate(docs[:n // 3])]
    return docs + [(2 * n + i, "bee see") for i in range(60)] + [(-1, "bee " * 50_000), (None, "see"), (None, None), (5, "see bee"), (5, "see bee")]


ITEMS = [(1, "bee SEE see"), (2, "ärger Ärger x"), (3, ""), (4, None), (5, "nothing here"), (6, "日本, 1st! a É"), (7, "y it s z"), (7, "bee"), (7, "bee")]


@pytest.mark.parametrize("queries, cells", [(500, 4_000_000), (2, 40)])
def test_matches_scores_one_by_one(spark, monkeypatch, queries, cells):
    monkeypatch.setattr(ranking, "QUERIES_AT_A_TIME", queries)
    monkeypatch.setattr(ranking, "CELLS", cells)
    docs = made_documents(200)
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5)
    found = ranking.ranked(table, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    assert {tuple(r) for r in found} == expected(docs, ITEMS)
    assert len(found) == 100  # five items match over 20 documents each, the others none


def test_sums_beyond_what_doubles_hold_are_exact(spark, monkeypatch):
    monkeypatch.setattr(ranking, "EXACT", 1)
    docs, items = made_documents(20), [(1, "bee ä " * 1000)]
    found = ranking.ranked(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == expected(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.ranked(docs.limit(0), items).collect() == []
    assert ranking.ranked(docs, items.limit(0)).collect() == []
