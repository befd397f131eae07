"""Near-duplicate components against brute force. Texts and fingerprints are made up."""

import random
from itertools import combinations

import xxhash

from wayfarer.llm.components import component_roots
from wayfarer.llm.simhash import close_links, near_duplicates, one_of_each, simhash


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(pairs, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprints_equal_a_plain_count():
    for text in (None, "", " \n", "One", "one TWO", "Ä b c d\x0be", "x y z " * 500, "the quick brown fox jumps"):
        assert simhash(text) == plain_simhash(text)


def test_links_connect_what_brute_force_connects(spark):
    draw = random.Random(1)
    prints = {draw.getrandbits(64) for _ in range(150)}
    for _ in range(400):  # a dense group that overfills its posting lists
        prints.add(0xABCDEF0123456789 ^ sum(1 << b for b in draw.sample(range(64), draw.choice([1, 2, 3, 4]))))
    prints |= {p ^ 1 << 63 ^ 1 for p in list(prints)[:80]} | {0, 1 << 63}
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p, n) for n, p in enumerate(prints)]
    expected = roots_of([(a, b) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2], range(len(prints)))
    links = close_links(spark.createDataFrame(signed, "bits long, node long"))
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 2 for r in links.collect())
    found = {r.node: r.root for r in component_roots(links).collect()}
    assert {n: found.get(n, n) for n in expected} == expected


def test_long_chains_and_repeated_edges(spark):
    edges = [(n, n + 1) for n in range(60)] * 2 + [(100, 100), (201, 200)]
    found = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(1, 61)} | {201: 200}


def test_documents_with_odd_rows(spark):
    text = "a made up text of some length " * 20
    rows = [(5, text, 1), (3, text, 1), (3, text, 1), (9, None, 1), (8, "", 1), (7, text.upper(), 1), (4, "another one", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits int")
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()) == [(3, 3), (3, 3), (4, 4), (5, 3), (7, 3), (8, 8), (9, 8)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text, other = "a made up text of some length " * 20, "quite another one about the sea " * 20
    rows = [(5, text), (3, text.upper()), (3, text.upper()), (3, other), (None, other), (None, "alone"), (None, None), (8, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, bits string")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "alone"), (3, text.upper()), (3, other), (8, "")]
    assert one_of_each(docs.limit(0)).count() == 0
