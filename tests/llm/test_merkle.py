"""Merkle manifests against a plain recursive tree."""

from hashlib import sha256
from itertools import groupby
from zlib import crc32

import pytest

from wayfarer.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc: tuple) -> str:
    doc_id, text, lang, source, n_chars, _ = doc
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climbed(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root, and per node the siblings (left, right) of each level."""
    ways, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, at in zip(ways, above):
            start = at - at % 8
            way.append([nodes[start:at], nodes[at + 1 : start + 8]])
        nodes, above = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [at // 8 for at in above]
    return nodes[0], ways


def expected(docs: list[tuple]) -> set[tuple]:
    order = lambda d: (d[2] is not None, (d[2] or "").encode(), d[0] is not None, d[0] or 0, leaf(d))
    trees = [(list(group), *climbed([leaf(d) for d in group])) for _, rows in groupby(sorted(docs, key=order), key=lambda d: d[2]) for group in [list(rows)]]
    root, tops = climbed([subroot for _, subroot, _ in trees])
    out = set()
    for (group, subroot, ways), top in zip(trees, tops):
        for doc, way in zip(group, ways):
            hit = doc[0] is not None and doc[1] is not None and crc32(str(doc[0]).encode()) % 3 == 0
            lowered = "".join(c.lower() if c.isascii() else c for c in doc[1]) if hit else doc[1]
            node = leaf((doc[0], lowered, *doc[2:]))
            for left, right in way + top:
                node = digest(*left, node, *right)
            proof = digest(*(s for left, right in way + top for s in left + right))
            out.add((doc[0], leaf(doc), subroot, root, proof, node, node == root))
    return out


def made_documents(sizes: dict) -> list[tuple]:
    texts = ["", None, "Ärger Und MORE", "all small", "Long " * 20_000]
    number = iter(range(-3, 10_000))
    return [(next(number), texts[n % 5] if n % 97 < 5 else f"Text {n}", lang, None if n % 7 == 0 else f"src{n % 3}", n, "x") for lang, size in sizes.items() for n in range(size)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 513, "de": 9, None: 65, "": 1, "é": 2, "fr": 512}, {f"l{n}": 1 + n % 3 for n in range(20)}])
def test_matches_a_plain_tree(spark, sizes):
    docs = made_documents(sizes)
    table = spark.createDataFrame(docs, SCHEMA).repartition(3)
    found = merkle.verified_manifest(table, merkle.partly_lowered(table)).collect()
    assert len(found) == len(docs)
    assert {tuple(r) for r in found} == expected(docs)


def test_repeated_and_nameless_rows_are_leaves(spark):
    docs = [(1, "A", "en", None, 1, "x")] * 10 + [(1, "B", "en", None, 1, "x"), (None, "C", "en", None, 1, "x"), (None, None, None, None, None, None)]
    table = spark.createDataFrame(docs, SCHEMA)
    found = merkle.verified_manifest(table, merkle.F.col("text")).collect()
    assert len(found) == len(docs) and all(r.verified for r in found)
    assert {r.root for r in found} == {row[3] for row in expected(docs)}


def test_an_empty_table_has_an_empty_manifest(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert merkle.verified_manifest(table, merkle.F.col("text")).collect() == []
