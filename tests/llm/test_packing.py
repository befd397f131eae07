"""Packing keeps every token exactly once and holds all limits. The rows are made up."""

from array import array
from collections import defaultdict
from zlib import crc32

import pytest

from tokenizers import Tokenizer

from wayfarer.llm.bpe import word_tokenizer_path
from wayfarer.llm.packing import END_OF_DOCUMENT, Limits, pack, packed_documents


def packed(spark, sizes, limits, prompts=None):
    examples = [(n, array("I", range(n, n + size)).tobytes(), (prompts or {}).get(n)) for n, size in enumerate(sizes)]
    table = spark.createDataFrame(examples, "doc_id long, ids binary, asked long").coalesce(1)
    return pack(table, limits, prompt="asked").collect()


@pytest.mark.parametrize("limits", [Limits(64, 8, 64), Limits(64, 3, 20), Limits(64, 64, 64)])
def test_pieces_cover_each_example_and_hold_every_limit(spark, limits):
    sizes = [0, 1, 1, 5, 63, 64, 65, 200, 17, 17, 17, 40] * 5
    prompts = {n: n % 30 for n in range(0, len(sizes), 3)}
    rows = packed(spark, sizes, limits, prompts)
    by_example, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_example[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for n, size in enumerate(sizes):
        pieces = sorted(by_example[n], key=lambda r: r.start)
        assert b"".join(bytes(r.piece) for r in pieces) == array("I", range(n, n + size)).tobytes()
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        bears = sum(max(0, r.start + r.length - max(r.start, prompts.get(r.doc_id, 0))) for r in pieces)
        assert sum(r.length for r in pieces) <= limits.tokens and len(pieces) <= limits.segments and bears <= limits.loss_tokens


def test_no_padding_where_only_tokens_bind(spark):
    lengths = defaultdict(int)
    for r in packed(spark, [n % 97 + 1 for n in range(3000)], Limits(64, 64, 64)):
        lengths[r.sequence_id] += r.length
    assert all(n & (n - 1) == 0 for n in lengths.values())


def test_documents_without_text_hold_their_end_token(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "", 0), (3, "made up", 0)], "doc_id long, text string, start int")
    rows = packed_documents(docs).collect()
    assert sorted((r.doc_id, r.doc_tokens) for r in rows if r.doc_id < 3) == [(1, 1), (2, 1), (2, 1)]
    assert packed_documents(docs.limit(0)).count() == 0


def test_pieces_hold_the_tokens_of_the_library(spark):
    texts = ["made up words, 12 of them", "", "word " * 30_000, "Ärger 日本 <|endoftext|>"] * 3
    library = Tokenizer.from_file(word_tokenizer_path())
    rows = packed_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).collect()
    ids = [library.encode(t, add_special_tokens=False).ids + [END_OF_DOCUMENT] for t in texts]
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == crc32(array("I", ids[r.doc_id][r.start : r.start + r.length]).tobytes())
    assert sum(r.length for r in rows) == sum(map(len, ids))
