"""Encoding against the tokenizers library. All texts are made up for the test."""

import hashlib
import random
import time
from array import array

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wayfarer.llm.bpe import decode, encode, encoder, token_digests, word_tokenizer_path

TEXTS = [
    None, "", "   ", "The cats' catalogue, don't you'LL see?", "the the THE then thence thenceforth",
    "a<|endoftext|>b <|startoftext|>", "<|endoftext|", "Σίσυφος ΟΔΟΣ ½ x² ǅ ŉ ß ẞ İstanbul ſ", "\x1c a\x1db\x00 c", "é ́x",
    "日本語 テスト １２ ٣", "🙂👍🏽 ok ​﻿", "non breaking\u0085line", "!!!!!!!???...''s", "a" * 5000, "long text " * 30_000, "the the THE then thence thenceforth",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(word_tokenizer_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_ids_and_decoding_equal_the_library(spark, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    rows = docs.select("id", encode(docs.text).alias("ids")).select("id", "ids", decode("ids").alias("decoded")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        expected = library.encode(TEXTS[row.id] or "", add_special_tokens=False).ids
        assert array("I", bytes(row.ids)).tolist() == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_digests_of_rows_with_clashing_extra_columns(spark, library):
    docs = spark.createDataFrame([(1, "made up", "x"), (2, None, "y")], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in token_digests(docs).collect()}
    ids = library.encode("made up", add_special_tokens=False).ids
    assert (found[1].n_tokens, found[2].n_tokens) == (len(ids), 0)
    assert found[1].ids_sha256 == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
    assert found[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_an_empty_table_has_no_digests(spark):
    assert token_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_latin_letter_and_sign_within_words_of_all_lengths(library):
    signs = [chr(c) for c in range(33, 0x250)]
    pick = random.Random(1)
    texts = [*signs, *(f"ab{c}cd1{c}" for c in signs), *("a" * n for n in range(60, 70))]
    texts += ["".join(pick.choices("aehinostTé12.,'<|>- ", k=pick.randrange(90))) for _ in range(5000)]
    found = encoder(word_tokenizer_path()).encode(pa.array(texts)).to_pylist()
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [array("I", ids).tolist() for ids in found] == [e.ids for e in expected]


def test_words_that_never_recur_cost_less_than_in_the_library(library):
    parts = "the an ion er ing st re ou en ti con ment al ver sh qu".split()
    pick = random.Random(5)

    def seconds(encode_all):
        """The least processor time of three runs, each over new words."""
        spent = []
        for _ in range(3):
            texts = [" ".join("".join(pick.choices(parts, k=pick.randint(4, 7))) for _ in range(1000)) for _ in range(50)]
            start = time.process_time()
            encode_all(texts)
            spent.append(time.process_time() - start)
        return min(spent)

    known = encoder(word_tokenizer_path())
    assert seconds(lambda texts: known.encode(pa.array(texts))) < 0.75 * seconds(lambda texts: library.encode_batch(texts, add_special_tokens=False))
