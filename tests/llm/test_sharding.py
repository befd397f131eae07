"""Exact shard sizes and a uniform shuffle. The rows are made up for the test."""

import numpy as np
import pytest

from wayfarer.llm.sharding import communication_matrix, sharded_documents, shuffle_into_shards, successes


def test_draws_follow_the_hypergeometric_distribution():
    draw = np.random.default_rng(3)
    own = [successes(draw, 300, 700, 50) for _ in range(20_000)]
    assert np.mean(own) == pytest.approx(15, abs=0.1) and np.var(own) == pytest.approx(50 * 0.3 * 0.7 * 950 / 999, rel=0.05)
    assert successes(draw, 5, 0, 3) == 3 and successes(draw, 0, 5, 3) == 0 and successes(draw, 4, 4, 8) == 4


def test_the_matrix_has_both_margins():
    matrix = communication_matrix([10, 0, 5, 7], 3, 1)
    assert matrix.sum(axis=1).tolist() == [10, 0, 5, 7] and sorted(matrix.sum(axis=0)) == [7, 7, 8]


def test_every_row_has_a_slot_of_its_own(spark):
    rows = [(n % 40, None if n % 5 else "x", n) for n in range(1003)]
    table = spark.createDataFrame(rows, "run long, order string, slot long").repartition(7)
    for shards in (1, 8):
        found = shuffle_into_shards(table, shards).collect()
        slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(shards)}
        assert all(own == [*range(len(own))] for own in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        assert sorted(r.run for r in found) == sorted(r[0] for r in rows)


def test_documents_without_text_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, "é")], "doc_id long, text string")
    assert {(r.doc_id, r.size) for r in sharded_documents(docs).collect()} == {(1, 1), (2, 3)}
    assert sharded_documents(docs.limit(0)).count() == 0
