"""Nearest neighbours against brute force. The vectors are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from wayfarer.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank int"


def test_recall_order_and_odd_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(1200, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # many equal vectors
    rows = [(n, v.tolist(), 0) for n, v in enumerate(vectors)] + [(2000, None, 0), (2020, [0.0] * 16, 0), (2040, [float("nan")] * 16, 0), (2060, [1.0, None] * 8, 0), (2080, [1.0], 0), (20, vectors[20].tolist(), 0)]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).toPandas()
    exact = vectors.astype(float) @ vectors.T.astype(float)
    hits = 0
    for query, own in found.groupby("query_id"):
        assert own["rank"].tolist() == [*range(1, 21)] and query not in set(own.vec_id)
        assert np.allclose(own.score, exact[query, own.vec_id], rtol=1e-12)
        assert own[["score", "vec_id"]].apply(lambda r: (-r.score, r.vec_id), axis=1).is_monotonic_increasing
        best = [n for n in np.lexsort((np.arange(1200), -exact[query])) if n != query][:20]
        hits += len(set(best) & set(own.vec_id))
    assert found.query_id.nunique() == 60 and hits >= 0.9 * 1200
    few = nearest_vectors(spark.createDataFrame(rows[:5], SCHEMA), F.col("vec_id") == 0)
    assert few.count() == 4
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_small_tables_return_every_candidate(spark):
    draw = np.random.default_rng(4)
    for size in (2, 8, 15, 22, 40):
        rows = [(n, v.tolist(), 0) for n, v in enumerate(draw.normal(size=(size, 8)).astype(np.float32))]
        found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.lit(True)).groupBy("query_id").count().collect()
        assert [r["count"] for r in found] == [min(20, size - 1)] * size
