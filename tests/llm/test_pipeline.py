"""The corpus pipeline on odd rows: nothing crashes, and what should stay stays. All texts are made up."""

from random import Random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, spans string, key int"
WORDS = "the people of this town have often said that their old market is open every day and that many come from other places to see it".split()


def prose(seed, words=120):
    draw = Random(seed)
    return " ".join(draw.choice(WORDS) + ("." if n % 12 == 11 else "") for n in range(words))


def row(doc_id, text):
    return doc_id, text, "en", "made up", len(text or ""), "x", 1


COPIED = prose(1)
ROWS = [row(n, prose(100 + n)) for n in range(30)]
ROWS += [row(40, COPIED), row(41, COPIED), row(41, COPIED), row(7, prose(2)), row(50, None), row(51, ""), row(52, prose(3, 40_000)), row(None, prose(4))]
ROWS += [(None,) * 7, row(53, prose(5) + " password=" + "abcdef123456 " + prose(6))]


@pytest.fixture()
def data_dir(spark, scratch):
    labels = [(n, n % 2, 0) for n in range(10)] + [(0, 0, 0), (None, 1, None), (5, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame(ROWS, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/empty/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/empty/labels.parquet")
    return scratch


def test_each_stage_keeps_the_columns_and_takes_odd_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.limit(0)):
            kept = stage(spark, given, data_dir)
            assert kept.columns == docs.columns, name
            assert kept.count() <= given.count(), name
    one = corpus_pipeline.near_duplicates(spark, docs, data_dir).collect()
    texts = {r.text for r in one}
    assert {prose(7 + 100), prose(2), COPIED, prose(4)} <= texts  # also different texts of one id
    assert [r.doc_id for r in one if r.text == COPIED] == [40]
    clean = {r.doc_id: r for r in corpus_pipeline.secret_scans(spark, docs, data_dir).where("doc_id >= 50").collect()}
    assert "password=[secret]" in clean[53].text and clean[53].n_chars == len(clean[53].text)
    assert clean[50].text is None and clean[52].text == prose(3, 40_000)


def test_the_whole_pipeline_runs(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir)
    assert packed.where("length < 1 OR length > 4096").count() == 0 and packed.count() > 0
    assert corpus_pipeline.run(spark, f"{data_dir}/empty").count() == 0
