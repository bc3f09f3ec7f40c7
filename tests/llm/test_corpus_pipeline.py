"""The stages from documents to sequences, on made-up rows with repeated and missing ids."""

import os
import random

import pytest

import corpus_pipeline

WORDS = ["".join(random.Random(i).choices("abcdefgh", k=6)) for i in range(400)]
A, B, C, D, E = (" ".join(random.Random(i).choices(WORDS, k=80)) for i in range(5))
ROWS = [(1, A), (1, A), (2, B), (2, C), (3, C), (None, D), (None, E), (None, E), (4, E)]
WANTED = [(1, A), (2, B), (3, C), (4, E), (None, D)]


def in_order(rows):
    return sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is None, r))


def test_one_row_of_equal_texts_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    assert in_order(corpus_pipeline.drop_copies(spark, docs, "").select("doc_id", "text").collect()) == WANTED


def test_one_row_of_similar_texts_stays(spark):
    rows = [(i, t + " more" * (k % 2)) for k, (i, t) in enumerate(ROWS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = in_order(corpus_pipeline.drop_near_copies(spark, docs, "").select("doc_id", "text").collect())
    assert [(i, t.removesuffix(" more")) for i, t in got] == in_order([(1, A), (2, B), (2, C), (4, E), (None, D)])


def test_other_columns_and_large_ids_stay_exact(spark, scratch):
    """Made-up rows with ids that floating-point numbers can't hold, beside a missing one."""
    rows = [(2**60 + 1, A, "mine"), (None, B, None), (2**53 + 1, C + " password=hunter2hunter2", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string").coalesce(1)
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch)
    got = {(r.doc_id, r.row_key) for r in docs.collect()}
    assert got == {(i, k) for i, _, k in rows} and not any("hunter2" in r.text for r in docs.collect())


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs tokenizer files")
def test_every_remaining_row_is_packed(spark, scratch):
    spark.createDataFrame(ROWS, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(str(r.doc_id) for r in got if r.start == 0) == ["1", "2", "3", "4", "None"]
    assert len({r["__row_key"] for r in got}) == 5
