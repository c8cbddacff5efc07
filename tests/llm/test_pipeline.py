"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import random

import corpus_pipeline
from carespan.session import scratch_dir

from .conftest import sentence


def test_stages_keep_what_is_clean(spark):
    rng = random.Random(8)
    clean = ["\n".join(sentence(rng, 25) + "." for _ in range(4)) for _ in range(30)]
    texts = [*clean, clean[0], clean[1] + " more.", "too short", None]
    rows = [(i, t, "en", "s", len(t or ""), 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, kept int")
    path = scratch_dir(spark, "test-pipeline")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(9)], "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.schema.simpleString()
        docs = stage(spark, docs, path)
        assert docs.schema.simpleString() == columns
    assert sorted(r["doc_id"] for r in docs.collect()) == list(range(30))
    packed = corpus_pipeline.run(spark, path)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(range(30))


def test_one_row_of_each_group_of_copies_stays(spark):
    rng = random.Random(9)
    texts = [sentence(rng, 60) for _ in range(4)]
    rows = [(1, texts[0])] * 3 + [(None, texts[1])] * 3 + [(None, texts[2]), (7, texts[2] + " more"), (8, texts[2]), (7, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(
        [(1, texts[0]), (None, texts[1]), (7, texts[2] + " more"), (7, texts[3])], key=repr)


def test_no_documents(spark):
    path = scratch_dir(spark, "test-pipeline")
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
