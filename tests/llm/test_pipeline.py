"""The pipeline's stages on the small sample tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, small_dir, tmp_path):
    docs = first = spark.read.parquet(f"{small_dir}/documents.parquet")
    sizes = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small_dir).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        sizes.append(docs.count())
        assert k == len(corpus_pipeline.STAGES) - 1 or docs.columns == first.columns
    toxic, exact, near, mixed, encoded = sizes
    assert first.count() >= toxic > exact >= near > 100 and mixed == encoded
