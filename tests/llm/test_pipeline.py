"""The corpus pipeline from documents to packed sequences."""

import corpus_pipeline


def test_each_stage_keeps_the_columns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.001/labels.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:2]:
        after = stage(spark, before, "").checkpoint()
        assert after.columns == docs.columns, name
        before = after
    clean = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").where("n_chars > 500")
    assert clean.join(before, "doc_id", "left_anti").count() == 0


def test_run(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.count() > 100 and packed.where("offset + length > 2048").count() == 0
