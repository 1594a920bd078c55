import corpus_pipeline


def test_every_stage_keeps_document_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        left = {r.doc_id for r in kept.select("doc_id").collect()}
        assert left and left < ids
    packed = corpus_pipeline.run(spark, sf001)
    assert 0 < packed.select("doc_id").distinct().count() < len(ids)
