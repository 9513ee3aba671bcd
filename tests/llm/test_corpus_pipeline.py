import corpus_pipeline


def test_stages_keep_columns_and_pack_all_kept_documents(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, size = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).cache()
        assert docs.columns == columns, name
        assert size * 0.5 < docs.distinct().count() <= size
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids


def test_odd_documents_pass_all_stages(spark, tmp_path):
    text = "The river rose by a metre and the bridge was closed until the water fell again on Sunday."
    rows = [(1, text, "a", "clash", 1), (2, text, "a", None, 2), (3, None, None, "", None), (4, "", "b", "x", 0), (5, text + " So it was.", "b", "x", 0)]
    schema = "doc_id long, text string, source string, component string, length long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        empty = stage(spark, docs.limit(0), str(tmp_path))
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == empty.columns == ["doc_id", "text", "source", "component", "length"], name
        assert empty.count() == 0, name
    # 2 repeats 1, and 5 is a near copy of it; without labels nothing is toxic, and an empty text equals NULL.
    assert {row.doc_id for row in docs.collect()} == {1, 3}
    assert {row.doc_id for row in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()} == {1, 3}
