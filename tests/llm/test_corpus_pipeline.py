import corpus_pipeline


def test_stages_keep_the_columns_and_pass_on_fewer_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    left = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf_small)
        assert out.columns == docs.columns
        assert out.count() <= left
    packed = corpus_pipeline.run(spark, sf_small)
    assert 0 < packed.select("doc_id").distinct().count() < left
    assert packed.where("size(tokens) != n_tokens").count() == 0 < packed.where("n_tokens > 0").count()


def test_empty_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_small).count() == 0


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    items = [(1, "the answer"), (2, passage), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "Here is the answer."), (2, f"Now {passage} eleven")], "doc_id long, text string")
    assert [row.doc_id for row in corpus_pipeline.drop_benchmark_documents(spark, docs, str(tmp_path)).collect()] == [1]
