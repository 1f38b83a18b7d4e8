"""The corpus pipeline on small documents."""

import corpus_pipeline


def test_stages_keep_columns_and_decisions(spark, docs, tmp_path):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 20)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
    ids = [r.doc_id for r in left.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and not {30, 31, 33, 34, 35} & set(ids) and {1, 2, 3} <= set(ids)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).where("round_trip").count() == len(ids)


def test_unlabelled_texts_stay_and_unknown_scripts_go(spark):
    columns = "doc_id long, text string, lang string"
    unlabelled = spark.createDataFrame([(1, "the cat", None), (2, "12", None)], columns)
    labelled = spark.createDataFrame([(1, "the cat", "en"), (2, "кошка", None)], columns)
    for docs in (unlabelled, labelled):
        assert [r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, "").collect()] == [1]
