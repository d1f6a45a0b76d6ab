import corpus_pipeline
from smogline.llm import near_duplicates, pii
from tests.llm.rows import documents, prose


def test_stages_take_effect_and_keep_the_columns(spark, scratch):
    item = prose(500, 30)
    texts = [prose(i, 80) for i in range(40)] + [prose(1, 80), prose(600, 50) + " " + item, None, "",
             prose(601, 60) + " write to a@b.com"]
    docs = documents(spark, texts, [["x", "y"][i % 2] for i in range(len(texts))])
    # Columns with the names that operators use inside.
    docs = docs.selectExpr("*", "1 AS score", "'kept' AS component_id", "2 AS copies", "3 AS size", "4 AS id")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = corpus_pipeline.run(spark, scratch)
    assert kept.columns == docs.columns
    rows = kept.collect()
    ids = {r["doc_id"] for r in rows}
    assert 40 not in ids and 41 not in ids
    assert not any(pii.find_spans(r["text"]) for r in rows)
    assert all(r["n_chars"] == len(r["text"]) for r in rows if r["text"] is not None)


def test_each_stage_takes_an_empty_table_and_missing_ids(spark, scratch):
    schema = documents(spark, []).schema
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(500, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    odd = [(None, prose(1, 60), None, None, None), (None, None, None, None, None), (3, prose(2, 60), None, None, None),
           (3, prose(2, 60), None, None, None)]
    spark.createDataFrame(odd, schema).write.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], schema), scratch).count() == 0, name
        assert stage(spark, spark.createDataFrame(odd, schema), scratch).columns == schema.names, name
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(odd, schema), scratch)
    assert sorted(r["doc_id"] or 0 for r in once.collect()) == [0, 0, 3]
    # An id that stands for two texts keeps both; a near copy without id goes.
    long = prose(7, 400)
    repeated = [(5, long), (5, prose(8, 400)), (None, long), (6, long + " end"), (9, prose(9, 400))]
    texts = spark.createDataFrame([(i, t, None, None, None) for i, t in repeated], schema)
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, texts, scratch)
    assert sorted((r["doc_id"], r["text"]) for r in once.collect()) == sorted([repeated[0], repeated[1], repeated[4]])
    assert near_duplicates.SHINGLE_WORDS == 4 and near_duplicates.MAX_BITS == 4
