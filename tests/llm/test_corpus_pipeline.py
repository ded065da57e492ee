from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("doc_id < 300").withColumn("component_id", F.lit("extra"))
    added = docs.where("doc_id < 2").withColumn("doc_id", F.col("doc_id") + 10_000)
    blank = docs.limit(1).withColumn("doc_id", F.lit(20_000).cast("long")).withColumn("text", F.lit("12 !"))
    docs = docs.unionByName(docs.where("doc_id = 5")).unionByName(added).unionByName(blank)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage.__doc__
        docs = stage(spark, docs, sf_dir)
        if name != "pack":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "component_id"]
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    assert 20_000 not in kept["language"] and len(kept["language"]) >= 300
    assert len(set(kept["near_duplicates"])) == len(kept["near_duplicates"]) and not {10_000, 10_001} & set(kept["near_duplicates"])
    assert set(kept["pack"]) == set(kept["mix"]) <= set(kept["near_duplicates"])


def test_unlabelled_documents_stay(spark, make_docs):
    docs = make_docs([(1, "some text"), (2, "other words"), (3, "12 !"), (4, None)]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_null_and_repeated_ids_lose_no_document(spark, make_docs, sample_texts):
    texts = list(dict.fromkeys(sample_texts))[:12]
    docs = make_docs([(None if i < 4 else 7 if i < 8 else i, text) for i, text in enumerate(texts)] + [(None, texts[8]), (3, texts[0])])
    alone = corpus_pipeline.drop_near_duplicates(spark, make_docs(list(enumerate(texts))), "")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").select("doc_id", "text").collect()
    assert len(kept) == alone.count() == 12
    assert {r["text"]: r["doc_id"] for r in kept} == {t: 3 if i == 0 else None if i < 4 else 7 if i < 8 else i for i, t in enumerate(texts)}
    mixed = corpus_pipeline.mix_to_target_weights(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(str, mixed)) == sorted(map(str, docs.select("doc_id", "text").collect()))
