import numpy as np
from pyspark.sql import functions as F

from tickframe.llm import language_id
from tickframe.llm.jobs import held_out


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    rows = language_id.identify(docs.where(held_out(F.col("doc_id"))), model).select("lang", "language.*").toPandas()
    rows.columns = ["lang", "found", "score"]
    assert (rows["lang"] == rows["found"]).mean() > 0.97
    assert rows["score"].between(0, 1).all()


def test_sample_is_bounded_when_ids_repeat(spark, monkeypatch):
    rows = spark.range(600).selectExpr("cast(null as long) doc_id", "concat('some text ', id % 500) text", "if(id % 3 = 0, 'de', 'en') lang")
    sizes = []
    monkeypatch.setattr(language_id, "separate", lambda shares, first: sizes.append((len(first), int(first.sum()))) or (np.zeros(shares.shape[1]), 0.0))
    language_id.train(rows, sample_per_language=20)
    assert sizes == [(40, 20)]


def test_odd_texts_and_no_labels(make_docs):
    docs = make_docs([(1, None), (2, ""), (3, "12 !? ½ ² ①"), (4, "the end"), (4, "the end")])
    one_language = language_id.identify(docs, language_id.train(docs)).select("language.lang").collect()
    assert sorted(r["lang"] for r in one_language) == ["en", "en", "und", "und", "und"]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang"] for r in language_id.identify(docs, language_id.train(unlabelled)).select("language.lang").collect()} == {"und"}
