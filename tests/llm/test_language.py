import os

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm.language import even_quota, fit, language_report, predict


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language_report(spark, base).where("held_out").join(
        spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_odd_rows(spark):
    train = spark.createDataFrame([("the cat sat on the mat the end", "en"), ("der Hund und die Katze und der Hund", "de"),
                                   (None, "en"), ("x", None)], "text string, lang string")
    df = spark.createDataFrame([(1, None), (2, ""), (3, "12 !—"), (4, "THE THE"), (5, "hundert"), (5, "hundert")],
                               "doc_id long, text string").withColumn("score", F.lit("x"))
    model = fit(train)
    got = sorted((r.doc_id, r.lang_pred) for r in predict(df, model).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "de")]
    assert all(0 <= r.score <= 1 for r in predict(df, model).collect())
    assert {r.lang_pred for r in predict(df, fit(train.limit(0))).collect()} == {"und"}
    assert predict(df.limit(0), model).collect() == []


def test_unknown_script_does_not_depend_on_the_batch(spark):
    train = spark.createDataFrame([("the cat and the cat", "en"), ("the end of the end", "en"), ("der Hund und der Hund", "de")],
                                  "text string, lang string")
    df = spark.createDataFrame([(1, "кот"), (2, "the"), (3, "кот"), (4, "12")], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.lang_pred for r in predict(df, fit(train)).collect()}
    assert got == {1: "en", 2: "en", 3: "en", 4: "und"}


def test_rare_language_is_learned(spark):
    rows = [(f"the cat number {i} and the dog", "en") for i in range(3000)] + [("кот и кот и пёс", "ru")]
    model = fit(spark.createDataFrame(rows, "text string, lang string"), fit_docs=60)
    assert model.languages == ["en", "ru"]
    assert even_quota([3000, 1, 40], 101) == 60
    assert even_quota([3, 1], 101) == 3


def test_corpus_without_labels_stays(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, "кот", None), (3, "12 !", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()) == [1, 2]
