import os

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.quality import quality_report, score_quality


def test_held_out_ranking(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality")
    rows = quality_report(spark, base).where("held_out").join(labels, "doc_id").toPandas()
    good, poor = (rows.score[rows.quality == x].to_numpy() for x in (1, 0))
    above = np.mean(good[:, None] > poor[None])
    right = ((rows.predicted == 1) == (rows.quality == 1)).mean()
    assert above > 0.95 and right > 0.93, (above, right)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, "fine words here"), (1, "fine words here"), (2, None), (None, ""), (3, "bad")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (3, 0), (None, 1), (2, None)], "doc_id long, quality int")
    scores = [r.score for r in score_quality(df.withColumn("score", F.lit("x")), labels).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert {r.score for r in score_quality(df, labels.limit(0)).collect()} == {0.5}
    assert score_quality(df.limit(0), labels).collect() == []
