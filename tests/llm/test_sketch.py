import numpy as np

from tidemark.llm.sketch import repeated, repeated_cells


def test_bitmap_reaches_the_driver_part_by_part(spark, monkeypatch):
    keys = spark.range(0, 300_000, 1, 6).selectExpr("id % 200000 AS key")

    def all_at_once(df):
        raise AssertionError("the driver held all parts at once")

    monkeypatch.setattr(type(keys), "collect", all_at_once)
    table = repeated_cells(keys, lambda batch: iter([batch.column(0).to_numpy()]), 20)
    found = repeated(table.value, np.arange(1 << 20))
    assert found[:100_000].all() and not found[100_000:].any()
