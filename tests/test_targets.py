"""Targets keyed by UUID, filled in chunks, or typed from what their source holds."""

import hashlib
import json

from tests import bruteforce as bf
from tidemark.sources.topics import RECORD_SCHEMA
from tidemark.streaming.typed import TypedTables
from tests.test_operators import T0

USERS = "postgres.public.users"


def kind_of(values):
    values = [v for v in values if v is not None]
    if values and all(isinstance(v, bool) for v in values):
        return "boolean"
    if values and all(bf.is_int(v) and -2 ** 63 <= v < 2 ** 63 for v in values):
        return "bigint"
    return "double" if values and all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values) else "string"


def test_types_follow_the_source(spark, tmp_path):
    """Made-up rows whose columns appear, widen and differ only in case, in one batch, in many and with one repeated."""
    images = [{"id": 1, "n": 1, "f": True, "e": None}, {"id": 2, "n": 2.50, "N": "x", "f": False}, {"id": 3, "n": 2 ** 70, "t": 1.5}, {"id": 4, "t": "a"}, {"id": 4, "o": {"a": 1.0}}]
    values = [json.dumps({"op": "c", "after": i, "source": {"lsn": n, "table": "x"}}).encode() for n, i in enumerate(images)]
    values += [json.dumps({"op": "d", "before": {"id": 2}, "source": {"lsn": 9, "table": "x"}}).encode()]
    batch = lambda part: spark.createDataFrame([(None, v, "t", 0, 0, T0, 0) for v in part], RECORD_SCHEMA)
    results = []
    for name, parts in (("one", [values]), ("many", [values[:1], values[1:3], values[3:]])):
        tables = TypedTables(str(tmp_path / name))
        for n, part in enumerate(parts):
            tables.sink()(batch(part), n)
            tables.publish(spark)
        tables.sink()(batch(parts[-1]), n)
        tables.publish(spark)
        assert dict(tables.schemas(spark)["x"]) == {"id": "bigint", "n": "double", "N": "string", "f": "boolean", "e": "string", "t": "string", "o": "string"}
        results.append(sorted(map(str, tables.read(spark, "x").collect())))
        assert {(r.column_name, r.rows, r.filled) for r in tables.report(spark).collect()} == {
            ("id", 3, 3), ("n", 3, 2), ("N", 3, 0), ("f", 3, 1), ("e", 3, 0), ("t", 3, 1), ("o", 3, 1)}
    assert results[0] == results[1] and any("t='1.5'" in row for row in results[0])


def test_kinds_are_found_in_rows_as_stored(spark, tmp_path, monkeypatch):
    """Made-up row with odd numbers, and one without an image; finding what columns hold doesn't rewrite the numbers first."""
    kinds = {"-0": "bigint", str(2 ** 63 - 1): "bigint", str(2 ** 63): "double", "1" * 500: "double", "1.0": "double", "100.0": "double", "1e2": "double",
             "1E-400": "double", "1e400": "double", "0." + "1" * 50: "double", "0." + "1" * 900: "double",
             '"1.5"': "string", '"\\u00e9"': "string", "true": "boolean", "null": "string", '{"a": 1.0}': "string", "[1.5, 2]": "string"}
    row = ", ".join(f'"c{n}": {value}' for n, value in enumerate(kinds))
    values = [f'{{"op": "c", "after": {{"id": 1, {row}}}, "source": {{"lsn": 1, "table": "x"}}}}', '{"op": "c", "after": null, "source": {"lsn": 2, "table": "x"}}',
              '{"op": "d", "before": {"id": 2, "gone": 1}, "source": {"lsn": 3, "table": "x"}}']
    tables = TypedTables(str(tmp_path))
    with monkeypatch.context() as patched:
        patched.delattr("tidemark.streaming.typed.mark_fractions")
        tables.sink()(spark.createDataFrame([(None, v.encode(), "t", 0, n, T0, 0) for n, v in enumerate(values)], RECORD_SCHEMA), 0)
    assert dict(tables.schemas(spark)["x"]) == {"id": "bigint", **{f"c{n}": kind for n, kind in enumerate(kinds.values())}}
