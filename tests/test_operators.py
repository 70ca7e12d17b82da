"""Operators on small hand-made inputs, including odd rows.

The change records below are made up for the tests; they imitate the
envelope format of a log-based capture connector.
"""

import json
from datetime import datetime

from pyspark.sql import functions as F

from tidemark.functions.keys import uuid_key
from tidemark.functions.wire import base64_decimal, utf8_text
from tidemark.operators.changes import apply_changes, capture_changes, latest_by_key
from tidemark.operators.envelope import USERS_IMAGE, changes_only, parse_changes
from tidemark.operators.ordered import Scan, ordered_scan
from tidemark.sources.topics import RECORD_SCHEMA, topic_matches

T0 = datetime(2026, 3, 1)


def records(spark, values, topic="t", keys=None):
    rows = []
    for i, v in enumerate(values):
        b = None if v is None else (v if isinstance(v, bytes) else v.encode())
        k = None if keys is None else keys[i]
        rows.append((k, b, topic, 0, i, T0, 0))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def env(op, before=None, after=None, lsn=1, wrap=False):
    e = {"before": before, "after": after, "op": op, "source": {"lsn": lsn, "ts_ms": 1000 * lsn,
                                                                 "schema": "public", "table": "users"}}
    return json.dumps({"schema": {}, "payload": e} if wrap else e)


def test_bare_wrapped_and_tombstone(spark):
    vals = [env("c", after={"id": 1, "email": "a"}, lsn=5),
            env("d", before={"id": 1}, lsn=6, wrap=True),
            None,
            "{bad",
            env("x", after={"id": 2})]
    ch = changes_only(parse_changes(records(spark, vals), USERS_IMAGE))
    got = sorted((r.id, r._op, r._seq) for r in ch.collect())
    assert got == [(1, "c", 5), (1, "d", 6)]


def test_type_strict_id_and_case_sensitive_names(spark):
    vals = [env("c", after={"id": "7"}), env("c", after={"id": 7.5}), env("c", after={"ID": 3}),
            env("c", after={"id": 8})]
    ch = changes_only(parse_changes(records(spark, vals), USERS_IMAGE))
    assert [r.id for r in ch.collect()] == [8]


def test_late_update_and_recreation(spark):
    rows = [(1, 9, "d", None), (1, 8, "u", "late"), (2, 9, "d", None), (2, 10, "c", "back"),
            (3, 1, "c", "a"), (3, 2, "u", None)]
    df = spark.createDataFrame(rows, "id long, _seq long, _op string, name string")
    got = {r.id: r.name for r in apply_changes(df, ["id"]).collect()}
    # A delete at 9 outranks an update at 8 that arrives later; a create at
    # 10 brings key 2 back; an explicit null overwrites a value.
    assert got == {2: "back", 3: None}
    shuffled = df.unionByName(df).orderBy(F.rand(3))
    assert {r.id: r.name for r in apply_changes(shuffled, ["id"]).collect()} == got


def test_capture_changes_then_apply(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")], "id long, n string, m string")
    new = spark.createDataFrame([(1, "a", None), (2, "B", "x"), (4, "d", None)], "id long, n string, m string")
    ev = {r.id: (r._op, r.changed) for r in capture_changes(old, new, ["id"]).collect()}
    assert ev == {2: ("u", ["n"]), 3: ("d", None), 4: ("c", None)}


def test_ordered_scan_matches_window_on_hot_key(spark):
    # One key carries most rows, so it spans several slices.
    rows = [(1 if i % 10 else i, i * 7 % 1000, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "k long, o long, v long").dropDuplicates(["k", "o"])
    out = ordered_scan(df, ["k"], ["o"], Scan(prev=["v"], next=["v"], position=True, running_max="v",
                                              last_non_null="v"), slices=7).collect()
    by = {}
    for r in df.collect():
        by.setdefault(r.k, []).append(r)
    want = {}
    for k, rs in by.items():
        rs.sort(key=lambda r: r.o)
        best = None
        for n, r in enumerate(rs):
            want[(k, r.o)] = (rs[n - 1].v if n else None, rs[n + 1].v if n + 1 < len(rs) else None, n + 1,
                              best, rs[n - 1].v if n else None)
            best = r.v if best is None else max(best, r.v)
    got = {(r.k, r.o): (r._prev.v if r._prev else None, r._next.v if r._next else None, r._pos,
                        r._max_before, r._last_before) for r in out}
    assert got == want


def test_base64_decimal_and_epochs(spark):
    df = spark.createDataFrame([("MDk=",), ("z8c=",), ("/w==",)], "s string")
    assert [str(r[0]) for r in df.select(base64_decimal("s")).collect()] == ["123.45", "-123.45", "-0.01"]
    t = spark.createDataFrame([(19723, 1704067207179575)], "d int, us long").select(
        F.date_from_unix_date("d").alias("d"), F.timestamp_micros("us").alias("t")).first()
    assert str(t.d) == "2024-01-01" and t.t == datetime(2024, 1, 1, 0, 0, 7, 179575)


def test_unescaped_pattern(spark):
    df = spark.createDataFrame([("postgresXpublicity",), ("x.postgres.public.a",), ("postgres.public.users",)],
                               "topic string")
    got = [r.topic for r in df.where(topic_matches("postgres.public.*")).collect()]
    assert sorted(got) == sorted(["postgresXpublicity", "postgres.public.users"])


def test_uuid_key_and_text(spark):
    df = spark.createDataFrame([("42",), ("0E8A7C2B-1111-2222-3333-444455556666",), (None,)], "k string")
    got = [r[0] for r in df.select(uuid_key("k", "users")).collect()]
    assert got[1] == "0e8a7c2b-1111-2222-3333-444455556666" and got[2] is None
    assert len(got[0]) == 36 and got[0].count("-") == 4
    b = spark.createDataFrame([(b"\xc3\xa9",), (b"\xff",)], "b binary")
    assert [r[0] for r in b.select(utf8_text("b")).collect()] == ["é", None]


def test_latest_by_key_keeps_deletes(spark):
    df = spark.createDataFrame([(1, 1, "c"), (1, 2, "d")], "id long, _seq long, _op string")
    assert [tuple(r) for r in latest_by_key(df, ["id"], ["_seq"]).collect()] == [(1, 2, "d")]


def test_cast_columns_and_text_projection(spark):
    from tidemark.operators.records import cast_columns, project_as_text
    df = spark.createDataFrame([("true", 19723, 1704067207179575, "MDk="), ("x", None, None, "??")],
                               "b string, d int, us long, amt string")
    got = cast_columns(df, {"b": "boolean", "d": "epoch_days", "us": "epoch_micros",
                            "amt": "base64_decimal(12,2)"}).collect()
    assert got[0].b is True and str(got[0].d) == "2024-01-01" and str(got[0].amt) == "123.45"
    assert got[1].b is None and got[1].d is None and got[1].amt is None
    recs = records(spark, ['{"id":1,"admin":false,"extra":9}', '{"id":"x","n":{"a":[1, 2]}}'])
    rows = project_as_text(recs, ["id", "admin", "n"]).select("id", "admin", "n").collect()
    assert [tuple(r) for r in rows] == [("1", "false", None), ("x", None, '{"a":[1,2]}')]


def test_net_sum_matches_live_rows_on_complete_log(spark):
    from tidemark.operators.aggregates import net_sum_by_key
    from decimal import Decimal as D
    img = "struct<id:long,p:long,a:decimal(12,2)>"
    rows = [(1, 1, "c", None, (1, 1, D(5))), (1, 2, "u", (1, 1, D(5)), (1, 2, D(7))),
            (2, 3, "c", None, (2, 2, D(1))), (3, 4, "c", None, (3, 9, D(4))), (3, 5, "d", (3, 9, D(4)), None)]
    df = spark.createDataFrame(rows, f"id long, _seq long, _op string, before {img}, after {img}")
    got = {r.p: (r.total, r.rows) for r in net_sum_by_key(df, "p", "a").collect()}
    assert {k: (int(v[0]), v[1]) for k, v in got.items()} == {2: (8, 2)}


def test_merge_statement_and_snapshot(spark):
    from tidemark.sources.jdbc import snapshot_table
    from tidemark.streaming.jdbc_sink import merge_statement
    sql = merge_statement("totals", "totals_staging", ["productID"], ["productID", "totalSales"], "gone")
    assert sql.startswith('MERGE INTO totals t USING totals_staging s ON ((t."productID" = s."productID" OR (t."productID" IS NULL AND s."productID" IS NULL)))')
    assert 'WHEN MATCHED AND s."gone" THEN DELETE' in sql and 'INSERT ("productID", "totalSales")' in sql
    snap = snapshot_table(spark.createDataFrame([(1, "a")], "id long, n string"), "public.users",
                          at="2026-03-01 00:00:00").first()
    assert (snap._op, snap._seq, snap._table) == ("r", 0, "public.users")


def test_connected_components_long_chain(spark):
    from tidemark.operators.components import connected_components, star_edges
    # A 300-vertex path in shuffled order, a separate triangle, and a group
    # of members linked through a shared value.
    chain = [(i + 1, i) for i in range(1000, 1300)]
    other = [(5, 6), (6, 7), (7, 5)]
    edges = spark.createDataFrame(chain + other, "src long, dst long")
    members = spark.createDataFrame([(50, "g"), (40, "g"), (45, "g"), (7, "h"), (60, "h")], "v long, grp string")
    edges = edges.unionByName(star_edges(members, "grp", "v").select("src", "dst"))
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    want = {v: 1000 for v in range(1000, 1301)}
    want.update({5: 5, 6: 5, 7: 5, 60: 5, 40: 40, 45: 40, 50: 40})
    assert got == want


def test_json_types_of_row_members(spark):
    from tidemark.operators.catalog import schema_catalog
    vals = ['{"a":1,"b":1.5,"c":"x","d":true,"e":null,"f":[1],"g":{"h":1},"i":18446744073709551615,"j":1e3}',
            env("c", after={"id": 1, "email": None})]
    got = {(r.field, r.json_type) for r in schema_catalog(records(spark, vals)).collect()}
    assert got == {("a", "integer"), ("b", "decimal"), ("c", "string"), ("d", "boolean"), ("e", "null"),
                   ("f", "array"), ("g", "object"), ("i", "integer"), ("j", "decimal"),
                   ("id", "integer"), ("email", "null")}


def test_component_joins_do_not_pass_through_the_driver(spark, monkeypatch):
    from tidemark.operators.components import connected_components
    edges = spark.createDataFrame([(1, 2), (2, 3), (7, 9)], "src long, dst long")
    plans, checkpoint = [], type(edges).checkpoint

    def watched(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(type(edges), "checkpoint", watched)
    assert {tuple(r) for r in connected_components(edges).collect()} == {(1, 1), (2, 1), (3, 1), (7, 7), (9, 7)}
    assert any("SortMergeJoin" in p for p in plans)
    assert not any("Broadcast" in p for p in plans)
