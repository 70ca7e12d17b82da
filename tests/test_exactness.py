"""Values that must survive unchanged: wide decimals, archive times, table names, settings."""

import base64
import json
from decimal import Context

import pytest
import duckdb
from pyspark.sql import functions as F

from tidemark.functions.wire import FRACTIONS, MARK, base64_decimal, mark_fractions, unmark, utc_day, utc_hour
from tidemark.plans.console import MASK, _mask_text
from tidemark.sources.topics import RECORD_SCHEMA
from tidemark.streaming.jdbc_sink import merge_statement, standard_quote


def encoded(n: int, extra: int = 0) -> str:
    return base64.b64encode(n.to_bytes((n.bit_length() + 8) // 8 + extra, "big", signed=True)).decode()


@pytest.mark.parametrize(("precision", "scale"), [(38, 2), (38, 0), (38, 38), (12, 2), (20, 8)])
def test_base64_decimal_is_exact(spark, precision, scale):
    top = 10 ** precision - 1
    numbers = [0, 1, -1, 127, 128, -128, -129, 2 ** 63, -2 ** 63, 2 ** 96, -2 ** 96, top, -top, top + 1, -top - 1, 123456789, 10 ** 39]
    rows = [(encoded(n, extra), None if abs(n) > top else n) for n in numbers for extra in (0, 3)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate([*rows, ("", None), ("?", None), (None, None)])], "i int, t string")
    got = [r.v for r in df.select("i", base64_decimal("t", scale, precision).alias("v")).orderBy("i").collect()]
    assert [None if v is None else int(v.scaleb(scale, Context(prec=60))) for v in got] == [*(n for _, n in rows), None, None, None]


def test_masking_keeps_numbers_and_hides_passwords():
    big = "9" * 5000
    assert _mask_text('{"n": %s, "f": 1.50, "A.Password": "x", "b": [{"password": {"c": 1}}, "é", null, true]}' % big) == \
        '{"n":%s,"f":1.50,"A.Password":"%s","b":[{"password":"%s"},"é",null,true]}' % (big, MASK, MASK)
    lone = _mask_text(r'{"a": "\ud800", "password": "x"}')
    assert lone.encode() and json.loads(lone) == {"a": "\ud800", "password": MASK}
    deep = _mask_text('{"password": "x", "a": ' + "[" * 100_000 + "]" * 100_000 + "}")
    assert "x" not in deep


def test_merge_matches_null_keys_and_quotes_names():
    assert merge_statement("x", "y", ["productID"], ["productID", "b"], "gone") == (
        'MERGE INTO x t USING y s ON ((t."productID" = s."productID" OR (t."productID" IS NULL AND s."productID" IS NULL))) '
        'WHEN MATCHED AND s."gone" THEN DELETE WHEN MATCHED THEN UPDATE SET "b" = s."b" '
        'WHEN NOT MATCHED AND NOT s."gone" THEN INSERT ("productID", "b") VALUES (s."productID", s."b")')


def test_merge_applies_a_staging_table():
    con = duckdb.connect()
    con.execute('CREATE TABLE x ("productID" BIGINT, b INT); INSERT INTO x VALUES (1, 1), (2, 2), (NULL, 3)')
    con.execute('CREATE TABLE y ("productID" BIGINT, b INT, gone BOOLEAN)')
    con.execute("INSERT INTO y VALUES (1, 10, false), (2, 0, true), (NULL, 30, false), (4, 4, false), (5, 5, true)")
    for _ in range(2):  # the same batch replayed
        con.execute(merge_statement("x", "y", ["productID"], ["productID", "b"], "gone"))
        assert con.execute("SELECT * FROM x ORDER BY ALL").fetchall() == [(1, 10), (4, 4), (None, 30)]


def test_writer_and_merge_quote_alike(spark):
    dialects = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects
    assert dialects.get("jdbc:postgresql://db/x").quoteIdentifier("productID") == standard_quote("productID")


def test_number_text_survives_parsing(spark):
    # Made-up rows: numbers that doubles would rewrite, and texts that only look like numbers.
    row = r'{"a":0.12345678901234567890,"b":{"c":[1.50,-2e3,7,"1.5 \" 2.5"]},"d":"x 1.50","e":1e3,"f":12345678901234567890,"g":-0.0}'
    broken = ['{"a":1.2.3}', '{"a":01.5}', '{"a":1.}', '{"a":1.5', '{"a":"1.5}']
    df = spark.createDataFrame([(row,), *((t,) for t in broken), ('{"a":"' + r"\"1.5" * 20_000 + '"}',)], "t string")
    schema = "a string, b string, d string, e string, f string, g string"
    got = df.select(F.from_json(mark_fractions("t"), schema).alias("r")).select(*(unmark(f"r.{c}").alias(c) for c in "abdefg")).collect()
    assert tuple(got[0]) == ("0.12345678901234567890", r'{"c":[1.50,-2e3,7,"1.5 \" 2.5"]}', "x 1.50", "1e3", "12345678901234567890", "-0.0")
    assert [r.a for r in got[1:4]] == [None] * 3
    assert got[-1].a == '"1.5' * 20_000


def test_marked_numbers_are_found_wherever_they_stand(spark):
    # Made-up texts, most of which look at first as if they had no such number.
    texts = ['{"a":1.5}', '[1e5]', '{"v":"2.5.1.Final","n": -0.10}', '["x6.5",1E-2]', '7.0', "[1,\n2.5]", '{"n":' + "1" * 40 + ".5}"]
    plain = ['{"v":"2.5.1.Final"}', '["a1e5",15,"12:30:01.5"]', "{}"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts + plain], "t string").select(mark_fractions("t")).collect()]
    assert [g.count(MARK) for g in got] == [2] * len(texts) + [0] * len(plain)
    assert [g.replace(f'"{MARK}', "").replace(f'{MARK}"', "") for g in got] == texts + plain


def test_each_text_is_read_once(spark):
    """The parser gets a finished text, and an envelope is chosen once for all columns taken from it."""
    from pyspark.sql import types as T
    from tidemark.operators.envelope import changes_only, parse_changes

    rows = changes_only(parse_changes(spark.createDataFrame([], RECORD_SCHEMA), T.StringType(), keep=()))
    plan = rows.select("id", "_seq", "_op", "after")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("jsonObjectKeys") == 1 and plan.count("StructField(id,LongType,true)") == 1
    assert plan.count(FRACTIONS) == 1


def test_text_members_of_another_type_are_null(spark):
    from tidemark.operators.envelope import SALES_IMAGE, parse_changes

    # Made-up changes: an amount that is a number must not be decoded as base64.
    images = ['{"id":1,"productID":2,"amount":1234,"currency":7}', '{"id":1,"productID":2,"amount":"BNI=","currency":"EUR"}',
              '{"id":1,"productID":2,"amount":{"a":1},"currency":null}']
    values = [f'{{"op":"c","before":null,"after":{i},"source":{{"lsn":1}}}}'.encode() for i in images]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "value binary, offset long")
    got = parse_changes(df, SALES_IMAGE).orderBy("offset").select("before", "image.*", base64_decimal("image.amount").alias("n")).collect()
    assert [(r.before, r.id, r.amount, r.currency, r.n and str(r.n)) for r in got] == [
        (None, 1, None, None, None), (None, 1, "BNI=", "EUR", "12.34"), (None, 1, None, None, None)]


def test_days_and_hours_are_utc_in_any_session_zone(spark):
    df = spark.createDataFrame([(1772330400123456,), (-1,), (None,)], "us long").select(F.timestamp_micros("us").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = df.select(utc_day("t").cast("string"), F.unix_seconds(utc_hour("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in got] == [("2026-03-01", 1772330400 // 3600 * 3600), ("1969-12-31", -3600), (None, None)]
