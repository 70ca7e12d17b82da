"""Audit jobs against plain-Python readings of the stored tables, and on small made-up logs."""

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from tests import bruteforce as bf
from tidemark.operators.changes import lost_changes
from tidemark.operators.envelope import parse_changes
from tidemark.functions.keys import same_email
from tidemark.plans import audits
from tidemark.sources.topics import RECORD_SCHEMA
from pyspark.sql import types as T

USERS, SALES, LEGACY = "postgres.public.users", "postgres.public.sales", "appdb_legacy.public.users"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def day(micros):
    return (EPOCH + timedelta(microseconds=micros)).date()


def folded(email):
    email = "".join("i" if c == "İ" else "σ" if c == "Σ" else c.lower() for c in email.strip(" ")) if isinstance(email, str) else None
    return email or None


def same(df, want):
    assert sorted(map(repr, (tuple(r) for r in df.collect()))) == sorted(map(repr, want))


def known_loss(previous, c):
    """(whether the change shows a loss, the differing fields)"""
    known = previous["env"].get("after") if previous and previous["op"] != "d" else None
    before = c["env"].get("before")
    if c["op"] == "c":
        return known is not None, []
    if c["op"] == "r" or before is None:
        return False, []
    if known is None:
        return True, []
    fields = sorted(f for f in before if f in known and before[f] != known[f])
    return bool(fields), fields


def test_lost_sale_changes(spark, sf):
    want = []
    for i, versions in bf.by_id_sorted(bf.changes(bf.load(sf, "topic_records"), SALES)).items():
        for previous, c in zip([None, *versions], versions):
            lost, fields = known_loss(previous, c)
            if lost:
                want.append((i, c["lsn"], c["op"], previous and previous["lsn"], fields))
    same(audits.lost_sale_changes(spark, sf), want)


def test_losses_of_a_made_up_log(spark):
    """A gap, a repeated create, a missing before image, values that only look different, and a delete of nothing."""
    log = [("c", None, {"id": 1, "a": 1}), ("u", {"id": 1, "a": 1.0, "gone": 2}, {"id": 1, "a": "1", "b": None}), ("u", {"id": 1, "a": 1, "b": None}, {"id": 1}),
           ("u", None, {"id": 1, "b": {"y": 1, "x": [2]}}), ("u", {"b": {"x": [2], "y": 1}}, {"id": 1, "b": 0}), ("c", None, {"id": 1}), ("d", {"id": 1}, None),
           ("d", {"id": 1}, None), ("c", None, {"id": 1}), ("r", None, {"id": 1})]
    rows = [(None, json.dumps({"op": op, "before": b, "after": a, "source": {"lsn": i}}).encode(), "t", 0, i, EPOCH, 0) for i, (op, b, a) in enumerate(log)]
    changes = parse_changes(spark.createDataFrame(rows, RECORD_SCHEMA), T.VariantType(), keep=())
    same(lost_changes(changes), [(1, 2, "u", 1, ["a"]), (1, 5, "c", 4, []), (1, 7, "d", 6, [])])


def test_sales_replica_as_of(spark, sf):
    limit = datetime(2026, 3, 15, tzinfo=timezone.utc).timestamp() * 1000
    live = bf.live([c for c in bf.changes(bf.load(sf, "topic_records"), SALES) if c["ts"] <= limit])
    got = {r.id: (r.as_of_lsn, r.productID, r.amount, r.currency) for r in audits.sales_replica_as_of(spark, sf).collect()}
    assert got == {i: (c["lsn"], c["image"].get("productID"), bf.decimal_b64(c["image"].get("amount")), c["image"].get("currency")) for i, c in live.items()}


def test_topic_lag_by_partition(spark, sf):
    latest, commit = {}, {}
    for r in bf.load(sf, "topic_records"):
        at = r["topic"], r["partition"]
        latest[at] = max(latest.get(at, r["timestamp"]), r["timestamp"])
        v = bf.obj(r["value"])
        env = v["payload"] if v and "payload" in v else v
        source = env.get("source") if isinstance(env, dict) else None
        if isinstance(source, dict) and bf.is_int(source.get("ts_ms")):
            commit[at] = max(commit.get(at, source["ts_ms"]), source["ts_ms"])
    ms = lambda t: (t.replace(tzinfo=timezone.utc) - EPOCH) // timedelta(milliseconds=1)
    got = audits.topic_lag_by_partition(spark, sf).select("topic", "partition", "lag_ms")
    same(got, [(*at, ms(t) - commit[at] if at in commit else None) for at, t in latest.items()])


def test_daily_user_base(spark, sf):
    changes = bf.changes(bf.load(sf, "topic_records"), USERS)
    days = sorted({day(c["ts"] * 1000) for c in changes})
    want, before = [], set()
    for n in range((days[-1] - days[0]).days + 1):
        at = days[0] + timedelta(n)
        live = bf.live([c for c in changes if day(c["ts"] * 1000) <= at])
        want.append((at, len(live), sum(c["image"].get("subscribed") is True for c in live.values()), len(live.keys() - before), len(before - live.keys())))
        before = set(live)
    same(audits.daily_user_base(spark, sf), want)


def test_restated_sales_days(spark, sf):
    changes = bf.changes(bf.load(sf, "topic_records"), SALES)
    first = min(day(c["ts"] * 1000) for c in changes)
    sums = defaultdict(lambda: [0, 0, 0, 0])
    sold = lambda c: day(c["image"]["sold_at"]) if c["image"].get("sold_at") is not None else None
    final = bf.live(changes)
    for at in {sold(c) for c in changes} - {None}:
        for k, live in ((0, bf.live([c for c in changes if day(c["ts"] * 1000) <= at])), (2, final)):
            mine = [c for c in live.values() if sold(c) == at]
            if mine and at >= first:
                sums[at][k] += len(mine)
                sums[at][k + 1] += sum(bf.decimal_b64(c["image"].get("amount")) or 0 for c in mine)
    got = {r.day: tuple(r)[1:] for r in audits.restated_sales_days(spark, sf).collect()}
    assert got == {d: (*v, v[3] - v[1]) for d, v in sums.items()}


def named_id(key):
    key = bf.obj(key)
    key = key["payload"] if key and "payload" in key else key
    return key["id"] if isinstance(key, dict) and bf.is_int(key.get("id")) else None


def test_rows_to_resync(spark, sf):
    changes, bad = defaultdict(list), []
    for r in bf.distinct_positions(bf.load(sf, "topic_records")):
        if r["topic"] in (USERS, SALES) and r["value"] is not None:
            c = bf.change(r)
            if c and c[1] and bf.is_int(c[1].get("id")):
                changes[r["topic"], r["partition"], c[1]["id"]].append((r["offset"], c[2]))
            else:
                bad.append((r, named_id(r["key"])))
    stale = defaultdict(list)
    for r, i in bad:
        seen = changes[r["topic"], r["partition"], i]
        newest = max((lsn for o, lsn in seen if o < r["offset"]), default=-1)
        if i is None or not any(o > r["offset"] and lsn > newest for o, lsn in seen):
            stale[r["topic"], i].append(r["timestamp"])
    got = audits.rows_to_resync(spark, sf).select("topic", "id", "records")
    same(got, [(*k, len(v)) for k, v in stale.items()])


def legacy(sf):
    for r in bf.load(sf, "topic_records"):
        v = bf.obj(r["value"]) if r["topic"] == LEGACY else None
        if v and bf.is_int(v.get("id")):
            yield r, v


def test_match_legacy_users(spark, sf):
    last = {}
    for r, v in legacy(sf):
        if v["id"] not in last or r["offset"] >= last[v["id"]][0]:
            last[v["id"]] = r["offset"], v
    owners = defaultdict(list)
    for i, c in sorted(bf.live(bf.changes(bf.load(sf, "topic_records"), USERS)).items()):
        owners[folded(c["image"].get("email"))].append(i)
    owners[None] = []
    same(audits.match_legacy_users(spark, sf), [(i, owners[folded(v.get("email"))]) for i, (_, v) in last.items() if v.get("__deleted") != "true"])


def test_personal_data_index(spark, sf):
    found = defaultdict(set)

    def add(place, i, email):
        if bf.is_int(i) and folded(email):
            found[folded(email), place, i].add(email)

    for r in bf.load(sf, "topic_records"):
        c = bf.change(r) if r["topic"] == USERS else None
        for image in (c[4].get("before"), c[4].get("after")) if c else ():
            if isinstance(image, dict):
                add("users", image.get("id"), image.get("email"))
    for _, v in legacy(sf):
        add("legacy", v["id"], v.get("email"))
    for table, place in (("user_snapshots", "export"), ("console_users", "console")):
        for r in bf.load(sf, table):
            add(place, r["id"], r["email"])
    same(audits.personal_data_index(spark, sf), [(*k, sorted(v)) for k, v in found.items()])


def test_emails_fold_one_character_to_one(spark):
    df = spark.createDataFrame([(" İΣAΣ ",), ("  ",), (None,), ("\tX",)], "e string")
    assert [r[0] for r in df.select(same_email("e")).collect()] == ["iσaσ", None, None, "\tx"]
