"""More jobs over the log, checked against plain-Python readings."""

import hashlib
import json
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from tests import bruteforce as bf
from tidemark.plans import topics, users

USERS = "postgres.public.users"
SALES = "postgres.public.sales"


@pytest.fixture(scope="module")
def recs(sf):
    return bf.load(sf, "topic_records")


def ms(t):
    return int(t.replace(tzinfo=timezone.utc).timestamp() * 1000) if t.tzinfo is None else int(t.timestamp() * 1000)


def test_users_net_change_between(spark, sf, recs):
    chs = bf.changes(recs, USERS)
    t1 = int(datetime(2026, 3, 8, tzinfo=timezone.utc).timestamp() * 1000)
    t2 = int(datetime(2026, 3, 22, tzinfo=timezone.utc).timestamp() * 1000)
    s1 = bf.live([c for c in chs if c["ts"] is not None and c["ts"] <= t1])
    s2 = bf.live([c for c in chs if c["ts"] is not None and c["ts"] <= t2])
    want = {}
    for i in set(s1) | set(s2):
        a, b = s1.get(i), s2.get(i)
        if a and b and a["lsn"] == b["lsn"]:
            continue
        op = "c" if not a else ("d" if not b else "u")
        want[i] = (op, a["lsn"] if a else None, b["lsn"] if b else None)
    got = {r.id: (r._op, r.from_lsn, r.to_lsn) for r in users.users_net_change_between(spark, sf).collect()}
    assert got == want


def test_stable_user_uuid(spark, sf, recs):
    ids = {c["id"] for c in bf.changes(recs, USERS)}

    def u(i):
        h = hashlib.md5(f"users:{i}".encode()).hexdigest()
        return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
    got = {r.id: r.uuid_key for r in users.stable_user_uuid(spark, sf).collect()}
    assert got == {i: u(i) for i in ids}


def test_unwrap_user_changes(spark, sf, recs):
    want = {}
    for r in bf.distinct_positions(recs):
        if r["topic"] != USERS:
            continue
        c = bf.change(r)
        if c is None or c[1] is None or not bf.is_int(c[1].get("id")):
            continue
        src = c[4].get("source") or {}
        want[(r["partition"], r["offset"])] = (c[1]["id"], c[0], c[2], f"{src.get('schema')}.{src.get('table')}",
                                              c[1].get("email"))
    got = {(r._partition, r._offset): (r.id, r._op, r._seq, r._table, r.email)
           for r in users.unwrap_user_changes(spark, sf).collect()}
    assert got == want


def test_shipment_transition_times(spark, sf, recs):
    chs = {}
    for r in recs:
        if r["topic"] != "warehouse.public.shipments":
            continue
        c = bf.change(r)
        if c is None:
            continue
        a = c[4].get("after")
        if not isinstance(a, dict) or not bf.is_int(a.get("shipment_id")):
            continue
        chs.setdefault((a["shipment_id"], c[2]), a)
    per = defaultdict(list)
    for (sid, lsn), a in chs.items():
        per[sid].append((lsn, a))
    agg = defaultdict(list)
    for rows in per.values():
        rows.sort(key=lambda x: x[0])
        for (_, a), (_, b) in zip(rows, rows[1:]):
            if a.get("status") != b.get("status"):
                agg[(a.get("status"), b.get("status"))].append((b["updated_at"] - a["updated_at"]) / 3.6e9)
    want = {k: (len(v), round(sum(v) / len(v), 9), round(max(v), 9)) for k, v in agg.items()}
    got = {(r.from_status, r.to_status): (r.transitions, round(r.avg_hours, 9), round(r.max_hours, 9))
           for r in topics.shipment_transition_times(spark, sf).collect()}
    assert got == want


def test_filter_change_tables(spark, sf, recs):
    want = set()
    for r in bf.distinct_positions(recs):
        c = bf.change(r)
        if c is None or not isinstance(c[4].get("source"), dict):
            continue
        src = c[4]["source"]
        name = f"{src.get('schema')}.{src.get('table')}"
        if name in ("public.sales", "public.shipments"):
            want.add((r["topic"], r["partition"], r["offset"], name, c[0], src.get("lsn")))
    got = {tuple(r) for r in topics.filter_change_tables(spark, sf).collect()}
    assert got == want


def test_duplicate_deliveries_and_lag(spark, sf, recs):
    groups = defaultdict(list)
    lags = defaultdict(list)
    for r in bf.distinct_positions(recs):
        if r["topic"] not in (USERS, SALES):
            continue
        c = bf.change(r)
        if c is None or c[1] is None or not bf.is_int(c[1].get("id")):
            continue
        groups[(r["topic"], c[1]["id"], c[2])].append(r)
        lags[r["topic"]].append(ms(r["timestamp"]) - c[3])
    want = {}
    for k, rows in groups.items():
        if len(rows) >= 2:
            ts = [x["timestamp"] for x in rows]
            want[k] = (len(rows), min(x["offset"] for x in rows), max(x["offset"] for x in rows),
                       round((max(ts) - min(ts)).total_seconds(), 6))
    got = {(r.topic, r.id, r.lsn): (r.deliveries, r.first_offset, r.last_offset, round(r.delay_seconds, 6))
           for r in topics.duplicate_deliveries(spark, sf).collect()}
    assert got == want

    for r in topics.replication_lag_percentiles(spark, sf).collect():
        vals = sorted(lags[r.topic])
        assert r.records == len(vals) and r.max_lag_ms == vals[-1]
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact_rank = q * len(vals)
            ranks = [i for i, v in enumerate(vals, 1) if v == est]
            assert ranks and min(abs(x - exact_rank) for x in ranks) <= 0.01 * len(vals) + 1


def test_approx_distinct_keys_per_day(spark, sf, recs):
    want = defaultdict(set)
    for t in (USERS, SALES):
        for c in bf.changes(recs, t):
            day = datetime.fromtimestamp(c["ts"] / 1000, tz=timezone.utc).date()
            want[(t, day)].add(c["id"])
    got = {(r.topic, r.day): r.keys for r in topics.approx_distinct_keys_per_day(spark, sf).collect()}
    assert set(got) == set(want)
    for k, ids in want.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)


def test_malformed_and_converter_mode(spark, sf, recs):
    mal = {}
    modes = Counter()
    for r in bf.distinct_positions(recs):
        if r["value"] is None:
            continue
        t = bf.text(r["value"])
        ok = t is not None
        if ok:
            try:
                json.loads(t)
            except ValueError:
                ok = False
        if not ok:
            k = (r["topic"], r["partition"])
            m, n, f = mal.get(k, (0, 0, None))
            mal[k] = (m + 1, n + (t is None), r["offset"] if f is None else min(f, r["offset"]))
        v = bf.obj(r["value"])
        mode = "invalid" if v is None else ("wrapped" if "schema" in v and "payload" in v else "bare")
        modes[(r["topic"], r["timestamp"].astimezone(timezone.utc).date(), mode)] += 1
    got = {(r.topic, r.partition): (r.malformed, r.not_utf8, r.first_offset)
           for r in topics.malformed_records_by_topic(spark, sf).collect()}
    assert got == mal
    gm = {}
    for r in topics.converter_mode_by_day(spark, sf).collect():
        for mode in ("wrapped", "bare", "invalid"):
            if getattr(r, mode):
                gm[(r.topic, r.day, mode)] = getattr(r, mode)
    assert gm == dict(modes)


def key_id(b):
    v = bf.obj(b)
    if v is None:
        return None
    if "payload" in v:
        v = v["payload"]
    if not isinstance(v, dict):
        return None
    i = v.get("id")
    return i if bf.is_int(i) else None


def test_missing_tombstones_and_key_mismatch(spark, sf, recs):
    rows = [r for r in bf.distinct_positions(recs) if r["topic"] in (USERS, SALES)]
    tomb = defaultdict(list)
    for r in rows:
        if r["value"] is None:
            tomb[(r["topic"], r["partition"], key_id(r["key"]))].append(r["offset"])
    want, mism = set(), set()
    for r in rows:
        c = bf.change(r)
        if c is None:
            continue
        k = key_id(r["key"])
        if c[0] == "d" and not any(o > r["offset"] for o in tomb.get((r["topic"], r["partition"], k), [])):
            want.add((r["topic"], r["partition"], r["offset"], k))
        vid = c[1].get("id") if c[1] is not None and bf.is_int(c[1].get("id")) else None
        if k is None or k != vid:
            mism.add((r["topic"], r["partition"], r["offset"], k, vid))
    assert {tuple(r) for r in topics.missing_tombstones(spark, sf).collect()} == want
    assert {tuple(r) for r in topics.key_value_mismatch(spark, sf).collect()} == mism


def json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "decimal"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def test_topic_schema_catalog(spark, sf, recs):
    want = {}
    for r in bf.distinct_positions(recs):
        v = bf.obj(r["value"])
        if v is None:
            continue
        env = v["payload"] if "payload" in v else v
        if isinstance(env, dict) and env.get("op") in bf.OPS:
            row = env.get("before") if env["op"] == "d" else env.get("after")
            if not isinstance(row, dict):
                continue
        else:
            row = v
        ts = r["timestamp"].astimezone(timezone.utc).replace(tzinfo=None)
        for f, x in row.items():
            k = (r["topic"], f, json_type(x))
            lo, hi, n = want.get(k, (ts, ts, 0))
            want[k] = (min(lo, ts), max(hi, ts), n + 1)
    got = {(r.topic, r.field, r.json_type): (r.first_seen, r.last_seen, r.records)
           for r in topics.topic_schema_catalog(spark, sf).collect()}
    assert got == want


def test_legacy_field_presence(spark, sf, recs):
    fields = ["id", "email", "name", "created_at", "updated_at", "provider", "uid", "admin", "country",
              "educational_institute", "subscribed", "locale"]
    seen = set()
    cnt = {f: [0, 0, 0] for f in fields}
    for r in recs:
        if r["topic"] != "appdb_legacy.public.users" or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        v = bf.obj(r["value"])
        if v is None:
            continue
        for f in fields:
            cnt[f][0 if f not in v else (1 if v[f] is None else 2)] += 1
    got = {r.field: (r.absent, r.nulls, r.present) for r in topics.legacy_field_presence(spark, sf).collect()}
    assert got == {f: tuple(v) for f, v in cnt.items()}


def test_change_rate_spikes(spark, sf, recs):
    want = {}
    for t in (USERS, SALES):
        hours = Counter()
        for c in bf.changes(recs, t):
            hours[c["ts"] // 3_600_000] += 1
        lo, hi = min(hours), max(hours)
        vals = [hours.get(h, 0) for h in range(lo, hi + 1)]
        mean = sum(vals) / len(vals)
        sd = (sum((x - mean) ** 2 for x in vals) / len(vals)) ** 0.5
        for h in range(lo, hi + 1):
            if hours.get(h, 0) > mean + 3 * sd:
                want[(t, datetime.fromtimestamp(h * 3600, tz=timezone.utc).replace(tzinfo=None))] = (hours[h], round((hours[h] - mean) / sd, 9))
    got = {(r.topic, r.hour): (r.changes, round(r.zscore, 9)) for r in topics.change_rate_spikes(spark, sf).collect()}
    assert got == want


def test_ddl_history(spark, sf, recs):
    want = set()
    seen = set()
    for r in recs:
        if r["topic"] != "schema-history.appdb" or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        v = bf.obj(r["value"])
        if v is None:
            continue
        want.add((r["offset"], v.get("databaseName"), v.get("schemaName"), v.get("ddl"),
                  (v.get("position") or {}).get("lsn")))
    got = {(r.offset, r.database_name, r.schema_name, r.ddl, r.lsn) for r in topics.ddl_history(spark, sf).collect()}
    assert got == want
