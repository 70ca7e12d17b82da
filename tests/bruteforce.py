"""Plain-Python readings of the stored log, written from the definitions of
each job, to check the Spark jobs against.  Records are parsed one by one
with the standard ``json`` module; nothing here shares code with the library.
"""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq

OPS = {"r", "c", "u", "d"}


def load(base: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def text(b):
    if b is None:
        return None
    try:
        return b.decode("utf-8")
    except UnicodeDecodeError:
        return None


def obj(b):
    t = text(b)
    if t is None:
        return None
    try:
        v = json.loads(t)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def change(rec):
    """(op, image, lsn, ts_ms, env) of a change record, or None."""
    v = obj(rec["value"])
    if v is None:
        return None
    env = v["payload"] if "payload" in v else v
    if not isinstance(env, dict) or env.get("op") not in OPS:
        return None
    op = env["op"]
    image = env.get("before") if op == "d" else env.get("after")
    if not isinstance(image, dict):
        image = None
    src = env.get("source") if isinstance(env.get("source"), dict) else {}
    return op, image, src.get("lsn"), src.get("ts_ms"), env


def distinct_positions(recs):
    seen, out = set(), []
    for r in recs:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def changes(recs, topic):
    """Distinct changes (topic, id, lsn) with a non-null integer id."""
    out = {}
    for r in recs:
        if r["topic"] != topic:
            continue
        c = change(r)
        if c is None or c[1] is None or not is_int(c[1].get("id")):
            continue
        op, image, lsn, ts, env = c
        key = (image["id"], lsn)
        if key not in out:
            out[key] = dict(id=image["id"], lsn=lsn, op=op, image=image, ts=ts, env=env,
                            offset=r["offset"], partition=r["partition"])
    return list(out.values())


def live(chs):
    best = {}
    for c in chs:
        if c["lsn"] is None:
            continue
        b = best.get(c["id"])
        if b is None or c["lsn"] > b["lsn"]:
            best[c["id"]] = c
    return {k: v for k, v in best.items() if v["op"] != "d"}


def decimal_b64(s):
    if s is None:
        return None
    try:
        raw = base64.b64decode(s, validate=False)
    except ValueError:
        return None
    if not raw or len(raw) > 8:
        return None
    from decimal import Decimal
    return Decimal(int.from_bytes(raw, "big", signed=True)) / 100


def by_id_sorted(chs):
    g = defaultdict(list)
    for c in chs:
        g[c["id"]].append(c)
    for v in g.values():
        v.sort(key=lambda c: c["lsn"])
    return g
