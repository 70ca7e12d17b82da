import random

import pytest

from tidemark.llm import substrings
from tidemark.llm.substrings import drop_repeated_strings


def brute_force(docs, length):
    """Every string of every document, compared with all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(raw[i:i + length])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    return out


def corpus():
    """Made-up texts: shared passages, near copies, periodic texts, empty and null texts."""
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    passage = letters(400)
    docs = [(0, None), (1, ""), (2, "a" * 230), (3, "abcdefg" * 60), (4, passage), (5, "a" * 99)]
    for i in range(6, 70):
        text = letters(rng.randrange(0, 300))
        if i % 3 == 0:
            a = rng.randrange(0, 250)
            text = text[:50] + passage[a:a + rng.randrange(80, 150)] + text[50:]
        if i % 3 == 1:
            a = rng.randrange(0, 400)
            text = passage[:a] + "#" + passage[a + 1:]
        docs.append((i * 7 % 71 + 100, text))
    return [*docs, (500, docs[-1][1]), (501, "abcdefg" * 30 + passage)]


@pytest.mark.parametrize(("length", "shard"), [(100, 1_000_000), (20, 700)])
def test_matches_brute_force(spark, monkeypatch, length, shard):
    monkeypatch.setattr(substrings, "SHARD_BYTES", shard)
    docs = corpus()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in drop_repeated_strings(df, length, sketch_bits=20).collect()}
    assert got == brute_force(docs, length)


def test_many_shards_agree_with_one():
    """Merged transforms find the same intervals however the segments are dealt to shards."""
    import numpy as np

    rng = np.random.default_rng(1)
    size = rng.integers(20, 60, 40)
    data = rng.integers(97, 99, size.sum()).astype(np.uint8)
    ends = np.append(0, np.cumsum(size))

    def groups(cuts):
        shards = [substrings.transform(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a], 5)
                  for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        suffix, interval = substrings.repeated_intervals(shards, 2)
        found = {}
        for s, i in zip(suffix.tolist(), interval.tolist(), strict=True):
            found.setdefault(i, set()).add(s)
        return set(map(frozenset, found.values()))

    assert groups([0, 40]) == groups([0, 7, 8, 30, 40])


def test_odd_rows(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(60))
    df = spark.createDataFrame([(1, text, 9), (1, text, 8), (None, text, 7), (None, None, 6)],
                               "doc_id long, text string, n_bytes int")
    n = len(text)
    rows = drop_repeated_strings(df).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in rows) == [(0, 0, 0), (0, n, n), (1, n, 0), (1, n, 0)]
    assert drop_repeated_strings(df.limit(0)).collect() == []


def test_repeated_rows_side_by_side(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(60))
    df = spark.createDataFrame([(1, text), (1, text), (2, text), (2, text)], "doc_id long, text string").coalesce(1)
    rows = drop_repeated_strings(df, sketch_bits=20).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in rows) == [(1, text), (1, text), (2, ""), (2, "")]


def test_split_groups_match_brute_force(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        docs = corpus()
        df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
               for r in drop_repeated_strings(df, 100, sketch_bits=20, group_rows=3).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute_force(docs, 100)
