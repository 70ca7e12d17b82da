import random

import pyarrow as pa

from tidemark.llm.passages import bounded_groups, drop_repeated_passages


def brute_force(docs, length):
    """Every window of every document, compared with all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id] = (len(words), len(gone), kept.decode())
    return out


def corpus():
    """Made-up texts: shared passages, periodic text, odd spacing, empty and null texts."""
    rng = random.Random(5)
    word = lambda: rng.choice("one two three four five six é ü naïve x".split()) + str(rng.randrange(30))
    passage = [word() for _ in range(45)]
    docs = [(0, None), (1, ""), (2, " \t\n "), (3, "a " * 50), (4, "a b " * 30), (5, " ".join(passage))]
    for i in range(6, 60):
        words = [word() for _ in range(rng.randrange(0, 60))]
        if i % 3:
            a = rng.randrange(0, 25)
            words[5:5] = passage[a:a + rng.randrange(15, 45)]
        docs.append((i * 7 % 61 + 100, rng.choice([" ", "\n", "\x0b ", "  "]).join(words)))
    docs.append((500, docs[-1][1]))
    return docs


def test_matches_brute_force(spark):
    docs = corpus()
    expected = brute_force(docs, 20)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    for bits in (17, 24):  # a crowded sketch lets more suspects through, with the same result
        got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(df, 20, sketch_bits=bits).collect()}
        assert got == expected
    assert sum(r[1] for r in expected.values()) > 300


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(1, text, 9), (1, text, 8), (None, text, 7), (None, None, 6)],
                               "doc_id long, text string, n_words int")
    rows = drop_repeated_passages(df, 20).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in rows) == [(0, 0, 0), (0, 30, 30), (1, 30, 0), (1, 30, 0)]
    assert drop_repeated_passages(df.limit(0), 20).collect() == []


def test_repeated_rows_side_by_side(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(1, text), (1, text), (2, text), (2, text)], "doc_id long, text string").coalesce(1)
    rows = drop_repeated_passages(df, 20, sketch_bits=20).collect()
    assert sorted((r.doc_id, r.n_removed, r.text) for r in rows) == [(1, 0, text), (1, 0, text), (2, 30, ""), (2, 30, "")]


def test_groups_are_bounded():
    keys = [1, 1, 2] + [3] * 50 + [4, 5, 5]
    batches = [pa.record_batch([pa.array(keys[i:i + 4])], names=["key"]) for i in range(0, len(keys), 4)]
    groups = [(t.column(0).to_pylist(), whole) for t, whole in bounded_groups(batches, 8)]
    assert [k for group, _ in groups for k in group] == keys
    assert max(len(group) for group, _ in groups) <= 12
    assert {k for group, whole in groups if whole for k in group} == {1, 2, 4, 5}
    assert {k for group, whole in groups if not whole for k in group} == {3}


def test_split_groups_match_brute_force(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        docs = corpus()
        df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
        got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(df, 20, sketch_bits=17, group_rows=3).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute_force(docs, 20)
