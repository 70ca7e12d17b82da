import random
import re

import pytest

from tidemark.llm import decontamination
from tidemark.llm.decontamination import mark_contaminated, remove_hit_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    out = {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if own := windows.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        out[doc_id] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    return out


def corpus():
    """Made-up documents and benchmark items; some items are shorter than a window."""
    rng = random.Random(6)
    some = lambda n: [rng.choice("a b c été ÉTÉ x1 the".split()) + str(rng.randrange(4)) for _ in range(n)]
    items = [(i, some(n)) for i, n in enumerate([1, 2, 5, 12, 13, 14, 20, 40, 60, 5000, 0])]
    docs = []
    for i in range(80):
        text = some(rng.randrange(0, 90))
        item = rng.choice(items)[1]
        a = rng.randrange(0, len(item) + 1)
        at = rng.randrange(0, len(text) + 1)
        text[at:at] = item[a:a + rng.randrange(0, 40)]
        docs.append((i, "".join(w.upper() + rng.choice([" ", ", ", "\n-", "\x00"]) for w in text)))
    return [*docs, (90, None), (91, ""), (92, "..!")], [*((i, " ".join(w)) for i, w in items), (50, None)]


@pytest.mark.parametrize("broadcast_pieces", [0, 2_000_000])
def test_matches_brute_force(spark, monkeypatch, broadcast_pieces):
    monkeypatch.setattr(decontamination, "BROADCAST_PIECES", broadcast_pieces)
    docs, items = corpus()
    marked = mark_contaminated(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                               spark.createDataFrame(items, "item_id long, text string")).cache()
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in marked.collect()}
    assert got == brute_force(docs, items)
    texts = dict(docs)
    for r in remove_hit_words(marked).collect():
        hit = set(r.hit_words)
        assert words(r.text) == [w for i, w in enumerate(words(texts[r.doc_id])) if i not in hit]
    marked.unpersist()


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, "one two", 5), (1, "one two", 6), (None, "three", 7)], "doc_id long, text string, items int")
    bench = spark.createDataFrame([(1, "ONE!")], "item_id long, text string")
    assert sorted(r.n_hit for r in mark_contaminated(df, bench).collect()) == [0, 1, 1]
    assert sorted(r.n_hit for r in mark_contaminated(df, bench.limit(0)).collect()) == [0, 0, 0]
    assert mark_contaminated(df.limit(0), bench).collect() == []
