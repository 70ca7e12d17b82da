import os
import random

import pytest
from tokenizers import Tokenizer

from tidemark.llm.bpe import Encoder, encode_texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    """Made-up texts: runs of letters and spaces, many scripts, control and broken-up special tokens."""
    rng = random.Random(4)
    alphabets = ["ab", "the ing", " \n\t", "éüß漢字🙂", "0123 'sdtrevml", "\x1c\x1f\x85  ​　x",
                 "aaaaaaaab", "Ünthes ation ", "!?.,-_()"]
    made = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randrange(0, 80))) for _ in range(1500)]
    made += ["".join(rng.choice(a) for _ in range(60)) for a in alphabets for _ in range(40)]
    return [*made, "", "a" * 5000, "x<|endoftext|>y <|endoftext|><|endof", "don't we'll", " " * 300 + "z", "\x00\x01"]


def test_same_ids_as_the_library(path):
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        ours = Encoder(f.read())
    for text in texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids, text
        assert ours.decode(ours.encode(text)) == library.decode(ids, skip_special_tokens=False) == text


def test_encode_texts_odd_rows(spark, path):
    df = spark.createDataFrame([(1, "a b", 2), (1, "a b", 3), (None, None, 4), (2, "", 5)], "doc_id long, text string, ids int")
    rows = sorted((r.doc_id or 0, r.ids, r.decoded) for r in encode_texts(df, path).collect())
    assert rows == [(0, [], ""), (1, [64, 275], "a b"), (1, [64, 275], "a b"), (2, [], "")]
    assert encode_texts(df.limit(0), path).collect() == []
