"""Chat formatting against a plain reading of the turns."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm.chat import Template, chat_report, collect_turns, format_chat, learned_texts, read_chat, running_total

# Made-up turns that hold control strings, broken ones and escapes.
HARD = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\|im_end|><|im_sep|>", "<", "\\", "<<|im_start|>", "", "a\n<|im_start|>user<|im_sep|>x",
        "é\U0001F600 [\\INST]", "[/INST", "<|im_", "$1\\1"]
ROWS = [(1, i, "assistant" if i % 3 else "user", t) for i, t in enumerate(HARD)] + [
    (2, 0, "<|im_sep|>\nodd", "x"), (2, 1, "user", "b"), (2, 1, "user", "a"), (2, 1, "user", "a"), (2, None, "assistant", "first"),
    (3, 0, None, None), (None, 5, "assistant", "no id")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected():
    out = {}
    for conv in {r[0] for r in ROWS}:
        turns = [(r or "", t or "") for _, _, r, t in sorted((x for x in ROWS if x[0] == conv), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or ""))]
        learned = "".join(t for r, t in turns if r == "assistant")
        out[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned))
    return out


def test_turns_and_mask_are_read_back(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: tuple(r)[1:5] for r in chat_report(rows.withColumn("turns", F.lit(1)).repartition(3)).collect()}
    assert got == expected()
    assert chat_report(rows.limit(0)).collect() == []


def test_neighbours_of_one_role_share_a_block(spark):
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate([("user", "a"), ("user", "b"), ("assistant", "c<s>"), ("assistant", "d")])],
                                 "conv_id long, turn int, role string, text string")
    row = format_chat(collect_turns(rows)).first()
    assert row.formatted == ("<|im_start|>user<|im_sep|>a<|im_sep|>b<|im_end|>"
                             "<|im_start|>assistant<|im_sep|>c<\\s><|im_sep|>d<|im_end|>")
    assert [row.formatted[s.start:s.start + s.chars] for s in row.loss_spans] == ["c<\\s>", "d"]


def test_conversations_without_turns(spark):
    df = spark.createDataFrame([(1, None), (2, []), (3, [(None, None)])], "conv_id long, turns array<struct<role string, text string>>")
    got = format_chat(df).select("conv_id", "formatted", "loss_spans", read_chat(F.col("formatted")).alias("back"),
                                 learned_texts(F.col("formatted"), F.col("loss_spans")).alias("learned")).orderBy("conv_id").collect()
    assert [(r.formatted, len(r.loss_spans), len(r.back), r.learned) for r in got] == [
        ("", 0, 0, []), ("", 0, 0, []), ("<|im_start|><|im_sep|><|im_end|>", 0, 1, [])]


def test_long_conversation(spark):
    got = spark.range(1).select(running_total(F.sequence(F.lit(1), F.lit(4321)).cast("array<bigint>")).alias("t")).first().t
    assert got == [i * (i + 1) // 2 for i in range(4321)]


def test_overlapping_control_strings_are_refused():
    with pytest.raises(ValueError):
        Template(start="<<SYS>>")
