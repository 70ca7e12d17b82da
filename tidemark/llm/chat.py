"""Chat formatting of conversations for training, with DataFrame functions only.

A conversation becomes one text with its turns between control strings, and a
loss mask that marks what a model learns to write.  Control strings that stand
inside a turn are escaped, so the text can be read back exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"
BLOCK = 1000


@dataclass(frozen=True)
class Template:
    """Control strings of a chat format: ``start`` role ``sep`` text (``sep`` text)* ``end``.

    ``reserved`` names further strings a tokenizer treats as control tokens;
    they are escaped in texts too.  The first character of a control string
    must stand nowhere else in any of them, so that two never overlap.
    """

    start: str = "<|im_start|>"
    sep: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        controls = (self.start, self.sep, self.end, *self.reserved)
        firsts = {c[:1] for c in controls}
        if "" in firsts or any(f in c[1:] for f in firsts for c in controls) or any(ESCAPE in c for c in controls):
            raise ValueError("a control string is empty, holds the escape character, or may overlap another one")

    def _places(self) -> list[tuple[str, str]]:
        """For each first character, patterns for what is before and behind the place of an escape."""
        rest = defaultdict(list)
        for control in (self.start, self.sep, self.end, *self.reserved):
            rest[control[0]].append(re.escape(control[1:]))
        return [(f"(?<={re.escape(first)})", rf"(?=\\*+(?:{'|'.join(ends)}))") for first, ends in rest.items()]

    def escape(self, text: Column) -> Column:
        """Break every control string in a text with an escape behind its first character.

        A string that is already broken gets one more escape, so :meth:`unescape` restores any text.
        """
        return F.regexp_replace(text, "|".join(before + behind for before, behind in self._places()), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, "|".join(rf"{before}\\{behind}" for before, behind in self._places()), "")


def collect_turns(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of (role, text) in turn order.

    Null turns come first; equal turn numbers are ordered by role and text,
    and repeated rows stay.  A null role or text is empty.  Rows with a null id
    form one conversation.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.groupBy(F.col(conv_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns")) \
        .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def running_total(values: Column) -> Column:
    """For each number of an array the sum of those before it.

    Totals are formed in blocks and then over blocks, as appending to one long array copies it each time.
    """
    def totals(numbers: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("before"))
        return F.aggregate(numbers, start, lambda a, n: F.struct(
            (a["sum"] + n).alias("sum"), F.concat(a["before"], F.array(a["sum"])).alias("before")))

    starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda s: totals(F.slice(values, s, BLOCK)))
    return F.transform(F.array(blocks), lambda b: F.flatten(F.zip_with(
        b["before"], totals(b["sum"])["before"], lambda inner, outer: F.transform(inner, lambda x: x + outer))))[0]


def format_chat(conversations: DataFrame, template: Template = Template(), learned: tuple[str, ...] = ("assistant",),
                turns_col: str = "turns") -> DataFrame:
    """Add ``formatted``, the text of each conversation, and ``loss_spans``, its loss mask.

    ``conversations`` has one row each, with an array of (role, text) as from
    :func:`collect_turns`.  Neighbouring turns of one role become one block
    whose texts stay apart.  ``loss_spans`` lists (start, chars) of every text
    whose role is ``learned``, in code points from 0.  A conversation without
    turns, or with null for them, gives an empty text.  Columns of these names
    are replaced, others stay.
    """
    turns = F.transform(turns_col, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), template.escape(F.coalesce(t["text"], F.lit(""))).alias("text")))
    none = F.array().cast("array<struct<role:string,text:string>>")
    rows = conversations.drop("formatted", "loss_spans").withColumn("__turns", F.coalesce(turns, none))
    size = F.size("__turns")
    index = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    role = lambda i: F.try_element_at("__turns", i)["role"]
    rows = rows.withColumn("__first", F.filter(index, lambda i: (i == 1) | (role(F.greatest(i - 1, F.lit(1))) != role(i))))
    # Each block is a slice of turns from one change of role to the next.
    until = F.concat(F.slice("__first", 2, F.greatest(F.size("__first"), F.lit(1))), F.array(size + 1))
    rows = rows.withColumn("__blocks", F.zip_with("__first", F.when(size > 0, until).otherwise(F.array().cast("array<int>")), lambda a, b: F.slice("__turns", a, b - a)))
    head = lambda block: F.concat(F.lit(template.start), template.escape(block[0]["role"]), F.lit(template.sep))
    rows = rows.withColumn("formatted", F.array_join(F.transform("__blocks", lambda b: F.concat(
        head(b), F.array_join(F.transform(b, lambda t: t["text"]), template.sep), F.lit(template.end))), ""))
    # Every text as (chars before it since the last one, its chars, whether it is learned).
    pieces = F.flatten(F.transform("__blocks", lambda b, k: F.transform(b, lambda t, i: F.struct(
        F.when(i > 0, len(template.sep)).otherwise(F.length(head(b)) + F.when(k > 0, len(template.end)).otherwise(0)).alias("gap"),
        F.length(t["text"]).alias("chars"), t["role"].isin(*learned).alias("learned")))))
    rows = rows.withColumn("__pieces", pieces)
    before = running_total(F.transform("__pieces", lambda p: (p["gap"] + p["chars"]).cast("long")))
    spans = F.zip_with("__pieces", before, lambda p, s: F.struct(
        (s + p["gap"]).alias("start"), p["chars"].cast("long").alias("chars"), p["learned"].alias("learned")))
    learned_only = F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"], s["chars"]))
    return rows.withColumn("loss_spans", learned_only).drop("__turns", "__first", "__blocks", "__pieces")


def read_chat(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted text as an array of (role, text), exactly as they were before."""
    quote = lambda control: re.escape(control)
    blocks = F.filter(F.split(formatted, quote(template.end)), lambda b: b != "")
    parts = F.transform(blocks, lambda b: F.split(F.substr(b, F.lit(len(template.start) + 1)), quote(template.sep)))
    return F.flatten(F.transform(parts, lambda p: F.transform(F.slice(p, 2, F.size(p)), lambda t: F.struct(
        template.unescape(p[0]).alias("role"), template.unescape(t).alias("text")))))


def learned_texts(formatted: Column, spans: Column, template: Template = Template()) -> Column:
    """The texts under the loss mask, in order and unescaped."""
    return F.transform(spans, lambda s: template.unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["chars"].cast("int"))))


def chat_report(rows: DataFrame) -> DataFrame:
    """Format the conversations in ``rows`` (conv_id, turn, role, text) and read them back.

    Per conversation: turns and a digest of them, characters and digest of the
    learned texts, and the length of the formatted text.
    """
    done = format_chat(collect_turns(rows)).select("conv_id", "formatted", "loss_spans")
    back = done.withColumns({"turns": read_chat(F.col("formatted")),
                             "learned": F.array_join(learned_texts(F.col("formatted"), F.col("loss_spans")), "")})
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
