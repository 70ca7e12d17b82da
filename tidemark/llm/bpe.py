"""Byte-pair encoding and decoding with a trained vocabulary.

Every prefix of a piece of text has one encoding, so it has one last token.  The
encoder walks the prefixes: an automaton names the tokens that end at each, and
the one that may follow the last token of the prefix before it is stored.
Following the stored tokens back from the end gives the same ids as applying
the merges in order, in time that is linear in the text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import load_table

# How the vocabulary's tokenizer splits text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = 1 << 60
REMEMBERED = 150_000  # entries that a worker keeps in each of its two tables


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder(dict):
    """Token ids (as int32 bytes) by piece of text, computed when first asked for."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        spec = json.loads(definition)
        model, letters = spec["model"], byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes = [b""] * (1 + max([*model["vocab"].values(), *self.specials.values()]))
        for token, i in model["vocab"].items():
            self.token_bytes[i] = token.encode() if token in self.specials else as_bytes(token)
        for token, i in self.specials.items():
            self.token_bytes[i] = token.encode()
        self.special_pattern = regex.compile("(" + "|".join(
            map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")") if self.specials else None
        self.order: dict[tuple[int, int], int] = {}
        halves: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = model["vocab"][left], model["vocab"][right]
            whole = model["vocab"][left + right]
            if whole in halves:
                raise ValueError(f"two merges make token {whole}")
            self.order[pair], halves[whole] = rank, pair
        self.rank = {whole: self.order[pair] for whole, pair in halves.items()}
        self.halves = halves
        self.fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in model["vocab"].items():
            if token not in self.specials and self.reachable(i):
                text = as_bytes(token).decode("latin-1")
                self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()

    def edge(self, token: int, side: int, until: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge of a token while it is merged.

        Each comes with the rank of the merge that uses it up, ``until`` for the token itself.
        """
        found = [(token, until)]
        while token in self.halves:
            used = self.rank[token]
            token = self.halves[token][side]
            found.append((token, used))
        return found[::-1]

    def apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge joins two neighbours across their border before rank ``until``."""
        a, b = self.edge(left, 1, until), self.edge(right, 0, until)
        i = j = 0
        while True:
            (x, x_used), (y, y_used) = a[i], b[j]
            rank = self.order.get((x, y), NEVER)
            if rank < x_used and rank <= y_used and rank < until:
                return False
            if x_used == until and y_used == until:
                return True
            if x_used <= y_used:
                i += 1
            else:
                j += 1

    def reachable(self, token: int) -> bool:
        """Whether merging a token's own text in order gives the token."""
        if token not in self.halves:
            return True
        left, right = self.halves[token]
        return self.apart(left, right, self.rank[token]) and self.reachable(left) and self.reachable(right)

    def __missing__(self, piece: str) -> bytes:
        text = piece.encode().decode("latin-1")
        last: list[int] = [-1] * (len(text) + 1)
        back = [0] * (len(text) + 1)
        for end, (size, token) in self.automaton.iter(text):
            start = end + 1 - size
            if last[end + 1] >= 0:
                continue
            if start:
                pair = last[start], token
                fits = self.fits.get(pair)
                if fits is None:
                    if len(self.fits) >= REMEMBERED:
                        self.fits.clear()
                    fits = self.fits[pair] = self.apart(*pair)
                if not fits:
                    continue
            last[end + 1], back[end + 1] = token, start
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = back[at]
        found = np.array(ids[::-1], "<i4").tobytes()
        if len(piece) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens written in it become their ids."""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        out = []
        for part in parts:
            if part in self.specials:
                out.append(np.array([self.specials[part]], "<i4").tobytes())
            else:
                out += map(self.__getitem__, PIECES.findall(part))
        return np.frombuffer(b"".join(out), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; broken characters become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, ids, decoded) of every document: its token ids and the text they decode to.

    ``tokenizer_file`` is a byte-level BPE definition in the JSON format of the
    tokenizers library, read once on the driver.  A null text counts as empty
    and has no ids.  Other columns are left out; repeated rows stay.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [bpe.encode(text or "") for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.record_batch([
                    part.column(0), pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(ids)),
                    pa.array([bpe.decode(x) for x in ids], pa.string())], names=["id", "ids", "decoded"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def encoding_report(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document: the number of its tokens and digests of the ids and of the decoded text."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = load_table(spark, base_dir, "documents")
    return encode_texts(docs, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
