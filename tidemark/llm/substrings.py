"""Removal of byte strings that an earlier document already holds.

Texts that may repeat are cut into segments that meet by a signature piece, so
equal strings always meet.  Each shard of segments gets a Burrows-Wheeler
transform over blocks of half a string.  Shards are merged by refining their
interleave, one block further in each round, without sorting all suffixes again;
after two rounds the intervals that still share a prefix are the repeated
strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import (
    byte_symbols,
    mix,
    prefix_sums,
    signature_pieces,
    signature_runs,
    span_hash,
    spans_where,
    text_slices,
    window_hash,
)
from tidemark.llm.passages import (
    FOUND,
    binary_parts,
    bounded_groups,
    cells_for,
    later_windows,
    locally_later,
    merged_spans,
    settle,
    settled,
    span_code,
)
from tidemark.llm.rows import attach, with_keys
from tidemark.llm.sketch import repeated, repeated_cells
from tidemark.sources.tables import load_table

SEGMENTS = "signature long, __doc long, __text_hash long, start long, stop long, segment binary"
SHARD_BYTES = 150_000


class Transform(NamedTuple):
    """A shard's suffixes in sorted order and the block before each (0: none).

    ``ends`` counts the empty suffixes, which come first.
    """

    suffixes: np.ndarray
    before: np.ndarray
    ends: int


def transform(data: np.ndarray, offsets: np.ndarray, block: int) -> Transform:
    """Burrows-Wheeler transform of segments, read as strings of ``block``-byte symbols.

    Every byte of a segment starts a suffix, and its successor is ``block``
    bytes further; a segment of n bytes has n + 1 suffixes, numbered on from
    those of the segment before it.
    """
    size = np.diff(offsets)
    segment = np.repeat(np.arange(len(size)), size + 1)
    at = np.arange(len(segment)) - segment
    left = offsets[segment + 1] - at
    symbol = np.zeros(len(segment), np.uint64)
    whole = left >= block
    symbol[whole] = window_hash(prefix_sums(byte_symbols(0)[data], 0), block, 0)[at[whole]]
    rank = np.unique(symbol, return_inverse=True)[1]
    step, classes = block, 0
    while step <= size.max() and rank.max() + 1 > classes:
        classes = rank.max() + 1
        more = np.flatnonzero(left >= step)
        after = np.zeros(len(rank), np.int64)
        after[more] = rank[more + step]
        rank = np.unique(rank * classes + after, return_inverse=True)[1]
        step *= 2
    suffixes = np.argsort(rank, kind="stable")
    has_before = (at - offsets[segment] >= block)[suffixes]
    before = np.where(has_before, symbol[suffixes - np.where(has_before, block, 0)], np.uint64(0))
    return Transform(suffixes, before, int((~whole).sum()))


def repeated_intervals(shards: list[Transform], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms; (suffix, interval) in an order sorted by the first ``rounds`` blocks.

    Each round reads the shards' blocks through the interleave found so far
    and deals them out by block, which sorts one block deeper.  Suffixes share
    an interval while their common prefix reaches the round's depth.  Suffix
    numbers run on from shard to shard.
    """
    sizes = [len(s.suffixes) for s in shards]
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), sizes)
    interval = np.zeros(len(source), np.int64)
    ends = np.repeat(np.arange(len(shards), dtype=np.uint16), [s.ends for s in shards])
    for _ in range(rounds):
        before = np.empty(len(source), np.uint64)
        before[np.argsort(source, kind="stable")] = np.concatenate([s.before for s in shards])
        inner = np.flatnonzero(before)
        dealt = inner[np.argsort(before[inner], kind="stable")]
        changed = np.append(True, (before[dealt[1:]] != before[dealt[:-1]]) | (interval[dealt[1:]] != interval[dealt[:-1]]))
        source = np.concatenate([ends, source[dealt]])
        interval = np.concatenate([np.zeros(len(ends), np.int64), np.cumsum(changed[:len(dealt)])])
    suffix = np.empty(len(source), np.int64)
    base = np.cumsum([0, *sizes[:-1]])
    suffix[np.argsort(source, kind="stable")] = np.concatenate([s.suffixes + b for s, b in zip(shards, base, strict=True)])
    return suffix, interval


def _later_strings(table: pa.Table, length: int, gram: int) -> pa.RecordBatch:
    """Spans of one table's segments that repeat an earlier string."""
    signature, doc, text, start, stop = (table.column(i).to_numpy() for i in range(5))
    offsets, data = binary_parts(table.column(5))
    size = np.diff(offsets)
    gone = [size == 0]
    found = [(start[gone[0]], stop[gone[0]], np.flatnonzero(gone[0]))]  # repeats in their own slice
    sums = prefix_sums(byte_symbols(1)[data], 1)
    content = span_hash(sums, offsets[:-1], offsets[1:], 1) ^ mix(size.astype(np.uint64))
    own = np.flatnonzero(size)
    # The same segment of several documents is one string of the collection.
    order = own[np.lexsort((content[own], signature[own]))]
    same = np.append(False, (content[order[1:]] == content[order[:-1]]) & (signature[order[1:]] == signature[order[:-1]]))[:len(order)]
    first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    other = same & ((doc[order] != doc[first]) | (text[order] != text[first]) | (start[order] != start[first]))
    found.append((start[order[other]], stop[order[other]], order[other]))
    distinct = np.sort(order[~same])
    # A string alone with its signature, which it holds once, has no repeat.
    pieces = np.flatnonzero(window_hash(prefix_sums(byte_symbols(0)[data], 0), gram, 0).view(np.int64)
                            == np.repeat(signature, size)[:max(0, len(data) - gram + 1)])
    times = np.searchsorted(pieces, offsets[1:] - gram, "right") - np.searchsorted(pieces, offsets[:-1])
    _, group, many = np.unique(signature[distinct], return_inverse=True, return_counts=True)
    kept = distinct[(many[group] > 1) | (times[distinct] > 1)]
    if len(kept):
        ends = np.cumsum(np.append(0, size[kept]))
        joined = data[np.repeat(offsets[kept] - ends[:-1], size[kept]) + np.arange(ends[-1])]
        cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], SHARD_BYTES)), len(kept)))
        cuts[0] = 0
        shards = [transform(joined[ends[a]:ends[b]], ends[a:b + 1] - ends[a], length // 2)
                  for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        suffix, interval = repeated_intervals(shards, 2)
        owner = np.repeat(np.arange(len(kept)), size[kept] + 1)
        at = np.arange(len(owner)) - owner - ends[owner]
        whole = (size[kept][owner] - at >= length)[suffix]
        suffix, interval = suffix[whole], interval[whole]
        opens = np.flatnonzero(np.append(True, interval[1:] != interval[:-1]))
        earliest = np.repeat(np.minimum.reduceat(suffix, opens), np.diff(np.append(opens, len(suffix))))
        a, b = kept[owner[suffix]], kept[owner[earliest]]
        later = np.zeros(len(owner), bool)
        later[suffix] = (doc[a] != doc[b]) | (text[a] != text[b]) | (start[a] + at[suffix] != start[b] + at[earliest])
        begin, end, string = spans_where(later, np.append(0, np.cumsum(size[kept] + 1)))
        found.append((start[kept[string]] + at[begin], start[kept[string]] + at[end - 1] + length, kept[string]))
        # What the first owner of a string loses, its other owners lose as a whole already.
    begin, end, row = (np.concatenate(x) for x in zip(*found, strict=True))
    return settled(doc[row], text[row], span_code(begin, end))


def _with_windows(table: pa.Table, length: int) -> pa.Table:
    """Segments replaced by the hashes of their strings of ``length`` bytes."""
    offsets, data = binary_parts(table.column(5))
    count = np.maximum(0, np.diff(offsets) - length + 1)
    ends = np.cumsum(np.append(0, count))
    at = np.repeat(offsets[:-1] - ends[:-1], count) + np.arange(ends[-1])
    hashes = window_hash(prefix_sums(byte_symbols(1)[data], 1), length, 1)[at]
    windows = pa.Array.from_buffers(pa.large_binary(), len(count), [None, pa.py_buffer(ends * 8), pa.py_buffer(hashes)])
    return table.set_column(5, "windows", windows)


def repeated_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                     text_col: str = "text", sketch_bits: int = 29, group_rows: int = 5_000) -> DataFrame:
    """Byte spans that repeat an earlier string of ``length`` bytes: (__doc, __text_hash, span)."""
    if length % 2:
        raise ValueError("length must be even")
    gram = max(1, length * 2 // 5)
    keyed = with_keys(docs.select(id_col, text_col), id_col, text_col) \
        .select("__doc", "__text_hash", F.col(text_col).alias("text"))

    def cells_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, offsets, data in text_slices(batch.column(0)):
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            yield from cells_for(signature_pieces(byte_symbols(0)[data], row, length, gram), sketch_bits)

    table = repeated_cells(keyed.select("text"), cells_of, sketch_bits)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_, hashes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row0, offsets, data in text_slices(batch.column(2)):
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                start, size, signature = signature_runs(byte_symbols(0)[data], row, length, gram)
                a, b = cells_for(signature, sketch_bits)
                keep = repeated(table.value, a) & repeated(table.value, b)
                if not keep.any():
                    continue
                start, size, signature = start[keep], size[keep] + length - 1, signature[keep]
                doc, text = docs_[row0 + row[start]], hashes[row0 + row[start]]
                content = span_hash(prefix_sums(byte_symbols(1)[data], 1), start, start + size, 1) ^ mix(size.astype(np.uint64))
                at = start - offsets[row[start]]
                sent = np.where(locally_later((doc, text, at), content), 0, size)
                ends = np.cumsum(np.append(0, sent))
                index = np.repeat(start - ends[:-1], sent) + np.arange(ends[-1])
                yield pa.record_batch([
                    signature.view(np.int64), doc, text, at, at + size,
                    pa.Array.from_buffers(pa.binary(), len(sent), [
                        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[index])])],
                    names=["signature", "__doc", "__text_hash", "start", "stop", "segment"])

    segments = keyed.mapInArrow(suspects, SEGMENTS)
    ordered = segments.repartition("signature").sortWithinPartitions("signature", "__doc", "__text_hash", "start")

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, whole in bounded_groups(batches, group_rows):
            yield _later_strings(group, length, gram) if whole else later_windows(_with_windows(group, length), length, whole)

    return settle(ordered.mapInArrow(later, FOUND))


def drop_repeated_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                          text_col: str = "text", sketch_bits: int = 29, group_rows: int = 5_000) -> DataFrame:
    """Documents with every byte removed that an earlier equal string covers.

    A string is ``length`` consecutive UTF-8 bytes of one document; one that
    also starts earlier (a smaller id, or an earlier start in the same
    document) loses its bytes.  Strings are judged on the input.  Adds
    ``kept`` (the remaining bytes, which may cut a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs); these replace columns
    of the same name, all other columns stay.  A null text counts as empty.
    Rows that repeat an id and text are one document with the same result.
    """
    base = with_keys(docs.drop("kept", "n_bytes", "n_removed", "n_spans"), id_col, text_col)

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, codes in zip(texts, found, strict=True):
            raw = text.encode() if text else b""
            spans = merged_spans(codes) if codes is not None else []
            edges = [0, *(x for span in spans for x in span), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append((kept, len(raw), len(raw) - len(kept), len(spans)))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    spans = repeated_strings(docs, length, id_col, text_col, sketch_bits, group_rows)
    return attach(base, spans.withColumnRenamed("span", "__span"), "__span").withColumn("__cut", cut(text_col, "__span")) \
        .select("*", "__cut.*").drop("__cut", "__span")


def substring_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its bytes, how many repeat an earlier 100-byte string, digest of the rest."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_repeated_strings(docs, length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
