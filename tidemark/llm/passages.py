"""Removal of word passages that an earlier document already holds.

A count-min sketch of signature pieces overestimates how often each window of
words occurs.  A second pass sends only windows estimated to repeat to an exact
grouping, which finds each window's first occurrence; all later ones go.
"""

from __future__ import annotations

from collections.abc import Iterator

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
    word_spans,
)
from tidemark.llm.rows import attach, with_keys
from tidemark.llm.sketch import repeated, repeated_cells
from tidemark.sources.tables import load_table

RUNS = "signature long, __doc long, __text_hash long, start long, stop long, windows binary"
SPANS = "__doc long, __text_hash long, span long"
FOUND = "open boolean, signature long, window long, __doc long, __text_hash long, span long"
GROUP_BYTES = 8_000_000


def cells_for(signature: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A key's cell in each of the sketch's two rows, which share 2**bits cells."""
    shift = np.uint64(65 - bits)
    return ((signature >> shift).astype(np.int64),
            (mix(signature + np.uint64(1)) >> shift).astype(np.int64) + (1 << (bits - 1)))


def span_code(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A span as one integer: its start and its length in 32 bits each."""
    return (start.astype(np.int64) << 32) | (stop - start).astype(np.int64)


def merged_spans(codes: np.ndarray) -> list[tuple[int, int]]:
    """Sorted, disjoint, non-touching (start, stop) spans that cover the coded ones."""
    codes = np.sort(np.asarray(codes, np.int64))
    start, stop = codes >> 32, np.maximum.accumulate((codes >> 32) + (codes & 0xFFFFFFFF))
    fresh = np.append(True, start[1:] > stop[:-1])
    return list(zip(start[fresh].tolist(), stop[np.append(fresh[1:], True)].tolist(), strict=True))


def locally_later(order: tuple[np.ndarray, ...], content: np.ndarray) -> np.ndarray:
    """Whether the same content stands at an earlier place in this slice.

    ``order`` holds the columns that name an item's place, most significant
    first.  Rows of a document that is stored more than once share their
    places, so none of them is later than another.
    """
    ranked = np.lexsort((*order[::-1], content))
    fresh = np.append(True, content[ranked[1:]] != content[ranked[:-1]])
    first = ranked[np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))]
    later = np.zeros(len(content), bool)
    later[ranked] = np.any([column[ranked] != column[first] for column in order], axis=0)
    return later


def _words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, row = word_spans(data, offsets)
    return span_hash(prefix_sums(byte_symbols(0)[data], 0), start, end, 0), row


def repeated_passages(docs: DataFrame, length: int = 20, id_col: str = "doc_id",
                      text_col: str = "text", sketch_bits: int = 29, group_rows: int = 20_000) -> DataFrame:
    """Spans of words that repeat an earlier passage: (__doc, __text_hash, span).

    A passage is a window of ``length`` words of one document; "earlier" is a
    smaller id, or an earlier start in the same document.
    """
    gram = max(1, length * 2 // 5)
    keyed = with_keys(docs.select(id_col, text_col), id_col, text_col) \
        .select("__doc", "__text_hash", F.col(text_col).alias("text"))

    def cells_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, offsets, data in text_slices(batch.column(0)):
            yield from cells_for(signature_pieces(*_words(offsets, data), length, gram), sketch_bits)

    table = repeated_cells(keyed.select("text"), cells_of, sketch_bits)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_, hashes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row0, offsets, data in text_slices(batch.column(2)):
                words, row = _words(offsets, data)
                start, size, signature = signature_runs(words, row, length, gram)
                a, b = cells_for(signature, sketch_bits)
                keep = repeated(table.value, a) & repeated(table.value, b)
                if not keep.any():
                    continue
                start, size, signature = start[keep], size[keep], signature[keep]
                sums = prefix_sums(words, 1)
                doc, text = docs_[row0 + row[start]], hashes[row0 + row[start]]
                content = span_hash(sums, start, start + size + length - 1, 1) ^ mix(size.astype(np.uint64))
                at = start - np.searchsorted(row, row[start])
                later = locally_later((doc, text, at), content)
                windows = window_hash(sums, length, 1)
                sent = np.where(later, 0, size)
                ends = np.cumsum(np.append(0, sent))
                index = np.repeat(start - ends[:-1], sent) + np.arange(ends[-1])
                yield pa.record_batch([
                    signature.view(np.int64), doc, text, at, at + size + length - 1,
                    pa.Array.from_buffers(pa.binary(), len(sent), [
                        None, pa.py_buffer((ends * 8).astype(np.int32)), pa.py_buffer(windows[index])])],
                    names=["signature", "__doc", "__text_hash", "start", "stop", "windows"])

    runs = keyed.mapInArrow(suspects, RUNS)
    ordered = runs.repartition("signature").sortWithinPartitions("signature", "__doc", "__text_hash", "start")

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table_, whole in bounded_groups(batches, group_rows):
            yield later_windows(table_, length, whole)

    return settle(ordered.mapInArrow(later, FOUND))


def bounded_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[pa.Table, bool]]:
    """Join sorted batches into tables of about ``rows`` rows or GROUP_BYTES.

    Yields (table, whether it holds all rows of its first column's values).  A
    value with more rows than that is dealt to several tables of its own.
    """
    held: list[pa.RecordBatch] = []
    split = None  # the value whose first rows have gone out already

    def full(parts: list[pa.RecordBatch]) -> bool:
        return sum(map(len, parts)) >= rows or sum(p.nbytes for p in parts) >= GROUP_BYTES

    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if not full(held):
            continue
        table = pa.Table.from_batches(held)
        key = table.column(0).to_numpy()
        head = 0 if split is None else int(np.searchsorted(key, split, "right"))
        if head:
            yield table.slice(0, head), False
        cut = max(head, int(np.searchsorted(key, key[-1])))
        if cut > head:
            yield table.slice(head, cut - head), True
        held = table.slice(cut).to_batches()
        if full(held):
            yield table.slice(cut), False
            held, split = [], key[-1]
    if held:
        table = pa.Table.from_batches(held)
        head = 0 if split is None else int(np.searchsorted(table.column(0).to_numpy(), split, "right"))
        if head:
            yield table.slice(0, head), False
        if head < len(table):
            yield table.slice(head), True


def settled(doc: np.ndarray, text: np.ndarray, span: np.ndarray) -> pa.RecordBatch:
    """Spans that are known to repeat an earlier one."""
    return pa.record_batch([pa.array(np.zeros(len(doc), bool)), doc, span, doc, text, span],
                           names=["open", "signature", "window", "__doc", "__text_hash", "span"])


def settle(found: DataFrame) -> DataFrame:
    """Spans that repeat an earlier one, of settled ones and of windows that are still open.

    An open window is the first of its table; only the first of all tables stays.
    """
    ordered = found.repartition("signature", "window") \
        .sortWithinPartitions("open", "signature", "window", "__doc", "__text_hash", "span")

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the first row of the last window
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([*held, batch]).combine_chunks()
            is_open, signature, window, doc, text, span = (c.to_numpy() for c in table.columns)
            fresh = np.append(True, (is_open[1:] != is_open[:-1]) | (signature[1:] != signature[:-1]) | (window[1:] != window[:-1]))
            first = np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))
            gone = ~is_open | (doc != doc[first]) | (text != text[first]) | (span != span[first])
            gone[:len(held)] = False
            yield pa.record_batch([doc[gone], text[gone], span[gone]], names=["__doc", "__text_hash", "span"])
            held = table.slice(int(first[-1]), 1).to_batches()

    return ordered.mapInArrow(later, SPANS)


def binary_parts(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a binary column."""
    array = pa.concat_arrays([c.cast(pa.large_binary()) for c in column.chunks])
    buffers = array.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.empty(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def later_windows(table: pa.Table, length: int, whole: bool) -> pa.RecordBatch:
    """Spans of windows that stand earlier in the table; if it isn't whole, also its first windows, as open ones."""
    signature, doc, text, start, stop = (table.column(i).to_numpy() for i in range(5))
    offsets, data = binary_parts(table.column(5))
    windows, size = data.view(np.uint64), np.diff(offsets) // 8
    run = np.repeat(np.arange(len(size)), size)
    at = start[run] + np.arange(len(run)) - np.repeat(offsets[:-1] // 8, size)
    order = np.lexsort((windows, signature[run]))  # stable: rows of one window stay in document order
    same = (windows[order[1:]] == windows[order[:-1]]) & (signature[run[order[1:]]] == signature[run[order[:-1]]])
    first = order[np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(order)), 0))]
    is_first = (doc[run[order]] == doc[run[first]]) & (text[run[order]] == text[run[first]]) & (at[order] == at[first])
    gone = np.zeros(len(run), bool)
    gone[order] = ~is_first
    begin, end, owner = spans_where(gone, np.append(0, np.cumsum(size)))
    known = np.flatnonzero(size == 0)  # repeats of a passage in their own slice
    owner = np.append(owner, known)
    first_word = np.append(at[begin], start[known])
    last_word = np.append(at[end - 1] + length, stop[known])
    known_spans = settled(doc[owner], text[owner], span_code(first_word, last_word))
    if whole:
        return known_spans
    left = np.flatnonzero(~gone)
    own = run[left]
    first_windows = pa.record_batch([
        pa.array(np.ones(len(left), bool)), signature[own], windows[left].view(np.int64), doc[own], text[own],
        span_code(at[left], at[left] + length)], names=known_spans.schema.names)
    return pa.concat_batches([known_spans, first_windows])


def drop_repeated_passages(docs: DataFrame, length: int = 20, id_col: str = "doc_id",
                           text_col: str = "text", sketch_bits: int = 29, group_rows: int = 20_000) -> DataFrame:
    """Documents without the passages that an earlier document already holds.

    Every word covered by a window of ``length`` words whose sequence also
    starts earlier is removed; windows are judged on the input.  The text
    becomes the kept words joined by one space.  Adds ``n_words`` and
    ``n_removed``; these replace columns of the same name, other columns stay.
    A null or empty text has no words and becomes empty.  Rows that repeat an
    id and text are one document and get the same result.
    """
    spans = repeated_passages(docs, length, id_col, text_col, sketch_bits, group_rows)
    base = with_keys(docs.drop("n_words", "n_removed"), id_col, text_col)

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, codes in zip(texts, found, strict=True):
            words = text.encode().split() if text else []
            kept, at = [], 0
            for start, stop in merged_spans(codes) if codes is not None else ():
                kept += words[at:start]
                at = stop
            kept += words[at:]
            out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    return attach(base, spans.withColumnRenamed("span", "__span"), "__span").withColumn("__cut", cut(text_col, "__span")).withColumns({
        text_col: F.col("__cut.text"), "n_words": F.col("__cut.n_words"),
        "n_removed": F.col("__cut.n_removed")}).drop("__cut", "__span")


def passage_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier 20-word passage, digest of the rest."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs, length=20).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
