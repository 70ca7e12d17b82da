"""Removal of boilerplate lines that many documents share.

Two Bloom filters, for keys seen once and keys seen again, are filled in one
pass.  Only lines that the second filter suspects are counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import ASCII_SPACE, byte_symbols, mix, prefix_sums, span_hash, text_slices
from tidemark.llm.rows import attach, with_keys
from tidemark.llm.sketch import repeated, repeated_cells
from tidemark.sources.tables import load_table

BROADCAST_KEYS = 5_000_000
LINES = "key_a long, key_b long, __doc long, __text_hash long, line int, fresh boolean"


def line_keys(offsets: np.ndarray, data: np.ndarray, min_chars: int) -> tuple[np.ndarray, ...]:
    """(text row, line number, 128-bit key in two parts) of every line with a key long enough.

    A key is the line without ASCII white space around it and with A-Z in lower case.
    """
    breaks = np.flatnonzero(data == 10)
    row = np.searchsorted(offsets[1:], breaks, "right")
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, offsets[1:]]))
    count = np.bincount(row, minlength=len(offsets) - 1) + 1
    text = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    solid = np.flatnonzero(~ASCII_SPACE[data])
    first, last = np.searchsorted(solid, start), np.searchsorted(solid, end)
    keep = np.flatnonzero(last > first)
    start, end = solid[first[keep]], solid[last[keep] - 1] + 1
    chars = np.cumsum(np.append(0, (data & 0xC0) != 0x80))
    long = chars[end] - chars[start] >= min_chars
    keep, start, end = keep[long], start[long], end[long]
    a, b = (span_hash(prefix_sums(byte_symbols(k, fold_case=True)[data], k), start, end, k) for k in (0, 1))
    return text[keep], number[keep], a, b


def filter_bits(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that a key sets in a Bloom filter of 2**bits."""
    shift = np.uint64(64 - bits)
    return (key >> shift).astype(np.int64), (mix(key + np.uint64(1)) >> shift).astype(np.int64)


def first_in_text(text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether a line is the first of its key in its text."""
    fresh = np.zeros(len(text), bool)
    fresh[np.unique(key ^ mix(text.astype(np.uint64)), return_index=True)[1]] = True
    return fresh


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False,
                      id_col: str = "doc_id", text_col: str = "text", filter_size: int = 27) -> DataFrame:
    """Documents without the lines whose key stands in at least ``min_docs`` documents.

    Texts are split at newlines; a null or empty text is one empty line.  Keys
    compare lines regardless of surrounding ASCII white space and the case of
    A-Z; those under ``min_chars`` characters never go.  With ``keep_first``
    the first occurrence of each shared line (smallest id, then line) stays.
    Adds ``n_lines`` (before dropping) and ``n_dropped``, which replace
    columns of the same name; all other columns stay.  Every row counts as a
    document, repeated ones too.  A filter has 2**filter_size bits; a crowded
    one only sends more lines to the exact count.
    """
    spark = docs.sparkSession
    keyed = with_keys(docs.select(id_col, text_col), id_col, text_col) \
        .select("__doc", "__text_hash", F.col(text_col).alias("text"))

    def bits_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, offsets, data in text_slices(batch.column(0)):
            text, _, key, _ = line_keys(offsets, data, min_chars)
            yield from filter_bits(key[first_in_text(text, key)], filter_size)

    seen_again = repeated_cells(keyed.select("text"), bits_of, filter_size)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_, hashes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row0, offsets, data in text_slices(batch.column(2)):
                text, number, a, b = line_keys(offsets, data, min_chars)
                x, y = filter_bits(a, filter_size)
                keep = repeated(seen_again.value, x) & repeated(seen_again.value, y)
                text, number, a, b = text[keep], number[keep], a[keep], b[keep]
                yield pa.record_batch([
                    a.view(np.int64), b.view(np.int64), docs_[row0 + text], hashes[row0 + text],
                    number.astype(np.int32), first_in_text(text, a)],
                    names=["key_a", "key_b", "__doc", "__text_hash", "line", "fresh"])

    lines = keyed.mapInArrow(suspects, LINES)
    shared = lines.groupBy("key_a", "key_b").agg(
        F.count_if("fresh").alias("n_docs"),
        F.min(F.struct("__doc", "__text_hash", "line")).alias("first")).where(F.col("n_docs") >= min_docs)
    docs = docs.drop("n_lines", "n_dropped")
    few = [] if keep_first else shared.select("key_a", "key_b").limit(BROADCAST_KEYS + 1).toArrow()
    if not keep_first and len(few) <= BROADCAST_KEYS:
        return _unpack(docs.withColumn("__cut", _drop_shared(spark, few, min_chars)(text_col)), text_col)
    # With first occurrences to spare, or more keys than fit a broadcast, the lines meet their keys in a join.
    gone = lines.join(shared, ["key_a", "key_b"])
    if keep_first:
        gone = gone.where(F.struct("__doc", "__text_hash", "line") != F.col("first"))
    found = gone.select("__doc", "__text_hash", F.col("line").alias("__line"))
    numbered = attach(with_keys(docs, id_col, text_col), found, "__line")
    return _unpack(numbered.withColumn("__cut", _drop_numbered(text_col, "__line")).drop("__line"), text_col)


def _unpack(cut: DataFrame, text_col: str) -> DataFrame:
    return cut.withColumns({text_col: F.col("__cut.text"), "n_lines": F.col("__cut.n_lines"),
                            "n_dropped": F.col("__cut.n_dropped")}).drop("__cut")


def _without(texts: pa.Array, row: np.ndarray, number: np.ndarray) -> pa.Array:
    """Texts without their numbered lines; ``row`` is sorted.  Only texts that lose lines are taken apart."""
    texts = pc.fill_null(texts, "")
    changed, first, count = np.unique(row, return_index=True, return_counts=True)
    kept = []
    for text, at, size in zip(texts.take(pa.array(changed)), first, count, strict=True):
        gone = set(number[at:at + size].tolist())
        kept.append("\n".join(p for i, p in enumerate(text.as_py().split("\n")) if i not in gone))
    mask, dropped = np.zeros(len(texts), bool), np.zeros(len(texts), np.int64)
    mask[changed], dropped[changed] = True, count
    size = pc.add(pc.count_substring(texts, "\n").cast(pa.int64()), 1)
    return pa.StructArray.from_arrays([pc.replace_with_mask(texts, pa.array(mask), pa.array(kept, texts.type)), size, pa.array(dropped)],
                                      ["text", "n_lines", "n_dropped"])


CUT = "struct<text:string,n_lines:bigint,n_dropped:bigint>"


def _drop_numbered(text_col: str, numbers_col: str) -> Column:
    @F.arrow_udf(CUT)
    def drop(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        return _without(texts, pc.list_parent_indices(numbers).to_numpy(), pc.list_flatten(numbers).to_numpy())

    return drop(text_col, numbers_col)


def _drop_shared(spark: SparkSession, shared: pa.Table, min_chars: int) -> Callable[[str], Column]:
    """A function that drops the lines with a shared key from texts."""
    a, b = (shared.column(i).to_numpy().view(np.uint64) for i in (0, 1))
    order = np.argsort(a)
    keys = spark.sparkContext.broadcast((a[order], b[order]))

    @F.arrow_udf(CUT)
    def drop(texts: pa.Array) -> pa.Array:
        first, second = keys.value
        rows, numbers = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for row0, offsets, data in text_slices(texts) if len(first) else ():
            text, number, a, b = line_keys(offsets, data, min_chars)
            at = np.minimum(np.searchsorted(first, a), len(first) - 1)
            hit = (first[at] == a) & (second[at] == b)
            rows.append(row0 + text[hit])
            numbers.append(number[hit])
        return _without(texts, np.concatenate(rows), np.concatenate(numbers))

    return drop


def line_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, how many at least ten documents share, digest of the rest."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
